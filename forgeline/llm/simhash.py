"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Comparing all fingerprints is out of the question, so candidates come from the
pigeonring rule.  Cut the 64 bits into ``max_distance + 1`` segments in a ring.
If two fingerprints differ in at most ``max_distance`` bits, then from some
segment on, every chain of 1, 2, 3 ... segments differs in at most 0, 1, 2 ...
bits.  So that segment is equal, and of the next one at least one half is equal
too: these bits are the key under which fingerprints meet.  Within a key, pairs
that break the budget of a longer chain are dropped before all bits are compared.

Equal fingerprints are one node from the start, so exact copies cost nothing.
Within a key, fingerprints are linked as a forest instead of as all pairs; a key
with more than ``BLOCK`` fingerprints is dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from forgeline.llm.batches import bound_batches
from forgeline.operators.components import connected_components
from forgeline.session import ensure_checkpoint_dir

SEED = 42
BLOCK = 4096


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text: each bit as in more than half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    digest, columns = xxhash.xxh64_intdigest, [words[i:] for i in range(min(shingle, len(words)))]
    shingles = zip(*columns, strict=False)
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, hashes.size, 65_536):
        part = hashes[i : i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` of every row; A-Z count as lower case, and a text without words has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("fingerprint", LongType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def ring_segments(max_distance: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of ``max_distance + 1`` segments of near-equal width."""
    cuts = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def bit_mask(first: int, width: int) -> int:
    """The signed 64-bit integer with these bits set."""
    return int(np.uint64(((1 << width) - 1) << first).astype(np.int64))


def meeting_keys(fingerprint: Column, max_distance: int) -> Column:
    """``(start, half, bits)`` for each segment with either half of the next one."""
    segments, keys = ring_segments(max_distance), []
    for start, (first, width) in enumerate(segments):
        after, span = segments[(start + 1) % len(segments)]
        halves = [(after, span // 2), (after + span // 2, span - span // 2)] if max_distance else [(first, width)]
        for half, (cut, size) in enumerate(halves):
            mask = bit_mask(first, width) | bit_mask(cut, size)
            keys.append(F.struct(F.lit(2 * start + half).alias("start"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def within(one: np.ndarray, others: np.ndarray, start: int, max_distance: int) -> np.ndarray:
    """Which of ``others`` differ from ``one`` in few enough bits, chain by chain from segment ``start``."""
    segments = ring_segments(max_distance)
    differing, chain = one ^ others, np.uint64(0)
    alive = np.arange(others.size)
    for length in range(len(segments)):
        chain |= np.uint64(bit_mask(*segments[(start + length) % len(segments)]) & (2**64 - 1))
        alive = alive[np.bitwise_count(differing[alive] & chain) <= length]
        if not alive.size:
            break
    return alive


def link_block(values: np.ndarray, start: int, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among distinct ``values``, one fewer than each group has members."""
    left = values
    while left.size > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            one = frontier.pop()
            near = within(one, left, start, max_distance)
            if near.size:
                found = left[near]
                left = np.delete(left, near)
                frontier.extend(found)
                for other in found.view(np.int64).tolist():
                    yield int(one.astype(np.int64)), other


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``src, dst`` links between distinct fingerprints that keep every connected group connected."""
    keys = distinct.select("fingerprint", F.inline(meeting_keys(F.col("fingerprint"), max_distance)))
    sizes = keys.groupBy("start", "bits").count().where(F.col("count") > 1)
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    dealt = keys.join(sizes, ["start", "bits"]).select(
        "start",
        "bits",
        "fingerprint",
        F.explode(
            F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(F.least(own, b).alias("a"), F.greatest(own, b).alias("b")))
        ).alias("pair"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in with_end(batches):
            table = [] if batch is None else [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                table = [np.concatenate(c) for c in zip(rest, table)] if table else rest
            if not table or not table[0].size:
                continue
            changed = np.any([c[1:] != c[:-1] for c in table[:4]], axis=0)
            cuts = np.append(0, np.flatnonzero(changed) + 1)
            if batch is None:
                cuts = np.append(cuts, table[0].size)
            rest = [c[cuts[-1] :] for c in table]
            links = [
                link
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())
                if b - a > 1
                for link in link_block(table[4][a:b].astype(np.int64).view(np.uint64), int(table[0][a]) // 2, max_distance)
            ]
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["src", "dst"])

    key = ["start", "bits", "a", "b"]
    grouped = dealt.select("start", "bits", "pair.a", "pair.b", "fingerprint").repartition(*key).sortWithinPartitions(*key)
    return grouped.mapInArrow(run, "src long, dst long").distinct()


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest id that links of at most ``max_distance`` differing bits reach.
    Null and empty texts have fingerprint 0 and link like any other.  Rows that repeat an id are
    kept; a null id never names a group unless the group has no other.  Other columns are left out.
    """
    ensure_checkpoint_dir(bound_batches(docs.sparkSession))
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    labelled = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def fingerprint_hex(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
