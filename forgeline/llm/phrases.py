"""Find the phrases of each language whose words occur together far more often than chance would have it.

A phrase starts at a word and goes on to its right, so the phrases of a corpus
are the beginnings of its suffixes.  Pointers to the suffixes are sorted by
multikey three-way quicksort: a group of suffixes that agree so far is split by
one word of theirs into smaller, equal and larger ones, and the equal ones go on
with the next word.  A group of equal ones is a phrase and its size the count,
so groups that are too small for the least count are dropped unsorted, and the
sort ends at the longest phrase.

Pairs of words are counted by themselves.  Suffixes are sent to tasks by their
first three words, equal ones of a task as one row, and only as far as they can
be a frequent phrase: all pairs in one are frequent, and so is its place in a
table of counts.  Phrases share places there by their hash, so a rare one can
pass and then fails in the sort, but no frequent one is missed.  Which words,
pairs and places are frequent is sent to the tasks as bit maps.  If a corpus
outgrows the table, more rare phrases pass; the result stays the same.

Words are known by a 64-bit hash of language and word, pairs by a hash of both.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.llm.batches import bound_batches
from forgeline.session import run_folder

LONGEST = 5
#: The leading words that decide where a suffix is sorted.
ROUTED = 3
#: Bits of the map of frequent words or pairs, as a power of two.
MAP_BITS = 24
#: The table of counts has this many places for each phrase that could be frequent, and at most two to the power of ``TABLE_BITS``.
ROOM, TABLE_BITS = 16, 26
#: Places of the table that are added up together.
BLOCK = 2**12
#: Different words that a task counts or whose hashes it keeps, and words that one step handles together.
KEPT, STEP = 400_000, 1_000_000
#: Suffixes that one task sorts on average, equal ones of a task counted each time.
SORTED = 1_500_000
#: Ends a piece of text; not part of any word.
END = b"."
#: Lower-cases A-Z, and turns what ends a piece into ``END``.
PLAIN = bytes(
    ord(END) if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in range(256)
)
SUFFIX = [f"w{i}" for i in range(LONGEST)]


def words_and_ends(text: pa.Scalar) -> list[bytes]:
    """The words of a text, with ``END`` between its pieces and at its end."""
    return (text.as_buffer().to_pybytes().translate(PLAIN) + END).replace(END, b" . ").split() if text.is_valid else []


def word_key(lang: str, word: bytes) -> int:
    """A signed 64-bit hash, never 0."""
    value = xxhash.xxh64_intdigest(lang.encode() + b"\n" + word) or 1
    return value - 2**64 if value >= 2**63 else value


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[bytes]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(word_key(lang, w), lang, w, n) for lang, words in counts.items() for w, n in words.items() if w != END]
        counts.clear()
        kinds = pa.int64(), pa.string(), pa.binary(), pa.int64()
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(lang, Counter()).update(words_and_ends(text))
            if sum(map(len, counts.values())) > KEPT:
                yield counted()
    yield counted()


def slots(keys: np.ndarray, bits: int = MAP_BITS) -> np.ndarray:
    """Each key's place in a map or table of two to the power of ``bits``."""
    return keys.view(np.uint64) >> np.uint64(64 - bits)


def bit_map(keys: DataFrame) -> np.ndarray:
    """One bit for each value of ``slots``: whether a row's ``key`` has it.  Whatever ``keys`` holds, it fills 2 MB."""
    slot = F.shiftrightunsigned("key", 64 - MAP_BITS)
    bit = F.expr("1L << cast(slot % 64 as int)")
    rows = keys.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(2**MAP_BITS // 64, "<i8")
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(found.view(np.uint8), bitorder="little").astype(bool)


class FrequentWords(dict):
    """The keys of one language's frequent words; 0 for other words and for ``END``."""

    def __init__(self, lang: str, frequent: np.ndarray):
        super().__init__({END: 0})
        self.lang, self.frequent = lang, frequent

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT:
            self.clear()
            self[END] = 0
        key = word_key(self.lang, word)
        value = self[word] = key if self.frequent[(key & 2**64 - 1) >> 64 - MAP_BITS] else 0
        return value


def frequent_keys(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[np.ndarray]:
    """The keys of the words of several texts after each other, 0 where no phrase can go on."""
    known: dict[str, FrequentWords] = {}
    keys, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = words_and_ends(text)
            of = known.setdefault(lang, FrequentWords(lang, frequent))
            keys.append(np.fromiter(map(of.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size > STEP:
                yield np.concatenate(keys)
                keys, size = [], 0
    yield np.concatenate([*keys, np.zeros(1, np.int64)])


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each key on the left and the one on the right."""
    mixed = (left.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F) + right.view(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def count_pairs(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    for keys in frequent_keys(batches, words):
        at = np.flatnonzero((keys[:-1] != 0) & (keys[1:] != 0))
        pairs = pair_keys(keys[at], keys[at + 1])
        order = np.argsort(pairs)
        pairs = pairs[order]
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: at.size])
        at, n = at[order[starts]], np.diff(np.append(starts, order.size))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[at], keys[at + 1], n)], names=["first", "second", "n"])


def key_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (batch.column(c).to_numpy() for c in ("first", "second"))
        yield pa.RecordBatch.from_arrays([pa.array(pair_keys(first, second))], names=["key"])


def possible_phrases(keys: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 3 words up to ``LONGEST``: a hash of so many words from each place on, and whether all pairs in them are frequent."""
    phrases = pair_keys(keys[:-1], keys[1:])
    frequent = possible = (keys[:-1] != 0) & (keys[1:] != 0) & pairs[slots(phrases)]
    for length in range(3, LONGEST + 1):
        phrases, possible = pair_keys(phrases[:-1], keys[length - 1 :]), possible[:-1] & frequent[length - 2 :]
        yield phrases, possible


def count_phrases(batches: Iterator[pa.RecordBatch], words: np.ndarray, pairs: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """The table of counts of a task's phrases of three words or more, in blocks; counts end at 255."""
    counts = np.zeros(2**bits, np.uint8)
    for keys in frequent_keys(batches, words):
        for phrases, possible in possible_phrases(keys, pairs):
            at, n = np.unique(slots(phrases[possible], bits), return_counts=True)
            counts[at] = np.minimum(counts[at] + n, 255)
    blocks = counts.reshape(-1, BLOCK)
    at = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([blocks[i].tobytes() for i in at], pa.binary())], names=["at", "counts"])


def frequent_places(block: pa.Table, least: int) -> pa.Table:
    """One bit for each place of a block: whether the counts of all tasks reach ``least`` together."""
    total = np.zeros(BLOCK, np.int64)
    for counts in block["counts"]:
        total += np.frombuffer(counts.as_buffer(), np.uint8)
    return pa.table({"at": block["at"][:1], "bits": pa.array([np.packbits(total >= min(least, 255)).tobytes()], pa.binary())})


def table_map(counts: DataFrame, least: int, bits: int) -> np.ndarray:
    """Which places of the table of counts are frequent; at most 8 MB are gathered."""
    rows = counts.groupBy("at").applyInArrow(lambda block: frequent_places(block, least), "at long, bits binary").toArrow()
    found = np.zeros((2**bits // BLOCK, BLOCK // 8), np.uint8)
    for at, places in zip(rows["at"].to_pylist(), rows["bits"].to_pylist()):
        found[at] = np.frombuffer(places, np.uint8)
    return np.unpackbits(found).astype(bool)


def join_equal(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``rows``, and the sums of their ``n``."""
    order = np.lexsort(rows)
    rows, n = rows[:, order], n[order]
    starts = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[: n.size])
    return rows[:, starts], np.add.reduceat(n, starts) if n.size else n


def point_to_suffixes(
    batches: Iterator[pa.RecordBatch], words: np.ndarray, pairs: np.ndarray, table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The first words of all suffixes as far as they can be a frequent phrase of three or more, then 0, and how many are equal.

    ``route`` is the same for suffixes that are sorted together.
    """
    bits = table.size.bit_length() - 1
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def joined() -> pa.RecordBatch:
        rows, n = join_equal(*(np.concatenate(x, axis=-1) for x in zip(*waiting)))
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows, n)], names=["route", *SUFFIX, "n"])

    for keys in frequent_keys(batches, words):
        suffixes, starts = [], np.zeros(0, np.int64)
        for length, (phrases, possible) in enumerate(possible_phrases(keys, pairs), ROUTED):
            frequent = np.append(possible & table[slots(phrases, bits)], np.zeros(length - 1, bool))
            if length == ROUTED:
                starts = np.flatnonzero(frequent)
                suffixes, on = [phrases[starts], *(keys[starts + i] for i in range(ROUTED))], np.ones(starts.size, bool)
            else:
                on &= frequent[starts]
                suffixes.append(np.where(on, keys[np.minimum(starts + length - 1, keys.size - 1)], 0))
        waiting.append(join_equal(np.stack(suffixes), np.ones(starts.size, np.int64)))
        if sum(n.size for _, n in waiting) > STEP:
            yield joined()
    if waiting:
        yield joined()


def equal_groups(suffixes: np.ndarray, n: np.ndarray, least: int, whole: int = 1) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Multikey three-way quicksort of suffixes (a row for each word), all groups of a round at once.

    Yields ``(pointers, length, counts)``: one suffix of each group that is equal in its first ``length`` words,
    and the sum of ``n`` over the group.  Groups of at least ``whole`` words with less than ``least`` are dropped.
    """
    depths, rows = suffixes.shape
    # Groups of pointers that agree up to their depth lie together; ``heads`` are their first places.
    pointers, heads, depth = np.arange(rows), np.zeros(min(rows, 1), np.int64), np.zeros(min(rows, 1), np.int64)
    while pointers.size:
        sizes = np.diff(np.append(heads, pointers.size))
        group = np.repeat(np.arange(heads.size), sizes)
        word = suffixes[depth[group], pointers]
        pivot = word[heads + sizes // 2][group]
        following = []
        for side, equal in ((word < pivot, False), (word == pivot, True), (word > pivot, False)):
            of, there = group[side], pointers[side]
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1])[: of.size])
            if not starts.size:
                continue
            counts, at = np.add.reduceat(n[there], starts), depth[of[starts]]
            kept = (counts >= least) | (at + 1 < whole)
            if equal:
                kept &= word[side][starts] != 0
                for length in range(depths):
                    found = kept & (at == length)
                    if found.any():
                        yield there[starts[found]], length + 1, counts[found]
                at = at + 1
                kept &= at < depths
            lengths = np.diff(np.append(starts, there.size))
            following.append((there[np.repeat(kept, lengths)], lengths[kept], at[kept]))
        pointers, lengths, depth = (np.concatenate(x) for x in zip(*following))
        heads = np.cumsum(lengths) - lengths


def sort_suffixes(table: pa.Table, least: int) -> pa.Table:
    """``phrase`` (keys of its words) and ``n`` of the phrases of three words or more that the suffixes of one task start with."""
    suffixes, phrases, counts = np.stack([table[w].to_numpy() for w in SUFFIX]), [], []
    for at, length, n in equal_groups(suffixes, table["n"].to_numpy(), least, ROUTED):
        if length >= ROUTED:
            offsets = pa.array(np.arange(at.size + 1) * length, pa.int32())
            phrases.append(pa.ListArray.from_arrays(offsets, suffixes[:length, at].T.ravel()))
            counts.append(n)
    keys = pa.chunked_array(phrases, pa.list_(pa.int64()))
    return pa.table({"phrase": keys, "n": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))})


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to 5 words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts into which it falls most easily, ``n`` all words of the
    language; ``score`` is ``1000 * a * n / (l * r)``, rounded down.  Phrases with a count under ``least`` are left
    out, and those that occur only inside a longer one.  Ties go to the more frequent phrase, then in byte order.
    Words are split at spaces and tabs, A-Z count as a-z, and phrases don't cross ``.,;:!?`` or line ends.
    A null language counts as ``und``, a null text as empty; repeated rows count each time.
    """
    spark, folder = bound_batches(docs.sparkSession), run_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counted = texts.mapInArrow(count_words, "key long, lang string, word binary, n long")
    counted.groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    all_words = spark.read.parquet(f"{folder}/words")
    words, totals = all_words.where(F.col("n") >= least), all_words.groupBy("lang").agg(F.sum("n").alias("n"))

    frequent = spark.sparkContext.broadcast(bit_map(words))
    counted = texts.mapInArrow(lambda b: count_pairs(b, frequent.value), "first long, second long, n long")
    counted.groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pointers = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    joined = spark.sparkContext.broadcast(bit_map(pairs.select("first", "second").mapInArrow(key_pairs, "key long")))
    bits = min(max(ROOM * pointers // least, BLOCK).bit_length(), TABLE_BITS)
    counts = texts.mapInArrow(lambda b: count_phrases(b, frequent.value, joined.value, bits), "at long, counts binary")
    table = spark.sparkContext.broadcast(table_map(counts, least, bits))
    kinds = ", ".join(f"{c} long" for c in ["route", *SUFFIX, "n"])
    suffixes = texts.mapInArrow(lambda b: point_to_suffixes(b, frequent.value, joined.value, table.value), kinds)
    routed = suffixes.groupBy(F.pmod("route", F.lit(pointers // SORTED + 1)).alias("task"))
    found = routed.applyInArrow(lambda suffixes: sort_suffixes(suffixes, least), "phrase array<long>, n long")
    found.write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases").unionByName(pairs.select(F.array("first", "second").alias("phrase"), "n"))
    return rank_phrases(phrases, words, totals, top)


def rank_phrases(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases by how much more frequent they are than their parts would make them."""
    size = F.size("phrase")
    # Whatever holds a phrase as often holds it in one word more just as often.
    longer = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"), "n"
    )
    inside = longer.groupBy("phrase").agg(F.max("n").alias("n"))
    free = phrases.join(inside, ["phrase", "n"], "left_anti")

    parts = phrases.unionByName(words.select(F.array("key").alias("phrase"), "n"))
    cuts = free.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left = parts.select(F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select(F.col("phrase").alias("right"), F.col("n").alias("r"))
    cut = (
        cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size - F.col("k"))})
        .join(left, "left")
        .join(right, "right")
        .join(words.select(F.col("key"), "lang"), F.col("phrase")[0] == F.col("key"))
        .join(totals, "lang")
    )
    # Counts of 64 bits multiply to more; decimals hold 38 digits.
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.expr("cast(1000 as decimal(4,0)) * a").cast("decimal(22,0)")
    scored = cut.withColumns(whole).withColumn("scaled", score).withColumn(
        "score", F.expr("cast(scaled * cast(n as decimal(16,0)) as decimal(38,0)) div cast(l * r as decimal(38,0))")
    )
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    spelled = (
        lowest.select("lang", "phrase", "cut", F.posexplode("phrase").alias("at", "key"))
        .join(words.select("key", "word"), "key")
        .groupBy("lang", "phrase", "cut")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("lang", "cut", F.concat_ws(" ", F.transform("words", lambda w: w["word"].cast("string"))).alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", *[F.col(f"cut.{c}").cast("long").alias(c) for c in ("a", "l", "r", "n", "score")])
