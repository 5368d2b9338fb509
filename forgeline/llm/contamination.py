"""Find documents that contain benchmark passages, also slightly edited ones.

Texts are compared as characters, in lower case and with single spaces.  A
benchmark item is cut into overlapping passages of at most ``PASSAGE``
characters.  They start at most one edit budget apart, so an excerpt of that
length is found wherever it starts in the item.  A passage of m characters with an edit budget of e shares at least
``m - Q + 1 - Q * e`` of its Q-grams with any region that e edits turn into it,
and the shared ones lie on at most e + 1 neighbouring diagonals (position in the
document minus position in the passage).

So each document is scanned once: regions with too few benchmark Q-grams for any
passage are skipped; in the rest, shared Q-grams are counted per passage in
diagonal bands of 2(e + 1), each overlapping the next by half, and a band that
reaches the bound is verified by a banded alignment.  Of an item's bands, the one
with the most shared Q-grams comes first, and the others only if that one fails.

The benchmark's passages go to every task in blocks of at most ``BLOCK``
characters in all, one scan for each block.  What is found is written before the next
block starts, so a task holds one block, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from forgeline.llm.batches import bound_batches
from forgeline.session import ensure_checkpoint_dir

Q = 8
PASSAGE = 160
#: Edits per character of a passage.
EDIT_RATE = 0.1
#: Characters from the start of one passage to the next.
STEP = int(EDIT_RATE * PASSAGE)
#: Shorter items hold too little to tell an edited copy from chance; they must occur unedited.
EDITED = 48
BLOCK = 8_000_000
#: Hash bits that a first look at each Q-gram uses.
LOOK_BITS = 22
#: Regions that are aligned together.
TOGETHER = 1024
#: Fills rows up; no text has it.
NO_CHARACTER = 0xFFFFFFFF
#: The diagonals of the widest band.
WIDEST = 2 * (int(EDIT_RATE * PASSAGE) + 1)


def normalized(text: str) -> str:
    return " ".join(text.lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def passage_starts(size: int) -> list[int]:
    """Where the passages of an item of so many characters start."""
    last = max(size - PASSAGE, 0)
    return [*range(0, last, STEP), last]


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every 8 neighbouring characters, from those of 1, 2 and 4."""
    factor = 0x9E3779B97F4A7C15
    hashes = codes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for step in (1, 2, 4):
        hashes = hashes[:-step] * np.uint64(factor) + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
        factor = factor * factor % 2**64 | 1
    return hashes


def aligned(passages: np.ndarray, sizes: np.ndarray, regions: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Which passages come out of their region by at most their budget of edits, all compared at once.

    Passages and regions are rows, filled up with ``NO_CHARACTER``.  A region is as many characters longer
    than a passage as the band has diagonals, less one.  After i steps, ``edits`` holds for each diagonal the
    fewest edits that make the first i characters of the passage.
    """
    band = regions.shape[1] - passages.shape[1] + 1
    places = np.arange(band, dtype=np.int32)
    found, left = np.zeros(sizes.size, bool), np.arange(sizes.size)
    edits = np.zeros((sizes.size, band), np.int32)
    for i in range(passages.shape[1]):
        step = edits + (regions[left, i : i + band] != passages[left, i, None])
        step[:, :-1] = np.minimum(step[:, :-1], edits[:, 1:] + 1)
        # Skipping characters of the region costs one each, from the best place on the left.
        edits = np.minimum.accumulate(step - places, axis=1) + places
        within = edits.min(axis=1) <= budgets[left]
        ended = sizes[left] == i + 1
        found[left[within & ended]] = True
        going = within & ~ended
        if not going.all():
            left, edits = left[going], edits[going]
        if not left.size:
            break
    return found


class PassageIndex:
    """The Q-grams of benchmark passages, sorted, with where each one occurs."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items, numbers, cut = [item for item, _ in items], [], []
        for number, (_, text) in enumerate(items):
            codes = code_points(text)
            for start in passage_starts(codes.size):
                numbers.append(number)
                cut.append(codes[start : start + PASSAGE])
        self.item_of = np.array(numbers, np.int64)
        self.sizes = np.array([c.size for c in cut], np.int64)
        self.budgets = np.where(self.sizes < EDITED, 0, EDIT_RATE * self.sizes).astype(np.int64)
        self.bounds = self.sizes - Q + 1 - Q * self.budgets
        self.codes = np.full((len(cut), PASSAGE), NO_CHARACTER, np.uint32)
        for row, codes in zip(self.codes, cut):
            row[: codes.size] = codes
        grams = [qgram_hashes(c) for c in cut]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.passage = np.repeat(np.arange(len(grams)), [g.size for g in grams])[order]
        self.position = np.concatenate([*(np.arange(g.size) for g in grams), np.zeros(0, np.int64)])[order]
        self.look = np.zeros(1 << LOOK_BITS, bool)
        self.look[self.hashes >> np.uint64(64 - LOOK_BITS)] = True

    def items_in(self, texts: Iterable[str]) -> list[set]:
        """For each text, the items of which it holds a passage."""
        all_codes, regions = [], [np.zeros((5, 0), np.int64)]
        size = 0
        for row, text in enumerate(texts):
            codes = code_points(normalized(text))
            passages, starts, counts = self.candidates(codes)
            # Sorted by item, with the likeliest region of each item first.
            order = np.lexsort((-counts, self.item_of[passages]))
            passages, starts = passages[order], starts[order]
            items = self.item_of[passages]
            later = np.append(False, items[1:] == items[:-1])[: items.size]
            regions.append(np.stack([np.full(items.size, row), items, passages, starts + size, later]))
            all_codes.append(codes)
            size += codes.size
        found: list[set] = [set() for _ in all_codes]
        if not size:
            return found
        codes, sizes = np.concatenate(all_codes), np.array([c.size for c in all_codes])
        ends = np.cumsum(sizes)
        rows, items, passages, starts, later = np.concatenate(regions, axis=1)
        pairs = rows * len(self.items) + items
        known = np.zeros(0, np.int64)
        for turn in (0, 1):
            left = np.flatnonzero((later == turn) & ~np.isin(pairs, known))
            for at in range(0, left.size, TOGETHER):
                some = left[at : at + TOGETHER]
                places = starts[some, None] + np.arange(PASSAGE + WIDEST - 1)
                end, own = ends[rows[some], None], passages[some]
                inside = (places >= end - sizes[rows[some], None]) & (places < end)
                there = np.where(inside, codes[np.clip(places, 0, size - 1)], np.uint32(NO_CHARACTER))
                right = aligned(self.codes[own], self.sizes[own], there, self.budgets[own])
                known = np.union1d(known, pairs[some[right]])
        for row, item in zip(*(x.tolist() for x in np.divmod(known, max(len(self.items), 1)))):
            found[row].add(self.items[item])
        return found

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages that share enough Q-grams with a band of the text, the band's first diagonal, and how many."""
        none = (np.zeros(0, np.int64),) * 3
        if codes.size < Q or not self.hashes.size:
            return none
        hashes = qgram_hashes(codes)
        at = np.flatnonzero(self.look[hashes >> np.uint64(64 - LOOK_BITS)])
        # Q-grams of a match lie within a passage's length and its budget; fewer than any bound there can't be one.
        reach = PASSAGE + int(EDIT_RATE * PASSAGE)
        least = int(self.bounds.min())
        if at.size < least:
            return none
        dense = np.zeros(at.size + 1, np.int64)
        full = np.flatnonzero(at[least - 1 :] - at[: at.size - least + 1] < reach)
        np.add.at(dense, full, 1)
        np.add.at(dense, full + least, -1)
        at = at[np.cumsum(dense[:-1]) > 0]

        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        shared = high - low
        ends = np.cumsum(shared)
        if not ends.size or not ends[-1]:
            return none
        entry = np.arange(ends[-1]) + np.repeat(low - (ends - shared), shared)
        passage = self.passage[entry]
        band = (np.repeat(at, shared) - self.position[entry]) // (self.budgets[passage] + 1)
        # Each Q-gram counts in the two bands that hold its diagonal: [band, band + 1] and [band - 1, band].
        key = np.concatenate([passage, passage]) * (1 << 40) + np.concatenate([band, band - 1]) + (1 << 39)
        keys, counts = np.unique(key, return_counts=True)
        passages, bands = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 39)
        enough = counts >= self.bounds[passages]
        passages = passages[enough]
        return passages, bands[enough] * (self.budgets[passages] + 1), counts[enough]


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[PassageIndex]:
    """Indexes whose passages have at most ``BLOCK`` characters each (one item more at most)."""
    block, size = [], 0
    for item, text in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        text = normalized(text)
        if len(text) >= Q:
            block.append((item, text))
            size += len(passage_starts(len(text))) * min(len(text), PASSAGE)
        if size >= BLOCK:
            yield PassageIndex(block)
            block, size = [], 0
    if block:
        yield PassageIndex(block)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """All rows and columns of ``docs`` with ``benchmark_items``, the sorted ids of the items found in the text.

    Null and empty texts contain nothing, and neither does any text if the benchmark is empty.  Items
    under ``EDITED`` characters are found where they occur whole and unedited; null ones and those under ``Q``
    characters, a word or so, are left out.  An item without an id counts as found without being listed as
    more than a null.  A column already named ``benchmark_items`` is replaced.
    """
    docs = docs.drop("benchmark_items")
    items = StructField("benchmark_items", ArrayType(benchmark.schema[item_col].dataType))
    none = F.array().cast(items.dataType)
    spark, found = bound_batches(docs.sparkSession), docs.withColumn(items.name, none)
    for n, index in enumerate(benchmark_blocks(benchmark, item_col, item_text_col)):
        if n:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
        found = found.mapInArrow(scanner(spark.sparkContext.broadcast(index), docs.columns.index(text_col)), found.schema)
    return found


def scanner(index, text_at: int):
    """Adds the items found in the text to the last column of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(batch.num_columns - 1)
            found = index.value.items_in(text.as_py() or "" for text in batch.column(text_at))
            items = [sorted(own.union(before.as_py()), key=lambda x: (x is not None, x)) for own, before in zip(found, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(items, known.type)], schema=batch.schema)

    return run
