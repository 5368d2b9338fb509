"""Find passages that repeat or nearly repeat an earlier one anywhere in a corpus.

Of equal texts only the first is compared with others, the rest repeat it as a whole.

First, every text sends seeds: of each ``SPREAD`` neighbouring runs of ``SEED``
words the one with the smallest hash.  Whatever ``SEED + SPREAD - 1`` words two
texts have in common, they have a seed in common there.  Passages that are
similar enough always share that many words in a row: an edit costs at least nine
shingles of five words, which 36 common ones have to make up for.  So only texts
whose seeds occur elsewhere go on, and of them only what lies around such seeds.

Exact repeats are found by a hash of every ``PASSAGE`` words in a row, so none is
missed, however many texts share a part of it.  Near repeats are found by compact
windows over min-hashes.  For one hash function, all subsequences of a text's
shingles from which the same shingle has the smallest hash form a window: they
start after the previous smaller shingle and end before the next one.  That is
the shingle's subtree in a Cartesian tree over the hashes, and only subtrees as
long as a passage count.  Two similar passages have the same smallest shingle
under most hash functions.  On one side of it at least half the passage follows,
so they also agree on what is smallest of some shingles ``FAR`` away on that side.
Windows meet under both: a phrase that very many texts share is not enough to
bring them together, unless it is about as long as half a passage.

Each key links its rows to an earlier one, never all to all: within a task to
the first there, and the tasks' first ones to the first in the corpus.  Texts that
share a passage are thus linked through the earlier ones that have it too.  Linked
passages are verified word by word: near repeats have at least ``SIMILARITY`` of
their distinct shingles in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import median_low

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from forgeline.llm.batches import bound_batches

SHINGLE = 5
PASSAGE = 50
SIMILARITY = 0.8
HASHES = 3
#: Words of a seed, and neighbouring runs of words of which one is a seed.
SEED, SPREAD = 10, 16
#: Distances from the smallest shingle, in shingles, of those that a key depends on besides.
FAR = range(18, 23)
#: Odd factors that make one hash function each out of a shingle's hash.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD], np.uint64)
#: Makes keys out of two hashes, and spreads keys by document.
KEYED, SPREADING = np.uint64(0xD6E8FEB86659FD93), 0x165667B19E3779F9 >> 1
#: Words that one step hashes together, and different words whose hashes a task keeps.
STEP, KEPT = 1_000_000, 200_000
#: The most shingles before and after its smallest one that a window is taken to reach; longer passages have more windows.
REACH = 0xFFFF
LINK = ("first", "smallest", "last", "source_first", "source_smallest", "source_last")


class WordHashes(dict):
    """64-bit hashes of words, kept for the next time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def running(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = reduce(values[:-span], values[span:])
        span *= 2
    return reduce(values[: values.size - (width - span)], values[width - span :]) if width > span else values


def compact_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """``(first, smallest, last)`` of each window of at least ``width`` places with one smallest hash.

    Of equal hashes the first counts as the smallest.
    """
    if hashes.size < width:
        return np.zeros((0, 3), np.int64)
    # Only what is smallest of some ``width`` neighbours has such a window, and so have the smaller ones next to it.
    least = running(np.minimum, hashes, width)
    edge = np.zeros(width - 1, hashes.dtype)
    places = np.flatnonzero(running(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
    values = hashes[places].tolist()
    first, last, open_windows = [0] * len(values), [hashes.size - 1] * len(values), []
    for i, (place, value) in enumerate(zip(places.tolist(), values)):
        while open_windows and values[open_windows[-1]] > value:
            last[open_windows.pop()] = place - 1
        first[i] = int(places[open_windows[-1]]) + 1 if open_windows else 0
        open_windows.append(i)
    found = np.stack([np.array(first), places, np.array(last)], axis=1)
    return found[found[:, 2] - found[:, 0] + 1 >= width]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` neighbouring words, by doubling."""
    span = 1
    while span < size:
        step = min(span, size - span)
        words = (words[:-step] ^ (words[:-step] >> np.uint64(31))) * FACTORS[0] + words[step:]
        span += step
    return (words ^ (words >> np.uint64(29))) * KEYED


def across_texts(sizes: np.ndarray, width: int) -> np.ndarray:
    """Which runs of ``width`` words go from one text into the next."""
    ends = np.cumsum(sizes)
    across = np.zeros(int(sizes.sum()) + 1, np.int64)
    np.add.at(across, np.maximum(ends - width + 1, ends - sizes), 1)
    np.add.at(across, ends, -1)
    return np.cumsum(across)[: across.size - width] > 0


def seed_hashes(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``SEED`` words, and the smallest of every ``SPREAD`` neighbours; 0 where texts meet."""
    hashes = run_hashes(words, SEED)
    hashes[across_texts(sizes, SEED)] = 0
    return hashes, running(np.minimum, hashes, SPREAD)


def seeds_in(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``place, key`` of the seeds of several texts."""
    if words.size < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, least = seed_hashes(words, sizes)
    edge = np.zeros(SPREAD - 1, hashes.dtype)
    places = np.flatnonzero((running(np.maximum, np.concatenate([edge, least, edge]), SPREAD) == hashes) & (hashes != 0))
    return places, hashes[places].view(np.int64)


def common_runs(words: np.ndarray, sizes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which ``SEED + SPREAD - 1`` words in a row may occur elsewhere, since their seed, at one of the places ``shared``, does."""
    hashes, least = seed_hashes(words, sizes)
    elsewhere = np.full(hashes.size, np.iinfo(np.uint64).max)
    elsewhere[shared] = hashes[shared]
    return running(np.minimum, elsewhere, SPREAD) == least


def repeats_in(words: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``place, key`` of all ``PASSAGE`` words in a row of which every part may occur elsewhere, as ``common`` has it."""
    places = np.flatnonzero(running(np.minimum, common, PASSAGE - SEED - SPREAD + 2))
    return places, run_hashes(words, PASSAGE)[places].view(np.int64)


def windows_in(words: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """``key, first, smallest, last`` of the windows of several texts that hold a run in ``common``."""
    width = PASSAGE - SHINGLE + 1
    shingles = words[: words.size - SHINGLE + 1].copy()
    for i in range(1, SHINGLE):
        shingles = (shingles ^ (shingles >> np.uint64(31))) * FACTORS[0] + words[i : words.size - SHINGLE + 1 + i]
    # Shingles that run from one text into the next keep the texts apart: they get the smallest hash.
    apart, found = across_texts(sizes, SHINGLE), []
    before = np.append(0, np.cumsum(common))
    for factor in FACTORS[:HASHES]:
        hashes = (shingles ^ (shingles >> np.uint64(29))) * factor
        hashes ^= hashes >> np.uint64(32)
        hashes[apart] = 0
        windows = compact_windows(hashes, width)
        runs = before[windows[:, 2] + SHINGLE - SEED - SPREAD + 2] - before[windows[:, 0]]
        windows = windows[~apart[windows[:, 1]] & (runs > 0)]
        near = running(np.minimum, hashes, len(FAR))
        for side, reach in ((FAR[0], windows[:, 2] - windows[:, 1]), (-FAR[-1], windows[:, 1] - windows[:, 0])):
            whole = windows[reach >= FAR[-1]]
            key = (hashes[whole[:, 1]] ^ near[whole[:, 1] + side] >> np.uint64(7)) * KEYED
            found.append(np.column_stack([key.view(np.int64), whole]))
    return tuple(np.concatenate(found).T)


def packed(first: np.ndarray, smallest: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A window's three places in one number, in the order of the smallest shingles."""
    return smallest << 32 | np.minimum(smallest - first, REACH) << 16 | np.minimum(last - smallest, REACH)


def unpacked(window: int) -> tuple[int, int, int]:
    smallest = window >> 32
    return smallest - (window >> 16 & REACH), smallest, smallest + (window & REACH)


def split_words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().lower().split()


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``STEP`` words: their rows, the hashes of all words, and the texts' sizes."""
    known = WordHashes()
    for batch in batches:
        start, hashes, size = 0, [], 0
        for row, text in enumerate(batch.column("text"), 1):
            hashes.append(np.array([known[w] for w in split_words(text)], np.uint64))
            size += hashes[-1].size
            if size >= STEP or row == batch.num_rows:
                yield batch.slice(start, row - start), np.concatenate(hashes), np.array([h.size for h in hashes], np.int64)
                start, hashes, size = row, [], 0


def texts_at(places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The text in which each word lies."""
    return np.searchsorted(np.cumsum(sizes), places, "right")


def spread(key: np.ndarray, doc: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """Other keys, by document, for rows that have no one left to meet, so that no task gets them all."""
    return key ^ np.where(settled, (doc + 1) * SPREADING, 0)


def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All seeds, and whether they have been met in another text already; one of those that have goes on to meet others."""
    for rows, words, sizes in steps(batches):
        place, key = seeds_in(words, sizes)
        doc = texts_at(place, sizes)
        place = place - (np.cumsum(sizes) - sizes)[doc]
        order = np.lexsort((doc, key))
        doc, key, place = doc[order], key[order], place[order]
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: key.size])
        several = doc[heads] != doc[np.append(heads[1:], key.size) - 1]
        met = np.repeat(several, np.diff(np.append(heads, key.size)))
        again = heads[several]
        at = np.concatenate([np.arange(key.size), again])
        key, met = np.concatenate([spread(key, doc, met), key[again]]), np.concatenate([met, np.zeros(again.size, bool)])
        # Neighbouring rows of one text compress best.
        order = np.lexsort((place[at], doc[at]))
        at = at[order]
        columns = [rows.column("doc").take(pa.array(doc[at])), pa.array(key[order]), pa.array(place[at], pa.int32()), pa.array(met[order])]
        yield pa.RecordBatch.from_arrays(columns, names=["doc", "key", "place", "met"])


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows and all possible exact repeats around shared seeds, those that meet within a step linked already.

    Of the rows under one key only those of the first document are left to meet others, so a passage that very many
    documents share sends a row or two for each step instead of one for each document.
    """
    for rows, words, sizes in steps(batches):
        if words.size < PASSAGE:
            continue
        starts = np.cumsum(sizes) - sizes
        shared = np.unique(np.concatenate([start + p.values.to_numpy() for start, p in zip(starts, rows.column("places"))]))
        common = common_runs(words, sizes, shared)
        place, same = repeats_in(words, common)
        near, first, smallest, last = windows_in(words, sizes, common)
        exact = np.arange(place.size + near.size) < place.size
        doc = texts_at(np.concatenate([place, smallest]), sizes)
        key = np.concatenate([same, near])
        first, smallest, last = (np.concatenate([place, p]) - starts[doc] for p in (first, smallest, last))
        window = packed(first, smallest, last)
        # Documents in the order of their ids.
        ids = rows.column("doc")
        rank = np.empty(len(ids), np.int64)
        rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        order = np.lexsort((window, rank[doc], key))
        doc, key, window, exact = doc[order], key[order], window[order], exact[order]
        lead = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1])[: key.size], np.arange(key.size), 0))
        unlinked = doc == doc[lead]
        # Neighbouring rows of one text compress best.
        order = np.lexsort((window, doc))
        key, lead, unlinked = spread(key, doc, ~unlinked)[order], lead[order], unlinked[order]
        columns = [ids.take(pa.array(doc[order])), pa.array(key), pa.array(window[order]), pa.array(exact[order])]
        columns += [ids.take(pa.array(doc[lead], mask=unlinked)), pa.array(window[lead], mask=unlinked)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc", "key", "window", "exact", "source", "source_window"])


def linked_regions(links: list[dict]) -> Iterator[tuple[int, int, int, int]]:
    """Regions ``(first, last, source first, source last)`` of links that overlap in both texts."""
    groups: list[list] = []
    for link in sorted(links, key=lambda x: (x["first"], x["last"])):
        shift = link["smallest"] - link["source_smallest"]
        for group in groups:
            if link["first"] <= group[1] and link["source_first"] <= group[3] and link["source_last"] >= group[2] and abs(shift - group[4]) <= PASSAGE:
                group[1] = max(group[1], link["last"])
                group[2], group[3] = min(group[2], link["source_first"]), max(group[3], link["source_last"])
                group[4] = shift
                break
        else:
            groups.append([link["first"], link["last"], link["source_first"], link["source_last"], shift])
    yield from (tuple(g[:4]) for g in groups)


def shared_passages(own: list[bytes], source: list[bytes]) -> Iterator[tuple[int, int, int, int, float]]:
    """``(first word, last word, source first, source last, similarity)`` of near-identical passages of two texts."""
    width, least = PASSAGE - SHINGLE + 1, SIMILARITY / (1 - SIMILARITY)
    mine, theirs = (list(zip(*(words[i:] for i in range(SHINGLE)))) for words in (own, source))
    places: dict[tuple, int] = {}
    for i, shingle in enumerate(theirs):
        places.setdefault(shingle, i)
    matches = [(i, places[s]) for i, s in enumerate(mine) if s in places]
    # A stretch goes on as far as the shingles found make up for those missed, whichever come first.
    gains = [1 - least * (i - before - 1) for (i, _), (before, _) in zip(matches[1:], matches)]
    scores = np.cumsum([1.0, *gains])
    best_later = np.maximum.accumulate(scores[::-1])
    at, stretches = 0, []
    while at < len(matches):
        end = len(matches) - 1 - int(np.searchsorted(best_later, scores[at] - 1))
        stretches.append(matches[at : end + 1])
        at = end + 1
    while stretches:
        stretch = stretches.pop()
        first, last = stretch[0][0], stretch[-1][0]
        if last - first + 1 < width:
            continue
        # A shingle that the source also has elsewhere doesn't stretch the passage there.
        shift = median_low(i - p for i, p in stretch)
        there = [p for i, p in stretch if abs(i - p - shift) * least <= last - first]
        low, high = min(there), max(there)
        one, other = set(mine[first : last + 1]), set(theirs[low : high + 1])
        similarity = len(one & other) / len(one | other)
        if similarity >= SIMILARITY:
            yield first, last + SHINGLE - 1, low, high + SHINGLE - 1, similarity
        elif len(stretch) > 1:
            # Parts of it may be similar enough: cut at the widest gap.
            cut = max(range(1, len(stretch)), key=lambda j: stretch[j][0] - stretch[j - 1][0])
            stretches += [stretch[:cut], stretch[cut:]]


def exact_passages(
    own: list[bytes], source: list[bytes], places: list[tuple[int, int]], found: list[tuple]
) -> Iterator[tuple[int, int, int, int, float]]:
    """Like ``shared_passages``, the longest exact repeats around ``places`` in both texts that are not in ``found``."""
    reached = -1
    for place, there in sorted(places):
        if place + PASSAGE <= reached + 1:
            # What is known already holds this one, unless it goes on further.
            after = reached + 1 - place
            if reached + 1 >= len(own) or there + after >= len(source) or own[reached + 1] != source[there + after]:
                continue
        if own[place : place + PASSAGE] != source[there : there + PASSAGE]:
            continue
        before, after = 0, PASSAGE
        while before < min(place, there) and own[place - before - 1] == source[there - before - 1]:
            before += 1
        while place + after < len(own) and there + after < len(source) and own[place + after] == source[there + after]:
            after += 1
        first, last = place - before, place + after - 1
        if last > reached and not any(f[0] <= first and last <= f[1] for f in found):
            yield first, last, there - before, there + after - 1, 1.0
        reached = max(reached, last)


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, source, links, text, source_text in zip(*(c for c in batch.columns)):
            own, other = split_words(text), split_words(source_text)
            opened, places, found = [], [], []
            for exact, window, source_window in zip(*(c.to_pylist() for c in links.values.flatten())):
                if exact:
                    places.append((window >> 32, source_window >> 32))
                else:
                    opened.append(dict(zip(LINK, (*unpacked(window), *unpacked(source_window)))))
            for first, last, low, high in linked_regions(opened):
                for a, b, c, d, similarity in shared_passages(own[first : last + SHINGLE], other[low : high + SHINGLE]):
                    found.append((a + first, b + first, c + low, d + low, similarity))
            found += exact_passages(own, other, places, found.copy())
            rows += [(doc.as_py(), a, b, source.as_py(), c, d, similarity) for a, b, c, d, similarity in dict.fromkeys(found)]
        columns = list(zip(*rows)) if rows else [()] * 7
        kinds = [batch.schema.field(0).type, pa.int32(), pa.int32(), batch.schema.field(0).type, pa.int32(), pa.int32(), pa.float64()]
        names = ["doc", "first_word", "last_word", "source", "source_first_word", "source_last_word", "similarity"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each passage of ``PASSAGE`` words or more that nearly repeats one of an earlier document.

    Columns: ``id, first_word, last_word`` of the repeat, ``source_id, source_first_word, source_last_word``
    of the earlier passage, and their ``similarity``.  Earlier means a smaller id.  All words that are part of an
    exact repeat lie in such a passage.  A passage that many documents share is linked to one or a few
    earlier ones, not to each, and a text that equals an earlier one to the first of them only.  Words are counted from 0
    and compared without regard to A-Z case.  Null texts and ids and shorter texts have no passages; of rows
    that share an id, the largest text counts; other columns are left out.
    """
    bound_batches(docs.sparkSession)
    texts = (
        docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
        .groupBy(F.col(id_col).alias("doc"))
        .agg(F.max(F.col(text_col).cast("binary")).alias("text"))
    )
    kind = docs.schema[id_col].dataType
    doc, source = StructField("doc", kind), StructField("source", kind)
    digests = texts.select("doc", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("source"))
    different = texts.join(firsts.select(F.col("source").alias("doc")), "doc", "left_semi")
    seeds = different.mapInArrow(find_seeds, StructType([doc, *StructType.fromDDL("key long, place int, met boolean").fields]))
    same = Window.partitionBy("key")
    shared = (
        seeds.withColumn("met", F.col("met") | (F.min("doc").over(same) < F.max("doc").over(same)))
        .where("met")
        .groupBy("doc")
        .agg(F.collect_set("place").alias("places"))
    )
    schema = StructType([doc, *StructType.fromDDL("key long, window long, exact boolean").fields, source, StructField("source_window", LongType())])
    earliest = Window.partitionBy("key").orderBy("doc", "window").rowsBetween(Window.unboundedPreceding, 0)
    repeats = texts.join(shared, "doc").mapInArrow(find_repeats, schema)
    links = (
        repeats.withColumn("lead", F.first(F.struct("doc", "window")).over(earliest))
        .withColumns({"source": F.coalesce("source", "lead.doc"), "source_window": F.coalesce("source_window", "lead.window")})
        .where(F.col("doc") > F.col("source"))
    )
    pairs = links.groupBy("doc", "source").agg(
        F.sort_array(F.collect_set(F.struct("exact", "window", "source_window"))).alias("links")
    )
    # Of exact repeats that start one word after the other in both texts, the first leads to all.
    follows = "links[i - 1].exact and x.window - links[i - 1].window = 1L << 32 and x.source_window - links[i - 1].source_window = 1L << 32"
    pairs = pairs.withColumn("links", F.expr(f"filter(links, (x, i) -> i = 0 or not ({follows}))"))
    source_texts = texts.select(F.col("doc").alias("source"), F.col("text").alias("source_text"))
    ready = pairs.join(texts, "doc").join(source_texts, "source").select("doc", "source", "links", "text", "source_text")
    numbers = "first_word int, last_word int", "source_first_word int, source_last_word int, similarity double"
    one, other = (StructType.fromDDL(n).fields for n in numbers)
    found = ready.mapInArrow(verify, StructType([doc, *one, source, *other]))
    count = F.size(F.array_remove(F.split(F.col("text").cast("string"), r"[ \t\n\x0B\f\r]+"), ""))
    copies = (
        digests.join(firsts, "digest")
        .where(F.col("doc") > F.col("source"))
        .join(texts.select("doc", count.alias("count")).where(F.col("count") >= PASSAGE), "doc")
    )
    start, end = F.lit(0), F.col("count") - 1
    found = found.unionByName(
        copies.select(
            "doc", start.alias("first_word"), end.alias("last_word"),
            "source", start.alias("source_first_word"), end.alias("source_last_word"), F.lit(1.0).alias("similarity"),
        )
    )
    return found.withColumnsRenamed({"doc": id_col, "source": f"source_{id_col}"})
