"""Keep the documents that read like a trusted sample rather than like the raw corpus.

The words and pairs of neighbouring words of a text fall into a fixed number of
buckets by hash.  How often the trusted documents and how often all documents
fill each bucket gives two multinomial models.  A text's score is the logarithm
of how much more likely the trusted one makes it, for each word and pair, so its
length doesn't matter.  Texts that score lower than nearly all trusted ones go,
whatever their number; some trusted documents are not learned from, to see how
low unknown ones of their kind score.

Besides, plain counts of words, symbols, repeated lines and repeated phrases come
with each document, and texts that are very short or mostly repeat themselves
are left out by them alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forgeline.llm.batches import bound_batches
from forgeline.session import run_folder

BUCKETS = 2**16
#: The share of trusted documents that may score too low to be kept.
LOST = 0.01
#: The trusted documents that are learned from are about so many at most, chosen by a hash of their id.
LEARNED = 2**17
#: One in so many trusted documents, by the checksum of the id, sets the threshold and is not learned from.
SET_ASIDE = 4
#: Steps of the threshold for each unit of the score.
STEPS = 1000
#: Texts need so many words, and at most this percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
#: Different words whose hashes a task keeps, and words that one step handles together.
KEPT, STEP = 400_000, 1_000_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class WordHashes(dict):
    """64-bit hashes of words, kept for the next time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def buckets_of(texts: list[list[bytes]], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """``text, bucket`` of each word and each pair of neighbours of several texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter((known[w] for t in texts for w in t), np.uint64, int(sizes.sum()))
    text = np.repeat(np.arange(sizes.size), sizes)
    pairs = (words[:-1] ^ words[:-1] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    within = text[:-1] == text[1:]
    hashes = np.concatenate([words, pairs[within]]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([text, text[:-1][within]]), (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of about ``STEP`` bytes, with their texts (the last column; null is empty)."""
    for batch in batches:
        start, texts, size = 0, [], 0
        for row, text in enumerate(batch.column(batch.num_columns - 1), 1):
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= STEP * 4 or row == batch.num_rows:
                yield batch.slice(start, row - start), texts
                start, texts, size = row, [], 0


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often trusted texts and all texts of a task fill each bucket."""
    known, counts = WordHashes(), np.zeros((2, BUCKETS), np.int64)
    for rows, texts in in_steps(batches):
        text, bucket = buckets_of([t.split() for t in texts], known)
        trusted = rows.column(0).to_numpy(zero_copy_only=False).astype(bool)
        counts[0] += np.bincount(bucket[trusted[text]], minlength=BUCKETS)
        counts[1] += np.bincount(bucket, minlength=BUCKETS)
    filled = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (filled, *counts[:, filled])], names=["bucket", "trusted", "n"])


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def plain_counts(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """The values of ``COUNTS``."""
    spaces = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(text.decode()) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def score_texts(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for rows, texts in in_steps(batches):
        split = [t.split() for t in texts]
        text, bucket = buckets_of(split, known)
        sums = np.bincount(text, ratios[bucket], len(texts)) / np.maximum(np.bincount(text, minlength=len(texts)), 1)
        counts = zip(*map(plain_counts, texts, split))
        columns = [rows.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", *COUNTS, "ratio"])


def log_ratios(counts: DataFrame) -> np.ndarray:
    """For each bucket, how much likelier the trusted documents fill it than all documents do; each count is half a one more."""
    rows, found = counts.toArrow(), np.zeros((2, BUCKETS))
    for into, column in zip(found, ("trusted", "n")):
        into[rows["bucket"].to_numpy()] = rows[column].to_numpy()
    found += 0.5
    trusted, everything = np.log(found / found.sum(axis=1, keepdims=True))
    return trusted - everything


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the plain ``COUNTS``, ``base_failed``, ``ratio`` and ``kept`` for every row.

    ``trusted`` holds the ids of documents known to be good.  ``ratio`` is the mean log-likelihood ratio; the
    least one that is kept leaves out ``LOST`` of the trusted documents set aside that pass the plain rules.
    Without any such document only the plain rules count.  A null text has no words.  Rows may repeat ids; other columns are
    left out.
    """
    spark, folder = bound_batches(docs.sparkSession), run_folder(docs.sparkSession, "quality")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    good = trusted.select(F.col(id_col).alias("good")).distinct()
    aside = F.crc32(F.col("good").cast("string")) % SET_ASIDE == 0
    share = min(LEARNED / max(good.count(), 1), 1.0)
    chosen = good.where(~aside & (F.pmod(F.xxhash64("good"), F.lit(2**30)) < int(share * 2**30)))
    # A few megabytes of ids at most, so the texts stay where they are.
    flagged = rows.join(F.broadcast(chosen), F.col("id") == F.col("good"), "left").select(F.col("good").isNotNull().alias("trusted"), "text")
    counts = flagged.mapInArrow(count_buckets, "bucket long, trusted long, n long")
    # One row for each bucket at most.
    sent = spark.sparkContext.broadcast(log_ratios(counts.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("n").alias("n"))))

    schema = [StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS) + ", ratio double").fields]
    rows.mapInArrow(lambda b: score_texts(b, sent.value), StructType(schema)).write.parquet(f"{folder}/scores")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    scores = spark.read.parquet(f"{folder}/scores").withColumn("base_failed", failed)

    step = F.floor(F.col("ratio") * STEPS).alias("step")
    passing = scores.where(~F.col("base_failed")).join(good.where(aside), F.col("id") == F.col("good"), "left_semi")
    # Log ratios of counts span a few dozen units, so there are few steps.
    steps = sorted(tuple(r) for r in passing.groupBy(step).count().collect())
    below = np.cumsum([n for _, n in steps])
    least = steps[int(np.searchsorted(below, LOST * below[-1], "right"))][0] / STEPS if steps else -np.inf
    kept = ~F.col("base_failed") & (F.col("ratio") >= F.lit(float(least)))
    return scores.select(F.col("id").alias(id_col), *COUNTS, "base_failed", "ratio", kept.alias("kept"))
