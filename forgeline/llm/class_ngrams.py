"""Score texts with a class-based bigram language model whose classes are learned by exchange.

A word depends on the class of the word before it:

    P(word | before) = P(class(word) | class(before)) * P(word | class(word))

Exchange clustering finds the classes: starting from a plain deal, words move to
the class that raises the likelihood of the training text most.  Every round
counts anew, over the whole corpus, which classes each word follows and precedes.

The words that move in these rounds are those with at least one in ``MOVING`` of
all training tokens, so there are at most ``MOVING`` of them whatever the corpus
holds, and what a round collects has a fixed size.  Every other word seen more
than once then joins the class that fits its neighbours best.  Those words, their
neighbours and their classes are tables that never leave the cluster, keyed by a
64-bit hash of the word; only the class transitions are sent to them.

Words seen once and unseen ones form a class of their own; they are skipped as
context, so the class of the last repeated word still tells what comes next.

Class transitions are smoothed towards the classes' shares, rare words by half a
count each with one more share for all unseen words; the probabilities of all
words and one unseen word sum to one after any context.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from forgeline.llm.batches import bound_batches
from forgeline.session import run_folder

MOVING = 2**18
CLASSES = 32
ROUNDS = 10
#: Words that are evaluated together before the class counts follow.
BATCH = 256
#: Weight of the classes' shares in the transition probabilities, in tokens.
PRIOR = 10.0
#: Words whose class counts are summed and sent as one row.
SLICE = 4096
#: Different words that a task counts before it passes them on.
COUNTED = 200_000


def words_of(text: pa.Scalar) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case; none for null."""
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def word_key(word: bytes) -> int:
    """A signed 64-bit hash."""
    value = xxhash.xxh64_intdigest(word)
    return value - 2**64 if value >= 2**63 else value


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = list(counts)
        keys = pa.array(list(map(word_key, words)), pa.int64())
        out = [keys, pa.array(words, pa.binary()), pa.array(counts.values(), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(out, names=["key", "word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text))
            if len(counts) > COUNTED:
                yield counted()
    yield counted()


class Coder:
    """Numbers a text's words: frequent ones by rank, then one number for all others and one for the end."""

    def __init__(self, frequent: list[bytes]):
        self.numbers = {w: i for i, w in enumerate(frequent)}
        self.other, self.end = len(frequent), len(frequent) + 1

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            codes, others = [], []
            for text in batch.column(2):
                words = words_of(text)
                own = [self.numbers.get(w, self.other) for w in words]
                codes.append(np.array([*own, self.end], "<i4").tobytes())
                others.append([word_key(w) for w, i in zip(words, own) if i == self.other])
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(others, pa.list_(pa.int64()))],
                names=["row", "id", "held_out", "codes", "others"],
            )


def contexts_before(codes: np.ndarray, other: int, end: int) -> np.ndarray:
    """For each token, the last frequent word before it; the end mark at the start of a text."""
    at = np.where(codes != other, np.arange(codes.size), -1)
    last = np.append(-1, np.maximum.accumulate(at)[:-1])
    return np.where(last >= 0, codes[last], end)


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def joining_gains(before: np.ndarray, after: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """How much the likelihood rises if words (see ``exchange``) are added to each class."""
    free, gain = pairs.shape[0] - 2, 0.0
    for counts, table in ((after, pairs[:free]), (before, pairs[:, :free].T)):
        sums, all_of = counts.sum(axis=1), table.sum(axis=1)
        gain = gain + (xlogx(table + counts[:, None]) - xlogx(table)).sum(axis=2) - xlogx(all_of + sums[:, None]) + xlogx(all_of)
    return gain


def exchange(classes: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One pass over the frequent words, each moving to its best class; returns the new classes.

    ``before[w, c]`` counts the tokens of word w after class c, ``after[w, c]`` the tokens of class c after w.
    The last two words and classes (all other words, and the end) stay as they are.
    """
    classes, total = classes.copy(), before.shape[1]
    free = total - 2
    pairs = np.zeros((total, total))
    np.add.at(pairs, classes, after)
    for start in range(0, classes.size - 2, BATCH):
        words = np.arange(start, min(start + BATCH, classes.size - 2))
        own, here = classes[words], np.arange(words.size)
        gain = joining_gains(before[words], after[words], pairs)
        for counts, table in ((after[words], pairs[:free]), (before[words], pairs[:, :free].T)):
            sums, all_of = counts.sum(axis=1), table.sum(axis=1)
            # In its own class a word is counted already: what it adds is what would go with it.
            without, rest = np.maximum(table[own] - counts, 0), np.maximum(all_of[own] - sums, 0)
            stay = (xlogx(table[own]) - xlogx(without)).sum(axis=1) - xlogx(all_of[own]) + xlogx(rest)
            moved = (xlogx(table[own] + counts) - xlogx(table[own])).sum(axis=1) - xlogx(all_of[own] + sums) + xlogx(all_of[own])
            gain[here, own] += stay - moved
        best = gain.argmax(axis=1)
        moving = np.flatnonzero(gain[here, best] > gain[here, own] + 1e-9)
        for i in moving.tolist():
            word, old, new = words[i], own[i], best[i]
            pairs[old] -= after[word]
            pairs[new] += after[word]
            pairs[:, old] -= before[word]
            pairs[:, new] += before[word]
            classes[word] = new
        np.maximum(pairs, 0, out=pairs)
    return classes


def count_contexts(coded: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``before`` and ``after`` (see ``exchange``) over all training texts."""
    words, total = classes.size, int(classes.max()) + 1
    sent = coded.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, counts = sent.value, np.zeros((words, 2, total), np.int64)
        flat = counts.reshape(-1)
        for batch in batches:
            for text in batch.column(0):
                codes = np.frombuffer(text.as_buffer(), "<i4").astype(np.int64)
                context = contexts_before(codes, words - 2, words - 1)
                np.add.at(flat, 2 * total * codes + of[context], 1)
                np.add.at(flat, 2 * total * context + total + of[codes], 1)
        for start in range(0, words, SLICE):
            part = counts[start : start + SLICE]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([part.tobytes()], pa.binary())], names=["start", "counts"])

    parts = coded.where(~F.col("held_out")).select("codes").mapInArrow(run, "start long, counts binary").rdd
    # Summed where they meet: whatever the number of tasks, one array for each slice comes back.
    counts = np.zeros((words, 2, total))
    for start, summed in parts.map(lambda r: (r.start, np.frombuffer(r.counts, np.int64))).reduceByKey(np.add).collect():
        counts[start : start + SLICE] = summed.reshape(-1, 2, total)
    return counts[:, 0], counts[:, 1]


def learn_classes(coded: DataFrame, frequent: int, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """The class of each frequent word, and how often one class follows another.

    Rounds end when the likelihood of the training text no longer rises.
    """
    own = np.append(np.arange(frequent) % classes, [classes, classes + 1])
    best, found = -math.inf, None
    for _ in range(ROUNDS):
        before, after = count_contexts(coded, own)
        pairs = np.zeros((classes + 2, classes + 2))
        np.add.at(pairs, own, after)
        likelihood = float(xlogx(pairs).sum() - xlogx(pairs.sum(axis=0)).sum() - xlogx(pairs.sum(axis=1)).sum())
        if found is not None and likelihood <= best + 1e-4 * abs(best):
            return found if likelihood <= best else (own, pairs)
        best, found = likelihood, (own, pairs)
        own = exchange(own, before, after)
    return found


def place_words(coded: DataFrame, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``key, n, class`` of all training words that are not frequent; those seen once are in the class after the learned ones."""
    other, end, total = classes.size - 2, classes.size - 1, pairs.shape[0]
    sent = coded.sparkSession.sparkContext.broadcast((classes, pairs))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = sent.value[0]
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch.column(0):
                codes = np.frombuffer(text.as_buffer(), "<i4")
                rare = np.flatnonzero(codes == other)
                following = np.minimum.accumulate(np.where(codes != other, np.arange(codes.size), codes.size)[::-1])[::-1]
                found.append(of[contexts_before(codes, other, end)[rare]] * total + of[codes[following[rare]]])
            keys = batch.column(1).flatten()
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.concatenate(found), pa.int32())], names=["key", "between"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value[1]
        # An empty class would draw all of them at once, whatever their neighbours.
        used = table[:, : total - 2].sum(axis=0) > 0
        for batch in batches:
            lists = batch.column(1)
            between, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            starts, best = np.cumsum(sizes) - sizes, np.full(sizes.size, total - 2)
            repeated = np.flatnonzero(sizes > 1)
            for at in range(0, repeated.size, BATCH):
                words = repeated[at : at + BATCH]
                tokens = np.concatenate([between[starts[w] : starts[w] + sizes[w]] for w in words])
                word, counts = np.repeat(np.arange(words.size), sizes[words]), np.zeros((2, words.size, total))
                np.add.at(counts[0], (word, tokens // total), 1)
                np.add.at(counts[1], (word, tokens % total), 1)
                best[words] = np.where(used, joining_gains(*counts, table), -np.inf).argmax(axis=1)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(best, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "class"])

    training = coded.where(~F.col("held_out")).select("codes", "others")
    lists = training.mapInArrow(neighbours, "key long, between int").groupBy("key").agg(F.collect_list("between").alias("between"))
    return lists.mapInArrow(place, "key long, n long, class int")


def sum_coded(classes: np.ndarray, base: np.ndarray, shares: np.ndarray):
    """Sums over the frequent words and the end of each text, and the classes of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch.column(3):
                codes = np.frombuffer(text.as_buffer(), "<i4")
                rare = int((codes == classes.size - 2).sum())
                sums.append((codes.size, rare, float(base[codes].sum()), float(shares[codes].sum()), classes[codes].astype(np.uint8).tobytes()))
            columns = [pa.array(c) for c in zip(*sums)]
            names = ["row", "id", "held_out", "n", "rare", "base", "model", "classes"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=names)

    return run


def fill_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the classes of words that are not frequent, in the last column, where they belong in the text."""
    for batch in batches:
        filled = []
        for text, placed in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
            classes = np.frombuffer(text.as_buffer(), np.uint8).copy()
            if placed.is_valid and len(placed):
                places, own = np.divmod(placed.values.to_numpy(), CLASSES)
                classes[np.flatnonzero(classes == CLASSES)[places]] = own
            filled.append(classes.tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(filled, pa.binary())], names=batch.schema.names[:-1])


def count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros((CLASSES + 2, CLASSES + 2), np.int64)
    for batch in batches:
        for text in batch.column(0):
            classes = np.frombuffer(text.as_buffer(), np.uint8)
            np.add.at(pairs, (contexts_before(classes, CLASSES, CLASSES + 1), classes), 1)
    yield pa.RecordBatch.from_arrays([pa.array([pairs.tobytes()], pa.binary())], names=["counts"])


def add_transitions(steps: np.ndarray):
    """Adds the transitions between all words of a text, in the last column, to its score in the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch.column(batch.num_columns - 1):
                classes = np.frombuffer(text.as_buffer(), np.uint8)
                sums.append(float(steps[contexts_before(classes, CLASSES, CLASSES + 1), classes].sum()))
            score = batch.column(batch.num_columns - 2).to_numpy() + np.array(sums)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(score)], names=batch.schema.names[:-1])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from the rows where ``held_out`` is false or null.  ``score`` is its log10 probability
    of the text and its end, ``base_score`` that of the words' own smoothed shares.  A null or empty text
    consists of its end.  Rows may repeat ids; other columns are left out.
    """
    spark, folder = bound_batches(docs.sparkSession), run_folder(docs.sparkSession, "class_ngrams")
    held = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), held.alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counted = training.mapInArrow(count_words, "key long, word binary, n long")
    counted.groupBy("key").agg(F.first("word").alias("word"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    texts = training.count()
    seen, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, kinds = tokens + texts, seen + bool(texts)
    frequent = counts.where(F.col("n") >= max(total / MOVING, 2)).select("word", "n").toArrow()
    frequent = sorted(zip(frequent["n"].to_pylist(), frequent["word"].to_pylist()), key=lambda w: (-w[0], w[1]))
    number, other, end = np.array([n for n, _ in frequent], np.float64), len(frequent), len(frequent) + 1

    schema = [StructField("id", docs.schema[id_col].dataType), StructField("held_out", BooleanType())]
    coder = spark.sparkContext.broadcast(Coder([word for _, word in frequent]))
    coded_schema = StructType.fromDDL("row long, codes binary, others array<long>").fields
    rows.mapInArrow(lambda batches: coder.value(batches), StructType([coded_schema[0], *schema, *coded_schema[1:]])).write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/coded")
    coded = spark.read.parquet(f"{folder}/coded")

    missing = total + 0.5 * (kinds + 1)
    classes, pairs = learn_classes(coded, other) if texts else (np.array([CLASSES, CLASSES + 1]), np.zeros((CLASSES + 2, CLASSES + 2)))
    place_words(coded, classes, pairs).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    base = np.append(np.log10((number + 0.5) / missing), [0.0, math.log10((texts + 0.5) / missing)])
    sent = spark.sparkContext.broadcast((classes, base, np.append(np.log10(number), [0.0, 0.0])))
    sums = StructType.fromDDL("row long, n long, rare long, base double, model double, classes binary").fields
    summed = coded.select("row", "id", "held_out", "codes").mapInArrow(
        lambda batches: sum_coded(*sent.value)(batches), StructType([sums[0], *schema, *sums[1:]])
    )
    smoothed, learned = F.log10(F.coalesce("n", F.lit(0)) + 0.5), F.col("class") < CLASSES
    others = (
        coded.select("row", F.posexplode("others").alias("place", "key"))
        .join(placed, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(smoothed).alias("logs"),
            F.sum(F.when(learned, F.log10("n")).otherwise(smoothed)).alias("shares"),
            F.count("n").alias("known"),
            F.collect_list(F.when(learned, F.col("place").cast("long") * CLASSES + F.col("class"))).alias("placed"),
        )
    )
    joined = summed.join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        F.col("n").alias("n_tokens"),
        (F.col("n") - F.col("rare") - (0 if texts else 1) + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("rare") * math.log10(missing)).alias("base_score"),
        (F.col("model") + F.coalesce("shares", F.lit(0.0))).alias("score"),
        "classes",
        "placed",
    )
    joined.mapInArrow(fill_classes, joined.drop("placed").schema).write.option("compression", "zstd").parquet(f"{folder}/classed")
    classed = spark.read.parquet(f"{folder}/classed")

    parts = classed.where(~F.col("held_out")).select("classes").mapInArrow(count_transitions, "counts binary").rdd
    if texts:
        pairs = parts.map(lambda r: np.frombuffer(r.counts, np.int64)).treeReduce(np.add).reshape(pairs.shape).astype(np.float64)
        of_class = pairs.sum(axis=0)
        shares = (of_class + 1) / (of_class.sum() + of_class.size)
        steps = np.log10((pairs + PRIOR * shares) / (pairs.sum(axis=1, keepdims=True) + PRIOR))
        # A word's share of its class; of words seen once there are as many as tokens, and one more stands for the unseen.
        once = of_class[CLASSES]
        steps -= np.log10([*np.maximum(of_class[:CLASSES], 1), once + 0.5 * (once + 1), 1])
    else:
        steps = np.full(pairs.shape, math.log10(0.5))
        steps[:, CLASSES] -= math.log10(0.5)
    return classed.mapInArrow(add_transitions(steps), classed.drop("classes").schema)
