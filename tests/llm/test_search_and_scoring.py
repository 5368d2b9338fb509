"""Nearest neighbours and the class-based language model against brute-force versions."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgeline.llm import class_ngrams, top_k


def brute_force_nearest(rows, is_query, k):
    vectors = {}
    for i, vector in rows:
        if i is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        scaled = [math.floor(1024 * x) for x in vector]
        vectors[i] = max(vectors.get(i, scaled), scaled)
    found = []
    for query in filter(is_query, vectors):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query]
        found += [(query, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [16, 1000])
def test_nearest_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.integers(-3, 4, 6) / 4]) for i in range(150)]
    rows += [(7, rows[7][1]), (200, None), (300, [float("nan")] * 6), (400, [None, 1.0]), (500, [0.0] * 6), (600, [1.0]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got = top_k.nearest(table, F.col("vec_id") % 50 == 0, k=5).collect()
    assert sorted(map(tuple, got)) == brute_force_nearest(rows, lambda i: i % 50 == 0, 5)


def test_nearest_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k.nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert top_k.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_exchange_finds_words_that_share_contexts():
    # Words 0-3 alternate with words 4-7; one of each four starts in the wrong class.
    after = np.zeros((10, 4))
    classes = np.array([0, 0, 0, 1, 1, 1, 1, 0, 2, 3])
    for _ in range(6):
        after[:], before = 0, np.zeros((10, 4))
        for a in range(4):
            for b in range(4, 8):
                for x, y in ((a, b), (b, a)):
                    after[x, classes[y]] += 5
                    before[y, classes[x]] += 5
        classes = class_ngrams.exchange(classes, before, after)
    assert len(set(classes[:4])) == len(set(classes[4:8])) == 1 and classes[0] != classes[4]


def test_scores_count_whole_texts_and_beat_the_base_on_held_out_ones(spark):
    random = np.random.default_rng(5)
    # Two made-up languages that share no words.
    languages = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    texts = [(i, " ".join(random.choice(languages[i % 2], 60))) for i in range(200)]
    texts += [(500, None), (501, ""), (502, "unseen WORDS a1"), (502, "\t A1\n")]
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n", F.lit("clash"))
    got = class_ngrams.score_texts(rows, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(t for i, text in texts if not held(i) for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    expected = [
        (i, held(i), len(tokens(x)), sum(t in counts for t in tokens(x)), total,
         round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens(x)), 6))
        for i, x in texts
    ]
    assert sorted((*r[:5], round(r.base_score, 6)) for r in got) == sorted(expected)
    unheard = [r for r in got if r.held_out and r.doc_id < 500]
    assert sum(r.score for r in unheard) > sum(r.base_score for r in unheard) + 0.2 * sum(r.n_tokens for r in unheard)


def test_repeated_words_have_learned_classes_however_large_the_corpus(spark, monkeypatch):
    random = np.random.default_rng(6)
    # Made-up texts where words of two kinds take turns; all but four words are too rare to move in the rounds.
    kinds = [[f"{c}{i}" for i in range(102)] for c in "ab"]
    shares = np.array([0.25, 0.25] + [0.005] * 100)
    texts = [(i, " ".join(random.choice(kinds[(i + n) % 2], p=shares) for n in range(60))) for i in range(300)]
    monkeypatch.setattr(class_ngrams, "MOVING", 20)
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = [r for r in class_ngrams.score_texts(rows, F.col("doc_id") % 5 == 1).collect() if r.held_out]
    # Knowing whose turn it is halves the choice: log10(2) a word.
    assert sum(r.score - r.base_score for r in got) > 0.27 * sum(r.n_tokens for r in got)


def test_scores_of_an_empty_table_and_without_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert class_ngrams.score_texts(rows.limit(0), F.lit(False)).count() == 0
    (only,) = class_ngrams.score_texts(rows, F.lit(True)).collect()
    assert (only.n_tokens, only.n_known, only.train_tokens) == (3, 0, 0)
    assert only.base_score == pytest.approx(0)
