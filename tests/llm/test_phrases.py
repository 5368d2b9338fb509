"""Phrase mining against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forgeline.llm import phrases as module
from forgeline.llm.phrases import LONGEST, MAP_BITS, collocations, count_phrases, equal_groups, point_to_suffixes, table_map


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    total, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        plain = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", plain):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, LONGEST + 1) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {
        (p[0], *p[i : i + k])
        for p, a in phrases.items()
        for k in range(2, len(p) - 1)
        for i in range(1, len(p) - k + 1)
        if a >= phrases[(p[0], *p[i : i + k])]
    }
    found = {lang: [] for lang in total}
    for (lang, *words), a in phrases.items():
        if (lang, *words) not in inside:
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, best in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)
    }


@pytest.mark.parametrize("for_one_task", [module.SORTED, 20])
def test_equals_counts_of_every_phrase(spark, monkeypatch, for_one_task):
    # With few suffixes for a task, there are many tasks and common pairs are split.
    monkeypatch.setattr(module, "SORTED", for_one_task)
    dice = random.Random(3)
    words = ["The", "the", "of", "é", "É", "x#1", "\x00", "a", "longer-word"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ". ", "\n", "\r\n", " "]
    texts = ["".join(dice.choice(words) + dice.choice(ends) for _ in range(dice.randrange(60))) for _ in range(150)]
    rows = [(dice.choice(["en", "fr", None, "und"]), t) for t in texts]
    rows += [("en", "one two three four five six " * 40)] * 2 + [("de", None), ("de", ""), ("es", " .,\n")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, key int").repartition(4)
    for top in (2000, 7):
        assert {tuple(r) for r in collocations(docs, least=6, top=top).collect()} == expected(rows, 6, top)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([("en", "so few words")], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_rare_phrases_of_frequent_pairs_are_not_sorted(spark):
    # 40 words in random order: each pair comes about 125 times, each three words about 3 times.
    dice = random.Random(9)
    texts = [" ".join(f"w{dice.randrange(40)}" for _ in range(2000)) for _ in range(100)] + ["one two three four. " * 150]
    batches = [pa.record_batch({"lang": ["en"] * len(texts), "text": pa.array([t.encode() for t in texts])})]
    every = np.ones(2**MAP_BITS, bool)
    counts = pa.Table.from_batches(count_phrases(iter(batches), every, every, 22))
    table = table_map(spark.createDataFrame(counts), 100, 22)
    sent = pa.Table.from_batches(point_to_suffixes(iter(batches), every, every, table))
    # What starts at "one" and at "two".
    assert sent["n"].to_pylist() == [150, 150]
    assert sorted(sum(row[f"w{i}"] != 0 for i in range(LONGEST)) for row in sent.to_pylist()) == [3, 4]


def test_quicksort_counts_beginnings():
    dice = np.random.default_rng(5)
    suffixes = dice.integers(-3, 4, (LONGEST, 3000))
    suffixes[3:][:, suffixes[2] == 0] = 0
    suffixes[4][suffixes[3] == 0] = 0
    suffixes[:2][suffixes[:2] == 0] = 5
    n = dice.integers(1, 4, 3000)
    counts = Counter()
    for row, times in zip(suffixes.T.tolist(), n.tolist()):
        for length in range(1, LONGEST + 1):
            if row[length - 1]:
                counts[tuple(row[:length])] += times
    for least, whole in ((1, 1), (20, 1), (200, 3)):
        found = {
            tuple(suffixes[:length, at].tolist()): count
            for pointers, length, sums in equal_groups(suffixes, n, least, whole)
            for at, count in zip(pointers.tolist(), sums.tolist())
        }
        assert found == {p: c for p, c in counts.items() if c >= least or len(p) < whole}
