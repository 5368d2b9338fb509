"""Quality verdicts: plain counts against regular expressions, and texts unlike the trusted ones go."""

from __future__ import annotations

import random
import re
from collections import Counter

from forgeline.llm.quality import COUNTS, judge_quality

SCHEMA = "doc_id long, text string, n_words string, good int"
WORDS = [f"{a}{b}" for a in ("ba", "ne", "so", "té") for b in ("ra", "lo", "mi", "du", "ke")]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def prose(dice: random.Random, words=WORDS) -> str:
    return " ".join(dice.choice(words) + dice.choice(["", "", ",", ".\n"]) for _ in range(dice.randrange(40, 200)))


def test_counts_and_verdicts(spark):
    dice = random.Random(11)
    good = {i: prose(dice) for i in range(300)}
    junk = {1000 + i: prose(dice, [w.upper() + "!!" for w in WORDS] + ["###", "$$$"]) for i in range(60)}
    odd = [None, "", " \n\x0b", "a b c d e " * 9, "x\n\nx\n x\nx", "é é " * 12, "w " * 50_000, "one two three four five six seven eight nine ten"]
    rows = [*good.items(), *junk.items(), *enumerate(odd, 5000), (5001, ""), (None, prose(dice))]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(3)
    trusted = spark.createDataFrame([(i,) for i in range(200)] * 2 + [(None,), (777_777,)], "doc_id long")
    found = judge_quality(docs, trusted).collect()
    assert Counter((r.doc_id, *(r[c] for c in COUNTS), r.base_failed) for r in found) == Counter((i, *plain_counts(t)) for i, t in rows)
    kept = Counter(r.doc_id for r in found if r.kept)
    assert not any(r.kept and r.base_failed for r in found)
    assert not kept.keys() & junk.keys()
    assert len(kept.keys() & set(range(200, 300))) >= 90


def test_without_trusted_documents_only_plain_rules_count(spark):
    docs = spark.createDataFrame([(1, "too short", "", 0), (2, " ".join(WORDS), "", 0)], SCHEMA)
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id: r.kept for r in judge_quality(docs, nobody).collect()} == {1: False, 2: True}
    assert judge_quality(docs.limit(0), nobody).collect() == []
