"""The table manifest against one built with plain loops."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from forgeline.llm.manifest import FANOUT, verify_rows

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, digest string, tree int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields) -> str:
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def levels_over(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + FANOUT]) for i in range(0, len(levels[-1]), FANOUT)])
    return levels


def climb(levels: list[list[str]], at: int, own: str) -> tuple[list[str], str]:
    siblings = []
    for level in levels[:-1]:
        start = at // FANOUT * FANOUT
        before, after = level[start:at], level[at + 1 : start + FANOUT]
        siblings += before + after
        own, at = digest(*before, own, *after), at // FANOUT
    return siblings, own


def expected(rows: list[tuple]) -> list[tuple]:
    """What ``verify_rows`` gives when all texts arrive in lower case."""
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0], leaf_of(*r[:3]))) for n in names]
    trees = [levels_over([leaf_of(*r[:3]) for r in g]) for g in groups]
    last = levels_over([t[-1][0] for t in trees])
    found = []
    for number, (group, tree) in enumerate(zip(groups, trees)):
        for at, (doc, source, text, *_) in enumerate(group):
            siblings, own = climb(tree, at, leaf_of(doc, source, text and text.lower()))
            further, own = climb(last, number, own)
            root = last[-1][0]
            found.append((doc, tree[0][at], tree[-1][0], root, digest(*siblings, *further), own, own == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("sizes", [[1], [FANOUT + 1], [1, 1], [1, 2, FANOUT, FANOUT + 1, 300, 40], [2] * (FANOUT + 2)])
def test_equals_plain_loops(spark, sizes):
    dice = random.Random(len(sizes))
    names = [None, "", "é", "b", "a/1", "B", *(f"s{i}" for i in range(FANOUT))]
    rows = [
        (dice.randrange(10**6), names[s], dice.choice([None, "", "Same", "same", f"é {i}", f"Text {i}"]), "x", 1)
        for s, size in enumerate(sizes)
        for i in range(size)
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, verify_rows(table, FIELDS, {"text": F.lower("text")}).collect()), key=repr) == expected(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(7, "a", "One", "", 0)] * 3 + [(None, "a", "Two", "", 0), (7, "a", "zero", "", 0)]
    found = verify_rows(spark.createDataFrame(rows, SCHEMA), FIELDS, {"text": F.lower("text")}).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)
    assert verify_rows(spark.createDataFrame([], SCHEMA), FIELDS, {}).collect() == []
