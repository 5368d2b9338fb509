"""Keyed tables: stopped merges, growing bucket counts, added versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgeline.operators import merge
from forgeline.operators.merge import KeyedTable
from forgeline.operators.versions import VersionedTable

SCHEMA = "k long, v string"


def contents(table: KeyedTable) -> dict:
    rows = table.read().collect()
    assert len({r.k for r in rows}) == len(rows)
    return {r.k: r.v for r in rows}


def test_a_stopped_merge_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", buckets=4).create(spark.createDataFrame([(i, "old") for i in range(20)], SCHEMA))
    upserts = spark.createDataFrame([(3, "new"), (50, "new")], SCHEMA)
    deletes = spark.createDataFrame([(i,) for i in range(10, 20)], "k long")

    def stop(*args, **kwargs):
        raise OSError("stopped")

    for step in ("write", "commit"):
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(VersionedTable, step, stop)
            table.merge(upserts, deletes)
        assert contents(table) == {i: "old" for i in range(20)}
    table.merge(upserts, deletes)
    assert contents(table) == {i: "old" for i in range(10)} | {3: "new", 50: "new"}
    assert not list((tmp_path / "t/changes").iterdir())


def test_a_second_writer_is_noticed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", buckets=1).create(spark.createDataFrame([(1, "a")], SCHEMA))
    version = table.files.current()
    table.merge(spark.createDataFrame([(1, "b")], SCHEMA))
    with pytest.raises(RuntimeError):
        table.files.commit(version.schema, version.parts, version.notes, after=version.number)
    assert contents(table) == {1: "b"}


def test_buckets_split_as_the_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "BUCKET_ROWS", 25)
    table = KeyedTable(spark, str(tmp_path / "t"), "k", buckets=2).create(spark.createDataFrame([(i, "old") for i in range(400)], SCHEMA))
    before = set(table.files.current().parts)
    table.merge(spark.createDataFrame([(7, "new")], SCHEMA))
    version = table.files.current()
    assert version.notes["buckets"] == 16 and len(before & set(version.parts)) == 1
    assert contents(table) == {i: "old" for i in range(400)} | {7: "new"}
    table.merge(spark.range(400).select(F.col("id").alias("k"), F.lit("newer").alias("v")))
    assert max(p.rows for p in table.files.current().parts) < 60
    assert contents(table) == {i: "newer" for i in range(400)}
    assert {r.k for r in table.lookup(spark.createDataFrame([(5,), (999,)], "k long")).collect()} == {5}


def test_added_versions_leave_old_files_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", buckets=4, newest=[F.col("v").desc()])
    table.create(spark.createDataFrame([(i, "b") for i in range(20)], SCHEMA))
    before = table.files.current().parts
    for _ in range(2):
        table.append(spark.createDataFrame([(1, "a"), (2, "c"), (30, "a")], SCHEMA))
    assert table.files.current().parts[: len(before)] == before and table.added_rows() == (6, 26)
    expected = {i: "b" for i in range(20)} | {2: "c", 30: "a"}
    assert contents(table) == expected
    assert [r.v for r in table.lookup(spark.createDataFrame([(2,)], "k long")).collect()] == ["c"]
    table.settle()
    assert table.added_rows() == (0, 21) and contents(table) == expected
    assert table.files.replaced_folders()


def test_a_table_can_become_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k").create(spark.createDataFrame([(1, "a")], SCHEMA))
    table.merge(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1,)], "k long"))
    assert contents(table) == {} and table.read().columns == ["k", "v"]
