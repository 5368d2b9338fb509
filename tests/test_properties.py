"""Properties that must hold for any input: order and partitioning do not matter, reloading
changes only load stamps, mart totals add up, and a landing folder reads like the landed table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from forgeline.plans.landing_jobs import landed_documents_report
from forgeline.plans.marts import Models
from forgeline.sources.bronze import BronzeNamespace, load_landed
from forgeline.sources.landing import read_landing_folder
from forgeline.sources.tables import Bronze, read_landed
from tests.compare import as_multiset


def rows(df, drop=()):
    return as_multiset([tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect()])


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return Bronze.read(spark, sf001)


def test_order_and_partitioning_do_not_change_staging(bronze):
    shuffled = Bronze(*(df.orderBy(F.rand(7)).repartition(5) for _, df in bronze.items()))
    original, reordered = Models(bronze), Models(shuffled)
    for name in ("stg_repositories", "stg_commits", "stg_pull_requests", "mart_repository_overview"):
        drop = ("mart_generated_at",)
        assert rows(original.model(name), drop) == rows(reordered.model(name), drop)


def test_loading_twice_changes_only_staged_at(spark, sf001, tmp_path):
    docs = read_landed(spark, sf001)
    once = BronzeNamespace(spark, "reload_property_once", str(tmp_path / "once.db"))
    twice = BronzeNamespace(spark, "reload_property_twice", str(tmp_path / "twice.db"))
    load_landed(once, docs, dt.datetime(2024, 7, 2))
    load_landed(twice, docs, dt.datetime(2024, 7, 2))
    load_landed(twice, docs, dt.datetime(2024, 7, 3))

    def staged(ns):
        return Models(Bronze(ns.table("raw_repositories"), ns.table("raw_commits"), ns.table("raw_pull_requests")))

    assert twice.table("raw_commits").count() == 2 * once.table("raw_commits").count()
    a, b = staged(once), staged(twice)
    for name in ("stg_repositories", "stg_commits", "stg_pull_requests"):
        assert rows(a.model(name), ("staged_at",)) == rows(b.model(name), ("staged_at",))
        assert {r[0] for r in b.model(name).select("staged_at").distinct().collect()} == {dt.datetime(2024, 7, 3)}


def test_mart_totals_plus_orphans_equal_fact_rows(bronze):
    models = Models(bronze)
    dim = models.dim_repositories
    if dim.groupBy("repo_id").count().where("count > 1").count() > 0:
        dim_once = dim.dropDuplicates(["repo_id"])
    else:
        dim_once = dim
    mart = models.mart_repository_overview.join(dim_once.select("repo_name"), "repo_name", "left_semi")
    totals = mart.agg(F.sum("total_commits"), F.sum("total_prs")).first()
    orphan_commits = models.fct_commits.where(F.col("repo_id").isNull()).count()
    orphan_prs = models.fct_pull_requests.where(F.col("repo_id").isNull()).count()
    assert totals[0] + orphan_commits == models.fct_commits.count()
    assert totals[1] + orphan_prs == models.fct_pull_requests.count()


def test_landing_folder_reads_like_the_landed_table(spark, sf0001, tmp_path):
    table = read_landed(spark, sf0001).collect()
    root = tmp_path / "raw"
    for r in table:
        entity, day_folder, name = r["file_path"].split("/")[-3:]
        folder = root / entity / day_folder
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(r["content"], encoding="utf-8")
    from_folder = landed_documents_report(read_landing_folder(spark, str(root)))
    from_table = landed_documents_report(read_landed(spark, sf0001))

    def keyed(df):
        return sorted(
            (os.path.basename(r["file_path"]), r["entity"], r["ingestion_date"], r["repo_name"], r["root_type"],
             r["record_count"], r["content_bytes"])
            for r in df.collect()
        )

    assert keyed(from_folder) == keyed(from_table)
    assert json.loads(table[0]["content"]) is not None
