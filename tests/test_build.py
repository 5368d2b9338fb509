"""Published models equal the models they were built from; the nightly run and the inventory."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgeline.plans.build import (
    ModelStore,
    bronze_with_loads,
    publish_models,
    row_counts,
    table_inventory_job,
)
from forgeline.plans.marts import MODEL_NAMES, Models
from forgeline.plans.quality import quality_report
from forgeline.plans.staging import parse_commits
from forgeline.sources.bronze import BronzeNamespace, landed_records, load_landed
from forgeline.sources.tables import Bronze, read_landed
from tests.compare import as_multiset

AS_OF = dt.datetime(2024, 7, 2)
STAMPS = ("mart_created_at", "mart_generated_at")


def rows(df):
    return as_multiset([tuple(r) for r in df.select(*[c for c in df.columns if c not in STAMPS]).collect()])


@pytest.mark.parametrize("staging_kind", ["table", "view"])
def test_published_models_equal_models(spark, sf001, tmp_path, staging_kind):
    bronze = Bronze.read(spark, sf001)
    store = ModelStore(spark, f"models_{staging_kind}", str(tmp_path / "models.db"))
    published = publish_models(bronze, store, AS_OF, staging_kind=staging_kind)
    models = Models(bronze, AS_OF)
    for name in MODEL_NAMES:
        assert rows(published[name]) == rows(models.model(name)), name
    counts = {r["model"]: r["row_count"] for r in row_counts(published).collect()}
    assert counts["fct_commits"] == counts["stg_commits"]
    assert counts["fct_pull_requests"] == counts["stg_pull_requests"]
    assert counts["dim_repositories"] == counts["mart_repository_overview"] == counts["stg_repositories"]


def test_nightly_run_stages_landed_keys_from_the_new_load(spark, sf001, tmp_path):
    docs = read_landed(spark, sf001)
    namespace = BronzeNamespace(spark, "nightly_test", str(tmp_path / "bronze.db"))
    load_landed(namespace, docs, AS_OF)
    bronze = bronze_with_loads(Bronze.read(spark, sf001), namespace)
    store = ModelStore(spark, "nightly_models", str(tmp_path / "models.db"))
    published = publish_models(bronze, store, AS_OF)
    report = quality_report(published.__getitem__).collect()
    assert len(report) == 23
    landed_shas = parse_commits(
        landed_records(docs, "commits").select("repo_name", F.lit(AS_OF).alias("ingested_at"),
                                               F.col("record").alias("raw_payload"))
    ).where(F.col("commit_sha").isNotNull()).select("commit_sha").distinct()
    staged = published["stg_commits"].join(landed_shas, "commit_sha", "left_semi")
    assert staged.count() == landed_shas.count()
    assert {r[0] for r in staged.select("staged_at").distinct().collect()} == {AS_OF}


def test_table_inventory(spark, sf001):
    inventory = table_inventory_job(spark, sf001).collect()
    assert [(r["table_name"], r["position"], r["column_name"]) for r in inventory] == [
        (t, i + 1, c)
        for t in ("raw_commits", "raw_pull_requests", "raw_repositories")
        for i, c in enumerate(("repo_name", "ingested_at", "raw_payload"))
    ]
    bronze = Bronze.read(spark, sf001)
    for r in inventory:
        assert r["row_count"] == bronze.table(r["table_name"]).count()
        assert r["data_type"] == ("timestamp" if r["column_name"] == "ingested_at" else "string")
