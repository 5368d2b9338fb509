"""Streams end where the batch jobs end, whatever the micro-batch boundaries, across restarts."""

from __future__ import annotations

import datetime as dt
import json
import shutil

from pyspark.sql import functions as F

from forgeline.plans.marts import Models
from forgeline.plans.staging import parse_pull_requests
from forgeline.sources.bronze import BronzeNamespace
from forgeline.sources.tables import Bronze
from forgeline.streaming.bronze_streams import (
    BRONZE_SCHEMA,
    LANDED_SCHEMA,
    bronze_load_counts_streams,
    commit_staging_table,
    landed_files_to_bronze,
    latest_commits_stream,
    pr_counts_per_repo_streams,
)
from tests.compare import as_multiset


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, newest loads first, so batches arrive out of order."""
    stamps = sorted({r[0] for r in df.select("ingested_at").distinct().collect()}, reverse=True)
    size = max(1, len(stamps) // parts)
    for i in range(0, len(stamps), size):
        chunk = df.where(F.col("ingested_at").isin(stamps[i:i + size]))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:05d}")


def stream_of(spark, folder, schema, files_per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_latest_commits_stream_equals_batch_staging_and_survives_restart(spark, sf001, tmp_path):
    bronze = Bronze.read(spark, sf001)
    source = tmp_path / "source"
    split_into_files(bronze.raw_commits, str(source), parts=4)
    moved = tmp_path / "held_back"
    held = sorted(p.name for p in source.iterdir() if p.name.startswith("part="))[-1]
    shutil.move(str(source / held), str(moved))

    table = commit_staging_table(spark, str(tmp_path / "stg_commits"), buckets=8)
    checkpoint = str(tmp_path / "checkpoint")
    latest_commits_stream(spark, stream_of(spark, str(source), BRONZE_SCHEMA), table, checkpoint)
    shutil.move(str(moved), str(source / held))
    restarted = commit_staging_table(spark, str(tmp_path / "stg_commits"), buckets=8)
    latest_commits_stream(spark, stream_of(spark, str(source), BRONZE_SCHEMA), restarted, checkpoint)

    got = restarted.read().drop("_payload_text")
    expected = Models(bronze).stg_commits
    assert as_multiset([tuple(r) for r in got.select(*expected.columns).collect()]) == as_multiset(
        [tuple(r) for r in expected.collect()]
    )


def test_running_counts_equal_batch_counts(spark, sf001, tmp_path):
    bronze = Bronze.read(spark, sf001)
    source = tmp_path / "prs"
    split_into_files(bronze.raw_pull_requests, str(source), parts=3)
    got = pr_counts_per_repo_streams(stream_of(spark, str(source), BRONZE_SCHEMA), str(tmp_path / "counts"))
    raw = bronze.raw_pull_requests
    pairs = parse_pull_requests(raw).where(F.col("pr_id").isNotNull()).select("repo_name", "pr_id").distinct()
    expected = raw.groupBy("repo_name").agg(F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last")).join(
        pairs.groupBy("repo_name").agg(F.count(F.lit(1)).alias("distinct_prs")), "repo_name", "left"
    ).select("repo_name", "rows", F.coalesce("distinct_prs", F.lit(0)), "last")
    assert as_multiset([tuple(r) for r in got.collect()]) == as_multiset([tuple(r) for r in expected.collect()])


def test_load_counts_equal_batch_counts(spark, sf001, tmp_path):
    bronze = Bronze.read(spark, sf001)
    for name, df in bronze.items():
        split_into_files(df.withColumn("table_name", F.lit(name)), str(tmp_path / "logs" / name), parts=2)
    stream = stream_of(spark, str(tmp_path / "logs"), BRONZE_SCHEMA + ", table_name string", files_per_batch=2)
    got = bronze_load_counts_streams(stream, str(tmp_path / "counts"))
    expected = None
    for name, df in bronze.items():
        part = df.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("repo_name").alias("d"))
        part = part.select(F.lit(name).alias("table_name"), "ingested_at", "rows", "d")
        expected = part if expected is None else expected.unionByName(part)
    assert as_multiset([tuple(r) for r in got.collect()]) == as_multiset([tuple(r) for r in expected.collect()])


def test_landed_files_stream_loads_each_file_once(spark, tmp_path):
    written = dt.datetime(2024, 6, 30, 10)
    # Made-up landed documents for the test.
    first = [("data/raw/commits/ingestion_date=2024-06-30/acme_api.json", "commits", dt.date(2024, 6, 30),
              json.dumps([{"sha": "c1"}, {"sha": "c2"}]), written),
             ("data/raw/repositories/ingestion_date=2024-06-30/acme_api.json", "repositories", dt.date(2024, 6, 30),
              json.dumps({"id": 1}), written)]
    rewritten = [("data/raw/commits/ingestion_date=2024-06-30/acme_api.json", "commits", dt.date(2024, 6, 30),
                  json.dumps([{"sha": "c3"}]), written)]
    fresh = [("data/raw/commits/ingestion_date=2024-07-01/acme_api.json", "commits", dt.date(2024, 7, 1),
              json.dumps([{"sha": "c4"}]), written)]
    source = tmp_path / "landed"
    spark.createDataFrame(first, LANDED_SCHEMA).coalesce(1).write.parquet(str(source / "b=1"))
    ns = BronzeNamespace(spark, "stream_landed_test", str(tmp_path / "bronze.db"))
    checkpoint = str(tmp_path / "checkpoint")
    landed_files_to_bronze(spark, stream_of(spark, str(source), LANDED_SCHEMA), ns, checkpoint)
    assert ns.table("raw_commits").count() == 2 and ns.table("raw_repositories").count() == 1
    spark.createDataFrame(rewritten + fresh, LANDED_SCHEMA).coalesce(1).write.parquet(str(source / "b=2"))
    landed_files_to_bronze(spark, stream_of(spark, str(source), LANDED_SCHEMA), ns, checkpoint)
    shas = sorted(json.loads(r["raw_payload"])["sha"] for r in ns.table("raw_commits").collect())
    assert shas == ["c1", "c2", "c4"]
    landed_files_to_bronze(spark, stream_of(spark, str(source), LANDED_SCHEMA), ns, checkpoint)
    assert ns.table("raw_commits").count() == 3
