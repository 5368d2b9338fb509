"""Landed documents: naming, shapes, validation, loads, per-day layout and restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from forgeline.plans.build import restart_load
from forgeline.plans.landing_jobs import (
    explode_landed_records_report,
    land_records_by_day,
    landed_documents_report,
    profile_arrays_report,
    validate_landed_files_report,
)
from forgeline.sources.bronze import BronzeNamespace, bronze_envelope, load_landed
from forgeline.sources.landing import repo_name_from_path
from forgeline.sources.tables import Bronze

LANDED = "file_path string, entity string, ingestion_date date, content string, modified_at timestamp"
DAY = dt.date(2024, 6, 30)
WRITTEN = dt.datetime(2024, 6, 30, 10)


def doc(entity, name, content, day=DAY):
    return (f"data/raw/{entity}/ingestion_date={day}/{name}", entity, day, content, WRITTEN)


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, LANDED)


@pytest.fixture
def sample_docs(spark):
    # Made-up repositories and records for the tests.
    return docs_frame(spark, [
        doc("repositories", "acme_web_ui.json", json.dumps({"id": 2, "full_name": "acme/web_ui"}, indent=2)),
        doc("commits", "acme_web_ui.json", json.dumps([{"sha": "c1"}, {"sha": "c2", "commit": {"message": "a\nb"}}], indent=2)),
        doc("pull_requests", "acme_web_ui.json", "[]"),
    ])


def namespace(spark, tmp_path, name):
    return BronzeNamespace(spark, name, str(tmp_path / f"{name}.db")).ensure()


def test_repo_name_recovery(spark):
    paths = ["x/acme_web_ui.json", "x/a_b_c.json", "x/plain.json", "x/my.json.json"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in paths], "p string").select(repo_name_from_path(F.col("p"))).collect()]
    assert got == ["acme/web_ui", "a/b_c", "plain", "my.json"]


def test_landed_documents_and_records(spark, sample_docs):
    docs = {r["entity"]: r for r in landed_documents_report(sample_docs).collect()}
    assert docs["repositories"]["root_type"] == "object" and docs["repositories"]["record_count"] == 1
    assert docs["commits"]["record_count"] == 2 and docs["pull_requests"]["record_count"] == 0
    assert all(r["repo_name"] == "acme/web_ui" for r in docs.values())
    records = explode_landed_records_report(sample_docs).collect()
    assert len(records) == 3
    commit_records = sorted((r["position"], json.loads(r["record"])) for r in records if "commits" in r["file_path"])
    assert commit_records == [(0, {"sha": "c1"}), (1, {"sha": "c2", "commit": {"message": "a\nb"}})]
    assert all("\n" not in r["record"] for r in records)


def test_profile_arrays_keeps_key_order(spark):
    docs = docs_frame(spark, [
        doc("commits", "a_b.json", '[{"z": 1, "a": 2}, {"q": 1}]'),
        doc("commits", "a_c.json", "[]"),
        doc("commits", "a_d.json", '["x"]'),
    ])
    rows = {r["file_path"].rsplit("/", 1)[1]: r for r in profile_arrays_report(docs).collect()}
    assert rows["a_b.json"]["first_item_keys"] == ["z", "a"] and rows["a_b.json"]["array_length"] == 2
    assert rows["a_c.json"]["first_item_type"] is None and rows["a_c.json"]["array_length"] == 0
    assert rows["a_d.json"]["first_item_type"] == "string" and rows["a_d.json"]["first_item_keys"] is None


def test_validate_landed_files(spark):
    docs = docs_frame(spark, [
        doc("commits", "acme_bad.json", "{bad"),
        doc("commits", "acme_obj.json", "{}"),
        doc("repositories", "noname.json", '{"full_name": "noname"}'),
        doc("repositories", "acme_x.json", '{"full_name": "other/x"}'),
        doc("repositories", "acme_ok.json", '{"full_name": "acme/ok"}'),
    ])
    got = sorted((r["file_path"].rsplit("/", 1)[1], r["rule"], r["detail"]) for r in validate_landed_files_report(docs).collect())
    assert got == [
        ("acme_bad.json", "valid_json", None),
        ("acme_obj.json", "root_shape", "object"),
        ("acme_x.json", "repo_match", "other/x"),
        ("noname.json", "name_pattern", None),
    ]


def test_load_appends_one_row_per_record_and_doubles_on_reload(spark, tmp_path, sample_docs):
    ns = namespace(spark, tmp_path, "load_twice")
    first = load_landed(ns, sample_docs, dt.datetime(2024, 7, 1))
    assert first == {"repositories": 1, "commits": 2, "pull_requests": 0}
    load_landed(ns, sample_docs, dt.datetime(2024, 7, 2))
    assert ns.table("raw_commits").count() == 4
    assert ns.table("raw_pull_requests").count() == 0
    assert {r["repo_name"] for r in ns.table("raw_commits").collect()} == {"acme/web_ui"}


def test_invalid_file_fails_naming_it_and_keeps_earlier_entities(spark, tmp_path):
    docs = docs_frame(spark, [
        doc("repositories", "acme_api.json", '{"id": 1}'),
        doc("commits", "acme_broken.json", "{bad"),
    ])
    ns = namespace(spark, tmp_path, "load_bad")
    with pytest.raises(Exception, match="acme_broken.json"):
        load_landed(ns, docs, dt.datetime(2024, 7, 1))
    assert ns.table("raw_repositories").count() == 1
    assert ns.table("raw_commits").count() == 0


def test_null_envelope_value_fails(spark):
    records = spark.createDataFrame([(None, '{"id": 1}')], "repo_name string, record string")
    with pytest.raises(Exception, match="repo_name is NULL"):
        bronze_envelope(records, dt.datetime(2024, 7, 1)).collect()


def test_land_records_by_day_replaces_only_written_partitions(spark, tmp_path, sample_docs):
    target = str(tmp_path / "landing")
    first = sorted(tuple(r) for r in land_records_by_day(sample_docs, target).collect())
    again = sorted(tuple(r) for r in land_records_by_day(sample_docs, target).collect())
    assert first == again and len(first) == 3
    other_day = docs_frame(spark, [doc("commits", "acme_web_ui.json", '[{"sha": "c9"}]', day=dt.date(2024, 7, 1))])
    both = land_records_by_day(other_day, target).collect()
    assert len(both) == 4
    assert sorted(json.loads(r["record"])["sha"] for r in both if r["entity"] == "commits") == ["c1", "c2", "c9"]


@pytest.mark.parametrize("k", [0, 1, 2, 3])
def test_restart_appends_only_missing_entities(spark, tmp_path, sample_docs, k):
    as_of = dt.datetime(2024, 7, 1)
    empty = spark.createDataFrame([], "repo_name string, ingested_at timestamp, raw_payload string")
    base = Bronze(empty, empty, empty)
    ns = namespace(spark, tmp_path, f"restart_{k}")
    load_landed(ns, sample_docs, as_of, entities=("repositories", "commits", "pull_requests")[:k])
    report = {r["entity"]: r for r in restart_load(spark, base, ns, sample_docs, as_of).collect()}
    assert {e: r["rows_after"] for e, r in report.items()} == {"repositories": 1, "commits": 2, "pull_requests": 0}
    again = restart_load(spark, base, ns, sample_docs, as_of).collect()
    assert all(r["rows_appended"] == 0 for r in again)
