"""One test per tricky rule: tie-breaks, forks, renames, negative and rounded hours, reduced parents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forgeline.plans.marts import Models, mart_repository_overview, rounded_mean
from forgeline.plans.quality import dq_relationships_report, quality_report
from forgeline.sources.tables import Bronze
from tests.golden import COMMITS, PULL_REQUESTS, REPOSITORIES, bronze_frame, golden_bronze


def test_same_pr_twice_in_one_batch_later_update_wins(spark):
    older = ("acme/api", 2, {"id": 21, "state": "open", "updated_at": "2024-02-01T00:00:00Z"})
    newer = ("acme/api", 2, {"id": 21, "state": "closed", "updated_at": "2024-02-02T00:00:00Z"})
    for rows in ([older, newer], [newer, older]):
        bronze = Bronze(bronze_frame(spark, REPOSITORIES), bronze_frame(spark, COMMITS), bronze_frame(spark, rows))
        assert [r["state"] for r in Models(bronze).stg_pull_requests.collect()] == ["closed"]


def test_sha_in_two_repositories_kept_under_smaller_name(spark):
    rows = [
        ("zeta/fork", 2, {"sha": "f1", "commit": {"message": "x"}}),
        ("acme/api", 2, {"sha": "f1", "commit": {"message": "x"}}),
    ]
    bronze = Bronze(bronze_frame(spark, REPOSITORIES), bronze_frame(spark, rows), bronze_frame(spark, PULL_REQUESTS))
    assert [r["repo_name"] for r in Models(bronze).stg_commits.collect()] == ["acme/api"]


def test_repository_under_two_names_fails_unique_everywhere(spark):
    repos = REPOSITORIES + [("acme/api2", 2, {"id": 1, "name": "api2"})]
    bronze = Bronze(bronze_frame(spark, repos), bronze_frame(spark, COMMITS), bronze_frame(spark, PULL_REQUESTS))
    models = Models(bronze)
    report = {(r["model"], r["column_name"], r["check_name"]): r["status"] for r in quality_report(models.model).collect()}
    for model in ("stg_repositories", "dim_repositories", "mart_repository_overview"):
        assert report[(model, "repo_id", "unique")] == "fail"
    mart = {r["repo_name"]: r["total_commits"] for r in models.mart_repository_overview.collect()}
    assert mart["acme/api"] == mart["acme/api2"] == 4


def test_pr_closed_before_created_gives_negative_hours(spark):
    rows = [("acme/api", 2, {"id": 31, "state": "closed", "created_at": "2024-01-01T11:30:00Z",
                             "closed_at": "2024-01-01T10:00:00Z"})]
    bronze = Bronze(bronze_frame(spark, REPOSITORIES), bronze_frame(spark, COMMITS), bronze_frame(spark, rows))
    assert [r["resolution_time_hours"] for r in Models(bronze).fct_pull_requests.collect()] == [-1]


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(41, 40), (-41, 40), (1, 3), (2, 3), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [1.03, -1.03, 0.33, 0.67, None]


def test_forty_prs_totalling_41_hours_average_1_03(spark):
    base = dt.datetime(2024, 1, 1)
    prs = []
    for i in range(40):
        hours = 2 if i == 0 else 1
        created = base + dt.timedelta(days=i)
        prs.append(("acme/api", 2, {"id": 100 + i, "state": "closed", "created_at": created.strftime("%Y-%m-%dT%H:%M:%SZ"),
                                    "closed_at": (created + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")}))
    bronze = Bronze(bronze_frame(spark, REPOSITORIES), bronze_frame(spark, COMMITS), bronze_frame(spark, prs))
    mart = {r["repo_name"]: r["avg_pr_resolution_hours"] for r in Models(bronze).mart_repository_overview.collect()}
    assert mart["acme/api"] == 1.03


def test_relationships_against_reduced_parent(spark):
    models = Models(golden_bronze(spark))
    rows = dq_relationships_report(models.model, F.col("repo_id") != 2).collect()
    assert sorted((r["model"], r["row_key"]) for r in rows) == [("fct_pull_requests", "14"), ("fct_pull_requests", "15")]
    assert dq_relationships_report(models.model).count() == 0


def test_mart_facts_with_unknown_repository_count_nowhere(spark):
    models = Models(golden_bronze(spark))
    mart = mart_repository_overview(models.dim_repositories, models.fct_commits, models.fct_pull_requests)
    assert sum(r["total_commits"] for r in mart.collect()) == 4
