"""Staging, facts, dimensions and the mart on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from forgeline.plans.marts import Models
from forgeline.plans.quality import quality_report
from tests.golden import golden_bronze

AS_OF = dt.datetime(2024, 3, 3)


@pytest.fixture(scope="module", params=[False, True], ids=["plain", "twice-encoded"])
def models(request, spark):
    return Models(golden_bronze(spark, twice=request.param), AS_OF)


def by_key(df, key):
    return {row[key]: row.asDict() for row in df.collect()}


def test_staging_counts(models):
    assert models.stg_repositories.count() == 3
    assert models.stg_commits.count() == 5
    assert models.stg_pull_requests.count() == 5


def test_stg_repositories_rules(models):
    repos = by_key(models.stg_repositories, "repo_name")
    assert set(repos) == {"acme/api", "acme/web_ui", "acme/idle"}
    assert repos["acme/web_ui"]["owner_name"] == "Unknown"
    assert repos["acme/web_ui"]["full_name"] == "acme/web_ui"
    assert repos["acme/web_ui"]["stars_count"] is None
    assert repos["acme/idle"]["repo_id"] == 4
    assert repos["acme/api"]["stars_count"] == 12
    assert repos["acme/api"]["created_at"] == dt.datetime(2020, 1, 1)


def test_fct_commits(models):
    rows = by_key(models.fct_commits, "commit_sha")
    expected = {
        "a1": (1, "alice", dt.date(2024, 1, 7), 23, 1, 6),
        "a2": (1, "alice", dt.date(2024, 1, 8), 4, 2, 0),
        "a3": (1, "bob", None, None, None, None),
        "a4": (1, "Unknown Author", dt.date(2024, 1, 13), 0, 7, None),
        "a5": (None, "carol", dt.date(2024, 1, 10), 9, 4, 3),
    }
    got = {
        sha: (r["repo_id"], r["author_name"], r["commit_date_day"], r["commit_hour"], r["commit_day_of_week"],
              r["commit_message_length"])
        for sha, r in rows.items()
    }
    assert got == expected
    assert rows["a1"]["commit_message"] == "fix é😀"
    assert rows["a4"]["commit_message"] is None


def test_fct_pull_requests(models):
    rows = by_key(models.fct_pull_requests, "pr_id")
    expected = {
        11: (1, "closed", "alice", True, 0),
        12: (1, "closed", "dave", False, 25),
        13: (1, "closed", "Unknown", True, 3),
        14: (2, "open", "dave", False, None),
        15: (2, "draft", "Alice", False, None),
    }
    got = {k: (r["repo_id"], r["state"], r["author_username"], r["is_merged"], r["resolution_time_hours"])
           for k, r in rows.items()}
    assert got == expected
    assert rows[13]["merged_at"] is None


def test_dim_authors(models):
    rows = by_key(models.dim_authors, "author_name")
    expected = {
        "Alice": (None, 0, 1, 1),
        "alice": ("z@example.com", 2, 1, 3),
        "bob": (None, 1, 0, 1),
        "carol": (None, 1, 0, 1),
        "dave": (None, 0, 2, 2),
    }
    got = {k: (r["author_email"], r["total_commits"], r["total_prs"], r["total_contributions"]) for k, r in rows.items()}
    assert got == expected
    assert rows["alice"]["author_id"] == "6384e2b2184bcbf58eccf10ca7a6563c"
    assert rows["alice"]["mart_created_at"] == AS_OF


def test_mart(models):
    rows = by_key(models.mart_repository_overview, "repo_name")
    expected = {
        "acme/api": (1, 12, 4, 3, 3, 2, 0, 9.33, dt.datetime(2024, 1, 7, 23, 30), dt.datetime(2024, 1, 13)),
        "acme/web_ui": (2, None, 0, 0, 2, 0, 1, 0.0, None, None),
        "acme/idle": (4, 5, 0, 0, 0, 0, 0, 0.0, None, None),
    }
    got = {
        k: (r["repo_id"], r["stars_count"], r["total_commits"], r["distinct_committers"], r["total_prs"],
            r["merged_prs_count"], r["open_prs_count"], r["avg_pr_resolution_hours"], r["earliest_commit"],
            r["latest_commit"])
        for k, r in rows.items()
    }
    assert got == expected


def test_quality_report_fails_exactly_two_rules(models):
    report = quality_report(models.model).collect()
    assert len(report) == 23
    failing = {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in report if r["status"] == "fail"}
    assert failing == {
        ("fct_commits", "repo_id", "not_null"): 1,
        ("stg_pull_requests", "state", "accepted_values"): 1,
    }
