"""Merges and incremental refreshes equal full rebuilds, for several cutoffs, and are idempotent."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from forgeline.operators import tallies
from forgeline.operators.merge import KeyedTable
from forgeline.plans.incremental import StagingTables, StoredMart, after, stg_pull_requests_as_of_report, up_to
from forgeline.plans.marts import MART_COLUMNS, Models
from forgeline.sources.tables import Bronze
from tests.compare import as_multiset


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return as_multiset([tuple(r) for r in df.select(*cols).collect()])


def cutoffs(bronze: Bronze, log: str = "raw_commits"):
    stamps = sorted({r[0] for r in bronze.table(log).select("ingested_at").distinct().collect()})
    return [stamps[0], stamps[len(stamps) // 3], stamps[(2 * len(stamps)) // 3], stamps[-1]]


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return Bronze.read(spark, sf001)


def test_keyed_table_merge_inserts_updates_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", buckets=4)
    table.create(spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k long, v string"))
    upserts = spark.createDataFrame([(1, "new"), (42, "added")], "k long, v string")
    deletes = spark.createDataFrame([(i,) for i in range(2, 10)], "k long")
    for _ in range(2):
        table.merge(upserts, deletes)
        assert sorted(tuple(r) for r in table.read().collect()) == [(0, "v0"), (1, "new"), (42, "added")]


def test_upserts_equal_full_rebuild_for_every_cutoff(spark, bronze, tmp_path):
    full = Models(bronze)
    expected = {
        "repositories": rows(full.stg_repositories),
        "commits": rows(full.stg_commits),
        "pull_requests": rows(full.stg_pull_requests),
    }
    for i, cutoff in enumerate(cutoffs(bronze)):
        store = StagingTables(spark, str(tmp_path / f"cut{i}"), buckets=8).create(
            bronze.restrict(F.col("ingested_at") <= F.lit(cutoff))
        )
        for _ in range(2):
            store.merge_repositories(after(bronze.raw_repositories, cutoff))
            store.merge_commits(after(bronze.raw_commits, cutoff))
            store.merge_pull_requests(after(bronze.raw_pull_requests, cutoff))
        assert rows(store.repositories.read()) == expected["repositories"]
        assert rows(store.commits.read()) == expected["commits"]
        assert rows(store.pull_requests.read()) == expected["pull_requests"]


def test_incremental_mart_equals_full_rebuild(spark, bronze, tmp_path):
    expected = rows(Models(bronze).mart_repository_overview, drop=("mart_generated_at",))
    for i, cutoff in enumerate(cutoffs(bronze)[1:3]):
        folder = str(tmp_path / f"mart{i}")
        store = StagingTables(spark, folder + "/staging", buckets=8).create(bronze.restrict(F.col("ingested_at") <= F.lit(cutoff)))
        mart = StoredMart(spark, folder, store, buckets=8).refresh()
        store.merge(bronze.restrict(F.col("ingested_at") > F.lit(cutoff)))
        assert rows(mart.refresh().read(), drop=("mart_generated_at",)) == expected


STAGED = datetime(2024, 5, 1)
REPOSITORY = "repo_id long, repo_name string, full_name string, owner_name string, description string, stars_count long, forks_count long, open_issues_count long, primary_language string, created_at timestamp, updated_at timestamp, staged_at timestamp"
COMMIT = "commit_sha string, repo_name string, author_name string, commit_date timestamp"
PULL_REQUEST = "pr_id long, repo_name string, state string, is_merged boolean, created_at timestamp, merged_at timestamp, closed_at timestamp"


@pytest.fixture
def small_mart(spark, tmp_path):
    """Staging of four repositories, two of them with one id, and their mart."""

    def repositories(*names_and_ids):
        return spark.createDataFrame([(i, n, n, "o", None, 1, 1, 1, "C", STAGED, STAGED, STAGED) for n, i in names_and_ids], REPOSITORY)

    def commits(*values):
        return spark.createDataFrame([(sha, name, who, datetime(2024, 1, day)) for sha, name, who, day in values], COMMIT)

    store = StagingTables(spark, str(tmp_path / "staging"), buckets=4)
    store.repositories.create(repositories(("o/a", 1), ("o/b", 2), ("o/new-b", 2), ("o/c", 3)))
    store.commits.create(commits(("1", "o/a", "Ann", 1), ("2", "o/a", "Bo", 2), ("3", "o/b", "Bo", 3), ("4", "o/new-b", "Bo", 4), ("5", "o/c", "Cy", 5)))
    pull_requests = [(1, "o/a", "closed", True, STAGED, STAGED + timedelta(hours=3), None), (2, "o/c", "open", False, STAGED, None, None)]
    store.pull_requests.create(spark.createDataFrame(pull_requests, PULL_REQUEST))
    return StoredMart(spark, str(tmp_path / "mart"), store, buckets=4).refresh("2024-06-01"), repositories, commits


def summary(mart):
    columns = "repo_name", "total_commits", "distinct_committers", "earliest_commit", "latest_commit", "mart_generated_at"
    return {r[0]: (r[1], r[2], r[3] and r[3].day, r[4] and r[4].day, r[5].month) for r in mart.read().select(*columns).collect()}


def test_only_mart_rows_of_changed_repositories_are_replaced(small_mart):
    mart, repositories, commits = small_mart
    assert summary(mart) == {"o/a": (2, 2, 1, 2, 6), "o/b": (2, 1, 3, 4, 6), "o/new-b": (2, 1, 3, 4, 6), "o/c": (1, 1, 5, 5, 6)}
    # The first commit of one repository turns out to belong to another, which has a second name; one comes again unchanged.
    mart.store.commits.merge(commits(("1", "o/b", "Ann", 1), ("5", "o/c", "Cy", 5)))
    mart.refresh("2024-07-01")
    assert summary(mart) == {"o/a": (1, 1, 2, 2, 7), "o/b": (3, 2, 1, 4, 7), "o/new-b": (3, 2, 1, 4, 7), "o/c": (1, 1, 5, 5, 6)}
    # A repository goes, and a name gets another id.
    mart.store.repositories.merge(repositories(("o/new-b", 4)), repositories(("o/c", 3)))
    mart.refresh("2024-08-01")
    assert summary(mart) == {"o/a": (1, 1, 2, 2, 7), "o/b": (2, 2, 1, 3, 8), "o/new-b": (1, 1, 4, 4, 8)}
    version = mart.table.files.current()
    assert mart.refresh("2024-09-01").table.files.current() == version


def test_a_stopped_refresh_can_be_repeated(small_mart, monkeypatch):
    mart, _, commits = small_mart
    before = summary(mart)
    mart.store.commits.merge(commits(("6", "o/a", "Di", 9)))

    def stop(*args, **kwargs):
        raise OSError("stopped")

    for where, step in ((mart.commits.files, "commit"), (mart.table, "merge")):
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(where, step, stop)
            mart.refresh("2024-07-01")
        assert summary(mart) == before
    mart.refresh("2024-07-01")
    assert summary(mart) == before | {"o/a": (3, 3, 1, 9, 7)}


def test_crowded_buckets_of_a_tally_are_written_anew(small_mart, monkeypatch):
    monkeypatch.setattr(tallies, "MOST_ADDED", 2)
    mart, _, commits = small_mart
    for day in range(6, 9):
        mart.store.commits.merge(commits(("1", "o/a", "Ann", day)))
        mart.refresh("2024-07-01")
        names = Counter(part.name for part in mart.commits.files.current().parts)
        assert max(names.values()) <= 2
        assert summary(mart)["o/a"] == (2, 2, 2, day, 7) and summary(mart)["o/c"] == (1, 1, 5, 5, 6)


def test_pull_requests_as_of_laws(spark, bronze):
    stamps = cutoffs(bronze, "raw_pull_requests")
    current = rows(Models(bronze).stg_pull_requests)
    assert rows(stg_pull_requests_as_of_report(bronze.raw_pull_requests, stamps[-1])) == current
    before_first = stamps[0].replace(year=stamps[0].year - 1)
    assert stg_pull_requests_as_of_report(bronze.raw_pull_requests, before_first).count() == 0
    early = {r[0] for r in stg_pull_requests_as_of_report(bronze.raw_pull_requests, stamps[1]).select("pr_id").collect()}
    later = {r[0] for r in stg_pull_requests_as_of_report(bronze.raw_pull_requests, stamps[2]).select("pr_id").collect()}
    assert early <= later
    assert up_to(bronze.raw_pull_requests, stamps[1]).count() <= up_to(bronze.raw_pull_requests, stamps[2]).count()
