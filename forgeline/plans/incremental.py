"""Incremental maintenance of staging and the mart, and point-in-time replays.

Bronze is append-only and every new version of a key arrives with a later
``ingested_at`` than all earlier loads.  So after a cutoff, the best change
row of a key always outranks the key's row in staging, and a merge is simply:
"for every key with change rows, its best change row wins" (for repositories,
a winning snapshot without a usable id deletes the name).  Keys without
change rows are untouched.  The result equals a full rebuild for every
cutoff, and merging the same changes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.time import collect_instant, utc_instant
from forgeline.operators.dedup import latest_per_key
from forgeline.operators.merge import DEFAULT_BUCKETS, KeyedTable
from forgeline.operators.tallies import TIMES, Tally, differences
from forgeline.plans import marts
from forgeline.plans.staging import (
    repository_order,
    STG_REPOSITORIES_COLUMNS,
    parse_repositories,
    stg_commits,
    stg_pull_requests,
    stg_repositories,
)
from forgeline.session import removed_afterwards, run_folder
from forgeline.sources.tables import Bronze


def up_to(df: DataFrame, cutoff) -> DataFrame:
    return df.where(F.col("ingested_at") <= utc_instant(cutoff))


def after(df: DataFrame, cutoff) -> DataFrame:
    return df.where(F.col("ingested_at") > utc_instant(cutoff))


def midpoint_load_time(raw: DataFrame):
    """Halfway between the first and last load stamps: a default cutoff."""
    first, last = collect_instant(raw, F.min("ingested_at")), collect_instant(raw, F.max("ingested_at"))
    return first + (last - first) / 2


# ----------------------------------------------------------------- replays

def stg_pull_requests_as_of_report(raw_prs: DataFrame, as_of) -> DataFrame:
    """PR staging as it stood after the loads at or before ``as_of``."""
    return stg_pull_requests(up_to(raw_prs, as_of))


def stg_pull_requests_as_of_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = Bronze.read(spark, tables_dir).raw_pull_requests
    as_of = as_of if as_of is not None else midpoint_load_time(raw)
    return stg_pull_requests_as_of_report(raw, as_of)


# ------------------------------------------------------------------ upserts

def repository_changes(raw_repositories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(upserts, deletes) from repository snapshots: the best snapshot per name,
    kept when it has a usable id, else its name is deleted."""
    best = latest_per_key(parse_repositories(raw_repositories), ["repo_name"], repository_order())
    upserts = best.where(F.col("repo_id").isNotNull()).select(
        *STG_REPOSITORIES_COLUMNS[:-1], F.col("ingested_at").alias("staged_at")
    )
    deletes = best.where(F.col("repo_id").isNull()).select("repo_name")
    return upserts, deletes


class StagingTables:
    """The three staging models kept as keyed tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS):
        self.folder = folder.rstrip("/")
        self.repositories = KeyedTable(spark, self.folder + "/stg_repositories", "repo_name", buckets)
        self.commits = KeyedTable(spark, self.folder + "/stg_commits", "commit_sha", buckets)
        self.pull_requests = KeyedTable(spark, self.folder + "/stg_pull_requests", "pr_id", buckets)

    def create(self, bronze: Bronze) -> "StagingTables":
        self.repositories.create(stg_repositories(bronze.raw_repositories))
        self.commits.create(stg_commits(bronze.raw_commits))
        self.pull_requests.create(stg_pull_requests(bronze.raw_pull_requests))
        return self

    def merge_repositories(self, changes: DataFrame) -> None:
        upserts, deletes = repository_changes(changes)
        self.repositories.merge(upserts, deletes)

    def merge_commits(self, changes: DataFrame) -> None:
        self.commits.merge(stg_commits(changes))

    def merge_pull_requests(self, changes: DataFrame) -> None:
        self.pull_requests.merge(stg_pull_requests(changes))

    def merge(self, changes: Bronze) -> "StagingTables":
        """Merge new rows of all three logs."""
        self.merge_repositories(changes.raw_repositories)
        self.merge_commits(changes.raw_commits)
        self.merge_pull_requests(changes.raw_pull_requests)
        return self


def _upsert_job(spark: SparkSession, tables_dir: str, cutoff, entity: str, merges: int = 1) -> DataFrame:
    bronze = Bronze.read(spark, tables_dir)
    raw = {"repositories": bronze.raw_repositories, "commits": bronze.raw_commits,
           "pull_requests": bronze.raw_pull_requests}[entity]
    cutoff = cutoff if cutoff is not None else midpoint_load_time(raw)
    store = StagingTables(spark, run_folder(spark, f"upsert_stg_{entity}"))
    table = {"repositories": store.repositories, "commits": store.commits, "pull_requests": store.pull_requests}[entity]
    builder = {"repositories": stg_repositories, "commits": stg_commits, "pull_requests": stg_pull_requests}[entity]
    merge = {"repositories": store.merge_repositories, "commits": store.merge_commits,
             "pull_requests": store.merge_pull_requests}[entity]
    table.create(builder(up_to(raw, cutoff)))
    for _ in range(merges):
        merge(after(raw, cutoff))
    return table.read()


def upsert_stg_repositories_job(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Repository staging at ``cutoff``, then merged with every later snapshot."""
    return _upsert_job(spark, tables_dir, cutoff, "repositories")


def upsert_stg_commits_job(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Commit staging at ``cutoff``, then merged with every later commit row."""
    return _upsert_job(spark, tables_dir, cutoff, "commits")


def upsert_stg_pull_requests_job(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """PR staging at ``cutoff``, then merged with every later PR row."""
    return _upsert_job(spark, tables_dir, cutoff, "pull_requests")


# ------------------------------------------------------------------ the mart

def commit_values(stg_commits_df: DataFrame) -> DataFrame:
    """What the mart needs to know of a commit."""
    return stg_commits_df.select("repo_name", "author_name", "commit_date")


def pull_request_values(stg_prs_df: DataFrame) -> DataFrame:
    """What the mart needs to know of a pull request."""
    hours = marts.resolution_hours(F.col("created_at"), F.col("merged_at"), F.col("closed_at"))
    return stg_prs_df.select("repo_name", "state", "is_merged", hours.alias("hours"))


def commit_rollup(counts: DataFrame, repositories: DataFrame) -> DataFrame:
    """``marts.commit_rollup`` from counted values."""
    return counts.join(repositories.select("repo_name", "repo_id"), "repo_name").groupBy("repo_id").agg(
        F.sum(TIMES).alias("total_commits"),
        F.count_distinct("author_name").alias("distinct_committers"),
        F.min("commit_date").alias("earliest_commit"),
        F.max("commit_date").alias("latest_commit"),
    )


def pull_request_rollup(counts: DataFrame, repositories: DataFrame) -> DataFrame:
    """``marts.pull_request_rollup`` from counted values."""
    return counts.join(repositories.select("repo_name", "repo_id"), "repo_name").groupBy("repo_id").agg(
        F.sum(TIMES).alias("total_prs"),
        F.sum(F.when(F.col("is_merged"), F.col(TIMES))).alias("merged_prs_count"),
        F.sum(F.when(F.col("state") == "open", F.col(TIMES))).alias("open_prs_count"),
        F.sum(F.col("hours") * F.col(TIMES)).alias("resolution_hours_sum"),
        F.coalesce(F.sum(F.when(F.col("hours").isNotNull(), F.col(TIMES))), F.lit(0)).alias("resolution_hours_count"),
    )


class StoredMart:
    """The repository mart as a stored table that follows the staging tables of ``store``.

    Commits and pull requests are counted per repository name in two tallies, so that what changed in staging
    is added and taken back there, and no staged row of an unchanged file is read again.  A mart row depends on
    its repository's staged row and on the counts under every name with the same repository id.  Only rows for
    which one of these changed are replaced.

    The mart notes which versions it was made from.  A refresh that is stopped at any step is simply done again.
    """

    def __init__(self, spark: SparkSession, folder: str, store: StagingTables, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.folder, self.store = spark, folder.rstrip("/"), store
        self.table = KeyedTable(spark, self.folder + "/mart_repository_overview", "repo_name", buckets)
        self.commits = Tally(spark, self.folder + "/commit_counts", store.commits.files, commit_values, "repo_name", buckets)
        self.pull_requests = Tally(
            spark, self.folder + "/pull_request_counts", store.pull_requests.files, pull_request_values, "repo_name", buckets
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*marts.MART_COLUMNS)

    def _rows(self, repositories: DataFrame, keys: DataFrame | None, as_of) -> DataFrame:
        return marts.attach_rollups(
            marts.dim_repositories(repositories),
            commit_rollup(self.commits.read(keys), repositories),
            pull_request_rollup(self.pull_requests.read(keys), repositories),
            as_of,
        )

    def refresh(self, as_of=None) -> "StoredMart":
        """Bring the mart up to date with the staging tables, or make it if there is none."""
        now = {"repositories": self.store.repositories.files.current(), "commits": self.commits.follow(), "pull_requests": self.pull_requests.follow()}
        made_from = {name: version.number for name, version in now.items()}
        repositories = self.store.repositories.read()
        if not self.table.exists():
            self.table.create(self._rows(repositories, None, as_of), made_from)
            return self
        last = self.table.files.current().notes
        if all(last[name] == number for name, number in made_from.items()):
            return self

        snapshots = differences(
            self.store.repositories.files, last["repositories"], now["repositories"],
            lambda rows: rows.drop("staged_at").withColumn(TIMES, F.lit(1)),
        )
        changed = snapshots.select("repo_name", "repo_id")
        for tally, name in ((self.commits, "commits"), (self.pull_requests, "pull_requests")):
            counts = differences(tally.files, last[name], now[name])
            changed = changed.unionByName(counts.select("repo_name"), allowMissingColumns=True)
        with removed_afterwards(self.spark, self.folder + "/changes") as folder:
            changed = self._written(changed.distinct(), folder + "/changed")
            # A changed name's row depends on its id, and so do the rows of all other names with that id, old or new.
            ids = changed.select("repo_id").unionByName(repositories.join(changed, "repo_name", "left_semi").select("repo_id"))
            affected = self._written(repositories.join(ids, "repo_id", "left_semi"), folder + "/affected")
            self.table.merge(self._rows(affected, affected, as_of), changed.select("repo_name").distinct(), made_from)
        return self

    def _written(self, rows: DataFrame, folder: str) -> DataFrame:
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)


def refresh_mart_incrementally_job(spark: SparkSession, tables_dir: str, cutoff=None, as_of=None) -> DataFrame:
    """Build the mart from bronze up to ``cutoff``, then refresh it with everything after."""
    bronze = Bronze.read(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else midpoint_load_time(bronze.raw_commits)
    folder = run_folder(spark, "refresh_mart")
    store = StagingTables(spark, folder + "/staging").create(bronze.restrict(F.col("ingested_at") <= utc_instant(cutoff)))
    mart = StoredMart(spark, folder, store).refresh(as_of)
    store.merge(bronze.restrict(F.col("ingested_at") > utc_instant(cutoff)))
    return mart.refresh(as_of).read()
