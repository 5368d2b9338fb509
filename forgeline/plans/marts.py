"""Gold models: two dimensions, two facts and the repository mart.

Facts look up ``repo_id`` from staged repositories by ``repo_name`` with a left
join, so facts of unknown repositories stay, with a NULL id.  The mart
aggregates each fact by ``repo_id`` first and joins the small aggregates to
the dimension, never the raw facts to each other (that would fan out commits
by PRs).  Joins carry no hints: adaptive execution broadcasts the repository
side only when its measured size is under the broadcast threshold, and splits
skewed partitions of a hot repository otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.functions.text import surrogate_key
from forgeline.functions.time import utc_date, utc_day_of_week, utc_hour, utc_instant, whole_hours_between
from forgeline.operators.joins import exclude_sentinel, lookup_dimension_key, merge_identities
from forgeline.plans.staging import (
    UNKNOWN_COMMIT_AUTHOR,
    UNKNOWN_PR_AUTHOR,
    stg_commits,
    stg_pull_requests,
    stg_repositories,
)
from forgeline.session import ensure_checkpoint_dir
from forgeline.sources.tables import Bronze

DIM_REPOSITORIES_COLUMNS = (
    "repo_id", "repo_name", "full_name", "owner_name", "description", "stars_count", "forks_count",
    "open_issues_count", "primary_language", "created_at", "updated_at", "staged_at",
)
DIM_AUTHORS_COLUMNS = (
    "author_id", "author_name", "author_email", "total_commits", "total_prs", "total_contributions",
    "first_commit_at", "last_commit_at", "first_pr_at", "last_pr_at", "mart_created_at",
)
FCT_COMMITS_COLUMNS = (
    "commit_sha", "repo_id", "repo_name", "author_name", "author_email", "commit_date", "commit_date_day",
    "commit_hour", "commit_day_of_week", "commit_message_length", "commit_message", "staged_at",
)
FCT_PULL_REQUESTS_COLUMNS = (
    "pr_id", "repo_id", "repo_name", "pr_number", "title", "state", "author_username", "is_merged",
    "created_at", "updated_at", "closed_at", "merged_at", "resolution_time_hours", "staged_at",
)
MART_COLUMNS = (
    "repo_id", "repo_name", "full_name", "owner_name", "primary_language", "stars_count", "forks_count",
    "open_issues_count", "total_commits", "distinct_committers", "total_prs", "merged_prs_count",
    "open_prs_count", "avg_pr_resolution_hours", "earliest_commit", "latest_commit", "mart_generated_at",
)


def build_stamp(as_of=None) -> Column:
    """The build time written into gold rows: ``as_of`` when given, else now."""
    if as_of is None:
        return F.current_timestamp()
    return utc_instant(as_of)


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero, computed exactly in integers.

    NULL when ``count`` is 0.  ``41 / 40`` gives 1.03.
    """
    scale = 10**digits
    half_up = F.call_function(
        "div", F.abs(total) * F.lit(2 * scale) + count, F.lit(2) * count
    )
    return F.when(count > 0, F.signum(total) * half_up / F.lit(float(scale)))


# ------------------------------------------------------------------ dimensions

def dim_repositories(stg_repos: DataFrame) -> DataFrame:
    """Every staged repository, without ``repository_name``."""
    return stg_repos.select(*DIM_REPOSITORIES_COLUMNS)


def dim_authors(stg_commits_df: DataFrame, stg_prs_df: DataFrame, as_of=None) -> DataFrame:
    """One row per name seen as commit author or PR author, matched exactly.

    Each side drops its own placeholder and NULLs, is aggregated to one row per
    name (partial aggregation happens before the shuffle, so hot bot accounts
    shrink map-side), then the two sides meet in a full outer join.
    """
    commit_side = (
        exclude_sentinel(stg_commits_df, "author_name", UNKNOWN_COMMIT_AUTHOR)
        .groupBy("author_name")
        .agg(
            F.max("author_email").alias("author_email"),
            F.count(F.lit(1)).alias("total_commits"),
            F.min("commit_date").alias("first_commit_at"),
            F.max("commit_date").alias("last_commit_at"),
        )
    )
    pr_side = (
        exclude_sentinel(stg_prs_df, "author_username", UNKNOWN_PR_AUTHOR)
        .groupBy(F.col("author_username").alias("author_name"))
        .agg(
            F.count(F.lit(1)).alias("total_prs"),
            F.min("created_at").alias("first_pr_at"),
            F.max("created_at").alias("last_pr_at"),
        )
    )
    merged = merge_identities(commit_side, pr_side, "author_name")
    commits = F.coalesce("total_commits", F.lit(0)).cast("long")
    prs = F.coalesce("total_prs", F.lit(0)).cast("long")
    return merged.select(
        surrogate_key(F.col("author_name")).alias("author_id"),
        "author_name",
        "author_email",
        commits.alias("total_commits"),
        prs.alias("total_prs"),
        (commits + prs).alias("total_contributions"),
        "first_commit_at",
        "last_commit_at",
        "first_pr_at",
        "last_pr_at",
        build_stamp(as_of).alias("mart_created_at"),
    )


# ----------------------------------------------------------------------- facts

def fct_commits(stg_commits_df: DataFrame, stg_repos: DataFrame) -> DataFrame:
    """Staged commits with repository id and UTC calendar values."""
    joined = lookup_dimension_key(stg_commits_df, stg_repos, "repo_name", "repo_id")
    date = F.col("commit_date")
    return joined.select(
        "commit_sha",
        "repo_id",
        "repo_name",
        "author_name",
        "author_email",
        "commit_date",
        utc_date(date).alias("commit_date_day"),
        utc_hour(date).alias("commit_hour"),
        utc_day_of_week(date).alias("commit_day_of_week"),
        F.length("commit_message").cast("long").alias("commit_message_length"),
        "commit_message",
        "staged_at",
    )


def resolution_hours(created: Column, merged: Column, closed: Column) -> Column:
    """Whole hours from creation to merge, else to close, else NULL."""
    return whole_hours_between(created, F.coalesce(merged, closed))


def fct_pull_requests(stg_prs_df: DataFrame, stg_repos: DataFrame) -> DataFrame:
    """Staged PRs with repository id and whole resolution hours."""
    joined = lookup_dimension_key(stg_prs_df, stg_repos, "repo_name", "repo_id")
    return joined.select(
        "pr_id",
        "repo_id",
        "repo_name",
        "pr_number",
        "title",
        "state",
        "author_username",
        "is_merged",
        "created_at",
        "updated_at",
        "closed_at",
        "merged_at",
        resolution_hours(F.col("created_at"), F.col("merged_at"), F.col("closed_at")).alias(
            "resolution_time_hours"
        ),
        "staged_at",
    )


# ------------------------------------------------------------------------ mart

def commit_rollup(fct_commits_df: DataFrame) -> DataFrame:
    """Per ``repo_id``: commits, distinct committers, first and last commit time."""
    return (
        fct_commits_df.where(F.col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            F.count(F.lit(1)).alias("total_commits"),
            F.count_distinct("author_name").alias("distinct_committers"),
            F.min("commit_date").alias("earliest_commit"),
            F.max("commit_date").alias("latest_commit"),
        )
    )


def pull_request_rollup(fct_prs_df: DataFrame) -> DataFrame:
    """Per ``repo_id``: PRs, merged, open, and the sum and count of resolution hours."""
    return (
        fct_prs_df.where(F.col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            F.count(F.lit(1)).alias("total_prs"),
            F.count_if(F.col("is_merged")).alias("merged_prs_count"),
            F.count_if(F.col("state") == "open").alias("open_prs_count"),
            F.sum("resolution_time_hours").alias("resolution_hours_sum"),
            F.count("resolution_time_hours").alias("resolution_hours_count"),
        )
    )


def attach_rollups(dim_repos: DataFrame, commit_agg: DataFrame, pr_agg: DataFrame, as_of=None) -> DataFrame:
    """The mart: each dimension row with its repository's rollups, zero-filled."""
    joined = dim_repos.join(commit_agg, "repo_id", "left").join(pr_agg, "repo_id", "left")
    mean = rounded_mean(F.col("resolution_hours_sum"), F.col("resolution_hours_count"))
    return joined.select(
        "repo_id",
        "repo_name",
        "full_name",
        "owner_name",
        "primary_language",
        "stars_count",
        "forks_count",
        "open_issues_count",
        F.coalesce("total_commits", F.lit(0)).cast("long").alias("total_commits"),
        F.coalesce("distinct_committers", F.lit(0)).cast("long").alias("distinct_committers"),
        F.coalesce("total_prs", F.lit(0)).cast("long").alias("total_prs"),
        F.coalesce("merged_prs_count", F.lit(0)).cast("long").alias("merged_prs_count"),
        F.coalesce("open_prs_count", F.lit(0)).cast("long").alias("open_prs_count"),
        F.coalesce(mean, F.lit(0.0)).alias("avg_pr_resolution_hours"),
        "earliest_commit",
        "latest_commit",
        build_stamp(as_of).alias("mart_generated_at"),
    )


def mart_repository_overview(dim_repos: DataFrame, fct_commits_df: DataFrame, fct_prs_df: DataFrame, as_of=None) -> DataFrame:
    """Per repository: popularity, commit and PR activity, mean resolution time."""
    return attach_rollups(dim_repos, commit_rollup(fct_commits_df), pull_request_rollup(fct_prs_df), as_of)


# ------------------------------------------------------------------- model set

class Models:
    """The eight models over one set of bronze logs, built lazily.

    Each property is a DataFrame; nothing runs until an action.  A query that
    reads a staging model several times (the mart reads staged repositories
    for the dimension and for both fact lookups) would parse its payloads once
    per read, because the reads prune different columns.  Staging models named
    in ``reuse`` are therefore checkpointed to the cluster's checkpoint folder
    when first used, so every later read scans the checkpoint instead.
    """

    def __init__(self, bronze: Bronze, as_of=None, reuse: tuple[str, ...] = ()):
        self.bronze = bronze
        self.as_of = as_of
        self.reuse = frozenset(reuse)

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.reuse:
            return df
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint()

    @cached_property
    def stg_repositories(self) -> DataFrame:
        return self._staged("stg_repositories", stg_repositories(self.bronze.raw_repositories))

    @cached_property
    def stg_commits(self) -> DataFrame:
        return self._staged("stg_commits", stg_commits(self.bronze.raw_commits))

    @cached_property
    def stg_pull_requests(self) -> DataFrame:
        return self._staged("stg_pull_requests", stg_pull_requests(self.bronze.raw_pull_requests))

    @cached_property
    def dim_repositories(self) -> DataFrame:
        return dim_repositories(self.stg_repositories)

    @cached_property
    def dim_authors(self) -> DataFrame:
        return dim_authors(self.stg_commits, self.stg_pull_requests, self.as_of)

    @cached_property
    def fct_commits(self) -> DataFrame:
        return fct_commits(self.stg_commits, self.stg_repositories)

    @cached_property
    def fct_pull_requests(self) -> DataFrame:
        return fct_pull_requests(self.stg_pull_requests, self.stg_repositories)

    @cached_property
    def mart_repository_overview(self) -> DataFrame:
        return mart_repository_overview(
            self.dim_repositories, self.fct_commits, self.fct_pull_requests, self.as_of
        )

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


# Staging models read more than once by the mart and by the model checks.
MART_REUSE = ("stg_repositories",)
ALL_STAGING = ("stg_repositories", "stg_commits", "stg_pull_requests")

# Build order: every model after the models it reads.
MODEL_NAMES = (
    "stg_repositories",
    "stg_commits",
    "stg_pull_requests",
    "dim_repositories",
    "dim_authors",
    "fct_commits",
    "fct_pull_requests",
    "mart_repository_overview",
)
