"""Histories and identity findings over bronze versions and staged rows.

* shared commit shas: shas fetched under several repositories (forks) and the
  repository staging kept;
* repositories with several names: ids staged under more than one name;
* star history: stars per repository and load day, with day-over-day change;
* pull-request state history: runs of consecutive snapshots with the same
  state and merge flag (gaps and islands over the load sequence).

"Best row" choices use ``min`` over a struct whose fields encode the same
ordering staging uses, so they run as ordinary partial aggregations with no
extra join back to staging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.time import utc_date
from forgeline.operators.dedup import latest_per_key
from forgeline.plans.model_jobs import models_from
from forgeline.plans.staging import parse_commits, parse_pull_requests, parse_repositories, repository_order
from forgeline.sources.tables import Bronze

LONG_MAX = 9_223_372_036_854_775_807


def newest_first(ts: Column) -> Column:
    """Sort key putting later instants first in ascending order."""
    return -F.unix_micros(ts)


def newest_first_nulls_last(ts: Column) -> Column:
    """Like ``newest_first``, with NULL instants after every other value."""
    return F.coalesce(-F.unix_micros(ts), F.lit(LONG_MAX))


def shared_commit_shas_report(raw_commits: DataFrame) -> DataFrame:
    """Shas seen under two or more repository names, with the name staging keeps.

    The kept name is the first row under the commit staging order (newest
    ``ingested_at``, then smaller ``repo_name``; further ties have the same name).
    """
    keyed = parse_commits(raw_commits).where(F.col("commit_sha").isNotNull())
    best = F.min(F.struct(
        newest_first(F.col("ingested_at")).alias("k1"), F.col("repo_name").alias("k2"),
    ))
    grouped = keyed.groupBy("commit_sha").agg(
        F.count_distinct("repo_name").alias("repo_count"),
        F.sort_array(F.collect_set("repo_name")).alias("repo_names"),
        best.alias("best"),
    )
    return grouped.where(F.col("repo_count") >= 2).select(
        "commit_sha", F.col("repo_count").cast("long"), "repo_names", F.col("best.k2").alias("kept_repo_name")
    )


def repositories_with_multiple_names_report(stg_repos: DataFrame) -> DataFrame:
    """Repository ids staged under two or more names, with the most recent name."""
    latest = F.min(F.struct(
        newest_first(F.col("staged_at")).alias("k1"),
        newest_first_nulls_last(F.col("updated_at")).alias("k2"),
        F.col("repo_name").alias("k3"),
    ))
    grouped = stg_repos.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.sort_array(F.collect_list("repo_name")).alias("repo_names"),
        latest.alias("latest"),
    )
    return grouped.where(F.col("name_count") >= 2).select(
        "repo_id", "name_count", "repo_names", F.col("latest.k3").alias("latest_repo_name")
    )


def repository_star_history_report(raw_repositories: DataFrame) -> DataFrame:
    """Stars per repository name and UTC load day, with the change since the previous day.

    Only rows with a usable id take part; a day's value comes from its best
    row under the repository staging order.  The id flag is part of the
    grouping key, so rows without an id are ranked apart and then dropped.
    """
    parsed = parse_repositories(raw_repositories).withColumn("load_day", utc_date(F.col("ingested_at"))).withColumn(
        "has_id", F.col("repo_id").isNotNull()
    )
    daily = latest_per_key(parsed, ["repo_name", "load_day", "has_id"], repository_order(), keep=F.col("has_id"))
    previous = F.lag("stars_count").over(Window.partitionBy("repo_name").orderBy("load_day"))
    return daily.select(
        "repo_name", "load_day", "repo_id", "stars_count", (F.col("stars_count") - previous).alias("stars_change")
    )


def pull_request_state_history_report(raw_prs: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots of each PR with the same (state, is_merged).

    Snapshots are ordered oldest first: ``ingested_at``, ``updated_at`` (NULLs
    first), ``repo_name``, payload text.  A new run starts where the pair
    changes (NULLs compare equal); a running sum of those change marks numbers
    the runs.

    Identical snapshots (the same row loaded more than once) sit next to each
    other in that order and never start a run, so they are first collapsed
    into one weighted row by a partial aggregation.  The per-PR window then
    sees at most one row per distinct version, however often a hot PR was
    re-fetched.
    """
    keyed = parse_pull_requests(raw_prs).where(F.col("pr_id").isNotNull())
    versions = keyed.groupBy(
        "pr_id", "ingested_at", "updated_at", "repo_name", "payload_text", "state", "is_merged"
    ).agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("pr_id").orderBy(
        F.col("ingested_at").asc(), F.col("updated_at").asc_nulls_first(),
        F.col("repo_name").asc(), F.col("payload_text").asc(),
    )
    prev_state = F.lag("state").over(order)
    prev_merged = F.lag("is_merged").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~(F.col("state").eqNullSafe(prev_state) & F.col("is_merged").eqNullSafe(prev_merged))
    marked = versions.withColumn("starts_run", changed.cast("int"))
    numbered = marked.withColumn(
        "seq", F.sum("starts_run").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")
    )
    return numbered.groupBy("pr_id", "seq").agg(
        F.first("state").alias("state"),
        F.first("is_merged").alias("is_merged"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
        F.sum("copies").alias("snapshots"),
    )


# ------------------------------------------------------------------------ jobs

def shared_commit_shas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_commit_shas_report(Bronze.read(spark, tables_dir).raw_commits)


def repositories_with_multiple_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repositories_with_multiple_names_report(models_from(spark, tables_dir).stg_repositories)


def repository_star_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repository_star_history_report(Bronze.read(spark, tables_dir).raw_repositories)


def pull_request_state_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pull_request_state_history_report(Bronze.read(spark, tables_dir).raw_pull_requests)

