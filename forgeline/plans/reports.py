"""Reports over the gold models: audits, dashboard datasets and activity views.

Each ``*_report`` function is a DataFrame transformation over models; each
``*_job`` reads the bronze folder, builds the models it needs and applies it.
Aggregations run on pre-aggregated or keyed data, so hot repositories and hot
accounts shrink in partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.text import fold_name, surrogate_key
from forgeline.functions.time import (
    collect_instant,
    month_start,
    utc_date,
    utc_instant,
    week_start,
    whole_hours_between,
)
from forgeline.operators.joins import exclude_sentinel
from forgeline.operators.ranking import competition_rank
from forgeline.plans.marts import MART_REUSE, Models
from forgeline.plans.model_jobs import models_from
from forgeline.plans.staging import UNKNOWN_COMMIT_AUTHOR, UNKNOWN_PR_AUTHOR


# ------------------------------------------------------------------ mart views

def audit_gold_report(mart: DataFrame) -> DataFrame:
    """How popular and how active each repository is, most starred first."""
    return mart.select(
        "repo_name", "primary_language", "stars_count", "total_commits", "total_prs",
        "merged_prs_count", "avg_pr_resolution_hours",
    ).orderBy(F.col("stars_count").desc_nulls_last(), F.col("repo_name").asc())


def repository_comparison_report(mart: DataFrame) -> DataFrame:
    """Repositories by stars and forks, with a competition rank by stars."""
    ranked = competition_rank(
        mart.select("repo_name", "full_name", "owner_name", "stars_count", "forks_count"),
        "stars_count",
        descending=True,
        name="stars_rank",
    )
    return ranked.orderBy(F.col("stars_rank").asc_nulls_last(), F.col("repo_name").asc())


def pr_lead_time_report(mart: DataFrame) -> DataFrame:
    """Mean resolution hours beside PR counts, for repositories with PRs."""
    return (
        mart.where(F.col("total_prs") > 0)
        .select("repo_name", "total_prs", "merged_prs_count", "open_prs_count", "avg_pr_resolution_hours")
        .orderBy(F.col("avg_pr_resolution_hours").desc(), F.col("repo_name").asc())
    )


def language_summary_report(mart: DataFrame) -> DataFrame:
    """Per primary language (NULL is its own group): repositories, stars, activity."""
    return mart.groupBy("primary_language").agg(
        F.count(F.lit(1)).alias("repositories"),
        F.sum("stars_count").alias("stars"),
        F.sum("total_commits").alias("commits"),
        F.sum("total_prs").alias("prs"),
        F.sum("merged_prs_count").alias("merged_prs"),
    )


def owner_summary_report(mart: DataFrame) -> DataFrame:
    """Per owner: repositories, stars, forks, commits and PRs."""
    return mart.groupBy("owner_name").agg(
        F.count(F.lit(1)).alias("repositories"),
        F.sum("stars_count").alias("stars"),
        F.sum("forks_count").alias("forks"),
        F.sum("total_commits").alias("commits"),
        F.sum("total_prs").alias("prs"),
    )


# ------------------------------------------------------------- author views

def contributor_activity_report(dim_authors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors with most contributions, ties by name; ranked 1..n.

    ``orderBy().limit(n)`` is a distributed top-k: each task keeps its best
    ``n`` rows and only those are merged.
    """
    top = dim_authors.select("author_name", "total_commits", "total_prs", "total_contributions").orderBy(
        F.col("total_contributions").desc(), F.col("author_name").asc()
    ).limit(n)
    order = Window.orderBy(F.col("total_contributions").desc(), F.col("author_name").asc())
    return top.select(
        F.row_number().over(order).cast("long").alias("rank"),
        "author_name", "total_commits", "total_prs", "total_contributions",
    )


def case_variant_authors_report(dim_authors: DataFrame) -> DataFrame:
    """Author names that differ only in letter case or surrounding white space."""
    folded = dim_authors.select(fold_name(F.col("author_name")).alias("folded_name"), "author_name", "total_contributions")
    return (
        folded.groupBy("folded_name")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.sort_array(F.collect_list("author_name")).alias("variants"),
            F.sum("total_contributions").alias("total_contributions"),
        )
        .where(F.col("variant_count") >= 2)
    )


def commits_with_author_id_report(fct_commits: DataFrame) -> DataFrame:
    """Each commit fact with its author dimension key.

    The dimension's key is the MD5 of the exact name, and the dimension holds
    every commit author except the placeholder, so the key is computed from the
    name directly.  That gives the same value as a lookup without shuffling
    commits by author, where a few bot accounts would make hot partitions.
    """
    name = F.col("author_name")
    known = name.isNotNull() & (name != UNKNOWN_COMMIT_AUTHOR)
    return fct_commits.select(
        "commit_sha", "repo_id", "author_name", F.when(known, surrogate_key(name)).alias("author_id")
    )


def author_repo_contributions_report(fct_commits: DataFrame, fct_prs: DataFrame) -> DataFrame:
    """Commits and PRs per contributor name and repository, 0 when none."""
    commits = (
        exclude_sentinel(fct_commits, "author_name", UNKNOWN_COMMIT_AUTHOR)
        .groupBy("author_name", "repo_name")
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    prs = (
        exclude_sentinel(fct_prs, "author_username", UNKNOWN_PR_AUTHOR)
        .groupBy(F.col("author_username").alias("author_name"), "repo_name")
        .agg(F.count(F.lit(1)).alias("prs"))
    )
    joined = commits.join(prs, ["author_name", "repo_name"], "full")
    return joined.select(
        "author_name",
        "repo_name",
        F.coalesce("commits", F.lit(0)).cast("long").alias("commits"),
        F.coalesce("prs", F.lit(0)).cast("long").alias("prs"),
    )


# ------------------------------------------------------------- commit views

def commit_distribution_report(fct_commits: DataFrame) -> DataFrame:
    """Commits per repository, UTC weekday and hour (dated commits only)."""
    return (
        fct_commits.where(F.col("commit_date").isNotNull())
        .groupBy("repo_name", "commit_day_of_week", "commit_hour")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def commit_heatmap_report(fct_commits: DataFrame) -> DataFrame:
    """All 168 weekday-hour cells with commits and share of all dated commits."""
    spark = fct_commits.sparkSession
    cells = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("long").alias("commit_day_of_week"),
        (F.col("id") % 24).cast("long").alias("commit_hour"),
    )
    counts = (
        fct_commits.where(F.col("commit_date").isNotNull())
        .groupBy("commit_day_of_week", "commit_hour")
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    # Both sides have at most 168 rows, so the whole-table window below is bounded.
    filled = cells.join(counts, ["commit_day_of_week", "commit_hour"], "left").withColumn(
        "commits", F.coalesce("commits", F.lit(0)).cast("long")
    )
    total = F.sum("commits").over(Window.partitionBy())
    return filled.select(
        "commit_day_of_week", "commit_hour", "commits",
        F.when(total > 0, F.col("commits") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def commits_per_repo_day_report(fct_commits: DataFrame) -> DataFrame:
    """Commits and distinct authors per repository and UTC day."""
    return (
        fct_commits.where(F.col("commit_date_day").isNotNull())
        .groupBy("repo_name", "commit_date_day")
        .agg(F.count(F.lit(1)).alias("commits"), F.count_distinct("author_name").alias("distinct_authors"))
    )


def commit_message_length_stats_report(fct_commits: DataFrame) -> DataFrame:
    """Message length habits per repository."""
    length = F.col("commit_message_length")
    return fct_commits.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("commits"),
        F.avg(length).alias("avg_length"),
        F.max(length).alias("max_length"),
        F.count_if(length == 0).alias("empty_messages"),
        F.count_if(F.col("commit_message").isNull()).alias("null_messages"),
    )


def new_contributors_monthly_report(fct_commits: DataFrame) -> DataFrame:
    """Per repository and month: authors whose first commit there falls in it, and active authors.

    Commits are first reduced to distinct (repository, author, month) triples,
    so the per-author window only sees one row per active month.
    """
    monthly = (
        fct_commits.where(F.col("commit_date").isNotNull() & (F.col("author_name") != UNKNOWN_COMMIT_AUTHOR))
        .select("repo_name", "author_name", month_start(utc_date(F.col("commit_date"))).alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("repo_name", "author_name"))
    return (
        monthly.withColumn("first_month", first)
        .groupBy("repo_name", "month")
        .agg(
            F.count_if(F.col("month") == F.col("first_month")).alias("new_authors"),
            F.count(F.lit(1)).alias("active_authors"),
        )
    )


def orphan_facts_report(fct_commits: DataFrame, fct_prs: DataFrame) -> DataFrame:
    """Repository names on facts with no dimension row, with row counts."""

    def side(df: DataFrame, fact: str) -> DataFrame:
        return (
            df.where(F.col("repo_id").isNull())
            .groupBy("repo_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("staged_at").alias("first_staged_at"))
            .select(F.lit(fact).alias("fact"), "repo_name", "rows", "first_staged_at")
        )

    return side(fct_commits, "commits").unionByName(side(fct_prs, "pull_requests"))


# --------------------------------------------------------- pull request views

def pr_weekly_throughput_report(fct_prs: DataFrame) -> DataFrame:
    """PRs opened, closed and merged per repository and Monday-based week."""
    events = fct_prs.select(
        "repo_name",
        F.explode(
            F.array(
                F.struct(F.lit("opened").alias("kind"), F.col("created_at").alias("at")),
                F.struct(F.lit("closed").alias("kind"), F.col("closed_at").alias("at")),
                F.struct(F.lit("merged").alias("kind"), F.col("merged_at").alias("at")),
            )
        ).alias("event"),
    ).where(F.col("event.at").isNotNull())
    return (
        events.groupBy("repo_name", week_start(utc_date(F.col("event.at"))).alias("week_start"))
        .agg(
            F.count_if(F.col("event.kind") == "opened").alias("opened"),
            F.count_if(F.col("event.kind") == "closed").alias("closed"),
            F.count_if(F.col("event.kind") == "merged").alias("merged"),
        )
    )


def open_pr_aging_report(fct_prs: DataFrame, as_of) -> DataFrame:
    """Still-open PRs with whole hours waited at ``as_of``."""
    return fct_prs.where(F.col("state") == "open").select(
        "pr_id", "repo_name", "pr_number", "author_username", "created_at",
        whole_hours_between(F.col("created_at"), utc_instant(as_of)).alias("age_hours"),
    )


def latest_load_time(models: Models):
    """The newest ``ingested_at`` of the PR log: the default 'now' of PR reports."""
    return collect_instant(models.bronze.raw_pull_requests, F.max("ingested_at"))


# ------------------------------------------------------------------------ jobs

def audit_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_gold_report(models_from(spark, tables_dir, reuse=MART_REUSE).mart_repository_overview)


def repository_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repository_comparison_report(models_from(spark, tables_dir, reuse=MART_REUSE).mart_repository_overview)


def pr_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr_lead_time_report(models_from(spark, tables_dir, reuse=MART_REUSE).mart_repository_overview)


def language_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_summary_report(models_from(spark, tables_dir, reuse=MART_REUSE).mart_repository_overview)


def owner_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_summary_report(models_from(spark, tables_dir, reuse=MART_REUSE).mart_repository_overview)


def contributor_activity_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return contributor_activity_report(models_from(spark, tables_dir).dim_authors, n)


def case_variant_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_variant_authors_report(models_from(spark, tables_dir).dim_authors)


def commits_with_author_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commits_with_author_id_report(models_from(spark, tables_dir).fct_commits)


def author_repo_contributions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = models_from(spark, tables_dir, reuse=MART_REUSE)
    return author_repo_contributions_report(models.fct_commits, models.fct_pull_requests)


def commit_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_distribution_report(models_from(spark, tables_dir).fct_commits)


def commit_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_heatmap_report(models_from(spark, tables_dir).fct_commits)


def commits_per_repo_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commits_per_repo_day_report(models_from(spark, tables_dir).fct_commits)


def commit_message_length_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_message_length_stats_report(models_from(spark, tables_dir).fct_commits)


def new_contributors_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_contributors_monthly_report(models_from(spark, tables_dir).fct_commits)


def orphan_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = models_from(spark, tables_dir, reuse=MART_REUSE)
    return orphan_facts_report(models.fct_commits, models.fct_pull_requests)


def pr_weekly_throughput_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr_weekly_throughput_report(models_from(spark, tables_dir).fct_pull_requests)


def open_pr_aging_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open PR ages at ``as_of``; by default at the latest PR load."""
    models = models_from(spark, tables_dir)
    if as_of is None:
        as_of = latest_load_time(models)
    return open_pr_aging_report(models.fct_pull_requests, as_of)
