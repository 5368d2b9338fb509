"""Approximate distinct counts and quantiles for very large fact tables.

Exact distinct counts need every distinct value of a group shuffled to one
place; HyperLogLog++ sketches (``approx_count_distinct``) are merged map-side
instead, so their cost does not grow with the number of distinct authors.
Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
with a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.plans.model_jobs import models_from

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_committers_report(fct_commits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per repository id: exact commits and estimated distinct author names."""
    return (
        fct_commits.where(F.col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.approx_count_distinct("author_name", rsd).cast("double").alias("distinct_committers_estimate"),
        )
    )


def approx_daily_active_authors_report(fct_commits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact commits and estimated distinct author names."""
    return (
        fct_commits.where(F.col("commit_date_day").isNotNull())
        .groupBy("commit_date_day")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.approx_count_distinct("author_name", rsd).cast("double").alias("active_authors_estimate"),
        )
    )


def approx_resolution_quantiles_report(fct_prs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per repository id: resolved PRs, and median and 90th percentile resolution hours."""
    hours = F.col("resolution_time_hours")
    quantiles = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        fct_prs.where(F.col("repo_id").isNotNull() & hours.isNotNull())
        .groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("resolved_prs"), quantiles.alias("q"))
        .select(
            "repo_id",
            "resolved_prs",
            F.col("q")[0].cast("double").alias("p50_hours"),
            F.col("q")[1].cast("double").alias("p90_hours"),
        )
    )


def approx_distinct_committers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_committers_report(models_from(spark, tables_dir).fct_commits)


def approx_daily_active_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_authors_report(models_from(spark, tables_dir).fct_commits)


def approx_resolution_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_resolution_quantiles_report(models_from(spark, tables_dir).fct_pull_requests)
