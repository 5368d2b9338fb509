"""The 23 declared model checks and the report that runs them.

Rules, by model:

* unique: ``repo_id`` of stg_repositories, dim_repositories and the mart;
  ``commit_sha`` of stg_commits and fct_commits; ``pr_id`` of stg_pull_requests
  and fct_pull_requests; ``author_id`` of dim_authors (8 rules).
* not_null: stg_repositories ``repo_id`` and ``full_name``; stg_commits
  ``commit_sha`` and ``repo_name``; stg_pull_requests ``pr_id``;
  dim_repositories ``repo_id``; dim_authors ``author_id``; fct_commits
  ``commit_sha`` and ``repo_id``; fct_pull_requests ``pr_id`` and ``repo_id``;
  the mart's ``repo_id`` (12 rules).
* accepted_values: stg_pull_requests ``state`` in ('open', 'closed') (1 rule).
* relationships: ``repo_id`` of both facts must exist in dim_repositories
  (2 rules).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators.quality import (
    as_text,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)
from forgeline.plans.marts import ALL_STAGING, MART_REUSE, Models
from forgeline.plans.model_jobs import models_from

# (model, column) pairs declared unique.
UNIQUE_RULES = (
    ("stg_repositories", "repo_id"),
    ("stg_commits", "commit_sha"),
    ("stg_pull_requests", "pr_id"),
    ("dim_repositories", "repo_id"),
    ("dim_authors", "author_id"),
    ("fct_commits", "commit_sha"),
    ("fct_pull_requests", "pr_id"),
    ("mart_repository_overview", "repo_id"),
)
# (model, column) pairs declared not null.
NOT_NULL_RULES = (
    ("stg_repositories", "repo_id"),
    ("stg_repositories", "full_name"),
    ("stg_commits", "commit_sha"),
    ("stg_commits", "repo_name"),
    ("stg_pull_requests", "pr_id"),
    ("dim_repositories", "repo_id"),
    ("dim_authors", "author_id"),
    ("fct_commits", "commit_sha"),
    ("fct_commits", "repo_id"),
    ("fct_pull_requests", "pr_id"),
    ("fct_pull_requests", "repo_id"),
    ("mart_repository_overview", "repo_id"),
)
# Allowed pull-request states.
ACCEPTED_STATES = ("open", "closed")
ACCEPTED_VALUES_RULES = (("stg_pull_requests", "state", ACCEPTED_STATES),)
# (child model, column, parent model, parent column).
RELATIONSHIP_RULES = (
    ("fct_commits", "repo_id", "dim_repositories", "repo_id"),
    ("fct_pull_requests", "repo_id", "dim_repositories", "repo_id"),
)
# The column that identifies a row of each model in violation reports.
ROW_KEY = {
    "stg_repositories": "repo_name",
    "dim_repositories": "repo_name",
    "mart_repository_overview": "repo_name",
    "stg_commits": "commit_sha",
    "fct_commits": "commit_sha",
    "stg_pull_requests": "pr_id",
    "fct_pull_requests": "pr_id",
    "dim_authors": "author_name",
}

ModelLookup = Callable[[str], DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def dq_unique_report(model: ModelLookup) -> DataFrame:
    """Every duplicated non-NULL value of each unique rule."""
    return _union([
        check_unique(model(name), column).select(
            F.lit(name).alias("model"), F.lit(column).alias("column_name"),
            as_text(F.col("value")).alias("value"), "occurrences",
        )
        for name, column in UNIQUE_RULES
    ])


def dq_not_null_report(model: ModelLookup) -> DataFrame:
    """Every row violating a not-null rule, identified by its row key."""
    return _union([
        check_not_null(model(name), column).select(
            F.lit(name).alias("model"), F.lit(column).alias("column_name"),
            as_text(F.col(ROW_KEY[name])).alias("row_key"),
        )
        for name, column in NOT_NULL_RULES
    ])


def dq_accepted_values_report(model: ModelLookup) -> DataFrame:
    """Distinct unaccepted PR states with their row counts."""
    name, column, values = ACCEPTED_VALUES_RULES[0]
    return check_accepted_values(model(name), column, values)


def dq_relationships_report(model: ModelLookup, parent_filter: Column | None = None) -> DataFrame:
    """Fact rows whose repository id is missing from the (optionally filtered) dimension."""
    frames = []
    for child, column, parent, field in RELATIONSHIP_RULES:
        parent_df = model(parent) if parent_filter is None else model(parent).where(parent_filter)
        frames.append(
            check_relationships(model(child), column, parent_df, field).select(
                F.lit(child).alias("model"), as_text(F.col(ROW_KEY[child])).alias("row_key"), F.col(column).alias("repo_id")
            )
        )
    return _union(frames)


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def quality_report(model: ModelLookup) -> DataFrame:
    """One row per declared rule (23): failures and pass or fail.

    Not-null rules of one model are counted in a single pass over it.
    """
    rows = []
    for name, column in UNIQUE_RULES:
        failures = check_unique(model(name), column).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(failures.select(F.lit(name).alias("model"), F.lit(column).alias("column_name"),
                                    F.lit("unique").alias("check_name"), "failures"))
    by_model: dict[str, list[str]] = {}
    for name, column in NOT_NULL_RULES:
        by_model.setdefault(name, []).append(column)
    for name, columns in by_model.items():
        counts = model(name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = F.expr(
            "stack({n}, {args}) as (column_name, failures)".format(
                n=len(columns), args=", ".join(f"'{c}', `{c}`" for c in columns)
            )
        )
        rows.append(counts.select(stack).select(F.lit(name).alias("model"), "column_name",
                                                F.lit("not_null").alias("check_name"), "failures"))
    for name, column, values in ACCEPTED_VALUES_RULES:
        failures = check_accepted_values(model(name), column, values).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(failures.select(F.lit(name).alias("model"), F.lit(column).alias("column_name"),
                                    F.lit("accepted_values").alias("check_name"), "failures"))
    for child, column, parent, field in RELATIONSHIP_RULES:
        failures = check_relationships(model(child), column, model(parent), field).agg(
            F.count(F.lit(1)).alias("failures"))
        rows.append(failures.select(F.lit(child).alias("model"), F.lit(column).alias("column_name"),
                                    F.lit("relationships").alias("check_name"), "failures"))
    report = _union(rows).withColumn("failures", F.col("failures").cast("long"))
    return report.withColumn("status", _status(F.col("failures")))


# ------------------------------------------------------------------------ jobs

def _lookup(models: Models) -> ModelLookup:
    return models.model


def dq_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_unique_report(_lookup(models_from(spark, tables_dir, reuse=ALL_STAGING)))


def dq_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_not_null_report(_lookup(models_from(spark, tables_dir, reuse=ALL_STAGING)))


def dq_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_accepted_values_report(_lookup(models_from(spark, tables_dir)))


def dq_relationships_job(spark: SparkSession, tables_dir: str, parent_filter: Column | None = None) -> DataFrame:
    return dq_relationships_report(_lookup(models_from(spark, tables_dir, reuse=MART_REUSE)), parent_filter)
