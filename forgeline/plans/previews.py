"""Quick looks at tables: a few ordered rows, or rows turned into column-value pairs.

Every preview orders before it limits, so it returns the same rows on every
run.  ``orderBy(...).limit(n)`` is planned as a distributed top-k, so a preview
of a large table reads it once and keeps only ``n`` rows per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.text import PREVIEW_WIDTH, text_prefix, truncate_value
from forgeline.plans.model_jobs import models_from
from forgeline.sources.tables import Bronze

PREVIEW_ROWS = 3
MESSAGE_PREVIEW_LENGTH = 40


def preview_repositories_report(stg_repos: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` staged repositories by name: id, full name, stars, language."""
    return stg_repos.orderBy("repo_name").limit(n).select("repo_id", "full_name", "stars_count", "primary_language")


def preview_commits_report(stg_commits: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` staged commits by sha, with a 40-character message preview."""
    return stg_commits.orderBy("commit_sha").limit(n).select(
        "repo_name", "author_name", "commit_date",
        text_prefix(F.col("commit_message"), MESSAGE_PREVIEW_LENGTH).alias("message_preview"),
    )


def preview_pull_requests_report(stg_prs: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` staged PRs by id: repository, number, title, state, author, merge flag."""
    return stg_prs.orderBy("pr_id").limit(n).select(
        "repo_name", "pr_number", "title", "state", "author_username", "is_merged"
    )


def preview_table_report(df: DataFrame, n: int = 1, width: int = PREVIEW_WIDTH) -> DataFrame:
    """The first ``n`` rows (ordered by every column, NULLs first) as column-value pairs.

    Values are cast to text (timestamps in the session time zone, which
    ``configure`` sets to UTC) and cut to ``width`` characters plus a marker.
    """
    columns = df.columns
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in columns]).limit(n)
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    numbered = top.withColumn("row_number", F.row_number().over(order).cast("long"))
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).cast("long").alias("position"),
            F.lit(c).alias("column_name"),
            truncate_value(F.col(c).cast("string"), width).alias("value"),
        )
        for i, c in enumerate(columns)
    ]))
    return numbered.select("row_number", pairs.alias("pair")).select(
        "row_number", "pair.position", "pair.column_name", "pair.value"
    )


# ------------------------------------------------------------------------ jobs

def preview_repositories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_repositories_report(models_from(spark, tables_dir).stg_repositories)


def preview_commits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_commits_report(models_from(spark, tables_dir).stg_commits)


def preview_pull_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_pull_requests_report(models_from(spark, tables_dir).stg_pull_requests)


def preview_table_job(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` rows of each bronze log."""
    previews = [preview_table_report(log, n).select(F.lit(name).alias("table_name"), "*") for name, log in Bronze.read(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, previews)
