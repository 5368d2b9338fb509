"""Activity views added on top of the models: automation share and repository renames.

* Bot share: how much of each repository's monthly activity comes from bot
  accounts (names or logins ending in ``[bot]``), so dashboards can separate
  automation from people.
* Rename history: for every repository id loaded under more than one name, the
  names in the order they first appeared, with their first and last load, from
  the bronze snapshots (staging keeps each name's latest row only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.time import month_start, utc_date
from forgeline.plans.marts import MART_REUSE
from forgeline.plans.model_jobs import models_from
from forgeline.plans.staging import parse_repositories
from forgeline.sources.tables import Bronze

# Suffix that marks automation accounts.
BOT_SUFFIX = "[bot]"


def is_bot(name: Column) -> Column:
    """True for names or logins ending in ``[bot]`` (any letter case)."""
    return F.coalesce(F.lower(name).endswith(BOT_SUFFIX), F.lit(False))


def bot_activity_share_report(fct_commits: DataFrame, fct_prs: DataFrame) -> DataFrame:
    """Per repository and UTC month: commits and PRs, those by bots, and the bot shares.

    Commits count in the month of their commit date, PRs in the month they
    were opened; rows without that date count nowhere.
    """
    commits = fct_commits.where(F.col("commit_date").isNotNull()).select(
        "repo_name", month_start(utc_date(F.col("commit_date"))).alias("month"),
        F.lit("commit").alias("kind"), is_bot(F.col("author_name")).alias("bot"),
    )
    prs = fct_prs.where(F.col("created_at").isNotNull()).select(
        "repo_name", month_start(utc_date(F.col("created_at"))).alias("month"),
        F.lit("pr").alias("kind"), is_bot(F.col("author_username")).alias("bot"),
    )
    counts = commits.unionByName(prs).groupBy("repo_name", "month").agg(
        F.count_if(F.col("kind") == "commit").alias("commits"),
        F.count_if((F.col("kind") == "commit") & F.col("bot")).alias("bot_commits"),
        F.count_if(F.col("kind") == "pr").alias("prs"),
        F.count_if((F.col("kind") == "pr") & F.col("bot")).alias("bot_prs"),
    )
    return counts.select(
        "repo_name", "month", "commits", "bot_commits", "prs", "bot_prs",
        F.when(F.col("commits") > 0, F.col("bot_commits") / F.col("commits")).alias("bot_commit_share"),
        F.when(F.col("prs") > 0, F.col("bot_prs") / F.col("prs")).alias("bot_pr_share"),
    )


def repository_rename_history_report(raw_repositories: DataFrame) -> DataFrame:
    """Names of each repository id seen under two or more names, in order of first load.

    Snapshots are first reduced to one row per (id, name) by a partial
    aggregation, so the per-id window sees one row per name.
    """
    snapshots = parse_repositories(raw_repositories).where(F.col("repo_id").isNotNull())
    names = snapshots.groupBy("repo_id", "repo_name").agg(
        F.min("ingested_at").alias("first_loaded_at"),
        F.max("ingested_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    per_id = Window.partitionBy("repo_id")
    ordered = names.withColumn("name_count", F.count(F.lit(1)).over(per_id)).withColumn(
        "name_order",
        F.row_number().over(per_id.orderBy("first_loaded_at", "repo_name")).cast("long"),
    )
    return ordered.where(F.col("name_count") >= 2).select(
        "repo_id", "name_order", "repo_name", "first_loaded_at", "last_loaded_at", "snapshots"
    )


def bot_activity_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = models_from(spark, tables_dir, reuse=MART_REUSE)
    return bot_activity_share_report(models.fct_commits, models.fct_pull_requests)


def repository_rename_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repository_rename_history_report(Bronze.read(spark, tables_dir).raw_repositories)
