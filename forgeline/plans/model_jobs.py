"""Jobs that return one model, read from a folder of bronze tables.

Each job takes the session and the folder holding the raw tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgeline.plans.marts import MART_REUSE, Models
from forgeline.sources.tables import Bronze


def models_from(spark: SparkSession, tables_dir: str, as_of=None, reuse: tuple[str, ...] = ()) -> Models:
    """The model set over the bronze logs in ``tables_dir``; ``reuse`` names staging
    models to checkpoint because the job reads them more than once."""
    return Models(Bronze.read(spark, tables_dir), as_of, reuse)


def stg_repositories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_from(spark, tables_dir).stg_repositories


def stg_commits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_from(spark, tables_dir).stg_commits


def stg_pull_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_from(spark, tables_dir).stg_pull_requests


def dim_repositories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_from(spark, tables_dir).dim_repositories


def dim_authors_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return models_from(spark, tables_dir, as_of).dim_authors


def fct_commits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_from(spark, tables_dir).fct_commits


def fct_pull_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_from(spark, tables_dir).fct_pull_requests


def mart_repository_overview_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return models_from(spark, tables_dir, as_of, reuse=MART_REUSE).mart_repository_overview
