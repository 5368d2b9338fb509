"""Reading the raw tables.

The raw data lives in one folder: three bronze logs (``raw_repositories``,
``raw_commits``, ``raw_pull_requests``) with the envelope
``(repo_name, ingested_at, raw_payload)``, and ``landed_files`` with one row per
landed JSON document.  Each is a Parquet dataset named ``<table>.parquet``.
Only the needed columns are selected, so the scan reads nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.session import configure

# The three bronze logs, in load order, with the entity each one holds.
BRONZE_TABLES = ("raw_repositories", "raw_commits", "raw_pull_requests")
ENTITIES = ("repositories", "commits", "pull_requests")
TABLE_OF_ENTITY = dict(zip(ENTITIES, BRONZE_TABLES))
ENTITY_OF_TABLE = dict(zip(BRONZE_TABLES, ENTITIES))

ENVELOPE_COLUMNS = ("repo_name", "ingested_at", "raw_payload")
LANDED_COLUMNS = ("file_path", "entity", "ingestion_date", "content", "modified_at")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One bronze log, envelope columns only, ``ingested_at`` as a timestamp."""
    df = read_table(spark, root, name).select("repo_name", "ingested_at", "raw_payload")
    return df.select(
        F.col("repo_name").cast("string").alias("repo_name"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        F.col("raw_payload").cast("string").alias("raw_payload"),
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed-files table: one row per landed JSON document."""
    return read_table(spark, root, "landed_files").select(*LANDED_COLUMNS)


@dataclass(frozen=True)
class Bronze:
    """The three bronze logs as DataFrames."""

    raw_repositories: DataFrame
    raw_commits: DataFrame
    raw_pull_requests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Bronze":
        configure(spark)
        return cls(*(read_bronze(spark, root, name) for name in BRONZE_TABLES))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.table(name)) for name in BRONZE_TABLES]

    def restrict(self, predicate) -> "Bronze":
        """The same logs filtered by one predicate on the envelope columns."""
        return Bronze(*(self.table(name).where(predicate) for name in BRONZE_TABLES))
