"""Bronze logs: the append-only raw tables and loads into them.

A bronze namespace is a catalog database holding ``raw_repositories``,
``raw_commits`` and ``raw_pull_requests``, each with the envelope
``(repo_name, ingested_at, raw_payload)``.  A load appends one batch per
entity, every row stamped with the same load time; nothing is de-duplicated,
so loading the same files twice doubles the rows.

Loads fail rather than write bad rows: a NULL envelope value or a document
that is not valid JSON raises inside the write job (``raise_error``), which
aborts the job's commit, so the failing entity appends nothing while entities
appended before it stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.time import utc_instant
from forgeline.sources.landing import document_records, repo_name_from_path
from forgeline.sources.tables import BRONZE_TABLES, ENTITIES, TABLE_OF_ENTITY

BRONZE_DDL = "repo_name STRING NOT NULL, ingested_at TIMESTAMP NOT NULL, raw_payload STRING NOT NULL"


class BronzeNamespace:
    """A catalog database holding the three bronze logs as Parquet tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def ensure(self) -> "BronzeNamespace":
        """Create the database and the three tables when missing."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for table in BRONZE_TABLES:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({BRONZE_DDL}) USING parquet")
        return self

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table(self, name: str) -> DataFrame:
        """The current contents of one log.

        The table's file listing is refreshed first: appends made from a
        streaming micro-batch run in the stream's own session and would not
        otherwise be visible here.
        """
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def append(self, table: str, batch: DataFrame) -> None:
        """Append one batch with the table's envelope (positional, like ``INSERT INTO``)."""
        batch.select("repo_name", "ingested_at", "raw_payload").write.insertInto(self.qualified(table))

    def has_load(self, table: str, as_of) -> bool:
        """True when ``table`` already holds a row stamped ``as_of``."""
        stamp = utc_instant(as_of)
        return not self.table(table).where(F.col("ingested_at") == stamp).isEmpty()


def required(column: str, message: str):
    """The column, or a task failure naming ``message`` when it is NULL."""
    return F.coalesce(F.col(column), F.raise_error(F.lit(message)))


def bronze_envelope(records: DataFrame, ingested_at) -> DataFrame:
    """``(repo_name, ingested_at, raw_payload)`` for a batch of records.

    Every value is required; a NULL fails the job.
    """
    stamped = records.select(
        F.col("repo_name"),
        utc_instant(ingested_at).alias("ingested_at"),
        F.col("record").alias("raw_payload"),
    )
    return stamped.select(
        required("repo_name", "bronze load: repo_name is NULL").alias("repo_name"),
        required("ingested_at", "bronze load: ingested_at is NULL").alias("ingested_at"),
        required("raw_payload", "bronze load: raw_payload is NULL").alias("raw_payload"),
    )


def landed_records(docs: DataFrame, entity: str, fail_on_invalid: bool = True) -> DataFrame:
    """The records of one entity's landed documents, with their repository name.

    With ``fail_on_invalid`` an invalid document fails the job, naming its file.
    """
    records = document_records(docs.where(F.col("entity") == entity), fail_on_invalid)
    return records.select(
        F.lit(entity).alias("entity"),
        repo_name_from_path(F.col("file_path")).alias("repo_name"),
        "file_path",
        "position",
        "record",
    )


def load_entity(namespace: BronzeNamespace, docs: DataFrame, entity: str, as_of) -> int:
    """Append one entity's landed records stamped ``as_of``; returns the rows appended.

    An entity with no records appends nothing.
    """
    table = TABLE_OF_ENTITY[entity]
    batch = bronze_envelope(landed_records(docs, entity), as_of)
    if batch.isEmpty():
        return 0
    stamped = namespace.table(table).where(F.col("ingested_at") == utc_instant(as_of))
    before = stamped.count()
    namespace.append(table, batch)
    return stamped.count() - before


def load_landed(namespace: BronzeNamespace, docs: DataFrame, as_of, entities=ENTITIES) -> dict[str, int]:
    """Load every landed document into the bronze logs, entity by entity, in order."""
    namespace.ensure()
    return {entity: load_entity(namespace, docs, entity, as_of) for entity in entities}

