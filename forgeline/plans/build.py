"""Building and publishing the models, the nightly run, and bronze maintenance.

``build_models`` writes the eight models in dependency order as fully
replaced Parquet tables in a catalog database.  Each model after staging
reads the *published* tables of the models before it, so the expensive
staging work (JSON parsing, de-duplication) runs once per build, not once per
downstream model.  Writing a table also cuts the lineage between stages.

Bronze logs seen by these jobs are the given logs plus a writable bronze
namespace that loads append to; the given logs are never written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.time import utc_instant
from forgeline.plans import marts
from forgeline.plans.landing_jobs import default_load_time, fresh_namespace
from forgeline.plans.marts import MODEL_NAMES
from forgeline.plans.staging import stg_commits, stg_pull_requests, stg_repositories
from forgeline.plans.quality import quality_report
from forgeline.session import configure, run_folder
from forgeline.sources.bronze import BronzeNamespace, load_entity, load_landed
from forgeline.sources.tables import BRONZE_TABLES, ENTITIES, TABLE_OF_ENTITY, Bronze, read_landed, table_path


class ModelStore:
    """A catalog database where models are published as Parquet tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def ensure(self) -> "ModelStore":
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        return self

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def publish(self, name: str, df: DataFrame, kind: str = "table") -> DataFrame:
        """Expose ``df`` as model ``name`` and return what readers will see.

        ``kind="table"`` writes a fully replaced Parquet table; ``kind="view"``
        registers a temporary view that recomputes from its inputs when read.
        """
        if kind == "view":
            df.createOrReplaceTempView(name)
            return self.spark.table(name)
        df.write.mode("overwrite").format("parquet").saveAsTable(self.qualified(name))
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))


def fresh_store(spark: SparkSession, job: str) -> ModelStore:
    folder = run_folder(spark, job)
    return ModelStore(spark, "models_" + folder.rsplit("-", 1)[-1], folder + "/models.db").ensure()


def publish_models(bronze: Bronze, store: ModelStore, as_of=None, staging_kind: str = "table") -> dict[str, DataFrame]:
    """Build and publish all eight models, each from the published models it reads.

    Staging is published as tables by default (it feeds several models, so
    writing it once avoids parsing payloads again); ``staging_kind="view"``
    publishes it as views instead.  Dimensions, facts and the mart are always
    fully replaced tables.
    """
    store.ensure()
    out: dict[str, DataFrame] = {}
    out["stg_repositories"] = store.publish(
        "stg_repositories", stg_repositories(bronze.raw_repositories), staging_kind)
    out["stg_commits"] = store.publish("stg_commits", stg_commits(bronze.raw_commits), staging_kind)
    out["stg_pull_requests"] = store.publish(
        "stg_pull_requests", stg_pull_requests(bronze.raw_pull_requests), staging_kind)
    out["dim_repositories"] = store.publish("dim_repositories", marts.dim_repositories(out["stg_repositories"]))
    out["dim_authors"] = store.publish(
        "dim_authors", marts.dim_authors(out["stg_commits"], out["stg_pull_requests"], as_of)
    )
    out["fct_commits"] = store.publish("fct_commits", marts.fct_commits(out["stg_commits"], out["stg_repositories"]))
    out["fct_pull_requests"] = store.publish(
        "fct_pull_requests", marts.fct_pull_requests(out["stg_pull_requests"], out["stg_repositories"])
    )
    out["mart_repository_overview"] = store.publish(
        "mart_repository_overview",
        marts.mart_repository_overview(out["dim_repositories"], out["fct_commits"], out["fct_pull_requests"], as_of),
    )
    return out


def row_counts(published: dict[str, DataFrame]) -> DataFrame:
    """One row per model: ``model`` and ``row_count`` of its published table."""
    frames = [
        published[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        for name in MODEL_NAMES
    ]
    return reduce(DataFrame.unionByName, frames)


def bronze_with_loads(base: Bronze, namespace: BronzeNamespace) -> Bronze:
    """The given logs followed by everything appended to ``namespace``."""
    return Bronze(*(
        base.table(name).unionByName(namespace.table(name).select("repo_name", "ingested_at", "raw_payload"))
        for name in BRONZE_TABLES
    ))


# ------------------------------------------------------------------------ jobs

def build_models_job(spark: SparkSession, tables_dir: str, as_of=None, store: ModelStore | None = None) -> DataFrame:
    """Rebuild and publish all models from the bronze logs; return row counts per model."""
    bronze = Bronze.read(spark, tables_dir)
    store = store or fresh_store(spark, "build_models")
    return row_counts(publish_models(bronze, store, as_of))


def quality_report_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Build the models, run the 23 checks on the published tables, keep the report as a table."""
    store = fresh_store(spark, "quality_report")
    published = publish_models(Bronze.read(spark, tables_dir), store, as_of)
    return store.publish("quality_report", quality_report(published.__getitem__))


def nightly_refresh_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Load landed files into bronze, rebuild every model over full history, run the checks.

    A failed load raises before any model is rebuilt.  Failing checks do not
    undo the load or the build; they are reported.
    """
    configure(spark)
    docs = read_landed(spark, tables_dir)
    as_of = as_of if as_of is not None else default_load_time(docs)
    namespace = fresh_namespace(spark, "nightly_refresh")
    load_landed(namespace, docs, as_of)
    bronze = bronze_with_loads(Bronze.read(spark, tables_dir), namespace)
    store = fresh_store(spark, "nightly_refresh_models")
    published = publish_models(bronze, store, as_of)
    return store.publish("quality_report", quality_report(published.__getitem__))


def restart_interrupted_load_job(spark: SparkSession, tables_dir: str, as_of=None, k: int = 1) -> DataFrame:
    """Finish a load that stopped after its first ``k`` entities.

    The stand-in for the interrupted state is the given logs plus the first
    ``k`` entities' landed records stamped ``as_of``.  The restart appends the
    landed records of exactly the entities holding no row stamped ``as_of``;
    running it again appends nothing.
    """
    configure(spark)
    docs = read_landed(spark, tables_dir)
    as_of = as_of if as_of is not None else default_load_time(docs)
    namespace = fresh_namespace(spark, "restart_interrupted_load").ensure()
    base = Bronze.read(spark, tables_dir)
    for entity in ENTITIES[:k]:
        load_entity(namespace, docs, entity, as_of)
    return restart_load(spark, base, namespace, docs, as_of)


def restart_load(spark: SparkSession, base: Bronze, namespace: BronzeNamespace, docs: DataFrame, as_of) -> DataFrame:
    """Append landed records for entities with no row stamped ``as_of``; report per entity."""
    stamp = utc_instant(as_of)
    rows = []
    for entity in ENTITIES:
        table = TABLE_OF_ENTITY[entity]
        log = base.table(table).unionByName(namespace.table(table).select("repo_name", "ingested_at", "raw_payload"))
        before = log.count()
        loaded = not log.where(F.col("ingested_at") == stamp).isEmpty()
        appended = 0 if loaded else load_entity(namespace, docs, entity, as_of)
        rows.append((entity, before, appended, before + appended))
    return spark.createDataFrame(rows, "entity string, rows_before long, rows_appended long, rows_after long")


def table_inventory_report(spark: SparkSession, database: str) -> DataFrame:
    """Every table of ``database`` with its columns in order and its row count."""
    # listTables also returns the session's temporary views; they belong to no namespace.
    tables = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    column_rows = []
    for table in tables:
        for position, column in enumerate(spark.catalog.listColumns(f"`{database}`.`{table}`"), start=1):
            column_rows.append((table, position, column.name, column.dataType, bool(column.nullable)))
    columns = spark.createDataFrame(
        column_rows, "table_name string, position long, column_name string, data_type string, nullable boolean"
    )
    counts = reduce(DataFrame.unionByName, [
        spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ])
    return columns.join(counts, "table_name", "left").orderBy("table_name", "position")


def table_inventory_job(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Register the bronze logs of ``tables_dir`` in a namespace (no copy) and list it."""
    configure(spark)
    if database is None:
        folder = run_folder(spark, "inventory")
        database = "inventory_" + folder.rsplit("-", 1)[-1]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}/inventory.db'")
        for table in BRONZE_TABLES:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet "
                f"LOCATION '{table_path(tables_dir, table)}'"
            )
    return table_inventory_report(spark, database)

