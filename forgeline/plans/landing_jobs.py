"""Jobs over landed JSON documents: inventory, validation, splitting and loading.

All of them read the landed-files table (one row per document) and work per
document or per record; nothing is keyed across documents, so they run as a
single map stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.time import collect_instant, utc_instant
from forgeline.functions.json import variant_type
from forgeline.session import configure, run_folder
from forgeline.sources.bronze import BronzeNamespace, load_landed
from forgeline.sources.landing import (
    EXPECTED_ROOT,
    document_records,
    file_name,
    record_count,
    record_type,
    repo_name_from_path,
    with_document_shape,
)
from forgeline.sources.tables import ENTITIES, read_landed


def landed_documents_report(docs: DataFrame) -> DataFrame:
    """Every landed file with day, entity, repository, root type, record count and size."""
    shaped = with_document_shape(docs)
    return shaped.select(
        "file_path",
        "entity",
        "ingestion_date",
        repo_name_from_path(F.col("file_path")).alias("repo_name"),
        F.when(F.col("root_type").isin("object", "array"), F.col("root_type"))
        .when(F.col("valid"), F.lit("scalar"))
        .alias("root_type"),
        record_count(F.col("document"), F.col("root_type")).alias("record_count"),
        F.octet_length("content").cast("long").alias("content_bytes"),
    )


def explode_landed_records_report(docs: DataFrame) -> DataFrame:
    """One row per record of every landed file, with position and JSON type."""
    records = document_records(docs)
    return records.select("file_path", "position", "record", record_type(F.col("record")).alias("record_type"))


def validate_landed_files_report(docs: DataFrame) -> DataFrame:
    """Failed rules per landed file: valid_json, root_shape, name_pattern, repo_match.

    A file that is not valid JSON is checked for nothing else.
    """
    shaped = with_document_shape(docs).withColumn("repo_name", repo_name_from_path(F.col("file_path")))
    expected = F.create_map(*[x for kv in EXPECTED_ROOT.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    name = file_name(F.col("file_path"))
    full_name_leaf = F.try_variant_get(F.col("document"), "$.full_name", "variant")
    full_name = F.when(
        F.schema_of_variant(full_name_leaf) == "STRING", F.try_variant_get(full_name_leaf, "$", "string")
    )
    checks = F.array(
        F.struct(F.lit("valid_json").alias("rule"), (~F.col("valid")).alias("failed"),
                 F.lit(None).cast("string").alias("detail")),
        F.struct(F.lit("root_shape").alias("rule"),
                 (F.col("valid") & ~F.coalesce(F.col("root_type") == expected[F.col("entity")], F.lit(False))).alias("failed"),
                 F.col("root_type").alias("detail")),
        F.struct(F.lit("name_pattern").alias("rule"),
                 (F.col("valid") & ~name.rlike(r"^[^/]*_[^/]*\.json$")).alias("failed"),
                 F.lit(None).cast("string").alias("detail")),
        F.struct(F.lit("repo_match").alias("rule"),
                 (F.col("valid") & (F.col("entity") == "repositories") & full_name.isNotNull()
                  & (full_name != F.col("repo_name"))).alias("failed"),
                 full_name.alias("detail")),
    )
    return (
        shaped.select("file_path", F.explode(checks).alias("check"))
        .where(F.col("check.failed"))
        .select("file_path", F.col("check.rule").alias("rule"), F.col("check.detail").alias("detail"))
    )


def profile_arrays_report(docs: DataFrame) -> DataFrame:
    """For array documents: length, type of the first item and its first 12 keys.

    The keys come from the first item's own text, so they keep the order in
    which they appear in the file.
    """
    shaped = with_document_shape(docs).where(F.col("root_type") == "array")
    first_type = variant_type(F.try_variant_get(F.col("document"), "$[0]", "variant"))
    first_text = F.get_json_object(F.col("content"), "$[0]")
    keys = F.when(first_type == "object", F.slice(F.json_object_keys(first_text), 1, 12))
    return shaped.select(
        "file_path",
        F.json_array_length("content").cast("long").alias("array_length"),
        first_type.alias("first_item_type"),
        keys.alias("first_item_keys"),
    )


def land_records_by_day(docs: DataFrame, target: str) -> DataFrame:
    """Rewrite documents as one-record-per-line files under ``target``.

    Layout: ``<target>/entity=<e>/ingestion_date=<d>/repo_name=<r>/part-*.json``,
    each line ``{"position": n, "record": "<one-line JSON>"}``.  Written with
    dynamic partition overwrite, so rerunning a day replaces exactly the
    partitions it writes and leaves other days and repositories alone.
    Returns the layout read back.
    """
    records = document_records(docs, fail_on_invalid=True).select(
        "entity", "ingestion_date", repo_name_from_path(F.col("file_path")).alias("repo_name"), "position", "record"
    )
    (
        records.repartition("entity", "ingestion_date", "repo_name")
        .sortWithinPartitions("entity", "ingestion_date", "repo_name", "position")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("entity", "ingestion_date", "repo_name")
        .json(target)
    )
    return read_records_by_day(docs.sparkSession, target)


def read_records_by_day(spark: SparkSession, target: str) -> DataFrame:
    """The per-day record layout written by ``land_records_by_day``."""
    layout = spark.read.schema(
        "position long, record string, entity string, ingestion_date date, repo_name string"
    ).option("basePath", target).json(target)
    return layout.select("entity", "ingestion_date", "repo_name", "position", "record")


# ------------------------------------------------------------------------ jobs

def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_landed(spark, tables_dir)


def landed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_documents_report(_docs(spark, tables_dir))


def explode_landed_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_landed_records_report(_docs(spark, tables_dir))


def validate_landed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_landed_files_report(_docs(spark, tables_dir))


def profile_arrays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_arrays_report(_docs(spark, tables_dir))


def land_records_by_day_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the landed documents in the per-day record layout and read it back."""
    target = target or run_folder(spark, "land_records_by_day") + "/landing"
    return land_records_by_day(_docs(spark, tables_dir), target)


def default_load_time(docs: DataFrame):
    """The default load stamp: the newest ``modified_at`` among the landed files."""
    return collect_instant(docs, F.max("modified_at"))


def fresh_namespace(spark: SparkSession, job: str) -> BronzeNamespace:
    """A new, empty bronze namespace under this run's shared folder."""
    folder = run_folder(spark, job)
    database = "bronze_" + folder.rsplit("-", 1)[-1]
    return BronzeNamespace(spark, database, folder + "/bronze.db")


def bronze_rows(namespace: BronzeNamespace, entities=ENTITIES) -> DataFrame:
    """The namespace's three logs as one DataFrame with an ``entity`` column."""
    from forgeline.sources.tables import TABLE_OF_ENTITY

    frames = [
        namespace.table(TABLE_OF_ENTITY[e]).select(F.lit(e).alias("entity"), "repo_name", "ingested_at", "raw_payload")
        for e in entities
    ]
    return reduce(DataFrame.unionByName, frames)


def load_bronze_job(spark: SparkSession, tables_dir: str, as_of=None, namespace: BronzeNamespace | None = None) -> DataFrame:
    """Load every landed document into a bronze namespace and return the loaded rows.

    Without a namespace a fresh one is created in this run's shared folder.
    ``as_of`` defaults to the newest landed file's modification time.
    """
    docs = _docs(spark, tables_dir)
    as_of = as_of if as_of is not None else default_load_time(docs)
    namespace = namespace or fresh_namespace(spark, "load_bronze")
    load_landed(namespace, docs, as_of)
    return bronze_rows(namespace).where(F.col("ingested_at") == utc_instant(as_of))
