"""Landed JSON documents: naming, shape and records.

A landed file sits at ``<root>/<entity>/ingestion_date=<day>/<owner>_<repo>.json``
and holds one indented JSON document: an object for a repository, an array of
records for commits and pull requests.  The file name is lossy: the ``/`` of
``owner/repo`` became ``_``, so the name is recovered by turning the *first*
underscore back into a slash.

Documents are handled as rows of a DataFrame with ``file_path``, ``entity``,
``ingestion_date`` and ``content``.  Either the landed-files table provides
them, or ``read_landing_folder`` reads a landing folder with Spark's
whole-file text reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.json import first_char, type_from_first_char

# Root shape each entity's files are expected to hold.
EXPECTED_ROOT = {"repositories": "object", "commits": "array", "pull_requests": "array"}


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def repo_name_from_path(path: Column) -> Column:
    """``owner/repo`` from ``.../<owner>_<repo>.json``: drop the final ``.json``,
    turn the first underscore into a slash (``a_b_c.json`` gives ``a/b_c``)."""
    stem = F.regexp_replace(file_name(path), r"\.json$", "")
    return F.regexp_replace(stem, r"^([^_]*)_", "$1/")


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` under ``<root>/<entity>/ingestion_date=<day>/`` as one row per file."""
    docs = spark.read.option("recursiveFileLookup", "false").text(
        f"{root.rstrip('/')}/*/ingestion_date=*/*.json", wholetext=True
    )
    path = F.col("_metadata.file_path")
    return docs.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"/([^/]+)/ingestion_date=[^/]+/[^/]*$", 1).alias("entity"),
        F.to_date(F.regexp_extract(path, r"ingestion_date=([^/]+)/", 1)).alias("ingestion_date"),
        F.col("value").alias("content"),
    )


def with_document_shape(docs: DataFrame) -> DataFrame:
    """Add ``document`` (the parsed variant), ``valid`` (content parses as JSON)
    and ``root_type`` (object, array, string, number, boolean, null; NULL when invalid)."""
    parsed = docs.withColumn("document", F.try_parse_json("content"))
    return parsed.withColumn("valid", F.col("document").isNotNull()).withColumn(
        "root_type", F.when(F.col("valid"), type_from_first_char(first_char(F.col("content"))))
    )


def record_count(document: Column, root_type: Column) -> Column:
    """Array length for an array root, 1 for any other valid root."""
    return F.when(root_type == "array", F.size(F.try_variant_get(document, "$", "array<variant>"))).when(
        root_type.isNotNull(), F.lit(1)
    ).cast("long")


def document_records(docs: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """One row per record: ``position`` (0-based) and ``record`` (its JSON text).

    An array root gives one row per element and ``[]`` none; any other root is
    one record at position 0.  Records are re-serialised from the parsed
    document, so they are one line each and equal to the element as JSON
    values.  Invalid documents give no rows, or with ``fail_on_invalid`` fail
    the job with an error naming the file.
    """
    shaped = with_document_shape(docs)
    if fail_on_invalid:
        shaped = shaped.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid JSON in landed file "), F.col("file_path")))
            ),
        )
    elements = F.when(
        F.col("root_type") == "array", F.try_variant_get(F.col("document"), "$", "array<variant>")
    ).when(F.col("valid"), F.array(F.col("document")))
    exploded = shaped.select("*", F.posexplode(elements).alias("position", "_element"))
    return exploded.select(
        *[c for c in shaped.columns if c != "document"],
        F.col("position").cast("long").alias("position"),
        F.to_json(F.col("_element")).alias("record"),
    )


def record_type(record: Column) -> Column:
    """JSON type of one record's text."""
    return type_from_first_char(first_char(record))
