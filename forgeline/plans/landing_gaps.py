"""Find landed files that may have skipped history.

Each fetch holds only the latest page of a repository's commits or pull
requests.  If none of its records was known before, others between the last
fetch and this one may be missing.

Each record's first day is found once, over the logs and all files.  A file then
knows a record that has an earlier first day, and the records known before a
file are a running count over the repository's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.casts import safe_long
from forgeline.functions.json import json_scalar, parse_payload
from forgeline.sources.bronze import landed_records
from forgeline.sources.landing import file_name
from forgeline.sources.tables import TABLE_OF_ENTITY, Bronze, read_landed

#: The day number, counted from 1970, of records in the logs: earlier than any file.
LOGGED = -1_000_000_000


def record_key(payload: Column, entity: str) -> Column:
    """The key under which staging knows a record, as text; null without a usable one."""
    parsed = parse_payload(payload)
    if entity == "commits":
        return json_scalar(parsed, "$.sha")
    return safe_long(json_scalar(parsed, "$.id")).cast("string")


def landed_history_gaps(docs: DataFrame, bronze: Bronze) -> DataFrame:
    """For each landed file of commits or pull requests: its keys, those known before, and whether a gap is possible."""
    day = F.datediff("ingestion_date", F.lit("1970-01-01").cast("date"))
    files = docs.where(F.col("entity").isin("commits", "pull_requests")).select(
        "file_path", "entity", "ingestion_date", day.alias("day"), F.regexp_replace(file_name(F.col("file_path")), r"\.json\z", "").alias("repo")
    )
    landed, logged = [], []
    for entity in ("commits", "pull_requests"):
        records = landed_records(docs, entity, fail_on_invalid=False)
        landed.append(records.select("file_path", record_key(F.col("record"), entity).alias("key")))
        rows = bronze.table(TABLE_OF_ENTITY[entity])
        logged.append(rows.select(F.lit(entity).alias("entity"), F.translate("repo_name", "/", "_").alias("repo"), record_key(F.col("raw_payload"), entity).alias("key")))
    keys = landed[0].unionByName(landed[1]).where("key IS NOT NULL").distinct().join(files, "file_path")
    of_repo = ["entity", "repo", "key"]
    seen = keys.select(*of_repo, "day").unionByName(
        logged[0].unionByName(logged[1]).where("key IS NOT NULL").distinct().withColumn("day", F.lit(LOGGED))
    )
    first = seen.groupBy(*of_repo).agg(F.min("day").alias("first"))

    per_file = keys.join(first, of_repo).groupBy("file_path").agg(
        F.count("*").alias("file_keys"), F.count_if(F.col("first") < F.col("day")).alias("known_keys")
    )
    # A row for each repository and day on which keys came up, and one for each file.
    new = first.groupBy("entity", "repo", F.col("first").alias("day")).agg(F.count("*").alias("new"))
    before = Window.partitionBy("entity", "repo").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    running = files.unionByName(new, allowMissingColumns=True).withColumn("earlier_keys", F.coalesce(F.sum("new").over(before), F.lit(0)))
    counted = running.where("file_path IS NOT NULL").join(per_file, "file_path", "left").fillna(0, ["file_keys", "known_keys"])
    gap = (F.col("file_keys") > 0) & (F.col("earlier_keys") > 0) & (F.col("known_keys") == 0)
    return counted.select("file_path", "entity", "ingestion_date", "file_keys", "earlier_keys", "known_keys", gap.alias("possible_gap"))


def landed_history_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_history_gaps(read_landed(spark, tables_dir), Bronze.read(spark, tables_dir))
