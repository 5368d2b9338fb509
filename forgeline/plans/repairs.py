"""Repair stored logs: undo the loads of one day, and give records the repository names that they belong to.

Both can be stopped at any step and run again.  Undoing a day first keeps its
rows in a side table, then brings the staging models up to date, and takes the
rows out of the log last, so that a repeated run still finds its work.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.json import json_scalar, parse_payload
from forgeline.operators.merge import KeyedTable
from forgeline.plans.incremental import StagingTables
from forgeline.plans.landing_jobs import default_load_time
from forgeline.plans.retention import VERSIONS, stored_logs
from forgeline.plans.staging import stg_commits, stg_pull_requests, stg_repositories
from forgeline.session import removed_afterwards, run_folder
from forgeline.sources.bronze import bronze_envelope, landed_records
from forgeline.sources.logs import StoredLog, label, load_day
from forgeline.sources.tables import BRONZE_TABLES, ENTITY_OF_TABLE, ENVELOPE_COLUMNS, Bronze, read_landed

MODELS = {"raw_repositories": stg_repositories, "raw_commits": stg_commits, "raw_pull_requests": stg_pull_requests}
CHANGES = "model string, row_key string, effect string, staged_at timestamp"
RENAMED = "table_name string, repo_name string, true_name string, rows long"


# ---------------------------------------------------------------- undo a load

def keep_removed(log: StoredLog, removed: StoredLog, day: str) -> None:
    """Copy the log's rows of ``day`` to ``removed``, unless a run that was stopped later did so already."""
    version = log.current()
    taken = [label(p) for p in version.parts if p.name == day]
    known = removed.current() if removed.exists() else None
    notes = known.notes if known else {}
    if notes.get(day) != taken:
        written = removed.write(log.read(version, lambda part: part.name == day), load_day())
        removed.commit(version.schema, [*(known.parts if known else ()), *written], notes | {day: taken}, after=known.number if known else 0)


def staging_changes(versions: DataFrame, table: str, day: str) -> tuple[DataFrame, DataFrame]:
    """What staging does to each key without ``day``, and the rows that take the place of others.

    ``versions`` has all log rows of the keys concerned.  Rows differ exactly where their load stamps do.
    """
    key, stage = VERSIONS[table][1], MODELS[table]
    before = stage(versions).select(key, F.col("staged_at").alias("was"), F.lit(True).alias("there"))
    after = stage(versions.where(load_day() != day))
    both = before.join(after, key, "full").where(~F.col("was").eqNullSafe(F.col("staged_at")))
    effect = F.when(F.col("staged_at").isNull(), "removed").when(F.col("there"), "replaced").otherwise("returned")
    changes = both.select(key, effect.alias("effect"), "staged_at")
    return changes, both.where(F.col("staged_at").isNotNull()).select(*after.columns)


def revert_day(log: StoredLog, removed: StoredLog, model: KeyedTable, table: str, day: str) -> list[str]:
    """Take the rows of ``day`` out of one log and its staging model.

    Returns the folder with the changes (key, ``effect``, ``staged_at``), or nothing if the log has no such rows.
    """
    if not any(part.name == day for part in log.current().parts):
        return []
    keep_removed(log, removed, day)
    parse, key, _ = VERSIONS[table]
    with removed_afterwards(log.spark, f"{log.path}/changes") as folder:
        loaded = parse(log.read(keep=lambda part: part.name == day)).where(F.col(key).isNotNull()).select(key).distinct()
        concerned = parse(log.read(), ("raw_payload",)).join(loaded, key, "left_semi").select(*ENVELOPE_COLUMNS)
        concerned.write.parquet(folder)
        changes, rows = staging_changes(log.spark.read.parquet(folder), table, day)
        report = f"{removed.path}/changes/{day}-{uuid.uuid4().hex[:12]}"
        changes.write.parquet(report)
        model.merge(rows, log.spark.read.parquet(report).where("effect = 'removed'").select(key))
    log.remove_days({day})
    return [report]


def latest_day(logs: dict[str, StoredLog]) -> str | None:
    """The newest day of loads in any log."""
    return max((part.name for log in logs.values() for part in log.current().parts), default=None)


def revert_load(logs: dict[str, StoredLog], removed: dict[str, StoredLog], models: StagingTables, day: str) -> DataFrame:
    """Undo all loads of ``day`` (``YYYY-MM-DD``, UTC); returns ``model, row_key, effect, staged_at`` of each staging row that changed."""
    tables = dict(zip(BRONZE_TABLES, (models.repositories, models.commits, models.pull_requests)))
    spark = models.commits.spark
    found = [spark.createDataFrame([], CHANGES)]
    for name, log in logs.items():
        for report in revert_day(log, removed[name], tables[name], name, day):
            row_key = F.col(VERSIONS[name][1]).cast("string").alias("row_key")
            found.append(spark.read.parquet(report).select(F.lit(MODELS[name].__name__).alias("model"), row_key, "effect", "staged_at"))
    return reduce(DataFrame.unionByName, found)


def revert_load_job(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The staging rows that change when one day's loads, by default the newest day's, leave the logs."""
    folder = run_folder(spark, "revert_load")
    bronze = Bronze.read(spark, tables_dir)
    logs = stored_logs(spark, bronze, f"{folder}/logs")
    removed = {name: StoredLog(spark, f"{folder}/removed/{name}") for name in logs}
    day = day or latest_day(logs)
    if day is None:
        return spark.createDataFrame([], CHANGES)
    return revert_load(logs, removed, StagingTables(spark, f"{folder}/staging").create(bronze), str(day))


# ------------------------------------------------------------- repair the names

def true_name(raw: Column) -> Column:
    """``owner/repo`` from the address of a record: the first two segments of its path; empty or NULL without them."""
    return F.regexp_extract(json_scalar(parse_payload(raw), "$.html_url"), r"^[^/?#]+://[^/?#]+/([^/?#]+/[^/?#]+)", 1)


def with_true_name(rows: DataFrame) -> DataFrame:
    """Add ``true_name`` where a row's name differs from it only by which underscore became the slash, else NULL."""
    named = rows.withColumn("true_name", true_name(F.col("raw_payload")))
    flat = lambda column: F.translate(F.col(column), "/", "_")
    misfiled = (F.col("true_name") != F.col("repo_name")) & (flat("true_name") == flat("repo_name"))
    return named.withColumn("true_name", F.when(misfiled, F.col("true_name")))


def repair_names(log: StoredLog, report: str) -> DataFrame:
    """Give misfiled rows of a log their true names; returns ``repo_name, true_name, rows``, kept at ``report``.

    Only days with such rows are written anew.
    """
    counts = with_true_name(log.read()).where(F.col("true_name").isNotNull()).groupBy(
        load_day().alias("day"), "repo_name", "true_name"
    ).agg(F.count(F.lit(1)).alias("rows"))
    counts.write.parquet(report)
    counts = log.spark.read.schema(counts.schema).parquet(report)
    # One row for each day of loads.
    days = {r["day"] for r in counts.select("day").distinct().collect()}
    if days:
        rows = with_true_name(log.read(keep=lambda part: part.name in days))
        log.replace_days(days, rows.withColumn("repo_name", F.coalesce("true_name", "repo_name")))
    return counts.groupBy("repo_name", "true_name").agg(F.sum("rows").alias("rows"))


def repair_repository_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows renamed in each log after the landed files, whose names hide where an owner's name ends, were loaded."""
    folder = run_folder(spark, "repair_repository_names")
    logs = stored_logs(spark, Bronze.read(spark, tables_dir), f"{folder}/logs")
    docs = read_landed(spark, tables_dir)
    stamp = default_load_time(docs)
    repaired = [spark.createDataFrame([], RENAMED)]
    for name, log in logs.items():
        if stamp is not None:
            log.append(bronze_envelope(landed_records(docs, ENTITY_OF_TABLE[name]), stamp))
        repaired.append(repair_names(log, f"{folder}/renamed/{name}").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, repaired)
