"""Keep bronze logs small: old versions of records that newer ones replaced move to an archive.

Staging reads only the newest version of each record, so the models stay the
same.  The archive gets its rows first; only then does the log lose them.  A run
that stops in between leaves rows in both, and the next run notices that the log
still has what was taken, forgets those archived rows and moves them again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.time import collect_instant, utc_instant
from forgeline.operators.dedup import latest_per_key
from forgeline.plans.staging import (
    commit_order,
    parse_commits,
    parse_pull_requests,
    parse_repositories,
    pull_request_order,
    repository_order,
)
from forgeline.session import removed_afterwards, run_folder
from forgeline.sources.logs import PLACE, StoredLog, label, load_day
from forgeline.sources.tables import Bronze

KEEP_DAYS = 30
#: For each log: how its payloads are read, the key of a record, and the order of its versions.
VERSIONS = {
    "raw_repositories": (parse_repositories, "repo_name", repository_order),
    "raw_commits": (parse_commits, "commit_sha", commit_order),
    "raw_pull_requests": (parse_pull_requests, "pr_id", pull_request_order),
}


def superseded_rows(log: StoredLog, table: str, before: dt.datetime) -> DataFrame:
    """File and place of the rows ingested before ``before`` that have a key and are not what staging picks for it."""
    parse, key, order = VERSIONS[table]
    # Each task sends one row for each key on, so a record with very many versions is no hot spot.
    picked = latest_per_key(parse(log.placed(), PLACE), [key], order()).select(*PLACE)
    last_day = before.strftime("%Y-%m-%d")
    old = parse(log.placed(lambda part: part.name <= last_day), PLACE).where(F.col("ingested_at") < utc_instant(before))
    return old.where(F.col(key).isNotNull()).select(*PLACE).join(picked, list(PLACE), "left_anti")


def archive_superseded(log: StoredLog, archive: StoredLog, table: str, keep_days: int = KEEP_DAYS) -> int:
    """Move the superseded rows of ``log`` that are older than ``keep_days`` to ``archive``; returns how many."""
    version = log.current()
    there = {label(p) for p in version.parts}
    known = archive.current() if archive.exists() else None
    parts, notes = (known.parts, known.notes) if known else ((), {})
    if there & set(notes.get("taken", ())):
        parts = tuple(p for p in parts if p.run != notes["run"])
    latest = collect_instant(log.read(version), F.max("ingested_at"))
    if latest is None:
        return 0
    with removed_afterwards(log.spark, f"{log.path}/changes") as folder:
        superseded_rows(log, table, latest - dt.timedelta(days=keep_days)).write.parquet(folder)
        places = log.spark.read.parquet(folder)
        moved = archive.write(log.placed().join(places, list(PLACE), "left_semi").drop(*PLACE), load_day())
        days = {p.name for p in moved}
        if moved or known is None or parts != known.parts:
            taken = [label(p) for p in version.parts if p.name in days]
            run = moved[0].run if moved else None
            archive.commit(version.schema, [*parts, *moved], {"run": run, "taken": taken}, after=known.number if known else 0)
        if moved:
            log.replace_days(days, log.placed(lambda part: part.name in days).join(places, list(PLACE), "left_anti"))
    return sum(p.rows for p in moved)


def stored_logs(spark: SparkSession, bronze: Bronze, folder: str, names=tuple(VERSIONS)) -> dict[str, StoredLog]:
    """The bronze logs as stored logs under ``folder``."""
    return {name: StoredLog(spark, f"{folder}/{name}").append(bronze.table(name)) for name in names}


def archive_superseded_bronze_job(spark: SparkSession, tables_dir: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """What is left of the three logs once old superseded versions are in the archive."""
    folder = run_folder(spark, "archive_superseded")
    logs = stored_logs(spark, Bronze.read(spark, tables_dir), f"{folder}/logs")
    for name, log in logs.items():
        archive_superseded(log, StoredLog(spark, f"{folder}/archive/{name}"), name, keep_days)
    return reduce(DataFrame.unionByName, [log.read().select(F.lit(name).alias("table_name"), "*") for name, log in logs.items()])
