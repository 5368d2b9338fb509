"""Answer erasure requests: people's names, emails and accounts leave the stored logs, their activity stays.

A commit names people as author and as committer, with an account beside the
name and email that they gave.  Requests list accounts.  Emails seen beside a
listed account tell which other commits are the same person's.  Rows that name
no such person keep their text, and days without such rows are not written anew.

The replaced files still hold the old text until they are deleted:
``StoredLog.replaced_folders`` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.json import json_scalar, parse_payload, unwrapped_text, with_null
from forgeline.plans.retention import stored_logs
from forgeline.session import removed_afterwards, run_folder
from forgeline.sources.logs import PLACE, StoredLog, load_day
from forgeline.sources.tables import Bronze

#: For each log and role: where the account and the email stand, and what is blanked.
PEOPLE = {
    "raw_commits": {
        role: (f"$.{role}.login", f"$.commit.{role}.email", [(role,), ("commit", role, "name"), ("commit", role, "email")])
        for role in ("author", "committer")
    },
    "raw_pull_requests": {"user": ("$.user.login", None, [("user",)])},
}


def named_people(log: StoredLog, table: str) -> DataFrame:
    """``file, place, day, role, login, email`` of everyone a log names."""
    payload = F.col("payload")
    people = [
        F.struct(
            F.lit(role).alias("role"),
            json_scalar(payload, login).alias("login"),
            (json_scalar(payload, email) if email else F.lit(None).cast("string")).alias("email"),
        )
        for role, (login, email, _) in PEOPLE[table].items()
    ]
    parsed = log.placed().select(*PLACE, load_day().alias("day"), parse_payload(F.col("raw_payload")).alias("payload"))
    return parsed.select(*PLACE, "day", F.inline(F.array(*people))).where("login IS NOT NULL OR email IS NOT NULL")


def blanked(raw: Column, table: str) -> Column:
    """The payload with the people of the roles in column ``roles`` blanked; as stored where there are none."""
    payload = parse_payload(raw)
    for role, (_, _, fields) in PEOPLE[table].items():
        without = payload
        for path in fields:
            without = with_null(without, *path)
        payload = F.when(F.array_contains("roles", role), without).otherwise(payload)
    return F.when(F.col("roles").isNotNull(), F.to_json(payload)).otherwise(raw)


def erase_people(log: StoredLog, table: str, logins: DataFrame) -> int:
    """Blank everyone with an account in ``logins`` (column ``login``) or an email seen beside one; returns the rows changed.

    Without anyone to erase, the log is not written.
    """
    with removed_afterwards(log.spark, f"{log.path}/changes") as folder:
        named_people(log, table).write.parquet(f"{folder}/people")
        people = log.spark.read.parquet(f"{folder}/people")
        listed = people.join(logins.select("login").distinct(), "login", "left_semi")
        emails = listed.where("email <> ''").select("email").distinct()
        found = listed.unionByName(people.join(emails, "email", "left_semi"))
        found.groupBy(*PLACE, "day").agg(F.collect_set("role").alias("roles")).write.parquet(f"{folder}/found")
        found = log.spark.read.parquet(f"{folder}/found")
        # One row for each day of loads.
        days = {r["day"]: r["count"] for r in found.groupBy("day").count().collect()}
        if days:
            rows = log.placed(lambda part: part.name in days).join(found.drop("day"), list(PLACE), "left")
            log.replace_days(set(days), rows.withColumn("raw_payload", blanked(F.col("raw_payload"), table)))
    return sum(days.values())


def accounts_ending_in(logs: dict[str, StoredLog], ending: str) -> DataFrame:
    """The accounts named in any of the logs that end in ``ending``."""
    commits, pull_requests = (named_people(logs[name], name).select("login") for name in PEOPLE)
    return commits.unionByName(pull_requests).where(F.col("login").endswith(ending)).distinct()


def erase_contributors_job(spark: SparkSession, tables_dir: str, logins: DataFrame | None = None) -> DataFrame:
    """The commit and pull-request logs after an erasure; by default accounts that end in 7 stand in for the requests."""
    folder = run_folder(spark, "erase_contributors")
    logs = stored_logs(spark, Bronze.read(spark, tables_dir), f"{folder}/logs", tuple(PEOPLE))
    if logins is None:
        # Written first: the accounts are gone from the logs afterwards.
        accounts_ending_in(logs, "7").write.parquet(f"{folder}/requests")
        logins = spark.read.parquet(f"{folder}/requests")
    for name, log in logs.items():
        erase_people(log, name, logins)
    commits, pull_requests = (
        log.read().select(F.lit(name).alias("table_name"), "repo_name", "ingested_at", unwrapped_text(F.col("raw_payload")).alias("raw_payload"))
        for name, log in logs.items()
    )
    return commits.unionByName(pull_requests)
