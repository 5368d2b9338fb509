"""Who answers pull requests, how soon, and who should answer the next ones.

A response is a review or review comment with a known time by someone other than
the pull request's author, bots and deleted accounts aside.  Events say which
pull request they belong to, and the pull request says which repository, since
events may have been loaded under another name.

Events are counted per pull request and person before they meet the pull
requests, so one with very many comments is a few rows there.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.time import collect_instant, month_start, utc_date, utc_instant, week_start, whole_hours_between
from forgeline.plans.staging import UNKNOWN_ACTOR, stg_pull_request_events, stg_pull_requests
from forgeline.session import configure, run_folder
from forgeline.sources.tables import read_bronze

log = logging.getLogger(__name__)

EVENTS_TABLE = "raw_pull_request_events"
BOT_ENDING = "[bot]"
SUGGESTED = 3
#: Responses held out to judge suggestions: those of the last 60 days before the newest load.
HELD_OUT = dt.timedelta(hours=60 * 24)
#: A response counts half as much as one that is so many days younger.
HALF_LIFE_DAYS = 40


def answers(events: DataFrame) -> DataFrame:
    """Events that are responses unless their actor wrote the pull request, with the actor as ``reviewer_username``."""
    actor = F.col("actor_username")
    answering = (actor != UNKNOWN_ACTOR) & ~actor.endswith(BOT_ENDING)
    known = F.col("created_at").isNotNull() & F.col("pr_id").isNotNull()
    return events.where(known & answering).withColumnRenamed("actor_username", "reviewer_username")


def by_others(counted: DataFrame, prs: DataFrame, *columns: str) -> DataFrame:
    """Counted answers with the pull request's ``columns``, without those of its author."""
    authored = prs.select("pr_id", "author_username", *columns)
    return counted.join(authored, "pr_id").where(F.col("reviewer_username") != F.col("author_username"))


def first_responses(events: DataFrame, prs: DataFrame) -> DataFrame:
    """``pr_id, responded_at``: the earliest response to each pull request that has one."""
    first = answers(events).groupBy("pr_id", "reviewer_username").agg(F.min("created_at").alias("first_at"))
    return by_others(first, prs).groupBy("pr_id").agg(F.min("first_at").alias("responded_at"))


# ------------------------------------------------------------------- reports

def time_to_first_review_report(events: DataFrame, prs: DataFrame) -> DataFrame:
    """Per repository and month: pull requests, those answered, those still waiting, and the median hours to an answer."""
    dated = prs.where(F.col("created_at").isNotNull()).join(first_responses(events, prs), "pr_id", "left")
    month = month_start(utc_date(F.col("created_at"))).alias("created_month")
    return dated.groupBy("repo_name", month).agg(
        F.count(F.lit(1)).alias("prs"),
        F.count("responded_at").alias("responded_prs"),
        F.count_if((F.col("state") == "open") & F.col("responded_at").isNull()).alias("waiting_prs"),
        F.median(whole_hours_between(F.col("created_at"), F.col("responded_at"))).alias("median_hours"),
    )


def reviewer_load_report(events: DataFrame, prs: DataFrame) -> DataFrame:
    """Per repository, week and reviewer: responses, pull requests and approvals, and the share of all responses."""
    week = week_start(utc_date(F.col("created_at"))).alias("week_start")
    per_pr = answers(events).groupBy("pr_id", week, "reviewer_username").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("review_state") == "approved").alias("approvals")
    )
    load = by_others(per_pr, prs, "repo_name").groupBy("repo_name", "week_start", "reviewer_username").agg(
        F.sum("responses").alias("responses"), F.count(F.lit(1)).alias("prs"), F.sum("approvals").alias("approvals")
    )
    everyone = F.sum("responses").over(Window.partitionBy("repo_name", "week_start"))
    return load.withColumn("share", F.col("responses") / everyone)


# --------------------------------------------------------------- suggestions

def change_kind(title: Column) -> Column:
    """The kind of change that a title starts with, as ``fix`` in ``fix(core): ...``; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(title, F.lit("")), r"^\s*([A-Za-z]+)(\([^)]*\))?!?:", 1))


def busiest(experience: DataFrame, *keys: str) -> DataFrame:
    """For each value of ``keys``, the people with the most recent experience, best first, one more than is suggested.

    One more, since the author of a pull request may be among them.
    """
    people = experience.groupBy(*keys, "reviewer_username").agg(F.sum("weight").alias("weight"))
    best_first = Window.partitionBy(*keys).orderBy(F.col("weight").desc(), F.col("reviewer_username"))
    top = people.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= SUGGESTED + 1)
    ordered = F.array_sort(F.collect_list(F.struct("place", "reviewer_username")))
    return top.groupBy(*keys).agg(ordered["reviewer_username"].alias("people"))


def reviewer_experience(events: DataFrame, prs: DataFrame, cutoff) -> DataFrame:
    """``repo_name, kind, reviewer_username, weight`` from the responses before ``cutoff``.

    Someone counts once for each pull request, by the last response to it.
    """
    earlier = answers(events).where(F.col("created_at") < utc_instant(cutoff))
    last = earlier.groupBy("pr_id", "reviewer_username").agg(F.max("created_at").alias("last_at"))
    age = (F.unix_micros(utc_instant(cutoff)) - F.unix_micros("last_at")) / F.lit(86_400_000_000 * HALF_LIFE_DAYS)
    # Whole numbers add up to the same in any order.
    weight = F.greatest(F.floor(F.pow(F.lit(0.5), age) * 1_000_000), F.lit(1)).alias("weight")
    kind = change_kind(F.col("title")).alias("kind")
    return by_others(last, prs, "repo_name", "title").select("repo_name", kind, "reviewer_username", weight)


def suggest_reviewers(events: DataFrame, prs: DataFrame, cutoff) -> DataFrame:
    """``pr_id, rank, reviewer_username`` for pull requests from ``cutoff`` on, and older open ones without a response.

    First come people who lately answered changes of the same kind in the repository, then others active
    there, then the busiest anywhere.
    """
    experience = reviewer_experience(events, prs, cutoff)
    new = F.coalesce(F.col("created_at") >= utc_instant(cutoff), F.lit(False))
    waiting = prs.where(~new & (F.col("state") == "open")).join(first_responses(events, prs), "pr_id", "left_anti")
    wanted = prs.where(new).unionByName(waiting).select(
        "pr_id", "repo_name", "author_username", change_kind(F.col("title")).alias("kind")
    )
    alike = busiest(experience, "repo_name", "kind").withColumnRenamed("people", "alike")
    there = busiest(experience, "repo_name").withColumnRenamed("people", "there")
    # One row with at most four names.
    anywhere = busiest(experience.withColumn("all", F.lit(0)), "all").select("all", F.col("people").alias("anywhere"))
    profiled = (
        wanted.withColumn("all", F.lit(0))
        .join(alike, ["repo_name", "kind"], "left")
        .join(there, "repo_name", "left")
        .join(F.broadcast(anywhere), "all", "left")
    )
    people = F.concat(*[F.coalesce(F.col(c), F.array().cast("array<string>")) for c in ("alike", "there", "anywhere")])
    others = F.array_distinct(F.filter(people, lambda person: person != F.col("author_username")))
    ranked = profiled.select("pr_id", F.posexplode(F.slice(others, 1, SUGGESTED)).alias("place", "reviewer_username"))
    return ranked.select("pr_id", (F.col("place") + 1).cast("long").alias("rank"), "reviewer_username")


def suggestion_quality(suggested: DataFrame, events: DataFrame, prs: DataFrame, cutoff) -> DataFrame:
    """One row: the answered pull requests from ``cutoff`` on, and the share answered by someone suggested."""
    new = prs.where(F.col("created_at") >= utc_instant(cutoff))
    responses = by_others(answers(events).select("pr_id", "reviewer_username").distinct(), new)
    judged = responses.join(suggested, ["pr_id", "reviewer_username"], "left").groupBy("pr_id").agg(
        F.max(F.col("rank").isNotNull().cast("int")).alias("hit")
    )
    return judged.agg(F.count(F.lit(1)).alias("answered_prs"), F.avg("hit").alias("hit_rate"))


# ---------------------------------------------------------------------- jobs

def staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged events and pull requests."""
    configure(spark)
    return (
        stg_pull_request_events(read_bronze(spark, tables_dir, EVENTS_TABLE)),
        stg_pull_requests(read_bronze(spark, tables_dir, "raw_pull_requests")),
    )


def written(df: DataFrame, path: str) -> DataFrame:
    """The rows, read from files, for jobs that need them several times."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stg_pull_request_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)[0]


def time_to_first_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, prs = staged(spark, tables_dir)
    needed = prs.select("pr_id", "repo_name", "author_username", "state", "created_at")
    return time_to_first_review_report(events, written(needed, run_folder(spark, "time_to_first_review") + "/pull_requests"))


def reviewer_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_load_report(*staged(spark, tables_dir))


def suggest_reviewers_job(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Suggestions; how many held-out pull requests they meet is written beside them and logged.

    ``cutoff`` defaults to 60 days before the newest load of events.
    """
    folder = run_folder(spark, "suggest_reviewers")
    events, prs = staged(spark, tables_dir)
    if cutoff is None:
        newest = collect_instant(read_bronze(spark, tables_dir, EVENTS_TABLE), F.max("ingested_at"))
        cutoff = (newest or dt.datetime.now(dt.timezone.utc)) - HELD_OUT
    events = written(events.select("pr_id", "actor_username", "created_at"), folder + "/events")
    prs = written(prs.select("pr_id", "repo_name", "author_username", "title", "state", "created_at"), folder + "/pull_requests")
    suggested = written(suggest_reviewers(events, prs, cutoff), folder + "/suggestions")
    quality = written(suggestion_quality(suggested, events, prs, cutoff), folder + "/held_out_quality")
    log.info("suggested reviewers, held-out quality: %s", quality.first().asDict())
    return suggested
