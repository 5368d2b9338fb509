"""Views of the people behind the activity: merge rates, working-time regions, retention, and dependence on a few.

People are told apart by their exact names, as in the author dimension, and
placeholder names count nowhere.  A record loaded many times counts once, in
its latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.time import month_start, utc_date
from forgeline.operators.dedup import latest_per_key
from forgeline.operators.joins import exclude_sentinel
from forgeline.plans.marts import resolution_hours
from forgeline.plans.model_jobs import models_from
from forgeline.plans.staging import (
    COMMIT_FIELDS,
    UNKNOWN_COMMIT_AUTHOR,
    UNKNOWN_PR_AUTHOR,
    commit_order,
    extract_fields,
)
from forgeline.session import run_folder
from forgeline.sources.tables import Bronze

# Authors with fewer closed pull requests get no rates.
MIN_CLOSED = 5


def pr_author_merge_rates_report(stg_prs: DataFrame, min_closed: int = MIN_CLOSED) -> DataFrame:
    """Per pull-request author: closed and merged pull requests, merge rate and median resolution hours."""
    hours = resolution_hours(F.col("created_at"), F.col("merged_at"), F.col("closed_at"))
    closed = exclude_sentinel(stg_prs, "author_username", UNKNOWN_PR_AUTHOR).where(F.col("state") == "closed")
    counts = closed.withColumn("hours", hours).groupBy("author_username").agg(
        F.count(F.lit(1)).alias("closed_prs"),
        F.count_if("is_merged").alias("merged_prs"),
        F.median("hours").alias("median_hours"),
    )
    enough = F.col("closed_prs") >= min_closed
    return counts.select(
        "author_username", "closed_prs", "merged_prs",
        F.when(enough, F.col("merged_prs") / F.col("closed_prs")).alias("merge_rate"),
        F.when(enough, F.col("median_hours")).alias("median_resolution_hours"),
    )


def offset_minutes(text: Column) -> Column:
    """Minutes east of UTC written at the end of a timestamp; 0 for Z, NULL without either."""
    sign, hours, minutes = (F.regexp_extract(text, r":.*([+-])([0-9]{2}):?([0-9]{2})?\z", i) for i in (1, 2, 3))
    east = hours.try_cast("long") * 60 + F.coalesce(minutes.try_cast("long"), F.lit(0))
    return F.when(text.endswith("Z"), F.lit(0).cast("long")).otherwise(F.when(sign == "-", -east).otherwise(east))


def commit_author_timezones_report(raw_commits: DataFrame) -> DataFrame:
    """Per commit author and UTC offset written in the commit dates: commits, and their share of the author's."""
    parsed = extract_fields(raw_commits, COMMIT_FIELDS, keep_text=("commit_date",)).withColumn(
        "author_name", F.coalesce("commit_author_name", "author_login", F.lit(UNKNOWN_COMMIT_AUTHOR))
    )
    latest = latest_per_key(parsed, ["commit_sha"], commit_order(), keep=F.col("commit_sha").isNotNull())
    dated = exclude_sentinel(latest, "author_name", UNKNOWN_COMMIT_AUTHOR).where(F.col("commit_date").isNotNull())
    counts = dated.groupBy("author_name", offset_minutes(F.col("commit_date_text")).alias("utc_offset_minutes")).agg(
        F.count(F.lit(1)).alias("commits")
    )
    return counts.withColumn("share", F.col("commits") / F.sum("commits").over(Window.partitionBy("author_name")))


def contributor_retention_report(stg_commits: DataFrame, stg_prs: DataFrame) -> DataFrame:
    """Per month of first activity and months since then: contributors of that month who were active again."""
    month = lambda column: month_start(utc_date(F.col(column))).alias("month")
    commits = exclude_sentinel(stg_commits, "author_name", UNKNOWN_COMMIT_AUTHOR).select("author_name", month("commit_date"))
    prs = exclude_sentinel(stg_prs, "author_username", UNKNOWN_PR_AUTHOR).select(
        F.col("author_username").alias("author_name"), month("created_at")
    )
    # One row per person and month from here on, however active an account is.
    active = commits.unionByName(prs).where(F.col("month").isNotNull()).distinct()
    months = F.year("month") * 12 + F.month("month")
    first = F.min("month").over(Window.partitionBy("author_name"))
    since = (months - (F.year("cohort_month") * 12 + F.month("cohort_month"))).cast("long").alias("months_since")
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_contributors")
    )
    # Everyone is active in the month they started.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_contributors"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_contributors",
        (F.col("active_contributors") / F.col("cohort_size")).alias("retention_rate"),
    )


def repository_bus_factor_report(stg_commits: DataFrame) -> DataFrame:
    """Per repository: the smallest number of authors who together wrote at least half its commits."""
    known = exclude_sentinel(stg_commits, "author_name", UNKNOWN_COMMIT_AUTHOR)
    per_author = known.groupBy("repo_name", "author_name").agg(F.count(F.lit(1)).alias("n"))
    repository = Window.partitionBy("repo_name")
    most_first = repository.orderBy(F.desc("n"), "author_name")
    running = per_author.select(
        "repo_name", "n",
        F.row_number().over(most_first).cast("long").alias("place"),
        F.sum("n").over(most_first.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"),
        F.sum("n").over(repository).alias("all"),
    )
    return running.groupBy("repo_name").agg(
        F.sum("n").alias("commits"),
        F.count(F.lit(1)).alias("authors"),
        F.min(F.when(2 * F.col("so_far") >= F.col("all"), F.col("place"))).alias("bus_factor"),
        (F.max("n") / F.sum("n")).alias("top_author_share"),
    )


def pr_author_merge_rates_job(spark: SparkSession, tables_dir: str, min_closed: int = MIN_CLOSED) -> DataFrame:
    return pr_author_merge_rates_report(models_from(spark, tables_dir).stg_pull_requests, min_closed)


def commit_author_timezones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_author_timezones_report(Bronze.read(spark, tables_dir).raw_commits)


def contributor_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = models_from(spark, tables_dir)
    return contributor_retention_report(models.stg_commits, models.stg_pull_requests)


def repository_bus_factor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repository_bus_factor_report(models_from(spark, tables_dir).stg_commits)


def related_repositories_report(members: DataFrame, n: int = 5, min_shared: int = 2) -> DataFrame:
    """For each repository, up to ``n`` others most similar by their people (``members``: ``repo_name, author_name``, no repeats).

    Similarity is the share of the people of both that work in both; related ones have ``min_shared`` people in common.

    Two repositories that share ``min_shared`` people share one who is not among the ``min_shared - 1`` most widespread
    people of both.  So those only meet the others' rows, not each other: someone who works nearly everywhere
    makes no pairs alone.
    """
    spread = members.groupBy("author_name").agg(F.count(F.lit(1)).alias("spread")).where(F.col("spread") > 1)
    widest_first = Window.partitionBy("repo_name").orderBy(F.col("spread").desc(), F.col("author_name"))
    shared = members.join(spread, "author_name").select(
        "author_name", "repo_name", (F.row_number().over(widest_first) < min_shared).alias("widespread")
    )
    left, right = shared.where(~F.col("widespread")), shared.withColumnsRenamed({"repo_name": "other", "widespread": "other_widespread"})
    once = (F.col("repo_name") < F.col("other")) | (F.col("other_widespread") & (F.col("repo_name") != F.col("other")))
    met = left.join(right, "author_name").where(once)
    pairs = met.groupBy(F.least("repo_name", "other").alias("a"), F.greatest("repo_name", "other").alias("b")).agg(F.count(F.lit(1)).alias("met"))

    people = members.groupBy("repo_name").agg(F.count(F.lit(1)).alias("people"))
    # At most min_shared - 1 names each.
    widest = shared.where("widespread").groupBy("repo_name").agg(F.collect_list("author_name").alias("widest"))
    sizes = people.join(widest, "repo_name", "left").withColumn("widest", F.coalesce("widest", F.array().cast("array<string>")))
    side = lambda name: sizes.select(F.col("repo_name").alias(name), F.col("people").alias(f"people_{name}"), F.col("widest").alias(f"widest_{name}"))
    counted = pairs.join(side("a"), "a").join(side("b"), "b").withColumn(
        "shared_contributors", F.col("met") + F.size(F.array_intersect("widest_a", "widest_b"))
    ).where(F.col("shared_contributors") >= min_shared)
    similarity = F.col("shared_contributors") / (F.col("people_a") + F.col("people_b") - F.col("shared_contributors"))
    both = counted.withColumn("similarity", similarity).select(
        "shared_contributors", "similarity",
        F.inline(F.array(*[F.struct(F.col(x).alias("repo_name"), F.col(y).alias("related_repo_name")) for x, y in ("ab", "ba")])),
    )
    closest = Window.partitionBy("repo_name").orderBy(
        F.col("similarity").desc(), F.col("shared_contributors").desc(), F.col("related_repo_name")
    )
    ranked = both.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= n)
    return ranked.select("repo_name", F.col("rank").cast("long").alias("rank"), "related_repo_name", "shared_contributors", "similarity")


def related_repositories_job(spark: SparkSession, tables_dir: str, n: int = 5, min_shared: int = 2) -> DataFrame:
    """Each repository's closest neighbours by the people who commit to both; bots and unknown authors don't count."""
    commits = exclude_sentinel(models_from(spark, tables_dir).stg_commits, "author_name", UNKNOWN_COMMIT_AUTHOR)
    members = commits.where(~F.col("author_name").endswith("[bot]")).select("repo_name", "author_name").distinct()
    path = run_folder(spark, "related_repositories") + "/members"
    members.write.parquet(path)
    return related_repositories_report(spark.read.parquet(path), n, min_shared)
