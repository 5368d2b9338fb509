"""Contributor views and ranks on small hand-made rows with written-out answers."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from forgeline.functions.casts import safe_long, safe_timestamp
from forgeline.functions.time import collect_instant, utc_instant
from forgeline.operators.ranking import competition_rank
from forgeline.plans import contributors
from forgeline.plans.previews import preview_table_job
from forgeline.sources.tables import BRONZE_TABLES, read_bronze
from forgeline.streaming.bronze_streams import batch_stamp


def day(month, number=1):
    return dt.datetime(2024, month, number, 12)


def test_rates_need_enough_closed_pull_requests(spark):
    merged = lambda user, hours: (user, "closed", True, day(1), day(1) + dt.timedelta(hours=hours), None)
    dropped = ("ann", "closed", False, day(1), None, day(1) + dt.timedelta(hours=9))
    rows = [merged("ann", 1), merged("ann", 4), merged("ann", 2), dropped, ("ann", "open", False, day(1), None, None)]
    rows += [merged("bob", 3), merged("Unknown", 3)]
    prs = spark.createDataFrame(
        rows, "author_username string, state string, is_merged boolean, created_at timestamp, merged_at timestamp, closed_at timestamp"
    )
    got = contributors.pr_author_merge_rates_report(prs, min_closed=3).orderBy("author_username").collect()
    assert [tuple(r) for r in got] == [("ann", 4, 3, 0.75, 3.0), ("bob", 1, 1, None, None)]


def test_offsets_are_read_from_the_kept_version_of_each_commit(spark):
    commit = lambda sha, date, name="ann": json.dumps({"sha": sha, "commit": {"author": {"name": name, "date": date}}})
    rows = [
        ("o/r", day(1), commit("a", "2024-01-07T10:00:00-05:00")),
        ("o/r", day(2), commit("a", "2024-01-07T10:00:00+05:30")),
        ("o/r", day(2), commit("b", "2024-01-07T10:00:00Z")),
        ("o/r", day(2), commit("c", "2024-01-07T10:00:00-0930")),
        ("o/r", day(2), commit("d", "2024-01-07")),
        ("o/r", day(2), commit("e", "yesterday")),
        ("o/r", day(2), commit("f", "2024-01-07T10:00:00Z", None)),
    ]
    raw = spark.createDataFrame(rows, "repo_name string, ingested_at timestamp, raw_payload string")
    got = {(r.author_name, r.utc_offset_minutes): (r.commits, r.share) for r in contributors.commit_author_timezones_report(raw).collect()}
    assert got == {("ann", m): (1, 0.25) for m in (330, 0, -570, None)}


def test_retention_counts_people_once_a_month(spark):
    commits = spark.createDataFrame(
        [("ann", day(1)), ("ann", day(1, 9)), ("ann", day(3)), ("bob", day(1)), ("cy", None), ("Unknown Author", day(1))],
        "author_name string, commit_date timestamp",
    )
    prs = spark.createDataFrame([("bob", day(3)), ("dee", day(2))], "author_username string, created_at timestamp")
    got = contributors.contributor_retention_report(commits, prs).orderBy("cohort_month", "months_since").collect()
    assert [(r[0].month, *r[1:]) for r in got] == [(1, 0, 2, 2, 1.0), (1, 2, 2, 2, 1.0), (2, 0, 1, 1, 1.0)]


def test_bus_factor_takes_exactly_half_as_enough(spark):
    rows = [("even", "a")] * 5 + [("even", x) for x in "bcdef"] + [("flat", x) for x in "abcde"] + [("flat", "Unknown Author")] * 9
    got = contributors.repository_bus_factor_report(spark.createDataFrame(rows, "repo_name string, author_name string"))
    assert sorted(map(tuple, got.collect())) == [("even", 10, 6, 1, 0.5), ("flat", 5, 5, 3, 0.2)]


def test_ranks_are_exact_for_many_rows_with_one_common_value(spark):
    random.seed(1)
    stars = [0 if i % 2 else random.randrange(40_000) for i in range(120_000)] + [None]
    table = spark.createDataFrame(list(enumerate(stars)), "id long, stars long")
    better, seen = {}, 0
    for value in sorted((s for s in stars if s is not None), reverse=True):
        better.setdefault(value, seen)
        seen += 1
    got = competition_rank(table, "stars").collect()
    assert len(got) == len(stars)
    assert all(r["rank"] == (None if r.stars is None else better[r.stars] + 1) for r in got)


def test_casts_refuse_a_trailing_newline(spark):
    texts = spark.createDataFrame([("123\n",), ("123",)], "t string").select(safe_long(F.col("t")).alias("n"))
    assert [r.n for r in texts.collect()] == [None, 123]
    dates = spark.createDataFrame([("2024-01-01T00:00:00+01:00\n",), ("2024-01-01\n",)], "t string")
    assert [r.x for r in dates.select(safe_timestamp(F.col("t")).alias("x")).collect()] == [None, None]


def test_time_parameters_are_utc_wherever_python_runs(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = spark.range(1).select(utc_instant(dt.datetime(2024, 7, 1)).alias("t"))
        assert row.select(F.col("t").cast("string")).first()[0] == "2024-07-01 00:00:00"
        assert collect_instant(row, F.max("t")) == dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_replayed_batch_keeps_its_stamp(spark, tmp_path):
    first = batch_stamp(spark, str(tmp_path), 3)
    assert batch_stamp(spark, str(tmp_path), 3) == first != batch_stamp(spark, str(tmp_path), 4)


def test_preview_shows_the_first_rows_of_every_log(spark, sf0001):
    rows = preview_table_job(spark, sf0001, n=2).collect()
    for table in BRONZE_TABLES:
        log = read_bronze(spark, sf0001, table)
        first = sorted(map(tuple, log.collect()), key=lambda r: (r[0].encode(), r[1], r[2].encode()))[:2]
        shown = {(r.row_number, r.column_name): r.value for r in rows if r.table_name == table}
        for number, (name, when, payload) in enumerate(first, 1):
            cut = payload if len(payload) <= 120 else payload[:120] + "... (truncated)"
            assert shown.pop((number, "repo_name")) == name and shown.pop((number, "raw_payload")) == cut
            assert shown.pop((number, "ingested_at")).startswith(str(when)[:19])
        assert not shown
