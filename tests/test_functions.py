"""Column functions against plain-Python versions of the same rules, on tricky and random inputs."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from forgeline.functions.casts import safe_long, safe_timestamp
from forgeline.functions.json import json_scalar, parse_payload, text_root_type
from forgeline.functions.text import fold_name, truncate_value
from forgeline.functions.time import utc_date, utc_day_of_week, utc_hour, whole_hours_between
from forgeline.sources.landing import repo_name_from_path

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def expected_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if LONG_MIN <= value <= LONG_MAX else None


def expected_timestamp(text):
    pattern = r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?:(:[0-9]{2})(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?"
    match = re.fullmatch(pattern, text or "")
    if match is None:
        return None
    day, hm, sec, frac, zone = match.groups()
    iso = day + "T" + (hm or "00:00") + (sec or ":00") + ((frac or "") + "000000")[:7 if frac else 0]
    if zone in (None, "Z"):
        zone = "+00:00"
    elif len(zone) == 3:
        zone += ":00"
    elif ":" not in zone:
        zone = zone[:3] + ":" + zone[3:]
    try:
        value = dt.datetime.fromisoformat(iso + zone)
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def random_digits(rng, n):
    return "".join(rng.choice("0123456789") for _ in range(n))


def test_safe_long(spark):
    rng = random.Random(11)
    texts = ["0", "-0", "+4", "4", "1.5", "4.0", "1.2k", "true", "", " 4", "4 ", "0x1F", "1e3",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809", None]
    texts += [rng.choice(["", "-", "+"]) + random_digits(rng, rng.randint(1, 21)) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(safe_long(F.col("t"))).collect()]
    assert got == [expected_long(t) for t in texts]


def test_safe_timestamp(spark):
    rng = random.Random(12)
    texts = ["2024-01-07T23:30:00Z", "2024-01-07T23:30:00-05:00", "2024-01-07T23:30:00+0530", "2024-01-07T23:30:00+05",
             "2024-01-07", "2024-01-07 10:00:00", "2024-01-07T23:30Z", "2024-01-07T23:30", "2024-01-07T23:30:00.5Z",
             "2024-01-07T23:30:00.123456789Z", "2024-13-01T00:00:00Z", "2024-02-30", "2024-03-05 10:00:00 UTC",
             "12:30:00", "yesterday", "", "2024", "2024-01", "2024-01-07T24:00:00Z", "2024-01-07T23:59:60Z", None]
    for _ in range(200):
        y, mo, d = rng.randint(1990, 2030), rng.randint(1, 13), rng.randint(1, 31)
        h, mi, s = rng.randint(0, 24), rng.randint(0, 59), rng.randint(0, 59)
        base = f"{y:04d}-{mo:02d}-{d:02d}"
        shape = rng.randint(0, 5)
        if shape == 0:
            texts.append(base)
        elif shape == 1:
            texts.append(f"{base}T{h:02d}:{mi:02d}:{s:02d}Z")
        elif shape == 2:
            texts.append(f"{base}T{h:02d}:{mi:02d}:{s:02d}{rng.choice('+-')}{rng.randint(0, 14):02d}:{rng.choice([0, 30, 45]):02d}")
        elif shape == 3:
            texts.append(f"{base} {h:02d}:{mi:02d}:{s:02d}.{random_digits(rng, rng.randint(1, 9))}")
        elif shape == 4:
            texts.append(f"{base}T{h:02d}:{mi:02d}")
        else:
            texts.append(f"{h:02d}:{mi:02d}:{s:02d}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(safe_timestamp(F.col("t"))).collect()]
    expected = [expected_timestamp(t) for t in texts]
    mismatches = [(t, g, e) for t, g, e in zip(texts, got, expected) if g != e]
    assert mismatches == []


def test_json_scalar_and_unwrap(spark):
    # Made-up payloads, some stored encoded twice.
    docs = [
        {"id": 1, "s": "{x}", "o": {"a": 1}, "l": [1], "n": None, "e": "", "b": True, "f": 1.5, "u": "é😀"},
        {"id": "7"},
        {},
    ]
    stored = [json.dumps(d) for d in docs] + [json.dumps(json.dumps(d)) for d in docs] + ["{bad", "null", "[1, 2]"]
    df = spark.createDataFrame([(s,) for s in stored], "raw string").withColumn("v", parse_payload(F.col("raw")))
    keys = ["id", "s", "o", "l", "n", "e", "b", "f", "u", "missing"]
    got = df.select(*[json_scalar(F.col("v"), f"$.{k}").alias(k) for k in keys]).collect()

    def expected(doc, key):
        if not isinstance(doc, dict) or key not in doc:
            return None
        value = doc[key]
        if value is None or isinstance(value, (dict, list)):
            return None
        if isinstance(value, bool):
            return "true" if value else "false"
        return str(value)

    parsed = docs + docs + [None, None, [1, 2]]
    for row, doc in zip(got, parsed):
        assert [row[k] for k in keys] == [expected(doc, k) for k in keys]
    roots = [r[0] for r in df.select(text_root_type(F.col("raw"))).collect()]
    assert roots == ["object"] * 3 + ["string"] * 3 + ["invalid", "null", "array"]


def test_calendar_values_and_whole_hours(spark):
    rng = random.Random(13)
    instants = [dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1), dt.datetime(2024, 2, 29, 12, 30)]
    instants += [dt.datetime(1960, 1, 1) + dt.timedelta(seconds=rng.randint(0, 3_000_000_000)) for _ in range(300)]
    pairs = [(a, b) for a, b in zip(instants, reversed(instants))]
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = df.select(utc_date(F.col("a")), utc_hour(F.col("a")), utc_day_of_week(F.col("a")),
                    whole_hours_between(F.col("a"), F.col("b"))).collect()
    for (a, b), row in zip(pairs, got):
        seconds = (b - a).total_seconds()
        hours = int(seconds / 3600) if seconds >= 0 else -int(-seconds / 3600)
        assert tuple(row) == (a.date(), a.hour, a.isoweekday() % 7 + 1, hours)


def test_text_helpers(spark):
    # Made-up author names and file paths.
    names = ["  Alice ", "ALICE", " Bob　", "Émile", "İlkay", None]
    paths = ["d/acme_web_ui.json", "d/a_b_c.json", "d/x.json.json", "d/noscore.json"]
    long_text = "x" * 130
    df = spark.createDataFrame([(n, p, long_text) for n, p in zip(names, paths + [None, None])],
                               "n string, p string, t string")
    rows = df.select(fold_name(F.col("n")), repo_name_from_path(F.col("p")), truncate_value(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["alice", "alice", "bob", "émile", "i̇lkay", None]
    assert [r[1] for r in rows][:4] == ["acme/web_ui", "a/b_c", "x.json", "noscore"]
    assert rows[0][2] == "x" * 120 + "... (truncated)"
