"""Histories against brute-force versions computed in Python from the same parsed rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forgeline.plans.history import pull_request_state_history_report, repository_star_history_report
from forgeline.plans.staging import parse_pull_requests, parse_repositories
from forgeline.sources.tables import Bronze

LATEST = dt.datetime.max


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bronze(request, spark, data_root):
    return Bronze.read(spark, f"{data_root}/{request.param}")


def test_pull_request_state_history(bronze):
    rows = parse_pull_requests(bronze.raw_pull_requests).where(F.col("pr_id").isNotNull()).select(
        "pr_id", "ingested_at", "updated_at", "repo_name", "payload_text", "state", "is_merged").collect()
    by_pr = defaultdict(list)
    for r in rows:
        by_pr[r["pr_id"]].append(r)
    expected = set()
    for pr_id, versions in by_pr.items():
        versions.sort(key=lambda r: (r["ingested_at"], r["updated_at"] is not None, r["updated_at"] or LATEST,
                                     r["repo_name"], r["payload_text"].encode()))
        seq, run = 0, None
        for r in versions:
            pair = (r["state"], r["is_merged"])
            if run is None or pair != run["pair"]:
                if run is not None:
                    expected.add((pr_id, seq, *run["pair"], run["first"], run["last"], run["n"]))
                seq += 1
                run = {"pair": pair, "first": r["ingested_at"], "last": r["ingested_at"], "n": 0}
            run["last"] = r["ingested_at"]
            run["n"] += 1
        expected.add((pr_id, seq, *run["pair"], run["first"], run["last"], run["n"]))
    got = {tuple(r) for r in pull_request_state_history_report(bronze.raw_pull_requests).collect()}
    assert got == expected


def test_repository_star_history(bronze):
    rows = parse_repositories(bronze.raw_repositories).where(F.col("repo_id").isNotNull()).select(
        "repo_name", "ingested_at", "updated_at", "payload_text", "repo_id", "stars_count").collect()
    best = {}
    for r in rows:
        key = (r["repo_name"], r["ingested_at"].date())
        rank = (-r["ingested_at"].timestamp(), r["updated_at"] is None,
                -(r["updated_at"].timestamp() if r["updated_at"] else 0), r["payload_text"].encode())
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    expected = set()
    days = defaultdict(list)
    for (name, day), (_, r) in best.items():
        days[name].append((day, r))
    for name, items in days.items():
        items.sort(key=lambda x: x[0])
        previous = None
        for day, r in items:
            change = None if previous is None or r["stars_count"] is None else r["stars_count"] - previous
            expected.add((name, day, r["repo_id"], r["stars_count"], change))
            previous = r["stars_count"]
    got = {tuple(r) for r in repository_star_history_report(bronze.raw_repositories).collect()}
    assert got == expected
