"""Responses to pull requests, suggested reviewers and related repositories on small rows, and against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

import pytest

from forgeline.plans import reviews
from forgeline.plans.contributors import related_repositories_report

EVENTS = "event_id long, pr_id long, actor_username string, review_state string, created_at timestamp"
PULL_REQUESTS = "pr_id long, repo_name string, author_username string, title string, state string, created_at timestamp"


def day(number, hour=0):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=number - 1)


@pytest.fixture(scope="module")
def small(spark):
    """Made-up pull requests and responses."""
    prs = [
        (1, "o/r", "ann", "fix: a", "closed", day(1)), (2, "o/r", "ann", "docs: b", "closed", day(2)), (3, "o/r", "bob", "Fix(core)!: c", "open", day(3)),
        (4, "o/r", "dan", "fix: d", "open", day(20)), (5, "o/new", "cy", None, "open", day(21)), (6, "o/r", "ann", "docs: e", "open", None),
    ]
    events = [
        (1, 1, "bob", "approved", day(1, 5)), (2, 1, "bob", None, day(1, 3)), (3, 1, "ann", None, day(1, 1)), (4, 1, "x[bot]", None, day(1, 1)),
        (5, 2, "cy", "approved", day(1, 23)), (6, 2, "Unknown", None, day(2)), (7, 2, "eve", "dismissed", None), (8, 4, "bob", None, day(22)),
        (9, None, "bob", None, day(2)), (10, 99, "bob", None, day(2)),
    ]
    return spark.createDataFrame(events, EVENTS), spark.createDataFrame(prs, PULL_REQUESTS)


def test_first_responses(small):
    (got,) = [tuple(r) for r in reviews.time_to_first_review_report(*small).where("repo_name = 'o/r'").collect()]
    # Answered after 3, -1 and 48 hours; one waits.
    assert got == ("o/r", dt.date(2024, 3, 1), 4, 3, 1, 3.0)


def test_load_is_shared_out(small):
    got = {tuple(r) for r in reviews.reviewer_load_report(*small).collect()}
    first, later = dt.date(2024, 2, 26), dt.date(2024, 3, 18)
    assert got == {("o/r", first, "bob", 2, 1, 1, 2 / 3), ("o/r", first, "cy", 1, 1, 1, 1 / 3), ("o/r", later, "bob", 1, 1, 0, 1.0)}


def test_suggestions_know_only_the_past(small):
    suggested = reviews.suggest_reviewers(*small, cutoff=day(10))
    got = {}
    for r in suggested.orderBy("pr_id", "rank").collect():
        got.setdefault(r.pr_id, []).append((r["rank"], r.reviewer_username))
    # Authors never review their own; who answered the same kind of change comes first.
    assert got == {3: [(1, "cy")], 4: [(1, "bob"), (2, "cy")], 5: [(1, "bob")], 6: [(1, "cy"), (2, "bob")]}
    assert reviews.suggestion_quality(suggested, *small, cutoff=day(10)).first().asDict() == {"answered_prs": 1, "hit_rate": 1.0}
    assert reviews.suggest_reviewers(*small, cutoff=day(1)).isEmpty()


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_related_repositories_equal_comparing_all(spark, min_shared):
    rng = random.Random(min_shared)
    people = {f"r{i}": {"everywhere", *(f"p{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randrange(9)))} for i in range(40)}
    expected = {}
    for a, b in permutations(people, 2):
        both = people[a] & people[b]
        if len(both) >= min_shared:
            expected.setdefault(a, []).append((-len(both) / len(people[a] | people[b]), -len(both), b))
    members = spark.createDataFrame([(r, p) for r, own in people.items() for p in own], "repo_name string, author_name string")
    got = {(r[0], r[1], r[2], r[3], r[4]) for r in related_repositories_report(members, 4, min_shared).collect()}
    assert got == {(a, i + 1, b, -n, -s) for a, found in expected.items() for i, (s, n, b) in enumerate(sorted(found)[:4])}
