"""Undoing loads and repairing repository names, against their laws, also after a stop on the way."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from forgeline.plans.incremental import StagingTables
from forgeline.plans.repairs import MODELS, latest_day, repair_names, revert_load
from forgeline.plans.retention import VERSIONS, stored_logs
from forgeline.sources.logs import StoredLog, load_day
from forgeline.sources.tables import Bronze

LOG = "repo_name string, ingested_at timestamp, raw_payload string"


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def staged(models: StagingTables) -> dict[str, Counter]:
    tables = (models.repositories, models.commits, models.pull_requests)
    return {name: rows(table.read()) for name, table in zip(MODELS, tables)}


def expected_effects(bronze: Bronze, day: str) -> set[tuple]:
    """The changes by staging everything twice."""
    found = set()
    for name, stage in MODELS.items():
        key = VERSIONS[name][1]
        log = bronze.table(name)
        was, now = ({str(r[key]): r["staged_at"] for r in stage(df).collect()} for df in (log, log.where(load_day() != day)))
        for k in was.keys() | now.keys():
            if was.get(k) != now.get(k):
                effect = "removed" if k not in now else "replaced" if k in was else "returned"
                found.add((stage.__name__, k, effect, now.get(k)))
    return found


def test_a_day_is_undone_once_and_can_be_restored(spark, sf0001, tmp_path, monkeypatch):
    bronze = Bronze.read(spark, sf0001)
    # A made-up broken snapshot hides a repository until its load is undone.
    hidden = bronze.raw_repositories.first()["repo_name"]
    logs = stored_logs(spark, bronze, str(tmp_path / "logs"))
    day = latest_day(logs)
    broken = spark.createDataFrame([(hidden, dt.datetime.fromisoformat(day + "T23:59:59"), '{"message":"Not Found"}')], LOG)
    bronze = Bronze(bronze.raw_repositories.unionByName(broken), bronze.raw_commits, bronze.raw_pull_requests)
    logs["raw_repositories"].append(broken)
    removed = {name: StoredLog(spark, f"{tmp_path}/removed/{name}") for name in logs}
    models = StagingTables(spark, str(tmp_path / "staging"), 2).create(bronze)
    original = staged(models)
    everything = {name: rows(log.read()) for name, log in logs.items()}

    def stop(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(StoredLog, "remove_days", stop)
        revert_load(logs, removed, models, day)
    assert {name: rows(log.read()) for name, log in logs.items()} == everything

    changes = {tuple(r) for r in revert_load(logs, removed, models, day).collect()}
    assert changes == expected_effects(bronze, day)
    assert ("stg_repositories", hidden, "returned") in {c[:3] for c in changes} and len({c[2] for c in changes}) == 3
    for name, log in logs.items():
        kept = rows(removed[name].read()) if removed[name].exists() else Counter()
        assert rows(log.read()) + kept == everything[name]
    assert staged(models) == {name: rows(stage(logs[name].read())) for name, stage in MODELS.items()}

    assert revert_load(logs, removed, models, day).isEmpty()
    for name, log in logs.items():
        if removed[name].exists():
            log.append(removed[name].read())
    assert {name: rows(stage(logs[name].read())) for name, stage in MODELS.items()} == original


def test_names_are_repaired_once(spark, tmp_path):
    address = lambda path: json.dumps({"html_url": f"https://code.example/{path}"})
    first, second = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    stored = [
        ("a/b_c", first, address("a_b/c/pull/7")), ("a/b_c", first, address("a_b/c/pull/7")), ("a/b_c", first, json.dumps(address("a_b/c"))),
        ("a/b_c", second, address("a/b_c")), ("a/b_c", second, address("A_b/c")), ("a/b_c", second, address("new/name")),
        ("a/b_c", second, address("a_b")), ("a/b_c", second, "no json"), ("a/b_c", second, '{"html_url":["https://h/a_b/c"]}'),
    ]
    log = StoredLog(spark, str(tmp_path / "log")).append(spark.createDataFrame(stored, LOG))
    untouched = {part for part in log.current().parts if part.name == "2024-05-02"}
    assert rows(repair_names(log, str(tmp_path / "once"))) == Counter({("a/b_c", "a_b/c", 3): 1})
    assert rows(log.read()) == Counter(("a_b/c" if when == first else name, when, text) for name, when, text in stored)
    assert untouched <= set(log.current().parts)
    assert repair_names(log, str(tmp_path / "twice")).isEmpty()


def test_nothing_to_undo_or_repair_in_empty_logs(spark, tmp_path):
    empty = spark.createDataFrame([], LOG)
    logs = stored_logs(spark, Bronze(empty, empty, empty), str(tmp_path))
    assert latest_day(logs) is None
    removed = {name: StoredLog(spark, f"{tmp_path}/removed/{name}") for name in logs}
    assert revert_load(logs, removed, StagingTables(spark, str(tmp_path / "staging")), "2024-05-01").isEmpty()
    assert repair_names(logs["raw_commits"], str(tmp_path / "names")).isEmpty()
