"""Archiving and erasing in stored logs, and gaps in landed history, against plain Python and their laws."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forgeline.plans import staging
from forgeline.plans.erasure import PEOPLE, accounts_ending_in, erase_people
from forgeline.plans.landing_gaps import landed_history_gaps
from forgeline.plans.retention import VERSIONS, archive_superseded, stored_logs
from forgeline.sources.logs import StoredLog
from forgeline.sources.tables import Bronze, read_landed

STAGED = {"raw_repositories": staging.stg_repositories, "raw_commits": staging.stg_commits, "raw_pull_requests": staging.stg_pull_requests}
LOG = "repo_name string, ingested_at timestamp, raw_payload string"


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def unwrapped(text: str):
    """A payload as a JSON value, or its text where it is no JSON."""
    try:
        value = json.loads(text)
        return json.loads(value) if isinstance(value, str) else value
    except ValueError:
        return text


def at(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return None if isinstance(value, (dict, list)) else value


# ------------------------------------------------------------------- archive

@pytest.mark.parametrize("table", VERSIONS)
def test_archiving_keeps_staging_and_every_row(spark, sf0001, tmp_path, monkeypatch, table):
    original = Bronze.read(spark, sf0001).table(table)
    original = original.unionByName(original.limit(20))
    everything, staged = rows(original), rows(STAGED[table](original))
    log, archive = StoredLog(spark, str(tmp_path / "log")).append(original), StoredLog(spark, str(tmp_path / "archive"))

    def stop(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(StoredLog, "replace_days", stop)
        archive_superseded(log, archive, table)
    assert rows(log.read()) == everything
    moved = archive_superseded(log, archive, table)
    left, archived = rows(log.read()), rows(archive.read())
    assert moved == archived.total() > 0 and left + archived == everything
    assert rows(STAGED[table](log.read())) == staged

    # Every old row that is left has no key or is what staging picks.
    parse, key, _ = VERSIONS[table]
    before = max(r[1] for r in everything) - dt.timedelta(days=30)
    assert all(r[1] < before for r in archived)
    old = parse(log.read()).where(F.col("ingested_at") < F.lit(before)).where(F.col(key).isNotNull()).groupBy(key).count()
    assert old.where("count > 1").isEmpty()

    assert archive_superseded(log, archive, table) == 0
    assert (rows(log.read()), rows(archive.read())) == (left, archived)


def test_an_empty_log_has_nothing_to_archive(spark, tmp_path):
    log = StoredLog(spark, str(tmp_path / "log")).append(spark.createDataFrame([], LOG))
    assert archive_superseded(log, StoredLog(spark, str(tmp_path / "archive")), "raw_commits") == 0


# ------------------------------------------------------------------- erasure

def erased(commits: list, pull_requests: list, listed) -> tuple[list, list]:
    """The payloads after an erasure, by looking at every row."""
    people = [(at(p, role, "login"), at(p, "commit", role, "email")) for p in commits for role in ("author", "committer")]
    emails = {email for login, email in people if login is not None and listed(login) and email}
    for payload in commits:
        for role in ("author", "committer"):
            login, email = at(payload, role, "login"), at(payload, "commit", role, "email")
            if (login is not None and listed(login)) or email in emails:
                if role in payload:
                    payload[role] = None
                given = payload["commit"].get(role) if isinstance(payload.get("commit"), dict) else None
                for field in {"name", "email"} & set(given if isinstance(given, dict) else ()):
                    given[field] = None
    for payload in pull_requests:
        login = at(payload, "user", "login")
        if login is not None and listed(login):
            payload["user"] = None
    return commits, pull_requests


def payloads(df) -> Counter:
    return Counter((r.repo_name, r.ingested_at, json.dumps(unwrapped(r.raw_payload), sort_keys=True)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_erasure_equals_looking_at_every_row(spark, request, tmp_path, folder):
    bronze = Bronze.read(spark, request.getfixturevalue(folder))
    logs = stored_logs(spark, bronze, str(tmp_path), tuple(PEOPLE))
    stored = {name: log.read().collect() for name, log in logs.items()}
    expected = erased(*([unwrapped(r.raw_payload) for r in stored[name]] for name in PEOPLE), lambda login: str(login).endswith("7"))
    requests = spark.createDataFrame(accounts_ending_in(logs, "7").collect(), "login string")
    assert sum(erase_people(log, name, requests) for name, log in logs.items()) > 0
    for name, values in zip(PEOPLE, expected):
        after = Counter((r.repo_name, r.ingested_at, json.dumps(v, sort_keys=True)) for r, v in zip(stored[name], values))
        assert payloads(logs[name].read()) == after
    versions = [log.current().number for log in logs.values()]
    assert [erase_people(log, name, requests) for name, log in logs.items()] == [0, 0]
    assert [log.current().number for log in logs.values()] == versions


def test_emails_link_accounts_in_either_role(spark, tmp_path):
    # Made-up people.
    def commit(sha, **people):
        return json.dumps({"sha": sha, "n": 1.5, "commit": {"message": "m", **{r: {"name": "N", "email": e, "date": "d"} for r, (_, e) in people.items()}},
                           **{r: login and {"login": login, "id": 1} for r, (login, _) in people.items()}})

    when = dt.datetime(2024, 5, 1)
    texts = [
        commit("a", author=("ann", "ann@x"), committer=("web", "web@x")),
        json.dumps(commit("b", author=("bob", "bob@x"), committer=(None, "ann@x"))),
        commit("c", author=("Ann", "Ann@x"), committer=("bob", "")),
        commit("d", author=("ann", ""), committer=("web", "")),
        "not json", "[]", '{"sha":"e"}', '{"author":{"login":"ann"},"commit":7}',
    ]
    log = StoredLog(spark, str(tmp_path / "log")).append(spark.createDataFrame([("r", when, t) for t in texts], LOG))
    assert erase_people(log, "raw_commits", spark.createDataFrame([("ann",), ("ann",), ("nobody",)], "login string")) == 4
    after = {at(v, "sha"): v for r in log.read().collect() if isinstance(v := unwrapped(r.raw_payload), dict)}
    blank = {"name": None, "email": None, "date": "d"}
    assert after["a"]["author"] is None and after["a"]["commit"]["author"] == blank and after["a"]["committer"]["login"] == "web"
    assert after["b"]["committer"] is None and after["b"]["commit"]["committer"] == blank and after["b"]["author"]["login"] == "bob"
    assert after["c"] == json.loads(texts[2]) and after["d"]["commit"]["committer"]["name"] == "N"
    assert after[None] == {"author": None, "commit": 7}


# ---------------------------------------------------------------------- gaps

def expected_gaps(files: list, logged: dict[str, list]) -> set[tuple]:
    def key(entity, payload):
        if entity == "commits":
            found = at(payload, "sha")
            return None if found is None else str(found)
        found = str(at(payload, "id"))
        return str(int(found)) if re.fullmatch(r"[+-]?[0-9]+", found) and abs(int(found)) < 2**63 else None

    known, held = defaultdict(list), {}
    for entity, log in logged.items():
        for repo, text in log:
            known[entity, repo.replace("/", "_")].append((dt.date.min, key(entity, unwrapped(text))))
    for path, entity, day, content in files:
        records = unwrapped(content)
        records = [] if records == content else records if isinstance(records, list) else [records]
        held[path] = {key(entity, r) for r in records} - {None}
        known[entity, path.rsplit("/", 1)[-1].removesuffix(".json")] += [(day, k) for k in held[path]]
    found = set()
    for path, entity, day, _ in files:
        own = held[path]
        earlier = {k for seen, k in known[entity, path.rsplit("/", 1)[-1].removesuffix(".json")] if seen < day} - {None}
        found.add((path, entity, day, len(own), len(earlier), len(own & earlier), bool(own and earlier) and not own & earlier))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gaps_equal_comparing_every_file(spark, request, folder):
    tables = request.getfixturevalue(folder)
    bronze, docs = Bronze.read(spark, tables), read_landed(spark, tables)
    files = [tuple(r) for r in docs.where("entity <> 'repositories'").select("file_path", "entity", "ingestion_date", "content").collect()]
    logged = {e: bronze.table(f"raw_{e}").select("repo_name", "raw_payload").collect() for e in ("commits", "pull_requests")}
    assert {tuple(r) for r in landed_history_gaps(docs, bronze).collect()} == expected_gaps(files, logged)


def test_gaps_in_odd_files(spark):
    shas = lambda *keys: json.dumps([{"sha": k} for k in keys])
    contents = {
        ("a_b", 1): shas("x", "y", "y", None), ("a_b", 2): shas("z"), ("a_b", 3): shas("z", "w"), ("a_b", 4): "[]", ("a_b", 5): "no json",
        ("A_b", 2): shas("x"), ("a_c", 1): shas("q"), ("a_c", 2): shas("p"), ("none", 1): shas("x"),
    }
    files = [(f"data/{day}/{repo}.json", "commits", dt.date(2024, 1, day), text) for (repo, day), text in contents.items()]
    docs = spark.createDataFrame(files, "file_path string, entity string, ingestion_date date, content string")
    when = dt.datetime(2024, 1, 1)
    commits = [("a/b", '{"sha":"x"}'), ("a/b", '{"sha":"x"}'), ("a/c", '{"id":1}'), ("a/c", "oops")]
    logs = [spark.createDataFrame([(r, when, t) for r, t in log], LOG) for log in ([], commits, [])]
    found = {tuple(r) for r in landed_history_gaps(docs, Bronze(*logs)).collect()}
    assert found == expected_gaps(files, {"commits": commits, "pull_requests": []})
    assert {r[0] for r in found if r[-1]} == {"data/2/a_b.json", "data/2/a_c.json"}
