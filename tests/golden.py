"""Hand-made bronze rows that exercise the staging and gold rules.

Each entry is ``(repo_name, batch, payload)``; batch 1 is loaded at
2024-03-01T00:00:00Z and batch 2 at 2024-03-02T00:00:00Z.  The repositories,
people and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from forgeline.sources.tables import Bronze

BATCH_TIME = {1: dt.datetime(2024, 3, 1), 2: dt.datetime(2024, 3, 2)}

REPOSITORIES = [
    ("acme/api", 1, {"id": 1, "name": "api", "stargazers_count": 10}),
    ("acme/api", 2, {"id": 1, "name": "api", "full_name": "acme/api", "owner": {"login": "acme"},
                     "description": "An API", "stargazers_count": 12, "forks_count": 3, "open_issues_count": 1,
                     "language": "Go", "created_at": "2020-01-01T00:00:00Z", "updated_at": "2024-03-01T12:00:00Z"}),
    ("acme/web_ui", 2, {"id": 2, "name": "web_ui", "stargazers_count": "many", "language": None}),
    ("acme/gone", 1, {"id": 3, "name": "gone"}),
    ("acme/gone", 2, {"message": "Not Found"}),
    ("acme/idle", 2, {"id": "4", "name": "idle", "stargazers_count": 5}),
]

COMMITS = [
    ("acme/api", 1, {"sha": "a1", "commit": {"author": {"name": "alice"}, "message": "old"}}),
    ("acme/api", 2, {"sha": "a1", "commit": {"author": {"name": "alice", "email": "z@example.com",
                                                        "date": "2024-01-07T23:30:00Z"}, "message": "fix é😀"}}),
    ("acme/api", 2, {"sha": "a2", "commit": {"author": {"name": "alice", "email": "a@example.com",
                                                        "date": "2024-01-07T23:30:00-05:00"}, "message": ""}}),
    ("acme/api", 2, {"sha": "a3", "author": {"login": "bob"}, "commit": {"author": {"date": "12:30:00"}}}),
    ("acme/api", 2, {"sha": "a4", "author": None, "commit": {"author": {"date": "2024-01-13T00:00:00Z"},
                                                             "message": {"x": 1}}}),
    ("acme/gone", 2, {"sha": "a5", "commit": {"author": {"name": "carol", "date": "2024-01-10T09:00:00Z"},
                                              "message": "{x}"}}),
    ("acme/api", 2, {"commit": {"message": "no sha"}}),
]

PULL_REQUESTS = [
    ("acme/api", 1, {"id": 11, "number": 1, "state": "open", "user": {"login": "alice"},
                     "created_at": "2024-01-01T10:59:00Z"}),
    ("acme/api", 2, {"id": 11, "number": 1, "title": "Fix", "state": "closed", "user": {"login": "alice"},
                     "created_at": "2024-01-01T10:59:00Z", "merged_at": "2024-01-01T11:01:00Z",
                     "closed_at": "2024-01-01T15:00:00Z"}),
    ("acme/api", 2, {"id": 12, "number": 2, "state": "closed", "user": {"login": "dave"},
                     "created_at": "2024-01-02T00:00:00Z", "merged_at": None, "closed_at": "2024-01-03T01:59:59Z"}),
    ("acme/api", 2, {"id": 13, "number": 3, "state": "closed", "user": None, "created_at": "2024-01-04T00:00:00Z",
                     "merged_at": "soon", "closed_at": "2024-01-04T03:00:00Z"}),
    ("acme/web_ui", 2, {"id": 14, "number": 1, "state": "open", "user": {"login": "dave"},
                        "created_at": "2024-01-05T00:00:00Z"}),
    ("acme/web_ui", 2, {"id": 15, "number": 2, "state": "draft", "user": {"login": "Alice"},
                        "created_at": "2024-01-06T00:00:00Z"}),
    ("acme/api", 2, {"id": 1.5, "state": "open"}),
]

ENVELOPE = "repo_name string, ingested_at timestamp, raw_payload string"


def encode(payload, twice: bool) -> str:
    text = json.dumps(payload, ensure_ascii=False)
    return json.dumps(text) if twice else text


def bronze_frame(spark: SparkSession, rows, twice: bool = False) -> DataFrame:
    data = [(repo, BATCH_TIME[batch], encode(payload, twice)) for repo, batch, payload in rows]
    return spark.createDataFrame(data, ENVELOPE)


def golden_bronze(spark: SparkSession, twice: bool = False) -> Bronze:
    return Bronze(
        bronze_frame(spark, REPOSITORIES, twice),
        bronze_frame(spark, COMMITS, twice),
        bronze_frame(spark, PULL_REQUESTS, twice),
    )
