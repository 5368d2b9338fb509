"""Plan shapes: no Python in the hot path, no cartesian products, top-1 per key before the shuffle,
JSON parsed once per payload, and scans that read only the needed columns."""

from __future__ import annotations

import pytest

from forgeline.jobs import JOBS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "stg_commits", "stg_pull_requests", "stg_repositories", "mart_repository_overview", "dim_authors",
    "commit_heatmap", "repository_comparison", "pull_request_state_history", "shared_commit_shas",
])
def test_no_python_or_cartesian_operators(spark, sf001, name):
    plan = physical_plan(JOBS[name](spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan


@pytest.mark.parametrize("name", ["stg_commits", "stg_pull_requests", "stg_repositories"])
def test_staging_keeps_one_row_per_key_before_the_shuffle(spark, sf001, name):
    plan = physical_plan(JOBS[name](spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # One parse of the stored text for twice-encoded payloads, one of the payload itself.
    assert plan.count("parseJson") == 2


def test_scan_reads_only_envelope_columns(spark, sf001):
    plan = physical_plan(JOBS["commit_distribution"](spark, sf001))
    assert "ReadSchema: struct<repo_name:string,ingested_at:timestamp,raw_payload:string>" in plan
