"""Estimates within their stated error, identity clusters against a brute-force union-find,
and merge prediction judged on held-out PRs."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forgeline.operators.components import connected_components
from forgeline.plans.approx import (
    approx_daily_active_authors_report,
    approx_distinct_committers_report,
    approx_resolution_quantiles_report,
)
from forgeline.plans.identity import author_identity_clusters_report, identity_nodes_and_edges
from forgeline.plans.marts import Models
from forgeline.plans.prediction import held_out_quality, held_out_rows, pr_merge_prediction, prediction_features
from forgeline.sources.tables import Bronze


@pytest.fixture(scope="module")
def models(spark, sf001):
    return Models(Bronze.read(spark, sf001))


def share_within(estimates: dict, exact: dict, tolerance: float) -> float:
    ok = sum(1 for k, v in exact.items() if abs(estimates[k] - v) <= tolerance * v)
    return ok / len(exact)


def test_distinct_committers_estimate(models):
    estimates = {r["repo_id"]: r["distinct_committers_estimate"] for r in approx_distinct_committers_report(models.fct_commits).collect()}
    exact = {r["repo_id"]: r["distinct_committers"] for r in models.mart_repository_overview.collect() if r["total_commits"] > 0}
    assert share_within(estimates, exact, 0.05) >= 0.95


def test_daily_active_authors_estimate(models):
    estimates = {r["commit_date_day"]: r["active_authors_estimate"]
                 for r in approx_daily_active_authors_report(models.fct_commits).collect()}
    exact = {r[0]: r[1] for r in models.fct_commits.where(F.col("commit_date_day").isNotNull())
             .groupBy("commit_date_day").agg(F.count_distinct("author_name")).collect()}
    assert share_within(estimates, exact, 0.05) >= 0.95


def test_resolution_quantiles_within_rank_error(models):
    hours = defaultdict(list)
    for r in models.fct_pull_requests.where(F.col("repo_id").isNotNull() & F.col("resolution_time_hours").isNotNull()).collect():
        hours[r["repo_id"]].append(r["resolution_time_hours"])
    for r in approx_resolution_quantiles_report(models.fct_pull_requests).collect():
        values = sorted(hours[r["repo_id"]])
        n = len(values)
        assert r["resolved_prs"] == n
        for p, v in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            rank = sum(1 for x in values if x <= v)
            assert v in values
            assert int(p * n - 0.01 * n) - 1 <= rank <= int(p * n + 0.01 * n) + 1


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert set(got.values()) == {"n000", "x"} and len(got) == 63


def test_identity_clusters_match_union_find(spark, sf001):
    bronze = Bronze.read(spark, sf001)
    nodes, edges = identity_nodes_and_edges(bronze.raw_commits, bronze.raw_pull_requests)
    node_list = [r["node"] for r in nodes.collect()]
    expected = union_find(node_list, [(r["src"], r["dst"]) for r in edges.collect()])
    sizes = defaultdict(int)
    for label in expected.values():
        sizes[label] += 1
    got = author_identity_clusters_report(bronze.raw_commits, bronze.raw_pull_requests).collect()
    assert len(got) == len(node_list)
    for r in got:
        node = f"{r['kind']}:{r['value']}"
        assert r["cluster_id"] == expected[node]
        assert r["cluster_size"] == sizes[expected[node]]
    assert {r["kind"] for r in got} <= {"name", "email", "login"}


def test_merge_prediction_quality(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    fct = Models(Bronze.read(spark, tables)).fct_pull_requests.cache()
    closed_created = sorted(r[0] for r in fct.where(F.col("state") == "closed").select("created_at").collect() if r[0])
    cutoff = closed_created[int(len(closed_created) * 0.7)]
    scores, model = pr_merge_prediction(fct, cutoff)
    open_ids = {r[0] for r in fct.where(F.col("state") == "open").select("pr_id").collect()}
    scored = scores.collect()
    assert {r["pr_id"] for r in scored} == open_ids and len(scored) == len(open_ids)
    assert all(0.0 <= r["merge_probability"] <= 1.0 for r in scored)
    quality = held_out_quality(model, held_out_rows(prediction_features(fct), cutoff)).first()
    assert quality["held_out_prs"] >= 300
    assert quality["auc"] >= 0.65
    assert abs(quality["mean_probability"] - quality["merge_rate"]) <= 0.05
