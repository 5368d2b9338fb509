"""Author identity clusters: names, emails and logins that belong to one person.

Exact-name matching splits people (``Alice`` and ``alice``, a display name and
its login).  Here each commit links the author name, author email and account
login it carries, each PR contributes its author's login, and the connected
components of those links are the identities.

Nodes are ``(kind, value)`` pairs written as ``kind:value`` text, so the
component label (the smallest node text) is the cluster id.  Placeholder
authors and empty values are not nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators.components import connected_components
from forgeline.operators.dedup import latest_per_key
from forgeline.plans.staging import (
    commit_order,
    UNKNOWN_COMMIT_AUTHOR,
    UNKNOWN_PR_AUTHOR,
    parse_commits,
    stg_pull_requests,
)
from forgeline.sources.tables import Bronze

# Values that never form a node.
PLACEHOLDERS = (UNKNOWN_COMMIT_AUTHOR, UNKNOWN_PR_AUTHOR, "")


def _node(kind: str, value: Column) -> Column:
    usable = value.isNotNull() & ~value.isin(*PLACEHOLDERS)
    return F.when(usable, F.concat(F.lit(kind + ":"), value))


def identity_nodes_and_edges(raw_commits: DataFrame, raw_prs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the identity graph.

    Commit side: the winning bronze row of each staged sha links its name,
    email and login.  PR side: each staged PR's login is a node.
    """
    winners = latest_per_key(
        parse_commits(raw_commits), ["commit_sha"], commit_order(), keep=F.col("commit_sha").isNotNull()
    )
    per_commit = winners.select(
        _node("name", F.col("commit_author_name")).alias("a"),
        _node("email", F.col("author_email")).alias("b"),
        _node("login", F.col("author_login")).alias("c"),
    )
    pr_logins = stg_pull_requests(raw_prs).select(_node("login", F.col("author_username")).alias("node"))
    nodes = (
        per_commit.select(F.explode(F.array("a", "b", "c")).alias("node"))
        .unionByName(pr_logins)
        .where(F.col("node").isNotNull())
        .distinct()
    )
    edges = (
        per_commit.select(F.explode(F.array(
            F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
            F.struct(F.col("a").alias("src"), F.col("c").alias("dst")),
            F.struct(F.col("b").alias("src"), F.col("c").alias("dst")),
        )).alias("e"))
        .select("e.src", "e.dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )
    return nodes, edges


def author_identity_clusters_report(raw_commits: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """One row per node: kind, value, cluster id and cluster size."""
    nodes, edges = identity_nodes_and_edges(raw_commits, raw_prs)
    components = connected_components(edges, nodes)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substr(node, length(substring_index(node, ':', 1)) + 2)").alias("value"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def author_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = Bronze.read(spark, tables_dir)
    return author_identity_clusters_report(bronze.raw_commits, bronze.raw_pull_requests)
