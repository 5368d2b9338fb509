"""Connected components of a large graph with DataFrame joins.

Each node starts labelled with itself.  Every round, a node takes the smallest
label among itself and its neighbours ("hooking"), then takes its label's own
label ("shortcutting", pointer jumping).  Labels only decrease, so the loop
ends when a round changes nothing; every node then carries the smallest node
of its component.  Pointer jumping makes long chains collapse in a number of
rounds that grows with the logarithm of their length rather than with it.

Each round is two joins and one aggregation keyed by node; partial
aggregation shrinks high-degree nodes before the shuffle.  Labels are
checkpointed every round (to the cluster's checkpoint folder), so the plan
does not grow with the number of rounds and a lost executor only repeats
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node, ``component`` = smallest node reachable.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``nodes`` (column
    ``node``) may add isolated nodes.  Node values must be comparable.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    all_nodes = both.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = all_nodes.distinct().select("node", F.col("node").alias("label")).checkpoint()

    while True:
        # Hooking: the smallest label among a node and its neighbours.
        neighbour_labels = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        hooked = labels.unionByName(neighbour_labels).groupBy("node").agg(F.min("label").alias("label"))
        # Shortcutting: follow the label one step.
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce("grand", F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        done = changed.isEmpty()
        labels = jumped
        if done:
            return labels.select("node", F.col("label").alias("component"))
