"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs to it.

Every row becomes a leaf, the digest of its fields.  The leaves of one group,
in order, form a tree in which up to ``FANOUT`` neighbours have one parent, the
digest of their digests; the groups' tops form one more tree, whose top is the
digest of the whole table.  A row that arrives changed, or was exchanged, no
longer leads to that digest.

All levels are written as node rows that name their parent.  The check climbs
from the leaves with a recursive query: each step joins a node's parent, notes
the siblings and hashes them with what the row as received has come to so far.
Leaves with the same parent have all further siblings in common, so they climb
in one row, each with its own hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.session import run_folder

FANOUT = 16
#: Bytes of a digest.  What the climb carries is kept as bytes, and hashed as hexadecimal text.
BYTES = 32
#: ``monotonically_increasing_id`` holds the partition above these bits, the row in it below.
ROW_BITS = 33

CLIMB = f"""
WITH RECURSIVE climb (run, tree, parent, place, digest, top, siblings, folded) AS (
    SELECT run, tree, parent, place, digest, digest, X'', folded FROM {{runs}}
    UNION ALL
    SELECT c.run, c.tree, p.parent, p.place, p.digest,
           IF(p.tree = c.tree, p.digest, c.top),
           concat(c.siblings, substring(p.children, 1, c.place * {BYTES}), substring(p.children, (c.place + 1) * {BYTES} + 1)),
           transform(c.folded, h -> unhex(sha2(lower(hex(concat(
               substring(p.children, 1, c.place * {BYTES}), h, substring(p.children, (c.place + 1) * {BYTES} + 1)))), 256)))
    FROM climb c JOIN {{nodes}} p ON p.node = c.parent
)
SELECT run, top, digest AS root, siblings, folded FROM climb WHERE parent IS NULL
"""


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields as text, each led by its length in bytes; ``-`` stands for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_order(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """The rows with ``part``, their place in a sorted sequence of partitions, and ``row``, that within the part."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    at = F.monotonically_increasing_id()
    # Written at once: range boundaries are sampled, so a second computation could number the rows differently.
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", at).write.parquet(path)
    numbered = rows.sparkSession.read.parquet(path)
    return numbered.select(
        *rows.columns, F.shiftright("__at", ROW_BITS).alias("part"), F.col("__at").bitwiseAND(2**ROW_BITS - 1).alias("row")
    )


def place_groups(leaves: DataFrame, path: str) -> DataFrame:
    """For each part of each group: its first ``row``, the ``start`` of its leaves in the group, the group's ``size`` and number (``tree``)."""
    parts = leaves.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    groups = in_order(parts.groupBy("group").agg(F.sum("n").alias("size")), ["group"], path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = groups.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    trees = groups.join(offsets, "part").select(F.col("group").alias("of"), "size", (F.col("offset") + F.col("row")).alias("tree"))
    start = F.coalesce(F.sum("n").over(before.partitionBy("group")), F.lit(0)).alias("start")
    placed = parts.select("group", "part", "first", start)
    return placed.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(F.col("group").alias("of"), F.col("part").alias("at"), "first", "start", "size", "tree")


def linked(nodes: DataFrame, groups: int) -> DataFrame:
    """Names each node and its parent, with its ``place`` among the parent's children.

    ``size`` is the number of nodes on the node's level of its tree.  The top of a group's tree is the group's
    leaf in the last tree, number -1; the top of that one has no parent.
    """
    def name(tree: Column, level: Column, position: Column) -> Column:
        return F.concat_ws("/", tree.cast("string"), level.cast("string"), F.floor(position).cast("string"))

    tree, level, position, within = F.col("tree"), F.col("level"), F.col("position"), F.col("size") > 1
    above = F.when(within, name(tree, level + 1, position / FANOUT))
    if groups > 1:
        above = above.when(tree >= 0, name(F.lit(-1), F.lit(1), tree / FANOUT))
    place = F.when(within, position % FANOUT).otherwise(tree % FANOUT).cast("int")
    return nodes.withColumns({"node": name(tree, level, position), "parent": above, "place": place})


def parents(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that has one."""
    run = F.sort_array(F.collect_list(F.struct("position", "digest")))
    grouped = nodes.where("size > 1").groupBy("tree", F.expr(f"position div {FANOUT}").alias("next"))
    children = grouped.agg(F.concat_ws("", F.transform(run, lambda c: c["digest"])).alias("children"), F.first("size").alias("size"), F.first("level").alias("level"))
    return children.select(
        "tree",
        (F.col("level") + 1).alias("level"),
        F.col("next").alias("position"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        F.sha2("children", 256).alias("digest"),
        F.unhex("children").alias("children"),
    )


def grow(nodes: DataFrame, size: int, groups: int, folder: str) -> None:
    """Writes the levels above ``nodes`` of which the largest tree has ``size``, each to a folder of its own."""
    level = 1
    while size > 1:
        linked(parents(nodes), groups).write.parquet(f"{folder}/{level}")
        nodes = nodes.sparkSession.read.parquet(f"{folder}/{level}")
        size, level = -(-size // FANOUT), level + 1


def verify_rows(
    table: DataFrame, fields: Sequence[str], received: Mapping[str, Column], id_col: str = "doc_id", group_col: str = "source"
) -> DataFrame:
    """``id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    ``fields`` go into the digests; ``received`` says which of them arrived with other values.  ``leaf``,
    ``subroot`` (the group's digest), ``root`` and the digest of the siblings on the way there belong to the
    original rows.  ``folded_root`` is what the received row leads to, and ``verified`` whether that is the root.
    Leaves are ordered by id within their group and groups by name, null first; rows that share an id, by their
    leaf.  Other columns are left out.  An empty table gives no rows.
    """
    spark, folder = table.sparkSession, run_folder(table.sparkSession, "manifest")
    # Recursive queries stop at a number of rows otherwise; this one ends with the trees.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    arrived = [received.get(f, F.col(f)) for f in fields]
    digests = table.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest([F.col(f) for f in fields]).alias("leaf"), row_digest(arrived).alias("arrived")
    )
    digests.write.parquet(f"{folder}/digests")
    leaves = in_order(spark.read.parquet(f"{folder}/digests"), ["group", "id", "leaf", "arrived"], f"{folder}/leaves")
    place_groups(leaves, f"{folder}/groups").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    largest, groups = places.agg(F.coalesce(F.max("size"), F.lit(0)), F.countDistinct("tree")).first()

    # Joined by part and group, so a group that holds most rows is spread as its parts are.
    here = (F.col("part") == F.col("at")) & F.col("group").eqNullSafe(F.col("of"))
    position = F.col("row") - F.col("first") + F.col("start")
    placed = leaves.join(places, here).select("tree", "size", position.alias("position"), "id", "leaf", "arrived")
    members = F.sort_array(F.collect_list(F.struct("position", "id", "leaf", "arrived")))
    runs = placed.groupBy("tree", F.expr(f"position div {FANOUT}").alias("run")).agg(F.first("size").alias("size"), members.alias("members"))
    hashes = F.transform("members", lambda m: m["leaf"])
    alone = F.col("size") == 1
    bottom = runs.select(
        "tree",
        F.lit(1).alias("level"),
        F.col("run").alias("position"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        F.when(alone, hashes[0]).otherwise(F.sha2(F.concat_ws("", hashes), 256)).alias("digest"),
        alone.alias("alone"),
        "members",
    )
    linked(bottom, groups).write.parquet(f"{folder}/runs")
    bottom = spark.read.parquet(f"{folder}/runs")
    nodes = bottom.select("tree", "level", "position", "size", "digest")
    grow(nodes, -(-largest // FANOUT), groups, f"{folder}/nodes/groups")
    written = spark.read.option("recursiveFileLookup", "true").schema(linked(parents(nodes), groups).schema)
    if groups > 1:
        inner = written.parquet(f"{folder}/nodes") if largest > FANOUT else parents(nodes)
        tops = nodes.unionByName(inner.select(nodes.columns)).where("size = 1")
        last = tops.select(F.lit(-1).alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("position"), F.lit(groups).alias("size"), "digest")
        grow(last, groups, groups, f"{folder}/nodes/last")
    upper = written.parquet(f"{folder}/nodes") if max(largest / FANOUT, groups) > 1 else linked(parents(nodes), groups)

    # What each leaf's run has come to with the row as received in its place.
    order = F.sequence(F.lit(0), F.size("members") - 1)
    others = F.transform(order, lambda i: F.concat_ws("", F.transform(F.filter("members", lambda m: m["position"] % FANOUT != i), lambda m: m["leaf"])))
    folded = F.transform(
        order,
        lambda i: F.when(F.col("alone"), F.col("members")[i]["arrived"]).otherwise(
            F.sha2(F.concat_ws("", F.transform("members", lambda m: F.when(m["position"] % FANOUT == i, m["arrived"]).otherwise(m["leaf"]))), 256)
        ),
    )
    start = bottom.select(F.col("node").alias("run"), "tree", "parent", "place", "digest", F.transform(folded, F.unhex).alias("folded"))
    climbed = spark.sql(CLIMB, runs=start, nodes=upper)
    leaf = F.explode(F.arrays_zip("members", others.alias("others"), "folded")).alias("leaf")
    rows = bottom.join(climbed, bottom["node"] == climbed["run"]).select("top", "root", F.lower(F.hex("siblings")).alias("siblings"), leaf)
    reached = F.lower(F.hex("leaf.folded"))
    return rows.select(
        F.col("leaf.members.id").alias(id_col),
        F.col("leaf.members.leaf").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.sha2(F.concat("leaf.others", "siblings"), 256).alias("proof_sha256"),
        reached.alias("folded_root"),
        (reached == F.col("root")).alias("verified"),
    )
