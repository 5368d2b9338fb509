"""Ranks over a whole table without funnelling it through one task.

``rank()`` over a window with no partition clause moves every row into a
single task.  ``competition_rank`` counts the rows of each distinct value
instead, sums those counts in order over range partitions, and joins the
resulting rank back by value.  Equal values are one row from the first step
on, so a value that half of all rows share costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.session import ensure_checkpoint_dir

_PART = "_range_part"


def competition_rank(df: DataFrame, value: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + the number of rows whose ``value`` is strictly better.

    Rows whose ``value`` is NULL get a NULL rank and do not count as better.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = F.col("_value").desc() if descending else F.col("_value").asc()
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    # Written before it is read twice: range boundaries are sampled, so a second
    # computation could number the partitions differently.
    parted = counts.repartitionByRange(order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the number of rows in all partitions before it.
    offsets = parted.groupBy(_PART).agg(F.sum("_rows").alias("_size")).select(
        _PART, F.coalesce(F.sum("_size").over(before.orderBy(_PART)), F.lit(0)).alias("_offset")
    )
    within = F.coalesce(F.sum("_rows").over(before.partitionBy(_PART).orderBy(order)), F.lit(0))
    ranks = parted.withColumn("_within", within).join(offsets, _PART).select(
        "_value", (F.col("_offset") + F.col("_within") + 1).alias(name)
    )
    return df.join(ranks, F.col(value) == F.col("_value"), "left").drop("_value")
