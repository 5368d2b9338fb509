"""Latest row per key.

Bronze logs are append-only: every load re-fetches recent records, so one key
has many versions.  ``latest_per_key`` keeps the best-ranked row of each key
with ``row_number`` over a window.  Spark plans this as a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most one
row per key: a key repeated in a third of all rows costs one row per task on
the wire, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COLUMN = "_rank_in_key"
KEEP_COLUMN = "_keep_winner"


def rank_within_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Add the 1-based position of each row within its key, best first."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(RANK_COLUMN, F.row_number().over(window))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], keep: Column | None = None
) -> DataFrame:
    """Keep the first row of each key under ``order_by``.

    ``keep``, when given, is a condition applied to the winners only.  It is
    materialised as its own column before the window, so the optimizer cannot
    push it below the window and into the scan, where it would re-evaluate the
    expressions (such as JSON parsing) that produce the key.
    """
    if keep is None:
        return rank_within_key(df, keys, order_by).where(F.col(RANK_COLUMN) == 1).drop(RANK_COLUMN)
    flagged = df.withColumn(KEEP_COLUMN, keep)
    ranked = rank_within_key(flagged, keys, order_by)
    return ranked.where((F.col(RANK_COLUMN) == 1) & F.col(KEEP_COLUMN)).drop(RANK_COLUMN, KEEP_COLUMN)
