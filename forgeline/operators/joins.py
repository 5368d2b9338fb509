"""Join and filter operators shared by the models.

* ``lookup_dimension_key``: a left join that adds a dimension key to each fact
  row; facts without a dimension row keep a NULL key.  No hint: adaptive
  execution broadcasts the dimension side only when its measured size is under
  the broadcast threshold.
* ``merge_identities``: a full outer join of two per-name aggregates on the
  name, so names seen on either side appear once.
* ``exclude_sentinel``: drops NULLs and a placeholder value before grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_dimension_key(fact: DataFrame, dim: DataFrame, on: str, key: str) -> DataFrame:
    """Left join that adds ``dim.key`` to each fact row by ``on``; orphans keep a NULL key."""
    return fact.join(dim.select(on, key), on, "left")


def merge_identities(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Full outer join on ``on``; the key column holds the value from whichever side has it."""
    return left.join(right, on, "full")


def exclude_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor the placeholder ``sentinel``."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != sentinel))
