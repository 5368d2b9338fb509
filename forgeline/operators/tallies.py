"""Counts that follow a stored table, taking back what its replaced rows had added.

A tally holds how often each combination of some values occurs in a versioned
table.  Files of such a table never change, so two of its versions differ by the
files that only one of them names: rows of new files count once more, rows of
replaced files once less, and what was only copied cancels out.

The remaining differences are added to the tally as new files; readers sum them.
A tally notes the version that it has followed so far, so one that was stopped
goes on from there, and following twice adds nothing.  The table's replaced
files must stay until its tallies have followed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators.merge import DEFAULT_BUCKETS, key_bucket
from forgeline.operators.versions import Version, VersionedTable

#: How often the row's values occur, or how much more often than before.
TIMES = "times"
#: Times that differences are added to a bucket before it is written anew.
MOST_ADDED = 16


def summed(counts: DataFrame) -> DataFrame:
    """One row for each combination of values, without those that cancel out."""
    values = [c for c in counts.columns if c != TIMES]
    return counts.groupBy(*values).agg(F.sum(TIMES).alias(TIMES)).where(F.col(TIMES) != 0)


def differences(
    table: VersionedTable, since: int, now: Version, count: Callable[[DataFrame], DataFrame] = lambda counts: counts
) -> DataFrame:
    """What ``count`` makes of the table's rows at ``now``, less what it made of them at version ``since`` (0: nothing).

    ``count`` gives each row its values and ``TIMES``.  Only files that one of the versions lacks are read.
    """
    before = table.version(since) if since else Version(0, now.schema, ())
    old, new = set(before.parts), set(now.parts)
    gained = count(table.read(now, lambda part: part not in old))
    lost = count(table.read(before, lambda part: part not in new)).withColumn(TIMES, -F.col(TIMES))
    return summed(gained.unionByName(lost))


class Tally:
    """How often the values that ``values`` selects occur in ``source``, stored at ``path`` in buckets of ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: VersionedTable,
        values: Callable[[DataFrame], DataFrame],
        key: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.source, self.values, self.key, self.buckets = source, values, key, buckets
        self.files = VersionedTable(spark, path)

    def _count(self, rows: DataFrame) -> DataFrame:
        return self.values(rows).withColumn(TIMES, F.lit(1).cast("long"))

    def follow(self) -> Version:
        """Take over what changed in the source; returns the tally's version."""
        now, last = self.source.current(), self.files.current() if self.files.exists() else None
        since = last.notes["followed"] if last else 0
        if since < now.number:
            buckets = last.notes["buckets"] if last else self.buckets
            changed = differences(self.source, since, now, self._count)
            stay, added = self._crowded(last) if last else ((), None)
            rows = summed(changed.unionByName(added)) if added is not None else changed
            written = self.files.write(rows, key_bucket(F.col(self.key), buckets))
            notes = {"followed": now.number, "buckets": buckets}
            self.files.commit(rows.schema, [*stay, *written], notes, after=last.number if last else 0)
        return self.files.current()

    def _crowded(self, version: Version) -> tuple[list, DataFrame | None]:
        """The parts that can stay, and the counts of buckets that have too many parts."""
        parts = Counter(part.name for part in version.parts)
        crowded = {name for name, n in parts.items() if n >= MOST_ADDED}
        stay = [part for part in version.parts if part.name not in crowded]
        return stay, self.files.read(version, lambda part: part.name in crowded) if crowded else None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The values and how often they occur; with ``keys``, only theirs, from their buckets."""
        version = self.files.current()
        if keys is None:
            return summed(self.files.read(version))
        keys = keys.select(self.key).distinct()
        # At most one row for each bucket.
        touched = {str(r[0]) for r in keys.select(key_bucket(F.col(self.key), version.notes["buckets"])).distinct().collect()}
        return summed(self.files.read(version, lambda part: part.name in touched).join(keys, self.key, "left_semi"))
