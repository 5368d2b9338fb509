"""Keyed tables: merging changes costs what the change costs, not what the table holds.

The rows of a keyed table are divided into buckets by a hash of their key.  A
merge writes the buckets that its keys fall into anew and leaves all others as
they are.  Files are never changed (see ``versions``), so a merge that stops on
the way changes nothing, and merging the same rows again gives the same table.

The number of buckets is stored with the table and doubles as it grows.  Buckets
are split when a merge touches them next; until then their old files are read.

``append`` is for frequent small batches: it only adds a file.  Readers pick the
newest version of each key, and ``settle`` sorts the added rows into the buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators.dedup import latest_per_key
from forgeline.operators.versions import Part, Version, VersionedTable
from forgeline.session import removed_afterwards

DEFAULT_BUCKETS = 16
#: Rows of a bucket before the number of buckets doubles.
BUCKET_ROWS = 1_000_000
#: The part that added rows are in.
ADDED = "added"
GONE = "_gone"


def key_bucket(key: Column, buckets: int) -> Column:
    """The bucket of a key: a 64-bit hash modulo the bucket count."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def holds(part: Part, buckets: int, touched: set[int]) -> bool:
    """Whether a part may have keys of the ``touched`` ones of ``buckets``.  It is named by its count of buckets and its own."""
    count, _, bucket = part.name.partition("-")
    return any(t % int(count) == int(bucket) for t in touched)


class KeyedTable:
    """A table at ``path`` with one row for each value of ``key``.

    ``newest`` orders versions of a key that were added, the best first; only tables that use ``append`` need it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = DEFAULT_BUCKETS, newest: Sequence[Column] = ()):
        self.spark, self.path, self.key, self.buckets, self.newest = spark, path.rstrip("/"), key, buckets, newest
        self.files = VersionedTable(spark, self.path)

    def exists(self) -> bool:
        return self.files.exists()

    def _write(self, rows: DataFrame, buckets: int) -> tuple[Part, ...]:
        return self.files.write(rows, F.concat(F.lit(f"{buckets}-"), key_bucket(F.col(self.key), buckets)))

    def create(self, rows: DataFrame, notes: dict | None = None) -> "KeyedTable":
        """Make ``rows`` the whole table, replacing anything there.  ``notes`` are kept with the version."""
        self.files.commit(rows.schema, self._write(rows, self.buckets), {**(notes or {}), "buckets": self.buckets})
        return self

    def _newest(self, rows: DataFrame, version: Version) -> DataFrame:
        added = any(p.name == ADDED for p in version.parts)
        return latest_per_key(rows, [self.key], self.newest) if added else rows

    def read(self) -> DataFrame:
        version = self.files.current()
        return self._newest(self.files.read(version), version)

    def _touched(self, keys: DataFrame, buckets: int) -> set[int]:
        """The buckets that ``keys`` fall into, at most all."""
        return {r[0] for r in keys.select(key_bucket(F.col(self.key), buckets)).distinct().collect()}

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The stored rows with a key in ``keys``; only their buckets are read."""
        version = self.files.current()
        buckets = version.notes["buckets"]
        touched = self._touched(keys, buckets)
        stored = self.files.read(version, lambda p: p.name == ADDED or holds(p, buckets, touched))
        return self._newest(stored.join(keys.select(self.key).distinct(), self.key, "left_semi"), version)

    def _replace(self, version: Version, keys: DataFrame, changed, notes: dict | None = None) -> None:
        """Write the buckets of ``keys`` anew, with the rows that ``changed`` makes of theirs."""
        buckets = version.notes["buckets"]
        while sum(p.rows for p in version.parts) > buckets * BUCKET_ROWS:
            buckets *= 2
        touched = self._touched(keys, buckets)
        old = {p for p in version.parts if p.name != ADDED and holds(p, buckets, touched)}
        written = self._write(changed(self.files.read(version, old.__contains__)), buckets)
        stay = [p for p in version.parts if p not in old and p.name != ADDED]
        notes = {**version.notes, **(notes or {}), "buckets": buckets}
        self.files.commit(version.schema, [*stay, *written], notes, after=version.number)

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None, notes: dict | None = None) -> "KeyedTable":
        """Replace or insert the rows of ``upserts`` and delete the keys in ``deletes``.

        ``upserts`` has the table's columns and at most one row per key; ``deletes`` has the key, and loses
        against ``upserts``.  ``notes`` are kept with the new version, next to those of the last one.
        """
        self.settle()
        version = self.files.current()
        columns = version.schema.names
        changes = upserts.select(*columns, F.lit(False).alias(GONE))
        if deletes is not None:
            changes = changes.unionByName(deletes.select(self.key, F.lit(True).alias(GONE)), allowMissingColumns=True)
        with removed_afterwards(self.spark, f"{self.path}/changes") as folder:
            # They are read several times.
            changes.write.parquet(folder)
            changes = self.spark.read.schema(changes.schema).parquet(folder)
            keys = changes.select(self.key).distinct()
            self._replace(
                version,
                keys,
                lambda stored: stored.join(keys, self.key, "left_anti").select(*columns).unionByName(changes.where(~F.col(GONE)).drop(GONE)),
                notes,
            )
        return self

    def append(self, rows: DataFrame) -> "KeyedTable":
        """Add versions of any keys without touching what is there; the newest one of each counts."""
        version = self.files.current()
        added = self.files.write(rows.select(*version.schema.names), F.lit(ADDED))
        self.files.commit(version.schema, [*version.parts, *added], version.notes, after=version.number)
        return self

    def added_rows(self) -> tuple[int, int]:
        """How many rows were added since the last time they were sorted in, and how many there are in all."""
        parts = self.files.current().parts
        return sum(p.rows for p in parts if p.name == ADDED), sum(p.rows for p in parts)

    def settle(self) -> "KeyedTable":
        """Sort added rows into their buckets."""
        version = self.files.current()
        if any(p.name == ADDED for p in version.parts):
            added = self.files.read(version, lambda p: p.name == ADDED)
            self._replace(version, added, lambda stored: latest_per_key(stored.unionByName(added), [self.key], self.newest))
        return self
