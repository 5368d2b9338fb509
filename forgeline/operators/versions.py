"""Tables whose files are never changed: a version file names the ones that count.

A write puts its rows into a new folder and then adds the next version file,
which lists the folders to read.  Until that file has its name, readers see the
table as it was, so a write that is stopped at any step changes nothing and is
simply done again.  One writer at a time.

The rows of a folder are divided into parts, such as hash buckets or days, and
a new version can take over any of the old ones.

Folders that the current version no longer names stay for readers that still
use them.  ``replaced_folders`` lists them, so that they can be deleted when no
reader needs them, or at once where rows were erased.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forgeline.session import file_system, path_exists

RUN, PART = "_run", "_part"


@dataclass(frozen=True)
class Part:
    """The rows with one value of the part column that one write made."""

    run: str
    name: str
    rows: int


@dataclass(frozen=True)
class Version:
    number: int
    schema: StructType
    parts: tuple[Part, ...]
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A Parquet table at ``path`` made of parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/versions") and self._last() > 0

    def _last(self) -> int:
        fs, folder = file_system(self.spark, f"{self.path}/versions")
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")), default=0)

    def current(self) -> Version:
        """The newest version."""
        return self.version(self._last())

    def version(self, number: int) -> Version:
        """The table as it was after write ``number``."""
        fs, path = file_system(self.spark, f"{self.path}/versions/{number:010d}.json")
        stream = fs.open(path)
        try:
            stored = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(number, StructType.fromJson(stored["schema"]), tuple(Part(*p) for p in stored["parts"]), stored["notes"])

    def commit(self, schema: StructType, parts: Iterable[Part], notes: dict | None = None, after: int | None = None) -> None:
        """Make ``parts`` the table's contents, unless another write has finished since version ``after``."""
        last = self._last() if path_exists(self.spark, f"{self.path}/versions") else 0
        if after is not None and last != after:
            raise RuntimeError(f"another write changed {self.path}")
        stored = {"schema": schema.jsonValue(), "parts": [[p.run, p.name, p.rows] for p in parts], "notes": notes or {}}
        fs, draft = file_system(self.spark, f"{self.path}/versions/.{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(stored).encode()))
        stream.close()
        name = file_system(self.spark, f"{self.path}/versions/{last + 1:010d}.json")[1]
        if fs.exists(name) or not fs.rename(draft, name):
            raise RuntimeError(f"another write changed {self.path}")

    def write(self, rows: DataFrame, part: Column) -> tuple[Part, ...]:
        """Write rows to a new folder, divided by ``part``; they count once a version names them."""
        run = uuid.uuid4().hex[:12]
        folder = f"{self.path}/data/{RUN}={run}"
        rows.withColumn(PART, part.cast("string")).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(StructType([*rows.schema.fields, StructField(PART, StringType())])).parquet(folder)
        return tuple(Part(run, r[PART], r["count"]) for r in written.groupBy(PART).count().collect())

    def read(self, version: Version | None = None, keep: Callable[[Part], bool] = lambda part: True) -> DataFrame:
        """The rows of the parts that ``keep`` chooses; the others' files are not opened."""
        version = version or self.current()
        paths = [f"{self.path}/data/{RUN}={p.run}/{PART}={p.name}" for p in version.parts if keep(p)]
        if not paths:
            return self.spark.createDataFrame([], version.schema)
        schema = StructType([*version.schema.fields, *(StructField(c, StringType()) for c in (RUN, PART))])
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths).drop(RUN, PART)

    def replaced_folders(self) -> list[str]:
        """Folders with rows that are not in the current version."""
        named = {(p.run, p.name) for p in self.current().parts}
        fs, data = file_system(self.spark, f"{self.path}/data")
        found = []
        for run in fs.listStatus(data):
            for part in fs.listStatus(run.getPath()):
                if part.isDirectory():
                    names = run.getPath().getName().removeprefix(f"{RUN}="), part.getPath().getName().removeprefix(f"{PART}=")
                    if names not in named:
                        found.append(part.getPath().toString())
        return sorted(found)


def in_file() -> list[Column]:
    """Where a row is stored: its ``file`` and its ``place`` in it.  Files never change, so this names the row."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
