"""Session settings and shared work folders.

Every job in this package reads UTC instants and JSON payloads.  The settings
below make the session interpret them the same way on every cluster:

* ``spark.sql.session.timeZone = UTC`` so timestamps render and compare in UTC;
* ``spark.sql.variant.allowDuplicateKeys = true`` so a payload with a repeated
  key is still valid JSON (the last value wins) instead of becoming NULL;
* adaptive execution with skew-join handling, so a hot repository or a hot
  account is split at run time rather than landing in one task.

Jobs that write (loads, merges, streams) need a folder every executor can
reach.  They take it from ``spark.checkpoint.dir``; when that is unset, from
the warehouse folder.  A fresh sub-folder is used per run, so concurrent runs
never share files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings this package relies on and return the session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job output.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the context); falls back to the SQL warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/forgeline_runs/{job}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as that store takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, in whatever store the path names."""
    store, target = file_system(spark, path)
    return store.exists(target)


@contextmanager
def removed_afterwards(spark: SparkSession, parent: str) -> Iterator[str]:
    """The name of a new folder in ``parent`` for files that are needed only inside the ``with`` block."""
    folder = f"{parent}/{uuid.uuid4().hex[:12]}"
    try:
        yield folder
    finally:
        store, target = file_system(spark, folder)
        store.delete(target, True)
