"""Remove passages of whole lines that repeat anywhere in a corpus.

Every three consecutive lines of a document form a window, overlapping the
next.  A window that occurs more than once in the corpus keeps its first
occurrence (by document id, then position); the lines that later occurrences
cover are removed, overlapping ones merged.  A passage that repeats is thus
removed in whole however long it is, while a line that only happens to recur
among other lines stays.

Blank lines are skipped when windows are formed and removed along with the
lines around them.  White space at the ends of a line does not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from forgeline.llm.batches import bound_batches

WINDOW = 3


def line_windows(text: bytes, window: int) -> Iterator[tuple[bytes, int, int]]:
    """``(128-bit hash, first line, last line)`` of every ``window`` consecutive lines that aren't blank."""
    lines = [(i, line) for i, line in enumerate(map(bytes.strip, text.split(b"\n"))) if line]
    for j in range(len(lines) - window + 1):
        part = lines[j : j + window]
        yield xxhash.xxh3_128_digest(b"\n".join([line for _, line in part])), part[0][0], part[-1][0]


def windows_of(docs: DataFrame, window: int) -> DataFrame:
    """``doc, content, hash, first, last`` for every window of ``doc, content, text`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found = [], []
            for row, text in enumerate(batch.column(2)):
                if text.is_valid:
                    own = list(line_windows(text.as_buffer().to_pybytes(), window))
                    owner += [row] * len(own)
                    found += own
            at = pa.array(owner, pa.int32())
            hashes, first, last = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(at),
                    batch.column(1).take(at),
                    pa.array(hashes, pa.binary()),
                    pa.array(first, pa.int32()),
                    pa.array(last, pa.int32()),
                ],
                names=["doc", "content", "hash", "first", "last"],
            )

    schema = StructType(
        [
            StructField("doc", docs.schema["doc"].dataType),
            StructField("content", LongType()),
            StructField("hash", BinaryType()),
            StructField("first", IntegerType()),
            StructField("last", IntegerType()),
        ]
    )
    return docs.select("doc", "content", F.col("text").cast("binary")).mapInArrow(run, schema)


def without_lines(texts: pd.Series, covered: pd.Series) -> pd.Series:
    """Each text without the lines at the covered positions."""

    def cut(text: str | None, lines: np.ndarray | None) -> str | None:
        if text is None or lines is None:
            return text
        gone = set(lines.tolist())
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])

    return pd.Series([cut(*row) for row in zip(texts, covered)], dtype=object)


def remove_repeated_lines(
    docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from the text, and ``lines_removed``.

    Null texts stay null; texts of fewer than ``window`` lines stay as they are.  Rows with the same
    id and the same text count as one document and get the same result.  Null ids come first.  A
    column that is already named ``lines_removed`` is replaced.
    """
    bound_batches(docs.sparkSession)
    content = F.xxhash64(F.col(text_col))
    windows = windows_of(docs.select(F.col(id_col).alias("doc"), content.alias("content"), F.col(text_col).alias("text")), window)
    place = F.struct("doc", "content", "first", "last")
    repeated = windows.groupBy("hash").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept != other")
    same_document = F.col("doc").eqNullSafe(F.col("kept.doc")) & (F.col("content") == F.col("kept.content"))
    later = windows.join(repeated.select("hash", "kept"), "hash").select(
        "doc",
        "content",
        # A passage that runs into its own first occurrence leaves that one whole.
        F.when(same_document, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")).alias("first"),
        "last",
        (same_document & (F.col("first") == F.col("kept.first"))).alias("is_first"),
    )
    covered = (
        later.where(~F.col("is_first") & (F.col("first") <= F.col("last")))
        .groupBy(F.col("doc").alias("__doc"), F.col("content").alias("__content"))
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("__covered"))
    )
    joined = docs.join(covered, F.col(id_col).eqNullSafe(F.col("__doc")) & (content == F.col("__content")), "left")
    columns = {c: F.col(f"`{c}`") for c in docs.columns} | {text_col: F.pandas_udf(without_lines, "string")(text_col, "__covered").alias(text_col)}
    columns["lines_removed"] = F.coalesce(F.size("__covered"), F.lit(0)).alias("lines_removed")
    return joined.select(*columns.values())
