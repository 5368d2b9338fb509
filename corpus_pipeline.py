"""Turn the documents table into clean, unique, encoded training text.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before kept.  Stages are written as Parquet and read again, so a lost
executor repeats a part of one stage, and every decision is taken once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm import bpe, contamination, line_dedup, simhash, toxicity
from forgeline.llm.queries import tokenizer_path
from forgeline.session import run_folder
from forgeline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose expected severity stays under the limit; the model learns from the labelled ones."""
    model = toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.grade_texts(docs, model).where(F.col("severity") < toxicity.TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; those of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    changed = F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where(left).withColumn("n_chars", changed).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-identical ones: the one with the smallest id.

    Documents that share an id, or have none, are told apart by their texts.
    """
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    known = docs.withColumn("__document", document)
    groups = simhash.near_duplicates(known, shingle=4, max_distance=4, id_col="__document")
    kept = groups.where(F.col("__document") == F.col("component_id")).select("__document").distinct()
    return known.dropDuplicates(["__document"]).join(kept, "__document", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contamination.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, as a trainer reads them, with their number."""
    ids = bpe.encode_texts(docs, tokenizer_path())
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, over the documents table."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
