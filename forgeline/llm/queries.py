"""The corpus operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm import bpe, class_ngrams, contamination, line_dedup, manifest, passage_dedup, phrases, quality, simhash, top_k, toxicity, url_filter
from forgeline.sources.tables import read_table

#: Hosts and paths that are accepted or rejected whatever the models say.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer's vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with passages that occur earlier in the corpus cut out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, from 0 to 3, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.grade_texts(docs, model).select("doc_id", "severity", (F.col("severity") >= toxicity.TOXIC).alias("toxic"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_path()), tokenizer_path())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = simhash.near_duplicates(docs, shingle=4, max_distance=4)
    return groups.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is accepted, by rule or by how it reads."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items of which each document holds a passage."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other rows of every hundredth embedding, by inner product."""
    return top_k.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a class-based language model, a fifth of them held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return class_ngrams.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat one of an earlier document."""
    return passage_dedup.repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests that vouch for every document, and whether a copy in which a fifth lost its capitals still passes."""
    docs = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered).otherwise(F.col("text"))
    return manifest.verify_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": changed})


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like those labelled as good, with plain counts of each."""
    good = read_table(spark, tables_dir, "labels").where(F.col("quality") == 1)
    return quality.judge_quality(read_table(spark, tables_dir, "documents"), good)
