"""Structured Streaming jobs over landed files and bronze logs.

Every stream keeps its progress and state in a checkpoint folder, so a stop
and restart resumes where it left off.  Sinks are written so that replaying a
micro-batch after a failure cannot duplicate anything:

* loads into bronze stamp each batch with a time recorded once per batch id,
  and skip an entity that already holds rows with that stamp;
* staging kept current by a stream adds each batch to a keyed table, which
  counts the newest version of each key however often it was added;
* running counts are streaming aggregations in complete mode, each batch
  replacing the result table.

The job functions run their streams with ``availableNow`` triggers: they
process everything present and stop, which is how a scheduled incremental job
runs.  The same functions run continuously with another trigger.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgeline.functions.time import collect_instant, utc_instant
from forgeline.operators.dedup import latest_per_key
from forgeline.operators.merge import DEFAULT_BUCKETS, KeyedTable
from forgeline.plans.landing_jobs import bronze_rows
from forgeline.plans.staging import STG_COMMITS_COLUMNS, commit_order, parse_commits, parse_pull_requests
from forgeline.session import configure, path_exists, run_folder
from forgeline.sources.bronze import BronzeNamespace, bronze_envelope, landed_records
from forgeline.sources.tables import BRONZE_TABLES, ENTITIES, LANDED_COLUMNS, TABLE_OF_ENTITY

LANDED_SCHEMA = "file_path string, entity string, ingestion_date date, content string, modified_at timestamp"
BRONZE_SCHEMA = "repo_name string, ingested_at timestamp, raw_payload string"


def stream_path(root: str, name: str) -> str:
    """A path a file stream can watch for table ``name``: a folder of Parquet
    files, or a single ``<name>.parquet`` file (matched by a glob)."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).parquet(stream_path(root, name))


def _start(query_builder, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries that run side by side; one that fails stops the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


# ------------------------------------------------------- landed files -> bronze

def batch_stamp(spark: SparkSession, folder: str, batch_id: int):
    """The load stamp of micro-batch ``batch_id``: chosen at its first run, reused on replay."""
    log = f"{folder}/batch_id={batch_id}"
    # Only a log that was written whole has the marker; a log that can't be read fails the batch.
    if not path_exists(spark, log + "/_SUCCESS"):
        stamp = utc_instant(dt.datetime.now(dt.timezone.utc)).alias("stamp")
        spark.range(1).select(stamp).write.mode("overwrite").parquet(log)
    return collect_instant(spark.read.parquet(log), F.max("stamp"))


def landed_files_to_bronze(spark: SparkSession, docs: DataFrame, namespace: BronzeNamespace, checkpoint: str,
                           trigger: dict | None = None) -> None:
    """Load landed documents into bronze as they arrive, each file exactly once.

    ``dropDuplicates`` on the path keeps one row per file path in state, so a
    file rewritten later under the same path is not loaded again.  Each
    micro-batch is one load: all its records get the batch's stamp.
    """
    namespace.ensure()
    stamps = checkpoint + "/_stamps"
    first_seen = docs.dropDuplicates(["file_path"])

    def load(batch: DataFrame, batch_id: int) -> None:
        stamp = batch_stamp(spark, stamps, batch_id)
        batch.persist()  # read once for all entities
        try:
            for entity in ENTITIES:
                table = TABLE_OF_ENTITY[entity]
                if namespace.has_load(table, stamp):
                    continue
                records = bronze_envelope(landed_records(batch, entity), stamp)
                if not records.isEmpty():
                    namespace.append(table, records)
        finally:
            batch.unpersist()

    _start(first_seen.writeStream.foreachBatch(load), checkpoint + "/progress", trigger).awaitTermination()


def stream_landed_files_to_bronze_job(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Stream the landed-files table into a fresh bronze namespace; return the loaded rows."""
    configure(spark)
    folder = run_folder(spark, "stream_landed_files")
    namespace = BronzeNamespace(spark, "bronze_" + folder.rsplit("-", 1)[-1], folder + "/bronze.db")
    docs = read_stream(spark, tables_dir, "landed_files", LANDED_SCHEMA).select(*LANDED_COLUMNS)
    landed_files_to_bronze(spark, docs, namespace, folder + "/checkpoint", trigger)
    return bronze_rows(namespace)


# ------------------------------------------------------ commits -> staging

ORDER_TEXT = "_payload_text"


STREAMED_COMMITS_SCHEMA = (
    "commit_sha string, repo_name string, author_name string, author_email string, commit_date timestamp, "
    f"commit_message string, staged_at timestamp, {ORDER_TEXT} string"
)
#: Added rows are sorted in when they are more than one in so many of all rows.
SETTLED = 4


def commit_staging_table(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> KeyedTable:
    """The streamed commit staging table: stg_commits columns plus the payload text tie-break."""
    newest = (F.col("staged_at").desc(), F.col("repo_name").asc(), F.col(ORDER_TEXT).asc())
    return KeyedTable(spark, folder, "commit_sha", buckets, newest)


def add_commit_batch(table: KeyedTable, batch: DataFrame) -> None:
    """Add one batch of bronze commit rows to the staging table.

    The best row of each sha counts under the staging order, whatever order the rows arrived in, so a batch
    that is added twice changes nothing.
    """
    parsed = parse_commits(batch).where(F.col("commit_sha").isNotNull())
    best = latest_per_key(parsed, ["commit_sha"], commit_order())
    table.append(best.withColumnsRenamed({"ingested_at": "staged_at", "payload_text": ORDER_TEXT}))
    added, rows = table.added_rows()
    if SETTLED * added > rows:
        table.settle()


def latest_commits_stream(spark: SparkSession, raw_commits: DataFrame, table: KeyedTable, checkpoint: str,
                          trigger: dict | None = None) -> None:
    """Keep commit staging current from a stream of bronze commit rows.

    The table is created empty on the first run; a restart continues with the
    table and the checkpoint as they are.
    """
    if not table.exists():
        table.create(spark.createDataFrame([], STREAMED_COMMITS_SCHEMA))

    def add(batch: DataFrame, batch_id: int) -> None:
        add_commit_batch(table, batch)

    _start(raw_commits.writeStream.foreachBatch(add), checkpoint + "/progress", trigger).awaitTermination()


def stream_latest_commits_job(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Stream raw_commits into a commit staging table; return the table."""
    configure(spark)
    folder = run_folder(spark, "stream_latest_commits")
    table = commit_staging_table(spark, folder + "/stg_commits")
    latest_commits_stream(spark, read_stream(spark, tables_dir, "raw_commits", BRONZE_SCHEMA), table,
                          folder + "/checkpoint", trigger)
    return table.read().select(*STG_COMMITS_COLUMNS)


# ------------------------------------------------------------ running counts

def _complete_to_table(result: DataFrame, target: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a streaming aggregation in complete mode, each batch replacing ``target``."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return _start(result.writeStream.outputMode("complete").foreachBatch(replace), checkpoint, trigger)


def pr_counts_per_repo_streams(raw_prs: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Rows, distinct PR ids and newest load per repository over a PR row stream.

    Two streaming aggregations: rows and newest load per name; and distinct
    (name, PR id) pairs, de-duplicated in state, counted per name.
    """
    spark = raw_prs.sparkSession
    rows = raw_prs.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last_ingested_at")
    )
    pairs = (
        parse_pull_requests(raw_prs).where(F.col("pr_id").isNotNull())
        .select("repo_name", "pr_id").dropDuplicates(["repo_name", "pr_id"])
        .groupBy("repo_name").agg(F.count(F.lit(1)).alias("distinct_prs"))
    )
    _await_all([
        _complete_to_table(rows, folder + "/rows", folder + "/checkpoint_rows", trigger),
        _complete_to_table(pairs, folder + "/pairs", folder + "/checkpoint_pairs", trigger),
    ])
    return spark.read.parquet(folder + "/rows").join(spark.read.parquet(folder + "/pairs"), "repo_name", "left").select(
        "repo_name", "rows", F.coalesce("distinct_prs", F.lit(0)).alias("distinct_prs"), "last_ingested_at"
    )


def stream_pr_counts_per_repo_job(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    configure(spark)
    folder = run_folder(spark, "stream_pr_counts")
    return pr_counts_per_repo_streams(read_stream(spark, tables_dir, "raw_pull_requests", BRONZE_SCHEMA), folder, trigger)


def bronze_load_counts_streams(logs: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Rows and distinct repositories per log and load stamp over a stream of bronze rows.

    No watermark: rows of an old load that arrive late still count.
    """
    spark = logs.sparkSession
    rows = logs.groupBy("table_name", "ingested_at").agg(F.count(F.lit(1)).alias("rows"))
    repos = (
        logs.select("table_name", "ingested_at", "repo_name")
        .dropDuplicates(["table_name", "ingested_at", "repo_name"])
        .groupBy("table_name", "ingested_at").agg(F.count(F.lit(1)).alias("distinct_repos"))
    )
    _await_all([
        _complete_to_table(rows, folder + "/rows", folder + "/checkpoint_rows", trigger),
        _complete_to_table(repos, folder + "/repos", folder + "/checkpoint_repos", trigger),
    ])
    return spark.read.parquet(folder + "/rows").join(
        spark.read.parquet(folder + "/repos"), ["table_name", "ingested_at"], "left"
    ).select("table_name", "ingested_at", "rows", F.coalesce("distinct_repos", F.lit(0)).alias("distinct_repos"))


def stream_bronze_load_counts_job(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    configure(spark)
    folder = run_folder(spark, "stream_load_counts")
    logs = reduce(DataFrame.unionByName, [
        read_stream(spark, tables_dir, name, BRONZE_SCHEMA).withColumn("table_name", F.lit(name))
        for name in BRONZE_TABLES
    ])
    return bronze_load_counts_streams(logs, folder, trigger)
