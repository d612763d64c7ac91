"""Structured Streaming jobs over the landing zone.

Every job reads landed files as a file stream, keeps its progress in a
checkpoint folder, and runs with `availableNow` (process what has arrived,
then stop), so a scheduler can start it as often as it likes; a restart
resumes from the checkpoint without losing or repeating work.

* auto_ingest: appends each newly landed file to its feed's raw table once.
  Copies of a file are dropped by a streaming de-duplication on its path
  (state kept in the checkpoint) and the Parquet sink commits each batch
  exactly once.
* stage_stream: upserts each micro-batch into a staging table.  The upsert
  keeps the latest delivery per key, so the result does not depend on
  arrival order or batching, and replaying a batch changes nothing.  No
  event-time watermark is used: late and restated documents must still win.
* loan_history_stream: keeps the loan history.  Every micro-batch recomputes the
  loans that it changes from staging, so the stored history always fits all
  documents read so far.
* latest_rates_stream: keeps the latest rate per currency pair.
* landing_volume_stream: counts documents, malformed documents and items
  per feed and landing day.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanstar.operators import marts
from loanstar.operators.derived import refresh_loans
from loanstar.operators.staging import (
    FX_PARTITION,
    FX_WINNER_ORDER,
    LOAN_FEEDS,
    LOAN_WINNER_ORDER,
    collapse_candidates,
    collapse_rates,
    fx_candidates,
    keep_latest,
    loan_candidates,
)
from loanstar.operators.upsert import merge_upsert, table_exists
from loanstar.sources.documents import document_status, parse_documents
from loanstar.sources.sinks import write_quarantine
from loanstar.sources.tables import LANDING_TABLE

LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("jsontext", T.StringType()),
])

# Backfills land files with old modification times; never skip them for age.
MAX_FILE_AGE = "36500d"


def landing_table_stream(spark: SparkSession, folder: str, feed: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's landing table read as a stream of files.

    The table is <folder>/<feed>_landing.parquet, one file or a folder of part
    files, plus any later increments named <feed>_landing<suffix>.parquet;
    each new file is read once.
    """
    reader = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{LANDING_TABLE[feed]}*.parquet").select(F.lit(feed).alias("feed"), "file_path", "file_modified", "jsontext")


def landing_file_stream(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """A landing folder of JSON files (one document per file) read as a stream.

    Each file becomes one row: its path, modification time and whole text.
    """
    raw = (
        spark.readStream.format("text").option("wholetext", True)
        .option("recursiveFileLookup", True).option("maxFileAge", MAX_FILE_AGE)
        .load(landing_dir)
    )
    return raw.select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
        F.col("value").alias("jsontext"),
    )


def _run_available(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def auto_ingest(stream: DataFrame, raw_path: str, checkpoint: str) -> None:
    """Append each new file of a landing stream to the raw table at raw_path, once."""
    once = stream.dropDuplicates(["feed", "file_path"])
    _run_available(
        once.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", raw_path)
    )


RAW_SCHEMA = T.StructType([T.StructField("feed", T.StringType())] + list(LANDING_SCHEMA.fields))


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """A raw table written by auto_ingest (only committed files are read)."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(
        "feed", "file_path", "file_modified", "jsontext")


@contextmanager
def _staged(batch: DataFrame, feed: str, quarantine: str) -> Iterator[DataFrame]:
    """The staged rows of a micro-batch, parsed once; its malformed documents go to the quarantine."""
    loans = LOAN_FEEDS.get(feed)
    found = loan_candidates(batch, loans, with_faults=True) if loans else fx_candidates(batch, with_faults=True)
    found = found.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(batch, found.where("malformed").select("file_path"), quarantine)
        rows = found.where("not malformed")
        yield collapse_candidates(rows, loans, with_lineage=True) if loans else collapse_rates(rows, with_lineage=True)
    finally:
        found.unpersist()


def _stage_and_upsert(feed: str, target: str, quarantine: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        with _staged(batch, feed, f"{quarantine}/batch_id={batch_id}") as rows:
            if feed == "fx":
                merge_upsert(rows, target, "fx_rate_id", FX_WINNER_ORDER, FX_PARTITION)
            else:
                merge_upsert(rows, target, "loan_snapshot_id", LOAN_WINNER_ORDER, "snapshot_date")

    return upsert


def stage_stream(stream: DataFrame, feed: str, target: str, quarantine: str, checkpoint: str) -> None:
    """Upsert every micro-batch of a landing stream into the feed's staging table."""
    _run_available(
        stream.writeStream.foreachBatch(_stage_and_upsert(feed, target, quarantine))
        .option("checkpointLocation", checkpoint)
    )


HISTORY_PARTITION = "period_month"


def stored_history_rows(history: DataFrame) -> DataFrame:
    """The loan history with the loan's key, and the month that it is stored by."""
    return history.withColumn("loan_id", marts.loan_key()).withColumn(HISTORY_PARTITION, F.trunc("end_of_period", "month"))


def loan_history_stream(stream: DataFrame, root: str, table: str, checkpoint: str) -> None:
    """Keep the loan history in root/table, and both staging tables beside it, updated per micro-batch.

    stream: landed documents of both loan feeds.  Malformed ones go to
    root/quarantine.  A batch that is repeated after a stop changes nothing more.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as held:
            staged = {
                feed: held.enter_context(_staged(batch.where(F.col("feed") == feed), feed, f"{root}/quarantine/{feed}/batch_id={batch_id}"))
                for feed in LOAN_FEEDS
            }
            refresh_loans(batch.sparkSession, staged, root, table, stored_history_rows, HISTORY_PARTITION)

    _run_available(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))


def latest_versions_path(root: str, batch_id: int) -> str:
    return f"{root}/version={batch_id:012d}"


def _latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest version folder (strictly before batch `before`, when given)."""
    if not table_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith("version=")
    )
    if before is not None:
        names = [n for n in names if n < latest_versions_path("", before).lstrip("/")]
    return f"{root}/{names[-1]}" if names else None


LATEST_COLUMNS = ["base_currency", "quote_currency", "latest_date", "fx_rate", "uploaded_at"]


def latest_rates(staged: DataFrame) -> DataFrame:
    """Per currency pair: the staged rate of the greatest date with a rate."""
    rated = staged.where(F.col("fx_rate").isNotNull() & F.col("reported_date").isNotNull())
    latest = keep_latest(rated, ["base_currency", "quote_currency"], ["reported_date"])
    return latest.select("base_currency", "quote_currency", F.col("reported_date").alias("latest_date"),
                         "fx_rate", "uploaded_at")


def _upsert_and_refresh_latest(staged_path: str, latest_root: str, quarantine: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with _staged(batch, "fx", f"{quarantine}/batch_id={batch_id}") as staged_batch:
            merge_upsert(staged_batch, staged_path, "fx_rate_id", FX_WINNER_ORDER, FX_PARTITION)
            if not table_exists(spark, staged_path):
                return
            touched = staged_batch.select("base_currency", "quote_currency").distinct()
            staged = spark.read.parquet(staged_path)
            fresh = latest_rates(staged.join(touched, ["base_currency", "quote_currency"], "left_semi"))
            # A replayed batch must not read the version it is about to rewrite.
            previous = _latest_version(spark, latest_root, before=batch_id)
            if previous is not None:
                kept = spark.read.parquet(previous).join(
                    touched, ["base_currency", "quote_currency"], "left_anti")
                fresh = kept.unionByName(fresh)
            # A new version per batch: the table read in this batch is never overwritten.
            fresh.write.mode("overwrite").parquet(latest_versions_path(latest_root, batch_id))

    return handle


def latest_rates_stream(stream: DataFrame, staged_path: str, latest_root: str, quarantine: str,
                        checkpoint: str) -> None:
    """Keep the staged FX table and the latest rate per currency pair updated per micro-batch."""
    _run_available(
        stream.writeStream.foreachBatch(_upsert_and_refresh_latest(staged_path, latest_root, quarantine))
        .option("checkpointLocation", checkpoint)
    )


def read_latest_rates(spark: SparkSession, latest_root: str) -> DataFrame:
    version = _latest_version(spark, latest_root)
    if version is None:
        schema = "base_currency string, quote_currency string, latest_date date, " \
                 "fx_rate decimal(16,8), uploaded_at timestamp_ntz"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version).select(*LATEST_COLUMNS)


def landing_volume(stream: DataFrame) -> DataFrame:
    """Streaming counts per feed and landing day, each file counted once."""
    small = document_status(parse_documents(stream)).select(
        "feed", "file_path", F.col("file_modified").cast("date").alias("landing_date"),
        "status", "item_count",
    ).dropDuplicates(["feed", "file_path"])
    return small.groupBy("feed", "landing_date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("items"),
    )


def landing_volume_stream(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Maintain the landing-volume table: each micro-batch replaces it with the updated counts."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(table_path)

    _run_available(
        landing_volume(stream).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
