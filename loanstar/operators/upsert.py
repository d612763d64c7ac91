"""Upsert into a date-partitioned Parquet table.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions a batch
touches: read those partitions of the target, union the batch, keep the
latest row per key, and write back with dynamic partition overwrite.  Every
key contains its partition date, so a key never spans partitions and other
partitions are left untouched.  Nothing is deleted, and replaying a batch
gives the same table (the winner order is total).

Rows are shuffled once, by partition date and a share of the keys.  That brings
both all rows of a key and the rows of few dates together, so the latest rows
are found and written by the same tasks.  The fewer dates a batch touches, the
more tasks share a date.

One writer per table at a time; a failed write is recovered by replaying.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.operators.staging import keep_latest


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def touched_partitions(batch: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch (one value per partition, a small list)."""
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def partition_filter(partition_col: str, values: list):
    present = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(partition_col).isNull()
    return cond


def merge_upsert(batch: DataFrame, target_path: str, key: str, latest_first: list[str],
                 partition_col: str) -> dict:
    """Upsert batch into the table at target_path; returns what was touched.

    latest_first: columns compared in turn (greatest wins, NULL lowest); a
    tie between a target row and a batch row goes to the batch.
    """
    spark = batch.sparkSession
    columns = batch.columns
    # The batch is used twice (its partition values, then the write); keep it
    # rather than staging the documents twice.  Lost blocks are recomputed.
    cached_by_caller = batch.is_cached
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _merge(spark, batch, columns, target_path, key, latest_first, partition_col)
    finally:
        if not cached_by_caller:
            batch.unpersist()


def _merge(spark: SparkSession, batch: DataFrame, columns: list[str], target_path: str, key: str,
           latest_first: list[str], partition_col: str) -> dict:
    values = touched_partitions(batch, partition_col)
    if not values:
        return {"partitions": 0, "full_load": False}
    incoming = batch.withColumn("__from_batch", F.lit(1))
    full_load = not table_exists(spark, target_path)
    if full_load:
        merged = incoming
    else:
        current = (
            spark.read.schema(batch.schema).parquet(target_path)
            .where(partition_filter(partition_col, values))
            .select(*columns)
            .withColumn("__from_batch", F.lit(0))
        )
        merged = current.unionByName(incoming)
    shares = math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / len(values))
    merged = merged.withColumn("__share", F.pmod(F.hash(key), F.lit(shares))).repartition(partition_col, "__share")
    winners = keep_latest(merged, [partition_col, "__share", key], latest_first + ["__from_batch"]).select(*columns)
    (
        winners.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target_path)
    )
    return {"partitions": len(values), "full_load": full_load}


def read_partitioned(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    """Read a table written by merge_upsert with its declared schema, columns in order.

    A table that no row has been written to yet is empty.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(path).select(*columns)
