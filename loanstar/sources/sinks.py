"""Publishing results: full-replace tables, partitioned tables, views, quarantine.

Every published table is written as Parquet and read back, which also cuts
the lineage of what follows: a lost executor then recomputes from the
written table, not from the raw documents.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.sources.documents import parse_documents


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at path with df and return the table as written."""
    if partition_by:
        df = clustered_for_write(df, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table_at(df.sparkSession, path, df.columns)


def clustered_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    The REBALANCE hint lets adaptive execution merge small partitions and
    split a skewed one, so each output directory gets few files and no
    single writer task receives a whole busy date.
    """
    return df.hint("rebalance", *partition_by)


def read_table_at(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish df as a session view (recomputed on every read)."""
    df.createOrReplaceTempView(name)
    return df


def malformed_documents(landing: DataFrame) -> DataFrame:
    """Landed rows whose text is not one valid JSON document, one row per file."""
    keys = [c for c in ("feed", "file_path") if c in landing.columns]
    bad = parse_documents(landing).where(F.col("doc").isNull()).drop("doc")
    return bad.dropDuplicates(keys)


def write_quarantine(landing: DataFrame, malformed: DataFrame, path: str) -> None:
    """Write the landed rows of malformed files, one per file, to a quarantine table.

    malformed: the files (file_path, and feed where landing holds several) that
    an earlier parse could not read; their texts are not parsed again.
    """
    keys = [c for c in ("feed", "file_path") if c in malformed.columns]
    files = malformed.select(*[F.col(k).alias(f"bad_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"bad_{k}")) for k in keys])
    bad = landing.join(files, same, "left_semi").dropDuplicates(keys)
    bad.withColumn("quarantined_reason", F.lit("malformed_json")).write.mode("overwrite").parquet(path)
