"""Reading the warehouse's input tables from a folder of Parquet tables.

Each table is stored as <folder>/<name>.parquet.  The three landing tables
hold one row per landed JSON file (file_path, file_modified, jsontext); the
feed they belong to is added as a literal column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAN_FEEDS = ("ibrd", "ida")
ALL_FEEDS = ("ibrd", "ida", "fx")
LANDING_TABLE = {"ibrd": "ibrd_landing", "ida": "ida_landing", "fx": "fx_landing"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_landing(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One feed's landing table with a literal feed column first."""
    df = read_table(spark, folder, LANDING_TABLE[feed])
    return df.select(F.lit(feed).alias("feed"), "file_path", "file_modified", "jsontext")


def read_landings(spark: SparkSession, folder: str, feeds=ALL_FEEDS) -> DataFrame:
    """Several feeds' landing tables as one DataFrame (union all)."""
    return reduce(DataFrame.unionByName, [read_landing(spark, folder, f) for f in feeds])


def read_landing_files(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """A landing folder of JSON files (one document per file, any depth) as landing rows.

    Each file is read whole as one unparsed text, with its path and
    modification time from the file metadata, so malformed documents are
    kept and can be quarantined later.
    """
    raw = (
        spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    return raw.select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
        F.col("value").alias("jsontext"),
    )
