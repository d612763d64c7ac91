"""Seed files: small reference tables kept as CSV with a declared schema.

Values are kept exactly: no trimming (region names carry trailing spaces),
'NA' stays a code (Namibia), and only an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanstar.sources.sinks import publish_table

COUNTRY_SEED_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["country", "country_code", "iso2_code", "region", "income_group", "lending_type",
                 "currency"]
])

ECONOMIES_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["economy", "code", "region", "income_group", "lending_category"]
])

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
    # Values may hold line breaks; quotes inside a value are doubled.
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
}


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a seed CSV with its declared schema; a row that does not fit fails the read."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def load_seeds(spark: SparkSession, countries_csv: str, economies_csv: str, out: str) -> DataFrame:
    """Load the country and economy seeds from CSV, publish each below out, and return their records as one table.

    All columns are read as text, as they stand in the files; an empty field
    is NULL.
    """
    countries = publish_table(read_seed_csv(spark, countries_csv, COUNTRY_SEED_SCHEMA), f"{out}/countries")
    economies = publish_table(read_seed_csv(spark, economies_csv, ECONOMIES_SCHEMA), f"{out}/economies")
    none = F.lit(None).cast("string")
    return countries.select(
        F.lit("countries").alias("seed"), F.col("country").alias("name"), F.col("country_code").alias("code"),
        "iso2_code", "region", "income_group", "lending_type", "currency",
    ).union(economies.select(
        F.lit("economies"), "economy", "code", none, "region", "income_group", "lending_category", none,
    ))


def write_seed_csv(seed: DataFrame, path: str) -> None:
    """Write a seed as one CSV file with a header, spaces kept and NULL as an empty field."""
    (
        seed.coalesce(1)  # a seed is a few hundred rows
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .csv(path)
    )
