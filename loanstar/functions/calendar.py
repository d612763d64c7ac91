"""Calendar columns for the date dimension.

Weeks run Monday to Sunday and are numbered by ISO 8601; day_of_week counts
Sunday as 0; month and day names are the full English names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2016, 1, 1)
DEFAULT_END = dt.date(2037, 1, 1)  # exclusive


def date_spine(spark: SparkSession, start: dt.date = DEFAULT_START,
               end: dt.date = DEFAULT_END, column: str = "date_day") -> DataFrame:
    """One row per day in [start, end): a range of day offsets added to start."""
    days = (end - start).days
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column)
    )


def calendar_columns(d: str | Column) -> list[Column]:
    """The fourteen calendar attributes of a date column, in dimension order."""
    day = F.col(d) if isinstance(d, str) else d
    week_start = F.trunc(day, "week")
    quarter_start = F.trunc(day, "quarter")
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.dayofweek(day).isin(1, 7)).alias("is_weekend"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        F.trunc(day, "month").alias("month_start_date"),
        F.last_day(day).alias("month_end_date"),
        quarter_start.alias("quarter_start_date"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end_date"),
    ]


def fiscal_columns(d: str | Column, start_month: int) -> list[Column]:
    """date_key as yyyyMMdd and the fiscal year, named for the year it ends in."""
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be 1..12")
    day = F.col(d) if isinstance(d, str) else d
    shift = 0 if start_month == 1 else 13 - start_month
    return [
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(F.add_months(day, shift)).alias("fiscal_year"),
    ]
