"""Country lookups and currency conversion.

Rates are quotes of local currency units per US dollar.  Two conversions:

* monthly: the mean of a currency's observed daily rates in the balance
  month, an equi-join on (country, month);
* as-of: the latest daily rate on or before the balance date.

The as-of join never pairs every balance with every rate.  The distinct
(currency, date) pairs the balances need (a few per month) are interleaved
with the daily rates in one window per currency, and the last rate seen so
far is carried forward.  The resolved pairs are a small, bounded table that
is joined back to the balances (adaptive execution broadcasts it once its
size is known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.operators.joins import bounded_broadcast


def country_by_code(dim_countries: DataFrame) -> DataFrame:
    """One country row per two-letter country_code (first by name if the seed repeats a code)."""
    w = Window.partitionBy("country_code").orderBy(F.col("country").asc_nulls_last())
    return dim_countries.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def usd_rates(stg_fx: DataFrame) -> DataFrame:
    """Daily USD-based quotes with a rate and a date: (currency, reported_date, fx_rate)."""
    rated = F.col("fx_rate").isNotNull() & F.col("reported_date").isNotNull()
    return stg_fx.where((F.col("base_currency") == "USD") & rated).select(
        F.col("quote_currency").alias("currency"), "reported_date", "fx_rate"
    )


def monthly_rates(stg_fx: DataFrame) -> DataFrame:
    """Per currency and calendar month: mean rate (8 places, half up) and the number of rates.

    Aggregated per currency before any join with countries, so the result
    is bounded by currencies x months whatever the number of balances.
    """
    rates = usd_rates(stg_fx)
    return rates.groupBy("currency", F.trunc("reported_date", "month").alias("month")).agg(
        F.round(F.sum("fx_rate") / F.count("fx_rate"), 8).cast("decimal(16,8)").alias("lcu_per_usd"),
        F.count("fx_rate").alias("rate_days"),
    )


def fx_monthly_by_country(stg_fx: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Each country's monthly mean rate of its currency (countries sharing a currency each get rows)."""
    countries = dim_countries.where(F.col("currency").isNotNull()).select("country_code", "currency")
    monthly = monthly_rates(stg_fx)
    return monthly.join(bounded_broadcast(countries), "currency").select(
        "country_code", "month", "currency", "lcu_per_usd", "rate_days"
    )


def asof_rates(pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """For each (currency, on_date) pair: the latest rate with reported_date <= on_date.

    pairs: (currency, on_date), distinct.  rates: (currency, reported_date,
    fx_rate), one row per currency and date.  Returns (currency, on_date,
    rate_date, fx_rate) with NULLs when no earlier rate exists.  Rates sort
    before a query on the same day, so a same-day rate counts.
    """
    events = rates.select(
        "currency",
        F.col("reported_date").alias("d"),
        F.lit(0).alias("kind"),
        F.col("reported_date").alias("rate_date"),
        "fx_rate",
    ).unionByName(
        pairs.select(
            "currency",
            F.col("on_date").alias("d"),
            F.lit(1).alias("kind"),
            F.lit(None).cast("date").alias("rate_date"),
            F.lit(None).cast("decimal(16,8)").alias("fx_rate"),
        )
    )
    upto = (
        Window.partitionBy("currency")
        .orderBy("d", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = events.select(
        "currency",
        "d",
        "kind",
        F.last("rate_date", ignorenulls=True).over(upto).alias("rate_date"),
        F.last("fx_rate", ignorenulls=True).over(upto).alias("fx_rate"),
    )
    return carried.where(F.col("kind") == 1).select(
        "currency", F.col("d").alias("on_date"), "rate_date", "fx_rate"
    )
