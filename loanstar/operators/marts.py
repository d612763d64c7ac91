"""The star schema: four dimensions and two facts.

Keys are hashed surrogate keys computed from natural keys, so facts need no
dimension lookup and every mart can be rebuilt independently.

The borrower and loan dimensions are published two ways: deduplicated (one
row per borrower, one per loan: the documented grain) and "coded" (one row
per history row, which is what a plain projection of the history gives).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions.calendar import DEFAULT_END, DEFAULT_START, calendar_columns, date_spine, fiscal_columns
from loanstar.functions.keys import surrogate_key
from loanstar.operators.staging import keep_latest

LOAN_ATTRIBUTES = [
    "loan_number", "agreement_signing_date", "board_approval_date",
    "original_principal_amount_usd", "cancelled_amount_usd", "closed_date_most_recent",
    "currency_of_commitment", "effective_date_most_recent", "exchange_adjustment_usd",
    "first_repayment_date", "guarantor", "guarantor_country_code", "interest_rate",
    "last_disbursement_date", "last_repayment_date", "loan_status", "loan_type", "project_id",
    "project_name",
]

BALANCE_MEASURES = [
    "borrowers_obligation_usd", "interest_rate", "cancelled_amount_usd", "disbursed_amount_usd",
    "undisbursed_amount_usd", "loans_held_usd", "due_3rd_party_usd", "due_to_bank_usd",
    "exchange_adjustment_usd", "loan_status", "repaid_3rd_party_usd", "repaid_to_bank_usd",
    "source_system", "is_current",
]


def borrower_key():
    return surrogate_key("borrower", "country_code")


def loan_key():
    return surrogate_key("loan_number")


def country_key(col: str = "country_code"):
    return surrogate_key(col)


def dim_borrowers(history: DataFrame) -> DataFrame:
    """One row per distinct (borrower, country_code), compared exactly."""
    pairs = history.select("borrower", "country_code").distinct()
    return pairs.select(borrower_key().alias("borrower_id"), "borrower", "country_code")


def dim_borrowers_coded(history: DataFrame) -> DataFrame:
    """One row per history row; duplicates kept."""
    return history.select(borrower_key().alias("borrower_id"), "borrower", "country_code")


def latest_dated_rows(history_with_snapshot: DataFrame) -> DataFrame:
    """One history row per loan: greatest end_of_period (dated first), then snapshot date, then key.

    A row that a later period follows is dropped before the shuffle.  What is
    left is current, or shares its period with the row that follows it and
    therefore ends before it begins.
    """
    last = history_with_snapshot.where("is_current or valid_to < valid_from")
    return keep_latest(
        last.withColumn("__dated", F.col("end_of_period").isNotNull()),
        "loan_number",
        ["__dated", "end_of_period", "snapshot_date", "loan_snapshot_id"],
    ).drop("__dated")


def dim_loans(history_with_snapshot: DataFrame) -> DataFrame:
    """One row per loan_number with the attributes of its latest dated snapshot."""
    latest = latest_dated_rows(history_with_snapshot)
    return latest.select(loan_key().alias("loan_id"), borrower_key().alias("borrower_id"),
                         *LOAN_ATTRIBUTES)


def dim_loans_coded(history: DataFrame) -> DataFrame:
    """One row per history row, identified by loan_snapshot_id."""
    return history.select(
        "loan_snapshot_id", loan_key().alias("loan_id"), borrower_key().alias("borrower_id"),
        "loan_number", "original_principal_amount_usd", "cancelled_amount_usd", "interest_rate",
        "loan_status", "loan_type", "project_id",
    )


def dim_countries(seed: DataFrame) -> DataFrame:
    """Key the country seed; its alpha-3 code becomes country_code_alpha_3 and the two-letter code country_code."""
    return seed.select(
        country_key("iso2_code").alias("country_id"),
        "country",
        F.col("country_code").alias("country_code_alpha_3"),
        F.col("iso2_code").alias("country_code"),
        "region",
        "income_group",
        "lending_type",
        "currency",
    )


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per day in [start, end) with calendar attributes."""
    days = date_spine(spark, start, end, "calendar_date")
    return days.select("calendar_date", *calendar_columns("calendar_date"))


def fact_loan_balances(history: DataFrame) -> DataFrame:
    """One row per history row with hashed loan, borrower and country keys."""
    return history.select(
        F.col("loan_snapshot_id").alias("loan_date_id"),
        loan_key().alias("loan_id"),
        borrower_key().alias("borrower_id"),
        country_key().alias("country_id"),
        F.col("end_of_period").alias("balance_date"),
        *BALANCE_MEASURES,
    )


def fact_fx_rates(stg_fx: DataFrame) -> DataFrame:
    """Daily rates without the load timestamps."""
    return stg_fx.select("fx_rate_id", "reported_date", "base_currency", "quote_currency", "fx_rate")


def fiscal_calendar(dim: DataFrame, start_month: int) -> DataFrame:
    """The date dimension with date_key (yyyyMMdd) and fiscal_year (named for the year it ends in)."""
    return dim.select("*", *fiscal_columns("calendar_date", start_month))
