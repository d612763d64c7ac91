"""The conformed loan history: both lenders' true loans with validity intervals.

Each staged snapshot row becomes one history row.  IDA credit columns are
renamed to the loan vocabulary, guarantee and grant instruments are dropped
*before* ordering (so they never shorten a loan's intervals), and each row is
valid from its end_of_period to the day before the loan's next period.  The
last row of a loan (or one followed only by undated rows) is current and
open-ended (9999-12-31).  Identical consecutive snapshots are kept apart.

The window partitions by loan_number only; a loan has one row per month, so
no partition grows with the data set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)

# Instrument types that are not loans: IBRD guarantees; IDA grants and guarantees.
IBRD_EXCLUDED_TYPES = ("GURB", "GURF")
IDA_EXCLUDED_TYPES = ("IDAB", "IDAG", "IDAD", "IDAH", "IDAE")

SHARED = [
    "agreement_signing_date", "board_approval_date", "borrower", "closed_date_most_recent",
    "country", "country_code", "currency_of_commitment", "effective_date_most_recent",
    "end_of_period", "first_repayment_date", "guarantor", "guarantor_country_code",
    "interest_rate", "last_disbursement_date", "last_repayment_date", "project_id",
    "project_name", "region", "borrowers_obligation_usd", "cancelled_amount_usd",
    "disbursed_amount_usd", "undisbursed_amount_usd", "due_3rd_party_usd",
    "exchange_adjustment_usd", "original_principal_amount_usd", "repaid_3rd_party_usd",
]

# Staging column -> history column, per lender.
IBRD_RENAMES = {
    "loan_number": "loan_number", "loan_status": "loan_status", "loan_type": "loan_type",
    "due_to_ibrd_usd": "due_to_bank_usd", "repaid_to_ibrd_usd": "repaid_to_bank_usd",
    "loans_held_usd": "loans_held_usd",
}
IDA_RENAMES = {
    "credit_number": "loan_number", "credit_status": "loan_status", "credit_type": "loan_type",
    "due_to_ida_usd": "due_to_bank_usd", "repaid_to_ida_usd": "repaid_to_bank_usd",
    "credits_held_usd": "loans_held_usd",
}

HISTORY_COLUMNS = (
    ["loan_snapshot_id"] + SHARED
    + ["loan_number", "loan_status", "loan_type", "due_to_bank_usd", "repaid_to_bank_usd",
       "loans_held_usd", "source_system", "valid_from", "valid_to", "is_current"]
)


def conform(staged: DataFrame, renames: dict[str, str], source_system: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Same columns for both lenders plus a literal source tag; snapshot_date kept for ordering, others on demand."""
    return staged.select(
        "loan_snapshot_id",
        *SHARED,
        *[F.col(src).alias(dst) for src, dst in renames.items()],
        F.lit(source_system).alias("source_system"),
        "snapshot_date",
        *keep,
    )


def exclude_types(df: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    """Drop rows whose loan_type is NULL or one of the excluded instrument types."""
    return df.where(F.col("loan_type").isNotNull() & ~F.col("loan_type").isin(*excluded))


def excluded_rows(df: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    """The complement of exclude_types: the rows the history leaves out."""
    return df.where(F.col("loan_type").isNull() | F.col("loan_type").isin(*excluded))


def history_order():
    """Per loan: end_of_period (undated last), then snapshot date, then key."""
    return Window.partitionBy("loan_number").orderBy(
        F.col("end_of_period").asc_nulls_last(),
        F.col("snapshot_date").asc_nulls_last(),
        F.col("loan_snapshot_id").asc_nulls_last(),
    )


def validity_intervals(df: DataFrame) -> DataFrame:
    nxt = F.lead("end_of_period").over(history_order())
    return (
        df.withColumn("__next", nxt)
        .withColumn("valid_from", F.col("end_of_period"))
        .withColumn(
            "valid_to",
            F.when(F.col("__next").isNotNull(), F.date_sub(F.col("__next"), 1)).otherwise(
                F.lit(OPEN_END)
            ),
        )
        .withColumn("is_current", F.col("__next").isNull())
        .drop("__next")
    )


def conformed_loans(stg_ibrd: DataFrame, stg_ida: DataFrame) -> DataFrame:
    """Both lenders' staged rows in the history vocabulary, before any filtering."""
    return conform(stg_ibrd, IBRD_RENAMES, "IBRD").unionByName(
        conform(stg_ida, IDA_RENAMES, "IDA")
    )


def loan_history(stg_ibrd: DataFrame, stg_ida: DataFrame, keep_snapshot_date: bool = False) -> DataFrame:
    """The conformed history of true loans with valid_from, valid_to and is_current."""
    ibrd = exclude_types(conform(stg_ibrd, IBRD_RENAMES, "IBRD"), IBRD_EXCLUDED_TYPES)
    ida = exclude_types(conform(stg_ida, IDA_RENAMES, "IDA"), IDA_EXCLUDED_TYPES)
    hist = validity_intervals(ibrd.unionByName(ida))
    return hist.select(*HISTORY_COLUMNS, *(["snapshot_date"] if keep_snapshot_date else []))
