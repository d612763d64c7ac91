"""Staging: flatten landed documents into typed, keyed rows.

Loan documents are {"snapshot_date", "uploaded_at", "loans": [loan, ...]}.
Each loan object becomes one candidate row carrying the document's dates and
its lineage (file_path, file_modified, array position).  A field-spec table
drives both loan feeds: IBRD-style loans and IDA-style credits differ only in
key names (IDA amounts end in '_us_'), so the two staging tables share their
typing and keying code.

FX documents are {"uploaded_at", "data": {"base", "timestamp", "rates":
{currency: rate, ...}}}; each rates entry becomes one candidate row.

Candidates with the same key collapse to one row, the latest delivery
winning.  `row_number() = 1` per key lets Spark insert a partial group-limit
before the shuffle, so repeated deliveries are mostly dropped map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions.casts import (
    json_string,
    text_to_date,
    text_to_decimal,
    text_to_timestamp,
    epoch_seconds_to_timestamp,
)
from loanstar.functions.keys import surrogate_key
from loanstar.sources.documents import loan_items, rate_items, valid_documents

AMOUNT = (12, 2)
RATE = (4, 2)
FX_RATE = (16, 8)


@dataclass(frozen=True)
class Field:
    name: str  # staging column
    key: str  # JSON key in the loan object
    kind: str  # 'string', 'date', 'amount' or 'rate'


def _shared_fields(amount_suffix: str) -> list[Field]:
    """The 27 columns both loan feeds share, in staging-table order."""
    order = [
        ("agreement_signing_date", "date"), ("board_approval_date", "date"), ("borrower", "string"),
        ("closed_date_most_recent", "date"), ("country", "string"), ("country_code", "string"),
        ("currency_of_commitment", "string"), ("effective_date_most_recent", "date"),
        ("end_of_period", "date"), ("first_repayment_date", "date"), ("guarantor", "string"),
        ("guarantor_country_code", "string"), ("interest_rate", "rate"),
        ("last_disbursement_date", "date"), ("last_repayment_date", "date"),
        ("project_id", "string"), ("project_name", "string"), ("region", "string"),
    ]
    fields: list[Field] = []
    for name, kind in order:
        fields.append(Field(name, name, kind))
    for base in ["borrowers_obligation", "cancelled_amount", "disbursed_amount",
                 "undisbursed_amount", "due_3rd_party", "exchange_adjustment",
                 "original_principal_amount", "repaid_3rd_party", "sold_3rd_party"]:
        fields.append(Field(f"{base}_usd", f"{base}{amount_suffix}", "amount"))
    return fields


# IBRD loans: keys as named; amounts gain '_usd'.
IBRD_FIELDS: list[Field] = _shared_fields("") + [
    Field("loan_number", "loan_number", "string"),
    Field("loan_status", "loan_status", "string"),
    Field("loan_type", "loan_type", "string"),
    Field("due_to_ibrd_usd", "due_to_ibrd", "amount"),
    Field("repaid_to_ibrd_usd", "repaid_to_ibrd", "amount"),
    Field("loans_held_usd", "loans_held", "amount"),
]

# IDA credits: amount keys end in '_us_', which becomes '_usd'.
IDA_FIELDS: list[Field] = _shared_fields("_us_") + [
    Field("credit_number", "credit_number", "string"),
    Field("credit_status", "credit_status", "string"),
    Field("service_charge_rate", "service_charge_rate", "rate"),
    Field("due_to_ida_usd", "due_to_ida_us_", "amount"),
    Field("repaid_to_ida_usd", "repaid_to_ida_us_", "amount"),
    Field("credits_held_usd", "credits_held_us_", "amount"),
]


@dataclass(frozen=True)
class LoanFeed:
    name: str
    fields: list[Field]
    number: str  # the loan identifier column

    def output_columns(self) -> list[str]:
        cols = ["loan_snapshot_id"] + [f.name for f in self.fields[:27]]
        tail = [f.name for f in self.fields[27:]]
        if self.name == "ida":
            # credit_type sits after credit_status, before service_charge_rate.
            tail = tail[:2] + ["credit_type"] + tail[2:]
        return cols + tail + ["snapshot_date", "uploaded_at"]


IBRD = LoanFeed("ibrd", IBRD_FIELDS, "loan_number")
IDA = LoanFeed("ida", IDA_FIELDS, "credit_number")
LOAN_FEEDS = {"ibrd": IBRD, "ida": IDA}

LINEAGE = ["file_path", "file_modified", "pos"]


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "date":
        return text_to_date(text)
    if kind == "amount":
        return text_to_decimal(text, *AMOUNT)
    if kind == "rate":
        return text_to_decimal(text, *RATE)
    raise ValueError(kind)


def loan_elements(landing: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Valid loan documents exploded to one row per loans element.

    Output: file_path, file_modified, malformed, pos, snapshot_text,
    uploaded_text, loan (variant).  Documents without loans add nothing, nor
    do malformed ones, unless keep_malformed asks for one empty row of each.
    """
    docs = valid_documents(landing.select("file_path", "file_modified", "jsontext"), keep_malformed=keep_malformed)
    malformed = F.col("doc").isNull()
    items = F.when(malformed, F.expr("array(cast(null as variant))")).otherwise(loan_items("doc"))
    return docs.select(
        "file_path",
        "file_modified",
        malformed.alias("malformed"),
        json_string("doc", "$.snapshot_date").alias("snapshot_text"),
        json_string("doc", "$.uploaded_at").alias("uploaded_text"),
        F.posexplode(items).alias("pos", "loan"),
    )


def loan_candidates(landing: DataFrame, feed: LoanFeed, with_faults: bool = False) -> DataFrame:
    """One typed row per loan element of every valid document, before collapsing.

    with_faults adds failed, the names of the columns whose value is present
    but failed typing, and malformed, which marks one empty row for every
    document that is not valid JSON.
    """
    elems = loan_elements(landing, keep_malformed=with_faults)
    # All fields in one pass over each loan object: a cast to a struct of strings
    # (exact, case-sensitive keys) instead of one path lookup per field.
    as_text = "struct<" + ",".join(f"`{f.key}`:string" for f in feed.fields) + ">"
    faults = ["malformed"] if with_faults else []
    raw = elems.select(
        *LINEAGE, *faults,
        text_to_date(F.col("snapshot_text")).alias("snapshot_date"),
        text_to_date(F.col("uploaded_text")).alias("uploaded_at"),
        F.expr(f"try_variant_get(loan, '$', '{as_text}')").alias("__fields"),
    ).select(
        *LINEAGE, *faults, "snapshot_date", "uploaded_at",
        *[F.col("__fields").getField(f.key).alias(f"{f.name}__text") for f in feed.fields],
    )
    typed = [_typed(F.col(f"{f.name}__text"), f.kind).alias(f.name) for f in feed.fields]
    extra = []
    if feed.name == "ida":
        extra.append(F.substring(F.col("credit_number__text"), 1, 4).alias("credit_type"))
    if with_faults:
        failed = [F.when(F.col(f"{f.name}__text").isNotNull() & _typed(F.col(f"{f.name}__text"), f.kind).isNull(), F.lit(f.name))
                  for f in feed.fields if f.kind != "string"]
        faults.append(F.array_compact(F.array(*failed)).alias("failed"))
    return raw.select(
        surrogate_key(F.col(f"{feed.number}__text"), "snapshot_date").alias("loan_snapshot_id"),
        *typed,
        *extra,
        "snapshot_date",
        "uploaded_at",
        *LINEAGE,
        *faults,
    )


# The latest delivery wins: upload date, then file time, then path, then array position.
LOAN_WINNER_ORDER = ["uploaded_at", "file_modified", "file_path", "pos"]


def keep_latest(df: DataFrame, key: str | list[str], latest_first: list[str]) -> DataFrame:
    """One row per key: the greatest by the columns of `latest_first`, compared in turn (NULL lowest)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in latest_first])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def collapse_candidates(candidates: DataFrame, feed: LoanFeed, with_lineage: bool = False) -> DataFrame:
    """One row per loan_snapshot_id: the latest delivery among the candidates.

    Each task first drops what is not the latest of its own rows.  Loans
    without a number share one key per snapshot date, so however many there
    are, hardly any of them is shuffled, and one row a date is left.
    """
    cols = feed.output_columns() + (LINEAGE if with_lineage else [])
    latest = keep_latest(candidates.select(*feed.output_columns(), *LINEAGE), "loan_snapshot_id", LOAN_WINNER_ORDER)
    return latest.select(*cols)


def stage_loans(landing: DataFrame, feed: LoanFeed, with_lineage: bool = False) -> DataFrame:
    """The staging table of a loan feed: one row per loan_snapshot_id."""
    return collapse_candidates(loan_candidates(landing, feed), feed, with_lineage)


def typing_failures(candidates: DataFrame, feed: LoanFeed) -> DataFrame:
    """Per column, how many present values (not JSON null, not missing) failed typing.

    Input: loan_candidates(..., with_faults=True).  One aggregate pass; the
    output has one row per typed column (strings never fail).
    """
    checks = [f for f in feed.fields if f.kind != "string"]
    aggs = [
        F.count_if(F.array_contains("failed", f.name)).alias(f.name)
        for f in checks
    ]
    wide = candidates.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}`" for f in checks)
    return wide.select(
        F.lit(feed.name).alias("feed"),
        F.expr(f"stack({len(checks)}, {stack}) as (column_name, failed_values)"),
    )


# ---------------------------------------------------------------------------
# FX

FX_COLUMNS = ["fx_rate_id", "uploaded_at", "base_currency", "quote_currency", "fx_rate",
              "reported_at", "reported_date"]

# The latest fetch wins: upload time, then report time, then file time, then path.
FX_WINNER_ORDER = ["uploaded_at", "reported_at", "file_modified", "file_path"]


def fx_candidates(landing: DataFrame, with_faults: bool = False) -> DataFrame:
    """One typed row per data.rates entry of every valid FX document.

    with_faults adds malformed, which marks one empty row for every document
    that is not valid JSON.
    """
    docs = valid_documents(landing.select("file_path", "file_modified", "jsontext"), keep_malformed=with_faults)
    malformed = F.col("doc").isNull()
    items = F.when(malformed, F.expr("map('', cast(null as variant))")).otherwise(rate_items("doc"))
    entries = docs.select(
        "file_path",
        "file_modified",
        malformed.alias("malformed"),
        text_to_timestamp(json_string("doc", "$.uploaded_at")).alias("uploaded_at"),
        json_string("doc", "$.data.base").alias("base_currency"),
        epoch_seconds_to_timestamp("doc", "$.data.timestamp").alias("reported_at"),
        F.explode(items).alias("quote_currency", "rate"),
    )
    typed = entries.select(
        "file_path",
        "file_modified",
        *(["malformed"] if with_faults else []),
        "uploaded_at",
        "base_currency",
        "quote_currency",
        text_to_decimal(F.expr("try_variant_get(rate, '$', 'string')"), *FX_RATE).alias("fx_rate"),
        "reported_at",
        F.col("reported_at").cast("date").alias("reported_date"),
    )
    return typed.withColumn(
        "fx_rate_id", surrogate_key("base_currency", "quote_currency", "reported_date")
    )


# Stored FX tables are partitioned by the month of reported_date: a day holds only
# a few dozen quotes, so daily directories would be thousands of tiny files.
FX_PARTITION = "reported_month"


def stage_fx(landing: DataFrame, with_lineage: bool = False) -> DataFrame:
    """The FX staging table: one row per (base, quote, reported date)."""
    return collapse_rates(fx_candidates(landing), with_lineage)


def collapse_rates(candidates: DataFrame, with_lineage: bool = False) -> DataFrame:
    """One row per fx_rate_id: the latest fetch among the candidates.

    with_lineage adds file_path, file_modified and the storage partition
    column reported_month, as kept in the stored table for later upserts.
    """
    latest = keep_latest(candidates, "fx_rate_id", FX_WINNER_ORDER)
    lineage = [
        "file_path", "file_modified", F.trunc("reported_date", "month").alias(FX_PARTITION)
    ] if with_lineage else []
    return latest.select(*FX_COLUMNS, *lineage)
