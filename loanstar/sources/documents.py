"""Landed JSON documents: parse once, classify, count items, quarantine.

A document is parsed a single time into a VARIANT column; every later field
access reads the binary variant instead of re-scanning the text.  A text
that is not one valid JSON value parses to NULL and is "malformed".

Loan documents carry a `loans` array; FX documents a `data.rates` object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOANS_PATH = "$.loans"
RATES_PATH = "$.data.rates"


# Closes the array that a text is parsed in; no landed text contains it.
_END = "end of landed document"


def parsed(text: str | Column) -> Column:
    """The one JSON value that a text holds, as VARIANT; NULL when it holds anything else.

    The JSON parser stops after the first value, whatever follows.  The text
    is therefore parsed as the first of two elements of an array: only if the
    second one is the end mark has the text been read to its end.
    """
    value = F.col(text) if isinstance(text, str) else text
    array = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]'))), "$", "array<variant>")
    read = F.filter(F.array(array), lambda a: (F.size(a) == 2) & (F.try_variant_get(F.get(a, F.lit(1)), "$", "string") == _END))
    return F.get(F.get(read, F.lit(0)), F.lit(0))


def parse_documents(df: DataFrame, text_col: str = "jsontext", doc_col: str = "doc") -> DataFrame:
    """Add the parsed document (NULL when the text is not valid JSON)."""
    return df.withColumn(doc_col, parsed(text_col))


def valid_documents(df: DataFrame, text_col: str = "jsontext", doc_col: str = "doc", keep_malformed: bool = False) -> DataFrame:
    """Rows whose text is valid JSON, with the parsed document; the text column is dropped.

    With keep_malformed the other rows stay too, their document NULL.

    The parse sits inside a generator (explode of a one-element array with
    NULL removed).  A plain filter on the parsed column would be pushed below
    the projection by the optimizer, which then parses every document twice:
    once to filter, once to project.  A generator is a barrier to that
    rewrite, so each document is parsed exactly once.
    """
    found = F.filter(F.array(parsed(text_col)), lambda d: d.isNotNull() | F.lit(keep_malformed))
    keep = [c for c in df.columns if c != text_col]
    return df.select(*keep, F.explode(found).alias(doc_col))


def loan_items(doc: str = "doc") -> Column:
    """The loans array of a loan document as array<variant> (NULL if missing or not an array)."""
    return F.expr(f"try_variant_get({doc}, '{LOANS_PATH}', 'array<variant>')")


def rate_items(doc: str = "doc") -> Column:
    """The data.rates object of an FX document as map<string, variant>."""
    return F.expr(f"try_variant_get({doc}, '{RATES_PATH}', 'map<string,variant>')")


def item_count(feed: Column, doc: str = "doc") -> Column:
    """Elements of loans (loan feeds) or entries of data.rates (fx); 0 when missing; NULL when malformed."""
    n = F.when(feed == F.lit("fx"), F.size(rate_items(doc))).otherwise(F.size(loan_items(doc)))
    return F.when(F.col(doc).isNull(), F.lit(None).cast("bigint")).otherwise(
        F.greatest(n, F.lit(0)).cast("bigint")
    )


def document_status(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Add status ('malformed', 'empty' or 'ok') and item_count to parsed documents."""
    with_count = df.withColumn("item_count", item_count(F.col("feed"), doc))
    return with_count.withColumn(
        "status",
        F.when(F.col(doc).isNull(), F.lit("malformed"))
        .when(F.col("item_count") == 0, F.lit("empty"))
        .otherwise(F.lit("ok")),
    )


def one_row_per_file(df: DataFrame, keys=("feed", "file_path")) -> DataFrame:
    """Collapse copies of a landed file (rows sharing a path are equal) to one row.

    Applied after the per-document work has reduced each row to a few small
    columns, so the shuffle carries no document text.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)
