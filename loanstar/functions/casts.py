"""Lenient typing of values read from parsed JSON (variant) documents.

The feeds write numbers either as JSON numbers or as numeric strings, dates
as yyyy-MM-dd optionally followed by a time, and use JSON null, empty
strings or missing keys for unknown values.  Typing never fails a job: a
value that does not fit its column becomes NULL.

* decimal: a JSON number or a numeric string, rounded half away from zero
  to the column's scale; out of range or not numeric gives NULL.
* date: a valid yyyy-MM-dd, optionally followed by 'T' and a time.
* timestamp: a valid 'yyyy-MM-dd HH:mm:ss'.

Every value is first read as text (a JSON number renders as its literal),
so a number and the same number quoted type identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar date, optionally followed by T and a clock time.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$"
# A date and a clock time to the second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

EPOCH = "1970-01-01 00:00:00"


def json_string(doc: str, path: str) -> Column:
    """The value at path as text; JSON null or a missing key gives NULL."""
    return F.expr(f"try_variant_get({doc}, '{path}', 'string')")


def text_to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Numeric text to decimal(precision, scale), rounding half up; else NULL."""
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def text_to_date(text: Column) -> Column:
    """yyyy-MM-dd (optionally with T and a time) to a date; else NULL."""
    return F.when(
        text.rlike(DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def text_to_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to a timestamp without zone; else NULL."""
    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
    )


def json_decimal(doc: str, path: str, precision: int, scale: int) -> Column:
    return text_to_decimal(json_string(doc, path), precision, scale)


def json_date(doc: str, path: str) -> Column:
    return text_to_date(json_string(doc, path))


def json_timestamp(doc: str, path: str) -> Column:
    return text_to_timestamp(json_string(doc, path))


def epoch_seconds_to_timestamp(doc: str, path: str) -> Column:
    """Epoch seconds (UTC) at path to a timestamp without zone.

    Added to the NTZ epoch, so the result does not depend on the session zone.
    """
    seconds = text_to_decimal(json_string(doc, path), 20, 6)
    micros = (seconds * F.lit(1000000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))
