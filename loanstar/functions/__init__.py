"""Column functions: surrogate keys, lenient JSON typing, calendar and money."""

from loanstar.functions.keys import surrogate_key
from loanstar.functions.casts import (
    json_date,
    json_decimal,
    json_string,
    json_timestamp,
    epoch_seconds_to_timestamp,
    NUMERIC_TEXT,
    DATE_TEXT,
)
from loanstar.functions.money import cents_to_dollars

__all__ = [
    "surrogate_key",
    "json_date",
    "json_decimal",
    "json_string",
    "json_timestamp",
    "epoch_seconds_to_timestamp",
    "cents_to_dollars",
    "NUMERIC_TEXT",
    "DATE_TEXT",
]
