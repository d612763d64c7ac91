"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of the parts rendered as strings and joined
by '-', with a NULL part written as a fixed token.  Dates render as
yyyy-MM-dd.  The same rule gives the same key in any engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "_null_"


def surrogate_key(*cols: str | Column, null_token: str = NULL_TOKEN) -> Column:
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
