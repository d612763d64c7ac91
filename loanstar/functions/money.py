"""Money helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_to_dollars(cents: str | Column, scale: int = 2) -> Column:
    """Integer cents to dollars as decimal(16, scale).

    The cents are cast to an exact decimal before dividing, so the result is
    exact for any 64-bit amount (no double rounding).
    """
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal(16,{scale})")
