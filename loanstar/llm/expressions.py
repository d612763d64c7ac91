"""Small helpers for longer column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, n: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the n items of a non-empty array, all items up to it combined (a running total, for instance).

    Each step combines every item with the one 1, 2, 4, ... places before it,
    so n items take about log2(n) passes.  Appending to an array item by item
    would copy it n times.
    """

    def widen(state: Column, step: Column) -> Column:
        def join(value: Column, i: Column) -> Column:
            earlier = F.get(state, i - F.pow(F.lit(2), step).cast("int"))
            return F.when(earlier.isNull(), value).otherwise(combine(earlier, value))

        return F.transform(state, join)

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(n)).cast("int")), values, widen)
