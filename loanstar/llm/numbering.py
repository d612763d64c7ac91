"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1024


def number_within(rows: DataFrame, groups: list[str], order: str, into: str, blocks: int = BLOCKS) -> DataFrame:
    """Number the rows of each group from 0, without gaps, in the order of a random long column.

    Each group is cut into blocks by the column's leading bits, so that even
    one group that holds all rows is spread over `blocks` tasks.  A block
    starts where the counts of the blocks before it end.  blocks is a power
    of two; `order` has to be uniform over all longs and without ties.
    """
    bits = blocks.bit_length() - 1
    cut = F.shiftright(F.col(order), 64 - bits) if bits else F.lit(0).cast("long")
    blocked = rows.withColumn("_block", cut)
    counts = blocked.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_block").orderBy(order)
    placed = blocked.withColumn("_place", F.row_number().over(inside) - 1)
    return (
        placed.join(starts, [*groups, "_block"])
        .withColumn(into, F.col("_start") + F.col("_place"))
        .drop("_block", "_place", "_start")
    )
