"""Batches of documents of similar length, with as little padding as possible.

Documents of a batch are padded to one length.  A histogram of all lengths
decides which lengths to pad to: dynamic programming finds the bucket
boundaries for which the whole corpus needs the fewest padding tokens.
Inside a bucket, documents in random order fill batches up to the token
budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.numbering import number_within

BUCKETS = 16
TOKEN_BUDGET = 65_536


def best_boundaries(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """The upper bucket boundaries, ascending, that minimise padding over (length, documents) pairs.

    The cost of one more bucket ending at length L is a line in L for every
    possible start, so the best start is read off the lower hull of these
    lines: each layer takes time in proportion to the distinct lengths.
    """
    lengths, counts = zip(*sorted(histogram)) if histogram else ((), ())
    seen = [0]
    for c in counts:
        seen.append(seen[-1] + c)
    # padded[j]: tokens after padding the j shortest lengths with the buckets so far.
    padded: list[float] = [0] + [float("inf")] * len(lengths)
    starts: list[list[int]] = []
    for _ in range(min(buckets, len(lengths))):
        hull: list[tuple[int, float, int]] = []  # (slope, intercept, start), slopes falling
        now, start, at = [0.0] + [float("inf")] * len(lengths), [0] * (len(lengths) + 1), 0
        for j, length in enumerate(lengths, 1):
            slope, intercept = -seen[j - 1], padded[j - 1]
            if intercept < float("inf"):
                while len(hull) > 1 and _hidden(hull[-2], hull[-1], (slope, intercept)):
                    hull.pop()
                hull.append((slope, intercept, j - 1))
            at = min(at, len(hull) - 1)
            while at + 1 < len(hull) and hull[at + 1][0] * length + hull[at + 1][1] <= hull[at][0] * length + hull[at][1]:
                at += 1
            now[j], start[j] = hull[at][0] * length + hull[at][1] + length * seen[j], hull[at][2]
        padded = now
        starts.append(start)
    ends, j = [], len(lengths)
    for start in reversed(starts):
        if j:
            ends.append(lengths[j - 1])
            j = start[j]
    return ends[::-1]


def _hidden(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether line b is nowhere below both a and c (slopes falling from a to c)."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def pack_by_length(
    docs: DataFrame, length: str, key: list[str], buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET
) -> DataFrame:
    """docs with four more columns: bucket, padded_length, batch and position.

    batch numbers the batches of a bucket from 0, position the documents of a
    batch from 0.  A batch holds as many documents as the budget has room for
    at the bucket's padded length; a document above the budget is a batch of
    its own, and none is cut or dropped.  A null length counts as 0.  `key`
    names the columns that tell documents apart; they decide the random order.
    The driver sees one number per distinct length, not per document.  docs is
    read several times, so lengths that are costly to find belong in a table.
    """
    tokens = F.coalesce(F.col(length), F.lit(0))
    histogram = [(r.length, r.documents) for r in docs.groupBy(tokens.alias("length")).agg(F.count(F.lit(1)).alias("documents")).collect()]
    ends = best_boundaries(histogram, buckets) or [0]
    bucket = F.lit(len(ends) - 1)
    for i in reversed(range(len(ends) - 1)):
        bucket = F.when(tokens <= ends[i], i).otherwise(bucket)
    placed = docs.withColumn("bucket", bucket.cast("int")).withColumn(
        "padded_length", F.element_at(F.array(*map(F.lit, ends)), F.col("bucket") + 1).cast("long")
    )
    placed = placed.withColumn("_order", F.xxhash64(*key, length))
    numbered = number_within(placed, ["bucket"], "_order", "_number")
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.lit(1), "padded_length")))
    return numbered.select(
        *docs.columns, "bucket", "padded_length",
        F.floor(F.col("_number") / room).alias("batch"), (F.col("_number") % room).alias("position"),
    )
