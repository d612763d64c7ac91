"""A uniform shuffle of a table into shards of exact sizes.

Tagging every row with a random shard gives shards of uneven sizes, and
numbering all rows in one random order needs one global sort.  Instead, a
communication matrix is drawn first: how many rows of each input partition go
to each shard.  Drawn from the multivariate hypergeometric law, the matrix is
distributed as if all rows had been shuffled at once, and its columns add up
to the exact shard sizes.  Each partition then deals its own rows out by its
row of the matrix in a random order, the rows are exchanged, and every shard
orders what it received at random again.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.numbering import number_within
from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

SEED = 20_240


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of `sample` rows drawn without replacement are good; for populations of any size.

    Inverts the distribution function over 12 standard deviations around the
    mode, outside of which less than the precision of a double remains.
    """
    population = good + bad
    if not (population and sample):
        return 0
    low, high = max(0, sample - bad), min(good, sample)
    mode = min(max((sample + 1) * (good + 1) // (population + 2), low), high)
    reach = 12 * isqrt(sample * good // population + 1) + 12
    low, high = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    log_share = np.concatenate(([0.0], np.cumsum(steps)))
    share = np.cumsum(np.exp(log_share - log_share.max()))
    return low + int(np.searchsorted(share, rng.random() * share[-1], side="right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Rows of each partition (axis 0) that go to each shard (axis 1); shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    free = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for p, rows in enumerate(partition_rows):
        others = sum(free)
        for k in range(shards):
            others -= free[k]
            matrix[p, k] = drawn = hypergeometric(rng, free[k], others, rows)
            free[k] -= drawn
            rows -= drawn
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """rows with two more columns: shard (0 to shards - 1) and slot, its place in the shard from 0 without gaps.

    Shard sizes differ by one row at most, and every arrangement of the rows
    is equally likely.  Any columns, nulls and repeated rows pass through
    unchanged (earlier columns named shard or slot are replaced).  The rows
    are written to the shared folder first: the partitions that are counted
    are then those that are dealt out, also after an executor was lost.
    """
    spark = rows.sparkSession
    kept = publish_table(rows.drop("shard", "slot"), work_path(spark, "shards"))
    counts = dict(kept.groupBy(F.spark_partition_id()).count().collect())
    matrix = communication_matrix([counts.get(p, 0) for p in range(max(counts, default=-1) + 1)], shards, seed)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, partition])
        left = matrix[partition].copy() if partition < len(matrix) else np.zeros(shards, np.int64)
        for batch in batches:
            if batch.num_rows > left.sum():
                raise RuntimeError("a partition holds more rows than were counted")
            drawn = rng.multivariate_hypergeometric(left, batch.num_rows)
            left -= drawn
            shard = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), drawn))
            draw = rng.integers(-(2**63), 2**63 - 1, batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard), pa.array(draw)], [*batch.schema.names, "shard", "_draw"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    dealt = kept.mapInArrow(deal, f"{names}, shard int, _draw long")
    return number_within(dealt, ["shard"], "_draw", "slot").drop("_draw")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of shuffle_into_shards as one folder per shard, its rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
