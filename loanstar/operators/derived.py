"""Tables derived from the loan staging tables, kept up to date loan by loan.

A loan's history rows depend on all its snapshots: a late one cuts the row
before it short, and a restated one may disappear with its type.  So a refresh
recomputes the loans that a batch really changes, from staging, and leaves all
others alone.  Of the derived table it rewrites only the partitions in which a
row differs afterwards.

The derived table is written before staging.  A refresh that stops in between
finds the same changed loans again when it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanstar.functions.keys import surrogate_key
from loanstar.operators.history import IBRD_RENAMES, IDA_RENAMES, SHARED, loan_history
from loanstar.operators.joins import bounded_broadcast
from loanstar.operators.staging import LOAN_FEEDS, LOAN_WINNER_ORDER, keep_latest
from loanstar.operators.upsert import merge_upsert, partition_filter, read_partitioned, table_exists, touched_partitions
from loanstar.session import work_path
from loanstar.sources.sinks import clustered_for_write, publish_table

RENAMES = {"ibrd": IBRD_RENAMES, "ida": IDA_RENAMES}
OWNER = "loan_id"
#: Marks one row without values in each rewritten partition.  A dynamic overwrite
#: leaves partitions alone that get no rows, so none may become empty.
MARKER = "is_marker"
#: Up to so many loan keys (about 100 MB) are sent to every task, which spares a shuffle of all snapshots.
BROADCAST_LOANS = 1_000_000


def _with_marker(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(MARKER, T.BooleanType())])


def read_derived(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A derived table with its declared schema; empty if it has not been written yet."""
    table = read_partitioned(spark, path, _with_marker(schema), [*schema.names, MARKER])
    return table.where(~F.col(MARKER)).drop(MARKER)


def _as_text(columns: list[str]) -> Column:
    """All values of a row in one text, NULLs included."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def changed_partitions(before: DataFrame, after: DataFrame, partition_col: str, touched: DataFrame | None = None) -> list:
    """The partition values for which two states of a table hold different rows, of the touched loans only if given.

    Rows are compared by the sums of two 64-bit hashes per partition, which
    each task adds up for its own rows: hardly anything is shuffled.
    """
    text, low = _as_text(after.columns), F.lit(0xFFFFFFFF)
    hashes = [F.xxhash64(text), F.xxhash64(F.lit(1), text)]
    # Halves, so that no sum overflows.
    halves = {f"_half{2 * k + n}": half for k, h in enumerate(hashes) for n, half in enumerate((h.bitwiseAND(low), F.shiftrightunsigned(h, 32)))}
    owner = [] if touched is None else [F.col(OWNER).alias("_owner")]
    signed = [df.select(F.col(partition_col), *owner, F.lit(sign).alias("_sign"), *(half.alias(name) for name, half in halves.items()))
              for df, sign in ((before, -1), (after, 1))]
    if touched is not None:
        signed[0] = signed[0].join(touched.withColumnRenamed(OWNER, "_owner"), "_owner", "left_semi")
    sums = signed[0].unionByName(signed[1]).groupBy(partition_col).agg(
        F.sum("_sign").alias("_rows"), *(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in halves))
    return [r[0] for r in sums.where(" or ".join(f"{name} <> 0" for name in ["_rows", *halves])).select(partition_col).collect()]


def count_changes(before: DataFrame, after: DataFrame, key: str) -> dict[str, int]:
    """How many keys were inserted, updated (another column differs) and deleted between two states of a table.

    Rows are compared by a digest of all values, so that only narrow rows are shuffled.
    """
    digest = F.unhex(F.md5(_as_text(after.columns))).alias("_digest")
    both = after.select(key, digest, F.lit(1).alias("_sign")).unionByName(before.select(key, digest, F.lit(-1).alias("_sign")))
    changed = both.groupBy(key, "_digest").agg(F.sum("_sign").alias("_sign")).where("_sign <> 0")
    by_key = changed.groupBy(key).agg(F.max("_sign").alias("new"), F.min("_sign").alias("old"))
    return by_key.agg(
        F.expr("count_if(old > 0)").alias("inserted"), F.expr("count_if(old < 0 and new > 0)").alias("updated"),
        F.expr("count_if(new < 0)").alias("deleted"),
    ).first().asDict()


def create_derived(rows: DataFrame, path: str, partition_col: str, is_clustered: bool = False) -> None:
    """Write the first rows of a derived table; is_clustered: they come from a table with the same partitions, file by file."""
    rows = rows.withColumn(MARKER, F.lit(False))
    rows = rows if is_clustered else clustered_for_write(rows, [partition_col])
    rows.write.partitionBy(partition_col).parquet(path)


def write_derived(rows: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Make rows the content of the partitions named by values, of which some may have no rows left."""
    schema = rows.schema
    markers = rows.sparkSession.createDataFrame([(v,) for v in values], T.StructType([schema[partition_col]]))
    markers = markers.select(*(F.col(f.name) if f.name == partition_col else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    rows = rows.withColumn(MARKER, F.lit(False)).unionByName(markers.withColumn(MARKER, F.lit(True)))
    (
        clustered_for_write(rows, [partition_col]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    )


def with_loans_replaced(fresh: DataFrame, touched: DataFrame | None, path: str, partition_col: str, values: list) -> DataFrame:
    """The rows of some partitions of the table at path, those of the touched loans (all loans if None) taken from fresh."""
    here = partition_filter(partition_col, values)
    if touched is None:
        return fresh.where(here)
    others = read_derived(fresh.sparkSession, path, fresh.schema).where(here).join(touched, OWNER, "left_anti")
    return fresh.where(here).unionByName(others.select(*fresh.columns))


def replace_loans(fresh: DataFrame, touched: DataFrame | None, path: str, partition_col: str) -> list:
    """Make fresh the rows of the touched loans (all loans if None) in the table at path; returns the partitions rewritten."""
    values = changed_partitions(read_derived(fresh.sparkSession, path, fresh.schema), fresh, partition_col, touched)
    if values:
        write_derived(with_loans_replaced(fresh, touched, path, partition_col, values), path, partition_col, values)
    return values


def _on_dates_of(stored: DataFrame, batch: DataFrame) -> Column:
    """Whether a stored snapshot has a date that the batch has too: no other one can be replaced by it."""
    return F.coalesce(partition_filter("snapshot_date", touched_partitions(batch, "snapshot_date")), F.lit(False))


def staged_changes(stored: DataFrame, batch: DataFrame, number: str, values: list[str]) -> DataFrame:
    """The snapshots that a staged batch adds, or changes in one of the given columns: their loan, and whether they are new.

    Both sides hold one row per snapshot.  Only digests of the values are shuffled.
    """
    narrow = ["loan_snapshot_id", surrogate_key(number).alias(OWNER), F.struct(*LOAN_WINNER_ORDER).alias("_order"), F.unhex(F.md5(_as_text(values))).alias("_digest")]
    old = stored.where(_on_dates_of(stored, batch)).select(*narrow, F.lit(True).alias("_stored"))
    both = old.unionByName(batch.select(*narrow, F.lit(False).alias("_stored")))
    found = both.groupBy("loan_snapshot_id").agg(
        F.max(OWNER).alias(OWNER), F.max_by("_digest", "_order").alias("_after"), F.max(F.when(F.col("_stored"), F.col("_digest"))).alias("_before"))
    return found.where("not (_after <=> _before)").select(OWNER, F.col("_before").isNull().alias("is_new"))


def _known(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored and staged snapshots together, one row each."""
    here = _on_dates_of(stored, batch)
    return stored.where(~here).unionByName(keep_latest(stored.where(here).unionByName(batch), "loan_snapshot_id", LOAN_WINNER_ORDER))


def refresh_loans(spark: SparkSession, batches: dict[str, DataFrame], root: str, table: str,
                  derive: Callable[[DataFrame], DataFrame], partition_col: str) -> dict[str, int]:
    """Upsert staged batches of both loan feeds below root, and bring the derived table up to date.

    batches: staged rows with their lineage, by feed.  derive turns the history
    of some loans into the table's rows, which hold loan_id and partition_col.
    Where the table does not exist yet, it is built for all loans.  Returns how
    many loans were recomputed (-1: all) and how many partitions rewritten.
    """
    work = work_path(spark, "refresh")
    path = f"{root}/{table}"
    batches = {feed: publish_table(batch, f"{work}/batch_{feed}") for feed, batch in batches.items()}
    is_stored = {feed: table_exists(spark, f"{root}/stg_{feed}") for feed in batches}
    stored = {feed: read_partitioned(spark, f"{root}/stg_{feed}", batch.schema, batch.columns) for feed, batch in batches.items()}
    touched = None
    if table_exists(spark, path):
        changed = [staged_changes(stored[feed], batch, LOAN_FEEDS[feed].number, [*SHARED, *RENAMES[feed], "snapshot_date"]).select(OWNER)
                   for feed, batch in batches.items()]
        touched = publish_table(changed[0].union(changed[1]).distinct(), f"{work}/touched")
    info = {"loans": -1 if touched is None else touched.count(), "partitions": 0}
    if info["loans"]:
        known = {feed: _known(stored[feed], batch) if is_stored[feed] else batch for feed, batch in batches.items()}
        if touched is None:
            if not all(rows.isEmpty() for rows in known.values()):
                create_derived(derive(loan_history(known["ibrd"], known["ida"])), path, partition_col)
        else:
            touched = bounded_broadcast(touched, BROADCAST_LOANS)
            known = {feed: rows.withColumn(OWNER, surrogate_key(LOAN_FEEDS[feed].number)).join(touched, OWNER, "left_semi") for feed, rows in known.items()}
            fresh = publish_table(derive(loan_history(known["ibrd"], known["ida"])), f"{work}/fresh")
            info["partitions"] = len(replace_loans(fresh, touched, path, partition_col))
    for feed, batch in batches.items():
        merge_upsert(batch, f"{root}/stg_{feed}", "loan_snapshot_id", LOAN_WINNER_ORDER, "snapshot_date")
    return info
