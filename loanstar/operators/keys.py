"""Key checks: the grain of a table and its references to dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.operators.joins import bounded_broadcast


def check_keys(df: DataFrame, key: list[str], parents: dict[str, tuple[DataFrame, str]] | None = None,
               id_col: str | None = None) -> DataFrame:
    """Violations of a table's key: (issue, key, detail, rows).

    issue 'null_key' for rows with a NULL key part, 'duplicate_key' for keys
    held by more than one row, and 'missing_<name>' for rows whose reference
    column has no row in the parent table.  parents maps a name to
    (parent table, column) with the same column name on both sides.
    """
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in key])
    nulls = df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])).groupBy(
        key_text.alias("key")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("null_key").alias("issue"), "key", F.lit(None).cast("string").alias("detail"), "rows")
    dups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(
        F.lit("duplicate_key").alias("issue"), key_text.alias("key"),
        F.lit(None).cast("string").alias("detail"), "rows")
    out = [nulls, dups]
    for name, (parent, col) in (parents or {}).items():
        known = bounded_broadcast(parent.select(col).distinct())
        missing = df.join(known, col, "left_anti").groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        out.append(missing.select(
            F.lit(f"missing_{name}").alias("issue"),
            F.lit(None).cast("string").alias("key"),
            F.col(col).cast("string").alias("detail"), "rows"))
    return reduce(DataFrame.unionByName, out)
