"""Similar sets without comparing all pairs: a join with prefix filtering.

The items of every set are put in one order, the rarest first.  Two sets can
only reach the wanted similarity if they share one of their first few items, so
only sets that meet on such an item, and do not differ too much in size, are
compared in full.  Rare items keep these meetings few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.operators.joins import bounded_broadcast


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b, similarity), a < b, of sets of one group that share at least `percent` of their distinct items.

    sets: (grp, id, items), ids unique and items distinct; empty sets, null
    groups and null ids have no pairs.  Stored, as it is read several times.
    """
    listed = sets.select("grp", "id", F.size("items").alias("n"), F.explode("items").alias("item"))
    counts = listed.groupBy("item").agg(F.count(F.lit(1)).alias("sets"))
    rarest_first = Window.partitionBy("grp", "id").orderBy("sets", "item")
    ranked = listed.join(bounded_broadcast(counts), "item").withColumn("place", F.row_number().over(rarest_first))
    least_shared = F.floor((F.col("n") * percent + 99) / 100)
    prefixes = ranked.where(F.col("place") <= F.col("n") - least_shared + 1).select("grp", "item", "id", "n")
    a, b = (prefixes.select("grp", "item", F.col("id").alias(end), F.col("n").alias(f"{end}_n")) for end in "ab")
    near_size = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
    pairs = a.join(b, ["grp", "item"]).where((F.col("a") < F.col("b")) & near_size).select("a", "b").distinct()
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("items").alias(f"{end}_items")), end)
    shared = F.size(F.array_intersect("a_items", "b_items"))
    either = F.size("a_items") + F.size("b_items") - shared
    return pairs.where(shared * 100 >= either * percent).select("a", "b", (shared / either).alias("similarity"))
