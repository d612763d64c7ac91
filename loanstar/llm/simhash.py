"""Near-duplicate documents by SimHash, found around the anchors of a covering code.

A document's fingerprint has 64 bits; a bit is 1 if it is 1 in more than half
of the document's shingle hashes.  Documents are linked when their
fingerprints differ in at most `max_distance` bits, and linked documents form
a group, directly or through a chain.

Comparing every fingerprint with every other one would not scale, so they
meet at anchors.  Each half of the fingerprint (31 of its 32 bits) is covered
by the perfect Hamming code of length 31: every value lies within one bit of
exactly one code word.  Two fingerprints at most three bits apart differ by at
most one bit in one of the halves.  There, the second lies within two bits
(covering radius 1, plus 1) of the first one's own anchor.  So each distinct
fingerprint is sent home to one anchor per half and replicated to the at most
16 anchors within two bits, and pairs are compared per anchor on all 64 bits.
No link is missed and no group is cut off.  Only links between *different*
fingerprints are emitted, and a fingerprint has few neighbours within so few
bits, so copies, however many, add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.llm.shingles import shingle_hashes
from loanstar.operators.graph import link_components
from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CODE_LENGTH = 31
_CHUNK = 65_536


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 if it has no words."""
    hashes = shingle_hashes(text, words, HASH_SEED).astype("<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column (long)."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return fingerprints(text)


def _syndrome(half: Column) -> Column:
    """Position (1 to 31) of the one bit that leads to the code word next to half; 0 for a code word."""
    total = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, CODE_LENGTH + 1) if p >> k & 1)
        total = total + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    return total.cast("int")


def _flip(half: Column, position: Column) -> Column:
    """half with the bit at a position (1 to 31) inverted; unchanged at position 0."""
    return half.bitwiseXOR(F.when(position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)).otherwise(F.lit(0)))


def _halves(fingerprints: DataFrame) -> DataFrame:
    """(fingerprint, side, half, syndrome), two rows for each fingerprint."""
    low = (1 << CODE_LENGTH) - 1
    sides = F.array(
        *(
            F.struct(F.lit(side).alias("side"), F.shiftrightunsigned("fingerprint", 32 * side).bitwiseAND(F.lit(low)).alias("half"))
            for side in (0, 1)
        )
    )
    rows = fingerprints.select("fingerprint", F.inline(sides))
    return rows.withColumn("syndrome", _syndrome(F.col("half")))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in 1 to max_distance bits.

    fingerprints: (fingerprint), one row each.  max_distance is at most 3,
    which is what two halves with a code of radius 1 can guarantee.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the anchors guarantee links of at most 3 bits")
    halves = _halves(fingerprints)
    home = halves.select(
        F.col("fingerprint").alias("a"), "side", _flip(F.col("half"), F.col("syndrome")).alias("anchor")
    )
    # Code words two bits away flip a pair of positions whose exclusive or is the syndrome.
    second = F.transform(
        F.expr("filter(sequence(1, 31), p -> p < (p ^ syndrome))"),
        lambda p: _flip(_flip(F.col("half"), p), p.bitwiseXOR(F.col("syndrome"))),
    )
    nearest = F.array(_flip(F.col("half"), F.col("syndrome")))
    within = F.when(F.col("syndrome") == 0, nearest).otherwise(F.concat(nearest, second))
    replicas = halves.select(F.col("fingerprint").alias("b"), "side", F.explode(within).alias("anchor"))
    met = home.join(replicas, ["side", "anchor"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )
    return met.select("a", "b").distinct()


def _fingerprint_groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, root, component_id) from rows of (id, fingerprint); a root is one group, whatever its ids."""
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = link_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "component_id")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, fingerprint (long) and component_id.

    component_id is the smallest id in the document's group, itself included.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows give repeated rows; a null id names a group only if the
    group has no other.  Other columns of docs are ignored.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), simhash_column(F.col(text_col), words).alias("fingerprint"))
    rows = publish_table(rows, work_path(spark, "simhash"))
    groups = _fingerprint_groups(rows, max_distance)
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """docs with exactly one document of each near-duplicate group, all columns unchanged.

    The document with the smallest id stays (of equal ids, that with the
    smallest fingerprint; of equal rows, any one).
    """
    spark = docs.sparkSession
    mark = "_simhash"
    marked = docs.withColumn(mark, simhash_column(F.col(text_col), words))
    marked = publish_table(marked, work_path(spark, "simhash"))
    rows = marked.select(F.col(id_col).alias("id"), F.col(mark).alias("fingerprint"))
    groups = _fingerprint_groups(rows, max_distance)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "fingerprint")).alias("first")
    chosen = rows.distinct().join(groups, "fingerprint").groupBy("root").agg(first).select("first.*")
    order = Window.partitionBy(F.col(id_col), F.col(mark)).orderBy(F.lit(1))
    single = marked.withColumn("_copy", F.row_number().over(order)).where("_copy = 1")
    same = single[id_col].eqNullSafe(chosen["id"]) & (single[mark] == chosen["fingerprint"])
    return single.join(chosen, same, "left_semi").select(*docs.columns)
