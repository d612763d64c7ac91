"""Document fingerprints by MinHash, and near-duplicates found by their bands.

A fingerprint holds the minima of 128 universal hash functions over a text's
five-word shingles, 16 bits each.  The share of equal minima estimates the
Jaccard similarity of two shingle sets.  Near-duplicates are documents whose
shingle sets have a Jaccard similarity of at least 0.8: fingerprints are cut
into bands of four minima, documents that share a band are candidates, and
every link is verified on the shingle sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.llm.shingles import shingle_hashes
from loanstar.operators.graph import link_components
from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

SHINGLE_WORDS = 5
PERMUTATIONS = 128
# A pair at similarity 0.8 shares one of 16 bands of 4 minima with probability 0.9998.
BANDS = 16
BAND_BYTES = 8
SIMILARITY = 0.8
HASH_SEED = 7
_CHUNK = 4_096


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(HASH_SEED).integers(0, 2**64, (2, PERMUTATIONS, 1), np.uint64)
    return draws[0], draws[1]


def signature(text: str | None, factors: np.ndarray, offsets: np.ndarray) -> bytes:
    """128 minima of (factor * shingle + offset) mod 2**64, kept to their bits 32 to 47.

    The shingle hashes are cut to 32 bits, for which multiply-add-shift is a
    universal family.  A text without words has the largest value everywhere.
    """
    shingles = shingle_hashes(text, SHINGLE_WORDS, HASH_SEED) >> np.uint64(32)
    least = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), _CHUNK):
        np.minimum(least, (factors * shingles[at : at + _CHUNK] + offsets).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u2").tobytes()


def fingerprint(text: Column) -> Column:
    """The MinHash fingerprint (256 bytes) of a text column; null texts count as empty."""

    @F.pandas_udf("binary")
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        factors, offsets = _hash_family()
        for texts in batches:
            yield pd.Series([signature(t, factors, offsets) for t in texts], dtype=object)

    return signatures(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal minima of two fingerprints, 0 to 1: an estimate of the Jaccard similarity."""

    @F.pandas_udf("double")
    def equal_share(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), "<u2").reshape(-1, PERMUTATIONS) for x in (a, b))
        return pd.Series((left == right).mean(axis=1))

    return equal_share(a, b)


def _shingle_set(text: Column) -> Column:
    """The distinct shingles of a text as a sorted array of longs."""

    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingle_hashes(t, SHINGLE_WORDS, HASH_SEED)).view(np.int64) for t in texts], dtype=object)

    return sets(text)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("text_key").alias(end), F.col("shingles").alias(f"{end}_set")), end)
    shared = F.size(F.array_intersect("a_set", "b_set"))
    either = F.size("a_set") + F.size("b_set") - shared
    return pairs.where((either > 0) & (shared >= similarity * either)).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: its id and class_id, the smallest id among its near-duplicates.

    Equal texts are one text from the start.  Within a band the texts are
    first compared with the band's smallest one; this joins a large group of
    near copies without listing its pairs.  Then only pairs of a band that are
    not in one class yet are compared, so no link between classes is lost.
    Null and empty texts are one class.  Repeated rows give repeated rows; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    out = work_path(spark, "minhash")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = publish_table(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text, F.reverse(text)).alias("text_key"), text.alias("text")),
        f"{out}/texts",
    )
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text"))
    texts = publish_table(texts.select("text_key", "text", fingerprint(F.col("text")).alias("signature")), f"{out}/signatures")
    keys = F.array(
        *(F.struct(F.lit(i).alias("band"), F.substring("signature", 1 + i * BAND_BYTES, BAND_BYTES).alias("minima")) for i in range(BANDS))
    )
    banded = texts.select("text_key", F.inline(keys))
    shared = banded.groupBy("band", "minima").agg(F.min("text_key").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = publish_table(banded.join(shared, ["band", "minima"]).select("band", "minima", "centre", "text_key"), f"{out}/bands")
    sets = texts.join(members.select("text_key").distinct(), "text_key", "left_semi")
    sets = publish_table(sets.select("text_key", _shingle_set(F.col("text")).alias("shingles")), f"{out}/shingles")

    stars = members.where("text_key <> centre").select(F.col("centre").alias("a"), F.col("text_key").alias("b")).distinct()
    links = publish_table(_verified(stars, sets, similarity), f"{out}/star-links")
    roots = link_components(links).withColumnRenamed("node", "text_key")
    open_members = publish_table(
        members.join(roots, "text_key", "left").select("band", "minima", "text_key", F.coalesce("root", "text_key").alias("root")),
        f"{out}/classes",
    )
    other = open_members.select("band", "minima", F.col("text_key").alias("b"), F.col("root").alias("b_root"))
    rest = open_members.withColumnRenamed("text_key", "a").join(other, ["band", "minima"])
    rest = rest.where("a < b and root <> b_root").select("a", "b").distinct()
    links = publish_table(links.union(_verified(rest, sets, similarity)), f"{out}/links")

    roots = link_components(links).withColumnRenamed("node", "text_key")
    named = rows.groupBy("text_key").agg(F.min("id").alias("least")).join(roots, "text_key", "left")
    named = named.withColumn("root", F.coalesce("root", "text_key"))
    classes = named.join(named.groupBy("root").agg(F.min("least").alias("class_id")), "root").select("text_key", "class_id")
    return rows.join(classes, "text_key").select(F.col("id").alias(id_col), "class_id")
