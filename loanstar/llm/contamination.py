"""Passages of benchmark items in training documents, found by winnowing.

A passage counts from ten shared words on.  Every window of ten words is
represented by the smallest hash of the five-word grams in it.  Windows next to
each other mostly share that hash, so a text keeps few fingerprints, and yet
two texts that share ten words in a row share the fingerprint of that window.

Documents are first joined with the benchmark on fingerprints alone.  Only
documents that share one are read again: there every hit is extended to the
whole windows that the fingerprint stands for, and these are compared word by
word.  Items of fewer than ten words are searched as a whole; for each such
length that occurs, documents get fingerprints of windows of that length.

Everything is built with Spark expressions.  Splitting is much faster than
extracting words one by one, so words are what lies between separators.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.llm.expressions import let
from loanstar.operators.joins import bounded_broadcast
from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

#: Words that a document has to share in a row.
WINDOW = 10
#: Words in what is hashed.
GRAM = 5
#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _minima(words: Column, size: int) -> Column:
    """The fingerprint of every window of `size` words; a text of fewer words has none."""
    gram = min(GRAM, size)
    near = lambda values, i, reach: [F.get(values, i + k) for k in range(1, reach)]
    grams = F.transform(words, lambda w, i: F.xxhash64(w, *near(words, i, gram)))
    covers = size - gram + 1
    least = lambda g: F.transform(g, lambda x, i: F.least(x, *near(g, i, covers))) if covers > 1 else g
    return F.slice(let(grams, least), F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0)))


def _windows(words: Column, size: int) -> Column:
    """Every window of `size` words with its start, end, fingerprint and text."""
    return F.transform(_minima(words, size), lambda least, i: F.struct(
        i.alias("start"), (i + size).alias("end"), least.alias("fingerprint"), F.array_join(F.slice(words, i + 1, F.lit(size)), " ").alias("words")))


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> tuple[DataFrame, list[int]]:
    """The windows of all items (item, size, fingerprint, words), and the window lengths that occur."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), words_of(F.col(text_col)).alias("in_item"))
    items = items.withColumn("size", F.least(F.size("in_item"), F.lit(window))).where("size > 0")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    found = F.lit(None)
    for size in sizes:
        found = F.when(F.col("size") == size, _windows(F.col("in_item"), size)).otherwise(found)
    if not sizes:
        found = _windows(F.col("in_item"), window)
    return items.select("item", F.inline(found)).select("item", "fingerprint", "words").distinct(), sizes


def _passages(hits: DataFrame, key: list[str]) -> DataFrame:
    """Per document, the ranges of words that its hits cover, in order and without overlaps."""
    before = Window.partitionBy(*key).orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = hits.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    ranges = opened.withColumn("range", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = ranges.groupBy(*key, "range").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return ranges.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """One row per document: its id, n_words, passages and items.

    passages are the ranges of words (start, end exclusive, from 0) that lie in
    a window which the benchmark has too; items are the ids of the items with
    such a window, as sorted texts.  Null and empty texts have no words and
    share nothing; items without words are ignored, an item without an id has
    an empty one.  Repeated rows give repeated rows, other columns are ignored,
    and an empty benchmark finds nothing.
    """
    path = work_path(docs.sparkSession, "contamination")
    windows, sizes = _benchmark_windows(benchmark, item_col, item_text_col, window)
    windows = publish_table(windows, f"{path}/benchmark")
    text = F.col(text_col)
    # Rows with one id and one text share all results; the hash keeps others apart.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("text_key"), text.alias("text"))
    key = ["id", "text_key"]

    def every_size(found_in) -> Column:
        return let(words_of(F.col("text")), lambda w: F.concat(*(found_in(w, size) for size in sizes or [window])))

    prints = texts.select(*key, F.explode(every_size(lambda w, size: F.array_distinct(_minima(w, size)))).alias("fingerprint"))
    shared = prints.join(bounded_broadcast(windows.select("fingerprint").distinct()), "fingerprint", "left_semi")
    shared = publish_table(shared.select(*key).distinct(), f"{path}/candidates")

    def same(left: DataFrame, right: DataFrame) -> Column:
        return left["id"].eqNullSafe(right["id"]) & (left["text_key"] == right["text_key"])

    again = texts.join(bounded_broadcast(shared), same(texts, shared), "left_semi")
    found = again.select(*key, F.inline(every_size(_windows)))
    passages = windows.select("fingerprint", "words").distinct()
    hits = publish_table(found.join(bounded_broadcast(passages), ["fingerprint", "words"]).select(*key, "start", "end", "words").distinct(), f"{path}/hits")

    owners = hits.select(*key, "words").distinct().join(windows.select("words", "item"), "words").select(*key, "item").distinct()
    items = owners.groupBy(*key).agg(F.array_sort(F.collect_list("item")).alias("items"))
    ranges = _passages(hits, key)
    known = ranges.join(items, same(ranges, items)).select(ranges["id"], ranges["text_key"], "passages", "items")
    counted = texts.select(*key, F.coalesce(F.regexp_count("text", F.lit(SEPARATORS.replace("[", "[^", 1))), F.lit(0)).cast("long").alias("n_words"))
    none = lambda column, kind: F.coalesce(column, F.expr(f"cast(array() as {kind})")).alias(column)
    return counted.join(known, same(counted, known), "left").select(
        counted["id"].alias(id_col), "n_words", none("passages", "array<struct<start: int, end: int>>"), none("items", "array<string>")
    )
