"""Word combinations that occur together more often than their parts suggest.

Phrases are counted on a weighted de Bruijn graph.  Its edges are windows of
five words, its nodes the four words that two neighbouring windows share, and
an edge weighs as much as its window occurs.  Only edges are counted in the
texts; all shorter counts follow from the flow: a shorter phrase occurs as
often as the windows that begin with it.  A window that meets the end of a
piece of text is shorter, which accounts for the phrases that end there.

Where every occurrence of a phrase goes on with the same word, or follows the
same word, its node lies on an unary path.  Such a path is compacted into its
longest phrase, and the phrases on the way are dropped.

Most windows are too rare to matter, so texts are cut where no frequent phrase
can reach across: at words, and then between words, that occur together less
often than a phrase has to.  Both sets are kept as bitmaps of a fixed size over
hashes, whatever the size of the corpus.  Two hashes on one bit only leave a
cut out, so the counts of frequent phrases are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
NO_LANGUAGE = "und"

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b"." * len(_BREAKS) + bytes(range(97, 123)))
_BREAK = b"."
#: Texts are cut into parts of about this many bytes, at the end of a piece.
_PART_BYTES = 1 << 20
#: Different phrases that a task holds before it hands their counts on.
_HELD = 400_000
_BITS = 26
#: Bits of a pair's hash that its count travels with.
_PAIR_BITS = 40
_SHARES = 64
_SEED = 42  # that of Spark's xxhash64


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, with a mark between its pieces, in parts of bounded size where pieces are."""
    marked, start = text.translate(_TABLE), 0
    while start < len(marked):
        end = len(marked)
        if end - start > _PART_BYTES:
            end = marked.rfind(_BREAK, start, start + _PART_BYTES) + 1 or marked.find(_BREAK, start + _PART_BYTES) + 1 or end
        yield marked[start:end].replace(_BREAK, b" . ").split()
        start = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The language and the words of every part of every text."""
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for words in _parts(text.as_py()):
                yield lang, words


def _counting(found_in: Callable[[str, list[bytes]], Iterator[bytes] | list[bytes]]):
    """A task that counts what found_in(language, words) finds, as rows (lang, phrase, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                counts.pop(_BREAK, None)
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
            held.clear()

        for lang, words in _texts(batches):
            counts = held.setdefault(lang, Counter())
            size -= len(counts)
            counts.update(found_in(lang, words))
            size += len(counts)
            if size > _HELD:
                yield from rows()
                size = 0
        yield from rows()

    return count


class _Hashes(dict):
    """The hash of each word of a language, as Spark's xxhash64(language, word) gives it; breaks have 0."""

    def __init__(self, lang: str):
        self.seed = xxhash.xxh64_intdigest(lang.encode(), _SEED)
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word, self.seed)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _HELD:
            self.clear()
            self[_BREAK] = 0
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of every word with the one after it."""
    mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spot = hashes >> np.uint64(64 - _BITS)
    return bitmap[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1 > 0


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The set of hashes (a column of longs) as a bitmap over their leading bits; 8 MB, whatever their number."""
    spots = hashes.select((F.shiftrightunsigned("hash", 64 - _BITS) + 1).alias("spot"))
    parts = spots.groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    bitmap = np.zeros(2**_BITS // 8, np.uint8)
    for row in parts.collect():
        size = len(row["bits"])
        bitmap[(row["part"] - 1) * size : row["part"] * size] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _frequent_pairs(texts: DataFrame, frequent_words: np.ndarray, min_count: int) -> np.ndarray:
    """The pairs of frequent words that occur at least min_count times, as a bitmap of their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, _Hashes] = {}
        held, size = [], 0

        def row() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held) >> np.uint64(64 - _PAIR_BITS), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])

        for lang, words in _texts(batches):
            found = hashes.setdefault(lang, _Hashes(lang)).of(words)
            known = _known(frequent_words, found) & (found > 0)
            held.append(_pairs(found)[known[:-1] & known[1:]])
            size += len(held[-1])
            if size > 10 * _HELD:
                yield row()
                held, size = [], 0
        if held:
            yield row()

    pairs = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return _bitmap(pairs.where(F.col("n") >= min_count).select(F.shiftleft("pair", 64 - _PAIR_BITS).alias("hash")))


def _edges(texts: DataFrame, frequent_pairs: np.ndarray) -> DataFrame:
    """(lang, begin, phrase, n): windows of up to five words, cut at the ends of pieces and between words that are rare together.

    begin is a window's first two words.  All windows that begin alike are in
    one partition, so that counting shorter phrases moves no row again.
    """
    hashes: dict[str, _Hashes] = {}

    def windows(lang: str, words: list[bytes]) -> Iterator[bytes]:
        found = hashes.setdefault(lang, _Hashes(lang)).of(words)
        linked = _known(frequent_pairs, _pairs(found)) & (found[:-1] > 0) & (found[1:] > 0)
        reach = linked.astype(np.int64)
        for _ in range(LONGEST - 2):
            reach = np.where(linked, 1 + np.append(reach[1:], 0), 0)
        at = np.flatnonzero(linked)
        return (b" ".join(words[i:j]) for i, j in zip(at.tolist(), (at + reach[at] + 1).tolist()))

    counted = texts.mapInArrow(_counting(windows), "lang string, phrase binary, n long").withColumn("phrase", F.col("phrase").cast("string"))
    counted = counted.withColumn("begin", _first(F.col("phrase"), F.lit(2))).repartition("lang", "begin")
    return counted.groupBy("lang", "begin", "phrase").agg(F.sum("n").alias("n"))


def _first(phrase: Column, words: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), words.cast("int"))


def _size(phrase: Column) -> Column:
    return F.size(F.split(phrase, " "))


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Exact counts (lang, phrase, n) of all words and phrases of up to five words that occur min_count times, and of all words (lang, total)."""
    path = work_path(docs.sparkSession, "phrases")
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    words = texts.mapInArrow(_counting(lambda lang, words: words), "lang string, phrase binary, n long")
    words = words.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    words = publish_table(words, f"{path}/words")
    frequent = words.where(F.col("n") >= min_count)
    known = _bitmap(frequent.select(F.xxhash64("lang", "phrase").alias("hash")))
    edges = _edges(texts, _frequent_pairs(texts, known, min_count))
    # The flow: a window counts for every phrase that it begins with.
    begins = F.transform(F.sequence(F.lit(2), _size(F.col("phrase"))), lambda k: _first(F.col("phrase"), k))
    flow = edges.select("lang", "begin", "n", F.explode(begins).alias("phrase")).groupBy("lang", "begin", "phrase").agg(F.sum("n").alias("n"))
    counts = frequent.unionByName(flow.where(F.col("n") >= min_count).drop("begin"))
    return publish_table(counts, f"{path}/counts"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def _compacted(phrases: DataFrame) -> DataFrame:
    """phrases without those that always occur inside the same longer one.

    A longer phrase that occurs as often contains, word by word, phrases that
    do so too; it is enough to look at those one word longer.
    """
    shorter = F.array(_first(F.col("phrase"), F.col("size") - 1), _first(F.col("phrase"), 1 - F.col("size")))
    inside = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "n")
    return phrases.join(inside, ["lang", "phrase", "n"], "left_anti")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a counts the phrase, n all words of the language.  A phrase of two to five
    words is as good as its weakest cut: for the cut after its first words,
    which occur l times, before its other words, which occur r times, the score
    is 1000 * a * n / (l * r), rounded down; ties go to the earliest cut.
    Phrases rank by score, then by a, then in alphabetical order.

    A-Z count as a-z.  Words end at spaces and tabs; phrases do not reach over
    punctuation or line ends.  A null language is `und`, a null text empty;
    repeated rows count each time, other columns are ignored, and an empty
    table gives an empty result.
    """
    counts, totals = phrase_counts(docs, text_col, lang_col, min_count)
    phrases = _compacted(counts.withColumn("size", _size(F.col("phrase"))).where("size > 1"))
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("cut"), _first(F.col("phrase"), k).alias("left"), _first(F.col("phrase"), k - F.col("size")).alias("right")))
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, into in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(into)), ["lang", side])
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('total')}) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cut.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(weakest).select("*", "weakest.*")
    best_first = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each share of a language first, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))
    for groups in (["lang", share], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best_first))).where(F.col("rank") <= top)
    ranked = scored
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
