"""Quality rules for documents, run as a short-circuit cascade.

A document goes as soon as one rule rejects it, so the order of the rules
decides how much work the rest of the corpus costs, but not which documents
stay.  Each rule's share of rejected documents and its running time are
estimated on a sample, and the rules run in the order of rejections per
second.  Everything is built with Spark expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.llm.expressions import let
from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SAMPLE_ROWS = 2_000
#: Seconds below which the running times of two rules cannot be told apart.
SHORTEST = 0.005
#: Column that holds the name of the rule that rejected a document.
REJECTED_BY = "rejected_by"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{SPACE}]+"))


def word_chars(text: Column) -> Column:
    """Code points outside of white space."""
    return F.length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]"))


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(f"[^{SPACE}]")))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def repeated_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more, the first one included.

    Windows are compared by 64-bit hashes.  Sorting them puts equal ones side
    by side; each repeated window then adds the words that the one before it
    has not covered.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("at")),
        )

    def repeated(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda w, i: F.coalesce(F.get(sorted_windows, i - 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(sorted_windows, i + 1)["hash"] == w["hash"], F.lit(False)),
        )

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
            lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words")),
            lambda seen: seen["words"],
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    found = let(let(hashes, lambda h: F.sort_array(windows(h))), repeated)
    return covered(F.sort_array(F.transform(found, lambda w: w["at"])))


def rules(text: Column) -> dict[str, Column]:
    """Name and rejecting condition of every rule.

    The limits leave ordinary prose of any length alone: it has hardly any
    markup symbols, writes most words with letters and few in capitals, and
    repeats few lines.  Where a script puts no spaces between words, each
    character counts as one.
    """
    n = word_count(text)
    n_with_unspaced = n + F.regexp_count(text, F.lit(UNSPACED))
    wordlike = F.regexp_count(text, F.lit(rf"[^{SPACE}\p{{L}}]*\p{{L}}[^{SPACE}]*+"))
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
    lines = F.regexp_count(text, F.lit(rf"[^\n]*[^{SPACE}][^\n]*+"))
    return {
        "too_few_words": (n < MIN_WORDS) & (n_with_unspaced < MIN_WORDS),
        "repeated_words": repeated_words(words_of(text)) > MAX_REPEATED_SHARE * n,
        "markup_symbols": (symbol_count(text) > 0.1 * n) & (symbol_count(text) > 0.1 * n_with_unspaced),
        "words_without_letters": wordlike < 0.8 * n,
        "capitals": capitals > 0.4 * word_chars(text),
        "repeated_lines": duplicate_lines(text) > 0.4 * lines,
    }


def rule_order(texts: DataFrame, checks: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejected documents per second of work, best first, estimated on a sample of the texts.

    The sample only decides the order, never the verdicts.  Without a sampled
    document the rules keep the order given.  A rule's time is the better of
    two runs, so that it holds no compilation, less that of a rule without work.
    """
    total = texts.count()
    share = min(1.0, sample_rows / max(1, total))
    sample = publish_table(texts.sample(share, seed=1).repartition(4), work_path(texts.sparkSession, "quality-sample"))

    def measure(rejects: Column) -> tuple[float, float]:
        """The share of rejected documents, and the seconds it took to find it."""
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.avg(F.when(rejects, 1).otherwise(0)).alias("share"), F.max(F.length(sample.columns[0]))).first()["share"]
            seconds.append(time.perf_counter() - began)
        return rejected or 0.0, min(seconds)

    idle = measure(F.lit(False))[1]
    gain = {}
    for name, rejects in checks.items():
        rejected, seconds = measure(rejects)
        gain[name] = rejected / max(seconds - idle, SHORTEST)
    return sorted(checks, key=lambda name: -gain[name])


def apply_rules(docs: DataFrame, checks: dict[str, Column], order: list[str]) -> DataFrame:
    """docs with rejected_by: the first rule in the order that rejects the document, else null.

    Later rules are not evaluated for a rejected document.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(checks[name], F.lit(name)).otherwise(verdict)
    return docs.withColumn(REJECTED_BY, verdict)


def quality_cascade(docs: DataFrame, text_col: str = "text", skip: tuple[str, ...] = ()) -> DataFrame:
    """docs with a rejected_by column, null for the documents to keep.

    Null texts count as empty and are rejected for having no words.  Repeated
    rows get equal verdicts as to staying; every other column passes through
    (an earlier rejected_by is replaced).  `skip` names rules that the caller
    has applied already.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    checks = {name: rejects for name, rejects in rules(text).items() if name not in skip}
    return apply_rules(docs, checks, rule_order(docs.select(text_col), checks))
