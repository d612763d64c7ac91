"""Language identification by words first, and by ever shorter letter groups for unknown words.

A word that was seen in training scores by its frequency in each language.
For an unseen word, the four-letter groups in it score instead; if none of
them is known, the three-letter groups, and so on down to single letters.
Every word counts once, whichever way it was scored.

The model is learned from a bounded sample of labelled texts.  It holds every
word and letter group of the sample, so its size is bounded too, and it can be
sent to every task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Labelled texts a language is learned from, about; more are sampled down.
TRAINING_DOCS = 4_000
LONGEST_GROUP = 4
_WORD = re.compile(r"[^\W\d_]+")  # also matches numbers like ½ and ②
_CACHED_WORDS = 200_000


def words_in(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    found = _WORD.findall((text or "").lower())
    return found if text is None or text.isascii() else [w for run in found for w in ([run] if run.isalpha() else _letters(run))]


def _letters(run: str) -> list[str]:
    """The letters of a run that also holds other signs."""
    return "".join(c if c.isalpha() else " " for c in run).split()


def letter_groups(word: str, size: int) -> list[str]:
    """Groups of `size` letters, with a mark at both ends of the word; single letters without marks."""
    marked = word if size == 1 else f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words (size 0) and letter groups of a partition's texts, counted by language."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words.setdefault(lang, Counter()).update(words_in(text))
    for lang, counted in words.items():
        sizes = {0: counted} | {size: Counter() for size in range(1, LONGEST_GROUP + 1)}
        for size in range(1, LONGEST_GROUP + 1):
            for word, n in counted.items():
                for group in letter_groups(word, size):
                    sizes[size][group] += n
        for size, counts in sizes.items():
            yield pd.DataFrame({"lang": lang, "size": size, "item": list(counts), "n": list(counts.values())})


def train(labelled: DataFrame, id_col: str, text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = TRAINING_DOCS) -> dict:
    """A model: its languages, and the log frequencies of words and letter groups in each.

    labelled: texts with a language; rows without one are ignored.  About
    docs_per_language texts of each language are used, chosen by a hash of
    their id, which the model never sees.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {"languages": [], "tables": []}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, docs_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("id", F.lit("train")), F.lit(1_000_000)) / 1_000_000
    counts = rows.where(draw < share).select("lang", "text").mapInPandas(_counted, "lang string, size int, item string, n long")
    counts = counts.groupBy("size", "item", "lang").agg(F.sum("n").alias("n")).toArrow()

    languages = sorted(sizes)
    tables = []
    for size in range(LONGEST_GROUP + 1):
        rows = counts.filter(pc.equal(counts["size"], size)).combine_chunks()
        items = pc.unique(rows["item"])
        table = np.zeros((len(items), len(languages)))
        table[pc.index_in(rows["item"], items), pc.index_in(rows["lang"], pa.array(languages))] = rows["n"]
        share_of = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table) + 1))
        tables.append(({item: i for i, item in enumerate(items.to_pylist())}, share_of.astype(np.float32)))
    return {"languages": languages, "tables": tables}


class _Rows(dict):
    """The row of each word in a table of scores by language; an unseen word is scored when it is first asked for."""

    def __init__(self, model: dict):
        (self.known, scores), *self.groups = model["tables"]
        self.scores = np.concatenate([scores, np.zeros((_CACHED_WORDS, scores.shape[1]), np.float32)])
        super().__init__(self.known)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.scores[row] = 0
        for size in range(len(self.groups), 0, -1):
            index, scores = self.groups[size - 1]
            found = [index[g] for g in letter_groups(word, size) if g in index]
            if found:
                self.scores[row] = np.add.reduce(scores[found]) / len(found)
                break
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """The sum of the words' scores, in parts that leave room for as many unseen words."""
        sums = np.zeros(self.scores.shape[1])
        for at in range(0, len(words), _CACHED_WORDS // 2):
            part = words[at : at + _CACHED_WORDS // 2]
            if len(self) + len(part) > len(self.scores):
                self.clear()
                self.update(self.known)
            sums += self.scores[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0, dtype=np.float64)
        return sums


def identify_language(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """docs with lang_pred and score.

    lang_pred is one of the model's languages, ties going to the first in
    alphabetical order; score is its probability under equal priors.  Null
    texts and texts without letters are `und` with score 0, and so is every
    text if the model has no language.  Only the text is looked at; other
    columns pass through (earlier lang_pred and score are replaced).
    """
    languages = model["languages"]

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Rows(model) if languages else None
        for texts in batches:
            found = []
            for text in texts:
                words = words_in(text) if scorer else []
                if not words:
                    found.append((UNDETERMINED, 0.0))
                    continue
                sums = scorer.total(words)
                best = int(sums.argmax())
                found.append((languages[best], float(1 / np.exp(sums - sums[best]).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    guess = docs.drop("lang_pred", "score").withColumn("_guess", predict(F.col(text_col)))
    return guess.select("*", "_guess.*").drop("_guess")
