"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding starts from single characters and keeps an agenda of neighbouring
symbols whose concatenation is in the vocabulary.  The pair with the best
score is joined first, the leftmost of equals, until no pair is left; what is
then not in the vocabulary becomes bytes.

Where no piece continues after a word's end, as in the usual vocabularies,
words are encoded independently of each other, and a task encodes a word again
only when it has not met it for a long time.  The words of an Arrow batch that
are new are also encoded by the sentencepiece library; should the two ever
differ, the task fails and names the word.  Where only lengths are wanted, the
library encodes the new words alone.
"""

from __future__ import annotations

import heapq
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Above all ranks: the pair makes no piece.
_NEVER = 1 << 30
#: Words of up to this many characters are merged together; longer ones have a heap each.
_LONG_WORD = 64
_TOGETHER = 8_192
#: Words remembered at a time; as many again are kept from before.
_CACHED_WORDS = 200_000


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file in tokenizer_dir, which defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does for a BPE model without normalisation."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = {
            self.library.id_to_piece(i): i for i in range(size)
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))
        }
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        order = sorted(pieces, key=lambda p: -self.library.get_score(pieces[p]))
        self.rank = {piece: r for r, piece in enumerate(order)}  # rank 0 has the best score
        self.pieces = pieces
        # Numbers for the symbols: pieces and the characters in them; 0 for other characters.
        symbols = {s: k for k, s in enumerate(dict.fromkeys([*pieces, *"".join(pieces)]), 1)}
        self.piece_ids = np.array([-1, *(pieces.get(s, -1) for s in symbols)], np.int64)
        self.of_char = np.zeros(0x110000, np.int64)
        for s, k in symbols.items():
            if len(s) == 1:
                self.of_char[ord(s)] = k
        self.joined = np.array([symbols[p] for p in order], np.int64)
        pairs = sorted(
            (symbols[p[:i]] << 32 | symbols[p[i:]], self.rank[p])
            for p in pieces for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols
        )
        self.pair_keys = np.array([key for key, _ in pairs] + [2**62], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs] + [_NEVER], np.int64)
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = self.library.unk_id()
        self.byte_fallback = self.library.is_byte(self.bytes[0])
        # Words without their first space mark, and their ids as 32-bit numbers.
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of joining two symbols each; _NEVER where that makes no piece."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)

    def _merge_together(self, words: list[str]) -> list[tuple[int, ...] | None]:
        """Ids of many short words; None where a character is no piece.

        All words lie in one array of symbols, and beside it the agenda: the
        rank of every symbol with the one after it.  A step joins the best
        pair of each word, the leftmost of equals, and closes the gaps.
        """
        length = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), length)
        last = np.append(word[1:] != word[:-1], True)
        agenda = np.where(last, _NEVER, self._ranks(symbols, np.append(symbols[1:], 0)))
        starts = np.cumsum(length) - length
        while (best := np.minimum.reduceat(agenda, starts)).min() < _NEVER:
            at = np.flatnonzero((agenda == best[word]) & (agenda < _NEVER))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])]
            symbols[at] = self.joined[agenda[at]]
            last[at] = last[at + 1]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, word, last, agenda = symbols[stays], word[stays], last[stays], agenda[stays]
            at -= np.arange(len(at))
            joined = np.bincount(word[at], minlength=len(words))
            starts = starts - (np.cumsum(joined) - joined)
            for i in (at[~last[at]], at[(at > 0) & (word[at - 1] == word[at])] - 1):
                agenda[i] = self._ranks(symbols[i], symbols[i + 1])
            agenda[at[last[at]]] = _NEVER
        ids = self.piece_ids[symbols]
        whole = np.minimum.reduceat(ids, starts) >= 0
        flat, ends = ids.tolist(), [*starts[1:].tolist(), len(ids)]
        return [tuple(flat[a:b]) if w else None for a, b, w in zip(starts.tolist(), ends, whole.tolist())]

    def _merge_long(self, word: str) -> list[str]:
        """The symbols of one word of any length and characters, with a heap as the agenda."""
        rank = self.rank
        symbols: list[str] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = [(rank[p], i, p) for i in range(len(word) - 1) if (p := word[i : i + 2]) in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j == len(word) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j], after[i] = pair, "", after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(word) and (p := symbols[a] + symbols[b]) in rank:
                    heapq.heappush(agenda, (rank[p], a, p))
        return [s for s in symbols if s]

    def _ids(self, symbols: list[str]) -> tuple[int, ...]:
        pieces = self.pieces
        try:
            return tuple([pieces[s] for s in symbols])
        except KeyError:
            ids: list[int] = []
            for known, run in itertools.groupby(symbols, pieces.__contains__):
                if known:
                    ids.extend(map(pieces.get, run))
                elif self.byte_fallback:
                    ids.extend(self.bytes[b] for b in "".join(run).encode())
                else:
                    ids.append(self.unknown)  # neighbouring unknown characters share one id
            return tuple(ids)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each read as if a space mark stood before it, checked against the library."""
        marked = sorted((SPACE + w for w in words if len(w) < _LONG_WORD), key=len)
        merged: dict[str, tuple[int, ...] | None] = {}
        for at in range(0, len(marked), _TOGETHER):
            merged.update(zip(part := marked[at : at + _TOGETHER], self._merge_together(part)))
        own = [merged.get(SPACE + w) or self._ids(self._merge_long(SPACE + w)) for w in words]
        # The library puts a space mark before every text that is not empty.
        expected = self.library.encode(words, num_threads=1)
        for word, ids, theirs in zip(words, own, expected):
            if word and list(ids) != theirs:
                raise ValueError(f"the ids of {word[:200]!r} differ from the library's: {ids[:50]} and {theirs[:50]}")
        flat = np.fromiter(itertools.chain.from_iterable(own), "<i4").tobytes()
        ends = list(itertools.accumulate(4 * len(ids) for ids in own))
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _words(self, text: str) -> list[str]:
        """The parts of a text that are encoded independently, without the space mark each begins with."""
        if not text:
            return []
        if self.by_word and SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        marked = SPACE + text.replace(" ", SPACE)
        return [w[1:] for w in _UNIT.findall(marked)] if self.by_word else [marked[1:]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as 32-bit numbers, without begin or end ids."""
        split = [self._words(text) for text in texts]
        if len(self.recent) > _CACHED_WORDS:
            self.earlier, self.recent = self.recent, {}
        recent, earlier = self.recent, self.earlier
        new = set().union(*split) - recent.keys()
        again = new & earlier.keys()
        recent.update((w, earlier[w]) for w in again)
        unmet = list(new - again)
        recent.update(zip(unmet, self.encode_words(unmet)))
        return [b"".join(map(recent.__getitem__, words)) for words in split]


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """docs with ids (array<int>: the encoded text and an end id) and decoded (the text read back from the ids).

    Every text is encoded whole.  Null and empty texts have the end id alone
    and decode to an empty text.  Other columns and repeated rows pass
    through; earlier columns named ids or decoded are replaced.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        end = np.array([encoder.library.eos_id()], "<i4").tobytes()
        for texts in batches:
            ids = [np.frombuffer(i + end, "<i4") for i in encoder.encode([t or "" for t in texts])]
            decoded = [encoder.library.decode(i.tolist()) for i in ids]
            yield pd.DataFrame({"ids": ids, "decoded": decoded})

    encoded = docs.drop("ids", "decoded").withColumn("_pieces", encode(F.col(text_col)))
    return encoded.select("*", "_pieces.*").drop("_pieces")


class _Lengths(dict):
    """The number of ids of each word, read as if a space mark stood before it; new words are encoded together."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__({"": 1})
        self.encoder = encoder

    def totals(self, texts: list[list[str]]) -> list[int]:
        if len(self) > _CACHED_WORDS:
            self.clear()
            self[""] = 1
        new = [w for w in set().union(*texts) if w not in self]
        self.update(zip(new, map(len, self.encoder.library.encode(new, num_threads=1))))
        return [sum(map(self.__getitem__, words)) for words in texts]


def token_count(text: Column, model: bytes) -> Column:
    """How many ids encode_documents gives a text, the end id included."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(model)
        lengths = _Lengths(encoder)
        for texts in batches:
            yield pd.Series([n + 1 for n in lengths.totals([encoder._words(t or "") for t in texts])], dtype="int64")

    return count(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; control ids leave no text, null counts as no ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for arrays in batches:
            yield pd.Series([library.decode([] if a is None else a.tolist()) for a in arrays], dtype=object)

    return decode(ids)
