"""Hashes of word shingles, computed inside tasks on one whole text at a time."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes.maketrans(bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)))


def shingle_hashes(text: str | None, words: int, seed: int) -> np.ndarray:
    """XXH64 of every run of `words` words, in order and with repeats, as unsigned 64-bit numbers.

    A-Z count as a-z.  Words are runs of characters other than the space and
    the ASCII controls 9 to 13; a shingle is its words joined by one space.
    A text of fewer words gives one shingle of all of them; a text without
    words (null included) gives none.
    """
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    run = min(words, len(found))
    joined = memoryview(b" ".join(found))
    pairs = zip(starts[: len(found) - run + 1].tolist(), ends[run - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], seed) for a, b in pairs), np.uint64, len(found) - run + 1)
