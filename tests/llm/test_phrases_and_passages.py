"""Phrase mining and benchmark passages against brute force, on made-up rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanstar.llm import contamination, phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def best_phrases(rows, min_count, top):
    found = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[q := p[i : i + k]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(12)
    vocabulary = ["a", "b", "B", "c", "déjà", "É", "\x00", "\xa0x", "d-e", "(", "longer"] + [f"rare{i}" for i in range(60)]
    fixed = ["one two three four five six", "a b a b a b", "New York is big"]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choices(vocabulary, range(len(vocabulary), 0, -1))[0] for _ in range(rng.randrange(120))]
        return "".join(p + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n"]) for p in parts)

    rows = [(rng.choice(["en", "en", "de", None, "und"]), text()) for _ in range(300)] + [("en", None), ("en", ""), ("fr", "...")]
    rows += [("en", "so it goes on and on " * 3_000)] + [("es", "the same line again")] * 40
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(4)
    monkeypatch.setattr(phrases, "_PART_BYTES", 500)
    monkeypatch.setattr(phrases, "_HELD", 50)
    for min_count, top in ((10, 1_000), (25, 7)):
        got = sorted(map(tuple, phrases.mine_phrases(docs, min_count=min_count, top=top).collect()))
        assert got == best_phrases(rows, min_count, top) and len(got) > 12
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    large = 3 * 10**12 + 7
    counts = [("en", "a", 2 * large), ("en", "b", large + 5), ("en", "a b", large)]
    table = spark.createDataFrame(counts, "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", 10**15 + 1)], "lang string, total long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (table, totals))
    row = phrases.mine_phrases(table).first()
    assert row["score"] == 1000 * large * (10**15 + 1) // (2 * large * (large + 5))


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def plain_passages(text, items):
    words = plain_words(text)
    covered, owners = set(), set()
    for item, passage in items:
        w = plain_words(passage)
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                covered.update(range(i, i + size))
                owners.add(str(item) if item is not None else "")
    return len(words), covered, sorted(owners)


@pytest.mark.parametrize("short_items", [False, True])
def test_passages_equal_a_plain_search(spark, short_items):
    rng = random.Random(13)
    word = lambda: rng.choice(["the", "a", "Of", "É", "é", "x1", "ΑΣ", "ß", "q"]) + rng.choice(["", "", str(rng.randrange(9))])
    prose = lambda n: "".join(word() + rng.choice([" ", " ", "-", ", ", "\n"]) for _ in range(n))
    items = [(i, prose(rng.randrange(10, 40))) for i in range(12)] + [(3, prose(20)), (None, prose(15)), (50, None), (51, " ?! ")]
    items += [(60, items[0][1] + prose(5)), (61, "same " * 30)]
    if short_items:
        items += [(70 + n, prose(n)) for n in range(2, 10)]
    rows = [(1, None), (2, ""), (3, "same " * 5_000), (3, "same " * 9), (None, items[4][1]), (4, items[4][1].upper())]
    for i in range(5, 120):
        passage = plain_words(rng.choice(items)[1])
        cut = rng.randrange(len(passage) + 1)
        rows.append((i, prose(rng.randrange(60)) + " " + " ".join(passage[cut:] if i % 2 else passage[: cut + 9]) + " " + prose(rng.randrange(30))))
    rows += rows[-5:]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, words string")
    got = contamination.find_benchmark_passages(docs, benchmark).collect()
    # The order of equal ids is open.
    result = sorted((str(r["doc_id"]), r["n_words"], sorted(i for s in r["passages"] for i in range(*s)), r["items"]) for r in got)
    expected = [(str(i), *plain_passages(text, items)) for i, text in rows]
    assert result == sorted((i, n, sorted(covered), owners) for i, n, covered, owners in expected)
    assert 20 < sum(bool(r["items"]) for r in got) < len(rows)
    assert contamination.find_benchmark_passages(docs, benchmark.limit(0)).where(F.size("items") > 0).count() == 0
    assert contamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
