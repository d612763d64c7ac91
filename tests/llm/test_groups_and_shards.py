"""Near-duplicates, shards and batches against brute force, on made-up rows."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from loanstar.llm import minhash, packing, sharding, simhash


def groups(ids, linked):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_anchors_miss_no_pair_of_fingerprints(spark):
    rng = random.Random(7)
    prints = {0, -1, 1, 1 << 31, -(1 << 63)}
    for _ in range(150):
        base = rng.getrandbits(64)
        for _ in range(4):
            near = base
            for _ in range(rng.randrange(5)):
                near ^= 1 << rng.randrange(64)
            prints.add(near - (1 << 64) if near >> 63 else near)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for distance in (1, 2, 3):
        got = {tuple(r) for r in simhash.fingerprint_links(table, distance).collect()}
        assert got == {(a, b) for a, b in itertools.combinations(sorted(prints), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


def near_copies(rng, words, n):
    """Texts with one of their words exchanged each."""
    for _ in range(n):
        copy = list(words)
        copy[rng.randrange(len(copy))] = "changed"
        yield " ".join(copy)


def some_documents(rng):
    texts = [None, "", "  ", "one word", "One  Word"]
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnopqrst") + str(rng.randrange(50)) for _ in range(rng.randrange(100, 300))]
        texts += [" ".join(words)] * 2 + list(near_copies(rng, words, 4))
    return list(enumerate(texts))


def test_simhash_groups_and_what_stays(spark):
    rows = some_documents(random.Random(8))
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], "doc_id long, text string, component_id string, lang string")
    prints = {i: simhash.simhash(t) & (2**64 - 1) for i, t in rows}
    expected = groups(prints, ((a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2))
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == expected and len(set(expected.values())) < len(rows) - 10
    kept = simhash.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.keep_one_of_each(unnamed).count() == len(set(expected.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0 and simhash.keep_one_of_each(docs.limit(0)).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_minhash_classes_and_likeness(spark):
    rows = some_documents(random.Random(9))
    sets = {i: shingles(t) for i, t in rows}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) if sets[a] | sets[b] else 1.0 for a, b in itertools.combinations(sets, 2)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class_id int")
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(docs).collect()}
    same_words = {(1, 2)} | {(0, 1)}  # texts without words have no shingles to compare; null and empty are one text
    expected = groups(sets, (p for p, j in alike.items() if j >= 0.8 and (sets[p[0]] or p in same_words)))
    assert {i: c for i, c in got.items() if i > 2} == {i: c for i, c in expected.items() if i > 2} and got[0] == got[1] == 0
    prints = docs.select("doc_id", minhash.fingerprint(F.col("text")).alias("print"))
    other = prints.select(F.col("doc_id").alias("b"), F.col("print").alias("b_print"))
    pairs = prints.join(other, F.col("b") > F.col("doc_id")).select("doc_id", "b", minhash.likeness(F.col("print"), F.col("b_print")).alias("j"))
    errors = [r["j"] - alike[r["doc_id"], r["b"]] for r in pairs.collect()]
    assert abs(np.mean(errors)) < 0.01 and np.max(np.abs(errors)) < 0.2
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_shards_have_exact_sizes_and_hold_every_row(spark):
    rows = [(i % 700, None if i % 9 == 0 else f"t{i % 5}", "x") for i in range(1_003)]
    table = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5)
    got = sharding.shuffle_into_shards(table, 16).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 16 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(table.limit(0), 16).count() == 0


def test_large_ids_beside_nulls_pass_through_the_shuffle(spark):
    ids = [2**60 + 1, 2**53 + 1, None, -(2**62) - 1, 0]
    table = spark.createDataFrame([(i, [None, 1]) for i in ids], "doc_id long, parts array<long>").repartition(1)
    got = sharding.shuffle_into_shards(table, 2).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(ids) and all(r["parts"] == [None, 1] for r in got)


def test_communication_matrix_follows_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    own = [sharding.hypergeometric(rng, 40, 60, 30) for _ in range(20_000)]
    assert abs(np.mean(own) - 12) < 0.1 and abs(np.var(own) - 30 * 0.4 * 0.6 * 70 / 99) < 0.2
    large = sharding.hypergeometric(rng, 10**11, 15 * 10**11, 10**7)
    assert abs(large - 10**7 / 16) < 10_000
    matrix = sharding.communication_matrix([10, 0, 500, 3], 4)
    assert matrix.sum(axis=1).tolist() == [10, 0, 500, 3] and sorted(matrix.sum(axis=0)) == [128, 128, 128, 129]


def padding(histogram, ends):
    return sum(n * (min(e for e in ends if e >= length) - length) for length, n in histogram)


def test_boundaries_have_the_least_padding():
    rng = random.Random(10)
    for _ in range(60):
        lengths = rng.sample(range(40), rng.randrange(1, 9))
        histogram = [(length, rng.randrange(1, 20)) for length in lengths]
        for buckets in (1, 2, 3, 20):
            ends = packing.best_boundaries(histogram, buckets)
            best = min(padding(histogram, [*c, max(lengths)]) for k in range(buckets) for c in itertools.combinations(lengths, min(k, len(lengths))))
            assert len(ends) <= buckets and padding(histogram, ends) == best


def test_batches_keep_all_documents_within_the_budget(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, 0, 3, 50, 51, 400, 5_000])) for i in range(400)] + [(1, 3)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    got = packing.pack_by_length(docs, "n_tokens", ["doc_id"], buckets=3, token_budget=1_000).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in got) == Counter(rows)
    batches = defaultdict(list)
    for r in got:
        assert (r["n_tokens"] or 0) <= r["padded_length"]
        batches[r["bucket"], r["batch"]].append((r["position"], r["padded_length"]))
    for members in batches.values():
        assert sorted(p for p, _ in members) == list(range(len(members)))
        assert len(members) == 1 or len(members) * members[0][1] <= 1_000
    assert packing.pack_by_length(docs.limit(0), "n_tokens", ["doc_id"]).count() == 0
