"""The manifest against a plain recursive tree, on made-up rows."""

import hashlib
import random

import pytest

from loanstar.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of a list of nodes, and each node's siblings on its way up."""
    ways, of = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(of):
            run = at - at % 3
            ways[i].append((nodes[run:at], nodes[at + 1 : run + 3]))
            of[i] = at // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        trees[name] = (members, *tree([leaf(r[:5]) for r in members]))
    root, ways = tree([trees[n][1] for n in names])
    result = []
    for name, way in zip(names, ways):
        members, subroot, own = trees[name]
        for row, steps in zip(members, own):
            node = leaf((*row[:4], row[5]))
            for left, right in steps + way:
                node = digest("".join([*left, node, *right]))
            siblings = "".join("".join(left + right) for left, right in steps + way)
            result.append((row[0], leaf(row[:5]), subroot, root, digest(siblings), node, node == root))
    return result


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, proof string"


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 28, 1, 4], [82, 0, 27, 9, 10, 730], [1] * 30])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    ids = rng.sample(range(-5_000, 5_000), sum(sizes))
    names = [None, "", "ä", "z", "Z", "\U0001f600", *(f"s{i}" for i in range(30))]
    rows = []
    for name, size in zip(names, sizes):
        for _ in range(size):
            text = rng.choice([None, "", "é\nx", "plain", "long " * 2_000])
            received = rng.choice([text, "altered"])
            rows.append((ids.pop(), name, rng.choice([None, "en"]), rng.choice([None, 5]), text, received, "x"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.verify_documents(docs, "received").collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "x", "x", "")] * 40 + [(None, "a", None, None, t, t, "") for t in ("p", "q", "q")] + [(1, "a", "en", 1, "y", "z", "")]
    got = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), "received").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)
    assert sum(not r["verified"] for r in got) == 1
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA), "received").count() == 0
