"""A Merkle manifest of a dataset: one root digest that proves every row.

Rows become leaves, ordered within their group (a source, say).  Every three
neighbouring nodes are hashed into one until a group has a single node, its
subroot; the subroots make one more tree, whose top is the root.

The tree is stored only at every third level.  A stored row is the aligned
subtree of up to 27 nodes below one node of the next stored level.  That is
enough to prove any leaf: a task regenerates the two levels missing in between
from the 27 stored nodes, takes the siblings on each node's way up from them,
and drops them again.  Proofs are made from the top down, so a subtree meets
the way from its top to the root once and not once for each leaf.

A proof is the list of steps from a leaf to the root, each with the digests to
the left and to the right of the node.  Digests are lowercase hex SHA-256, and
a parent is the digest of its children's hex texts in a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.llm.expressions import let
from loanstar.session import work_path
from loanstar.sources.sinks import publish_table

#: Children of a node.
ARITY = 3
#: Levels from one stored level to the next.
STORED_EVERY = 3
SUBTREE = ARITY**STORED_EVERY
_STEPS = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by a proof; any change of the leaf changes it."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf's to the root's and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


@dataclass(frozen=True)
class Tree:
    """The stored levels of the trees of all groups, lowest first, and their tops (group, digest).

    A row of a level is one aligned subtree: group, subtree (its place in the
    level), nodes (digests, and at the lowest level the rows they stand for)
    and size, the group's nodes on that level.
    """

    levels: list[DataFrame]
    tops: DataFrame


def _parents(nodes: Column) -> Column:
    """The digests one level above an array of digests; the last parent may have fewer children."""
    starts = F.filter(F.transform(nodes, lambda _, i: i), lambda i: i % ARITY == 0)
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i + 1, F.lit(ARITY)), ""), 256))


def _raised(nodes: Column, size: Column, times: int) -> Column:
    """An aligned subtree's digests some levels up; a group that has a single node left stays as it is."""
    for level in range(times):
        nodes = let(nodes, lambda n: F.when(size > ARITY**level, _parents(n)).otherwise(n))
    return nodes


def _numbered(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """rows with place (from 0 within the group, in order) and size (the group's rows).

    The rows are sorted over all tasks by ranges, so a group may span any
    number of tasks; a row's place is its place in its task after what the
    tasks before hold of its group.
    """
    by = [F.col(group).asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order)]
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    ordered = publish_table(ordered, path).withColumn("_part", F.shiftright("_at", 33))
    parts = ordered.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), F.sum("_rows").over(whole).alias("size"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    placed = ordered.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return placed.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_group", "_of", "_shift")


def build_tree(leaves: DataFrame, group: str, order: list[str], digest: str, path: str) -> Tree:
    """Build and store the trees of all groups below path.

    leaves: one row per leaf with its group, the columns that order it and its
    digest; all its columns come back with its proof, so keep them narrow.
    Leaves that are equal in `order` should be equal in their digest too, or
    their order is open.  A null group is a group, and sorts first.
    """
    nodes = _numbered(leaves, group, order, f"{path}/ordered")
    row = F.struct(*(F.col(c) for c in leaves.columns))
    nodes = nodes.select(F.col(group).alias("group"), "place", "size", F.col(digest).alias("digest"), row.alias("row"))
    levels: list[DataFrame] = []
    while True:
        node = F.struct("place", *(c for c in ("digest", "row") if c in nodes.columns))
        subtrees = nodes.groupBy("group", F.floor(F.col("place") / SUBTREE).alias("subtree"), "size").agg(
            F.array_sort(F.collect_list(node), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("nodes")
        )
        levels.append(publish_table(subtrees, f"{path}/level-{len(levels) * STORED_EVERY}"))
        top = F.get(_raised(F.col("nodes.digest"), F.col("size"), STORED_EVERY), F.lit(0))
        # In one select, the expression of the top would see the new size.
        nodes = levels[-1].select("group", F.col("subtree").alias("place"), "size", top.alias("digest"))
        nodes = nodes.withColumn("size", F.ceil(F.col("size") / SUBTREE))
        if levels[-1].where(F.col("size") > SUBTREE).isEmpty():
            return Tree(levels, publish_table(nodes.select("group", "digest"), f"{path}/tops"))


def _with_steps(level: DataFrame) -> DataFrame:
    """One row per node of a stored level: its subtree, the node, and the steps from it to the subtree's top."""
    digests, size = F.col("nodes.digest"), F.col("size")
    between = F.array(*(_raised(digests, size, level) for level in range(STORED_EVERY)))

    def steps(regenerated: Column, place: Column) -> Column:
        def step(nodes: Column, up: Column) -> Column:
            at = F.floor(place / F.pow(F.lit(ARITY), up)).cast("int")
            run = at - at % ARITY
            side = lambda start, length: F.array_join(F.slice(nodes, start + 1, length), "")
            return F.struct(side(run, at - run).alias("left"), side(at + 1, run + ARITY - 1 - at).alias("right"))

        # A level on which the group has a single node is above its top and adds no step.
        reached = F.filter(regenerated, lambda _, up: size > F.pow(F.lit(ARITY), up))
        return F.transform(reached, step)

    def proven(regenerated: Column) -> Column:
        return F.transform("nodes", lambda node, i: F.struct(node.alias("node"), steps(regenerated, i).alias("steps")))

    return level.select("group", "subtree", F.inline(let(between, proven)))


def prove(tree: Tree, tops: DataFrame) -> DataFrame:
    """Every leaf's columns and its proof.

    tops: (group, proof, and any other columns), the way from each group's top
    to the root, empty where the group's own top is the root.  The other
    columns are passed on to all leaves of the group.
    """
    above = tops.withColumn("place", F.lit(0).cast("long"))
    more = [c for c in tops.columns if c not in ("group", "proof")]
    for level in reversed(tree.levels):
        nodes = _with_steps(level)
        upper = above.select(F.col("group").alias("_group"), F.col("place").alias("_place"), "proof", *more)
        met = nodes.join(upper, F.col("group").eqNullSafe(F.col("_group")) & (F.col("subtree") == F.col("_place")))
        above = met.select("group", "node.*", F.concat("steps", "proof").alias("proof"), *more)
    return above.select("row.*", "proof", *more)


def prove_rows(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """leaves with proof (steps to the root), subroot (the top of the row's group) and root.

    See build_tree for what leaves holds.  Repeated rows are leaves of their
    own; an empty table gives an empty result.  Earlier columns named proof,
    subroot or root are replaced.
    """
    path = work_path(leaves.sparkSession, "manifest")
    leaves = leaves.drop("proof", "subroot", "root")
    groups = build_tree(leaves, group, [*order, digest], digest, f"{path}/groups")
    subroots = groups.tops.select(F.lit(0).alias("dataset"), F.col("group").alias("name"), F.col("digest").alias("subroot"))
    whole = build_tree(subroots, "dataset", ["name"], "subroot", f"{path}/dataset")
    no_steps = F.expr(f"cast(array() as {_STEPS})")
    proven = prove(whole, whole.tops.select("group", no_steps.alias("proof"), F.col("digest").alias("root")))
    return prove(groups, proven.select(F.col("name").alias("group"), "proof", "subroot", "root"))


LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """Prove every document's place in the manifest of docs, and check the text that was received for it.

    docs: doc_id, source, lang, n_chars, text, and in column `received` the
    text to check.  Returns doc_id, leaf, subroot, root, proof_sha256,
    folded_root (where the received text leads) and verified (whether that is
    the root).  Documents are ordered by doc_id within their source; rows that
    share one are ordered by their digest.
    """
    digest = lambda text: leaf_digest(*(F.col(text if c == "text" else c) for c in LEAF_COLUMNS))
    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest(received).alias("received_leaf"))
    leaves = publish_table(leaves, work_path(docs.sparkSession, "leaves"))
    proven = prove_rows(leaves, "source", ["doc_id"]).withColumn("folded_root", fold_proof(F.col("received_leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
