"""Connected components of linked nodes.

The links are contracted in rounds.  In a round every node points to the
first of its neighbours and itself in a hashed order, takes one pointer jump
further, and the links between the nodes pointed to are what remains for the
next round.  A hashed order keeps long chains from shrinking one node at a
time, so the links left fall by a constant share each round and the rounds
grow with the logarithm of the longest chain.  Rounds go on until no link is
left; there is no limit on them.

Each round's pointers are written to the shared work folder, which cuts the
lineage: a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.session import work_path
from loanstar.sources.sinks import publish_table


def _ranked(node: str):
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def _pointers(links: DataFrame) -> DataFrame:
    """(node, to): each linked node and the first node, in hashed order, within two steps down."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(_ranked("b")).alias("least"))
    step = first.select(F.col("a").alias("node"), F.least(_ranked("a"), "least")["node"].alias("to"))
    jump = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
    return step.join(jump, "to").select("node", F.col("next").alias("to"))


def link_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph links (a, b), for every node that has a link.

    Returns (node, root), one row per node; all nodes of a component share
    one root, which is one of them.  Links of a node to itself and repeated
    links change nothing; links with a null end are ignored.  Without links
    the result is empty.
    """
    spark = links.sparkSession
    out = work_path(spark, "components")
    rounds = []
    left = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = publish_table(left.distinct(), f"{out}/links-0")
    while not rounds or not left.isEmpty():
        to = publish_table(_pointers(left), f"{out}/pointers-{len(rounds)}")
        rounds.append(to.withColumnRenamed("to", "root"))
        ends = left
        for end in ("a", "b"):
            ends = ends.join(to.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")), end)
        merged = ends.where("a_to <> b_to").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")
        )
        left = publish_table(merged.distinct(), f"{out}/links-{len(rounds)}")
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return roots


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Components of nodes that share groups, directly or through a chain.

    nodes: (node); memberships: (node, grp).  Each group links its members to
    its smallest member, so a very large group costs one link per member.
    Returns (node, component), where component is the smallest node of it.
    """
    members = memberships.select("node", "grp").distinct()
    centres = members.groupBy("grp").agg(F.min("node").alias("b"))
    roots = link_components(members.join(centres, "grp").select(F.col("node").alias("a"), "b"))
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    named = roots.join(least, "root").select("node", "component")
    return nodes.select("node").distinct().join(named, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
