"""Connected components, as repeated joins that halve the distance to the root.

Each round links every node's larger neighbours to the smallest one (a large
star), then its smaller neighbours (a small star).  Long chains shrink by half
or more a round, so the rounds grow with the logarithm of the longest chain.
Minima are aggregated before they are joined, and each round is written to
shared storage: a node with very many links is split like any skewed join key,
and lost executors cost no more than a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import stored


def _star(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with ``root``, the smallest of a node and its
    others."""
    roots = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return pairs.join(stored(roots, "component_roots"), "node")


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b) that isn't
    the smallest of its component; ``component`` is that smallest node.

    Links may repeat, point either way or join a node to itself; links with a
    null are ignored.
    """
    a, b = F.col("a"), F.col("b")
    tree = stored(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components"
    )
    while True:
        # Done when every node has one link, to a node without a smaller one.
        parents = tree.groupBy("a").agg(F.count("b").alias("n"), F.min("b").alias("b"))
        unfinished = parents.where("n > 1").select("a").unionAll(
            tree.select("b").distinct().join(tree.select(a.alias("b")), "b", "left_semi")
        )
        if unfinished.isEmpty():
            return tree.select(a.alias("node"), b.alias("component"))
        both = tree.select(a.alias("node"), b.alias("other")).unionAll(
            tree.select(b.alias("node"), a.alias("other"))
        )
        large = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        small = _star(stored(large.distinct(), "components"))
        links_to_root = small.select(F.explode(F.array("node", "other")).alias("a"), F.col("root").alias("b"))
        tree = stored(links_to_root.where("a != b").distinct(), "components")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``nodes`` (column ``node``), given
    ``edges`` (columns ``node``, ``key``): nodes are linked when they share a
    key.  ``component`` is the smallest node of its component; nodes without
    keys are alone."""
    first = edges.groupBy("key").agg(F.min("node").alias("b"))
    links = edges.join(stored(first, "component_keys"), "key").select(F.col("node").alias("a"), "b")
    return (
        nodes.select("node")
        .distinct()
        .join(linked_components(links), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
