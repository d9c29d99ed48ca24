"""Connected components of rows linked by shared keys.

Rows are linked through key values (an owner ID, an account, a household
code).  Instead of emitting every pair of rows sharing a key, each row is
linked to the smallest row of each of its keys (a star per key), which keeps
the edge list linear in the rows.  Components are then found over a forest of
parents: each round hooks a node's parent under the smallest grandparent among
the node's neighbours and shortens every path, so the number of rounds grows
with the logarithm of the longest chain.  Lineage is cut with reliable
checkpoints into the session's checkpoint folder, so a lost executor
recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.sources.store import ensure_checkpoint_dir


def star_edges(memberships: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` from ``(node, key)`` memberships: each node to its key's minimum node."""
    mins = memberships.groupBy("key").agg(F.min("node").alias("_root"))
    return (
        memberships.join(mins, "key")
        .select(F.col("node").alias("src"), F.col("_root").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _with_grandparents(parents: DataFrame) -> DataFrame:
    """``(node, parent)`` with each parent's own parent; shared parents are looked up once."""
    used = parents.select(F.col("parent").alias("node")).distinct()
    above = parents.join(used, "node").select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
    return parents.join(above, "parent").select("node", "parent", "grandparent")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; the component is its smallest node.

    ``nodes`` has a ``node`` column of distinct longs; ``edges`` has ``src`` and ``dst``, both among
    the nodes.  Runs until a round changes nothing, whatever the shape of the graph.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter("src <> dst").distinct().checkpoint()
    linked = both.select(F.col("src").alias("node")).distinct()
    forest = linked.select("node", F.col("node").alias("parent"), F.col("node").alias("grandparent")).checkpoint()
    while True:
        near = both.join(forest.select(F.col("node").alias("dst"), "grandparent"), "dst")
        near = near.groupBy(F.col("src").alias("node")).agg(F.min("grandparent").alias("near"))
        offers = forest.join(near, "node").select("node", "parent", F.least("near", "grandparent").alias("offer"))
        hooked = offers.select("node", "offer").unionByName(offers.select(F.col("parent").alias("node"), "offer"))
        parents = hooked.groupBy("node").agg(F.min("offer").alias("parent")).checkpoint()
        following = _with_grandparents(parents).checkpoint()
        before = forest.select("node", F.col("parent").alias("_p"), F.col("grandparent").alias("_g"))
        changed = following.join(before, "node").filter("parent <> _p or grandparent <> _g")
        forest = following
        if changed.isEmpty():
            break
    found = forest.select("node", F.col("parent").alias("component"))
    return nodes.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
