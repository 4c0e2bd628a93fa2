"""Connected components of an undirected graph given as an edge table.

Minimum-label propagation with pointer jumping: every node starts with the
smaller of itself and its neighbours, then repeatedly takes the minimum
label among its neighbours and the label of its own label.  Labels always
name a node of the same component, so the fixed point is the smallest node
of each component; pointer jumping shortens long chains to a logarithmic
number of rounds.  Each round is a join and an aggregate over the edges;
the round's labels are written out to cut lineage (see ``cut``).
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _relax(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: minimum over own and neighbour labels, then one pointer
    jump; ``moved`` marks nodes whose label went down."""
    nbr = edges.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst").select(
        F.col("src").alias("node"), "nl", F.lit(None).cast("string").alias("own")
    )
    own = labels.select("node", F.col("label").alias("nl"), F.col("label").alias("own"))
    best = own.unionByName(nbr).groupBy("node").agg(F.min("nl").alias("label"), F.min("own").alias("old"))
    hop = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
        F.col("a.node").alias("node"),
        F.least(F.col("a.label"), F.col("b.label")).alias("label"),
        F.col("a.old").alias("old"),
    )
    return hop.withColumn("moved", F.col("label") < F.col("old")).drop("old")


def connected_components(edges: DataFrame, cut: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(node, label)`` for every node of ``edges(src, dst)``; the label is
    the smallest node of its component."""
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    both = cut(both, "edges")
    labels = both.groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("node"), F.least("src", "m").alias("label")
    )
    labels = cut(labels, "labels-0")
    for i in count(1):
        nxt = cut(_relax(both, labels), f"labels-{i}")
        if nxt.where(F.col("moved")).limit(1).count() == 0:
            return nxt.drop("moved")
        labels = nxt.drop("moved")


def identity_groups(records: DataFrame, cut: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Devices and users seen together in logged-in records, as groups."""
    edges = records.where(F.col("uid").isNotNull()).select(
        F.concat(F.lit("d:"), F.col("mid")).alias("src"), F.concat(F.lit("u:"), F.col("uid")).alias("dst")
    ).distinct()
    labels = connected_components(edges, cut)
    kind = F.when(F.col("node").startswith("d:"), "device").otherwise("user")
    typed = labels.select("node", kind.alias("kind"), F.col("label").alias("group_id"))
    sizes = typed.groupBy("group_id").agg(
        F.count_if(F.col("kind") == "device").alias("group_devices"),
        F.count_if(F.col("kind") == "user").alias("group_users"),
    )
    return typed.join(sizes, "group_id").select("node", "kind", "group_id", "group_devices", "group_users")
