"""A Merkle manifest: one digest that vouches for every row of a dataset.

Rows are leaves of one tree per partition value (say, a language), and the roots of
those trees are leaves of a top tree.  Each level is built by joining nodes with
their siblings, whose places follow from their own (XOR in a binary tree, offsets
within the run otherwise); the first of each run then gives the parent.  Every row
gets the siblings on its way up as a proof: whoever holds a row and its proof can
recompute the root without the rest of the data.

Nothing is gathered in one task: rows are numbered by range partitions, and every
level is an equijoin on the node's place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.tables import stored

FANOUT = 2
#: Levels that one plan joins on the way down; longer plans fill the driver's memory.
PLAN_LEVELS = 4
STEP = "struct<before:string,after:string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                        F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree`` by ``order``, and the tree's size ``n``.

    Range partitions count their own rows; how many rows of a tree stand in earlier
    partitions is a table of one row per partition and tree.
    """
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    local = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_at", 33)
    runs = local.groupBy(F.col(tree).alias("_tree"), part.alias("_part")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_count"))
    whole = Window.partitionBy("_tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_tree", "_part", "_first", F.sum("_count").over(whole).alias("n"),
                          F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    joined = local.join(offsets, (F.col(tree) == F.col("_tree")) & (part == F.col("_part")))
    return joined.select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "n")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree, place, n, digest`` and the digests of the node's siblings ``before`` and ``after`` it."""
    slot = F.col("place") % fanout
    out = nodes
    for step in range(1, fanout):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + step) % fanout
        there = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias(f"_place{step}"),
                             F.col("digest").alias(f"_digest{step}"))
        out = out.withColumn("_want", sibling).join(
            there, (F.col("tree") == F.col("_tree")) & (F.col("_want") == F.col(f"_place{step}")), "left"
        ).drop("_tree", "_want")
    found = F.array_sort(F.array(*[F.struct(F.col(f"_place{i}").alias("place"), F.col(f"_digest{i}").alias("digest"))
                                   for i in range(1, fanout)]))

    def joined(test) -> Column:
        return F.array_join(F.transform(F.filter(found, test), lambda s: s["digest"]), "")

    return out.select(
        "tree", "place", "n", "digest", joined(lambda s: s["place"] < F.col("place")).alias("before"),
        joined(lambda s: s["place"] > F.col("place")).alias("after"))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of all trees, leaves first; the last node of a tree has ``n`` = 1."""
    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels, nodes = [], leaves.select("tree", "place", "n", "digest")
    while largest:
        level = stored(_with_siblings(nodes, fanout), "manifest-level")
        levels.append(level)
        if largest == 1:
            break
        nodes = level.where((F.col("n") > 1) & (F.col("place") % fanout == 0)).select(
            "tree", F.expr(f"place div {fanout}").alias("place"), F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        largest = -(-largest // fanout)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [level.where("n = 1").select("tree", "digest") for level in levels])


def _paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``tree, place, digest, path`` of every leaf; ``above`` gives ``tree, path`` and more from the tree's root on."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    # A root's path starts in ``above``, any other node's at its parent.
    known = start = above.select("tree", F.lit(-1).cast("long").alias("place"), "path", *carried)
    for height, level in reversed(list(enumerate(levels))):
        parent = F.when(F.col("n") == 1, F.lit(-1).cast("long")).otherwise(F.expr(f"place div {fanout}"))
        parents = known.select(F.col("tree").alias("_t"), F.col("place").alias("_p"), F.col("path").alias("_path"),
                               *carried)
        step = F.array(F.struct("before", "after"))
        nodes = level.withColumn("_parent", parent).join(
            parents, (F.col("tree") == F.col("_t")) & (F.col("_parent") == F.col("_p"))
        ).select("tree", "place", "digest",
                 F.when(F.col("n") == 1, F.col("_path")).otherwise(F.concat(step, "_path")).alias("path"), *carried)
        if height and height % PLAN_LEVELS == 0:
            nodes = stored(nodes, "manifest-paths")
        known = nodes.drop("digest").union(start)
    return nodes


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def merkle_manifest(rows: DataFrame, columns: list[str], group: str, order: str, fanout: int = FANOUT,
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """``order, leaf, subroot, root, path``, one row per input row, and the columns of ``keep``.

    ``columns`` are digested in that order.  Rows with equal ``group`` (null counts as a
    value, and comes first) form one tree, its leaves sorted by ``order``, nulls first, and
    by digest where that is equal.  ``fanout`` consecutive nodes have one parent; a last run
    may have fewer, even one.  ``path`` holds the siblings before and after each node from the
    leaf to the root.  An empty table gives an empty manifest.  Other columns are not read.
    """
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    digests = rows.select(tree.alias("tree"), F.col(order).alias("_order"), row_digest(*map(F.col, columns)).alias("digest"),
                          F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in keep.items()]).alias("_keep"))
    leaves = numbered(digests, "tree", "_order", "digest")
    levels = _levels(leaves, fanout)
    if not levels:
        return leaves.select(F.col("_order").alias(order), F.col("digest").alias("leaf"), F.lit("").alias("subroot"),
                             F.lit("").alias("root"), F.array().cast(f"array<{STEP}>").alias("path"),
                             *[F.col("_keep")[name].alias(name) for name in keep])
    roots = numbered(_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", "name")
    roots = stored(roots, "manifest-roots")
    top = _levels(roots, fanout)
    top_root = _roots(top).select("tree", F.array().cast(f"array<{STEP}>").alias("path"), F.col("digest").alias("root"))
    upper = _paths(top, top_root, fanout).join(roots.select("place", "name"), "place")
    above = stored(upper.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root"),
                   "manifest-top")
    paths = _paths(levels, above, fanout)
    return leaves.select("tree", "place", "_order", "_keep").join(paths, ["tree", "place"]).select(
        F.col("_order").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path",
        *[F.col("_keep")[name].alias(name) for name in keep])
