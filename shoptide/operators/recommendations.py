"""Product recommendations from what customers with similar choices picked."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.operators.customers import BASKET_PART, pairs_within

#: Products recommended to each customer.
RECOMMENDED = 10
#: Choices, and products, of a block whose scores are summed in one task, about.
BLOCK_CHOICES, BLOCK_PRODUCTS = 1_000_000, 512
#: Likenesses that are added up at once, about.
BLOCK_TERMS = 4_000_000


def choices(*facts: DataFrame) -> DataFrame:
    """Each user and product that any of the facts pairs, once: ``user_id, sku_id``."""
    rows = [f.select(F.col("user_id").cast("string"), F.col("sku_id").cast("string")) for f in facts]
    return reduce(DataFrame.unionByName, rows).dropna().distinct()


def likenesses(chosen: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """How alike two products are, both ways round: ``sku_id, other, likeness``.

    It is the number of users who chose both, over the geometric mean of those who chose each.
    """
    users = chosen.groupBy("sku_id").agg(F.count("*").alias("users"))
    pairs = pairs_within(chosen, "user_id", "sku_id", part)
    for x in "ab":
        pairs = pairs.join(users.select(F.col("sku_id").alias(x), F.col("users").alias(f"users_{x}")), x)
    likeness = F.col("n") / F.sqrt(F.col("users_a").cast("double") * F.col("users_b"))
    ways = F.array(*[F.struct(F.col(x).alias("sku_id"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    return pairs.select(F.explode(ways).alias("way"), likeness.alias("likeness")).select("way.*", "likeness")


def recommended(chosen: DataFrame, n: int = RECOMMENDED, part: int = BASKET_PART) -> DataFrame:
    """The ``n`` products most like a user's choices that the user hasn't chosen: ``user_id, rank, sku_id, score``.

    Most users have something in common with most products, so sums per user and product
    would be far more rows than choices.  They are made in blocks of users and products
    instead, and only the best of each block are passed on.
    """
    sizes = chosen.agg(F.count("*"), F.approx_count_distinct("sku_id")).first()
    blocks = {"users": -(-sizes[0] // BLOCK_CHOICES) or 1, "products": -(-sizes[1] // BLOCK_PRODUCTS) or 1}

    def dealt(rows: DataFrame, own: str, key: str, other: str) -> DataFrame:
        """``rows`` in their ``own`` block by ``key``, once for each block of the ``other`` kind."""
        return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks[own])).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))).groupBy("users", "products")

    def best_of_block(choices: pa.Table, alike: pa.Table) -> pa.Table:
        return _best_of_block(choices, alike, n)

    best = dealt(chosen, "users", "user_id", "products").cogroup(
        dealt(likenesses(chosen, part), "products", "other", "users")).applyInArrow(
        best_of_block, "user_id string, sku_id string, score double")
    order = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), "sku_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "user_id", "rank", "sku_id", "score")


def _codes(values: pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    """The place of each value in ``known``, -1 where it isn't there."""
    return pc.fill_null(pc.index_in(values, known), -1).to_numpy()


def _best_of_block(choices: pa.Table, alike: pa.Table, n: int) -> pa.Table:
    """The ``n`` best products of a block for each user of a block, by the sum of likenesses."""
    users, products, skus = (pc.unique(column).sort() for column in (choices["user_id"], alike["other"], alike["sku_id"]))
    user, own = _codes(choices["user_id"], users), _codes(choices["sku_id"], products)
    by_user = np.argsort(user, kind="stable")
    user, own, chosen = user[by_user], own[by_user], _codes(choices["sku_id"], skus)[by_user]
    sku = _codes(alike["sku_id"], skus)
    by_sku = np.argsort(sku, kind="stable")
    product, likeness = _codes(alike["other"], products)[by_sku], alike["likeness"].to_numpy()[by_sku]
    first = np.searchsorted(sku[by_sku], np.arange(len(skus) + 1))
    terms = np.where(chosen < 0, 0, first[chosen + 1] - first[chosen]) if len(skus) else np.zeros(len(chosen), int)

    found = []
    start, before = 0, np.concatenate(([0], np.cumsum(terms)))
    while start < len(user) and len(products):
        # As many whole users as keep both the terms and the sums in bounds, but at least one.
        reached = np.searchsorted(before, before[start] + BLOCK_TERMS, side="right") - 1
        stop = min(user[reached] if reached < len(user) else len(users), user[start] + BLOCK_TERMS // len(products))
        end = np.searchsorted(user, max(stop, user[start] + 1))
        rows, count = user[start:end] - user[start], terms[start:end]
        height = rows[-1] + 1
        # The places of each choice's likenesses, one run after the other.
        at = np.arange(count.sum()) + np.repeat(first[chosen[start:end]] - (before[start:end] - before[start]), count)
        sums = np.bincount(np.repeat(rows, count) * len(products) + product[at], likeness[at],
                           minlength=height * len(products)).reshape(height, -1)
        mine = own[start:end] >= 0
        sums[rows[mine], own[start:end][mine]] = 0
        # Products are in the order of their ids, which a stable sort keeps among equal scores.
        top = np.argsort(-np.round(sums, 9), axis=1, kind="stable")[:, :n]
        scores = np.take_along_axis(sums, top, axis=1)
        row, place = np.nonzero(scores > 0)
        found.append((row + user[start], top[row, place], scores[row, place]))
        start = end
    user, product, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2 + (np.zeros(0),)
    return pa.table({"user_id": users.take(pa.array(user)), "sku_id": products.take(pa.array(product)), "score": score})
