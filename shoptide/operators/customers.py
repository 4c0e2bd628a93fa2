"""What orders tell about customers and products: channels, scores, baskets, and whether orders add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.money import to_int, to_money
from shoptide.operators.facts import change_facts, d
from shoptide.operators.joins import as_of_join
from shoptide.sources.changes import changed_from_value, table_changes

MONEY = "decimal(38,2)"
SCORES = 5
#: Value ranges that ranks are counted in.
RANGES = 200
#: Products of a basket that meet in one task.
BASKET_PART = 100


def _amount(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def channel_revenue(placed: DataFrame, pages: DataFrame) -> DataFrame:
    """Per day and channel of the buyer's last page view before ordering: orders, buyers and amount."""
    orders = placed.where(F.col("order_create_time").isNotNull()).select(
        "order_id", F.col("user_id").cast("string").alias("user_id"), "order_create_time", "split_total_amount")
    views = pages.select("uid", "ts", "msg_offset", F.col("common.ch").alias("ch"))
    credited = as_of_join(orders, views, "user_id", "order_create_time", "uid", "ts", "msg_offset", ["ch"])
    return credited.groupBy(F.to_date("order_create_time").alias("dt"), F.col("state.ch").alias("ch")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        _amount("split_total_amount").alias("amount"))


def buyers(placed: DataFrame) -> DataFrame:
    """Last order day, number of orders and amount of every user who ordered."""
    orders = placed.where(F.col("user_id").isNotNull() & F.col("order_create_time").isNotNull())
    return orders.groupBy("user_id").agg(
        F.to_date(F.max("order_create_time")).alias("last_order_dt"), F.count_distinct("order_id").alias("orders"),
        _amount("split_total_amount").alias("amount"))


def with_score(rows: DataFrame, column: str, score: str, n: int, scores: int = SCORES) -> DataFrame:
    """``rows`` with a score from 1 to ``scores`` by the share of rows whose value is smaller.

    Equal values are counted together first, so a value that most rows share costs one
    row.  Distinct values are ranked within ranges, whose sizes are summed up.
    """
    number = F.datediff(column, F.lit("1970-01-01")) if dict(rows.dtypes)[column] == "date" else F.col(column)
    counts = rows.groupBy(column).agg(F.count("*").alias("_rows")).withColumn("_number", number.cast("double"))
    borders = counts.approxQuantile("_number", [i / RANGES for i in range(1, RANGES)], 0.1 / RANGES)
    found = F.filter(F.lit(borders or [0.0]), lambda border: border < F.col("_number"))
    counts = counts.withColumn("_range", F.size(found))
    ranges = counts.groupBy("_range").agg(F.sum("_rows").alias("_size"))
    earlier = ranges.select("_range", F.coalesce(F.sum("_size").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    below = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_below", F.coalesce(F.sum("_rows").over(below), F.lit(0))).join(earlier, "_range")
    rank = F.expr(f"int(1 + ({scores} * (_earlier + _below)) div {max(n, 1)})")
    return rows.join(ranked.select(column, rank.alias(score)), column)


def rfm_scores(users: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores of :func:`buyers`, from 1 to 5."""
    n = users.count()
    for column, score in (("last_order_dt", "recency_score"), ("orders", "frequency_score"), ("amount", "monetary_score")):
        users = with_score(users, column, score, n)
    return users.select("user_id", "last_order_dt", "orders", "amount", "recency_score", "frequency_score", "monetary_score")


def pairs_within(items: DataFrame, group: str, item: str, part: int = BASKET_PART) -> DataFrame:
    """How many groups hold both of two items: ``a, b, n`` with ``a < b``; ``items`` holds each row once.

    A large group is cut into parts, and every two parts meet on their own.
    """
    parts = items.groupBy(group).agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    cut = items.join(parts, group).withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
    met = cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        group, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", item)
    left, right = (met.select(group, "low", "high", F.col("part").alias(f"part_{x}"), F.col(item).alias(x)) for x in "ab")
    # Two items of one part meet where that part meets itself.
    once = (F.col("low") == F.col("high")) | (F.col("part_a") != F.col("part_b"))
    pairs = left.join(right, [group, "low", "high"]).where((F.col("a") < F.col("b")) & once)
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n"))


def basket_pairs(placed: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Every two products that share an order, with how often, confidence and lift."""
    items = placed.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
    baskets = items.select("order_id").distinct().agg(F.count("*").alias("n"))
    together = pairs_within(items, "order_id", "sku_id", part).toDF("sku_a", "sku_b", "baskets_ab")
    alone = items.groupBy("sku_id").agg(F.count("*").alias("n"))
    for x in "ab":
        together = together.join(alone.select(F.col("sku_id").alias(f"sku_{x}"), F.col("n").alias(f"baskets_{x}")), f"sku_{x}")
    both = F.col("baskets_ab").cast("double")
    return together.select(
        "sku_a", "sku_b", "baskets_ab", "baskets_a", "baskets_b", (both / F.col("baskets_a")).alias("confidence_ab"),
        (both / F.col("baskets_b")).alias("confidence_ba"),
        (both * baskets.scalar() / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"))


def order_reconciliation(changes: DataFrame) -> DataFrame:
    """Per order: lines, payments, and what its header says beyond their sums."""
    cf = change_facts(changes)

    def latest(rows: DataFrame, **columns: Column) -> DataFrame:
        """The last version of each row by its id."""
        last = F.max_by(F.struct(*[c.alias(n) for n, c in columns.items()]), F.struct("ts", "msg_offset"))
        return rows.where(d("id").isNotNull()).groupBy(d("id").alias("id")).agg(last.alias("r")).select("r.*")

    def money(column: str) -> Column:
        return F.coalesce(to_money(d(column)), F.lit(0)).cast(MONEY)

    headers = latest(
        table_changes(cf, "order_info", ["insert"]), order_id=d("id"), header=F.lit(1), original=money("original_total_amount"),
        activity=money("activity_reduce_amount"), coupon=money("coupon_reduce_amount"), due=money("total_amount"))
    price = F.coalesce(to_int(d("sku_num")) * to_money(d("order_price")), F.lit(0)).cast(MONEY)
    lines = latest(
        table_changes(cf, "order_detail", ["insert"]), order_id=d("order_id"), lines=F.lit(1), original=-price,
        activity=-money("split_activity_amount"), coupon=-money("split_coupon_amount"))
    paid = table_changes(cf, "payment_info", ["update"]).where(
        (d("payment_status") == "1602") & changed_from_value("payment_status"))
    payments = latest(paid, order_id=d("order_id"), payments=F.lit(1), due=-money("total_amount"))
    marked = table_changes(cf, "order_info").where(d("order_status") == "1002").select(
        d("id").alias("order_id"), F.lit(1).alias("marked"))
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [headers, lines, payments, marked])
    counts = {c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("header", "lines", "payments", "marked")}
    sums = [_amount(c).alias(c) for c in ("original", "activity", "coupon", "due")]
    orders = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*counts.values(), *sums).where(
        "header + lines + payments > 0")

    has_header, has_payment = F.col("header") > 0, F.col("payments") > 0
    differences = {f"{c}_diff": F.when(has_header, F.col(c)) for c in ("original", "activity", "coupon")}
    differences["paid_diff"] = F.when(has_header & has_payment, -F.col("due"))
    agrees = reduce(lambda x, y: x & y, [F.coalesce(c == 0, F.lit(True)) for c in differences.values()])
    return orders.select(
        "order_id", "lines", "payments", (F.col("marked") > 0).alias("marked_paid"),
        *[c.cast(MONEY).alias(n) for n, c in differences.items()],
        (has_header & (F.col("lines") > 0) & agrees & ((F.col("marked") > 0) == has_payment)).alias("reconciled"))
