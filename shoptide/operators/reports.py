"""Daily reports over the window summaries.

Every report takes its summaries and a day.  ``day`` is a date, an ISO text
date, ``None`` for the latest day present in the report's main summary (the
"today" of a replayed export, found by a scalar subquery in the same plan),
or :data:`ALL_DAYS`, which returns the report for every day at once with a
leading ``dt`` column (used by the backfill).  The day filter is applied
first, so a summary stored partitioned by ``dt`` is pruned to one partition.

Reports whose definition has no grouping (funnel, user change, new trade
users, trade stats, GMV, the visitor pivot) always return their fixed rows,
zeros on an empty day; grouped reports return no row for an empty day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.dimensions import union_all

ALL_DAYS = "*"
# Keyword weights by keyword source; any other source weighs 0.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 5, "CART": 2, "CLICK": 1}


def day_value(summary: DataFrame, day) -> Column:
    """The report day as a column: the given day, or the latest ``dt``."""
    if day is None:
        return summary.select(F.max("dt")).scalar()
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day)


def _scope(summary: DataFrame, day, main: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Rows of the report day and the extra grouping (``dt`` for all days)."""
    if day == ALL_DAYS:
        return summary, ["dt"]
    return summary.where(F.col("dt") == day_value(main if main is not None else summary, day)), []


def _sorted(df: DataFrame, by: list[str], *order: Column) -> DataFrame:
    return df if by else df.orderBy(*order)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _days(*frames: DataFrame) -> DataFrame:
    return union_all([f.select("dt") for f in frames]).distinct()


# Traffic by channel ---------------------------------------------------------

def channel_uv(channel: DataFrame, day=None) -> DataFrame:
    rows, by = _scope(channel, day)
    out = rows.groupBy(*by, "ch").agg(F.sum("uv_ct").cast("bigint").alias("uv_ct"))
    return _sorted(out, by, F.desc("uv_ct"), F.asc_nulls_first("ch"))


def channel_sessions(channel: DataFrame, day=None) -> DataFrame:
    rows, by = _scope(channel, day)
    out = rows.groupBy(*by, "ch").agg(F.sum("sv_ct").cast("bigint").alias("sv_ct"))
    return _sorted(out, by, F.desc("sv_ct"), F.asc_nulls_first("ch"))


def _channel_ratio(channel: DataFrame, day, num: str, name: str) -> DataFrame:
    rows, by = _scope(channel, day)
    out = rows.groupBy(*by, "ch").agg(_ratio(F.sum(num), F.sum("sv_ct")).alias(name))
    return _sorted(out, by, F.desc_nulls_last(name), F.asc_nulls_first("ch"))


def channel_pv_per_session(channel: DataFrame, day=None) -> DataFrame:
    return _channel_ratio(channel, day, "pv_ct", "pv_per_session")


def channel_duration_per_session(channel: DataFrame, day=None) -> DataFrame:
    """Milliseconds of page duration per session."""
    return _channel_ratio(channel, day, "dur_sum", "dur_per_session")


def channel_bounce_rate(channel: DataFrame, day=None) -> DataFrame:
    """Bounces per session as a fraction (not a percentage)."""
    return _channel_ratio(channel, day, "uj_ct", "uj_rate")


def channel_uv_bounces(channel: DataFrame, day=None) -> DataFrame:
    rows, by = _scope(channel, day)
    return rows.groupBy(*by, "ch").agg(
        F.sum("uv_ct").cast("bigint").alias("uv"), F.sum("uj_ct").cast("bigint").alias("uj")
    )


# Keywords -------------------------------------------------------------------

def keyword_score(keywords: DataFrame, day=None) -> DataFrame:
    weight = F.lit(0)
    for source, w in reversed(list(KEYWORD_WEIGHTS.items())):
        weight = F.when(F.col("source") == source, F.lit(w)).otherwise(weight)
    rows, by = _scope(keywords, day)
    out = rows.groupBy(*by, "keyword").agg(
        F.sum(F.col("keyword_count") * weight).cast("bigint").alias("keyword_score")
    )
    return _sorted(out, by, F.desc("keyword_score"), F.asc("keyword"))


# Visitors -------------------------------------------------------------------

_VISITOR_SUMS = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
_PIVOT_MEASURES = ["uv_ct", "pv_ct", "uj_rate", "avg_dur_sum", "avg_pv_ct"]


def _visitor_ratios(df: DataFrame) -> DataFrame:
    sv = F.col("sv_ct")
    zero = F.lit(0.0)
    return df.select(
        *df.columns,
        F.coalesce(_ratio(F.col("uj_ct"), sv), zero).alias("uj_rate"),
        F.coalesce(F.try_divide(_ratio(F.col("dur_sum"), sv), F.lit(1000.0)), zero).alias("avg_dur_sum"),
        F.coalesce(_ratio(F.col("pv_ct"), sv), zero).alias("avg_pv_ct"),
    )


def visitor_type_stats(channel: DataFrame, day=None) -> DataFrame:
    """Totals and per-session ratios per visitor type (ratios 0.0 without sessions)."""
    rows, by = _scope(channel, day)
    sums = rows.groupBy(*by, "is_new").agg(*[F.sum(c).cast("bigint").alias(c) for c in _VISITOR_SUMS])
    return _visitor_ratios(sums)


def visitor_type_pivot(channel: DataFrame, day=None) -> DataFrame:
    """Five measures as rows; new ('1') and returning (anything else) as columns."""
    rows, by = _scope(channel, day)
    rows = rows.withColumn("cls", F.when(F.col("is_new") == "1", "new").otherwise("old"))
    sums = rows.groupBy(*by, "cls").agg(*[F.sum(c).cast("bigint").alias(c) for c in _VISITOR_SUMS])
    stats = _visitor_ratios(sums)
    long = stats.select(
        *by, "cls",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("type"), F.col(m).cast("double").alias("v")) for m in _PIVOT_MEASURES
        ])).alias("m"),
    ).select(*by, "cls", "m.type", "m.v")
    per_type = long.groupBy(*by, "type").agg(
        F.max(F.when(F.col("cls") == "new", F.col("v"))).alias("new"),
        F.max(F.when(F.col("cls") == "old", F.col("v"))).alias("old"),
    )
    labels = F.explode(F.array(*[F.lit(m) for m in _PIVOT_MEASURES])).alias("type")
    spine = (_days(channel).select("dt", labels) if by else channel.sparkSession.range(1).select(labels))
    out = spine.join(per_type, [*by, "type"], "left").select(
        *by, "type",
        F.coalesce("new", F.lit(0.0)).alias("new"), F.coalesce("old", F.lit(0.0)).alias("old"),
    )
    order = F.array_position(F.array(*[F.lit(m) for m in _PIVOT_MEASURES]), F.col("type"))
    return out if by else out.orderBy(order)


def _sum_when(c: str, cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def visitor_hourly(channel: DataFrame, day=None) -> DataFrame:
    rows, by = _scope(channel, day)
    out = rows.groupBy(*by, F.hour("stt").alias("hr")).agg(
        F.sum("uv_ct").cast("bigint").alias("uv_ct"),
        F.sum("pv_ct").cast("bigint").alias("pv_ct"),
        _sum_when("uv_ct", F.col("is_new") == "1").alias("new_uv_ct"),
    )
    return _sorted(out, by, F.col("hr"))


def visitor_hourly_filled(channel: DataFrame, day=None) -> DataFrame:
    """All 24 hours (``'00'``–``'23'``) when the day has any data, gaps as 0."""
    hourly = visitor_hourly(channel, day)
    by = ["dt"] if day == ALL_DAYS else []
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hr")
    if by:
        grid = _days(channel).select("dt", hours)
    else:
        present = hourly.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
        grid = present.select(hours)
    out = grid.join(hourly, [*by, "hr"], "left").select(
        *by,
        F.lpad(F.col("hr").cast("string"), 2, "0").alias("hr"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("uv_ct", "pv_ct", "new_uv_ct")],
    )
    return _sorted(out, by, F.col("hr"))


# Users and trade funnel -----------------------------------------------------

def _labelled_sums(parts: list[tuple[str, DataFrame, str]], day, label: str, value: str) -> DataFrame:
    """Fixed labelled rows, each the sum of one summary column for the day."""
    main = parts[0][1]
    if day == ALL_DAYS:
        spine = _days(*[df for _, df, _ in parts])
        frames = [
            spine.join(df.groupBy("dt").agg(F.sum(col).alias("_s")), "dt", "left").select(
                "dt", F.lit(name).alias(label), F.coalesce("_s", F.lit(0)).cast("bigint").alias(value)
            )
            for name, df, col in parts
        ]
        return union_all(frames)
    d = day_value(main, day)
    frames = [
        df.where(F.col("dt") == d).agg(_sum0(col).alias(value)).select(F.lit(name).alias(label), value)
        for name, df, col in parts
    ]
    return union_all(frames)


def funnel_uv(home_detail: DataFrame, cart: DataFrame, orders: DataFrame, payments: DataFrame, day=None) -> DataFrame:
    """Daily uniques at home, product detail, cart, order and payment."""
    return _labelled_sums(
        [("home", home_detail, "home_uv_ct"), ("good_detail", home_detail, "good_detail_uv_ct"),
         ("cart", cart, "cart_add_uu_ct"), ("trade", orders, "order_unique_user_count"),
         ("payment", payments, "payment_suc_unique_user_count")],
        day, "page_id", "uv_ct",
    )


def user_change(logins: DataFrame, registers: DataFrame, day=None) -> DataFrame:
    return _labelled_sums(
        [("backCt", logins, "back_ct"), ("activeUserCt", logins, "uu_ct"),
         ("newUserCt", registers, "register_ct")],
        day, "type", "user_ct",
    )


def new_trade_users(orders: DataFrame, payments: DataFrame, day=None) -> DataFrame:
    return _labelled_sums(
        [("order", orders, "order_new_user_count"), ("payment", payments, "payment_new_user_count")],
        day, "type", "user_ct",
    )


# Trade ----------------------------------------------------------------------

def trade_total(province: DataFrame, day=None) -> DataFrame:
    """Total order amount; no row for a day without data."""
    rows, by = _scope(province, day)
    return rows.groupBy("dt").agg(
        F.sum("order_amount").cast("decimal(38,2)").alias("order_total_amount")
    ).select(*by, "order_total_amount")


def gmv(province: DataFrame, day=None) -> DataFrame:
    """Gross merchandise value of placed orders, paid or not; always one row."""
    if day == ALL_DAYS:
        total = F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(38,2)")
        return province.groupBy("dt").agg(total.alias("gmv"))
    rows, _ = _scope(province, day)
    return rows.agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(38,2)").alias("gmv"))


def trade_stats(spu: DataFrame, refund: DataFrame, day=None) -> DataFrame:
    """Orders (summed per product, so an order of two products counts twice),
    buyers, refunds and refunders: four labelled rows from one aggregate."""
    if day == ALL_DAYS:
        s, r, by = spu, refund, ["dt"]
    else:
        d = day_value(spu, day)
        s, r, by = spu.where(F.col("dt") == d), refund.where(F.col("dt") == d), []
    both = s.select(*by, "user_id", "order_count", F.lit(None).cast("bigint").alias("refund_count"),
                    F.lit(True).alias("_order")).unionByName(
        r.select(*by, "user_id", F.lit(None).cast("bigint").alias("order_count"), "refund_count",
                 F.lit(False).alias("_order")))
    is_order = F.col("_order")
    agg = both.groupBy(*by).agg(
        _sum0("order_count").alias("order_count"),
        F.count_distinct(F.when(is_order, F.col("user_id"))).alias("order_users"),
        _sum0("refund_count").alias("refund_count"),
        F.count_distinct(F.when(~is_order, F.col("user_id"))).alias("refund_users"),
    )
    labels = ["order_count", "order_users", "refund_count", "refund_users"]
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("type"), F.col(n).cast("bigint").alias("value")) for n in labels
    ])).alias("kv")
    return agg.select(*by, rows).select(*by, "kv.type", "kv.value")


def _province(province: DataFrame, day, measure: str, cast: str) -> DataFrame:
    rows, by = _scope(province, day)
    return rows.groupBy(*by, "province_id", "province_name").agg(F.sum(measure).cast(cast).alias(measure))


def province_order_count(province: DataFrame, day=None) -> DataFrame:
    return _province(province, day, "order_count", "bigint")


def province_order_amount(province: DataFrame, day=None) -> DataFrame:
    return _province(province, day, "order_amount", "decimal(38,2)")


def _subsidy(orders: DataFrame, day, reduce_col: str, out: str, rate: str) -> DataFrame:
    rows, by = _scope(orders, day)
    return rows.groupBy("dt").agg(
        F.sum(reduce_col).cast("double").alias(out),
        F.sum("order_origin_total_amount").cast("double").alias("origin_total_amount"),
    ).select(
        *by, out, "origin_total_amount",
        F.when(F.col("origin_total_amount") != 0, F.col(out) / F.col("origin_total_amount")).alias(rate),
    )


def activity_subsidy(orders: DataFrame, day=None) -> DataFrame:
    return _subsidy(orders, day, "order_activity_reduce_amount", "activity_reduce_amount", "activity_subsidy_rate")


def coupon_subsidy(orders: DataFrame, day=None) -> DataFrame:
    return _subsidy(orders, day, "order_coupon_reduce_amount", "coupon_reduce_amount", "coupon_subsidy_rate")


# Commodity ------------------------------------------------------------------

def _aligned(spu: DataFrame, refund: DataFrame, day, keys: list[str], names: list[str]) -> DataFrame:
    """Order and refund measures aligned on ``keys`` (null keys together).

    Both sides are stacked and aggregated once by key, which is the full
    outer alignment without a join: each side's measures are taken from its
    own rows, and the names from the row with the latest ``stt`` on either
    side (ties by greater name).
    """
    if day == ALL_DAYS:
        s, r, by = spu, refund, ["dt"]
    else:
        d = day_value(spu, day)
        s, r, by = spu.where(F.col("dt") == d), refund.where(F.col("dt") == d), []
    gk = [*by, *keys]
    orders = s.select(
        "stt", *gk, *names, F.lit(True).alias("_order"), "user_id", "order_count", "order_amount",
        F.lit(None).cast("bigint").alias("refund_count"),
    )
    refunds = r.select(
        "stt", *gk, *names, F.lit(False).alias("_order"), "user_id",
        F.lit(None).cast("bigint").alias("order_count"), F.lit(None).cast("decimal(38,2)").alias("order_amount"),
        "refund_count",
    )
    is_order = F.col("_order")
    out = orders.unionByName(refunds).groupBy(*gk).agg(
        F.max_by(F.struct(*names), F.struct("stt", *names)).alias("_n"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.count_distinct(F.when(is_order, F.col("user_id"))).alias("uu_count"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount"),
        F.coalesce(F.sum("refund_count"), F.lit(0)).cast("bigint").alias("refund_count"),
        F.count_distinct(F.when(~is_order, F.col("user_id"))).alias("refund_uu_count"),
    )
    return out.select(
        *gk, *[F.col(f"_n.{n}").alias(n) for n in names],
        "order_count", "uu_count", "order_amount", "refund_count", "refund_uu_count",
    )


def brand_stats(spu: DataFrame, refund: DataFrame, day=None) -> DataFrame:
    return _aligned(spu, refund, day, ["trademark_id"], ["trademark_name"])


def category_stats(spu: DataFrame, refund: DataFrame, day=None) -> DataFrame:
    return _aligned(
        spu, refund, day, ["category1_id", "category2_id", "category3_id"],
        ["category1_name", "category2_name", "category3_name"],
    )


def brand_order_amount(spu: DataFrame, day=None) -> DataFrame:
    rows, by = _scope(spu, day)
    return rows.groupBy(*by, "trademark_id", "trademark_name").agg(
        F.sum("order_amount").cast("decimal(38,2)").alias("order_amount")
    )


def spu_stats(spu: DataFrame, day=None) -> DataFrame:
    rows, by = _scope(spu, day)
    return rows.groupBy(*by, "spu_id", "spu_name").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.count_distinct("user_id").alias("uu_count"),
        F.sum("order_amount").cast("decimal(38,2)").alias("order_amount"),
    )
