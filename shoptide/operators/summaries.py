"""Ten-second event-time window summaries (the summary layer).

Every summary is ``groupBy(stt, keys)`` over rows stamped with their
tumbling window.  Inputs that carry flags ("first of the day", "bounce")
arrive as separate aggregated streams and are unioned before one final sum,
so each branch is partially aggregated before any shuffle.  A window with no
input row yields no summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.time import WINDOW_MS, window_end, window_start
from shoptide.operators.dimensions import union_all
from shoptide.operators.stateful import day_and_ever_firsts

KEYWORD_SOURCE = "SEARCH"
CHANNEL_SCHEMA = (
    "stt timestamp, edt timestamp, dt date, vc string, ch string, ar string, is_new string, "
    "uv_ct bigint, sv_ct bigint, pv_ct bigint, dur_sum bigint, uj_ct bigint"
)
CHANNEL_KEYS = ["vc", "ch", "ar", "is_new"]
SKU_ATTRS = [
    ("tm_id", "trademark_id"), ("tm_name", "trademark_name"),
    ("category1_id", "category1_id"), ("category1_name", "category1_name"),
    ("category2_id", "category2_id"), ("category2_name", "category2_name"),
    ("category3_id", "category3_id"), ("category3_name", "category3_name"),
]


def stamp(df: DataFrame, ts: str, size_ms: int = WINDOW_MS) -> DataFrame:
    return df.withColumn("stt", window_start(ts, size_ms))


def finish(df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``edt`` and ``dt`` after aggregation and put them after ``stt``."""
    rest = [c for c in df.columns if c != "stt"]
    return df.select("stt", window_end("stt", size_ms).alias("edt"), F.to_date("stt").alias("dt"), *rest)


def keyword_windows(tokens: DataFrame) -> DataFrame:
    """Token occurrences per window and keyword, with source ``SEARCH``."""
    agg = stamp(tokens, "ts").groupBy("stt", "keyword").agg(F.count(F.lit(1)).alias("keyword_count"))
    return finish(agg).select(
        "stt", "edt", "dt", F.lit(KEYWORD_SOURCE).alias("source"), "keyword", "keyword_count"
    )


def channel_windows(pages: DataFrame, visitors: DataFrame, bounces: DataFrame) -> DataFrame:
    """Views, sessions, duration, unique visitors and bounces per window and
    ``(vc, ch, ar, is_new)``."""
    zero = F.lit(0).cast("bigint")
    pv = stamp(
        pages.select(
            "ts", F.col("common.vc").alias("vc"), F.col("common.ch").alias("ch"),
            F.col("common.ar").alias("ar"), "is_new", "is_entry",
            F.coalesce(F.col("page.during_time"), F.lit(0)).alias("dur"),
        ),
        "ts",
    ).groupBy("stt", *CHANNEL_KEYS).agg(
        F.count(F.lit(1)).alias("pv_ct"),
        F.count_if(F.col("is_entry")).alias("sv_ct"),
        F.sum("dur").cast("bigint").alias("dur_sum"),
    ).withColumn("uv_ct", zero).withColumn("uj_ct", zero)
    uv = stamp(visitors, "ts").groupBy("stt", *CHANNEL_KEYS).agg(F.count(F.lit(1)).alias("uv_ct"))
    uj = stamp(bounces, "ts").groupBy("stt", *CHANNEL_KEYS).agg(F.count(F.lit(1)).alias("uj_ct"))
    measures = ["uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct"]
    filled = [
        f.select("stt", *CHANNEL_KEYS, *[(F.col(m) if m in f.columns else zero).alias(m) for m in measures])
        for f in (pv, uv, uj)
    ]
    total = union_all(filled).groupBy("stt", *CHANNEL_KEYS).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures]
    )
    return finish(total)


HOME_DETAIL_PAGES = ("home", "good_detail")


def home_detail_windows(pages: DataFrame) -> DataFrame:
    """Daily-first home and good_detail visitors per window; repeated messages change nothing."""
    rows = pages.where(F.col("page.page_id").isin(*HOME_DETAIL_PAGES)).select(
        "mid", "ts", "ts_ms", "msg_offset", F.col("page.page_id").alias("page_id"),
        F.to_date("ts").alias("day"),
    )
    firsts = rows.groupBy("mid", "page_id", "day").agg(
        F.min(F.struct("ts_ms", "msg_offset", "ts")).alias("f")
    ).select("page_id", F.col("f.ts").alias("ts"))
    agg = stamp(firsts, "ts").groupBy("stt").agg(
        F.count_if(F.col("page_id") == "home").alias("home_uv_ct"),
        F.count_if(F.col("page_id") == "good_detail").alias("good_detail_uv_ct"),
    )
    return finish(agg)


def login_windows(logins: DataFrame) -> DataFrame:
    agg = stamp(logins, "ts").groupBy("stt").agg(
        F.sum("back").cast("bigint").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")
    )
    return finish(agg)


def register_windows(registrations: DataFrame) -> DataFrame:
    agg = stamp(registrations.where(F.col("register_ts").isNotNull()), "register_ts").groupBy("stt").agg(
        F.count(F.lit(1)).alias("register_ct")
    )
    return finish(agg)


def cart_add_uu_windows(cart_adds: DataFrame) -> DataFrame:
    rows = cart_adds.where(F.col("add_time").isNotNull()).withColumn("day", F.to_date("add_time"))
    firsts = rows.groupBy("user_id", "day").agg(F.min(F.struct("add_time", "msg_offset")).alias("f")).select(
        F.col("f.add_time").alias("ts")
    )
    agg = stamp(firsts, "ts").groupBy("stt").agg(F.count(F.lit(1)).alias("cart_add_uu_ct"))
    return finish(agg)


def first_payment_lines(payments: DataFrame) -> DataFrame:
    """First payment row per order line by callback time, then message."""
    pick = F.min_by(F.struct(*payments.columns), F.struct("callback_time", "msg_offset"))
    return payments.groupBy("order_detail_id").agg(pick.alias("p")).select("p.*").drop("msg_offset")


def payment_windows(payments: DataFrame) -> DataFrame:
    lines = first_payment_lines(payments)
    flags = day_and_ever_firsts(lines, "user_id", "callback_time", "order_detail_id")
    agg = stamp(flags, "ts").groupBy("stt").agg(
        F.sum("unique").cast("bigint").alias("payment_suc_unique_user_count"),
        F.sum("new").cast("bigint").alias("payment_new_user_count"),
    )
    return finish(agg)


ORDER_SCHEMA = (
    "stt timestamp, edt timestamp, dt date, order_unique_user_count bigint, order_new_user_count bigint, "
    "order_activity_reduce_amount decimal(38,2), order_coupon_reduce_amount decimal(38,2), "
    "order_origin_total_amount decimal(38,2)"
)


def order_windows(lines: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Ordering users (daily-unique, first-ever) and amounts per window.

    ``firsts`` gives the users' first orders (``ts, unique, new``) where they depend on
    more than ``lines``.
    """
    if firsts is None:
        firsts = day_and_ever_firsts(lines, "user_id", "order_create_time", "order_detail_id")
    money = "decimal(38,2)"
    amounts = lines.where(F.col("order_create_time").isNotNull()).select(
        F.col("order_create_time").alias("ts"),
        F.lit(0).alias("unique"), F.lit(0).alias("new"),
        F.coalesce("split_activity_amount", F.lit(0)).cast(money).alias("act"),
        F.coalesce("split_coupon_amount", F.lit(0)).cast(money).alias("cpn"),
        F.coalesce("split_original_amount", F.lit(0)).cast(money).alias("orig"),
    )
    zero = F.lit(0).cast(money)
    flags = firsts.select(
        "ts", "unique", "new", zero.alias("act"), zero.alias("cpn"), zero.alias("orig")
    )
    agg = stamp(amounts.unionByName(flags), "ts").groupBy("stt").agg(
        F.sum("unique").cast("bigint").alias("order_unique_user_count"),
        F.sum("new").cast("bigint").alias("order_new_user_count"),
        F.sum("act").cast(money).alias("order_activity_reduce_amount"),
        F.sum("cpn").cast(money).alias("order_coupon_reduce_amount"),
        F.sum("orig").cast(money).alias("order_origin_total_amount"),
    )
    return finish(agg)


def province_windows(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Distinct orders and amount per window and province; the name is added
    after aggregation ('' when the province has no dimension row)."""
    agg = stamp(lines.where(F.col("order_create_time").isNotNull()), "order_create_time").groupBy(
        "stt", "province_id"
    ).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("split_total_amount").cast("decimal(38,2)").alias("order_amount"),
    )
    named = agg.join(provinces, "province_id", "left").withColumn(
        "province_name", F.coalesce("province_name", F.lit(""))
    )
    return finish(named.select("stt", "province_id", "province_name", "order_count", "order_amount"))


def _enrich(rows: DataFrame, skus: DataFrame, with_spu: bool) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in SKU_ATTRS]
    if with_spu:
        cols += [F.col("spu_id"), F.col("spu_name")]
    dims = skus.select("sku_id", *cols)
    return rows.join(dims, "sku_id", "left")


SPU_KEYS = [dst for _, dst in SKU_ATTRS]


def spu_windows(lines: DataFrame, skus: DataFrame) -> DataFrame:
    rows = _enrich(lines.where(F.col("order_create_time").isNotNull()), skus, True)
    keys = ["user_id", "trademark_id", "trademark_name", "category1_id", "category1_name",
            "category2_id", "category2_name", "category3_id", "category3_name", "spu_id", "spu_name"]
    agg = stamp(rows, "order_create_time").groupBy("stt", *keys).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("split_total_amount").cast("decimal(38,2)").alias("order_amount"),
    )
    return finish(agg)


def first_refunds(refunds: DataFrame) -> DataFrame:
    """First row per refund id (re-sent inserts count once)."""
    pick = F.min_by(F.struct(*refunds.columns), F.struct("create_time", "msg_offset"))
    return refunds.groupBy("refund_id").agg(pick.alias("r")).select("r.*").drop("msg_offset")


def refund_windows(refunds: DataFrame, skus: DataFrame) -> DataFrame:
    rows = _enrich(first_refunds(refunds).where(F.col("create_time").isNotNull()), skus, False)
    keys = ["user_id", "trademark_id", "trademark_name", "category1_id", "category1_name",
            "category2_id", "category2_name", "category3_id", "category3_name"]
    agg = stamp(rows, "create_time").groupBy("stt", *keys).agg(F.count(F.lit(1)).alias("refund_count"))
    return finish(agg)
