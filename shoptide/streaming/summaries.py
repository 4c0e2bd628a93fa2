"""Further 10-second summaries as Structured Streaming queries.

Each reads a stream of its fact or detail rows, drops re-sent rows within
the event-time watermark where a key exists, and appends each window once
the watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.summaries import KEYWORD_SOURCE, SKU_ATTRS
from shoptide.streaming.users import flag_windows, user_day_flags

WINDOW = "10 seconds"


def _stamped(agg: DataFrame, *cols: str) -> DataFrame:
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), F.to_date("w.start").alias("dt"), *cols)


def keyword_window_stream(tokens: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Keyword occurrences per window from a stream of search tokens."""
    agg = tokens.withWatermark("ts", delay).groupBy(F.window("ts", WINDOW).alias("w"), "keyword").agg(
        F.count(F.lit(1)).alias("keyword_count")
    )
    return _stamped(agg, F.lit(KEYWORD_SOURCE).alias("source"), "keyword", "keyword_count")


def cart_add_uu_window_stream(cart_adds: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Users adding to cart for the first time that day, per window."""
    timed = cart_adds.where(F.col("add_time").isNotNull()).withWatermark("add_time", delay)
    flags = user_day_flags(timed, "user_id", "add_time", "msg_offset").withWatermark("ts", delay)
    return flag_windows(flags, "cart_add_uu_ct", "_new").drop("_new").where(F.col("cart_add_uu_ct") > 0)


def refund_window_stream(refunds: DataFrame, skus: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Refund rows per user, brand and category path per window; re-sent
    refunds are dropped within the watermark, dimensions are joined from the
    current (static) SKU table."""
    first = refunds.where(F.col("create_time").isNotNull()).withWatermark("create_time", delay)
    first = first.dropDuplicatesWithinWatermark(["refund_id"])
    dims = skus.select("sku_id", *[F.col(src).alias(dst) for src, dst in SKU_ATTRS])
    keys = ["user_id", *[dst for _, dst in SKU_ATTRS]]
    agg = first.join(dims, "sku_id", "left").groupBy(F.window("create_time", WINDOW).alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("refund_count")
    )
    return _stamped(agg, *keys, "refund_count")


def register_window_stream(registrations: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Registrations per window of the change time; re-sent inserts dropped."""
    rows = registrations.where(F.col("register_ts").isNotNull()).withWatermark("register_ts", delay)
    rows = rows.dropDuplicatesWithinWatermark(["user_id", "register_ts"])
    agg = rows.groupBy(F.window("register_ts", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("register_ct"))
    return _stamped(agg, "register_ct")


PAGE_KEY_SEP = "\u0001"


def home_detail_window_stream(pages: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Daily-first home and product-detail visitors per window: the day flag
    is kept per (device, page) — the state key joins the two."""
    rows = pages.where(F.col("page.page_id").isin("home", "good_detail")).select(
        F.concat_ws(PAGE_KEY_SEP, "mid", F.col("page.page_id")).alias("key"), "ts", "msg_offset"
    ).withWatermark("ts", delay)
    flags = user_day_flags(rows, "key", "ts", "msg_offset").withWatermark("ts", delay)
    page_id = F.substring_index(F.col("user_id"), PAGE_KEY_SEP, -1)
    agg = flags.where(F.col("unique") == 1).groupBy(F.window("ts", WINDOW).alias("w")).agg(
        F.count_if(page_id == "home").alias("home_uv_ct"),
        F.count_if(page_id == "good_detail").alias("good_detail_uv_ct"),
    )
    return _stamped(agg, "home_uv_ct", "good_detail_uv_ct")


def spu_window_stream(lines: DataFrame, skus: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Distinct orders and amount per user, brand, category path and product
    per window, from a stream of placed order lines (one per line)."""
    timed = lines.where(F.col("order_create_time").isNotNull()).withWatermark("order_create_time", delay)
    timed = timed.dropDuplicatesWithinWatermark(["order_detail_id"])
    dims = skus.select("sku_id", *[F.col(src).alias(dst) for src, dst in SKU_ATTRS], "spu_id", "spu_name")
    keys = ["user_id", *[dst for _, dst in SKU_ATTRS], "spu_id", "spu_name"]
    agg = timed.join(dims, "sku_id", "left").groupBy(F.window("order_create_time", WINDOW).alias("w"), *keys).agg(
        F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"),
        F.sum("split_total_amount").cast("decimal(38,2)").alias("order_amount"),
    )
    return _stamped(agg, *keys, "order_count", "order_amount")
