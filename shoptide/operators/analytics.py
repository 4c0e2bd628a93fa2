"""Analytics over the warehouse layers beyond the fixed dashboards.

Daily breakdowns of the split log streams, visits, navigation paths,
keyword rankings, data quality, order conversion, coupon lifecycles,
per-SKU interaction totals, retention, behaviour-to-cart matching, late
data, approximate dashboards and identity groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.time import text_to_ts, window_end, window_start
from shoptide.operators.dimensions import union_all
from shoptide.operators.stateful import with_next
from shoptide.operators.joins import interval_join
from shoptide.sources import changes as chg
from shoptide.sources.logs import log_validity

# -- log streams per day -----------------------------------------------------


def action_daily(actions: DataFrame) -> DataFrame:
    """Actions per day (of the parent page) and action id."""
    return actions.groupBy(F.to_date("ts").alias("dt"), "action_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(F.col("common.mid")).alias("devices"),
        F.count_distinct("item").alias("items"),
    )


def display_item_daily(displays: DataFrame) -> DataFrame:
    return displays.groupBy(F.to_date("ts").alias("dt"), "item", "display_type").agg(
        F.count(F.lit(1)).alias("displays"),
        F.count_distinct(F.col("common.mid")).alias("devices"),
    )


def app_start_daily(starts: DataFrame) -> DataFrame:
    return starts.groupBy(
        F.to_date("ts").alias("dt"), F.col("common.ch").alias("ch"), F.col("common.vc").alias("vc")
    ).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_distinct("mid").alias("devices"),
        F.count_if("has_err").alias("failed"),
        F.avg(F.col("start.loading_time").cast("double")).alias("avg_loading_ms"),
    )


def error_rate_by_version(records: DataFrame) -> DataFrame:
    agg = records.groupBy(F.to_date("ts").alias("dt"), F.col("common.vc").alias("vc")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("has_err").alias("errors"),
        F.count_distinct(F.col("err.error_code")).alias("distinct_error_codes"),
    )
    return agg.select(
        "dt", "vc", "records", "errors",
        (F.col("errors").cast("double") / F.col("records").cast("double")).alias("error_rate"),
        "distinct_error_codes",
    )


def page_transition_daily(pages: DataFrame) -> DataFrame:
    return pages.groupBy(
        F.to_date("ts").alias("dt"),
        F.col("page.last_page_id").alias("last_page_id"),
        F.col("page.page_id").alias("page_id"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("mid").alias("devices"))


# -- visits ------------------------------------------------------------------

SESSION_BUCKET_MS = 60_000


def session_pages(pages: DataFrame, bucket_ms: int = SESSION_BUCKET_MS) -> DataFrame:
    """Page records with ``session``: the ``(ts_ms, msg_offset)`` of the latest
    entry of the device at or before the page (records before a device's
    first entry are dropped).

    The latest entry is found within (device, time bucket) windows and
    carried into a bucket from earlier buckets through a per-bucket table
    (one row per active device-bucket), so a device with a huge history is
    spread over many tasks.
    """
    key = F.struct("ts_ms", "msg_offset")
    rows = pages.select(
        "mid", "ts", "ts_ms", "msg_offset", "is_entry", "uid",
        F.col("page.page_id").alias("page_id"),
        F.coalesce(F.col("page.during_time"), F.lit(0)).alias("dur"),
        F.floor(F.col("ts_ms") / F.lit(bucket_ms)).alias("bucket"),
    )
    entry_key = F.when(F.col("is_entry"), key)
    per_bucket = rows.groupBy("mid", "bucket").agg(F.max(entry_key).alias("last_entry"))
    prior = Window.partitionBy("mid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("mid", "bucket", F.max("last_entry").over(prior).alias("carry_in"))
    upto = Window.partitionBy("mid", "bucket").orderBy("ts_ms", "msg_offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    located = rows.withColumn("cur", F.max(entry_key).over(upto)).join(carry, ["mid", "bucket"], "inner")
    return located.withColumn("session", F.coalesce("cur", "carry_in")).where(F.col("session").isNotNull())


def sessions(pages: DataFrame, bucket_ms: int = SESSION_BUCKET_MS) -> DataFrame:
    """One row per visit: every entry page starts a visit of its device that
    runs until the device's next entry; inactivity never splits a visit."""
    key = F.struct("ts_ms", "msg_offset")
    return session_pages(pages, bucket_ms).groupBy("mid", "session").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("dur").cast("bigint").alias("dur_sum"),
        F.max("ts").alias("end_ts"),
        F.min_by("page_id", key).alias("first_page"),
        F.max_by("page_id", key).alias("last_page"),
        F.min_by("uid", F.when(F.col("uid").isNotNull(), key)).alias("uid"),
    ).select(
        "mid",
        F.col("session.msg_offset").alias("session_offset"),
        F.timestamp_millis(F.col("session.ts_ms")).alias("start_ts"),
        "end_ts", "pages", "dur_sum", "first_page", "last_page", "uid",
    )


FUNNEL_PAGES = ("good_detail", "cart", "trade", "payment")


def session_funnel(pages: DataFrame) -> DataFrame:
    """Per UTC day of the visit's start: visits, and visits that reached the
    product-detail, cart, trade and payment pages (in any order)."""
    per_visit = session_pages(pages).groupBy("mid", "session").agg(
        *[F.max(F.col("page_id") == p).alias(p) for p in FUNNEL_PAGES]
    )
    day = F.to_date(F.timestamp_millis(F.col("session.ts_ms"))).alias("dt")
    agg = per_visit.groupBy(day).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.coalesce(F.col(p), F.lit(False))).alias(f"{p}_sessions") for p in FUNNEL_PAGES],
    )
    return agg.withColumn("payment_rate", F.col("payment_sessions").cast("double") / F.col("sessions").cast("double"))


# -- keywords ----------------------------------------------------------------


def top_keywords_daily(tokens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched keywords per day, ties by keyword.

    The rank filter over a per-day window is planned with a group limit
    before the shuffle, so each day moves at most ``k`` rows per task.
    """
    counts = tokens.groupBy(F.to_date("ts").alias("dt"), "keyword").agg(F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("dt").orderBy(F.desc("searches"), F.asc("keyword"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "dt", F.col("rank").cast("int").alias("rank"), "keyword", "searches"
    )


# -- data quality ------------------------------------------------------------


def _quality(raw: DataFrame, kept: DataFrame, topic: str, good: str) -> DataFrame:
    """Per arrival day: messages, null values, invalid ones and repeats.

    ``raw`` is the topic with a per-message ``good`` flag (decided map-side,
    no shuffle); ``kept`` is the de-duplicated topic, one row per distinct
    value with the arrival time of its lowest-offset copy and ``present``
    (the value was not null), as the ingest layer already stores it.  A day's repeats are its non-null messages
    minus the distinct values first seen that day, so no second shuffle of
    the raw values is needed.
    """
    day = F.to_date("arrival_ts").alias("dt")
    per_day = raw.groupBy(day).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(~F.col(good)).alias("invalid"),
    )
    firsts = kept.where(F.col("present")).groupBy(day).agg(F.count(F.lit(1)).alias("firsts"))
    out = per_day.join(firsts, "dt", "left")
    repeats = F.col("messages") - F.col("null_values") - F.coalesce("firsts", F.lit(0))
    return out.select(
        F.lit(topic).alias("topic"), "dt", "messages", "null_values", "invalid",
        repeats.cast("bigint").alias("repeats"),
    )


def dirty_message_report(app_log: DataFrame, log_kept: DataFrame, db_changes: DataFrame,
                         changes_kept: DataFrame) -> DataFrame:
    """Quarantined and repeated messages per topic and UTC day of arrival.

    ``log_kept`` and ``changes_kept`` are the de-duplicated topics with
    ``arrival_ts`` and ``present`` per kept message.
    """
    log_raw = log_validity(app_log, ("arrival_ts", "value")).select("arrival_ts", "value", F.col("valid").alias("good"))
    change_raw = chg.parse_changes(db_changes, chg.CHANGES, ("arrival_ts",)).select(
        "arrival_ts", "value", F.col("ok").alias("good"))
    return _quality(log_raw, log_kept, "log", "good").unionByName(
        _quality(change_raw, changes_kept, "changes", "good"))


# -- orders, coupons, products, users ---------------------------------------


def order_payment_conversion(changes: DataFrame) -> DataFrame:
    """Per day of order creation: placed, paid, cancelled, refunding orders."""
    rows = chg.table_changes(changes.where(F.col("source") == chg.CHANGES), "order_info", ["insert", "update"])
    status = F.col("data").getItem("order_status")
    ins = F.col("type") == "insert"
    per_order = rows.groupBy(F.col("data").getItem("id").alias("order_id")).agg(
        F.min_by(F.to_date(text_to_ts(F.col("data").getItem("create_time"))),
                 F.when(ins, F.struct("ts", "msg_offset"))).alias("dt"),
        F.max(ins).alias("placed"),
        F.max(status == "1002").alias("paid"),
        F.max(status == "1003").alias("cancelled"),
        F.max(status == "1005").alias("refunding"),
    ).where(F.col("placed"))
    agg = per_order.groupBy("dt").agg(
        F.count(F.lit(1)).alias("placed"),
        F.count_if(F.coalesce("paid", F.lit(False))).alias("paid"),
        F.count_if(F.coalesce("cancelled", F.lit(False))).alias("cancelled"),
        F.count_if(F.coalesce("refunding", F.lit(False))).alias("refunding"),
    )
    return agg.select("dt", "placed", "paid", "cancelled", "refunding",
                      (F.col("paid").cast("double") / F.col("placed").cast("double")).alias("conversion"))


def coupon_lifecycle(gets: DataFrame, orders: DataFrame, pays: DataFrame) -> DataFrame:
    """One row per received coupon: received, applied to an order, paid with."""
    got = gets.groupBy("coupon_use_id").agg(
        F.min_by(F.struct("coupon_id", "user_id", "get_time"), F.struct("get_time", "coupon_id")).alias("g")
    ).select("coupon_use_id", "g.*")
    used = orders.where(F.col("order_time").isNotNull()).groupBy("coupon_use_id").agg(
        F.min_by(F.struct("order_time", "order_id"), F.struct("order_time", "msg_offset")).alias("o")
    ).select("coupon_use_id", "o.order_time", "o.order_id")
    paid = pays.groupBy("coupon_use_id").agg(F.min("payment_time").alias("payment_time"))
    out = got.join(used, "coupon_use_id", "left").join(paid, "coupon_use_id", "left")
    hours = (F.unix_millis("payment_time") - F.unix_millis("get_time")).cast("double") / F.lit(3_600_000.0)
    return out.select(
        "coupon_use_id", "coupon_id", "user_id", "get_time", "order_time", "order_id", "payment_time",
        hours.alias("hours_to_use"),
    )


def sku_interaction_summary(cart_adds: DataFrame, favors: DataFrame, placed: DataFrame,
                            refunds: DataFrame, comments: DataFrame) -> DataFrame:
    """Per SKU over the whole data: carts, favourites, lines, refunds, reviews."""
    measures = ["cart_qty", "favors", "lines", "units", "refunds", "good", "neutral", "bad", "other_comments"]
    one = F.lit(1).cast("bigint")
    code = F.col("appraise_code")
    parts = [
        cart_adds.select("sku_id", F.col("sku_num").cast("bigint").alias("cart_qty")),
        favors.select("sku_id", one.alias("favors")),
        placed.select("sku_id", one.alias("lines"), F.col("sku_num").cast("bigint").alias("units")),
        refunds.select("sku_id", one.alias("refunds")),
        comments.select(
            "sku_id",
            F.when(code == "1201", 1).otherwise(0).cast("bigint").alias("good"),
            F.when(code == "1202", 1).otherwise(0).cast("bigint").alias("neutral"),
            F.when(code == "1203", 1).otherwise(0).cast("bigint").alias("bad"),
            F.when(code.isin("1201", "1202", "1203"), 0).otherwise(1).cast("bigint").alias("other_comments"),
        ),
    ]
    full = union_all(parts)
    return full.groupBy("sku_id").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def registration_to_first_order(registrations: DataFrame, placed: DataFrame) -> DataFrame:
    users = registrations.groupBy("user_id").agg(F.min("create_time").alias("register_time"))
    firsts = placed.groupBy("user_id").agg(
        F.min("order_create_time").alias("first_order_time"),
        F.count_distinct("order_id").alias("orders"),
    )
    out = users.join(firsts, "user_id", "left")
    return out.select(
        "user_id", "register_time", "first_order_time",
        F.datediff(F.to_date("first_order_time"), F.to_date("register_time")).cast("int").alias("days_to_first_order"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def retention_cohort(logins: DataFrame, days: int = 14) -> DataFrame:
    """Of users first seen logged in on a day, those logging in N days later."""
    cohort = logins.groupBy("uid").agg(F.min("dt").alias("cohort_dt"))
    sizes = cohort.groupBy("cohort_dt").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.select("cohort_dt", "cohort_users", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_n"))
    seen = (
        logins.join(cohort, "uid")
        .select("cohort_dt", F.datediff("dt", "cohort_dt").alias("day_n"), "uid")
        .where(F.col("day_n").between(0, days))
        .groupBy("cohort_dt", "day_n").agg(F.count_distinct("uid").alias("retained"))
    )
    out = grid.join(seen, ["cohort_dt", "day_n"], "left")
    return out.select(
        "cohort_dt", F.col("day_n").cast("int").alias("day_n"), "cohort_users",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce("retained", F.lit(0)).cast("double") / F.col("cohort_users").cast("double")).alias("rate"),
    )


def page_cart_interval_match(pages: DataFrame, cart_adds: DataFrame, within_ms: int = 5_000) -> DataFrame:
    """Product-detail views and cart additions of the same user within
    ``within_ms`` either side, bounds included (a bucketed interval join)."""
    left = pages.where((F.col("page.page_id") == "good_detail") & F.col("uid").isNotNull()).select(
        F.col("msg_offset").alias("page_offset"), "uid", "ts", F.col("page.item").alias("page_sku"),
    )
    right = cart_adds.where(F.col("add_time").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("msg_offset").alias("cart_offset"), F.col("user_id").cast("string").alias("user_id"),
        "add_time", F.col("sku_id").alias("cart_sku"),
    )
    pairs = interval_join(left, right, "uid", "user_id", "ts", "add_time", -within_ms, within_ms)
    return pairs.select(
        "page_offset", "cart_offset", "uid", "page_sku", "cart_sku",
        (F.unix_millis("add_time") - F.unix_millis("ts")).alias("gap_ms"),
    )


# -- late data -----------------------------------------------------------------

AUDIT_BLOCK = 1 << 20


def watermark_before(records: DataFrame, delay_ms: int, block: int = AUDIT_BLOCK,
                     carry_ms: int | None = None) -> DataFrame:
    """Each record's watermark in topic order: the greatest ``ts`` among
    records with a smaller offset (and ``carry_ms``, the greatest ``ts`` seen
    before these records, if any), minus ``delay_ms``.

    A prefix maximum over the whole topic, computed in two levels: per block
    of offsets (one row per block, ordered in a small single-partition
    window) and within each block (one window partition per block).
    """
    rows = records.withColumn("block", F.floor(F.col("msg_offset") / F.lit(block)))
    blocks = rows.groupBy("block").agg(F.max("ts_ms").alias("block_max"))
    carry = blocks.select(
        "block",
        F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"),
    )
    inner = Window.partitionBy("block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = rows.withColumn("prev_in_block", F.max("ts_ms").over(inner)).join(carry, "block", "inner")
    prev = F.greatest("prev_in_block", "carry", F.lit(carry_ms).cast("bigint"))
    return with_prev.withColumn("wm_ms", prev - F.lit(delay_ms)).drop("block", "prev_in_block", "carry")


def late_records(records: DataFrame, delay_ms: int = 2_000, size_ms: int = 10_000) -> DataFrame:
    """Records whose window had closed under the watermark when they arrived."""
    wm = watermark_before(records, delay_ms)
    edt_ms = F.unix_millis(window_end(window_start("ts", size_ms), size_ms))
    late = wm.where(F.col("wm_ms").isNotNull() & (edt_ms <= F.col("wm_ms")))
    return late.select(
        "msg_offset", "mid", "ts", F.timestamp_millis("wm_ms").alias("watermark"),
        (F.col("wm_ms") - F.col("ts_ms")).alias("lag_ms"),
    )


# -- approximate dashboards --------------------------------------------------


def channel_uv_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per day and channel (HyperLogLog++)."""
    return records.groupBy(F.to_date("ts").alias("dt"), F.col("common.ch").alias("ch")).agg(
        F.approx_count_distinct("mid", rsd).alias("devices_est"),
        F.count(F.lit(1)).alias("records"),
    )


def order_amount_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order totals per day and
    province (rank error about ``1/accuracy``)."""
    rows = chg.table_changes(changes.where(F.col("source") == chg.CHANGES), "order_info", ["insert"]).select(
        F.to_date(text_to_ts(F.col("data").getItem("create_time"))).alias("dt"),
        F.col("data").getItem("province_id").alias("province_id"),
        F.col("data").getItem("total_amount").try_cast("double").alias("amount"),
    )
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return rows.groupBy("dt", "province_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "dt", "province_id", "orders",
        *[F.col("q").getItem(i).alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))],
    )


# -- refunds and payments by type --------------------------------------------


def refund_reason_daily(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy("date_id", "refund_type_code", "refund_reason_type_code").agg(
        F.max("refund_type_name").alias("refund_type_name"),
        F.max("refund_reason_type_name").alias("refund_reason_type_name"),
        F.count(F.lit(1)).alias("refunds"),
        F.coalesce(F.sum("refund_num"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("refund_amount").cast("decimal(38,2)").alias("amount"),
    ).select("date_id", "refund_type_code", "refund_type_name", "refund_reason_type_code",
             "refund_reason_type_name", "refunds", "units", "amount")


def payment_type_daily(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.to_date("callback_time").alias("dt"), "payment_type_code").agg(
        F.max("payment_type_name").alias("payment_type_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.sum("split_payment_amount").cast("decimal(38,2)").alias("amount"),
    ).select("dt", "payment_type_code", "payment_type_name", "lines", "orders", "users", "amount")


def province_refund_rate(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per province and UTC day: order lines placed, refunds requested, and
    refunds per placed line (null without lines)."""
    placed = lines.select("province_id", F.to_date("order_create_time").alias("dt"),
                          F.lit(1).alias("line"), F.lit(0).alias("refund"))
    asked = refunds.select("province_id", F.col("date_id").alias("dt"), F.lit(0).alias("line"), F.lit(1).alias("refund"))
    agg = placed.unionByName(asked).where(F.col("dt").isNotNull()).groupBy("dt", "province_id").agg(
        F.sum("line").cast("bigint").alias("lines"), F.sum("refund").cast("bigint").alias("refunds")
    )
    return agg.withColumn(
        "refund_rate", F.when(F.col("lines") > 0, F.col("refunds").cast("double") / F.col("lines").cast("double"))
    )


DAY_MS = 86_400_000


def searches_followed_by(search_pages: DataFrame, events: DataFrame, user: str, time: str,
                         within_ms: int) -> DataFrame:
    """Per search page view: ``followed`` when the same user has an event at
    or after the search and at most ``within_ms`` later.

    Each user's searches and events are bucketed by ``within_ms``; within a
    bucket a window finds the first event at or after each search, and the
    next bucket's first event (one row per user and bucket) covers the rest.
    No search is paired with every event of its user.
    """
    s = search_pages.where(F.col("uid").isNotNull()).select(
        "msg_offset", F.col("uid").alias("user"), "ts_ms", F.lit(0).alias("kind")
    )
    o = events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).select(
        F.lit(None).cast("bigint").alias("msg_offset"), F.col(user).cast("string").alias("user"),
        F.unix_millis(time).alias("ts_ms"), F.lit(1).alias("kind"),
    )
    both = s.unionByName(o).withColumn("bucket", F.floor(F.col("ts_ms") / F.lit(within_ms)))
    # Latest first, so that the minimum runs along instead of being taken anew for each row.
    after = Window.partitionBy("user", "bucket").orderBy(F.desc("ts_ms"), F.desc("kind")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    located = both.withColumn("next_event", F.min(F.when(F.col("kind") == 1, F.col("ts_ms"))).over(after))
    firsts = o.withColumn("bucket", F.floor(F.col("ts_ms") / F.lit(within_ms)) - 1).groupBy("user", "bucket").agg(
        F.min("ts_ms").alias("next_bucket_event")
    )
    searches = located.where(F.col("kind") == 0).join(firsts, ["user", "bucket"], "left")
    nxt = F.coalesce("next_event", "next_bucket_event")
    return searches.select(
        "msg_offset", (nxt.isNotNull() & (nxt - F.col("ts_ms") <= F.lit(within_ms))).alias("followed")
    )


def searches_followed_by_order(search_pages: DataFrame, orders: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Per search page view: ``ordered`` when the same user placed an order at
    or after the search and at most ``within_ms`` later."""
    flags = searches_followed_by(search_pages, orders, "user_id", "order_create_time", within_ms)
    return flags.withColumnRenamed("followed", "ordered")


def _attribution(tokens: DataFrame, flags: DataFrame, hits: str, rate: str) -> DataFrame:
    # A search counts once for a keyword, however often its text repeats it.
    rows = tokens.select("msg_offset", "ts", "keyword").distinct().join(flags, "msg_offset", "left")
    agg = rows.groupBy(F.to_date("ts").alias("dt"), "keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.coalesce(F.col("followed"), F.lit(False))).alias(hits),
    )
    return agg.withColumn(rate, F.col(hits).cast("double") / F.col("searches").cast("double"))


def keyword_cart_attribution(tokens: DataFrame, search_pages: DataFrame, cart_adds: DataFrame,
                             within_ms: int = 3_600_000) -> DataFrame:
    """Per UTC day and keyword: searches and those followed within an hour by
    a cart addition of the same user."""
    flags = searches_followed_by(search_pages, cart_adds, "user_id", "add_time", within_ms)
    return _attribution(tokens, flags, "carted_searches", "cart_rate")


def keyword_order_attribution(tokens: DataFrame, search_pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per UTC day and keyword: searches and those followed within a day by
    an order of the same user, with the conversion rate."""
    flags = searches_followed_by(search_pages, orders, "user_id", "order_create_time", DAY_MS)
    return _attribution(tokens, flags, "ordered_searches", "conversion")


def keyword_click_attribution(tokens: DataFrame, pages: DataFrame) -> DataFrame:
    """Per UTC day and keyword: searches, and those whose device went on from the result
    list to a product, however much later."""
    rows = pages.select(
        "mid", "ts_ms", "msg_offset", (
            (F.col("page.page_id") == "good_detail") & (F.col("page.last_page_id") == "good_list")).alias("opens"))
    clicked = with_next(rows, "mid", ["opens"], any_distance=True).where("_next.opens").select(
        "msg_offset", F.lit(1).alias("clicked"))
    searches = tokens.select("msg_offset", "ts", "keyword").distinct().join(clicked, "msg_offset", "left")
    return searches.groupBy(F.to_date("ts").alias("dt"), "keyword").agg(
        F.count("*").alias("searches"), F.count("clicked").alias("clicks"))
