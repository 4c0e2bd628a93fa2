"""One job per warehouse table or report, each ``(spark, root, ...) -> DataFrame``.

``root`` is the input folder (see :mod:`shoptide.plans.warehouse`).  Daily
reports take ``day`` (a date or ``'YYYY-MM-DD'``); without it they report
the latest day present in their main summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.time import window_end, window_start
from shoptide.operators import analytics, customers, dimensions, graph, logsplit, profiles, recommendations, reports
from shoptide.operators import stateful, summaries
from shoptide.operators import facts as fx
from shoptide.plans.warehouse import Warehouse
from shoptide.sources import logs


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# -- ingest ---------------------------------------------------------------------

def log_ingest_split(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct log message with its kind, repaired is_new and split counts."""
    w = _wh(spark, root)
    return logsplit.ingest_summary(w.log, w.anchors)


def is_new_repair(spark: SparkSession, root: str) -> DataFrame:
    """Each valid record's is_new as sent and as repaired."""
    r = _wh(spark, root).records
    return r.select("msg_offset", "mid", "ts", "is_new_raw", "is_new")


def change_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct change message of both sources, typed or flagged unusable."""
    c = _wh(spark, root).change_log
    return c.select(
        "source", "msg_offset", "ok", "database", "table_name", "type", "ts", "data", "old"
    )


# -- dimensions -----------------------------------------------------------------

def routing_rules_current(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).current_rules


def dim_sync(spark: SparkSession, root: str) -> DataFrame:
    c = _wh(spark, root).cells
    return c.select("sink_table", "pk", "column_name", "value")


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Which value each dimension attribute had from when to when."""
    w = _wh(spark, root)
    return dimensions.dimension_history(w.changes, w.rules)


def sku_dimension_flat(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).skus


# -- facts ----------------------------------------------------------------------

def cart_add_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).cart_adds


def order_wide_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).wide.select(*fx.WIDE_COLUMNS)


def order_placed_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).placed.select(*fx.PLACED_COLUMNS)


def order_cancel_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.orders_cancelled(_wh(spark, root).wide)


def payment_success_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).payments


def refund_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).refunds


def coupon_get_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.coupon_gets(_wh(spark, root).changes)


def coupon_order_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.coupon_orders(_wh(spark, root).changes)


def coupon_pay_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.coupon_pays(_wh(spark, root).changes)


def favor_add_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.favor_adds(_wh(spark, root).changes)


def comment_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.comments(_wh(spark, root).changes, _wh(spark, root).dic)


def user_register_facts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).registrations


def order_line_latest(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lines


# -- per-key state over the log -------------------------------------------------

def unique_visitor_detail(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).visitors


def bounce_detail(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).bounces


def login_detail(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).logins


def search_keyword_tokens(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).tokens


# -- summaries ------------------------------------------------------------------

def keyword_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).keyword_windows


def channel_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).channel_windows


def home_detail_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).home_detail_windows


def user_login_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).login_windows


def register_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).register_windows


def cart_add_uu_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).cart_add_uu_windows


def payment_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).payment_windows


def order_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).order_windows


def province_order_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).province_windows


def spu_order_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).spu_windows


def refund_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).refund_windows


# -- daily reports --------------------------------------------------------------

def channel_uv(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.channel_uv(_wh(spark, root).channel_windows, day)


def channel_sessions(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.channel_sessions(_wh(spark, root).channel_windows, day)


def channel_pv_per_session(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.channel_pv_per_session(_wh(spark, root).channel_windows, day)


def channel_duration_per_session(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.channel_duration_per_session(_wh(spark, root).channel_windows, day)


def channel_bounce_rate(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.channel_bounce_rate(_wh(spark, root).channel_windows, day)


def channel_uv_bounces(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.channel_uv_bounces(_wh(spark, root).channel_windows, day)


def keyword_score(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.keyword_score(_wh(spark, root).keyword_windows, day)


def visitor_type_stats(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.visitor_type_stats(_wh(spark, root).channel_windows, day)


def visitor_type_pivot(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.visitor_type_pivot(_wh(spark, root).channel_windows, day)


def visitor_hourly(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.visitor_hourly(_wh(spark, root).channel_windows, day)


def visitor_hourly_filled(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.visitor_hourly_filled(_wh(spark, root).channel_windows, day)


def funnel_uv(spark: SparkSession, root: str, day=None) -> DataFrame:
    w = _wh(spark, root)
    return reports.funnel_uv(w.home_detail_windows, w.cart_add_uu_windows, w.order_windows, w.payment_windows, day)


def user_change(spark: SparkSession, root: str, day=None) -> DataFrame:
    w = _wh(spark, root)
    return reports.user_change(w.login_windows, w.register_windows, day)


def new_trade_users(spark: SparkSession, root: str, day=None) -> DataFrame:
    w = _wh(spark, root)
    return reports.new_trade_users(w.order_windows, w.payment_windows, day)


def trade_total(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.trade_total(_wh(spark, root).province_windows, day)


def gmv(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.gmv(_wh(spark, root).province_windows, day)


def trade_stats(spark: SparkSession, root: str, day=None) -> DataFrame:
    w = _wh(spark, root)
    return reports.trade_stats(w.spu_windows, w.refund_windows, day)


def province_order_count(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.province_order_count(_wh(spark, root).province_windows, day)


def province_order_amount(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.province_order_amount(_wh(spark, root).province_windows, day)


def activity_subsidy(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.activity_subsidy(_wh(spark, root).order_windows, day)


def coupon_subsidy(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.coupon_subsidy(_wh(spark, root).order_windows, day)


def brand_stats(spark: SparkSession, root: str, day=None) -> DataFrame:
    w = _wh(spark, root)
    return reports.brand_stats(w.spu_windows, w.refund_windows, day)


def brand_order_amount(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.brand_order_amount(_wh(spark, root).spu_windows, day)


def category_stats(spark: SparkSession, root: str, day=None) -> DataFrame:
    w = _wh(spark, root)
    return reports.category_stats(w.spu_windows, w.refund_windows, day)


def spu_stats(spark: SparkSession, root: str, day=None) -> DataFrame:
    return reports.spu_stats(_wh(spark, root).spu_windows, day)


# -- analytics ------------------------------------------------------------------

def _by_device(records: DataFrame) -> DataFrame:
    """Records whose ``common`` part names the device only, which is all that the daily counts read of it."""
    return records.withColumn("common", F.struct("mid"))


def action_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.action_daily(logsplit.action_records(_by_device(_wh(spark, root).records_holding("actions"))))


def display_item_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.display_item_daily(logsplit.display_records(_by_device(_wh(spark, root).records_holding("displays"))))


def app_start_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.app_start_daily(logsplit.start_records(_wh(spark, root).records_holding("start")))


def error_rate_by_version(spark: SparkSession, root: str) -> DataFrame:
    return analytics.error_rate_by_version(_wh(spark, root).records)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sessions(_wh(spark, root).pages)


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day and how many reached product detail, cart, trade and payment."""
    return analytics.session_funnel(_wh(spark, root).pages)


def province_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    """Placed lines, refunds and refunds per line by province and day."""
    from shoptide.operators.summaries import first_refunds

    w = _wh(spark, root)
    return analytics.province_refund_rate(w.lines, first_refunds(w.refund_messages))


def keyword_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Search keywords per day, and how many of those searches were followed
    by an order of the same user within a day."""
    from shoptide.operators.keywords import search_pages

    w = _wh(spark, root)
    orders = w.placed.select("user_id", "order_id", "order_create_time").distinct()
    return analytics.keyword_order_attribution(w.tokens, search_pages(w.pages), orders)


def keyword_cart_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Search keywords per day, and how many of those searches were followed
    by a cart addition of the same user within an hour."""
    from shoptide.operators.keywords import search_pages

    w = _wh(spark, root)
    return analytics.keyword_cart_attribution(w.tokens, search_pages(w.pages), w.cart_adds)


def keyword_click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Search keywords per day, and how many of those searches led on to a product."""
    w = _wh(spark, root)
    return analytics.keyword_click_attribution(w.tokens, w.pages)


def channel_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Order amount per day, credited to the channel of the buyer's last visit before ordering."""
    w = _wh(spark, root)
    return customers.channel_revenue(w.placed, w.pages)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they ordered."""
    return customers.rfm_scores(_wh(spark, root).buyers)


def sku_basket_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Product variants bought together, with confidence and lift."""
    return customers.basket_pairs(_wh(spark, root).placed)


def sku_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten product variants for each customer, by what customers with similar choices picked."""
    w = _wh(spark, root)
    return recommendations.recommended(recommendations.choices(w.cart_adds, w.favors, w.placed))


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each order's header, lines and payments add up."""
    return customers.order_reconciliation(_wh(spark, root).changes)


def page_transition_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.page_transition_daily(_wh(spark, root).pages)


def top_keywords_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_keywords_daily(_wh(spark, root).tokens)


def dirty_message_report(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    log_kept = w.log.select("arrival_ts", (F.col("valid") | F.col("value").isNotNull()).alias("present"))
    changes_kept = w.change_log.where(F.col("source") == "changes").select(
        "arrival_ts", (F.col("ok") | F.col("value").isNotNull()).alias("present"))
    return analytics.dirty_message_report(w.app_log, log_kept, w.db_changes, changes_kept)


def topic_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON field of the raw topics with its types, how often and since when it occurs."""
    w = _wh(spark, root)
    return profiles.field_profile(profiles.readable_messages(w.app_log, w.db_changes, w.db_snapshot))


def order_payment_conversion(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_payment_conversion(_wh(spark, root).changes)


def coupon_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.coupon_lifecycle(w.coupon_gets, w.coupon_orders, w.coupon_pays)


def sku_interaction_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    from shoptide.operators.summaries import first_refunds

    return analytics.sku_interaction_summary(
        w.cart_adds, w.favors, w.placed, first_refunds(w.refund_messages), w.comments
    )


def registration_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.registration_to_first_order(w.registrations, w.placed)


def retention_cohort(spark: SparkSession, root: str) -> DataFrame:
    return analytics.retention_cohort(_wh(spark, root).logins)


def page_cart_interval_match(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.page_cart_interval_match(w.pages, w.cart_adds)


def late_log_audit(spark: SparkSession, root: str, delay_ms: int = 2_000) -> DataFrame:
    return analytics.late_records(_wh(spark, root).records, delay_ms)


def channel_uv_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_uv_approx(_wh(spark, root).records)


def order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_amount_quantiles(_wh(spark, root).changes)


def device_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return graph.identity_groups(w.records, w.cut)


def refund_reason_daily(spark: SparkSession, root: str) -> DataFrame:
    from shoptide.operators.summaries import first_refunds

    return analytics.refund_reason_daily(first_refunds(_wh(spark, root).refund_messages))


def payment_type_daily(spark: SparkSession, root: str) -> DataFrame:
    from shoptide.operators.summaries import first_payment_lines

    return analytics.payment_type_daily(first_payment_lines(_wh(spark, root).payment_messages))


def channel_window_replay(spark: SparkSession, root: str, delay_ms: int = 13_000) -> DataFrame:
    """The channel summary a stream with a ``delay_ms`` watermark ends with.

    Page records that a stream reading the topic in offset order would drop
    as late are removed first; visitors and bounces are decided on the
    records that remain.  The first record of a device to arrive says on which
    day it was new.
    """
    w = _wh(spark, root)
    records = logsplit.repair_is_new(logs.valid_records(w.log), logsplit.BY_ARRIVAL)
    marked = analytics.watermark_before(records, delay_ms)
    edt_ms = F.unix_millis(window_end(window_start("ts")))
    on_time = marked.where(F.col("wm_ms").isNull() | (edt_ms > F.col("wm_ms"))).drop("wm_ms")
    pages = logsplit.page_records(on_time)
    return summaries.channel_windows(pages, stateful.unique_visitors(pages), stateful.bounces(pages))


def order_info_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order from its header changes (deletes remove it)."""
    return fx.current_orders(_wh(spark, root).changes)


def daily_report_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every daily report for every day, partitioned by day; returns
    the rows written per report and day."""
    from shoptide.plans.backfill import backfill
    from shoptide.session import work_path

    return backfill(_wh(spark, root), out or work_path(spark, "shoptide-reports"))


def daily_load_restatements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load both topics by day of arrival; per load, the event days whose page views,
    visitors or order amount it changed, with the figures after it."""
    from shoptide.plans.loads import DailyLoads
    from shoptide.session import work_path

    w = _wh(spark, root)
    loads = DailyLoads(spark, out or work_path(spark, "shoptide-loads"), w.dic)
    loads.load(w.app_log, w.db_changes)
    return loads.restatements()


# -- streams ----------------------------------------------------------------------

def channel_window_stream(spark: SparkSession, root: str, delay_ms: int = 13_000) -> DataFrame:
    """Run the channel summary as a stream over the log topic (in offset
    order) to the end of the topic, then close every window; returns the
    appended windows."""
    from shoptide.session import work_path
    from shoptide.streaming.channel import ChannelWindowStream
    from shoptide.streaming.topics import file_topic_stream, topic_in_order

    work = work_path(spark, "shoptide-channel-stream")
    stream = ChannelWindowStream(spark, work, delay_ms)
    topic = topic_in_order(spark, _wh(spark, root).path("app_log"), f"{work}/topic")
    stream.run(file_topic_stream(spark, topic, files_per_trigger=1))
    return stream.result()


def order_window_stream(spark: SparkSession, root: str, delay_ms: int = 2_000) -> DataFrame:
    """Run the order summary as a stream over the change topic (in offset order) to
    its end, then close every window; returns the appended windows."""
    from shoptide.session import work_path
    from shoptide.streaming.order_windows import OrderWindowStream
    from shoptide.streaming.topics import file_topic_stream, topic_in_order

    w = _wh(spark, root)
    work = work_path(spark, "shoptide-order-stream")
    stream = OrderWindowStream(spark, work, w.dic, delay_ms)
    topic = topic_in_order(spark, w.path("db_changes"), f"{work}/topic")
    stream.run(file_topic_stream(spark, topic, files_per_trigger=1))
    return stream.result()


def source_tables_mirror(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mirror the shop database from its bootstrap and change stream, store one table per
    source table, and return the rows of all of them."""
    from shoptide.session import work_path
    from shoptide.streaming.mirror import SourceMirrorStream
    from shoptide.streaming.topics import file_topic_stream, topic_in_order

    w = _wh(spark, root)
    work = out or work_path(spark, "shoptide-mirror")
    mirror = SourceMirrorStream(spark, work)
    mirror.load_snapshot(w.db_snapshot)
    topic = topic_in_order(spark, w.path("db_changes"), f"{work}/topic")
    mirror.run(file_topic_stream(spark, topic, files_per_trigger=1))
    mirror.store_tables()
    return mirror.stored_rows()


def province_order_stream(spark: SparkSession, root: str, delay: str = "2 seconds") -> DataFrame:
    """Run the province order summary as a stream over the change topic with
    a ``delay`` watermark; returns all windows, each appended once when it
    closed.  The exported topic has ended, so closing messages follow it."""
    from shoptide.session import work_path
    from shoptide.streaming import province
    from shoptide.streaming.topics import exported_topic, file_topic_stream

    w = _wh(spark, root)
    base = work_path(spark, "shoptide-province-stream")
    closing = province.closing_messages(spark)
    closing.limit(0).write.parquet(f"{base}/closing")
    messages = file_topic_stream(spark, exported_topic(w.path("db_changes"))).unionByName(
        file_topic_stream(spark, f"{base}/closing")
    )
    windows = province.province_window_stream(province.placed_line_stream(messages, w.dic, delay), w.provinces)
    for ended in (False, True):
        if ended:
            closing.write.mode("append").parquet(f"{base}/closing")
        q = province.run_to_table(windows, f"{base}/out", f"{base}/checkpoint")
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return spark.read.parquet(f"{base}/out")


def publish_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the whole warehouse; returns the rows of every stored table."""
    from shoptide.plans.publish import publish
    from shoptide.session import work_path

    return publish(_wh(spark, root), out or work_path(spark, "shoptide-published"))
