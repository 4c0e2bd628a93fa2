"""Recompute every daily report for every day and store each as a table
partitioned by ``dt``.

Each report is computed once for all days (its grouping gains ``dt``) rather
than once per day, so the backfill is one job per report whatever the number
of days.  Each run writes a new version of every report table; readers take
the newest (``read_table``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators import reports as rp
from shoptide.plans.warehouse import Warehouse
from shoptide.sources.sinks import read_table, summary_sink

PARALLEL_WRITES = 4

# Report name → (report function, warehouse summaries it reads).
REPORTS = {
    "channel_uv": (rp.channel_uv, ("channel_windows",)),
    "channel_sessions": (rp.channel_sessions, ("channel_windows",)),
    "channel_pv_per_session": (rp.channel_pv_per_session, ("channel_windows",)),
    "channel_duration_per_session": (rp.channel_duration_per_session, ("channel_windows",)),
    "channel_bounce_rate": (rp.channel_bounce_rate, ("channel_windows",)),
    "channel_uv_bounces": (rp.channel_uv_bounces, ("channel_windows",)),
    "keyword_score": (rp.keyword_score, ("keyword_windows",)),
    "visitor_type_stats": (rp.visitor_type_stats, ("channel_windows",)),
    "visitor_type_pivot": (rp.visitor_type_pivot, ("channel_windows",)),
    "visitor_hourly": (rp.visitor_hourly, ("channel_windows",)),
    "visitor_hourly_filled": (rp.visitor_hourly_filled, ("channel_windows",)),
    "funnel_uv": (rp.funnel_uv, ("home_detail_windows", "cart_add_uu_windows", "order_windows", "payment_windows")),
    "user_change": (rp.user_change, ("login_windows", "register_windows")),
    "new_trade_users": (rp.new_trade_users, ("order_windows", "payment_windows")),
    "trade_total": (rp.trade_total, ("province_windows",)),
    "gmv": (rp.gmv, ("province_windows",)),
    "trade_stats": (rp.trade_stats, ("spu_windows", "refund_windows")),
    "province_order_count": (rp.province_order_count, ("province_windows",)),
    "province_order_amount": (rp.province_order_amount, ("province_windows",)),
    "activity_subsidy": (rp.activity_subsidy, ("order_windows",)),
    "coupon_subsidy": (rp.coupon_subsidy, ("order_windows",)),
    "brand_stats": (rp.brand_stats, ("spu_windows", "refund_windows")),
    "brand_order_amount": (rp.brand_order_amount, ("spu_windows",)),
    "category_stats": (rp.category_stats, ("spu_windows", "refund_windows")),
    "spu_stats": (rp.spu_stats, ("spu_windows",)),
}

# Reports with the same rows every day, zeros on a day without data.
FIXED_ROWS = ("funnel_uv", "user_change", "new_trade_users", "gmv", "trade_stats", "visitor_type_pivot")


def days(warehouse: Warehouse) -> DataFrame:
    """Every day on which any summary has a row."""
    summaries = sorted({i for _, inputs in REPORTS.values() for i in inputs})
    return reduce(DataFrame.union, [getattr(warehouse, s).select("dt").distinct() for s in summaries]).distinct()


def all_days(warehouse: Warehouse, name: str) -> DataFrame:
    """One report for every day, with a leading ``dt`` column."""
    fn, inputs = REPORTS[name]
    frames = [getattr(warehouse, i) for i in inputs]
    if name in FIXED_ROWS:
        # A row with nothing but its day adds to no sum, and puts the day into the report.
        frames[0] = frames[0].unionByName(days(warehouse), allowMissingColumns=True)
    return fn(*frames, day=rp.ALL_DAYS)


def backfill(warehouse: Warehouse, out: str, names=None) -> DataFrame:
    """Write every report under ``out/<report>/dt=.../`` and return
    ``(report, dt, rows)`` read back from what was written."""
    names = list(names or REPORTS)
    # Build each summary once, then write the (independent, small) reports
    # as concurrent Spark jobs.
    for summary in sorted({i for n in names for i in REPORTS[n][1]}):
        getattr(warehouse, summary)
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(lambda n: summary_sink(all_days(warehouse, n), f"{out}/{n}", one_file_per_day=True), names))
    spark = warehouse.spark
    counts = [
        read_table(spark, f"{out}/{name}").groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "dt", "rows")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)
