"""Build the whole warehouse from the raw topics and store it.

Under one folder:

* ``log/``        start, page and quarantined messages, and one row per error, display
  and action;
* ``fact/``       visitors, bounces, cart additions, placed, cancelled and paid lines as
  append-only topics; wide lines, refunds, coupons, favourites, comments and
  registrations as changelogs by key;
* ``dimension/``  one table per sink that a routing rule names, empty or not;
* ``summary/``    the 10-second summaries, partitioned by day, from which
  :func:`stored_report` computes the daily reports.

Publishing again adds what is new and leaves the rest; a run that stopped half-way is
completed by the next.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators import facts as fx
from shoptide.operators.dimensions import dimension_table, rule_intervals
from shoptide.plans.backfill import REPORTS
from shoptide.plans.warehouse import Warehouse
from shoptide.sources.sinks import Changelog, Topic, read_table, summary_sink, table_sink

PARALLEL_WRITES = 4

LOG_TABLES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "log_start": lambda w: w.starts,
    "log_page": lambda w: w.pages,
    "log_dirty": lambda w: w.log.where(~F.col("valid")).select("msg_offset", "arrival_ts", "value"),
    "log_error": lambda w: w.errors,
    "log_display": lambda w: w.displays,
    "log_action": lambda w: w.actions,
}
TOPICS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "unique_visitor_detail": lambda w: w.visitors,
    "bounce_detail": lambda w: w.bounces,
    "cart_add_facts": lambda w: w.cart_adds,
    "order_placed_facts": lambda w: w.placed.select(*fx.PLACED_COLUMNS),
    "order_cancel_facts": lambda w: fx.orders_cancelled(w.wide),
    "payment_success_facts": lambda w: w.payments,
}
CHANGELOGS: dict[str, tuple[Callable[[Warehouse], DataFrame], tuple[str, ...]]] = {
    "order_wide_facts": (lambda w: w.wide.select(*fx.WIDE_COLUMNS), ("order_detail_id", "header_offset")),
    "refund_facts": (lambda w: w.refunds, ("refund_id",)),
    "coupon_get_facts": (lambda w: w.coupon_gets, ("coupon_use_id",)),
    "coupon_order_facts": (lambda w: w.coupon_orders, ("msg_offset",)),
    "coupon_pay_facts": (lambda w: w.coupon_pays, ("msg_offset",)),
    "favor_add_facts": (lambda w: w.favors, ("msg_offset",)),
    "comment_facts": (lambda w: w.comments, ("comment_id",)),
    "user_register_facts": (lambda w: w.registrations, ("user_id",)),
}
#: Stored summary → the warehouse layer it holds.
SUMMARIES = {
    "keyword_window_summary": "keyword_windows",
    "channel_window_summary": "channel_windows",
    "home_detail_window_summary": "home_detail_windows",
    "user_login_window_summary": "login_windows",
    "register_window_summary": "register_windows",
    "cart_add_uu_window_summary": "cart_add_uu_windows",
    "payment_window_summary": "payment_windows",
    "order_window_summary": "order_windows",
    "province_order_window_summary": "province_windows",
    "spu_order_window_summary": "spu_windows",
    "refund_window_summary": "refund_windows",
}


def dimension_columns(rules: DataFrame) -> dict[str, list[str]]:
    """Every sink table that a rule has ever named, with all columns its rules list.

    The rules are configuration, a handful of rows.
    """
    columns: dict[str, list[str]] = {}
    for row in rule_intervals(rules).orderBy("valid_from").select("sink_table", "sink_columns").collect():
        named = columns.setdefault(row.sink_table, [])
        named += [c for c in row.sink_columns or [] if c and c not in named]
    columns.pop(None, None)
    return columns


def publish(warehouse: Warehouse, out: str) -> DataFrame:
    """Store every table under ``out`` and return ``layer, table_name, dt, rows`` read back from there."""
    spark, w = warehouse.spark, warehouse
    dimensions = dimension_columns(w.rules)
    writes = [
        *[lambda n=n, t=t: table_sink(t(w), f"{out}/log/{n}") for n, t in LOG_TABLES.items()],
        *[lambda n=n, t=t: Topic(spark, f"{out}/fact/{n}").publish(t(w)) for n, t in TOPICS.items()],
        *[lambda n=n, t=t, k=k: Changelog(spark, f"{out}/fact/{n}", k).publish(t(w)) for n, (t, k) in CHANGELOGS.items()],
        *[lambda n=n, c=c: table_sink(dimension_table(w.cells, n, c), f"{out}/dimension/{n}")
          for n, c in dimensions.items()],
        *[lambda n=n, a=a: summary_sink(getattr(w, a), f"{out}/summary/{n}") for n, a in SUMMARIES.items()],
    ]
    # Shared layers first, so that concurrent writes don't build one twice.
    for layer in ("records", "visitors", "bounces", "wide", "payments", "cells", *SUMMARIES.values()):
        getattr(w, layer)
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        list(pool.map(lambda write: write(), writes))
    return inventory(spark, out, list(dimensions))


def inventory(spark: SparkSession, out: str, dimensions: list[str]) -> DataFrame:
    """Rows of every stored table, summaries by day."""
    stored = {
        **{n: ("log", read_table(spark, f"{out}/log/{n}")) for n in LOG_TABLES},
        **{n: ("fact", Topic(spark, f"{out}/fact/{n}").read()) for n in TOPICS},
        **{n: ("fact", Changelog(spark, f"{out}/fact/{n}", key).current()) for n, (_, key) in CHANGELOGS.items()},
        **{n: ("dimension", read_table(spark, f"{out}/dimension/{n}")) for n in dimensions},
    }
    rows = F.count(F.lit(1)).alias("rows")
    whole = [t.agg(rows).select(F.lit(layer).alias("layer"), F.lit(n).alias("table_name"),
                                F.lit(None).cast("date").alias("dt"), "rows") for n, (layer, t) in stored.items()]
    by_day = [read_table(spark, f"{out}/summary/{n}").groupBy("dt").agg(rows).select(
        F.lit("summary").alias("layer"), F.lit(n).alias("table_name"), "dt", "rows") for n in SUMMARIES]
    return reduce(DataFrame.unionByName, whole + by_day)


def stored_report(spark: SparkSession, out: str, report: str, day=None) -> DataFrame:
    """A daily report from the summaries stored under ``out``; only the day's partitions are read."""
    function, layers = REPORTS[report]
    names = {layer: name for name, layer in SUMMARIES.items()}
    return function(*[read_table(spark, f"{out}/summary/{names[layer]}") for layer in layers], day=day)
