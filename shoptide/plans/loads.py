"""Daily loads of both topics, with the figures of the days that late data touches.

A load takes the messages of one or more days of arrival.  Most belong to the day
itself, some to earlier days.  What is stored is partitioned by event day, so a load
reads and writes only the days its messages touch:

* ``views``    page records seen so far, by event day (hash, device, entry or not);
* ``orders``   the inserts that make up placed order lines, with the day they were loaded;
* ``figures``  per event day and load, the figures after that load, if it changed them.

Figures are kept up by differences: new page records, devices not seen that day
before, and order lines completed by the load.  Messages loaded again change nothing,
and a load that stopped half-way is done again from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.money import to_money
from shoptide.functions.time import text_to_ts
from shoptide.operators.facts import d
from shoptide.operators.joins import lookup_inner
from shoptide.sources import changes as chg
from shoptide.sources.logs import holding, parse_log
from shoptide.streaming.store import BatchStore

VIEWS = "h string, mid string, is_entry boolean, load_dt date, dt date"
ORDERS = "order_id string, table_name string, msg_offset bigint, data map<string,string>, load_dt date, h string"
FIGURES = "load_dt date, dt date, page_views bigint, visitors bigint, gmv decimal(38,2)"
ORDER_TABLES = ("order_info", "order_detail", "order_detail_activity", "order_detail_coupon")
MEASURES = ("page_views", "visitors", "gmv")


def _first_copies(messages: DataFrame) -> DataFrame:
    """One row per distinct message, with the day its first copy arrived."""
    return messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min("msg_offset").alias("msg_offset"), F.min(F.to_date("arrival_ts")).alias("load_dt"))


class DailyLoads:
    """The stored figures under ``root``; :meth:`load` adds messages, :meth:`restatements` reports."""

    def __init__(self, spark: SparkSession, root: str, dic: DataFrame):
        self.spark, self.dic = spark, dic
        self.store = BatchStore(spark, root)

    def load(self, log: DataFrame, changes: DataFrame) -> None:
        """Load messages whose days of arrival are not before those loaded already."""
        done = self.store.last_batch("loads")
        n = 0 if done is None else done + 1
        # The last table of a load marks it as complete.
        changed = self._figures(self._new_views(log, n), self._new_lines(changes, n), n)
        self.store.write("figures", changed, n, partition_by=("dt",))
        self.store.write("loads", self.spark.createDataFrame([(n,)], "number int"), n)

    def _new_views(self, log: DataFrame, n: int) -> DataFrame:
        """Page views and first visits of the day per load and event day."""
        parsed = parse_log(_first_copies(log), keep=("load_dt",)).where(F.col("kind") == "page")
        pages = parsed.select(
            F.sha2("value", 256).alias("h"), F.col("common.mid").alias("mid"),
            F.col("page.last_page_id").isNull().alias("is_entry"), "load_dt", F.to_date("ts").alias("dt"))
        pages = self.store.kept("read-views", pages, n)
        days = [r.dt for r in pages.select("dt").distinct().collect()]
        known = self.store.read("views", VIEWS, before=n).where(F.col("dt").isin(days))
        fresh = self.store.kept("fresh-views", pages.join(known.select("h", "dt"), ["h", "dt"], "left_anti"), n)
        self.store.write("views", fresh, n, partition_by=("dt",))
        firsts = fresh.where("is_entry").groupBy("mid", "dt").agg(F.min("load_dt").alias("load_dt")).join(
            known.where("is_entry").select("mid", "dt").distinct(), ["mid", "dt"], "left_anti")
        views = fresh.groupBy("load_dt", "dt").agg(F.count("*").alias("page_views"))
        visits = firsts.groupBy("load_dt", "dt").agg(F.count("*").alias("visitors"))
        return views.unionByName(visits, allowMissingColumns=True)

    def _new_lines(self, changes: DataFrame, n: int) -> DataFrame:
        """Order amounts per load and event day, of lines that this load completed."""
        parsed = chg.parse_changes(_first_copies(holding(changes, "insert")), chg.CHANGES, ("load_dt",)).where("ok")
        mine = parsed.where((F.col("database") == chg.SHOP_DATABASE) & (F.col("type") == "insert")
                            & F.col("table_name").isin(*ORDER_TABLES))
        order = F.when(F.col("table_name") == "order_info", d("id")).otherwise(d("order_id"))
        read = self.store.kept("read-orders", mine.select(
            order.alias("order_id"), "table_name", "msg_offset", "data", "load_dt", F.sha2("value", 256).alias("h")), n)
        known = self.store.read("orders", ORDERS, before=n)
        touched = read.select("order_id").distinct()
        before = known.join(touched, "order_id", "left_semi").withColumn("new", F.lit(False))
        fresh = read.join(before.select("h"), "h", "left_anti")
        fresh = self.store.kept("fresh-orders", fresh, n)
        self.store.write("orders", fresh, n)
        both = before.drop("batch").unionByName(fresh.withColumn("new", F.lit(True)))

        def part(table: str, *columns) -> DataFrame:
            return both.where(F.col("table_name") == table).select(
                *columns, F.col("load_dt").alias(f"{table}_load"), F.col("new").alias(f"{table}_new"))

        def links(table: str) -> DataFrame:
            """Links of a line.  The first changes no amount; each further one repeats the line."""
            rank = F.row_number().over(Window.partitionBy("line").orderBy("load", "msg_offset"))
            rows = both.where(F.col("table_name") == table).select(
                d("order_detail_id").alias("line"), "msg_offset", F.col("load_dt").alias("load"), "new")
            return rows.withColumn("again", rank > 1).select(
                F.col("line").alias("order_detail_id"), F.when(F.col("again"), F.col("load")).alias(f"{table}_load"),
                F.when(F.col("again"), F.col("new")).alias(f"{table}_new"))

        lines = part("order_detail", "order_id", d("id").alias("order_detail_id"), d("source_type").alias("source_type"),
                     F.to_date(text_to_ts(d("create_time"))).alias("dt"), to_money(d("split_total_amount")).alias("amount"))
        placed = lookup_inner(lines, self.dic, "source_type", "source_type_name").join(
            part("order_info", "order_id"), "order_id")
        for table in ORDER_TABLES[2:]:
            placed = placed.join(links(table), "order_detail_id", "left")
        completed = F.greatest(*[F.col(f"{t}_load") for t in ORDER_TABLES])
        is_new = F.greatest(*[F.col(f"{t}_new") for t in ORDER_TABLES])
        return placed.where(is_new & F.col("dt").isNotNull()).groupBy(completed.alias("load_dt"), "dt").agg(
            F.sum("amount").cast("decimal(38,2)").alias("gmv"))

    def _figures(self, views: DataFrame, amounts: DataFrame, n: int) -> DataFrame:
        """The figures after each load of this call, where they changed."""
        zero = {"page_views": F.lit(0), "visitors": F.lit(0), "gmv": F.lit(0).cast("decimal(38,2)")}
        changes = views.unionByName(amounts, allowMissingColumns=True).groupBy("load_dt", "dt").agg(
            *[F.coalesce(F.sum(m), zero[m]).alias(m) for m in MEASURES])
        changes = changes.where(" OR ".join(f"{m} <> 0" for m in MEASURES))
        before = self._latest(n).select("dt", *[F.col(m).alias(f"_{m}") for m in MEASURES])
        # One row per load and day.
        so_far = Window.partitionBy("dt").orderBy("load_dt")
        return changes.join(before, "dt", "left").select("load_dt", "dt", *[
            (F.coalesce(F.col(f"_{m}"), zero[m]) + F.sum(m).over(so_far)).cast(
                "decimal(38,2)" if m == "gmv" else "bigint").alias(m) for m in MEASURES])

    def _latest(self, before: int | None = None) -> DataFrame:
        last = F.max_by(F.struct(*MEASURES), F.struct("load_dt", "batch"))
        return self.store.read("figures", FIGURES, before=before).groupBy("dt").agg(last.alias("f")).select("dt", "f.*")

    def restatements(self) -> DataFrame:
        """``load_dt, dt`` and the figures after that load, for every load that changed the day."""
        last = F.max_by(F.struct(*MEASURES), "batch")
        return self.store.read("figures", FIGURES).groupBy("load_dt", "dt").agg(last.alias("f")).select(
            "load_dt", "dt", "f.*")

    def figures(self) -> DataFrame:
        """The current figures of every event day."""
        return self._latest()
