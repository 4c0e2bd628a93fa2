"""The warehouse layers over one input folder.

The input folder holds the exported topics and config tables as Parquet:
``app_log``, ``db_changes``, ``db_snapshot``, ``table_rules``, ``base_dic``
and ``search_words``.  Each layer is built from the one below it, exactly as
the streaming jobs chain through topics:

    raw topics → parsed records / changes → facts and dimensions
              → 10-second summaries → daily reports

When the session names a shared checkpoint folder (``spark.checkpoint.dir``),
the expensive layers — parsed and repaired log records, parsed changes,
dimension state and every summary — are written there once per application
and read back by later jobs, which cuts lineage and keeps each JSON document
from being parsed more than once.  Without that setting every layer stays a
lazy plan over the raw tables; results are the same.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators import facts as fx
from shoptide.operators import customers, logsplit, stateful, summaries
from shoptide.operators.dimensions import current_rules, dimension_cells, province_names, sku_flat
from shoptide.operators.keywords import dictionary_words, search_tokens
from shoptide.session import ensure_utc, has_checkpoint_root, scratch_path, work_path
from shoptide.sources import changes as chg
from shoptide.sources import logs
from shoptide.sources.topics import read_topic

TABLES = ("app_log", "db_changes", "db_snapshot", "table_rules", "base_dic", "search_words")

# Materialised layers of this application:
# (application id, root, input modification times, layer) → path.
_LAYERS: dict[tuple, str] = {}


class Warehouse:
    """Lazily built layers of the warehouse for one input folder."""

    def __init__(self, spark: SparkSession, root: str, materialize: bool | None = None):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        if materialize is None:
            materialize = has_checkpoint_root(spark)
        self.materialize = materialize

    # -- plumbing ---------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def _signature(self) -> tuple:
        """Names, sizes and times of all files of the input tables (any Hadoop file
        system); where it cannot be asked, a value of its own, so that nothing is reused."""
        try:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            stamps = []
            for t in TABLES:
                path = jvm.org.apache.hadoop.fs.Path(self.path(t))
                fs = path.getFileSystem(conf)
                files = fs.listStatus(path) if fs.exists(path) else []
                stamps.append(tuple((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))
            return tuple(stamps)
        except Exception:
            return (uuid.uuid4().hex,)

    def _key(self, layer: str) -> tuple:
        return (self.spark.conf.get("spark.app.id", ""), self.root, self._signature, layer)

    def _stored(self, layer: str, build) -> DataFrame:
        if not self.materialize:
            return build()
        key = self._key(layer)
        path = _LAYERS.get(key)
        if path is None:
            path = scratch_path(self.spark, f"shoptide-{layer}")
            build().write.mode("errorifexists").parquet(path)
            _LAYERS[key] = path
        return self.spark.read.parquet(path)

    def _is_stored(self, *layers: str) -> bool:
        """Whether any of ``layers`` is there to be read."""
        return self.materialize and any(self._key(layer) in _LAYERS for layer in layers)

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table of an iterative job and read it back."""
        path = work_path(self.spark, f"shoptide-{name}")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # -- raw inputs -------------------------------------------------------
    @cached_property
    def app_log(self) -> DataFrame:
        return read_topic(self.spark, self.path("app_log"))

    @cached_property
    def db_changes(self) -> DataFrame:
        return read_topic(self.spark, self.path("db_changes"))

    @cached_property
    def db_snapshot(self) -> DataFrame:
        return read_topic(self.spark, self.path("db_snapshot"))

    @cached_property
    def dic(self) -> DataFrame:
        return self.table("base_dic").select("dic_code", "dic_name")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("table_rules")

    @cached_property
    def words(self) -> list[str]:
        return dictionary_words(self.table("search_words"))

    # -- behaviour log ----------------------------------------------------
    @cached_property
    def log(self) -> DataFrame:
        """Distinct log messages, parsed; raw text kept for dirty ones only."""
        def build():
            p = logs.log_messages(self.app_log)
            return p.withColumn("value", F.when(~F.col("valid"), F.col("value")))
        return self._stored("log", build)

    @cached_property
    def anchors(self) -> DataFrame:
        return logsplit.device_anchors(logs.valid_records(self.log))

    @cached_property
    def records(self) -> DataFrame:
        """Valid records with ``is_new`` repaired (starts and pages)."""
        return self._stored("records", lambda: logsplit.repair_is_new(logs.valid_records(self.log)))

    def records_holding(self, *words: str) -> DataFrame:
        """At least those ``records`` that have every one of ``words`` as a JSON name or text.

        Other messages are not parsed.  The repair of ``is_new`` still follows the whole log;
        Spark leaves it out of the plan of a job that doesn't use the flag.
        """
        if self._is_stored("records"):
            return self.records
        anchors = logsplit.device_anchors(logs.valid_records(logs.log_messages(self.app_log)))
        parsed = self._stored(f"log-{'-'.join(words)}", lambda: logs.log_messages(
            logs.holding(self.app_log, *words)).withColumn("value", F.when(~F.col("valid"), F.col("value"))))
        return logsplit.repair_is_new(logs.valid_records(parsed), anchors=anchors)

    @cached_property
    def pages(self) -> DataFrame:
        """Page views without their displays and actions, which aren't parsed for them alone."""
        if self._is_stored("log", "records"):
            return logsplit.page_records(self.records)
        short = self._stored("log-short", lambda: logs.valid_records(logs.log_messages(self.app_log, lists=False)))
        return self._stored("pages", lambda: logsplit.page_records(logsplit.repair_is_new(short)))

    @cached_property
    def displays(self) -> DataFrame:
        return logsplit.display_records(self.records)

    @cached_property
    def actions(self) -> DataFrame:
        return logsplit.action_records(self.records)

    @cached_property
    def errors(self) -> DataFrame:
        return logsplit.error_records(self.records)

    @cached_property
    def starts(self) -> DataFrame:
        return logsplit.start_records(self.records)

    @cached_property
    def visitors(self) -> DataFrame:
        return self._stored("visitors", lambda: stateful.unique_visitors(self.pages))

    @cached_property
    def bounces(self) -> DataFrame:
        return self._stored("bounces", lambda: stateful.bounces(self.pages))

    @cached_property
    def logins(self) -> DataFrame:
        return self._stored("logins", lambda: stateful.returning_logins(self.pages))

    @cached_property
    def tokens(self) -> DataFrame:
        def build():
            if self._is_stored("pages"):
                return search_tokens(self.pages, self.words)
            return search_tokens(logsplit.page_records(self.records_holding("search", "keyword")), self.words)
        return self._stored("tokens", build)

    # -- row changes ------------------------------------------------------
    @cached_property
    def change_log(self) -> DataFrame:
        """Distinct change messages of both sources, parsed."""
        def build():
            p = chg.change_messages(self.db_changes, self.db_snapshot)
            return p.withColumn("value", F.when(~F.col("ok"), F.col("value")))
        return self._stored("changes", build)

    @cached_property
    def changes(self) -> DataFrame:
        return chg.usable(self.change_log)

    @cached_property
    def cells(self) -> DataFrame:
        return self._stored("dim_cells", lambda: dimension_cells(self.changes, self.rules))

    @cached_property
    def current_rules(self) -> DataFrame:
        return current_rules(self.rules)

    @cached_property
    def skus(self) -> DataFrame:
        return self._stored("sku_flat", lambda: sku_flat(self.cells))

    @cached_property
    def provinces(self) -> DataFrame:
        return province_names(self.cells)

    @cached_property
    def cart_adds(self) -> DataFrame:
        return fx.cart_adds(self.changes, self.dic)

    @cached_property
    def wide(self) -> DataFrame:
        return self._stored("order_wide", lambda: fx.order_wide(self.changes, self.dic))

    @cached_property
    def placed(self) -> DataFrame:
        return fx.orders_placed(self.wide)

    @cached_property
    def buyers(self) -> DataFrame:
        return self._stored("buyers", lambda: customers.buyers(self.placed))

    @cached_property
    def lines(self) -> DataFrame:
        return fx.latest_lines(self.placed)

    @cached_property
    def payments(self) -> DataFrame:
        return self.payment_messages.drop("msg_offset")

    @property
    def payment_messages(self) -> DataFrame:
        return self._stored("payments", lambda: fx.payments(self.changes, self.placed, self.dic))

    @cached_property
    def refunds(self) -> DataFrame:
        return self.refund_messages.drop("msg_offset")

    @property
    def refund_messages(self) -> DataFrame:
        return fx.refunds(self.changes, self.dic)

    @cached_property
    def registrations(self) -> DataFrame:
        return fx.registrations(self.changes)

    @cached_property
    def favors(self) -> DataFrame:
        return fx.favor_adds(self.changes)

    @cached_property
    def comments(self) -> DataFrame:
        return fx.comments(self.changes, self.dic)

    @cached_property
    def coupon_gets(self) -> DataFrame:
        return fx.coupon_gets(self.changes)

    @cached_property
    def coupon_orders(self) -> DataFrame:
        return fx.coupon_orders(self.changes)

    @cached_property
    def coupon_pays(self) -> DataFrame:
        return fx.coupon_pays(self.changes)

    # -- summaries --------------------------------------------------------
    @cached_property
    def keyword_windows(self) -> DataFrame:
        return self._stored("w_keyword", lambda: summaries.keyword_windows(self.tokens))

    @cached_property
    def channel_windows(self) -> DataFrame:
        return self._stored(
            "w_channel", lambda: summaries.channel_windows(self.pages, self.visitors, self.bounces)
        )

    @cached_property
    def home_detail_windows(self) -> DataFrame:
        def build():
            if self._is_stored("records", "pages"):
                return summaries.home_detail_windows(self.pages)
            return summaries.home_detail_windows(logs.page_visits(self.app_log, *summaries.HOME_DETAIL_PAGES))
        return self._stored("w_home_detail", build)

    @cached_property
    def login_windows(self) -> DataFrame:
        return self._stored("w_login", lambda: summaries.login_windows(self.logins))

    @cached_property
    def register_windows(self) -> DataFrame:
        return self._stored("w_register", lambda: summaries.register_windows(self.registrations))

    @cached_property
    def cart_add_uu_windows(self) -> DataFrame:
        return self._stored("w_cart_uu", lambda: summaries.cart_add_uu_windows(self.cart_adds))

    @cached_property
    def payment_windows(self) -> DataFrame:
        return self._stored("w_payment", lambda: summaries.payment_windows(self.payment_messages))

    @cached_property
    def order_windows(self) -> DataFrame:
        return self._stored("w_order", lambda: summaries.order_windows(self.lines))

    @cached_property
    def province_windows(self) -> DataFrame:
        return self._stored(
            "w_province", lambda: summaries.province_windows(self.lines, self.provinces)
        )

    @cached_property
    def spu_windows(self) -> DataFrame:
        return self._stored("w_spu", lambda: summaries.spu_windows(self.lines, self.skus))

    @cached_property
    def refund_windows(self) -> DataFrame:
        return self._stored("w_refund", lambda: summaries.refund_windows(self.refund_messages, self.skus))
