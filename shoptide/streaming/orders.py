"""Order streams kept as keyed upsert tables.

``OrderStateStream``: each micro-batch's ``order_info`` changes are appended to the
state, which keeps the latest image, delete and insert of each order; an order is
there unless it was deleted after its last insert.  Replaying a batch gives the same
table.

``OrderWideStream``: each micro-batch appends its order changes to a change
store partitioned by table, then recomputes the wide rows of every order the
batch touched from the stored changes of the last ``retention`` (the join
state kept for late partners) and upserts them by ``(order_detail_id,
header_offset)``.  A line written without its activity or coupon link is
replaced when the link arrives, exactly as a left join into an upsert topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.facts import (
    ORDER_STATE, WIDE_COLUMNS, existing_orders, merged_order_states, order_states, order_wide,
)
from shoptide.sources import changes as chg
from shoptide.sources.sinks import UpsertTable
from shoptide.streaming.ingest import unseen_messages
from shoptide.streaming.state import StateTable
from shoptide.streaming.store import ForeachBatchJob


class OrderStateStream(ForeachBatchJob):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.orders = StateTable(spark, f"{self.root}/orders", ORDER_STATE, merged_order_states)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = chg.usable(chg.parse_changes(unseen_messages(self.store, batch, batch_id), chg.CHANGES))
        self.orders.read(batch_id)  # compacts now and then
        self.orders.write(merged_order_states(order_states(changes)), batch_id)

    def current(self) -> DataFrame:
        last = self.store.last_batch("seen_messages")
        return existing_orders(self.orders.read(0 if last is None else last + 1))


ORDER_TABLES = ("order_info", "order_detail", "order_detail_activity", "order_detail_coupon")
RETENTION_SECONDS = 3 * 86_400


class OrderWideStream(ForeachBatchJob):
    def __init__(self, spark: SparkSession, root: str, dic: DataFrame, retention_seconds: int = RETENTION_SECONDS):
        super().__init__(spark, root)
        self.dic = dic
        self.retention = retention_seconds
        self.wide = UpsertTable(spark, f"{self.root}/wide", ["order_detail_id", "header_offset"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        st = self.store
        fresh = chg.usable(chg.parse_changes(unseen_messages(st, batch, batch_id), chg.CHANGES)).where(
            (F.col("database") == chg.SHOP_DATABASE) & F.col("table_name").isin(*ORDER_TABLES)
        )
        st.write("changes", fresh, batch_id, partition_by=("table_name",))
        mine = st.read("changes").where(F.col("batch") == batch_id)
        order_key = F.when(F.col("table_name") == "order_info", F.col("data")["id"]).otherwise(F.col("data")["order_id"])
        touched = mine.select(order_key.alias("order_id")).where(F.col("order_id").isNotNull()).distinct()
        horizon = mine.agg(F.min("ts")).first()[0]
        if horizon is None:
            return
        stored = st.read("changes", before=batch_id + 1).drop("batch")
        kept = stored.where(F.unix_timestamp("ts") >= F.lit(int(horizon.timestamp()) - self.retention))
        kept = kept.withColumn("order_id", order_key).join(touched, "order_id", "left_semi").drop("order_id")
        rows = order_wide(kept, self.dic).select(*WIDE_COLUMNS, F.lit(batch_id).alias("_seq"))
        self.wide.write_batch(rows, batch_id, "_seq")

    def current(self) -> DataFrame:
        return self.wide.current()
