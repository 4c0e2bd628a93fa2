"""The province order summary as a Structured Streaming query over the
row-change topic.

Re-sent lines and headers are dropped within the event-time watermark (one
watermark per input, as streaming requires).  Order lines (``order_detail``
inserts, with the source-type lookup) are joined to their order's header
insert — a stream-stream inner join that waits three days of event time on
either side — and summed per 10-second window of the line's creation
time and province with a ``delay`` watermark, so each window is appended
once when it closes.  Distinct orders use ``size(collect_set)``, which
streaming aggregation supports.  Province names come from the current
dimension table, joined after aggregation.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.money import to_money
from shoptide.functions.time import text_to_ts
from shoptide.operators.joins import lookup_inner
from shoptide.sources import changes as chg
from shoptide.sources.logs import holding
from shoptide.streaming.topics import MESSAGE_SCHEMA

WINDOW = "10 seconds"
#: Later than any order: a watermark that stands here has closed every window.
END_OF_TOPIC = "2200-01-01 00:00:00"


def closing_messages(spark: SparkSession) -> DataFrame:
    """Messages to send after the last one of a topic that has ended.

    Windows close when later rows arrive, so the last windows of an ended topic
    would stay open.  This order line and this header belong to no order and
    move the watermarks of both inputs past them.
    """
    images = {
        "order_detail": {"id": "end", "order_id": "end of lines", "source_type": "", "create_time": END_OF_TOPIC},
        "order_info": {"id": "end of headers", "create_time": END_OF_TOPIC},
    }
    rows = [
        (None, None, None, json.dumps(
            {"database": chg.SHOP_DATABASE, "table": table, "type": "insert", "ts": 0, "data": data}
        ))
        for table, data in images.items()
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def d(key: str):
    return F.col("data").getItem(key)


def placed_line_stream(messages: DataFrame, dic: DataFrame, delay: str = "2 seconds",
                       join_bound: str = "3 days") -> DataFrame:
    """Placed order lines as a stream (line joined to its header insert)."""
    def inserts(table: str) -> DataFrame:
        changes = chg.usable(chg.parse_changes(holding(messages, table, "insert"), chg.CHANGES))
        return chg.table_changes(changes, table, ["insert"])

    lines = inserts("order_detail").select(
        d("id").alias("order_detail_id"), d("order_id").alias("order_id"), d("source_type").alias("source_type"),
        text_to_ts(d("create_time")).alias("order_create_time"),
        to_money(d("split_total_amount")).alias("split_total_amount"),
    ).where(F.col("order_create_time").isNotNull())
    heads = inserts("order_info").select(
        d("id").alias("h_order_id"), d("province_id").alias("province_id"),
        text_to_ts(d("create_time")).alias("h_time"),
    ).where(F.col("h_time").isNotNull())
    lines = lines.withWatermark("order_create_time", delay).dropDuplicatesWithinWatermark(["order_detail_id"])
    lines = lookup_inner(lines, dic, "source_type", "source_type_name")
    heads = heads.withWatermark("h_time", delay).dropDuplicatesWithinWatermark(["h_order_id"])
    cond = (
        (F.col("order_id") == F.col("h_order_id"))
        & (F.col("h_time") >= F.col("order_create_time") - F.expr(f"INTERVAL {join_bound}"))
        & (F.col("h_time") <= F.col("order_create_time") + F.expr(f"INTERVAL {join_bound}"))
    )
    return lines.join(heads, cond, "inner").drop("h_order_id", "h_time")


def province_window_stream(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Distinct orders and amount per 10-second window and province."""
    agg = lines.groupBy(F.window("order_create_time", WINDOW).alias("w"), "province_id").agg(
        F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"),
        F.sum("split_total_amount").cast("decimal(38,2)").alias("order_amount"),
    )
    named = agg.join(provinces, "province_id", "left")
    return named.select(
        F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), F.to_date("w.start").alias("dt"),
        "province_id", F.coalesce("province_name", F.lit("")).alias("province_name"),
        "order_count", "order_amount",
    )


def run_to_table(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append closed windows to a Parquet table partitioned by day."""
    w = (
        rows.writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint).partitionBy("dt")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
