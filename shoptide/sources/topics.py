"""Message topics exported as tables of ``(msg_offset, msg_partition,
arrival_ts, value)``.

Producers re-send messages, so identical values are counted once: the copy
with the lowest offset is kept.  De-duplication is a hash aggregate on the
value; partial aggregation collapses copies before the shuffle, so a value
sent a great many times costs no more than one sent twice.  Null values are
never "identical" to each other: each null message is kept on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "arrival_ts", "value")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read one exported topic (a Parquet table of messages)."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct value (lowest offset wins); nulls all kept."""
    null_key = F.when(F.col("value").isNull(), F.col("msg_offset"))
    # Fixed-width aggregation buffers only, so this runs as a hash aggregate
    # (a struct-valued buffer would force a sort of every message by text).
    return (
        messages.groupBy(F.col("value"), null_key.alias("_null_key"))
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("msg_partition", "msg_offset").alias("msg_partition"),
            F.min_by("arrival_ts", "msg_offset").alias("arrival_ts"),
        )
        .select("msg_offset", "msg_partition", "arrival_ts", "value")
    )

