"""Per-key state of the streaming jobs, in batch form.

Each operator is written as an aggregate wherever the semantics allow:
"first row per key and day" is ``min_by`` on the event order, which is
partially aggregated before the shuffle, so a hot device or user costs one
small partial row per task instead of one huge sorted group.  Where a row
really needs its neighbour (bounces, sessions), the neighbour search is
split by device *and* time bucket, with a one-row look-ahead from the next
bucket, so no device's whole history lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOUNCE_TIMEOUT_MS = 10_000
RETURN_GAP_DAYS = 8
# Time buckets used to split one device's history across tasks; a bucket
# is never shorter than the timeout the neighbour test needs.
NEIGHBOUR_BUCKET_MS = 60_000


def unique_visitors(pages: DataFrame) -> DataFrame:
    """First entry page per device and UTC day (earliest ``(ts, offset)``)."""
    entries = pages.where(F.col("is_entry")).withColumn("dt", F.to_date("ts"))
    pick = F.min_by(
        F.struct(
            "msg_offset", "uid", "ts",
            F.col("page.page_id").alias("page_id"),
            F.col("common.ch").alias("ch"), F.col("common.vc").alias("vc"),
            F.col("common.ar").alias("ar"), "is_new",
        ),
        F.struct("ts_ms", "msg_offset"),
    )
    return entries.groupBy("mid", "dt").agg(pick.alias("f")).select(
        "f.msg_offset", "mid", "f.uid", "dt", "f.ts", "f.page_id", "f.ch", "f.vc", "f.ar", "f.is_new"
    )


def with_next(rows: DataFrame, key: str, payload: list[str], bucket_ms: int = NEIGHBOUR_BUCKET_MS,
              any_distance: bool = False) -> DataFrame:
    """Add ``_next``: the following row of the same key by ``(ts_ms, msg_offset)``
    when it lies in the same or the next time bucket (else null), or with
    ``any_distance`` in whichever bucket comes next.

    The window is partitioned by key and time bucket; the first row of each
    bucket is copied into the previous bucket as a look-ahead row, so the
    last row of a bucket still sees its successor.  A successor two or more
    buckets away is at least one bucket length later.
    """
    base = rows.withColumn("_bucket", F.floor(F.col("ts_ms") / F.lit(bucket_ms))).withColumn(
        "_look", F.lit(False)
    )
    nxt_fields = ["ts_ms", "msg_offset", *payload]
    firsts = (
        base.groupBy(key, "_bucket")
        .agg(F.min(F.struct(*nxt_fields)).alias("_f"))
        .withColumn("_before", _previous_bucket(key) if any_distance else F.col("_bucket") - 1)
        .where(F.col("_before").isNotNull())
        .select(key, F.col("_before").alias("_bucket"), "_f.*")
        .withColumn("_look", F.lit(True))
    )
    cols = [key, "_bucket", "_look", *nxt_fields]
    extra = [c for c in base.columns if c not in cols]
    for c in extra:
        firsts = firsts.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    both = base.select(*cols, *extra).unionByName(firsts.select(*cols, *extra))
    w = Window.partitionBy(key, "_bucket").orderBy("ts_ms", "msg_offset")
    return (
        both.withColumn("_next", F.lead(F.struct(*nxt_fields)).over(w))
        .where(~F.col("_look"))
        .drop("_look", "_bucket")
    )


def _previous_bucket(key: str) -> Column:
    """The bucket before this one in which the key has rows (one row per key and bucket)."""
    return F.lag("_bucket").over(Window.partitionBy(key).orderBy("_bucket"))


def bounces(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Entries whose next page record of the device is missing, is an entry,
    or comes ``timeout_ms`` or more later."""
    rows = pages.select(
        "mid", "ts_ms", "msg_offset", "is_entry", "ts",
        F.col("common.ch").alias("ch"), F.col("common.vc").alias("vc"),
        F.col("common.ar").alias("ar"), "is_new",
    )
    bucket = max(NEIGHBOUR_BUCKET_MS, timeout_ms)
    nx = with_next(rows, "mid", ["is_entry"], bucket)
    bounce = F.col("is_entry") & (
        F.col("_next").isNull()
        | F.col("_next.is_entry")
        | (F.col("_next.ts_ms") >= F.col("ts_ms") + F.lit(timeout_ms))
    )
    return nx.where(bounce).select("msg_offset", "mid", "ts", "ch", "vc", "ar", "is_new")


def daily_logins(pages: DataFrame) -> DataFrame:
    """First logged-in entry per user and UTC day."""
    entries = pages.where(F.col("is_entry") & F.col("uid").isNotNull()).withColumn("dt", F.to_date("ts"))
    pick = F.min_by(F.struct("msg_offset", "ts"), F.struct("ts_ms", "msg_offset"))
    return entries.groupBy("uid", "dt").agg(pick.alias("f")).select("uid", "dt", "f.msg_offset", "f.ts")


def returning_logins(pages: DataFrame, gap_days: int = RETURN_GAP_DAYS) -> DataFrame:
    """Daily first logins with ``back`` = 1 after ``gap_days`` or more away.

    The window runs over one row per user and day, so its groups are
    bounded by the number of days, not by traffic.
    """
    daily = daily_logins(pages)
    prev = F.lag("dt").over(Window.partitionBy("uid").orderBy("dt"))
    back = F.when(prev.isNotNull() & (F.datediff(F.col("dt"), prev) >= gap_days), 1).otherwise(0)
    return daily.withColumn("back", back.cast("int")).select("uid", "dt", "msg_offset", "ts", "back")


def day_and_ever_firsts(rows: DataFrame, user: str, ts: str, tiebreak: str) -> DataFrame:
    """Rows flagged ``unique`` (user's first of its UTC day) and ``new``
    (user's first ever), keyed by the event time ``ts`` of the flagged row.

    Returns ``(ts, unique, new)`` rows only for flagged events: one per user
    and day plus one per user, both from aggregates.
    """
    keyed = rows.where(F.col(ts).isNotNull()).withColumn("_day", F.to_date(ts))
    order = F.struct(F.col(ts), F.col(tiebreak))
    per_day = keyed.groupBy(user, "_day").agg(F.min(order).alias("o")).select(
        F.col("o").getField(ts).alias("ts"), F.lit(1).alias("unique"), F.lit(0).alias("new")
    )
    ever = keyed.groupBy(user).agg(F.min(order).alias("o")).select(
        F.col("o").getField(ts).alias("ts"), F.lit(0).alias("unique"), F.lit(1).alias("new")
    )
    return per_day.unionByName(ever)
