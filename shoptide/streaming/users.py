"""Per-user day flags as Structured Streaming state.

``unique`` marks a user's first row of a UTC day, ``new`` the user's first
row ever.  The state per user is the set of days already flagged and
whether the user was ever seen; it is kept by ``applyInPandasWithState``
with no timeout, since both flags are lifetime facts.  Within a micro-batch
a user's rows are taken in event-time order, so a stream whose input
arrives in order flags exactly the rows the batch summary flags.

The flagged rows feed a 10-second event-time window aggregation in the same
query; windows are appended once the watermark passes them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shoptide.operators.stateful import RETURN_GAP_DAYS

STATE_SCHEMA = "days array<date>, seen boolean"
FLAG_SCHEMA = "user_id string, ts timestamp, unique int, new int"


def _flag(key, batches, state):
    """One user's rows of a micro-batch → rows carrying the two flags."""
    if state.exists:
        days_list, seen = state.get
        days = set(days_list or [])
    else:
        days, seen = set(), False
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values(["ts", "tiebreak"], kind="stable")
    unique, new = [], []
    for ts in rows["ts"]:
        day = pd.Timestamp(ts).date()
        unique.append(0 if day in days else 1)
        days.add(day)
        new.append(0 if seen else 1)
        seen = True
    state.update((sorted(days), seen))
    yield pd.DataFrame({
        "user_id": [key[0]] * len(rows), "ts": rows["ts"].values,
        "unique": unique, "new": new,
    })


def user_day_flags(rows: DataFrame, user: str, ts: str, tiebreak: str) -> DataFrame:
    """Stream of ``(user_id, ts, unique, new)`` for every input row (the
    input carries its event-time watermark)."""
    keyed = rows.select(
        F.col(user).cast("string").alias("user_id"), F.col(ts).alias("ts"), F.col(tiebreak).cast("string").alias("tiebreak")
    )
    return keyed.groupBy("user_id").applyInPandasWithState(
        _flag, FLAG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def flag_windows(flags: DataFrame, unique_name: str, new_name: str, size: str = "10 seconds") -> DataFrame:
    """Flagged rows per tumbling window; windows without a flag give no row."""
    agg = flags.where((F.col("unique") == 1) | (F.col("new") == 1)).groupBy(F.window("ts", size).alias("w")).agg(
        F.sum("unique").cast("bigint").alias(unique_name), F.sum("new").cast("bigint").alias(new_name)
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), F.to_date("w.start").alias("dt"),
                      unique_name, new_name)


def first_payment_lines(paid: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Re-sent payment lines dropped within the watermark (first per line)."""
    return paid.withWatermark("callback_time", delay).dropDuplicatesWithinWatermark(["order_detail_id"])


def payment_window_stream(paid: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Daily-unique and first-ever paying users per window, as a stream of
    paid order lines (callback_time, order_detail_id, user_id)."""
    lines = first_payment_lines(paid, delay)
    flags = user_day_flags(lines, "user_id", "callback_time", "order_detail_id")
    return flag_windows(flags.withWatermark("ts", delay), "payment_suc_unique_user_count", "payment_new_user_count")


def order_window_users_stream(lines: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Daily-unique and first-ever ordering users per window, from a stream
    of de-duplicated order lines (order_create_time, order_detail_id, user_id)."""
    timed = lines.withWatermark("order_create_time", delay)
    flags = user_day_flags(timed, "user_id", "order_create_time", "order_detail_id")
    return flag_windows(flags.withWatermark("ts", delay), "order_unique_user_count", "order_new_user_count")


LOGIN_STATE = "days array<date>, last_day date"
LOGIN_SCHEMA = "uid string, ts timestamp, back int"


def _logins(key, batches, state):
    """One user's entries of a micro-batch → first login per day, with ``back``."""
    if state.exists:
        days_list, last_day = state.get
        days = set(days_list or [])
    else:
        days, last_day = set(), None
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values(["ts", "tiebreak"], kind="stable")
    out_ts, back = [], []
    for ts in rows["ts"]:
        day = pd.Timestamp(ts).date()
        if day in days:
            continue
        earlier = [d for d in days if d < day]
        prev = max(earlier) if earlier else None
        back.append(1 if prev is not None and (day - prev).days >= RETURN_GAP_DAYS else 0)
        out_ts.append(ts)
        days.add(day)
        last_day = max(days)
    state.update((sorted(days), last_day))
    if out_ts:
        yield pd.DataFrame({"uid": [key[0]] * len(out_ts), "ts": out_ts, "back": back})


def login_window_stream(pages: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Active and returning logged-in users per window, from a stream of page
    records (``ts``, ``msg_offset``, ``uid``, ``page.last_page_id``)."""
    entries = pages.where(F.col("page.last_page_id").isNull() & F.col("uid").isNotNull()).select(
        F.col("uid"), "ts", F.col("msg_offset").cast("string").alias("tiebreak")
    ).withWatermark("ts", delay)
    logins = entries.groupBy("uid").applyInPandasWithState(
        _logins, LOGIN_SCHEMA, LOGIN_STATE, "append", GroupStateTimeout.NoTimeout
    ).withWatermark("ts", delay)
    agg = logins.groupBy(F.window("ts", "10 seconds").alias("w")).agg(
        F.sum("back").cast("bigint").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), F.to_date("w.start").alias("dt"),
                      "back_ct", "uu_ct")


def run_to_table(rows: DataFrame, out: str, checkpoint: str):
    """Append closed windows to a Parquet table and wait for the input to drain."""
    q = (rows.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

