"""Time conversions and tumbling-window bounds.

Log ``ts`` is epoch milliseconds, change-envelope ``ts`` epoch seconds, and
times inside change rows are ``yyyy-MM-dd HH:mm:ss`` text in UTC.  Window
bounds are computed with integer arithmetic on epoch milliseconds, which is
what ``window()`` does for tumbling windows but without the extra
expand/filter step, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WINDOW_MS = 10_000


#: Epoch seconds of the years 1 to 9999; other numbers are not times.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def is_epoch_ms(col: Column) -> Column:
    return col.between(F.lit(FIRST_SECOND * 1000), F.lit(LAST_SECOND * 1000 + 999))


def is_epoch_s(col: Column) -> Column:
    return col.between(F.lit(FIRST_SECOND), F.lit(LAST_SECOND))


def epoch_ms_to_ts(col: Column | str) -> Column:
    """The time of epoch milliseconds; null for a number that is no time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(F.when(is_epoch_ms(c), c))


def epoch_s_to_ts(col: Column | str) -> Column:
    """The time of epoch seconds; null for a number that is no time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.when(is_epoch_s(c), c))


def text_to_ts(col: Column | str) -> Column:
    """Parse change-row time text; anything unparsable becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(TEXT_TIME_FORMAT))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp in the session zone (UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def window_start(ts: Column | str, size_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window ``[stt, stt + size)`` holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    ms = F.unix_millis(c)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def window_end(stt: Column | str, size_ms: int = WINDOW_MS) -> Column:
    c = F.col(stt) if isinstance(stt, str) else stt
    return F.timestamp_millis(F.unix_millis(c) + F.lit(size_ms))


def with_window(df, ts: str, size_ms: int = WINDOW_MS):
    """Add ``stt``, ``edt`` and ``dt`` (UTC day of ``stt``) for ``ts``."""
    return (
        df.withColumn("stt", window_start(ts, size_ms))
        .withColumn("edt", window_end("stt", size_ms))
        .withColumn("dt", F.to_date("stt"))
    )
