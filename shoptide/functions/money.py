"""Typed reads of change-row values, which arrive as text in maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def to_money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def to_int(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")
