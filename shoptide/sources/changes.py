"""Row-change topic and catalogue bootstrap, parsed into change records.

A usable change is one JSON object with text ``database``, ``table`` and
``type``, an integer ``ts`` (epoch seconds) and an object ``data``.  The
``data`` and ``old`` images become ``map<string,string>`` read from the
parsed variant, which keeps the written digits of numbers (money is never
routed through a double) and keeps JSON nulls as entries with a null value,
so "the key is present in old" stays observable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.json import checked, with_json
from shoptide.functions.time import epoch_s_to_ts, is_epoch_s
from shoptide.sources.logs import INTEGRAL
from shoptide.sources.topics import distinct_messages, read_topic

MAP_TYPE = "map<string,string>"
CHANGES = "changes"
SNAPSHOT = "snapshot"
SHOP_DATABASE = "shop"
# Change types the warehouse acts on; deletes are read but not applied.
UPSERT_TYPES = ("insert", "update", "bootstrap-insert")


def _kind_of(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def _is_text(path: str) -> Column:
    return F.coalesce(_kind_of(path) == "STRING", F.lit(False))


def _keep(c: Column) -> Column:
    return F.when(F.col("ok"), c)


def parse_changes(messages: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse change messages of one source ('changes' or 'snapshot').

    ``data`` must be an object: the map cast yields a map for objects only.

    Columns: ``source``, ``msg_offset``, ``ok``, ``database``,
    ``table_name``, ``type``, ``ts`` (timestamp), ``data``, ``old`` and the
    raw ``value`` (for the quarantine table).  Unusable rows keep only
    ``source``, ``msg_offset``, ``ok = false`` and ``value``.
    """
    p = with_json(messages, "msg_offset", "value", *keep)
    seconds = F.expr("try_variant_get(_v, '$.ts', 'bigint')")
    p = p.withColumn("_data", F.expr(f"try_variant_get(_v, '$.data', '{MAP_TYPE}')"))
    ok = (
        F.col("_v").isNotNull()
        & _is_text("$.database")
        & _is_text("$.table")
        & _is_text("$.type")
        & F.coalesce(_kind_of("$.ts").isin(*INTEGRAL) & is_epoch_s(seconds), F.lit(False))
        & F.col("_data").isNotNull()
    )
    p = p.select("msg_offset", "value", *keep, "_v", "_data", checked(ok).alias("ok"))
    return p.select(
        F.lit(source).alias("source"),
        "msg_offset",
        "ok",
        _keep(F.expr("try_variant_get(_v, '$.database', 'string')")).alias("database"),
        _keep(F.expr("try_variant_get(_v, '$.table', 'string')")).alias("table_name"),
        _keep(F.expr("try_variant_get(_v, '$.type', 'string')")).alias("type"),
        _keep(epoch_s_to_ts(seconds)).alias("ts"),
        _keep(F.col("_data")).alias("data"),
        _keep(F.expr(f"try_variant_get(_v, '$.old', '{MAP_TYPE}')")).alias("old"),
        "value",
        *keep,
    )


def change_messages(changes_raw: DataFrame | None, snapshot_raw: DataFrame | None) -> DataFrame:
    """Distinct messages of both sources, parsed; identical values count
    once within a source."""
    parts = []
    if snapshot_raw is not None:
        parts.append(parse_changes(distinct_messages(snapshot_raw), SNAPSHOT, ("arrival_ts",)))
    if changes_raw is not None:
        parts.append(parse_changes(distinct_messages(changes_raw), CHANGES, ("arrival_ts",)))
    out = parts[0]
    for other in parts[1:]:
        out = out.unionByName(other)
    return out


def read_changes(spark: SparkSession, changes_path: str | None, snapshot_path: str | None = None) -> DataFrame:
    return change_messages(
        read_topic(spark, changes_path) if changes_path else None,
        read_topic(spark, snapshot_path) if snapshot_path else None,
    )


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).drop("ok", "value", "arrival_ts")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select("source", "msg_offset", "value")


def table_changes(changes: DataFrame, table: str, types=None, database: str | None = SHOP_DATABASE) -> DataFrame:
    """One table's usable changes, optionally restricted to change types."""
    cond = F.col("table_name") == table
    if database is not None:
        cond = cond & (F.col("database") == database)
    if types:
        cond = cond & F.col("type").isin(*types)
    return changes.where(cond)


def changed(col: str) -> Column:
    """The old image holds the key ``col`` (a previous null counts)."""
    return F.coalesce(F.map_contains_key(F.col("old"), F.lit(col)), F.lit(False))


def changed_from_value(col: str) -> Column:
    """The old image holds a non-null previous value of ``col``."""
    return F.col("old").getItem(col).isNotNull()
