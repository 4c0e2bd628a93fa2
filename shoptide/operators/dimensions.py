"""Dimension layer: routing rules, current-state dimension tables and the
flattened SKU snowflake.

Routing rules come from a config change stream.  A change is routed by the
rule in force at its own time, so rules are turned into validity intervals
``[valid_from, valid_to)`` per source table and joined to the changes on the
table name plus the interval.  The rule table is configuration (a handful of
rows), so the planner broadcasts it after checking its size.

Dimension state is kept in long form ``(sink_table, pk, column_name,
value)``: one row per key and column.  That makes "only the columns present
are written", "new rule columns extend the table" and "last write wins per
column" one ``max_by`` aggregate, and replaying a batch gives the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.sources.changes import SHOP_DATABASE, SNAPSHOT, UPSERT_TYPES

RULE_COLUMNS = ("source_table", "sink_table", "sink_columns", "sink_pk", "sink_extend")


def rule_changes(rules: DataFrame) -> DataFrame:
    """Config changes with the image that applies (``before`` for deletes)."""
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return rules.select(
        "change_id", "op", "ts_ms",
        img.getField("source_table").alias("source_table"),
        F.when(F.col("op") != "d", F.col("after")).alias("image"),
    )


def _rule_fields(image: str = "image"):
    cols = F.transform(F.split(F.col(f"{image}.sink_columns"), ","), lambda c: F.trim(c))
    return [
        F.col(f"{image}.sink_table").alias("sink_table"),
        cols.alias("sink_columns"),
        F.coalesce(F.col(f"{image}.sink_pk"), F.lit("id")).alias("sink_pk"),
        F.col(f"{image}.sink_extend").alias("sink_extend"),
    ]


def current_rules(rules: DataFrame) -> DataFrame:
    """Latest image per source table by ``(ts_ms, change_id)``; deletes drop it."""
    last = F.max_by(F.struct("op", "image"), F.struct("ts_ms", "change_id"))
    latest = rule_changes(rules).groupBy("source_table").agg(last.alias("l"))
    return latest.where(F.col("l.op") != "d").select(
        "source_table", *_rule_fields("l.image")
    )


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Each rule version with the time span it is in force (deletes end it)."""
    w = Window.partitionBy("source_table").orderBy("ts_ms", "change_id")
    ch = rule_changes(rules).withColumn("valid_to", F.lead("ts_ms").over(w))
    return ch.where(F.col("op") != "d").select(
        "source_table", F.col("ts_ms").alias("valid_from"), "valid_to", *_rule_fields("image")
    )


def routed_cells(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed changes exploded to one row per sink column present in ``data``.

    Columns: ``sink_table``, ``pk``, ``column_name``, ``value`` and the write
    order ``(ts, source_rank, msg_offset)`` with the bootstrap ranked first.
    """
    ch = changes.where(
        (F.col("database") == SHOP_DATABASE) & F.col("type").isin(*UPSERT_TYPES)
    ).select(
        "table_name", "data", "ts", "msg_offset",
        F.when(F.col("source") == SNAPSHOT, 0).otherwise(1).alias("source_rank"),
    )
    iv = rule_intervals(rules)
    t_ms = F.unix_millis(F.col("ts"))
    cond = (
        (F.col("table_name") == F.col("source_table"))
        & (F.col("valid_from") <= t_ms)
        & (F.col("valid_to").isNull() | (t_ms < F.col("valid_to")))
    )
    routed = ch.join(iv, cond, "inner").withColumn("pk", F.col("data")[F.col("sink_pk")])
    routed = routed.where(F.col("pk").isNotNull())
    kept = F.map_filter("data", lambda k, v: F.array_contains(F.col("sink_columns"), k))
    return routed.select(
        "sink_table", "pk", "ts", "source_rank", "msg_offset",
        F.explode(kept).alias("column_name", "value"),
    )


def dimension_cells(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Final value per sink table, key and column (last write wins)."""
    last = F.max_by(F.col("value"), F.struct("ts", "source_rank", "msg_offset"))
    return routed_cells(changes, rules).groupBy("sink_table", "pk", "column_name").agg(
        last.alias("value")
    )


def dimension_history(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Every value a dimension attribute has had, with the time it held.

    Of several writes at one time the last counts, and a value equal to the one before
    opens no new version.  Numbers were read from JSON by value, so 10.00 equals 10.
    """
    last = F.max_by(F.struct("value"), F.struct("source_rank", "msg_offset"))
    cell = ["sink_table", "pk", "column_name"]
    by_time = routed_cells(changes, rules).groupBy(*cell, "ts").agg(last.alias("w")).select(*cell, "ts", "w.value")
    in_time = Window.partitionBy(*cell).orderBy("ts")
    opened = by_time.withColumn("_first", F.lag("ts").over(in_time).isNull()).withColumn(
        "_before", F.lag("value").over(in_time)).where(F.col("_first") | ~F.col("value").eqNullSafe(F.col("_before")))
    return opened.select(*cell, "value", F.col("ts").alias("valid_from"), F.lead("ts").over(in_time).alias("valid_to"))


def dimension_table(cells: DataFrame, sink_table: str, columns: list[str]) -> DataFrame:
    """One dimension as a wide table: ``pk`` plus the named columns.

    A key with any stored column is a row; missing columns are null.
    """
    one = cells.where(F.col("sink_table") == sink_table)
    aggs = [F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns]
    return one.groupBy("pk").agg(*aggs)


def sku_flat(cells: DataFrame) -> DataFrame:
    """SKU → product, brand and category 3 → 2 → 1, left-joined throughout."""
    sku = dimension_table(cells, "dim_sku_info", ["spu_id", "tm_id", "category3_id"]).withColumnRenamed("pk", "sku_id")
    spu = dimension_table(cells, "dim_spu_info", ["spu_name"]).select(
        F.col("pk").alias("_spu_pk"), "spu_name"
    )
    tm = dimension_table(cells, "dim_base_trademark", ["tm_name"]).select(
        F.col("pk").alias("_tm_pk"), "tm_name"
    )
    c3 = dimension_table(cells, "dim_base_category3", ["name", "category2_id"]).select(
        F.col("pk").alias("_c3_pk"), F.col("name").alias("category3_name"), F.col("category2_id")
    )
    c2 = dimension_table(cells, "dim_base_category2", ["name", "category1_id"]).select(
        F.col("pk").alias("_c2_pk"), F.col("name").alias("category2_name"), F.col("category1_id")
    )
    c1 = dimension_table(cells, "dim_base_category1", ["name"]).select(
        F.col("pk").alias("_c1_pk"), F.col("name").alias("category1_name")
    )
    out = (
        sku.join(spu, F.col("spu_id") == F.col("_spu_pk"), "left")
        .join(tm, F.col("tm_id") == F.col("_tm_pk"), "left")
        .join(c3, F.col("category3_id") == F.col("_c3_pk"), "left")
        .join(c2, F.col("category2_id") == F.col("_c2_pk"), "left")
        .join(c1, F.col("category1_id") == F.col("_c1_pk"), "left")
    )
    return out.select(
        "sku_id", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name",
        "category2_id", "category2_name", "category1_id", "category1_name",
    )


def province_names(cells: DataFrame) -> DataFrame:
    return dimension_table(cells, "dim_base_province", ["name"]).select(
        F.col("pk").alias("province_id"), F.col("name").alias("province_name")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
