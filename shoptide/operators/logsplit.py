"""Behaviour-log layer: the is_new repair and the split into start, page,
display, action and error tables.

The repair needs each device's first record over its whole history.  That
is an aggregate (``min_by`` on ``(ts, msg_offset)``), so a device that sends
a large share of all traffic is collapsed by partial aggregation instead of
being sorted in one task; the per-device anchor is then joined back, where
adaptive execution splits a skewed device across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.time import epoch_ms_to_ts


#: How records are ordered to find a device's first: by event time, or as they arrived.
BY_TIME, BY_ARRIVAL = ("ts_ms", "msg_offset"), ("msg_offset",)


def device_anchors(records: DataFrame, order: tuple[str, ...] = BY_TIME) -> DataFrame:
    """Per device, the anchor day fixed by its first record in ``order``.

    The anchor is the first record's UTC day when that record says new
    ('1'), otherwise the day before.
    """
    first = F.min_by(
        F.struct(F.to_date("ts").alias("day"), F.col("common.is_new").alias("is_new")),
        F.struct(*order),
    )
    return (
        records.groupBy(F.col("common.mid").alias("mid"))
        .agg(first.alias("f"))
        .select(
            "mid",
            F.when(F.col("f.is_new") == "1", F.col("f.day"))
            .otherwise(F.date_sub(F.col("f.day"), 1))
            .alias("anchor_day"),
        )
    )


def repaired_is_new(raw: str = "is_new_raw", anchor: str = "anchor_day", ts: str = "ts"):
    """'1' survives only on the anchor day; other values are left alone."""
    return (
        F.when((F.col(raw) == "1") & (F.to_date(ts) != F.col(anchor)), F.lit("0"))
        .otherwise(F.col(raw))
    )


def repair_is_new(records: DataFrame, order: tuple[str, ...] = BY_TIME, anchors: DataFrame | None = None) -> DataFrame:
    """Valid records with ``common.is_new`` repaired and ``is_new_raw`` kept.

    Adds top-level ``mid``, ``uid``, ``is_new`` and ``is_new_raw``.  Only
    records that claim '1' can change, so only they are joined to the
    device anchors; every other record passes through without a shuffle.
    Where ``records`` are only a part of the log, ``anchors`` are those of all of it.
    """
    if anchors is None:
        anchors = device_anchors(records, order)
    base = (
        records.withColumn("mid", F.col("common.mid"))
        .withColumn("uid", F.col("common.uid"))
        .withColumn("is_new_raw", F.col("common.is_new"))
    )
    claims = F.coalesce(F.col("is_new_raw") == "1", F.lit(False))
    fixed = (
        base.where(claims).join(anchors, "mid", "left")
        .withColumn("is_new", repaired_is_new("is_new_raw", "anchor_day"))
        .drop("anchor_day")
    )
    kept = base.where(~claims).withColumn("is_new", F.col("is_new_raw"))
    both = fixed.unionByName(kept)
    return both.withColumn("common", F.col("common").withField("is_new", F.col("is_new")))


def start_records(records: DataFrame) -> DataFrame:
    """Whole records that carry ``start``; they yield no page rows."""
    return records.where(F.col("kind") == "start").drop("page", "displays", "actions")


def page_records(records: DataFrame) -> DataFrame:
    """Records without ``start``; displays and actions are split off."""
    return (
        records.where(F.col("kind") == "page")
        .drop("start", "displays", "actions")
        .withColumn("is_entry", F.col("page.last_page_id").isNull())
    )


def error_records(records: DataFrame) -> DataFrame:
    """Every record with an ``err`` object, starts and pages alike."""
    return records.where(F.col("has_err"))


def display_records(records: DataFrame) -> DataFrame:
    """One row per display, stamped with the parent's page id, ts and common."""
    return records.where(F.col("kind") == "page").select(
        "msg_offset",
        "ts",
        "common",
        F.col("page.page_id").alias("page_id"),
        F.posexplode("displays").alias("display_pos", "display"),
    ).select(
        "msg_offset", "display_pos", "ts", "common", "page_id",
        "display.display_type", "display.item", "display.item_type",
        F.col("display.order").alias("display_order"), "display.pos_id",
    )


def action_records(records: DataFrame) -> DataFrame:
    """One row per action; ``ts`` is the parent page's, ``action_ts`` its own."""
    return records.where(F.col("kind") == "page").select(
        "msg_offset",
        "ts",
        "common",
        F.col("page.page_id").alias("page_id"),
        F.posexplode("actions").alias("action_pos", "action"),
    ).select(
        "msg_offset", "action_pos", "ts", "common", "page_id",
        "action.action_id", "action.item", "action.item_type",
        epoch_ms_to_ts("action.ts").alias("action_ts"),
    )


def _array_size(name: str):
    return F.when(F.col(name).isNull(), F.lit(0)).otherwise(F.size(name)).cast("int")


def ingest_summary(parsed: DataFrame, anchors: DataFrame) -> DataFrame:
    """One row per distinct log message with its kind and split counts."""
    # Displays and actions are counted first, so the join by device moves short rows only.
    counted = parsed.select(
        "msg_offset",
        "kind",
        F.col("common.mid").alias("mid"),
        F.col("common.uid").alias("uid"),
        "ts",
        F.when(F.col("valid"), F.col("common.is_new")).alias("_is_new_raw"),
        "has_err",
        _array_size("displays").alias("n_displays"),
        _array_size("actions").alias("n_actions"),
    )
    return counted.join(anchors, "mid", "left").select(
        "msg_offset", "kind", "mid", "uid", "ts", repaired_is_new("_is_new_raw", "anchor_day").alias("is_new"),
        "has_err", "n_displays", "n_actions",
    )
