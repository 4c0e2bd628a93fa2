"""Fact tables from row changes.

Each fact selects one source table's changes of database ``shop``, projects
the map keys it needs (map keys are not pruned by the optimiser, so they are
projected right after the table filter) and types them once: ids and codes
stay text, money is ``decimal(16,2)``, quantities ``int`` and change-row
times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.money import to_int, to_money
from shoptide.functions.time import text_to_ts
from shoptide.operators.joins import lookup_inner, lookup_left
from shoptide.sources.changes import CHANGES, changed, changed_from_value, table_changes


def d(key: str):
    """A value of the change's data image."""
    return F.col("data").getItem(key)


def o(key: str):
    """A previous value from the change's old image."""
    return F.col("old").getItem(key)


def change_facts(changes: DataFrame) -> DataFrame:
    """Usable changes of the row-change topic (not the bootstrap)."""
    return changes.where(F.col("source") == CHANGES)


def cart_adds(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """Cart inserts, and updates that raise ``sku_num`` (by the increase)."""
    cart = table_changes(change_facts(changes), "cart_info", ["insert", "update"])
    new_num = to_int(d("sku_num"))
    old_num = to_int(o("sku_num"))
    is_insert = F.col("type") == "insert"
    raised = changed_from_value("sku_num") & (new_num > old_num)
    qty = F.when(is_insert, new_num).otherwise(new_num - old_num)
    rows = cart.where(is_insert | F.coalesce(raised, F.lit(False))).select(
        "msg_offset",
        d("id").alias("cart_id"),
        d("user_id").alias("user_id"),
        d("sku_id").alias("sku_id"),
        qty.alias("sku_num"),
        d("source_type").alias("source_type"),
        text_to_ts(d("create_time")).alias("create_time"),
        text_to_ts(d("operate_time")).alias("operate_time"),
    )
    rows = lookup_inner(rows, dic, "source_type", "source_type_name")
    return rows.select(
        "msg_offset", "cart_id", "user_id", "sku_id", "sku_num", "source_type", "source_type_name",
        "create_time", "operate_time",
        F.coalesce("operate_time", "create_time").alias("add_time"),
    )


def order_wide(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """Every order line joined to every header insert and update.

    One row per (line, header change) — the log the downstream facts need
    (placed lines read the insert version, cancellations the updates), so it
    is never compacted by line id alone.  Activity and coupon links are
    left-joined by line id; the line's source type is looked up inner.
    """
    cf = change_facts(changes)
    lines = table_changes(cf, "order_detail", ["insert"]).select(
        F.col("msg_offset").alias("line_offset"),
        d("id").alias("order_detail_id"),
        d("order_id").alias("order_id"),
        d("sku_id").alias("sku_id"),
        to_int(d("sku_num")).alias("sku_num"),
        to_money(d("order_price")).alias("order_price"),
        text_to_ts(d("create_time")).alias("order_create_time"),
        d("source_type").alias("source_type"),
        to_money(d("split_activity_amount")).alias("split_activity_amount"),
        to_money(d("split_coupon_amount")).alias("split_coupon_amount"),
        to_money(d("split_total_amount")).alias("split_total_amount"),
    )
    headers = table_changes(cf, "order_info", ["insert", "update"]).select(
        d("id").alias("order_id"),
        F.col("msg_offset").alias("header_offset"),
        F.col("ts").alias("header_ts"),
        "type",
        "old",
        d("order_status").alias("order_status"),
        d("user_id").alias("user_id"),
        d("province_id").alias("province_id"),
        text_to_ts(d("operate_time")).alias("header_operate_time"),
    )
    activity = table_changes(cf, "order_detail_activity", ["insert"]).select(
        d("order_detail_id").alias("order_detail_id"),
        d("activity_id").alias("activity_id"),
        d("activity_rule_id").alias("activity_rule_id"),
    )
    coupon = table_changes(cf, "order_detail_coupon", ["insert"]).select(
        d("order_detail_id").alias("order_detail_id"),
        d("coupon_id").alias("coupon_id"),
    )
    wide = (
        lines.join(headers, "order_id", "inner")
        .join(activity, "order_detail_id", "left")
        .join(coupon, "order_detail_id", "left")
    )
    wide = lookup_inner(wide, dic, "source_type", "source_type_name")
    return wide.select(
        "order_detail_id", "order_id", "header_offset", "header_ts", "type", "old", "order_status",
        "user_id", "province_id", "sku_id", "sku_num", "order_create_time", "source_type_name",
        "activity_id", "activity_rule_id", "coupon_id",
        (F.col("sku_num") * F.col("order_price")).cast("decimal(16,2)").alias("split_original_amount"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount", "header_operate_time", "line_offset",
    )


WIDE_COLUMNS = [
    "order_detail_id", "order_id", "header_offset", "type", "old", "order_status", "user_id",
    "province_id", "sku_id", "sku_num", "order_create_time", "source_type_name", "activity_id",
    "activity_rule_id", "coupon_id", "split_original_amount", "split_activity_amount",
    "split_coupon_amount", "split_total_amount",
]

PLACED_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_num", "order_create_time",
    "activity_id", "coupon_id", "split_original_amount", "split_activity_amount",
    "split_coupon_amount", "split_total_amount",
]


def orders_placed(wide: DataFrame) -> DataFrame:
    """Wide rows of the header insert: one per order line placed.

    Keeps the header version ``(header_ts, header_offset)`` for de-duplication, and the
    offset of the line's own message.
    """
    return wide.where(F.col("type") == "insert").select(*PLACED_COLUMNS, "header_ts", "header_offset", "line_offset")


def orders_cancelled(wide: DataFrame) -> DataFrame:
    """Lines of header updates that moved the order to status 1003."""
    return wide.where(
        (F.col("type") == "update") & F.col("old").getItem("order_status").isNotNull()
        & (F.col("order_status") == "1003")
    ).select(
        "order_detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_num",
        F.col("header_operate_time").alias("cancel_time"), "split_total_amount",
    )


def latest_lines(placed: DataFrame) -> DataFrame:
    """The latest version of each placed line by ``(header_ts, header_offset)``."""
    pick = F.max_by(F.struct(*PLACED_COLUMNS), F.struct("header_ts", "header_offset"))
    return placed.groupBy("order_detail_id").agg(pick.alias("l")).select(
        *[F.col(f"l.{c}").alias(c) for c in PLACED_COLUMNS]
    )


def payments(changes: DataFrame, placed: DataFrame, dic: DataFrame) -> DataFrame:
    """Successful payment changes joined to the placed lines of their order, with
    the payment message's offset."""
    pay = table_changes(change_facts(changes), "payment_info", ["update"]).where(
        (d("payment_status") == "1602") & changed_from_value("payment_status")
    ).select(
        d("order_id").alias("order_id"),
        d("payment_type").alias("payment_type_code"),
        text_to_ts(d("callback_time")).alias("callback_time"),
        "msg_offset",
    )
    pay = lookup_inner(pay, dic, "payment_type_code", "payment_type_name")
    lines = placed.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "province_id", "sku_num",
        "split_original_amount", "split_activity_amount", "split_coupon_amount",
        F.col("split_total_amount").alias("split_payment_amount"),
    )
    return lines.join(pay, "order_id", "inner").select(
        "order_detail_id", "order_id", "user_id", "sku_id", "province_id", "payment_type_code",
        "payment_type_name", "callback_time", "sku_num", "split_original_amount",
        "split_activity_amount", "split_coupon_amount", "split_payment_amount", "msg_offset",
    )


def refunds(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund inserts with the order's province (from its move to 1005) and the
    message's offset."""
    cf = change_facts(changes)
    ref = table_changes(cf, "order_refund_info", ["insert"]).select(
        d("id").alias("refund_id"),
        d("user_id").alias("user_id"),
        d("order_id").alias("order_id"),
        d("sku_id").alias("sku_id"),
        text_to_ts(d("create_time")).alias("create_time"),
        d("refund_type").alias("refund_type_code"),
        d("refund_reason_type").alias("refund_reason_type_code"),
        d("refund_reason_txt").alias("refund_reason_txt"),
        to_int(d("refund_num")).alias("refund_num"),
        to_money(d("refund_amount")).alias("refund_amount"),
        "msg_offset",
    )
    refunding = (
        table_changes(cf, "order_info", ["update"])
        .where((d("order_status") == "1005") & changed("order_status"))
        .groupBy(d("id").alias("order_id"))
        .agg(F.min_by(d("province_id"), F.struct("ts", "msg_offset")).alias("province_id"))
    )
    out = ref.join(refunding, "order_id", "left")
    out = lookup_left(out, dic, "refund_type_code", "refund_type_name")
    out = lookup_left(out, dic, "refund_reason_type_code", "refund_reason_type_name")
    return out.select(
        "refund_id", "user_id", "order_id", "sku_id", "province_id",
        F.to_date("create_time").alias("date_id"), "create_time", "refund_type_code",
        "refund_type_name", "refund_reason_type_code", "refund_reason_type_name",
        "refund_reason_txt", "refund_num", "refund_amount", "msg_offset",
    )


def coupon_gets(changes: DataFrame) -> DataFrame:
    rows = table_changes(change_facts(changes), "coupon_use", ["insert"])
    return rows.select(
        d("id").alias("coupon_use_id"), d("coupon_id").alias("coupon_id"),
        d("user_id").alias("user_id"), text_to_ts(d("get_time")).alias("get_time"),
    ).select("coupon_use_id", "coupon_id", "user_id", F.to_date("get_time").alias("date_id"), "get_time")


def _coupon_update(changes: DataFrame, key: str, out_time: str) -> DataFrame:
    rows = table_changes(change_facts(changes), "coupon_use", ["update"]).where(changed(key))
    return rows.select(
        "msg_offset", d("id").alias("coupon_use_id"), d("coupon_id").alias("coupon_id"),
        d("user_id").alias("user_id"), d("order_id").alias("order_id"),
        text_to_ts(d(key)).alias(out_time),
    ).select(
        "msg_offset", "coupon_use_id", "coupon_id", "user_id", "order_id",
        F.to_date(out_time).alias("date_id"), out_time,
    )


def coupon_orders(changes: DataFrame) -> DataFrame:
    """Coupon updates whose old image has the key ``using_time`` (null too)."""
    return _coupon_update(changes, "using_time", "order_time")


def coupon_pays(changes: DataFrame) -> DataFrame:
    """Coupon updates whose old image has the key ``used_time`` (null too)."""
    return _coupon_update(changes, "used_time", "payment_time")


def favor_adds(changes: DataFrame) -> DataFrame:
    """Favourite inserts and un-cancel updates, of ``favor_info`` only."""
    rows = table_changes(change_facts(changes), "favor_info", ["insert", "update"]).where(
        (F.col("type") == "insert") | ((o("is_cancel") == "1") & (d("is_cancel") == "0"))
    )
    return rows.select(
        "msg_offset", d("id").alias("favor_id"), d("user_id").alias("user_id"),
        d("sku_id").alias("sku_id"), text_to_ts(d("create_time")).alias("create_time"),
    ).select("msg_offset", "favor_id", "user_id", "sku_id", F.to_date("create_time").alias("date_id"), "create_time")


def comments(changes: DataFrame, dic: DataFrame) -> DataFrame:
    rows = table_changes(change_facts(changes), "comment_info", ["insert"]).select(
        d("id").alias("comment_id"), d("user_id").alias("user_id"), d("sku_id").alias("sku_id"),
        d("order_id").alias("order_id"), text_to_ts(d("create_time")).alias("create_time"),
        d("appraise").alias("appraise_code"),
    )
    rows = lookup_left(rows, dic, "appraise_code", "appraise_name")
    return rows.select(
        "comment_id", "user_id", "sku_id", "order_id", F.to_date("create_time").alias("date_id"),
        "create_time", "appraise_code", "appraise_name",
    )


def registrations(changes: DataFrame) -> DataFrame:
    rows = table_changes(change_facts(changes), "user_info", ["insert"])
    return rows.select(
        d("id").alias("user_id"), text_to_ts(d("create_time")).alias("create_time"),
        F.col("ts").alias("register_ts"),
    ).select("user_id", F.to_date("create_time").alias("date_id"), "create_time", "register_ts")


ORDER_COLUMNS = [
    "order_id", "user_id", "province_id", "order_status", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "create_time", "operate_time",
]


def order_versions(changes: DataFrame) -> DataFrame:
    """Typed order header images with their version ``(ts, msg_offset)``."""
    rows = table_changes(change_facts(changes), "order_info", ["insert", "update", "delete"])
    return rows.select(
        d("id").alias("order_id"), d("user_id").alias("user_id"), d("province_id").alias("province_id"),
        d("order_status").alias("order_status"),
        *[to_money(d(c)).alias(c) for c in (
            "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount")],
        text_to_ts(d("create_time")).alias("create_time"),
        text_to_ts(d("operate_time")).alias("operate_time"),
        F.col("ts").alias("last_change_ts"),
        F.struct("ts", "msg_offset").alias("version"),
        "type",
        (F.col("type") == "delete").alias("deleted"),
    )


def current_orders(changes: DataFrame) -> DataFrame:
    """Latest image per order id.  A delete removes the order until a later insert;
    updates that arrive in between do not bring it back."""
    return existing_orders(merged_order_states(order_states(changes)))


_VERSION = "struct<ts:timestamp,msg_offset:bigint>"
ORDER_STATE = (
    f"order_id string, version {_VERSION}, image struct<user_id:string,province_id:string,order_status:string,"
    "total_amount:decimal(16,2),activity_reduce_amount:decimal(16,2),coupon_reduce_amount:decimal(16,2),"
    "original_total_amount:decimal(16,2),create_time:timestamp,operate_time:timestamp,last_change_ts:timestamp>, "
    f"deleted {_VERSION}, inserted {_VERSION}"
)


def order_states(changes: DataFrame) -> DataFrame:
    """Every header change as a state of its order: the image, and whether it deleted or inserted it."""
    v = order_versions(changes)
    return v.select(
        "order_id", "version", F.struct(*ORDER_COLUMNS[1:], "last_change_ts").alias("image"),
        *[F.when(F.col("type") == kind, F.col("version")).alias(name)
          for kind, name in (("delete", "deleted"), ("insert", "inserted"))],
    )


def merged_order_states(states: DataFrame) -> DataFrame:
    """One state per order: its latest image, delete and insert.  States can be merged again, in any order."""
    return states.groupBy("order_id").agg(
        F.max("version").alias("version"), F.max_by("image", "version").alias("image"),
        F.max("deleted").alias("deleted"), F.max("inserted").alias("inserted"))


def existing_orders(states: DataFrame) -> DataFrame:
    """Orders that were not deleted since their last insert."""
    there = F.col("deleted").isNull() | F.coalesce(F.col("inserted") > F.col("deleted"), F.lit(False))
    return states.where(there).select("order_id", *[f"image.{c}" for c in ORDER_COLUMNS[1:]], "image.last_change_ts")
