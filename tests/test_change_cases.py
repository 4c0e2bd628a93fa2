"""Hand-built row-change cases for facts, dimensions, summaries and reports."""

import datetime as dt
from decimal import Decimal

from tables import change, text_time, write_inputs

from shoptide.plans import jobs

S = int(dt.datetime(2024, 5, 10, 8, tzinfo=dt.timezone.utc).timestamp())


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def detail(i, order, sku, num, price, total, t, act=None, cpn=None, source="2401"):
    return {"id": i, "order_id": order, "sku_id": sku, "sku_num": num, "order_price": price,
            "create_time": t, "source_type": source, "split_total_amount": total,
            "split_activity_amount": act, "split_coupon_amount": cpn}


def header(order, user, status, t, province=1, op_time=None, total=0):
    return {"id": order, "user_id": user, "order_status": status, "create_time": t, "operate_time": op_time,
            "province_id": province, "total_amount": total, "activity_reduce_amount": 0,
            "coupon_reduce_amount": 0, "original_total_amount": total}


def test_cart_adds_quantities_and_unknown_source(spark, scratch):
    t = text_time(10, 8)
    base = {"id": 1, "user_id": "7", "sku_id": 5, "create_time": t, "operate_time": None, "source_type": "2401"}
    ch = [
        change("cart_info", "insert", S, dict(base, sku_num=2)),
        change("cart_info", "update", S + 1, dict(base, sku_num=5, operate_time=text_time(10, 9)), {"sku_num": 2}),
        change("cart_info", "update", S + 2, dict(base, sku_num=4), {"sku_num": 5}),
        change("cart_info", "update", S + 3, dict(base, sku_num=4, cart_price=3), {"cart_price": 2}),
        change("cart_info", "insert", S + 4, dict(base, id=2, sku_num=1, source_type="2499")),
    ]
    root = write_inputs(scratch, changes=ch)
    assert rows(jobs.cart_add_facts(spark, root), "msg_offset", "sku_num", "source_type_name") == [
        (0, 2, "search"), (1, 3, "search")]


def test_order_wide_placed_cancelled_and_paid(spark, scratch):
    t = text_time(10, 8)
    ch = [
        change("order_info", "insert", S, header(100, 7, "1001", t, total=60)),
        change("order_detail", "insert", S, detail(1, 100, 11, 2, 20.00, 36.00, t, act=4.00)),
        change("order_detail", "insert", S, detail(2, 100, 12, 1, 20.00, 20.00, t)),
        change("order_detail_activity", "insert", S, {"id": 1, "order_detail_id": 1, "activity_id": 3,
                                                      "activity_rule_id": 4}),
        change("order_info", "update", S + 60, header(100, 7, "1003", t, op_time=text_time(10, 8, 1)),
               {"order_status": "1001"}),
    ]
    root = write_inputs(scratch, changes=ch)
    assert jobs.order_wide_facts(spark, root).count() == 4
    placed = rows(jobs.order_placed_facts(spark, root), "order_detail_id", "split_original_amount", "activity_id")
    assert placed == [("1", Decimal("40.00"), "3"), ("2", Decimal("20.00"), None)]
    cancelled = rows(jobs.order_cancel_facts(spark, root), "order_detail_id", "cancel_time")
    assert cancelled == [("1", dt.datetime(2024, 5, 10, 8, 1)), ("2", dt.datetime(2024, 5, 10, 8, 1))]


def test_payment_joins_the_placed_version_only(spark, scratch):
    t = text_time(10, 8)
    ch = [
        change("order_info", "insert", S, header(100, 7, "1001", t)),
        change("order_detail", "insert", S, detail(1, 100, 11, 1, 10.00, 10.00, t)),
        change("order_info", "update", S + 5, header(100, 7, "1002", t), {"order_status": "1001"}),
        change("order_info", "update", S + 9, header(100, 7, "1004", t), {"order_status": "1002"}),
        change("payment_info", "update", S + 5, {"order_id": 100, "payment_type": "1101", "payment_status": "1602",
                                                 "callback_time": text_time(10, 8, 0, 5)},
               {"payment_status": "1601"}),
        change("payment_info", "update", S + 6, {"order_id": 100, "payment_type": "1199", "payment_status": "1602",
                                                 "callback_time": text_time(10, 8, 0, 6)},
               {"payment_status": "1601"}),
    ]
    root = write_inputs(scratch, changes=ch)
    assert rows(jobs.payment_success_facts(spark, root), "order_detail_id", "payment_type_name") == [("1", "wallet")]


def test_coupon_keys_and_favourites(spark, scratch):
    cu = {"id": 9, "coupon_id": 2, "user_id": 7, "order_id": 100, "get_time": text_time(10, 1),
          "using_time": text_time(10, 2), "used_time": None}
    ch = [
        change("coupon_use", "insert", S, cu),
        change("coupon_use", "update", S + 1, cu, {"using_time": None}),
        change("coupon_use", "update", S + 2, dict(cu, used_time=text_time(10, 3)), {"used_time": None}),
        change("favor_info", "insert", S, {"id": 1, "user_id": 7, "sku_id": 5, "create_time": text_time(9, 1),
                                           "is_cancel": "0"}),
        change("favor_info", "update", S + 3, {"id": 1, "user_id": 7, "sku_id": 5, "create_time": text_time(9, 1),
                                               "is_cancel": "0"}, {"is_cancel": "1"}),
        change("cart_info", "update", S + 4, {"id": 3, "is_cancel": "0"}, {"is_cancel": "1"}),
    ]
    root = write_inputs(scratch, changes=ch)
    assert rows(jobs.coupon_order_facts(spark, root), "msg_offset") == [(1,)]
    assert rows(jobs.coupon_pay_facts(spark, root), "msg_offset") == [(2,)]
    life = jobs.coupon_lifecycle(spark, root).collect()[0]
    assert life["order_id"] == "100" and life["hours_to_use"] == 2.0
    assert rows(jobs.favor_add_facts(spark, root), "msg_offset") == [(3,), (4,)]


def test_comments_keep_unknown_appraisal(spark, scratch):
    c = {"id": 1, "user_id": 7, "sku_id": 5, "order_id": 100, "create_time": text_time(10, 1)}
    ch = [change("comment_info", "insert", S, dict(c, appraise="1201")),
          change("comment_info", "insert", S, dict(c, id=2, appraise="1205"))]
    root = write_inputs(scratch, changes=ch)
    assert rows(jobs.comment_facts(spark, root), "comment_id", "appraise_name") == [("1", "good"), ("2", None)]
    summary = jobs.sku_interaction_summary(spark, root).collect()[0]
    assert (summary["good"], summary["other_comments"]) == (1, 1)


def test_money_keeps_its_digits(spark, scratch):
    t = text_time(10, 8)
    ch = ['{"database":"shop","table":"order_info","type":"insert","ts":%d,"data":{"id":1,"user_id":7,'
          '"order_status":"1001","total_amount":99999999999999.99,"create_time":"%s"}}' % (S, t)]
    root = write_inputs(scratch, changes=ch)
    cur = jobs.order_info_current(spark, root).collect()[0]
    assert cur["total_amount"] == Decimal("99999999999999.99")
    data = jobs.change_ingest(spark, root).collect()[0]["data"]
    assert data["total_amount"] == "99999999999999.99"


def test_order_window_unique_and_new_users(spark, scratch):
    ch = []
    for i, (day, amount) in enumerate([(1, 60), (1, 40), (2, 10)]):
        t = text_time(day, 8, 0, i)
        ch.append(change("order_info", "insert", S, header(100 + i, 7, "1001", t)))
        ch.append(change("order_detail", "insert", S, detail(i, 100 + i, 5, 1, amount, amount, t)))
    root = write_inputs(scratch, changes=ch)
    got = rows(jobs.order_window_summary(spark, root), "dt", "order_unique_user_count", "order_new_user_count",
               "order_origin_total_amount")
    assert [(r[1], r[2]) for r in got] == [(1, 1), (1, 0)]
    assert sum(r[3] for r in got if r[0] == dt.date(2024, 5, 1)) == 100


def test_dimension_upsert_and_rule_changes(spark, scratch):
    rules = [
        (1, "r", 0, None, {"source_table": "base_trademark", "sink_table": "dim_base_trademark",
                           "sink_columns": "id, tm_name", "sink_pk": None, "sink_extend": None}),
        (2, "r", 0, None, {"source_table": "base_province", "sink_table": "dim_base_province",
                           "sink_columns": "id,name", "sink_pk": "id", "sink_extend": None}),
        (3, "d", (S + 100) * 1000, {"source_table": "base_province", "sink_table": "dim_base_province",
                                    "sink_columns": "id,name", "sink_pk": "id", "sink_extend": None}, None),
    ]
    snap = [change("base_trademark", "bootstrap-insert", S, {"id": 1, "tm_name": "A", "extra": "x"})]
    ch = [
        change("base_trademark", "update", S + 1, {"id": 1, "tm_name": "B"}, {"tm_name": "A"}),
        change("base_trademark", "delete", S + 2, {"id": 1, "tm_name": "B"}),
        change("base_province", "insert", S + 1, {"id": 5, "name": "P"}),
        change("base_province", "insert", S + 200, {"id": 6, "name": "Q"}),
        change("base_trademark", "insert", S + 3, {"id": 2, "tm_name": None}),
    ]
    root = write_inputs(scratch, changes=ch, snapshot=snap, rules=rules)
    assert rows(jobs.dim_sync(spark, root), "sink_table", "pk", "column_name", "value") == [
        ("dim_base_province", "5", "id", "5"), ("dim_base_province", "5", "name", "P"),
        ("dim_base_trademark", "1", "id", "1"), ("dim_base_trademark", "1", "tm_name", "B"),
        ("dim_base_trademark", "2", "id", "2"), ("dim_base_trademark", "2", "tm_name", None),
    ]
    current = rows(jobs.routing_rules_current(spark, root), "source_table", "sink_columns", "sink_pk")
    assert current == [("base_trademark", ["id", "tm_name"], "id")]


def test_brand_alignment_names_and_null_keys(spark, scratch):
    t1, t2 = text_time(10, 8), text_time(10, 9)
    snap = [
        change("sku_info", "bootstrap-insert", S - 100, {"id": 1, "spu_id": 1, "tm_id": 3, "category3_id": 30}),
        change("sku_info", "bootstrap-insert", S - 100, {"id": 2, "spu_id": 2, "tm_id": 3, "category3_id": 30}),
        change("sku_info", "bootstrap-insert", S - 100, {"id": 4, "spu_id": 2, "tm_id": None, "category3_id": 30}),
        change("base_trademark", "bootstrap-insert", S - 100, {"id": 3, "tm_name": "A"}),
    ]
    ch = [
        change("order_info", "insert", S, header(100, 7, "1001", t1)),
        change("order_detail", "insert", S, detail(1, 100, 1, 1, 5, 5, t1)),
        change("order_detail", "insert", S, detail(2, 100, 2, 1, 5, 5, t1)),
        change("base_trademark", "update", S + 30, {"id": 3, "tm_name": "B"}, {"tm_name": "A"}),
        change("order_info", "insert", S + 3600, header(101, 8, "1001", t2)),
        change("order_detail", "insert", S + 3600, detail(3, 101, 1, 1, 5, 5, t2)),
        change("order_info", "insert", S + 3600, header(102, 8, "1001", t2)),
        change("order_detail", "insert", S + 3600, detail(4, 102, 4, 1, 5, 5, t2)),
        change("order_refund_info", "insert", S + 3700, {"id": 1, "user_id": 8, "order_id": 101, "sku_id": 1,
                                                         "refund_type": "1501", "refund_num": 1, "refund_amount": 5,
                                                         "refund_reason_type": "1301", "create_time": t2}),
        change("order_refund_info", "insert", S + 3700, {"id": 2, "user_id": 8, "order_id": 102, "sku_id": 4,
                                                         "refund_type": "1501", "refund_num": 1, "refund_amount": 5,
                                                         "refund_reason_type": "1301", "create_time": t2}),
    ]
    root = write_inputs(scratch, changes=ch, snapshot=snap)
    day = "2024-05-10"
    brands = rows(jobs.brand_stats(spark, root, day), "trademark_id", "trademark_name", "order_count", "refund_count")
    # Brand 3 is renamed B before the second order; the names come from the
    # dimension state at query time, so every row carries B.
    assert brands == [("3", "B", 3, 1), (None, None, 1, 1)]
    stats = dict(rows(jobs.trade_stats(spark, root, day), "type", "value"))
    assert stats["order_count"] == 4 and stats["refund_count"] == 2
    provinces = rows(jobs.province_order_count(spark, root, day), "province_id", "order_count")
    assert provinces == [("1", 3)]
    assert jobs.gmv(spark, root, "2024-05-11").collect()[0]["gmv"] == 0
    assert jobs.trade_total(spark, root, "2024-05-11").count() == 0
    funnel = rows(jobs.funnel_uv(spark, root, "2024-05-11"), "page_id", "uv_ct")
    assert [v for _, v in funnel] == [0, 0, 0, 0, 0]


def test_full_outer_alignment_matches_null_keys(spark):
    from shoptide.operators.joins import full_outer_on

    orders = spark.createDataFrame([(None, 3), ("a", 1)], "k string, orders int")
    refunds = spark.createDataFrame([(None, 2), ("b", 5)], "k string, refunds int")
    got = rows(full_outer_on(orders, refunds, ["k"]), "k", "orders", "refunds")
    assert got == [("a", 1, None), ("b", None, 5), (None, 3, 2)]


def test_search_followed_by_order_within_a_day(spark):
    from shoptide.operators.analytics import searches_followed_by_order

    day = 86_400_000
    base = 1_714_550_000_000  # a search time; the cases sit around bucket edges
    searches = spark.createDataFrame(
        [(1, "u", base), (2, "u", base + 10), (3, "v", base), (4, "w", base), (5, None, base)],
        "msg_offset long, uid string, ts_ms long")
    orders = spark.createDataFrame(
        [("u", base + 10 + day), ("v", base + day + 1), ("w", base - 1), ("w", base)],
        "user_id string, t long").selectExpr("user_id", "timestamp_millis(t) AS order_create_time")
    got = rows(searches_followed_by_order(searches, orders), "msg_offset", "ordered")
    assert got == [(1, False), (2, True), (3, False), (4, True)]
