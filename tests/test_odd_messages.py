"""Single odd messages that must neither stop a job nor change its result."""

import datetime as dt

from tables import change, ms, page, text_time, write_inputs

from shoptide.functions.text import token_pattern, tokens
from shoptide.operators import summaries
from shoptide.plans import jobs, warehouse

S = int(dt.datetime(2024, 5, 10, 8, tzinfo=dt.timezone.utc).timestamp())


def test_text_after_the_object_and_impossible_times_are_quarantined(spark, scratch):
    good = page("m1", ms(1, 1), "home")
    log = [good, good + " trailing", good + ' {"x":1}', good + ',{"x":1}', good + "],[1",
           '{"common":{"mid":"m2"},"ts":1714550400000000000,"page":{"page_id":"home"}}',
           page("m3", ms(1, 1), "home", actions=[{"action_id": "cart_add", "ts": 1714550400000000000}]), good + "  \n"]
    changes = [
        change("order_info", "insert", S, {"id": 1}), change("order_info", "insert", S, {"id": 2}) + " x",
        change("order_info", "insert", 10**17, {"id": 3}),
    ]
    root = write_inputs(scratch, log=log, changes=changes)
    kinds = {r["msg_offset"]: r["kind"] for r in jobs.log_ingest_split(spark, root).collect()}
    assert kinds == {0: "page", 1: "dirty", 2: "dirty", 3: "dirty", 4: "dirty", 5: "dirty", 6: "page", 7: "page"}
    assert [r["msg_offset"] for r in jobs.change_ingest(spark, root).where("source = 'changes' and ok").collect()] == [0]


def test_home_and_detail_visitors_come_from_valid_page_views_without_a_stored_log(spark, scratch):
    # Made-up messages: repeats, an escaped page name, and records that aren't valid page views.
    good, at = page("m1", ms(1, 1), "home"), ms(1, 1)
    log = [good, good, page("m1", ms(1, 0), "good_detail", last="home"), page("m2", at, "cart", last="home"),
           page("m3", at, "home").replace("home", "\\u0068ome"), page("m4", at, "home") + " trailing", None,
           f'{{"common":{{"mid":5}},"ts":{at},"page":{{"page_id":"home"}}}}',
           f'{{"common":{{"mid":"m6"}},"ts":"{at}","page":{{"page_id":"home"}}}}',
           f'{{"common":{{"mid":"m7"}},"ts":{at},"start":{{"entry":"icon"}},"page":{{"page_id":"home"}}}}',
           f'{{"common":{{"mid":"m8"}},"ts":{at},"page":"home"}}']
    root = write_inputs(scratch, log=log)
    found = jobs.home_detail_window_summary(spark, root)
    assert not [layer for _, folder, _, layer in warehouse._LAYERS if folder == root and layer in ("log", "records")]
    counts = sorted((r["home_uv_ct"], r["good_detail_uv_ct"]) for r in found.collect())
    assert counts == [(0, 1), (2, 0)]
    pages = warehouse.Warehouse(spark, root).pages
    assert sorted(summaries.home_detail_windows(pages).collect()) == sorted(found.collect())


def test_update_after_delete_does_not_bring_an_order_back(spark, scratch):
    def order(i, status):
        return {"id": i, "order_status": status, "create_time": text_time(10, 8)}

    changes = [
        change("order_info", "insert", S, order(1, "1001")), change("order_info", "delete", S + 1, order(1, "1001")),
        change("order_info", "update", S + 2, order(1, "1002"), {"order_status": "1001"}),
        change("order_info", "insert", S, order(2, "1001")), change("order_info", "delete", S + 1, order(2, "1001")),
        change("order_info", "insert", S + 2, order(2, "1001")),
        change("order_info", "update", S + 3, order(2, "1002"), {"order_status": "1001"}),
    ]
    found = jobs.order_info_current(spark, write_inputs(scratch, changes=changes)).collect()
    assert [(r["order_id"], r["order_status"]) for r in found] == [("2", "1002")]


def test_cleared_coupon_time_is_not_the_earliest(spark, scratch):
    base = {"id": 1, "coupon_id": 3, "user_id": 7, "order_id": 9, "get_time": text_time(10, 8)}
    changes = [
        change("coupon_use", "insert", S, dict(base, order_id=None)),
        change("coupon_use", "update", S + 1, dict(base, using_time=text_time(10, 9)), {"using_time": None}),
        change("coupon_use", "update", S + 2, dict(base, using_time=None), {"using_time": text_time(10, 9)}),
    ]
    row = jobs.coupon_lifecycle(spark, write_inputs(scratch, changes=changes)).first()
    assert (row["order_time"], row["order_id"]) == (dt.datetime(2024, 5, 10, 9), "9")


def test_latin_dictionary_word_does_not_cut_longer_words(spark):
    texts = spark.createDataFrame([("redmi red",)], "text string")
    assert texts.select(tokens(texts.text, token_pattern(["red"]))).first()[0] == ["redmi", "red"]
