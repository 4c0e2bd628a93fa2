"""Hand-built behaviour-log cases for the log operators."""

import datetime as dt

from tables import ms, page, start, write_inputs

from shoptide.operators import logsplit
from shoptide.plans import jobs
from shoptide.plans.warehouse import Warehouse


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_split_counts_and_quarantine(spark, scratch):
    # A truncated message, a start with an error and one display, a page with
    # two displays and one action, a repeated copy and null values.
    log = [
        '{bad',
        start("m1", ms(1, 1), err={"error_code": "1001", "msg": "x"}),
        page("m1", ms(1, 1, 0, 5), "home", displays=[{"item": "1", "display_type": "query"},
                                                      {"item": "2", "display_type": "promotion"}],
             actions=[{"action_id": "cart_add", "item": "1", "ts": ms(1, 1, 0, 6)}]),
        page("m1", ms(1, 1, 0, 5), "home", displays=[{"item": "1", "display_type": "query"},
                                                      {"item": "2", "display_type": "promotion"}],
             actions=[{"action_id": "cart_add", "item": "1", "ts": ms(1, 1, 0, 6)}]),
        None,
        None,
        '{"common":{"mid":"m2","mid":"m3"},"ts":1,"page":{}}',
        '{"common":{"mid":"m2"},"ts":"12","page":{}}',
        '[1, 2]',
    ]
    root = write_inputs(scratch, log=log)
    out = jobs.log_ingest_split(spark, root)
    kinds = rows(out, "msg_offset", "kind", "has_err", "n_displays", "n_actions")
    assert kinds == [
        (0, "dirty", False, 0, 0), (1, "start", True, 0, 0), (2, "page", False, 2, 1),
        (4, "dirty", False, 0, 0), (5, "dirty", False, 0, 0), (6, "dirty", False, 0, 0),
        (7, "dirty", False, 0, 0), (8, "dirty", False, 0, 0),
    ]
    assert jobs.action_daily(spark, root).collect()[0]["actions"] == 1
    assert sum(r["displays"] for r in jobs.display_item_daily(spark, root).collect()) == 2
    assert jobs.app_start_daily(spark, root).collect()[0]["failed"] == 1


def test_is_new_repair_example(spark, scratch):
    log = [
        page("a", ms(1, 1), "home", is_new="1"),
        page("a", ms(1, 2), "home", is_new="1"),
        page("a", ms(2, 1), "home", is_new="1"),
        page("b", ms(1, 1), "home", is_new="0"),
        page("b", ms(1, 2), "home", is_new="1"),
        page("c", ms(1, 1), "home", is_new="x"),
    ]
    root = write_inputs(scratch, log=log)
    got = rows(jobs.is_new_repair(spark, root), "msg_offset", "is_new")
    assert got == [(0, "1"), (1, "1"), (2, "0"), (3, "0"), (4, "0"), (5, "x")]


def test_unique_visitors_keep_first_entry_per_day(spark, scratch):
    log = [
        page("a", ms(1, 23, 59, 59), "home"),
        page("a", ms(1, 23, 59, 58), "home"),
        page("a", ms(2, 0, 0, 0), "home"),
        page("a", ms(1, 23, 59, 57), "good_detail", last="home"),
    ]
    root = write_inputs(scratch, log=log)
    got = rows(jobs.unique_visitor_detail(spark, root), "msg_offset", "dt")
    assert got == [(1, dt.date(2024, 5, 1)), (2, dt.date(2024, 5, 2))]


def test_bounce_cases(spark, scratch):
    cases = {
        "a": [(0, None), (3, "home")],
        "b": [(0, None), (3, None), (5, "home")],
        "c": [(0, None)],
        "d": [(0, None), (10, "home")],
        "e": [(0, None), (9.999, "home")],
    }
    log = []
    for mid, seq in cases.items():
        for s, last in seq:
            log.append(page(mid, ms(3, 10, 0, s), "home", last=last))
    root = write_inputs(scratch, log=log)
    got = rows(jobs.bounce_detail(spark, root), "mid", "ts")
    t0 = dt.datetime(2024, 5, 3, 10)
    assert got == [("b", t0), ("c", t0), ("d", t0)]


def test_bounce_across_time_buckets(spark, scratch):
    # The successor sits in the next minute bucket: 59.5 s then 62 s.
    log = [page("a", ms(3, 10, 0, 59.5), "home"), page("a", ms(3, 10, 1, 2), "cart", last="home"),
           page("b", ms(3, 10, 0, 59.5), "home"), page("b", ms(3, 10, 1, 15), "cart", last="home")]
    root = write_inputs(scratch, log=log)
    assert rows(jobs.bounce_detail(spark, root), "mid") == [("b",)]


def test_returning_logins(spark, scratch):
    log = [page("m", ms(d, 9), "home", uid="u1") for d in (1, 8, 16)]
    log.append(page("m", ms(16, 10), "cart", last="home", uid="u2"))
    root = write_inputs(scratch, log=log)
    got = rows(jobs.login_detail(spark, root), "uid", "dt", "back")
    assert got == [("u1", dt.date(2024, 5, 1), 0), ("u1", dt.date(2024, 5, 8), 0), ("u1", dt.date(2024, 5, 16), 1)]


def test_keyword_tokens_and_score(spark, scratch):
    log = [
        page("m", ms(4, 10), "good_list", last="search", item="red RED ring", item_type="keyword"),
        page("m", ms(4, 11), "good_list", last="search", item="红色连衣裙　Ｍａｘ2", item_type="keyword"),
        page("m", ms(4, 12), "good_list", last="home", item="ignored", item_type="keyword"),
    ]
    root = write_inputs(scratch, log=log, words=("红色", "连衣裙", "连衣"))
    toks = rows(jobs.search_keyword_tokens(spark, root), "msg_offset", "position", "keyword")
    assert toks == [(0, 0, "red"), (0, 1, "red"), (0, 2, "ring"),
                    (1, 0, "红色"), (1, 1, "连衣裙"), (1, 2, "ｍａｘ2")]
    score = dict(rows(jobs.keyword_score(spark, root, "2024-05-04"), "keyword", "keyword_score"))
    assert score["red"] == 20 and score["ring"] == 10


def test_channel_summary_laws_and_hourly_fill(spark, scratch):
    log = [page("a", ms(5, 9, 0, 1), "home", is_new="1"), page("a", ms(5, 9, 0, 3), "cart", last="home"),
           page("b", ms(5, 9, 0, 4), "home", during=None)]
    root = write_inputs(scratch, log=log)
    s = jobs.channel_window_summary(spark, root).collect()
    assert len(s) == 2
    for r in s:
        assert r["uv_ct"] <= r["sv_ct"] <= r["pv_ct"] and r["uj_ct"] <= r["sv_ct"]
    filled = jobs.visitor_hourly_filled(spark, root, "2024-05-05").collect()
    assert len(filled) == 24 and sum(1 for r in filled if r["pv_ct"] == 0) == 23
    assert jobs.visitor_hourly_filled(spark, root, "2024-05-06").count() == 0
    pivot = {r["type"]: (r["new"], r["old"]) for r in jobs.visitor_type_pivot(spark, root, "2024-05-06").collect()}
    assert pivot == {k: (0.0, 0.0) for k in ("uv_ct", "pv_ct", "uj_rate", "avg_dur_sum", "avg_pv_ct")}


def test_sessions_split_only_at_entries(spark, scratch):
    log = [page("a", ms(6, 1), "cart", last="home"),
           page("a", ms(6, 2), "home", uid=None), page("a", ms(6, 5), "search", last="home", uid="u9"),
           page("a", ms(7, 5), "mine", last="search"),
           page("a", ms(7, 6), "home")]
    root = write_inputs(scratch, log=log)
    got = rows(jobs.session_summary(spark, root), "session_offset", "pages", "first_page", "last_page", "uid")
    assert got == [(1, 3, "home", "mine", "u9"), (4, 1, "home", "home", None)]


def test_late_audit_and_interval_match(spark, scratch):
    log = [page("a", ms(8, 1, 0, 30), "home"), page("a", ms(8, 1, 0, 5), "cart", last="home"),
           page("a", ms(8, 1, 0, 27), "cart", last="home")]
    root = write_inputs(scratch, log=log)
    late = rows(jobs.late_log_audit(spark, root), "msg_offset", "lag_ms")
    assert late == [(1, 23000)]


def test_identity_groups_against_union_find(spark, scratch):
    pairs = [("d1", "u1"), ("d2", "u1"), ("d2", "u2"), ("d3", "u3"), ("d4", "u2"), ("d5", None)]
    log = [page(d, ms(9, 1, 0, i), "home", uid=u) for i, (d, u) in enumerate(pairs)]
    root = write_inputs(scratch, log=log)
    got = {r["node"]: (r["group_id"], r["group_devices"], r["group_users"])
           for r in jobs.device_identity_groups(spark, root).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for d, u in pairs:
        if u is not None:
            a, b = find("d:" + d), find("u:" + u)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        gid = min(members)
        for n in members:
            expected[n] = (gid, sum(m.startswith("d:") for m in members), sum(m.startswith("u:") for m in members))
    assert got == expected


def test_interval_join_bounds_inclusive(spark):
    from shoptide.operators.joins import interval_join

    left = spark.createDataFrame([("k", 10_000, "L")], "k string, t long, l string").selectExpr(
        "k", "timestamp_millis(t) AS lt", "l")
    right = spark.createDataFrame([("k", s * 1000, f"R{s}") for s in (4, 5, 15, 16)] + [("x", 10_000, "X")],
                                  "k2 string, t long, r string").selectExpr("k2", "timestamp_millis(t) AS rt", "r")
    got = sorted(r["r"] for r in interval_join(left, right, "k", "k2", "lt", "rt", -5_000, 5_000).collect())
    assert got == ["R15", "R5"]


def test_words_of_other_scripts_do_not_cut_searches(spark, scratch):
    log = [page("m", ms(1), "good_list", last="search", item="привет 红色裙", item_type="keyword")]
    root = write_inputs(scratch, log=log, words=("при", "红色", "red"))
    found = jobs.search_keyword_tokens(spark, root).orderBy("position").collect()
    assert [r.keyword for r in found] == ["привет", "红色", "裙"]


def test_only_messages_with_the_words_are_parsed(spark, scratch):
    # Made-up device: its first record, which is no search, says on which day it was new.
    search = page("m1", ms(2, 1), "good_list", last="search", is_new="1", item="shoes", item_type="keyword")
    escaped = page("m2", ms(2, 2), "good_list", last="search", item="hat", item_type="keyword").replace(
        '"search"', '"s\\u0065arch"')
    root = write_inputs(scratch, log=[page("m1", ms(1, 1), "home", is_new="1"), search, escaped, None, "{bad"])
    found = Warehouse(spark, root).records_holding("search", "keyword")
    assert rows(found, "mid", "is_new") == [("m1", "0"), ("m2", "0")]
    assert rows(jobs.search_keyword_tokens(spark, root), "msg_offset", "keyword") == [(1, "shoes"), (2, "hat")]


def test_daily_counts_parse_only_messages_that_count(spark, scratch, monkeypatch):
    log = [page("m1", ms(1, 1), "home", actions=[{"action_id": "cart_add", "item": "1", "ts": ms(1, 1)}],
                displays=[{"item": "1", "display_type": "query"}]), start("m1", ms(1, 2)), page("m2", ms(1, 3), "home")]
    root = write_inputs(scratch, log=log)
    parsed = {}
    monkeypatch.setattr(Warehouse, "_stored", lambda self, layer, build: parsed.setdefault(layer, build()))
    assert rows(jobs.app_start_daily(spark, root), "starts", "devices") == [(1, 1)]
    assert rows(jobs.action_daily(spark, root), "action_id", "actions", "devices") == [("cart_add", 1, 1)]
    assert rows(jobs.display_item_daily(spark, root), "item", "displays", "devices") == [("1", 1, 1)]
    assert [layer.count() for layer in parsed.values()] == [1, 1, 1]


def test_displays_stay_out_of_the_join_by_device(spark, scratch):
    root = write_inputs(scratch, log=[page("m1", ms(1, 1), "home", displays=[{"item": "1", "display_type": "query"}])])
    w = Warehouse(spark, root, materialize=False)
    summary = logsplit.ingest_summary(w.log, w.anchors)
    assert rows(summary, "mid", "n_displays", "n_actions") == [("m1", 1, 0)]
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert "size(" not in plan[:plan.index("Join ")]
