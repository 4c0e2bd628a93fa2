"""Hand-made cases for customer, product and history jobs."""

import datetime as dt
import decimal
import itertools
import os

import pytest

import tables
from compare import diff
from shoptide.operators import customers
from shoptide.operators.joins import as_of_join
from shoptide.plans import jobs


@pytest.fixture()
def inputs(scratch):
    os.makedirs(f"{scratch}/in")
    return f"{scratch}/in"


def ordered(order: int, user: str, time: str, *skus: str) -> list[str]:
    """Changes that place an order of one line per product."""
    head = tables.change("order_info", "insert", 1_714_600_000 + order, {"id": order, "user_id": user, "order_status": "1001"})
    return [head] + [tables.change("order_detail", "insert", 1_714_600_000 + order, {
        "id": 100 * order + i, "order_id": order, "sku_id": sku, "sku_num": 1, "order_price": 10.0,
        "split_total_amount": 10.0, "create_time": time, "source_type": "2401"}) for i, sku in enumerate(skus)]


def test_revenue_goes_to_the_last_visit_however_long_ago(spark, inputs):
    log = [tables.page("m", tables.ms(1, 9), "home", uid="7", ch="web"),
           tables.page("m", tables.ms(1, 10, 0, 0.5), "home", uid="7", ch="oem_m")]
    changes = [*ordered(1, "7", tables.text_time(1, 10), "a"), *ordered(2, "7", tables.text_time(20), "a", "b"),
               *ordered(3, "8", tables.text_time(20), "a")]
    found = jobs.channel_revenue_attribution(spark, tables.write_inputs(inputs, log=log, changes=changes)).collect()
    got = sorted(((r.dt.day, r.ch, r.orders, r.buyers, int(r.amount)) for r in found), key=str)
    assert got == [(1, "web", 1, 1, 10), (20, "oem_m", 1, 1, 20), (20, None, 1, 1, 10)]


def test_as_of_join_matches_a_loop(spark):
    times = [(i * 7919) % 500 for i in range(60)]
    states = [(f"k{i % 3}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=t), i) for i, t in enumerate(times)]
    rows = [(f"k{i % 4}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i * 9), i) for i in range(60)] + [(None, None, 99)]
    found = as_of_join(spark.createDataFrame(rows, "k string, t timestamp, n int"),
                       spark.createDataFrame(states, "sk string, st timestamp, so int"), "k", "t", "sk", "st", "so", ["so"])
    got = {r.n: r.state and r.state.so for r in found.collect()}
    assert got == {n: max(((st, so) for sk, st, so in states if sk == k and st <= t), default=(0, None))[1] if k else None
                   for k, t, n in rows}


def test_a_click_counts_weeks_after_its_search(spark, inputs):
    def search(device: str, day: int, text: str) -> str:
        return tables.page(device, tables.ms(day), "good_list", last="search", item=text, item_type="keyword")

    log = [search("a", 1, "red red ring"), tables.page("a", tables.ms(20), "good_detail", last="good_list"),
           search("b", 1, "Red"), tables.page("b", tables.ms(1, 0, 0, 1), "home"),
           tables.page("b", tables.ms(1, 0, 0, 2), "good_detail", last="good_list")]
    found = jobs.keyword_click_attribution(spark, tables.write_inputs(inputs, log=log)).collect()
    assert sorted((r.keyword, r.searches, r.clicks) for r in found) == [("red", 2, 1), ("ring", 1, 1)]


def test_scores_of_ties(spark):
    day = dt.date(2024, 5, 1)
    users = spark.createDataFrame([(str(i), day, n, decimal.Decimal(5)) for i, n in enumerate([1, 1, 2, 3, 9])],
                                  "user_id string, last_order_dt date, orders bigint, amount decimal(38,2)")
    found = customers.rfm_scores(users)
    assert [(r.frequency_score, r.recency_score, r.monetary_score) for r in found.orderBy("user_id").collect()] == [
        (1, 1, 1), (1, 1, 1), (3, 1, 1), (4, 1, 1), (5, 1, 1)]


@pytest.mark.parametrize("part", [100, 2])
def test_baskets_of_any_size_match_a_double_loop(spark, part):
    baskets = {"1": "12", "2": "12", "3": "1", "4": "3", "5": "123456789abcdef", "6": "2468ace"}
    rows = [(order, sku) for order, skus in baskets.items() for sku in skus * 2]
    found = customers.basket_pairs(spark.createDataFrame(rows, "order_id string, sku_id string"), part).collect()
    held = {sku: {o for o, skus in baskets.items() if sku in skus} for sku in "123456789abcdef"}
    expected = [(a, b, len(x := held[a] & held[b]), len(held[a]), len(held[b]), len(x) / len(held[a]), len(x) / len(held[b]),
                 len(x) * len(baskets) / (len(held[a]) * len(held[b])))
                for a, b in itertools.combinations(sorted(held), 2) if held[a] & held[b]]
    assert not diff(found, expected)


def test_history_has_no_gaps_and_merges_equal_values(spark, inputs):
    def price(day: int, value) -> str:
        return tables.change("sku_info", "update", tables.ms(day) // 1000, {"id": 5, "spu_id": value})

    changes = [price(1, 10.00), price(2, 10), price(3, 12.5), price(4, None), price(5, None), price(6, 12.5)]
    found = jobs.dimension_history(spark, tables.write_inputs(inputs, changes=changes)).where("column_name = 'spu_id'")
    got = [(r.value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.orderBy("valid_from").collect()]
    assert [g[1:] for g in got] == [(1, 3), (3, 4), (4, 6), (6, None)] and [g[0] for g in got][1:] == ["12.5", None, "12.5"]


def test_open_versions_are_the_current_dimension(spark, data_root):
    root = f"{data_root}/sf0.001"
    current = jobs.dimension_history(spark, root).where("valid_to is null").drop("valid_from", "valid_to")
    assert not diff(current.collect(), jobs.dim_sync(spark, root).collect())


def test_orders_that_lack_a_side_still_have_a_row(spark, inputs):
    changes = [*ordered(1, "7", tables.text_time(1), "a"), ordered(2, "7", tables.text_time(1), "a")[0],
               ordered(3, "7", tables.text_time(1), "a")[1],
               tables.change("payment_info", "update", 1_714_600_009, {"id": 1, "order_id": 4, "payment_status": "1602",
                                                                       "total_amount": 5.0}, {"payment_status": "1601"})]
    found = {r.order_id: r for r in jobs.order_reconciliation(spark, tables.write_inputs(inputs, changes=changes)).collect()}
    assert {k: (r.lines, r.payments, r.reconciled) for k, r in found.items()} == {
        "1": (1, 0, False), "2": (0, 0, False), "3": (1, 0, False), "4": (0, 1, False)}
    assert int(found["1"].original_diff) == -10 and found["3"].original_diff is None and found["4"].paid_diff is None
