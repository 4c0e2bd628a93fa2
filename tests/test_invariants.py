"""Laws that hold between jobs, checked on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from shoptide.plans import jobs
from shoptide.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_traffic_laws(spark, root):
    bad = jobs.channel_window_summary(spark, root).where(
        (F.col("uv_ct") > F.col("sv_ct")) | (F.col("sv_ct") > F.col("pv_ct")) | (F.col("uj_ct") > F.col("sv_ct"))
    )
    assert bad.count() == 0
    rates = jobs.channel_bounce_rate(spark, root).where("uj_rate < 0 OR uj_rate > 1")
    assert rates.count() == 0


def test_new_users_never_exceed_unique_users(spark, root):
    pay = jobs.payment_window_summary(spark, root)
    assert pay.where(F.col("payment_new_user_count") > F.col("payment_suc_unique_user_count")).count() == 0
    orders = jobs.order_window_summary(spark, root)
    assert orders.where(F.col("order_new_user_count") > F.col("order_unique_user_count")).count() == 0


def test_order_amount_totals_agree(spark, root):
    for day in ("2024-05-05", "2024-05-12", "2024-05-21"):
        gmv = jobs.gmv(spark, root, day).first()["gmv"]
        by_province = jobs.province_order_amount(spark, root, day).agg(F.sum("order_amount")).first()[0] or 0
        by_brand = jobs.brand_order_amount(spark, root, day).agg(F.sum("order_amount")).first()[0] or 0
        total = jobs.trade_total(spark, root, day).collect()
        assert gmv == by_province == by_brand
        assert (total[0]["order_total_amount"] if total else 0) == gmv


def test_split_accounts_for_every_distinct_message(spark, root):
    split = jobs.log_ingest_split(spark, root)
    distinct = Warehouse(spark, root).app_log.select("value").where("value IS NOT NULL").distinct().count()
    nulls = Warehouse(spark, root).app_log.where("value IS NULL").count()
    assert split.count() == distinct + nulls
    kinds = {r["kind"] for r in split.select("kind").distinct().collect()}
    assert kinds <= {"dirty", "start", "page"}
    starts_with_pages = split.where((F.col("kind") == "start") & ((F.col("n_displays") > 0) | (F.col("n_actions") > 0)))
    assert starts_with_pages.count() == 0


def test_funnel_and_user_reports_have_fixed_rows(spark, root):
    assert [r["page_id"] for r in jobs.funnel_uv(spark, root).collect()] == [
        "home", "good_detail", "cart", "trade", "payment"]
    assert [r["type"] for r in jobs.user_change(spark, root, "1999-01-01").collect()] == [
        "backCt", "activeUserCt", "newUserCt"]
    assert [r["user_ct"] for r in jobs.new_trade_users(spark, root, "1999-01-01").collect()] == [0, 0]
