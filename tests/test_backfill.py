"""Every report's all-days form, cut to one day, equals the one-day report."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from tables import ms, page, start, write_inputs
from shoptide.operators.logsplit import page_records
from shoptide.plans import jobs
from shoptide.plans.backfill import FIXED_ROWS, REPORTS, all_days, days
from shoptide.plans.warehouse import _LAYERS, Warehouse

DAYS = [dt.date(2024, 5, 3), dt.date(2024, 5, 21)]


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_all_days_form_matches_single_day(warehouse, name):
    fn, inputs = REPORTS[name]
    every = all_days(warehouse, name)
    assert every.columns[0] == "dt"
    for day in DAYS:
        single = fn(*[getattr(warehouse, i) for i in inputs], day=day)
        cut = every.where(F.col("dt") == F.lit(day)).drop("dt")
        assert cut.columns == single.columns
        problem = diff(cut.collect(), single.collect())
        assert not problem, f"{name} {day}: {problem}"


def test_fixed_rows_are_reported_on_every_day(spark, data_root):
    small = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    every = {row.dt for row in days(small).collect()}
    for name in FIXED_ROWS:
        assert {row.dt for row in all_days(small, name).select("dt").distinct().collect()} == every, name


def test_backfill_writes_every_report(spark, data_root, scratch):
    out = f"{scratch}/reports"
    written = jobs.daily_report_backfill(spark, os.path.join(data_root, "sf0.001"), out)
    assert {r["report"] for r in written.collect()} == set(REPORTS)
    assert any(n.startswith("version=") for n in os.listdir(f"{out}/channel_uv"))


def test_backfill_parses_the_log_once_and_without_its_lists(spark, scratch):
    # Made-up messages: a claim to be new on a later day, lists of the wrong type, a search and a bad message.
    shown = [{"item": "5", "item_type": "sku_id", "order": 1}]
    log = [page("m1", ms(1, 1), "home", is_new="1", displays=shown), page("m1", ms(2, 1), "home", is_new="1", displays=7),
           page("m2", ms(2, 2), "good_list", last="search", uid="9", item="红色", item_type="keyword", actions="none"),
           start("m2", ms(1, 2), is_new="1"), "no JSON"]
    root = write_inputs(scratch, log=log)
    jobs.daily_report_backfill(spark, root, f"{scratch}/reports")
    layers = {layer: path for (_, folder, _, layer), path in _LAYERS.items() if folder == root}
    assert {layer for layer in layers if layer.startswith("log-") or layer in ("log", "records")} == {"log-short"}
    assert not {"displays", "actions"} & set(spark.read.parquet(layers["log-short"]).columns)
    short, whole = Warehouse(spark, root).pages, page_records(Warehouse(spark, root, materialize=False).records)
    assert short.count() == 3 and short.columns == whole.columns and not diff(short.collect(), whole.collect())
