"""Daily loads: day by day, all at once, repeated, and against full runs."""

import os

from pyspark.sql import functions as F

from compare import diff
from reference import expected_rows
from shoptide.plans.loads import DailyLoads
from shoptide.plans.warehouse import Warehouse


def test_loads_in_steps_equal_one_load_and_repeats_change_nothing(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    w = Warehouse(spark, root)
    loads = DailyLoads(spark, f"{scratch}/loads", w.dic)
    arrived = F.to_date("arrival_ts")
    for start, end in (("2024-01-01", "2024-05-04"), ("2024-05-05", "2024-05-05"), ("2024-05-06", "2024-12-31")):
        log, changes = (t.where(arrived.between(start, end)) for t in (w.app_log, w.db_changes))
        loads.load(log, changes)
        if end == "2024-05-05":
            before = loads.restatements().collect()
            loads.load(log, changes)
            assert not diff(loads.restatements().collect(), before)
    assert not diff(loads.restatements().collect(), expected_rows(root, "daily_load_restatements"))
    # A load writes only the days that its messages touch.
    written = {name.split("=")[1] for top, dirs, _ in os.walk(f"{scratch}/loads/figures/batch=1") for name in dirs
               if name.startswith("dt=")}
    assert written == {str(r.dt) for r in before if str(r.load_dt) == "2024-05-05"} and "2024-05-05" in written


def test_latest_figures_equal_a_full_run(spark, data_root, scratch):
    w = Warehouse(spark, f"{data_root}/sf0.01")
    loads = DailyLoads(spark, f"{scratch}/loads", w.dic)
    loads.load(w.app_log, w.db_changes)
    figures = {r.dt: r for r in loads.figures().collect()}
    views = {r["d"]: r["n"] for r in w.pages.groupBy(F.to_date("ts").alias("d")).agg(F.count("*").alias("n")).collect()}
    visitors = {r["dt"]: r["n"] for r in w.visitors.groupBy("dt").agg(F.count("*").alias("n")).collect()}
    placed = {r["d"]: r["s"] for r in w.placed.groupBy(F.to_date("order_create_time").alias("d")).agg(
        F.sum("split_total_amount").alias("s")).collect() if r["d"]}
    assert {k: v.page_views for k, v in figures.items() if v.page_views} == views
    assert {k: v.visitors for k, v in figures.items() if v.visitors} == visitors
    assert {k: v.gmv for k, v in figures.items() if v.gmv} == {k: v for k, v in placed.items() if v}
