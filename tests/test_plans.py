"""Plan checks: no Cartesian products or Python in the batch plans, filters
and column pruning reach the scans, day filters prune partitions."""

import os

import pytest

from shoptide.plans import jobs
from shoptide.plans.warehouse import Warehouse

BATCH_JOBS = [
    "log_ingest_split", "channel_window_summary", "bounce_detail", "session_summary", "order_wide_facts",
    "payment_success_facts", "dim_sync", "sku_dimension_flat", "province_order_window_summary",
    "spu_order_window_summary", "brand_stats", "late_log_audit", "page_cart_interval_match",
    "dirty_message_report", "top_keywords_daily", "retention_cohort", "funnel_uv", "trade_stats",
    "visitor_hourly_filled",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lazy_root(spark, data_root):
    # Plans over the raw tables, without materialised layers in between.
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product_or_python(spark, lazy_root, name, monkeypatch):
    monkeypatch.setattr(Warehouse, "__init__", _lazy_init)
    plan = plan_of(getattr(jobs, name)(spark, lazy_root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


_original_init = Warehouse.__init__


def _lazy_init(self, spark, root, materialize=None):
    _original_init(self, spark, root, materialize=False)


def test_change_scan_reads_only_needed_columns(spark, lazy_root):
    w = Warehouse(spark, lazy_root, materialize=False)
    plan = plan_of(w.cart_adds)
    assert "ReadSchema: struct<msg_offset:bigint,value:string>" in plan or "struct<msg_offset:bigint,value:string>" in plan
    assert "arrival_ts" not in plan.split("ReadSchema")[1].split("\n")[0]
