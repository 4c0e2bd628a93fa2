"""Approximate dashboards against exact computations on the same tables."""

import os

from pyspark.sql import functions as F

from shoptide.plans import jobs
from shoptide.plans.warehouse import Warehouse


def test_channel_uv_estimate_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    est = jobs.channel_uv_approx(spark, root)
    exact = Warehouse(spark, root).records.groupBy(F.to_date("ts").alias("dt"), F.col("common.ch").alias("ch")).agg(
        F.count_distinct("mid").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = est.join(exact, [F.coalesce(est.dt, F.lit("x")) == F.coalesce(exact.dt, F.lit("x")),
                              est.ch.eqNullSafe(exact.ch)], "full").collect()
    assert joined
    for r in joined:
        assert r["records"] == r["n"]
        assert abs(r["devices_est"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_rank_error_within_one_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r["dt"], r["province_id"]): r for r in jobs.order_amount_quantiles(spark, root).collect()}
    changes = Warehouse(spark, root).changes
    orders = changes.where((F.col("source") == "changes") & (F.col("database") == "shop")
                           & (F.col("table_name") == "order_info") & (F.col("type") == "insert")).select(
        F.to_date(F.try_to_timestamp(F.col("data")["create_time"], F.lit("yyyy-MM-dd HH:mm:ss"))).alias("dt"),
        F.col("data")["province_id"].alias("province_id"),
        F.col("data")["total_amount"].try_cast("double").alias("amount"))
    groups = {}
    for r in orders.collect():
        groups.setdefault((r["dt"], r["province_id"]), []).append(r["amount"])
    assert set(groups) == set(got)
    for key, values in groups.items():
        assert got[key]["orders"] == len(values)
        vals = sorted(v for v in values if v is not None)
        n = len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[key][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
