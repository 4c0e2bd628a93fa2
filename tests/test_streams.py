"""Streaming forms: restart from the checkpoint, per-batch idempotence."""

import glob
import os

import pyarrow.parquet as pq

import tables
from compare import diff
from shoptide.plans import jobs


def split_topic(src: str, dest: str, parts: int, only=None) -> None:
    """Write a topic table as several files in offset order, oldest first."""
    table = pq.read_table(src).sort_by("msg_offset")
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def test_channel_stream_one_batch_equals_replay(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    streamed = jobs.channel_window_stream(spark, root).collect()
    replayed = jobs.channel_window_replay(spark, root).collect()
    assert streamed and not diff(streamed, replayed)


def test_province_stream_appends_every_window(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    streamed = jobs.province_order_stream(spark, root)
    batch = jobs.province_order_window_summary(spark, root)
    got = streamed.select(*batch.columns).collect()
    assert got and not diff(got, batch.collect())


def _closed_part(streamed, batch):
    """Stream rows must equal the batch rows of every window the stream closed."""
    last = max(r["stt"] for r in streamed) if streamed else None
    return [r for r in batch if last is not None and r["stt"] <= last]


def test_user_flag_streams_match_batch_windows(spark, data_root, scratch):
    from shoptide.plans.warehouse import Warehouse
    from shoptide.streaming import users

    root = os.path.join(data_root, "sf0.01")
    w = Warehouse(spark, root)
    w.payments.write.parquet(f"{scratch}/paid")
    paid = spark.readStream.schema(w.payments.schema).parquet(f"{scratch}/paid")
    users.run_to_table(users.payment_window_stream(paid), f"{scratch}/pay-out", f"{scratch}/pay-ck")
    want = jobs.payment_window_summary(spark, root)
    got = spark.read.parquet(f"{scratch}/pay-out").select(*want.columns).collect()
    assert got and not diff(got, _closed_part(got, want.collect()))

    w.lines.write.parquet(f"{scratch}/lines")
    lines = spark.readStream.schema(w.lines.schema).parquet(f"{scratch}/lines")
    users.run_to_table(users.order_window_users_stream(lines), f"{scratch}/ord-out", f"{scratch}/ord-ck")
    want = jobs.order_window_summary(spark, root).select("stt", "edt", "dt", "order_unique_user_count",
                                                         "order_new_user_count")
    got = spark.read.parquet(f"{scratch}/ord-out").select(*want.columns).collect()
    flagged = [r for r in want.collect() if r["order_unique_user_count"] or r["order_new_user_count"]]
    assert got and not diff(got, _closed_part(got, flagged))

    w.pages.select("ts", "msg_offset", "uid", "page").write.parquet(f"{scratch}/pages")
    pages = spark.readStream.schema(spark.read.parquet(f"{scratch}/pages").schema).parquet(f"{scratch}/pages")
    users.run_to_table(users.login_window_stream(pages), f"{scratch}/login-out", f"{scratch}/login-ck")
    want = jobs.user_login_window_summary(spark, root)
    got = spark.read.parquet(f"{scratch}/login-out").select(*want.columns).collect()
    assert got and not diff(got, _closed_part(got, want.collect()))


def test_more_summary_streams_match_batch_windows(spark, data_root, scratch):
    from shoptide.plans.warehouse import Warehouse
    from shoptide.streaming import summaries as ss
    from shoptide.streaming.users import run_to_table

    root = os.path.join(data_root, "sf0.01")
    w = Warehouse(spark, root)

    def run(name, df, fn, *extra):
        df.write.parquet(f"{scratch}/{name}")
        stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/{name}")
        run_to_table(fn(stream, *extra), f"{scratch}/{name}-out", f"{scratch}/{name}-ck")
        return spark.read.parquet(f"{scratch}/{name}-out")

    got = run("tokens", w.tokens, ss.keyword_window_stream)
    want = jobs.keyword_window_summary(spark, root)
    rows = got.select(*want.columns).collect()
    assert rows and not diff(rows, _closed_part(rows, want.collect()))

    got = run("carts", w.cart_adds, ss.cart_add_uu_window_stream)
    want = jobs.cart_add_uu_window_summary(spark, root)
    rows = got.select(*want.columns).collect()
    assert rows and not diff(rows, _closed_part(rows, want.collect()))

    got = run("refunds", w.refunds, ss.refund_window_stream, w.skus)
    want = jobs.refund_window_summary(spark, root)
    rows = got.select(*want.columns).collect()
    assert rows and not diff(rows, _closed_part(rows, want.collect()))


def test_remaining_summary_streams_match_batch_windows(spark, data_root, scratch):
    from shoptide.plans.warehouse import Warehouse
    from shoptide.streaming import summaries as ss
    from shoptide.streaming.users import run_to_table

    root = os.path.join(data_root, "sf0.01")
    w = Warehouse(spark, root)

    def run(name, df, fn, *extra):
        df.write.parquet(f"{scratch}/{name}")
        stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/{name}")
        run_to_table(fn(stream, *extra), f"{scratch}/{name}-out", f"{scratch}/{name}-ck")
        return spark.read.parquet(f"{scratch}/{name}-out")

    cases = [
        ("regs", w.registrations, ss.register_window_stream, (), jobs.register_window_summary),
        ("pages", w.pages.select("mid", "ts", "msg_offset", "page"), ss.home_detail_window_stream, (),
         jobs.home_detail_window_summary),
        ("lines", w.lines, ss.spu_window_stream, (w.skus,), jobs.spu_order_window_summary),
    ]
    for name, df, fn, extra, batch_job in cases:
        got = run(name, df, fn, *extra)
        want = batch_job(spark, root)
        rows = got.select(*want.columns).collect()
        assert rows and not diff(rows, _closed_part(rows, want.collect())), name
