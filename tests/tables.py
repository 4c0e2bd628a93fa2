"""Small input folders built by tests: the six warehouse input tables."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

MESSAGE = pa.schema([
    ("msg_offset", pa.int64()), ("msg_partition", pa.int32()),
    ("arrival_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string()),
])
IMAGE = pa.struct([(n, pa.string()) for n in ("source_table", "sink_table", "sink_columns", "sink_pk", "sink_extend")])
RULES = pa.schema([("change_id", pa.int64()), ("op", pa.string()), ("ts_ms", pa.int64()),
                   ("before", IMAGE), ("after", IMAGE)])
DIC = pa.schema([("dic_code", pa.string()), ("dic_name", pa.string()), ("parent_code", pa.string()),
                 ("create_time", pa.timestamp("us", tz="UTC")), ("operate_time", pa.timestamp("us", tz="UTC"))])
WORDS = pa.schema([("word", pa.string()), ("weight", pa.int64())])

# Code dictionary entries used by the cases (names made up for the tests).
DIC_ROWS = [
    ("1001", "unpaid"), ("1002", "paid"), ("1003", "cancelled"), ("1004", "finished"), ("1005", "refunding"),
    ("1101", "wallet"), ("1102", "mobile"), ("1201", "good"), ("1202", "neutral"), ("1203", "bad"),
    ("1301", "quality"), ("1501", "money only"), ("1502", "money and goods"), ("2401", "search"),
    ("2402", "promotion"),
]

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def ms(day: int, h: int = 0, m: int = 0, s: float = 0.0) -> int:
    """Epoch milliseconds of 2024-05-<day> h:m:s UTC."""
    t = dt.datetime(2024, 5, day, h, m, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    return int(t.timestamp() * 1000)


def text_time(day: int, h: int = 0, m: int = 0, s: int = 0) -> str:
    return f"2024-05-{day:02d} {h:02d}:{m:02d}:{s:02d}"


def page(mid, ts, page_id, last=None, uid=None, is_new="0", item=None, item_type=None, during=1000,
         ch="web", vc="v1", ar="1", displays=None, actions=None, err=None) -> str:
    doc = {"common": {"ar": ar, "ch": ch, "is_new": is_new, "mid": mid, "uid": uid, "vc": vc},
           "page": {"page_id": page_id, "last_page_id": last, "during_time": during}, "ts": ts}
    if item is not None:
        doc["page"]["item"] = item
        doc["page"]["item_type"] = item_type
    if displays is not None:
        doc["displays"] = displays
    if actions is not None:
        doc["actions"] = actions
    if err is not None:
        doc["err"] = err
    return json.dumps(doc, ensure_ascii=False)


def start(mid, ts, is_new="0", uid=None, err=None, ch="web", vc="v1") -> str:
    doc = {"common": {"ar": "1", "ch": ch, "is_new": is_new, "mid": mid, "uid": uid, "vc": vc},
           "start": {"entry": "icon", "loading_time": 100}, "ts": ts}
    if err is not None:
        doc["err"] = err
    return json.dumps(doc)


def change(table, type_, ts_s, data, old=None, database="shop") -> str:
    doc = {"database": database, "table": table, "type": type_, "ts": ts_s, "xid": 1, "commit": True, "data": data}
    if old is not None:
        doc["old"] = old
    return json.dumps(doc)


def raw_change(text: str) -> str:
    return text


def _messages(values) -> pa.Table:
    rows = [(i, 0, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return pa.Table.from_pandas(pd.DataFrame(rows, columns=["msg_offset", "msg_partition", "arrival_ts", "value"]),
                                schema=MESSAGE, preserve_index=False)


DEFAULT_RULES = [
    (1, "r", 0, None, {"source_table": "sku_info", "sink_table": "dim_sku_info",
                       "sink_columns": "id,spu_id,tm_id,category3_id", "sink_pk": "id", "sink_extend": None}),
    (2, "r", 1, None, {"source_table": "spu_info", "sink_table": "dim_spu_info",
                       "sink_columns": "id,spu_name", "sink_pk": "id", "sink_extend": None}),
    (3, "r", 2, None, {"source_table": "base_trademark", "sink_table": "dim_base_trademark",
                       "sink_columns": "id,tm_name", "sink_pk": None, "sink_extend": None}),
    (4, "r", 3, None, {"source_table": "base_category3", "sink_table": "dim_base_category3",
                       "sink_columns": "id,name,category2_id", "sink_pk": "id", "sink_extend": None}),
    (5, "r", 4, None, {"source_table": "base_category2", "sink_table": "dim_base_category2",
                       "sink_columns": "id,name,category1_id", "sink_pk": "id", "sink_extend": None}),
    (6, "r", 5, None, {"source_table": "base_category1", "sink_table": "dim_base_category1",
                       "sink_columns": "id,name", "sink_pk": "id", "sink_extend": None}),
    (7, "r", 6, None, {"source_table": "base_province", "sink_table": "dim_base_province",
                       "sink_columns": "id,name", "sink_pk": "id", "sink_extend": None}),
]


def write_inputs(root: str, log=(), changes=(), snapshot=(), rules=None, words=("红色",), dic=None) -> str:
    """Write an input folder; values are JSON texts (or None / junk)."""
    pq.write_table(_messages(list(log)), f"{root}/app_log.parquet")
    pq.write_table(_messages(list(changes)), f"{root}/db_changes.parquet")
    pq.write_table(_messages(list(snapshot)), f"{root}/db_snapshot.parquet")
    rule_rows = DEFAULT_RULES if rules is None else rules
    pq.write_table(pa.Table.from_pylist(
        [dict(change_id=a, op=b, ts_ms=c, before=d, after=e) for a, b, c, d, e in rule_rows], schema=RULES),
        f"{root}/table_rules.parquet")
    dic_rows = DIC_ROWS if dic is None else dic
    pq.write_table(pa.Table.from_pylist(
        [dict(dic_code=c, dic_name=n, parent_code=c[:2], create_time=T0, operate_time=None) for c, n in dic_rows],
        schema=DIC), f"{root}/base_dic.parquet")
    pq.write_table(pa.Table.from_pylist([dict(word=w, weight=1) for w in words], schema=WORDS),
                   f"{root}/search_words.parquet")
    return root
