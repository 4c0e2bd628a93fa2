"""Behaviour-log parsing and validation.

A message is a valid record when its value parses as one JSON object
without repeated keys (``try_parse_json`` rejects those), with text
``common.mid``, an integer ``ts`` in epoch milliseconds and an object
``start`` or ``page``.  Everything else is dirty and goes to quarantine
with its raw text.  The parsed variant is cast once to an explicit record
type; the cast is lenient per field, so one mistyped optional field never
voids a record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.json import checked, with_json
from shoptide.functions.time import epoch_ms_to_ts, is_epoch_ms
from shoptide.sources.topics import distinct_messages

INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")

COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")
PAGE_FIELDS = (
    ("page_id", "string"),
    ("last_page_id", "string"),
    ("item", "string"),
    ("item_type", "string"),
    ("during_time", "bigint"),
    ("source_type", "string"),
)
START_FIELDS = (
    ("entry", "string"),
    ("loading_time", "bigint"),
    ("open_ad_id", "bigint"),
    ("open_ad_ms", "bigint"),
    ("open_ad_skip_ms", "bigint"),
)
ERR_FIELDS = (("error_code", "string"), ("msg", "string"))
DISPLAY_TYPE = "array<struct<display_type:string,item:string,item_type:string,order:int,pos_id:int>>"
ACTION_TYPE = "array<struct<action_id:string,item:string,item_type:string,ts:bigint>>"


def _kind_of(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def _struct_type(fields) -> str:
    return "struct<" + ",".join(f"{name}:{typ}" for name, typ in fields) + ">"


# The typed record: one cast of the parsed document.  Casting a variant to a
# struct is lenient field by field — a mistyped field is null, the rest of
# the record stays — and walks the document once.
RECORD_TYPE = (
    "struct<"
    f"common:{_struct_type([(f, 'string') for f in COMMON_FIELDS])},"
    f"page:{_struct_type(PAGE_FIELDS)},"
    f"start:{_struct_type(START_FIELDS)},"
    f"err:{_struct_type(ERR_FIELDS)},"
    f"displays:{DISPLAY_TYPE},"
    f"actions:{ACTION_TYPE},"
    "ts:bigint>"
)


# The record without its lists, which take most of the time to read.
SHORT_RECORD_TYPE = RECORD_TYPE.replace(f"displays:{DISPLAY_TYPE},actions:{ACTION_TYPE},", "")


def parse_log(messages: DataFrame, keep: tuple[str, ...] = (), lists: bool = True) -> DataFrame:
    """Parse log messages into typed records.

    Output columns: ``msg_offset``, ``value`` (raw text), ``valid``,
    ``kind`` ('start', 'page' or 'dirty'), ``ts`` (timestamp, ms),
    ``ts_ms``, ``common`` struct (``mid``, ``uid``, ``is_new`` as sent...),
    ``page``, ``start`` and ``err`` structs (null when absent),
    ``has_err``, ``displays`` and ``actions`` arrays.  Columns named in
    ``keep`` are passed through unchanged.  Without ``lists`` there are no
    ``displays`` and ``actions``.
    """
    record_type = RECORD_TYPE if lists else SHORT_RECORD_TYPE
    parsed = with_json(messages, "msg_offset", "value", *keep)
    mid_is_text = F.coalesce(_kind_of("$.common.mid") == "STRING", F.lit(False))
    ts_is_int = _ts_is_time()
    # The lenient struct cast yields a struct exactly when the field holds a
    # JSON object (null for absent, JSON null, arrays and scalars), so it
    # doubles as the object test for start, page and err.
    typed = parsed.select(
        "msg_offset", "value", *keep, "_v",
        F.expr(f"try_variant_get(_v, '$', '{record_type}')").alias("_r"),
    )
    has_start = F.col("_r.start").isNotNull()
    has_page = F.col("_r.page").isNotNull()
    valid = F.col("_v").isNotNull() & mid_is_text & ts_is_int & (has_start | has_page)
    out = typed.select(
        "msg_offset",
        "value",
        *keep,
        checked(valid).alias("valid"),
        has_start.alias("_has_start"),
        F.col("_r.err").isNotNull().alias("_has_err"),
        "_r",
    )
    valid_col = F.col("valid")
    is_start = valid_col & F.col("_has_start")
    is_page = valid_col & ~F.col("_has_start")
    return out.select(
        "msg_offset",
        "value",
        *keep,
        "valid",
        F.when(~valid_col, "dirty").when(F.col("_has_start"), "start").otherwise("page").alias("kind"),
        F.when(valid_col, epoch_ms_to_ts("_r.ts")).alias("ts"),
        F.when(valid_col, F.col("_r.ts")).alias("ts_ms"),
        F.when(valid_col, F.col("_r.common")).alias("common"),
        F.when(is_page, F.col("_r.page")).alias("page"),
        F.when(is_start, F.col("_r.start")).alias("start"),
        F.when(valid_col & F.col("_has_err"), F.col("_r.err")).alias("err"),
        (valid_col & F.col("_has_err")).alias("has_err"),
        *[F.when(is_page, F.col(f"_r.{name}")).alias(name) for name in ("displays", "actions") if lists],
    )


def _ts_is_time() -> Column:
    """Whether ``ts`` is an integer that names a time; any other number is bad data."""
    ms = F.expr("try_variant_get(_v, '$.ts', 'bigint')")
    return F.coalesce(_kind_of("$.ts").isin(*INTEGRAL) & is_epoch_ms(ms), F.lit(False))


def _is_object(path: str) -> Column:
    """A cheap object test: a one-field struct cast is non-null for objects only."""
    return F.expr(f"try_variant_get(_v, '{path}', 'struct<page_id:string>')").isNotNull()


def log_validity(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the validity of each message (``valid``), without typing the
    record — for quality counts over raw topics."""
    parsed = with_json(messages, *keep)
    mid_is_text = F.coalesce(_kind_of("$.common.mid") == "STRING", F.lit(False))
    ts_is_int = _ts_is_time()
    valid = F.col("_v").isNotNull() & mid_is_text & ts_is_int & (_is_object("$.start") | _is_object("$.page"))
    return parsed.select(*keep, F.coalesce(valid, F.lit(False)).alias("valid"))


def page_visits(messages: DataFrame, *page_ids: str) -> DataFrame:
    """Valid page views of ``page_ids`` with ``msg_offset, mid, ts, ts_ms, page`` only, repeated messages included.

    Reads no more of a message than that, for figures that repeats don't change.
    """
    can_be = reduce(Column.__or__, [F.col("value").contains(f'"{page}"') for page in page_ids])
    parsed = with_json(messages.where(can_be | F.col("value").contains("\\u")), "msg_offset")
    visit = F.when(
        (_kind_of("$.common.mid") == "STRING") & _ts_is_time() & ~_is_object("$.start") & _is_object("$.page"),
        F.struct(F.expr("try_variant_get(_v, '$.common.mid', 'string')").alias("mid"),
                 F.expr("try_variant_get(_v, '$.ts', 'bigint')").alias("ts_ms"),
                 F.struct(F.expr("try_variant_get(_v, '$.page.page_id', 'string')").alias("page_id")).alias("page")))
    return parsed.select("msg_offset", checked(visit).alias("_visit")).where(
        F.col("_visit.page.page_id").isin(*page_ids)).select(
        "msg_offset", "_visit.mid", epoch_ms_to_ts("_visit.ts_ms").alias("ts"), "_visit.ts_ms", "_visit.page")


def holding(messages: DataFrame, *words: str) -> DataFrame:
    """Messages that can have every one of ``words`` as a JSON name or text; only they need parsing.

    JSON writes a letter as it is or as a ``\\u`` escape, so messages with such an escape are kept.
    """
    plain = reduce(Column.__and__, [F.col("value").contains(f'"{word}"') for word in words])
    return messages.where(plain | F.col("value").contains("\\u"))


def log_messages(raw: DataFrame, lists: bool = True) -> DataFrame:
    """Distinct log messages, parsed (valid and dirty alike), with the
    arrival time of the kept copy."""
    return parse_log(distinct_messages(raw), keep=("arrival_ts",), lists=lists)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Valid records only, with the raw text dropped."""
    return parsed.where(F.col("valid")).drop("value", "valid", "arrival_ts")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Dirty messages with their offset and raw text."""
    return parsed.where(~F.col("valid")).select("msg_offset", "value")
