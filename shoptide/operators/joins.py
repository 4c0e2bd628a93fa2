"""Join shapes used across the warehouse.

* Dictionary lookups join a code column to ``base_dic``.  The dictionary is
  a small, fixed code table; no hint is given, so the planner broadcasts it
  only after checking its size against the broadcast threshold (at plan
  time from file statistics, again at run time under adaptive execution)
  and falls back to a shuffle join beyond it.
* Dimension enrichment joins facts to a flattened dimension table once,
  instead of one lookup per hierarchy level.
* Full outer alignment matches null keys to each other (``eqNullSafe``),
  which a plain equi-join would split into two rows.
* The as-of join finds for each row the last state of its key so far, however
  old.  It runs per key and time bucket; what earlier buckets ended with is one
  row per key and bucket, so a busy key is spread over many tasks.
* The interval join pairs rows of the same key whose times lie within a
  bound; it joins on the key and a time bucket, so no pair farther apart
  than one bucket is ever built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dictionary(dic: DataFrame, code: str, name: str) -> DataFrame:
    return dic.select(F.col("dic_code").alias(code), F.col("dic_name").alias(name))


def lookup_inner(facts: DataFrame, dic: DataFrame, code: str, name: str) -> DataFrame:
    """Dictionary lookup that drops facts with an unknown code."""
    return facts.join(dictionary(dic, code, name), code, "inner")


def lookup_left(facts: DataFrame, dic: DataFrame, code: str, name: str) -> DataFrame:
    """Dictionary lookup that keeps facts with an unknown code (null name)."""
    return facts.join(dictionary(dic, code, name), code, "left")


def full_outer_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join matching null keys to null keys; keys are coalesced."""
    l = left.select(*[F.col(c).alias(f"_l_{c}") if c in keys else F.col(c) for c in left.columns])
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    j = l.join(r, cond, "full")
    out = j
    for k in keys:
        out = out.withColumn(k, F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")))
    return out.drop(*[f"_l_{k}" for k in keys], *[f"_r_{k}" for k in keys])


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    The join key is the key *and* a time bucket as wide as the interval;
    each right row is copied to the (at most two) buckets its reach touches,
    so one very busy key is paired only with nearby rows, never all-to-all,
    and each pair is produced exactly once (a left row has one bucket).
    """
    size = max(upper_ms - lower_ms, 1)
    lt = F.unix_millis(F.col(left_ts))
    rt = F.unix_millis(F.col(right_ts))
    l = left.withColumn("_bucket", F.floor(lt / F.lit(size)))
    r = right.withColumn(
        "_rbucket",
        F.explode(F.array_distinct(F.array(
            F.floor((rt - F.lit(upper_ms)) / F.lit(size)),
            F.floor((rt - F.lit(lower_ms)) / F.lit(size)),
        ))),
    )
    cond = (
        (F.col(left_key) == F.col(right_key)) & (F.col("_bucket") == F.col("_rbucket"))
        & (rt >= lt + F.lit(lower_ms)) & (rt <= lt + F.lit(upper_ms))
    )
    return l.join(r, cond, "inner").drop("_bucket", "_rbucket")


AS_OF_BUCKET_MS = 3_600_000


def as_of_join(rows: DataFrame, states: DataFrame, key: str, ts: str, state_key: str, state_ts: str, tiebreak: str,
               payload: list[str], bucket_ms: int = AS_OF_BUCKET_MS) -> DataFrame:
    """``rows`` with ``state``: the ``payload`` of their key's last state at or before ``ts``.

    States are ordered by ``(state_ts, tiebreak)``.  ``state`` is null where there is none,
    or where the key or time of the row is null; states without a key are ignored.
    """
    def side(frame: DataFrame, name: str, time: str, is_row: bool, order, value, row) -> DataFrame:
        ms = F.unix_millis(time)
        return frame.select(F.col(name).cast("string").alias("_key"), F.floor(ms / bucket_ms).alias("_bucket"),
                            ms.alias("_ms"), F.lit(is_row).alias("_is_row"), order.alias("_order"),
                            value.alias("_state"), row.alias("_row"))

    whole, value = F.struct(*rows.columns), F.struct(*payload)
    row_type, value_type = rows.select(whole).schema[0].dataType, states.select(value).schema[0].dataType
    usable = F.col(key).isNotNull() & F.col(ts).isNotNull()
    both = side(rows.where(usable), key, ts, True, F.lit(None).cast("bigint"), F.lit(None).cast(value_type), whole).union(
        side(states.where(F.col(state_key).isNotNull() & F.col(state_ts).isNotNull()), state_key, state_ts, False,
             F.col(tiebreak).cast("bigint"), value, F.lit(None).cast(row_type)))
    so_far = Window.partitionBy("_key", "_bucket").orderBy("_ms", "_is_row", "_order")
    found = both.withColumn("_found", F.last("_state", ignorenulls=True).over(so_far)).where("_is_row")
    ends = both.groupBy("_key", "_bucket").agg(
        F.max_by("_state", F.when(~F.col("_is_row"), F.struct("_ms", "_order"))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    joined = found.join(carried, ["_key", "_bucket"]).select("_row.*", F.coalesce("_found", "_carried").alias("state"))
    return joined.union(rows.where(~usable).withColumn("state", F.lit(None).cast(value_type)))
