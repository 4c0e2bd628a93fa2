"""Collapses growing snapshots of a conversation, then renders what is left.

Chat logs often store a conversation again after each turn.  A hash of all turns
up to each point tells which conversations are the beginning of a longer one; only
the longest are rendered for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One turn in the rendered text.
TEMPLATE = "<|{role}|>\n{text}\n"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, length, prefix``: each turn with the hash of all turns so far.

    Turns are numbered anew in order of ``turn``, then role and text; a null turn
    comes first, a null role or text counts as empty, and a row repeated in full
    counts once.  The hash adds up two 64-bit hashes of (number, role, text), so it
    runs along a conversation of any length without holding it in memory.
    """
    rows = turns.select(
        F.col("conv_id"), F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("length", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)

    def rolling(seed: int):
        # Decimals, because a sum of 64-bit numbers may not fit in 64 bits.
        value = F.xxhash64(F.lit(seed), "length", "role", "text").cast("decimal(20,0)")
        return F.sum(value).over(so_far)

    return numbered.withColumn("prefix", F.struct(rolling(1).alias("a"), rolling(2).alias("b")))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies``: conversations that no longer one begins with.

    Of identical conversations the smallest id stays; ``n_copies`` counts them all.
    """
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("length", "prefix")).alias("end"))
    whole = ends.groupBy("end.length", "end.prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    whole = whole.select("conv_id", "n_copies", "length", "prefix")
    # A prefix that ends before its conversation does; many conversations share the common ones.
    last = Window.partitionBy("conv_id")
    begun = prefixes.withColumn("n_turns", F.max("length").over(last)).filter("length < n_turns")
    begun = begun.select("length", "prefix").distinct()
    return whole.join(begun, ["length", "prefix"], "left_anti").select(
        "conv_id", F.col("length").cast("long").alias("n_turns"), "n_copies"
    )


def format_chats(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id, n_turns, n_copies, text``: each maximal conversation, rendered.

    ``turns`` has ``conv_id, turn, role, text``; its other columns are not read.
    Rows with a null ``conv_id`` belong to no conversation and are left out.  See
    the two steps above for ties, nulls and copies.
    """
    prefixes = turn_prefixes(turns.filter("conv_id is not null"))
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    line = F.concat(F.lit(before), "role", F.lit(between), "text", F.lit(after))
    kept = maximal_conversations(prefixes)
    rendered = prefixes.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies").agg(
        F.sort_array(F.collect_list(F.struct("length", line.alias("line")))).alias("lines")
    )
    return rendered.select(
        "conv_id", "n_turns", "n_copies",
        F.array_join(F.transform("lines", lambda row: row["line"]), "").alias("text"),
    )
