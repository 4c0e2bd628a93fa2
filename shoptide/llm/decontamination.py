"""Benchmark decontamination: find and remove test items in training text.

The items become a generalised suffix automaton; documents are streamed through it
word by word.  A run of ten words that also stands in an item is an overlap.  Items
travel to the executors in sets of bounded size: a benchmark beyond one set is
searched for set by set, and the overlaps of each document are put together.

Texts are compared by their words: runs of ASCII letters, digits and any other
character beyond ASCII, with A-Z as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.automaton import ItemAutomaton, merged
from shoptide.llm.tables import slices, stored

WINDOW_WORDS = 10
#: Documents with more than this share of their words in overlaps are dropped whole.
MAX_COVERAGE = 0.5
#: Words of items that one automaton holds (about 100 MB a worker), and words of a part of a long item.
SET_WORDS, PART_WORDS = 250_000, 1_000
SPANS = "array<struct<start:int,end:int>>"

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _item_parts(items: DataFrame, size: int, text_col: str, id_col: str) -> DataFrame:
    """``item, words, n``: long items cut into parts that share ``size - 1`` words, so no window is lost."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for name, text in zip(batch.column("item").to_pylist(), _texts(batch), strict=True):
                words = words_of(text)
                for start in range(0, max(1, len(words) - size + 1), PART_WORDS):
                    part = words[start:start + PART_WORDS + size - 1]
                    if part:
                        rows.append((name, b" ".join(part), len(part)))
            names, parts, counts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(parts, pa.binary()), pa.array(counts, pa.int64())],
                ["item", "words", "n"])

    named = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return named.mapInArrow(cut, "item string, words binary, n long")


def _searched(rows: DataFrame, parts: list[tuple[str | None, bytes]], size: int) -> DataFrame:
    """``row, n_words, spans, items`` of each ``row, text``, for one set of items."""
    held = rows.sparkSession.sparkContext.broadcast(parts)
    kept = rows.schema["row"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(((name, words.split()) for name, words in held.value), size)
        for batch in slices(batches):
            counts, spans, items = [], [], []
            for text in _texts(batch):
                words = words_of(text)
                ranges, found = automaton.overlaps(words)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in ranges])
                items.append(sorted(found, key=lambda name: name or ""))
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array(items, pa.list_(pa.string())),
            ], ["row", "n_words", "spans", "items"])

    return rows.select("row", "text").mapInArrow(
        search, f"row {kept}, n_words long, spans {SPANS}, items array<string>")


def _overlaps(rows: DataFrame, items: DataFrame, size: int, text_col: str, id_col: str) -> DataFrame:
    """``row, n_words, spans, items`` of each ``row, text``, for all items."""
    parts = stored(_item_parts(items, size, text_col, id_col), "benchmark-parts")
    sets = max(1, -(-(parts.agg(F.sum("n")).first()[0] or 0) // SET_WORDS))
    if sets == 1:
        return _searched(rows, [tuple(r) for r in parts.select("item", "words").collect()], size)
    numbered = stored(rows.withColumn("number", F.monotonically_increasing_id()), "benchmark-rows")
    keyed = numbered.select(F.struct("number").alias("row"), "text")
    in_set = F.pmod(F.xxhash64("item", "words"), F.lit(sets))
    found = reduce(DataFrame.union, [
        _searched(keyed, [tuple(r) for r in parts.where(in_set == i).select("item", "words").collect()], size)
        for i in range(sets)
    ])
    # A document has one row per set of items, however common it is.
    gathered = found.groupBy(F.col("row.number").alias("number")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    joined = numbered.select("number", "row").join(gathered, "number")
    join_ranges = F.udf(lambda spans: merged((s["start"], s["end"]) for s in spans), SPANS, useArrow=True)
    return joined.select("row", "n_words", join_ranges("spans").alias("spans"), "items")


def benchmark_overlaps(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, text_col: str = "text",
                       id_col: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items``, one row per input row.

    ``spans`` are the ranges of words (end exclusive) inside an occurrence of ``size``
    consecutive words of an item, or of a whole shorter item; ``n_hit`` counts their
    words and ``items`` lists the ids of those items as sorted text.  Null, empty and
    wordless texts have no words; an item like that occurs nowhere.  Items of the same
    text, and repeated rows, are each reported by their id, once.  Without items nothing
    is hit.  Other columns are not read.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).alias("text"))
    found = _overlaps(rows, items, size, item_text, item_id)
    return found.select(F.col("row.id").alias("doc_id"), "n_words", _hit().alias("n_hit"), "spans", "items")


def _hit():
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_benchmark(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS,
                      max_coverage: float = MAX_COVERAGE, text_col: str = "text", item_text: str = "text",
                      item_id: str = "item_id") -> DataFrame:
    """``docs`` without benchmark passages.

    Every overlap is cut from its text, from its first word's start to its last word's
    end.  Documents with more than ``max_coverage`` of their words in overlaps are
    dropped.  All other columns and all clean rows pass unchanged, null texts too.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    found = _overlaps(rows, items, size, item_text, item_id)
    kept = found.where(_hit() <= max_coverage * F.col("n_words"))
    cut = F.udf(cut_words, "string", useArrow=True)
    text = F.when(F.size("spans") > 0, cut(f"row.{text_col}", "spans")).otherwise(F.col(f"row.{text_col}"))
    return kept.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def cut_words(text: str | None, spans: list) -> str | None:
    """``text`` without the given ranges of its words."""
    if not spans:
        return text
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw.translate(_WORD_BYTES))]
    out, at = [], 0
    for start, end in ((s["start"], s["end"]) for s in spans):
        out.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*out, raw[at:]]).decode()
