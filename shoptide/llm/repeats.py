"""Removes passages that occur elsewhere, byte by byte.

A byte goes when some string of ``length`` bytes that covers it also starts at
another place of the corpus.  Every such string contains an anchor: the 32 bytes in
it whose hash is smallest, which are the same wherever the string occurs.  So only
strings around anchors that occur twice can repeat.  Where all surroundings of an
anchor are equal nothing is left to decide; the others are gathered into shards by
anchor, and a suffix array with common prefixes tells which of their strings are
equal.  An anchor with too many surroundings is spread over several shards, whose
sorted strings are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptide.llm.suffixes import common_prefixes, suffix_array
from shoptide.llm.tables import slices, stored

LENGTH, ANCHOR = 200, 32
#: Bytes of text that one anchor pass and one suffix array handle at a time.
PASS_BYTES, SHARD_BYTES = 2_000_000, 2_000_000
#: Surroundings of one anchor in a shard, at most about.
SHARD_CONTEXTS = 4_000


def anchor_hashes(data: np.ndarray, size: int = ANCHOR) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) from each position on."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < size:
        h = (h[:-step] ^ (h[:-step] >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + h[step:]
        step *= 2
    return h ^ (h >> np.uint64(31))


def anchored_runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, count): runs of strings of ``length`` bytes that share one anchor."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    h = anchor_hashes(data)
    # The place in the low bits decides between equal anchors within one string.
    low = np.uint64((1 << 22) - 1)
    least = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    width, step = length - ANCHOR + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[:step - width], least[width - step:])
    start = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    return h[(least[start] & low).astype(np.int64)], start, np.diff(np.append(start, len(least)))


def _text_key(text: str):
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, context, text_key, start, count`` of every run in every text.

    ``context`` is a hash of all bytes that the run's strings cover.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole = (text or "").encode("utf-8", "surrogatepass")
                for first in range(0, max(1, len(whole) - length + 1), PASS_BYTES):
                    data = whole[first:first + PASS_BYTES + length - 1]
                    anchor, start, count = anchored_runs(np.frombuffer(data, np.uint8), length)
                    ends = (start + count + length - 1).tolist()
                    context = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends, strict=True)]
                    found.append((anchor, np.array(context, np.uint64), np.full(len(start), key), start + first, count))
            anchor, context, keys, start, count = (np.concatenate(c) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), pa.array(keys, pa.int64()),
                pa.array(start, pa.int32()), pa.array(count, pa.int32()),
            ], ["anchor", "context", "text_key", "start", "count"])

    return docs.select("text_key", "text").mapInArrow(
        find, "anchor long, context long, text_key long, start int, count int"
    )


def _contexts(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of one occurrence of each surrounding: ``anchor, shard, spread, context, count, data``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                rows += [(p["anchor"], p["shard"], p["spread"], p["context"], p["count"],
                          data[p["start"]:p["start"] + p["count"] + length - 1]) for p in places]
            names = ["anchor", "shard", "spread", "context", "count", "data"]
            kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    # One text's places are bounded by its length.
    places = wanted.groupBy("text_key").agg(
        F.collect_list(F.struct("anchor", "shard", "spread", "context", "start", "count")).alias("places")
    )
    found = texts.join(places, "text_key").select("text", "places").mapInArrow(
        cut, "anchor long, shard int, spread boolean, context long, count int, data binary"
    )
    return found.dropDuplicates(["anchor", "context"])


def repeated_strings(data: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each surrounding, which of its first ``count`` strings occur in another or again in it."""
    text = np.frombuffer(b"".join(data), np.uint8)
    starts = np.cumsum([0, *map(len, data)])[:-1]
    own = np.zeros(len(text), bool)
    for start, count in zip(starts.tolist(), counts, strict=True):
        own[start:start + count] = True
    order, rank = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, rank) < length)
    times = np.bincount(group, weights=own[order])
    again = np.zeros(len(text), bool)
    again[order] = times[group] > 1
    return [again[start:start + count] for start, count in zip(starts.tolist(), counts, strict=True)]


_RUNS = "anchor long, context long, first int, last int"


def _as_runs(keys: list[tuple[int, int]], marks: list[np.ndarray]) -> pa.RecordBatch:
    rows = []
    for (anchor, context), marked in zip(keys, marks, strict=True):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.astype(np.int8), [0]))))
        rows += [(anchor, context, int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["anchor", "context", "first", "last"])


def _search_shards(contexts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings in each surrounding, found within its shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def solve() -> pa.RecordBatch:
            marks = repeated_strings([r[4] for r in held], [r[3] for r in held], length)
            return _as_runs([(r[0], r[2]) for r in held], marks)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # A suffix array ends between anchors, so equal strings are never parted.
                if size >= SHARD_BYTES and row[:2] != held[-1][:2]:
                    yield solve()
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield solve()

    dealt = contexts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    return dealt.select("anchor", "shard", "context", "count", "data").mapInArrow(search, _RUNS)


def _merge_shards(contexts: DataFrame, length: int) -> DataFrame:
    """Runs of strings that repeat across the shards of one anchor.

    Each string is dealt out by its hash; a task sorts what it holds and finds by
    binary search how often each string is there.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, count, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digests = [xxhash.xxh3_128_digest(data[i:i + length]) for i in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * count, pa.int64()), pa.array([context] * count, pa.int64()),
                     pa.array(range(count), pa.int32()), pa.array(digests, pa.binary())],
                    ["anchor", "context", "place", "digest"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            rows = pa.Table.from_batches(parts)
            digests = np.array(rows.column("digest").to_pylist(), "S16")
            ranked = np.sort(digests)
            times = np.searchsorted(ranked, digests, "right") - np.searchsorted(ranked, digests, "left")
            place = rows.column("place")
            table = pa.table({"anchor": rows.column("anchor"), "context": rows.column("context"),
                              "first": place, "last": place}).filter(pa.array(times > 1))
            yield from table.to_batches()

    spread = contexts.filter("spread").select("anchor", "context", "count", "data")
    each = spread.mapInArrow(strings, "anchor long, context long, place int, digest binary")
    return each.repartition("digest").mapInArrow(merge, _RUNS)


def _repeats(docs: DataFrame, length: int) -> DataFrame:
    """``text_key, marks``: start ranges (first, last) of repeated strings of each text."""
    anchors = stored(_anchors(docs, length), "anchors")
    place = F.xxhash64("text_key", "start")
    seen = anchors.groupBy("anchor").agg(
        F.min(place).alias("one"), F.max(place).alias("other"),
        F.min("context").alias("least"), F.max("context").alias("most"),
    )
    seen = seen.filter("one != other").select("anchor", (F.col("least") != F.col("most")).alias("mixed"))
    again = stored(anchors.join(seen, "anchor").distinct(), "repeated")

    places = again.filter("mixed").groupBy("anchor", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("text_key", "start", "count")).alias("place")
    )
    places = stored(places.select("anchor", "context", "times", "place.*"), "surroundings")
    shards = places.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_CONTEXTS).cast("int").alias("shards"))
    wanted = places.join(shards, "anchor").select(
        "anchor", F.pmod(F.col("context"), F.col("shards")).cast("int").alias("shard"),
        (F.col("shards") > 1).alias("spread"), "context", "text_key", "start", "count",
    )
    contexts = stored(_contexts(docs, wanted, length), "contexts")
    runs = _search_shards(contexts, length).union(_merge_shards(contexts, length))
    partly = runs.groupBy("anchor", "context").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("count") - 1).alias("last")))
    decided = again.join(places.select("anchor", "context", "times"), ["anchor", "context"], "left").join(
        partly, ["anchor", "context"], "left"
    ).withColumn("runs", F.when(~F.col("mixed") | (F.col("times") > 1), whole).otherwise(F.col("runs")))
    marks = decided.select("text_key", "start", F.explode("runs").alias("run")).select(
        "text_key", (F.col("start") + F.col("run.first")).alias("first"),
        (F.col("start") + F.col("run.last")).alias("last"),
    )
    copies = docs.groupBy("text_key").count().filter("count > 1").select(
        "text_key", F.lit(0).alias("first"), F.lit(2**31 - 1).alias("last")
    )
    return marks.union(copies).groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("marks"))


def covered_spans(size: int, marks: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges under strings that start in the marked ranges."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((m["first"], min(m["last"], size - length)) for m in marks or ()):
        if last >= first:
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
            else:
                spans.append((first, last + length))
    return spans


def _rewritten(docs: DataFrame, length: int, text_col: str, report: bool) -> DataFrame:
    keyed = docs.select(_text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    carried = docs.select(
        _text_key(text_col).alias("text_key"), F.col(text_col).alias("text"), F.struct("*").alias("row")
    )
    marked = carried.join(_repeats(keyed, length), "text_key", "left").select("text", "marks", "row")
    place = docs.columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True):
                data, at, parts = (text or "").encode("utf-8", "surrogatepass"), 0, []
                spans = covered_spans(len(data), marks, length)
                for start, end in spans:
                    parts.append(data[at:start])
                    at = end
                kept = b"".join([*parts, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(spans), kept, text is None))
            fields = batch.column("row").flatten()
            if report:
                columns = [*fields, *(pa.array(c) for c in list(zip(*rows, strict=True))[:4])]
            else:
                texts = [None if null else kept.decode("utf-8", "ignore") for *_, kept, null in rows]
                columns = [pa.array(texts, pa.string()) if i == place else f for i, f in enumerate(fields)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema.fields])

    schema = T.StructType(list(docs.schema.fields))
    if report:
        for name, kind in (("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()),
                           ("kept", T.BinaryType())):
            schema = schema.add(name, kind)
    return marked.mapInArrow(rewrite, schema)


def repeat_report(docs: DataFrame, length: int = LENGTH, text_col: str = "text",
                  id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each text, one row per input row.

    ``kept`` are the remaining UTF-8 bytes, ``n_spans`` the maximal removed ranges.
    A null text counts as empty.  An exact copy of a text of ``length`` bytes or more
    goes wholly, the first one too.  Other columns of ``docs`` are not read.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _rewritten(read, length, "text", True).drop("text")


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text; all other columns stay.

    A character whose bytes are only partly removed goes too.  A null text stays null.
    """
    return _rewritten(docs, length, text_col, False)
