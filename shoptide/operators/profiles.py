"""Which JSON fields the raw topics hold, to notice when an app or a table changes its schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.sources.changes import CHANGES, SNAPSHOT, parse_changes
from shoptide.sources.logs import parse_log
from shoptide.sources.topics import distinct_messages

#: Fields counted in a task before their counts are passed on; bounds memory where names are made from ids.
HELD_FIELDS = 100_000
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
_NESTED = frozenset((dict, list))
_COUNTS = pa.schema([("source", pa.string()), ("kind", pa.string()), ("path", pa.string()), ("json_type", pa.string()),
                     ("messages", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def readable_messages(app_log: DataFrame, db_changes: DataFrame, db_snapshot: DataFrame) -> DataFrame:
    """Distinct usable messages of the raw topics: ``source, kind, ts, value``.

    A log message is of kind 'start' or 'page', a change of the kind of its database and table.
    """
    log = parse_log(distinct_messages(app_log)).where("valid").select(F.lit("log").alias("source"), "kind", "ts", "value")
    changes = [parse_changes(distinct_messages(raw), source).where("ok").select(
        "source", F.concat_ws(".", "database", "table_name").alias("kind"), "ts", "value")
        for raw, source in ((db_changes, CHANGES), (db_snapshot, SNAPSHOT))]
    return log.unionByName(changes[0]).unionByName(changes[1])


def parts_of(message: str) -> frozenset[tuple]:
    """Each object and array inside a JSON message as (path, names, types of the values), repeated ones once.

    The message itself has no path, an array no names.  Messages of the same parts have the same fields.
    """
    parts, open_values = set(), [(None, json.loads(message, parse_int=float, strict=False))]
    while open_values:
        path, value = open_values.pop()
        if type(value) is dict:
            parts.add((path, tuple(value), tuple(map(type, value.values()))))
            open_values += [(name if path is None else f"{path}.{name}", inner)
                            for name, inner in value.items() if type(inner) in _NESTED]
        else:
            types = frozenset(map(type, value))
            parts.add((path, None, types))
            if not types.isdisjoint(_NESTED):
                inside = f"{path or ''}[]"
                open_values += [(inside, inner) for inner in value if type(inner) in _NESTED]
    return frozenset(parts)


def fields_in(parts: frozenset[tuple]) -> set[tuple[str | None, str]]:
    """(path, type) of every value in the ``parts`` of a message; the message itself has no path."""
    found = {(None, "object")}
    for path, names, types in parts:
        if names is None:
            inside = [f"{path or ''}[]"] * len(types)
        else:
            inside = names if path is None else [f"{path}.{name}" for name in names]
        found.update((name, _TYPES.get(kind, "number")) for name, kind in zip(inside, types, strict=True))
    return found


def fields_of(message: str) -> set[tuple[str | None, str]]:
    """(path, type) of every value inside a JSON object; the object itself has no path."""
    return fields_in(parts_of(message))


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alike: dict[tuple, list[int]] = {}  # messages of the same parts, their number and times
    held = 0

    def counted() -> pa.RecordBatch:
        counts: dict[tuple, list[int]] = {}
        for (source, kind, parts), (number, first, last) in alike.items():
            for field in fields_in(parts):
                count = counts.setdefault((source, kind, *field), [0, first, last])
                count[:] = count[0] + number, min(count[1], first), max(count[2], last)
        rows = [(*key, *count) for key, count in counts.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(_COUNTS)], schema=_COUNTS)

    for batch in batches:
        for source, kind, ts, message in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            parts = parts_of(message)
            count = alike.get((source, kind, parts))
            if count is None:
                alike[source, kind, parts] = [1, ts, ts]
                held += sum(len(types) for _, _, types in parts)
                if held > HELD_FIELDS:
                    yield counted()
                    alike.clear()
                    held = 0
            else:
                count[:] = count[0] + 1, min(count[1], ts), max(count[2], ts)
    yield counted()


def field_profile(messages: DataFrame) -> DataFrame:
    """Per source, kind, path and JSON type: messages with such a value, their share, first and last time.

    Objects nest to any depth, which no fixed set of columns can follow.  So each task
    reads its messages as they are and passes on one row per field, not per value.
    """
    counted = messages.select("source", "kind", F.unix_micros("ts").alias("ts"), "value").mapInArrow(
        _count_fields, "source string, kind string, path string, json_type string, messages long, first long, last long")
    fields = counted.groupBy("source", "kind", "path", "json_type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"))
    everything = F.sum(F.when(F.col("path").isNull(), F.col("messages"))).over(Window.partitionBy("source", "kind"))
    return fields.withColumn("share", F.col("messages") / everything).where(F.col("path").isNotNull()).select(
        "source", "kind", "path", "json_type", "messages", "share", "first_seen", "last_seen")
