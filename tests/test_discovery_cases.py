"""Hand-made cases for product recommendations and the field profile of the raw topics."""

import datetime as dt
import json
import math

import pytest

from compare import diff
from shoptide.operators import profiles, recommendations


def test_a_user_gets_what_others_chose_along(spark):
    chosen = spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "2"), ("C", "3")], "user_id string, sku_id string")
    assert not diff(recommendations.recommended(chosen).collect(), [("B", 1, "1", 1 / math.sqrt(2))])


@pytest.mark.parametrize("part", [100, 3])
def test_recommendations_match_a_loop(spark, part):
    held = {str(u): {str(s) for s in range(25) if (u * s + s) % 5 < 2 or u == 3 and s % 2} for u in range(12)}
    skus = sorted(set().union(*held.values()))
    fans = {s: {u for u, own in held.items() if s in own} for s in skus}
    expected = []
    for user, own in held.items():
        scores = {s: sum(len(fans[s] & fans[o]) / math.sqrt(len(fans[s]) * len(fans[o])) for o in own)
                  for s in skus if s not in own}
        best = sorted((-round(score, 9), s) for s, score in scores.items() if score > 0)[:10]
        expected += [(user, rank, s, scores[s]) for rank, (_, s) in enumerate(best, 1)]
    rows = [(user, s) for user, own in held.items() for s in own]
    repeated = spark.createDataFrame(rows + rows[:9] + [(None, "1"), ("1", None)], "user_id string, sku_id string")
    found = recommendations.recommended(recommendations.choices(repeated, repeated), part=part)
    assert not diff(found.collect(), expected)


def test_recommendations_match_a_loop_in_small_blocks(spark, monkeypatch):
    for name, size in (("BLOCK_CHOICES", 40), ("BLOCK_PRODUCTS", 7), ("BLOCK_TERMS", 20)):
        monkeypatch.setattr(recommendations, name, size)
    test_recommendations_match_a_loop(spark, 100)


def test_fields_of_nested_messages():
    message = {"displays": [{"item": "5"}, {"item": None}], "Ts": 1, "ts": 1.5, "ok": True, "a": [[1]], "": {}}
    assert profiles.fields_of(json.dumps(message)) == {
        (None, "object"), ("displays", "array"), ("displays[]", "object"), ("displays[].item", "string"),
        ("displays[].item", "null"), ("Ts", "number"), ("ts", "number"), ("ok", "boolean"), ("a", "array"), ("a[]", "array"),
        ("a[][]", "number"), ("", "object")}


def test_fields_are_counted_once_a_message(spark, monkeypatch):
    monkeypatch.setattr(profiles, "HELD_FIELDS", 1)
    times = [dt.datetime(2024, 5, day) for day in (1, 2, 3)]
    values = ['{"a": [1, 2], "b": 1}', '{"a": [3]}', '{"a": "x"}']
    rows = [("log", "page", t, v) for t, v in zip(times, values, strict=True)]
    found = profiles.field_profile(spark.createDataFrame(rows, "source string, kind string, ts timestamp, value string"))
    assert not diff(found.collect(), [("log", "page", *row) for row in [
        ("a", "array", 2, 2 / 3, times[0], times[1]), ("a[]", "number", 2, 2 / 3, times[0], times[1]),
        ("a", "string", 1, 1 / 3, times[2], times[2]), ("b", "number", 1, 1 / 3, times[0], times[0])]])
