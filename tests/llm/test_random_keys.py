"""How many random keys are found among ordinary long strings.

All keys and strings here are made up for the test.
"""

import random

import pytest

from shoptide.llm import secrets

WORDS = ("and house winter strength upload image page product detail Category user profile Session manager "
         "Http request handler article summer recipes hotel review 2019 12 v2 large").split()
#: Least share of keys found, by alphabet and length.
FOUND = {("lower", 20): 0.3, ("base62", 20): 0.5, ("base32", 20): 0.2, ("lower", 32): 0.95, ("base62", 32): 0.95,
         ("base32", 32): 0.9, ("lower", 40): 0.95, ("base62", 40): 0.95, ("base32", 40): 0.95}


def ordinary(rng: random.Random) -> str:
    sign, text = rng.choice(["-", "_", "/", ""]), ""
    while len(text) < 20:
        word = rng.choice(WORDS)
        text += sign + word if sign else word.capitalize()
    return text.lstrip(sign or None)


def test_planted_keys_are_found_among_ordinary_strings(spark):
    rng = random.Random(8)
    keys = {(name, n, i): "".join(rng.choices(secrets.ALPHABETS[name], k=n)) for name, n in FOUND for i in range(30)}
    plain = [" ".join(ordinary(rng) for _ in range(20)) for _ in range(400)]
    rows = [(i, f"see {key} there") for i, key in enumerate(keys.values())] + [(-1 - i, t) for i, t in enumerate(plain)]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    shares = dict.fromkeys(FOUND, 0.0)
    for i, (name, n, _) in enumerate(keys):
        shares[name, n] += bool(found[i]) / 30
    assert all(shares[k] >= least for k, least in FOUND.items()), shares
    assert sum(len(spans) for i, spans in found.items() if i < 0) <= 5


@pytest.mark.parametrize("text", [
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0123456789", "a" * 40, "--------------------",
    "550e8400-e29b-41d4-a716-446655440000", "ACGTTGCATTGACCATGACGTTGACCATTGACAGTAC", "20240501203040506070"])
def test_strings_without_a_secret_give_no_evidence(text):
    assert all(step < 60 for *_, step in secrets._candidates(text))
