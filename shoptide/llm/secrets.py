"""Secrets in text: known shapes, and strings too random to be words.

A long string without spaces is tested for randomness in the encoding that its
characters suggest.  Three tests tell it from ordinary writing: how
evenly it uses the alphabet (chi-squared), how short its runs of small letters,
capitals and digits are, and how weakly neighbours correlate, since vowels and
consonants take turns in words.  Their scores are added up to one p-value.  Strings
in an evident order, such as the alphabet itself, are never reported.  Which strings are reported is decided over the whole corpus at once,
so that at most a stated share of the reports is false, length by length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import asin, erfc, log10, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.tables import slices

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

#: Alphabets by encoding, narrowest first; a string gets the first that holds all of it.
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
}
_RANKS = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
#: Letters of ordinary writing, a to z, in percent; digits and signs count as 0.5 each.
LETTER_PERCENT = (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4,
    6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1,
)
#: In writing, the share of neighbours that begin a new run, and of those that are a vowel beside another character.
NEW_RUNS, VOWEL_BESIDE_OTHER = 0.1, 0.65
_VOWELS = np.frombuffer(b"AEIOUaeiou", np.uint8)
#: Identifiers of this form are random, but name things and open nothing.
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Share of reported random strings that may be false, and the level of the two order tests.
FALSE_SHARE = 0.01
ORDER_LEVEL = 1e-3
#: Length bands with a threshold each; a string belongs to the last band it reaches.
BANDS = (20, 28, 40, 64, 128)
#: Evidence is counted in steps of a twentieth of a decade of the p-value.
STEPS, MAX_STEP = 20, 800


def encoding_of(text: str) -> str:
    """The narrowest alphabet that holds every character."""
    letters = set(text.rstrip("="))
    return next((name for name, ranks in _RANKS.items() if letters <= ranks.keys()), "base64")


def concentration(name: str) -> float:
    """How unevenly ordinary writing uses the alphabet: size times sum of squared shares, less 1."""
    weights = [
        LETTER_PERCENT[ord(c) - 97] if c.islower()
        else LETTER_PERCENT[ord(c) - 65] * (0.05 if "a" in _RANKS[name] else 1) if c.isupper()
        else 0.5
        for c in ALPHABETS[name]
    ]
    return len(weights) * sum(w * w for w in weights) / sum(weights) ** 2 - 1


_CONCENTRATION = {name: max(concentration(name), 0.5) for name in ALPHABETS}


def order_scores(text: str) -> tuple[float, float]:
    """Standard scores of (short runs, weakly correlated neighbours) against writing.

    Neighbours are letters or digits side by side; signs separate words.  A capital
    followed by a small letter begins no new run.
    """
    codes = np.frombuffer(text.encode("ascii"), np.uint8)
    # 0 for signs, 1 for digits, 2 for capitals, 3 for small letters.
    kinds = np.digitize(codes, (48, 58, 65, 91, 97, 123))
    kinds = np.array([0, 1, 0, 2, 0, 3, 0])[kinds]
    before, after = kinds[:-1], kinds[1:]
    beside = (before > 0) & (after > 0)
    new = beside & (before != after) & ~((before == 2) & (after == 3))
    vowels = np.isin(codes, _VOWELS)
    lettered = beside & ((before > 1) | (after > 1))
    turns = lettered & (vowels[:-1] != vowels[1:])
    runs = _share_score(int(new.sum()), int(beside.sum()), NEW_RUNS) if (kinds > 1).any() else 0.0
    return runs, -_share_score(int(turns.sum()), int(lettered.sum()), VOWEL_BESIDE_OTHER)


def _share_score(found: int, n: int, expected: float) -> float:
    """Standard score of a share, on the scale that gives all shares the same spread."""
    return 2 * sqrt(n) * (asin(sqrt(found / n)) - asin(sqrt(expected))) if n else 0.0


def randomness(text: str) -> tuple[float, bool]:
    """(p-value of "this is ordinary writing", whether the order of characters allows "random").

    The p-value joins the three tests with equal weights.  It allows for the length, so
    a short string cannot give strong evidence.
    """
    name = encoding_of(text)
    size, text = len(ALPHABETS[name]), text.rstrip("=")
    ranks = _RANKS[name]
    x = np.array([ranks[c] for c in text], dtype=float)
    n = len(x)
    if n < 3:
        return 1.0, False
    counts = np.bincount(x.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum()) * size / n
    shift = n * _CONCENTRATION[name]
    degrees = size - 1
    evenness = (degrees + shift - chi) / sqrt(2 * (degrees + 2 * shift))
    writing = _upper_tail((evenness + sum(order_scores(text))) / sqrt(3))
    high = x >= size / 2
    above = int(high.sum())
    changes = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * above * (n - above) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = 2 * _upper_tail(abs(changes - expected) / sqrt(spread)) if spread > 0 else 0.0
    centred = x - (size - 1) / 2
    correlation = float((centred[1:] * centred[:-1]).sum()) * 12 / (size * size - 1)
    serial = 2 * _upper_tail(abs(correlation) / sqrt(n - 1))
    return writing, min(runs, serial) >= ORDER_LEVEL


def _upper_tail(z: float) -> float:
    return 0.5 * erfc(z / sqrt(2))


def _candidates(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length band, evidence step) of each long string that may be random."""
    for match in _CANDIDATE.finditer(text):
        writing, allowed = (1.0, False) if _UUID.fullmatch(match[0]) else randomness(match[0])
        step = min(MAX_STEP, int(-log10(max(writing, 1e-300)) * STEPS)) if allowed else 0
        yield match.start(), match.end(), bisect_right(BANDS, len(match[0])) - 1, step


def evidence_thresholds(docs: DataFrame, text_col: str = "text",
                        false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Evidence step from which strings of each length band are reported.

    Benjamini-Hochberg over every long string of the corpus, within its band.
    Only a table of (band, step) counts, at most 4,005 rows at any size, reaches
    the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(
            (band, step)
            for batch in batches
            for text in batch.column(0).to_pylist()
            for _, _, band, step in _candidates(text or "")
        )
        keys = list(seen)
        yield pa.RecordBatch.from_pydict({
            "band": pa.array([k[0] for k in keys], pa.int32()),
            "step": pa.array([k[1] for k in keys], pa.int32()),
            "n": pa.array([seen[k] for k in keys], pa.int64()),
        })

    counts = docs.select(text_col).mapInArrow(count, "band int, step int, n long")
    rows = counts.groupBy("band", "step").agg(F.sum("n").alias("n")).collect()
    thresholds = {}
    for band in {row.band for row in rows}:
        own = sorted(((row.step, row.n) for row in rows if row.band == band), reverse=True)
        total, reported = sum(n for _, n in own), 0
        for step, n in own:
            reported += n
            if total * 10 ** (-step / STEPS) <= false_share * reported:
                thresholds[band] = step
    return thresholds


def secret_spans(text: str | None, thresholds: dict[int, int]) -> list[tuple[int, int, str]]:
    """(start, end, kind) by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    known = sorted(spans)
    for start, end, band, step in _candidates(text):
        free = all(end <= s or e <= start for s, e, _ in known)
        if free and step >= thresholds.get(band, MAX_STEP + 1):
            spans.append((start, end, "random"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """The secrets of each document: ``doc_id, spans``, one row per input row.

    ``spans`` is an array of (start, end, kind) in code points, end exclusive;
    it is empty for a null or empty text.  Repeated rows are each scanned.
    """
    thresholds = evidence_thresholds(docs, text_col, false_share)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [
                [{"start": s, "end": e, "kind": k} for s, e, k in secret_spans(text, thresholds)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"]
            )

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<start:int,end:int,kind:string>>"
    )


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "<secret>",
                   false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with each secret replaced by ``mask``; a null text stays null.

    Overlapping spans are replaced as one.  All other columns pass unchanged.
    """
    thresholds = evidence_thresholds(docs, text_col, false_share)

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in secret_spans(text, thresholds):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            place = batch.schema.get_field_index(text_col)
            texts = pa.array([masked(t) for t in batch.column(place).to_pylist()], pa.string())
            columns = [texts if i == place else batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(rewrite, docs.schema)
