"""Personal data in text: known shapes, and what a trained tagger adds.

Emails, IP addresses, card and phone numbers of the usual shapes are found by
patterns.  A character tagger finds the same things written in other ways.  It
learns from passages of the corpus into which invented, labelled items were
written, and reads overlapping windows around every digit, at sign and "dot",
one of which every item has; scores are averaged where windows overlap and one best path is taken over the whole
stretch, so an item on a window's edge is found once and in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm import tagger
from shoptide.llm.tables import hashed_sample, slices

KINDS = ("email", "ip", "card", "phone")
LEARNED = tuple(f"learned_{kind}" for kind in KINDS)
_ORDER = {kind: i for i, kind in enumerate(KINDS + LEARNED)}
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LABEL = re.compile(r"\s*[A-Za-z0-9-]+(?:\s+dot\s+[A-Za-z0-9-]+)*", re.IGNORECASE)
_SIGN = re.compile(r"[0-9]|(@|dot)", re.IGNORECASE)

#: Characters per window, step between windows, and passages the tagger is trained on.
WINDOW, STRIDE = 64, 32
#: Characters read on either side of an at sign or "dot": the longest local part (64) and host
#: label (63), and what stands between them.
EMAIL_REACH = 160
TRAINING_TEXTS, TRAINING_WINDOWS, TRAINING_STEPS = 400, 6_000, 700
#: Of a longer training text, a stretch of this many characters is used.
TRAINING_CHARS = 16_384


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of items of the usual shapes, in linear time."""
    spans, last = [], 0
    for match in _DOMAIN.finditer(text):
        before = text[last:match.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            spans.append((match.start() - local, match.end(), "email"))
            last = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append((match.start(), match.end(), "ip"))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((match.start(), match.end(), "card"))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append((match.start(), match.end(), "phone"))
    return spans


def _invented(kind: str, rng: np.random.Generator) -> str:
    """An invented item of a kind, in one of the ways people write it."""

    def number(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def name(low: int, high: int) -> str:
        return "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(low, high)))

    def one_of(*options: str) -> str:
        return options[rng.integers(len(options))]

    if kind == "email":
        at, dot = (("@", "."), (" at ", " dot "), (" @ ", "."), (" at ", " dot "), ("[at]", "[dot]"))[rng.integers(5)]
        local = name(3, 9) + one_of("", ".", "_") + one_of(name(2, 8), number(2))
        return f"{local}{at}{name(4, 10)}{dot}{one_of('com', 'org', 'net', 'de', 'fr', 'es')}"
    if kind == "ip":
        return one_of(".", ".", " . ", "[.]").join(str(n) for n in rng.integers(1, 256, 4))
    if kind == "card":
        return one_of(" ", "-", "", ".").join(number(4) for _ in range(4))
    a, b, c = number(3), number(3), number(4)
    return one_of(f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}",
                  f"+{number(2)} {a} {b} {c}", f"00{number(2)} {a} {b}{c}", f"0{a} {b}{c}")


def training_windows(texts: list[str], windows: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of passages; a third as they are, a third with an ordinary number in them,
    a third with a labelled item.  Tags: 0 outside, 2k + 1 first and 2k + 2 later character of kind k."""
    rng = np.random.default_rng(seed)
    codes, tags = np.zeros((windows, WINDOW), np.int64), np.zeros((windows, WINDOW), np.int64)
    for row in range(windows):
        text = texts[rng.integers(len(texts))]
        at = rng.integers(0, max(1, len(text) - WINDOW))
        passage, mode = text[at:at + WINDOW].ljust(WINDOW), rng.integers(3)
        if mode:
            kind = rng.integers(len(KINDS))
            size = rng.integers(1, 7)
            item = _invented(KINDS[kind], rng) if mode == 2 else f"{rng.random() * 10**size:.{rng.integers(0, 3)}f}"
            cut = int(rng.integers(0, WINDOW - 4))
            place = passage.rfind(" ", 0, cut) + 1
            passage = f"{passage[:place]}{item} {passage[place:]}"[:WINDOW]
            if mode == 2:
                tags[row, place:place + len(item)] = 2 * kind + 2
                tags[row, place] = 2 * kind + 1
        codes[row] = tagger.codes_of(passage)
    return codes, tags


def fit(docs: DataFrame, text_col: str = "text") -> tagger.Tagger | None:
    """Trains the tagger on passages of at most ``TRAINING_TEXTS`` different texts; None without text."""
    some = docs.select(F.col(text_col).alias("text")).filter(F.length("text") >= WINDOW)
    spare = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0))
    start = F.pmod(F.xxhash64("text"), spare + 1).cast("int") + 1
    rows = hashed_sample(some, TRAINING_TEXTS, "text").select(
        F.substr("text", start, F.lit(TRAINING_CHARS)).alias("text")).collect()
    if not rows:
        return None
    codes, tags = training_windows(sorted(row.text for row in rows), TRAINING_WINDOWS)
    return tagger.fit(codes, tags, 2 * len(KINDS) + 1, TRAINING_STEPS)


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text that can hold an item: around every digit, at sign and "dot"."""
    found: list[tuple[int, int]] = []
    for match in _SIGN.finditer(text):
        reach = EMAIL_REACH if match[1] else STRIDE
        start, end = max(0, match.start() - reach), min(len(text), match.end() + reach)
        while found and start <= found[-1][1]:
            before = found.pop()
            start, end = min(start, before[0]), max(end, before[1])
        found.append((start, end))
    return found


def learned_spans(texts: list[str], model: tagger.Tagger) -> list[list[tuple[int, int, str]]]:
    """What the tagger finds in each text, before known spans are considered."""
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    # Very long stretches are decoded in overlapping parts of bounded length.
    limit, overlap = 16 * WINDOW, 2 * WINDOW
    parts = [
        (i, at, min(end, at + limit))
        for i, text in enumerate(texts)
        for start, end in _stretches(text)
        for at in range(start, max(start + 1, end - overlap), limit - overlap)
    ]
    parts.sort(key=lambda part: part[2] - part[1])
    for first in range(0, len(parts), 256):
        some = parts[first:first + 256]
        lengths = np.array([end - start for _, start, end in some])
        width = max(WINDOW, -(-int(lengths.max()) // STRIDE) * STRIDE)
        codes = np.ones((width, len(some)), np.int64)
        for j, (i, start, end) in enumerate(some):
            codes[:end - start, j] = tagger.codes_of(texts[i][start:end])
        scores = np.zeros((width, len(some), len(model.p["out_b"])), np.float32)
        seen = np.zeros((width, 1, 1), np.float32)
        for at in range(0, width - WINDOW + 1, STRIDE):
            scores[at:at + WINDOW] += model.emissions(codes[at:at + WINDOW])
            seen[at:at + WINDOW] += 1
        tags = model.best_path(scores / seen, lengths)
        for j, (i, start, _) in enumerate(some):
            found[i] += _runs(texts[i], tags[:, j], start)
    return [sorted(set(spans)) for spans in found]


def _runs(text: str, tags: np.ndarray, start: int) -> Iterator[tuple[int, int, str]]:
    """Tagged runs that are plausible as their kind, without white space at the ends."""
    marks = np.flatnonzero(tags)
    for run in np.split(marks, np.flatnonzero((np.diff(marks) > 1) | (tags[marks[1:]] % 2 == 1)) + 1):
        if len(run):
            a, b = start + int(run[0]), start + int(run[-1]) + 1
            item = text[a:b]
            a, b = b - len(item.lstrip()), a + len(item.rstrip())
            kind = (int(tags[run[0]]) - 1) // 2
            if KINDS[kind] == "email" and text[a:b].lower().endswith(" dot") and (rest := _LABEL.match(text, b)):
                b = rest.end()  # the tagger takes a last label like "com" for a word of the sentence
            whole = not text[max(0, a - 1):a].isalnum() and not text[b:b + 1].isalnum()
            if whole and _plausible(KINDS[kind], text[a:b]):
                yield a, b, LEARNED[kind]


def _plausible(kind: str, item: str) -> bool:
    digits = len(_digits(item))
    if kind == "email":
        return "@" in item.strip("@") or "at" in item.lower() and "dot" in item.lower()
    if kind == "card":
        return 12 <= digits <= 19 and digits * 2 > len(item) and passes_luhn(_digits(item))
    return digits * 2 > len(item) and (4 <= digits <= 12 if kind == "ip" else 9 <= digits <= 15)


def find_personal_data(docs: DataFrame, model: tagger.Tagger | None, text_col: str = "text",
                       id_col: str = "doc_id") -> DataFrame:
    """``doc_id, spans`` of each whole text, one row per input row.

    ``spans`` is an array of (start, end, kind) in code points, end exclusive, by
    start and then kind.  A learned span that touches a known one is dropped.  Null
    and empty texts have none; repeated rows are each read.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            learned = learned_spans(texts, model) if model else [[] for _ in texts]
            rows = []
            for text, more in zip(texts, learned, strict=True):
                spans = known_spans(text)
                taken = np.zeros(len(text) + 1 if more else 0, bool)
                for start, end, _ in spans if more else ():
                    taken[start:end] = True
                for start, end, name in more:
                    if not taken[start:end].any():
                        spans.append((start, end, name))
                        taken[start:end] = True
                spans.sort(key=lambda span: (span[0], _ORDER[span[2]]))
                rows.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(scan, f"doc_id {id_type}, spans array<struct<start:int,end:int,kind:string>>")
