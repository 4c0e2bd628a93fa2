"""Byte-pair encoding by backtracking over longest token matches, and decoding.

Merging pairs in order of rank costs more than linear time in long words.
Here the longest token that starts at each position comes from one
Aho-Corasick pass; a token is accepted when it is compatible with the one before
it, that is, when merging in order of rank would keep the boundary between them.
Otherwise a shorter token is tried, or the previous one is taken back.  Each
position is given up at most once, so a word takes linear time and the result is
exactly that of the merges.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptide.llm.tables import slices
from shoptide.llm.words import MARK, WordEncoder

#: Pairs of tokens whose compatibility is remembered per worker.
KEPT_PAIRS = 500_000
#: Pieces of words whose ids are remembered per worker.
KEPT_PIECES = 200_000


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Merges:
    """Encodes one word, given as a string of byte characters, to token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self._suffix = suffix
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        # Ranks: single characters first, then merged tokens in order of their merge.
        merged = {}
        for left, right in pairs:
            merged.setdefault(left + right, (left, right))
        single = [token for token in vocabulary if token not in merged]
        self._rank = {token: i for i, token in enumerate([*single, *merged])}
        self._ids = [vocabulary[token] for token in self._rank]
        self._halves = [(i, i) for i in range(len(single))]
        self._halves += [(self._rank[a], self._rank[b]) for a, b in merged.values()]
        self._joined = {halves: len(single) + i for i, halves in enumerate(self._halves[len(single):])}
        self._known: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        self._length, places = [], {}
        for token, rank in self._rank.items():
            form = self._closed(token[: -len(suffix)]) if suffix and token.endswith(suffix) and \
                len(token) > len(suffix) else token
            self._length.append(len(form))
            if self._reachable(rank):
                places[form] = rank
                self._automaton.add_word(form, rank)
        self._automaton.make_automaton()
        self._shorter = [-1] * len(self._rank)
        for form, rank in places.items():
            for end in range(len(form) - 1, 0, -1):
                if form[:end] in places:
                    self._shorter[rank] = places[form[:end]]
                    break

    @staticmethod
    def _closed(word: str) -> str:
        """Marks the last character, so that only tokens that end a word match there."""
        return word[:-1] + chr(0xF0000 + ord(word[-1]))

    def _reachable(self, rank: int) -> bool:
        """Whether merging ever makes this token out of its two halves."""
        left, right = self._halves[rank]
        return left == right == rank or self._kept_apart(left, right, rank)

    def _kept_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge before rank ``limit`` crosses the boundary between two tokens.

        Undoes the two tokens step by step, latest merge first, and looks for an
        earlier merge of the parts that touch.
        """
        while True:
            if self._joined.get((left, right), limit) < limit:
                return False
            if left > right:
                limit, left = left, self._halves[left][1]
                if left == limit:
                    limit, right = right + 1, self._halves[right][0]
                    if right + 1 == limit:
                        return True
            else:
                limit, right = right + 1, self._halves[right][0]
                if right + 1 == limit:
                    limit, left = left, self._halves[left][1]
                    if left == limit:
                        return True

    def _compatible(self, left: int, right: int) -> bool:
        if len(self._known) >= KEPT_PAIRS:
            self._known.clear()
        answer = self._known[left, right] = self._kept_apart(left, right, len(self._rank))
        return answer

    def encode(self, word: str) -> list[int]:
        form = self._closed(word) if self._suffix else word
        size, lengths, known = len(form), self._length, self._known
        longest = [-1] * size
        # At one end the automaton gives longer tokens first; later ends are longer still.
        for end, rank in self._automaton.iter(form):
            longest[end + 1 - lengths[rank]] = rank
        tokens: list[int] = []
        open_at = bytearray(b"\x01") * (size + 1)
        at, token, before = 0, longest[0], -1
        while at < size:
            end = at + lengths[token]
            fits = open_at[end]
            if fits and before >= 0:
                fits = known.get((before, token))
                if fits is None:
                    fits = self._compatible(before, token)
            if fits:
                tokens.append(token)
                at, before = end, token
                token = longest[at] if at < size else -1
            elif self._shorter[token] >= 0:
                token = self._shorter[token]
            else:
                open_at[at] = 0
                token = tokens.pop()
                before = tokens[-1] if tokens else -1
                at -= lengths[token]
        return [self._ids[token] for token in tokens]


@lru_cache(maxsize=2)
def encoder(file: str) -> WordEncoder:
    """The encoder of a tokenizer file's text; its own rules normalise and split words."""
    rules, model = Tokenizer.from_str(file), json.loads(file)["model"]
    merges = Merges(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
    known: dict[str, bytes] = {}

    def pieces_of(text: str) -> list[str]:
        split = rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(text))
        return [piece for piece, _ in split]

    def ids_of(piece: str) -> bytes:
        ids = known.get(piece)
        if ids is None:
            ids = known[piece] = array("I", merges.encode(piece)).tobytes()
        return ids

    mark = pieces_of(MARK)

    def encode(words: list[str]) -> Iterator[bytes]:
        if len(known) > KEPT_PIECES:
            known.clear()
        for start in range(0, len(words), 5000):
            batch = words[start:start + 5000]
            # A run of letters is one piece under every word-level rule.
            plain = [word.isascii() and word.isalpha() for word in batch]
            others = [word for word, whole in zip(batch, plain, strict=True) if not whole and MARK not in word]
            pieces = iter(pieces_of("".join([f"{word} {MARK} " for word in others])))
            for word, whole in zip(batch, plain, strict=True):
                if whole:
                    yield ids_of(word.lower())
                elif MARK in word:
                    yield b"".join(map(ids_of, pieces_of(word)))
                else:
                    yield b"".join(map(ids_of, iter(pieces.__next__, mark[0])))

    return WordEncoder(encode, specials(rules))


def specials(rules: Tokenizer) -> dict[str, int]:
    return {token.content: i for i, token in rules.get_added_tokens_decoder().items()}


class OffsetTable:
    """Token texts end to end, each followed by a space, with their offsets."""

    def __init__(self, texts: list[str]):
        parts = [text.encode() + b" " for text in texts]
        self._bytes = np.frombuffer(b"".join(parts), np.uint8)
        self._starts = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The texts of the tokens, joined by single spaces."""
        starts, lengths = self._starts[ids], self._starts[ids + 1] - self._starts[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        places = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
        return self._bytes[places[:-1]].tobytes()


@lru_cache(maxsize=2)
def offset_table(file: str) -> OffsetTable:
    rules = Tokenizer.from_str(file)
    if rules.decoder is not None:
        raise ValueError("the offset table is for tokenizer files without a decoder")
    return OffsetTable([rules.id_to_token(i) or "" for i in range(rules.get_vocab_size())])


def encode_texts(docs: DataFrame, file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, ids`` of each whole text, one row per input row.

    ``file`` is the text of the tokenizer file.  A null or empty text has an
    empty list.  Other columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = encoder(file)(batch.column("text").to_pylist())
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, file: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, to ``doc_id, ids``; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = offset_table(file)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [
                    table.decode(np.asarray(ids.values)) if ids.is_valid else b""
                    for ids in part.column("ids")
                ]
                decoded = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["doc_id", "ids", "decoded"])

    read = encoded.select("doc_id", "ids")
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(decode, f"doc_id {id_type}, ids array<int>, decoded string")
