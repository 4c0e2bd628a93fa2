"""Packs tokenised documents into sequences with a controlled mixture of sources.

Each source is a queue of documents.  In every round a source may send its share
of one sequence; what it could not send, because its next document is longer, is
carried over (deficit round-robin).  The round in which a document leaves depends
only on how many tokens stand before it in its queue, so prefix sums replace the
loop and deficits carry over partitions as well as rounds.  Documents are laid
end to end in the order they leave and cut where sequences end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from shoptide.llm.bpe import specials
from shoptide.llm.tables import slices, stored
from shoptide.llm.words import MARK, WordEncoder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Rounds are summed in so many blocks at most, so the list of blocks stays short.
BLOCKS = 10_000
#: Words, and words without their signs, whose ids a worker remembers: about 250 MB at most.
KEPT_WORDS = 1_000_000
#: Signs that often follow a word.
SIGNS = ".,;:!?"


@lru_cache(maxsize=2)
def library_encoder(file: str) -> WordEncoder:
    """The tokenizers library behind the word lookup, on this task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    rules = Tokenizer.from_str(file)
    rules.no_padding()
    rules.no_truncation()
    own = specials(rules)
    rules.encode_special_tokens = True  # a word that only looks like one is text
    # Lower-case ASCII letters between spaces are words as they stand.
    merges = Tokenizer(rules.model)
    merges.normalizer, merges.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()

    mark = rules.encode(MARK, add_special_tokens=False).ids
    if len(mark) != 1:
        raise ValueError("the tokenizer file has no single token for the mark between words")
    suffix = getattr(rules.model, "end_of_word_suffix", None)
    ends_word = np.array([
        bool(suffix) and (rules.id_to_token(i) or "").endswith(suffix) for i in range(rules.get_vocab_size())
    ])
    known: dict[str, bytes] = {}

    def ids_of(text: str, by: Tokenizer = rules) -> np.ndarray:
        return np.array(by.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def cut(ids: np.ndarray, ends: np.ndarray, gap: int) -> list[bytes]:
        data, ends = ids.tobytes(), (ends * 4).tolist()
        return [data[a:b] for a, b in zip([0, *(end + 4 * gap for end in ends)], ends, strict=False)]

    def learn(pieces: list[str]) -> None:
        """Encodes many pieces as one text."""
        letters = [piece for piece in pieces if piece.isalpha()]
        plain = [piece for piece in letters if piece.isascii()]
        foreign = [piece for piece in letters if not piece.isascii()]
        for words, by in ((plain, merges), (foreign, rules)):
            joined = " ".join(words)
            ids = ids_of(joined.lower() if by is merges else joined, by)
            ends = np.flatnonzero(ends_word[ids]) + 1
            if len(ends) == len(words):  # every piece ended once, so each is a word of its own
                known.update(zip(words, cut(ids, ends, 0), strict=True))
        alone = [piece for piece in pieces if MARK in piece]
        known.update((piece, ids_of(piece).tobytes()) for piece in alone)
        others = [piece for piece in pieces if piece not in known]
        ids = ids_of("".join([f"{piece} {MARK} " for piece in others]))
        known.update(zip(others, cut(ids, np.flatnonzero(ids == mark[0]), 1), strict=True))

    def ends_in_letter(core: str) -> bool:
        """Letters and the signs after them never share a token, but a mark at the end of a letter may."""
        return core.isalpha() and (core.isascii() or rules.normalizer.normalize_str(core)[-1:].isalpha())

    def encode(words: list[str]) -> Iterator[bytes]:
        if len(known) > KEPT_WORDS:
            known.clear()
        cores = [core if ends_in_letter(core := word.rstrip(SIGNS)) else word for word in words]
        signs = [word[len(core):] for word, core in zip(words, cores, strict=True)]
        new = list({*cores, *signs}.difference(known))
        for start in range(0, len(new), 5000):
            learn(new[start:start + 5000])
        return (known[core] + known[sign] for core, sign in zip(cores, signs, strict=True))

    return WordEncoder(encode, own, KEPT_WORDS)


def tokenised(docs: DataFrame, file: str, end_id: int, text_col: str, id_col: str,
              source_col: str) -> DataFrame:
    """``row, part, doc_id, source, n, before, ids`` per document.

    ``row`` numbers the rows; ``before`` counts tokens of the same source earlier
    in the same part; ``ids`` are 16-bit where the vocabulary allows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, sent = TaskContext.get().partitionId(), 0, {}
        encoder = library_encoder(file)
        for batch in slices(batches):
            found = [np.frombuffer(ids + end, "<u4") for ids in encoder(batch.column("text").to_pylist())]
            before = []
            for source, ids in zip(batch.column("source").to_pylist(), found, strict=True):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + len(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array((part << 40) + np.arange(row, row + len(found))),
                pa.array([part] * len(found), pa.int32()),
                batch.column("doc_id"),
                batch.column("source"),
                pa.array([len(ids) for ids in found], pa.int64()),
                pa.array(before, pa.int64()),
                pa.array([_narrow(ids) for ids in found], pa.binary()),
            ], ["row", "part", "doc_id", "source", "n", "before", "ids"])
            row += len(found)

    read = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
    )
    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(
        encode, f"row long, part int, doc_id {id_type}, source string, n long, before long, ids binary"
    )


def _narrow(ids: np.ndarray) -> bytes:
    """16-bit ids where they fit, marked by a leading byte."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 65_536 else b"\x04" + ids.tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u2" if data[0] == 2 else "<u4", offset=1).astype("<u4")


def positions(sizes: DataFrame, weights: dict[str, float] | None = None,
              sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``row, position``: where each document starts when all are laid end to end.

    ``sizes`` has ``row, part, source, n, before``.  ``weights`` gives the target
    share of each source while its queue lasts; by default each source's share of
    all tokens, so that all queues end together.  Sources without a weight share
    what a weight of 1 gives.
    """
    parts = sizes.groupBy("source", "part").agg(F.sum("n").alias("part_tokens"))
    queue = Window.partitionBy("source").orderBy("part")
    earlier = F.sum("part_tokens").over(queue) - F.col("part_tokens")
    starts = parts.withColumn("earlier", earlier)
    queues = sizes.groupBy("source").agg(F.sum("n").alias("queue_tokens"))
    if weights is None:
        weight = F.col("queue_tokens").cast("double")
    else:
        given = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
        weight = F.coalesce(given[F.col("source")], F.lit(1.0))
    queues = queues.withColumn("weight", weight)
    total = queues.agg(F.sum("weight").alias("weight"), F.sum("queue_tokens").alias("tokens")).first()
    if total.tokens is None:
        return sizes.select("row", F.lit(0).cast("long").alias("position"))
    quantum = F.col("weight") / F.lit(float(total.weight)) * sequence_tokens
    shares = starts.join(queues, "source").select("source", "part", "earlier", quantum.alias("quantum"))
    per_block = max(1, total.tokens // sequence_tokens // BLOCKS)
    left = sizes.join(shares, ["source", "part"]).select(
        "row", "source", "n", (F.col("earlier") + F.col("before")).alias("queued"), "quantum"
    ).withColumn("round", F.ceil((F.col("queued") + F.col("n")) / F.col("quantum")))
    left = left.withColumn("block", F.floor(F.col("round") / per_block))
    blocks = left.groupBy("block").agg(F.sum("n").alias("block_tokens"))
    blocks = blocks.select(
        "block",
        (F.sum("block_tokens").over(Window.orderBy("block")) - F.col("block_tokens")).alias("base"),
    )
    leaving = Window.partitionBy("block").orderBy("round", "source", "queued", "row")
    inside = F.sum("n").over(leaving.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    return left.withColumn("inside", inside).join(blocks, "block").select(
        "row", (F.col("base") + F.col("inside")).alias("position")
    )


def sequence_starts(tokens: int, sequence_tokens: int) -> tuple[int, list[int]]:
    """Full sequences, and where the last ones start.

    What is left after the last full sequence is cut into powers of two, largest
    first, which need no padding.
    """
    full = tokens // sequence_tokens
    rest, at, starts = tokens % sequence_tokens, full * sequence_tokens, []
    while rest:
        starts.append(at)
        size = 1 << (rest.bit_length() - 1)
        at, rest = at + size, rest - size
    return full, starts


def pack(docs: DataFrame, file: str, sequence_tokens: int = SEQUENCE_TOKENS,
         end_id: int = END_OF_DOCUMENT, weights: dict[str, float] | None = None,
         text_col: str = "text", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Sequences as pieces of documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit token ids.  Every document ends with
    ``end_id``, so an empty or null text is a piece of one token.  A null source is
    a queue of its own with empty sources.  Repeated rows are packed each.  Other
    columns of ``docs`` are not read; an empty table gives no pieces.
    """
    tokens = stored(tokenised(docs, file, end_id, text_col, id_col, source_col), "tokens")
    sizes = tokens.select("row", "part", "source", "n", "before")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    full, last = sequence_starts(total, sequence_tokens)
    placed = tokens.select("row", "doc_id", "ids").join(positions(sizes, weights, sequence_tokens), "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            rows, taken = [], []
            for i, (data, position) in enumerate(
                zip(batch.column("ids"), batch.column("position").to_pylist(), strict=True)
            ):
                ids = _wide(data.as_py())
                start = 0
                while start < len(ids):
                    at = position + start
                    if at < full * sequence_tokens:
                        sequence, offset = divmod(at, sequence_tokens)
                        end = start + sequence_tokens - offset
                    else:
                        place = int(np.searchsorted(last, at, side="right")) - 1
                        sequence, offset = full + place, at - last[place]
                        end = (last[place + 1] if place + 1 < len(last) else total) - position
                    end = min(end, len(ids))
                    rows.append((start, end - start, ids[start:end].tobytes(), len(ids), sequence, offset))
                    taken.append(i)
                    start = end
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(taken)), *columns], names
                )

    id_type = placed.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "ids", "position").mapInArrow(
        cut,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )
