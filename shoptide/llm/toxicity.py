"""Toxicity scores from character n-grams.

A word is the average of the embeddings of its character n-grams, a passage the
average of its words, and a linear softmax turns that average into a score.
Embeddings and softmax are trained together, so an unseen misspelling, which
shares most n-grams with a known word, scores like it.  A document scores as its
most toxic passage: one insult in a long text is not averaged away.  A passage
starts at every word, so it does not matter where in the text an insult stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.tables import slices, stored

#: N-gram lengths, hash buckets, embedding width and words per passage.
GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
WIDTH = 8
PASSAGE_WORDS = 16
#: Labelled rows of each class that the model is trained on, at most.
ROWS_PER_CLASS = 2_000
#: Characters of the texts of each class that the model is trained on, at most; texts are used whole.
CHARS_PER_CLASS = 16_000_000
#: Words that a training step looks at together.
BLOCK_WORDS = 200_000
STEPS = 200
LEARNING_RATE, DECAY = 0.3, 1e-6
#: N-grams in fewer texts than this carry no weight.
RARE_TEXTS = 3
KEPT_WORDS = 400_000
#: Texts that are toxic with this probability or more count as toxic.
TOXIC = 0.3
_EDGES = ".,;:!?\"'()[]{}<>#*$%&|-_"


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word number) of every n-gram of every word; a word always has one."""
    marked = [f"<{word.strip(_EDGES) or word}>" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(word) for word in marked])
    owner = np.repeat(np.arange(len(marked)), lengths)
    buckets, owners = [], []
    for n in GRAMS:
        if len(codes) < n:
            continue
        last = len(codes) - n + 1
        value = np.full(last, n, np.uint64)
        for i in range(n):
            value = value * np.uint64(1_000_003) + codes[i:last + i]
        inside = owner[:last] == owner[n - 1:]
        value ^= value >> np.uint64(29)
        buckets.append((value[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47))
        owners.append(owner[:last][inside])
    return np.concatenate(buckets).astype(np.int32), np.concatenate(owners).astype(np.int32)


def _vocabulary_grams(words: list[str], at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """:func:`gram_buckets` of many words, some at a time."""
    found = [(start, gram_buckets(words[start:start + at_once])) for start in range(0, len(words), at_once)]
    return (np.concatenate([buckets for _, (buckets, _) in found]),
            np.concatenate([owners + np.int32(start) for start, (_, owners) in found]))


@dataclass
class ToxicityModel:
    """``weights``: what each n-gram adds to the log-odds of a passage made of it alone."""

    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._known: dict[str, float] = {}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-odds contribution of each word."""
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        new = list(set(words).difference(self._known))
        if new:
            buckets, owners = gram_buckets(new)
            counts = np.bincount(owners, minlength=len(new))
            sums = np.bincount(owners, weights=self.weights[buckets], minlength=len(new))
            self._known.update(zip(new, (sums / counts).tolist(), strict=True))
        return np.fromiter(map(self._known.__getitem__, words), np.float64, len(words))

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text has the prior's."""
        words = words_of(text)
        best = 0.0
        if words:
            sums = np.append(0.0, np.cumsum(self.word_scores(words)))
            starts = passage_starts(len(words))
            stops = np.minimum(starts + PASSAGE_WORDS, len(words))
            best = float((sums[stops] - sums[starts]).max() / PASSAGE_WORDS)
        return float(1 / (1 + np.exp(-np.clip(best + self.bias, -50, 50))))


def passage_starts(n_words: int) -> np.ndarray:
    """First words of all whole passages; a shorter text is one passage."""
    return np.arange(max(1, n_words - PASSAGE_WORDS + 1))


class _Block:
    """Some texts to learn from: their words, and the passages in them."""

    def __init__(self, start: int, documents: list[np.ndarray]):
        self.start = start
        self.words = np.concatenate(documents)
        ends = np.cumsum([0, *map(len, documents)])
        starts = np.concatenate([a + passage_starts(b - a) for a, b in zip(ends, ends[1:], strict=False)])
        text_of = np.searchsorted(ends, starts, side="right") - 1
        self.first = np.searchsorted(starts, ends[:-1])
        self.starts, self.text_of = starts.astype(np.int32), text_of.astype(np.int32)
        self.stops = np.minimum(starts + PASSAGE_WORDS, ends[text_of + 1]).astype(np.int32)

    def margins(self, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every passage, and of each text's most toxic one."""
        sums = np.append(0.0, np.cumsum(of_word[self.words]))
        margin = (sums[self.stops] - sums[self.starts]) / PASSAGE_WORDS
        return margin, np.maximum.reduceat(margin, self.first)

    def shares(self, margin: np.ndarray, highest: np.ndarray, average: bool) -> np.ndarray:
        """How much each passage counts in its text."""
        if average:
            return 1 / np.bincount(self.text_of)[self.text_of]
        part = (margin == highest[self.text_of]).astype(float)
        return part / np.bincount(self.text_of, weights=part)[self.text_of]

    def slopes(self, of_passage: np.ndarray, n_words: int) -> np.ndarray:
        """What the passages' slopes mean for each word of the vocabulary."""
        slope = of_passage / PASSAGE_WORDS
        n = len(self.words)
        change = np.bincount(self.starts, slope, n + 1) - np.bincount(self.stops, slope, n + 1)
        return np.bincount(self.words, weights=np.cumsum(change)[:-1], minlength=n_words)


def _blocks(documents: list[np.ndarray]) -> Iterator[_Block]:
    """Texts in blocks of about ``BLOCK_WORDS``, which bounds the memory of a step."""
    start = size = 0
    for i, document in enumerate(documents):
        size += len(document)
        if size >= BLOCK_WORDS or i == len(documents) - 1:
            yield _Block(start, documents[start:i + 1])
            start, size = i + 1, 0


def train(texts: list[str | None], labels: list[int], prior: float, steps: int = STEPS,
          seed: int = 7) -> ToxicityModel:
    """Fits embeddings and softmax to labelled texts by Adam on whole batches.

    The first steps average over all passages of a text, the rest learn from its
    most toxic passage.  Every fifth text only decides when to stop.  ``prior`` is
    the share of toxic texts where the scores will be used.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    documents = [
        np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text) or [""]], np.int32)
        for text in texts
    ]
    buckets, owners = _vocabulary_grams(list(vocabulary))
    per_word = np.bincount(owners, minlength=len(vocabulary))
    frequency = np.zeros(len(vocabulary))
    for document in documents:
        frequency[np.unique(document)] += 1
    common = np.bincount(buckets, weights=frequency[owners], minlength=BUCKETS) >= RARE_TEXTS
    buckets, owners = buckets[common[buckets]], owners[common[buckets]]
    used = np.unique(buckets)
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    buckets = place[buckets]

    blocks = list(_blocks(documents))
    del documents
    y = np.array(labels, float)
    learn = np.arange(len(y)) % 5 != 4
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    rate = balance * learn / max(1, learn.sum())
    parameters = [rng.normal(0, 0.1, (len(used), WIDTH)), rng.normal(0, 0.5, WIDTH), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    best_loss, best = np.inf, (np.zeros(len(used)), 0.0)
    for step in range(1, steps + 1):
        grams, direction, bias = parameters
        # Both averages are linear, so the softmax can be applied to each n-gram first.
        log_odds = grams @ direction
        of_word = np.bincount(owners, weights=log_odds[buckets], minlength=len(vocabulary)) / per_word
        to_word, highest, total_error = np.zeros(len(vocabulary)), np.empty(len(y)), 0.0
        for block in blocks:
            some = slice(block.start, block.start + len(block.first))
            margin, highest[some] = block.margins(of_word)
            part = block.shares(margin, highest[some], step <= steps // 6)
            total = np.bincount(block.text_of, weights=margin * part) + bias
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - y[some]) * rate[some]
            to_word += block.slopes(error[block.text_of] * part, len(vocabulary))
            total_error += error.sum()
        to_word /= per_word
        loss = (balance * np.logaddexp(0, np.where(y == 1, -1, 1) * (highest + bias)))[~learn].sum()
        if loss < best_loss or not (~learn).any():
            best_loss, best = loss, (log_odds, float(bias[0]))
        to_gram = np.bincount(buckets, weights=to_word[owners], minlength=len(used))
        slopes = [np.outer(to_gram, direction) + DECAY * grams, grams.T @ to_gram, np.array([total_error])]
        for p, g, (m, v) in zip(parameters, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(BUCKETS)
    weights[used] = best[0]
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    return ToxicityModel(weights, best[1] + float(np.log(prior / (1 - prior))))


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
        label_col: str = "toxic", rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Trains on at most ``rows_per_class`` labelled documents of each class, with at most
    ``CHARS_PER_CLASS`` characters together.

    The documents are picked by a hash of their id, so the choice does not depend
    on how tables are partitioned.  Rows without a label are left out; without
    any labelled document every score is the prior of one half.
    """
    given = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    given = given.filter("doc_id is not null and label in (0, 1)")
    shares = {row.label: row.n for row in given.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = given.filter("label = 1").orderBy(*order).limit(rows_per_class).unionByName(
        given.filter("label = 0").orderBy(*order).limit(rows_per_class)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chosen = stored(texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label"), "labelled-texts")
    # At most ``rows_per_class`` rows a class, unless ids repeat.
    so_far = Window.partitionBy("label").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sized = chosen.withColumn("chars", F.sum(F.coalesce(F.length("text"), F.lit(0))).over(so_far))
    rows = sized.where(F.col("chars") <= CHARS_PER_CLASS).select("doc_id", "text", "label").collect()
    if not rows:
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    rows.sort(key=lambda row: (row.doc_id, row.label, row.text or ""))
    prior = shares.get(1, 0) / sum(shares.values())
    return train([row.text for row in rows], [row.label for row in rows], prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                    score_col: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in ``score_col`` (replaced if it exists)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            scores = pa.array([model.score(text) for text in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    read = docs.drop(score_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema)
    return read.mapInArrow(score, f"{fields}, `{score_col}` double")
