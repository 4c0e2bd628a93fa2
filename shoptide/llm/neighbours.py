"""Nearest neighbours by several shifted Hilbert orderings.

Each ordering projects the vectors onto a few random directions, shifts the grid
and numbers the cells along a Hilbert curve, so that vectors with close keys are
close.  The keys are cut into ranges of equal size.  A query is compared with
the ranges around its own in every ordering, and the best of all are merged.
Ranges that hold many vectors, or that many queries visit, are compared in
blocks of bounded size, so a dense cluster needs more tasks, not larger ones.
How many orderings and ranges are needed for the wanted recall is measured on sample
queries against an exact search of all vectors, and the choice that compares least is
taken.  Where vectors have hardly any structure, that is one ordering and most of its
ranges, because several would compare the same pairs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.tables import hashed_sample, stored

CURVES, AXES, BITS = 4, 3, 8
#: Vectors that set the range borders, and queries that set how far to look, at most.
SAMPLE_VECTORS, SAMPLE_QUERIES = 20_000, 64
#: Vectors per key range beyond 32 ranges.
RANGE_VECTORS = 131_072
#: Vectors, and queries, that are compared at once, about.
BLOCK_ROWS = 131_072
#: Scores that are held at once, and columns into which those of one query are folded to find its best.
SCORES, FOLDED = 2**22, 1024
TARGET_RECALL = 0.97


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each cell (rows of non-negative integers below 2**bits) on the curve."""
    x = cells.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of each level, coarsest first
        low = q - 1
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


@dataclass
class Orderings:
    """Directions, grid and range borders of each curve."""

    directions: np.ndarray  # curve, dimension, axis
    low: np.ndarray  # curve, axis
    step: np.ndarray  # curve, axis
    borders: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, ranges: int, seed: int = 3) -> Orderings:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(CURVES, sample.shape[1], AXES)) / np.sqrt(sample.shape[1])
        # Few vectors far out must not make the grid coarse for all others; they go to its edge.
        low, high = np.quantile(np.einsum("nd,cda->cna", sample, directions), (0.01, 0.99), axis=1)
        spread = 1.5 * (high - low) + 1e-12
        shift = rng.uniform(0, 0.5, size=spread.shape) * spread
        own = cls(directions, low - spread / 6 - shift, 1.5 * spread / (1 << BITS), [])
        cuts = np.linspace(0, 1, ranges + 1)[1:-1]
        own.borders = [np.quantile(keys, cuts) for keys in own.keys(sample)]
        return own

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        placed = np.einsum("nd,cda->cna", vectors, self.directions)
        cells = np.clip((placed - self.low[:, None]) / self.step[:, None], 0, (1 << BITS) - 1)
        return [hilbert_keys(c) for c in cells.astype(np.int64)]

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """Range number of each vector (rows) in each ordering (columns)."""
        found = [np.searchsorted(b, k, side="right") for b, k in zip(self.borders, self.keys(vectors), strict=True)]
        return np.stack(found, axis=1)


def usable(vector: str) -> Column:
    """Whether a vector can take part: not null, not zero, every component finite."""
    finite = F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf"))
    )
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _own_places(query_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query number, vector number) wherever both have the same id."""
    order = np.argsort(ids, kind="stable")
    first, end = (np.searchsorted(ids, query_ids, side, sorter=order) for side in ("left", "right"))
    count = end - first
    number = np.repeat(np.arange(len(query_ids)), count)
    return number, order[np.arange(len(number)) - np.repeat(np.cumsum(count) - count - first, count)]


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of each query's nearest, ties to the smaller id.

    Scores in single precision, of vectors scaled to a length of at most 1, leave out all
    that can't be among the nearest; the rest is compared in double precision.
    """
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    rough = (vectors / longest).astype(np.float32).T
    slack = (vectors.shape[1] + 8) * 2.0**-22
    own_query, own_vector = _own_places(query_ids, ids)
    step = max(1, SCORES // len(vectors))
    folds = len(vectors) // FOLDED
    for start in range(0, len(queries), step):
        block = queries[start:start + step]
        scores = (block / np.sqrt((block**2).sum(axis=1, keepdims=True))).astype(np.float32) @ rough
        own = slice(*np.searchsorted(own_query, (start, start + len(block))))
        scores[own_query[own] - start, own_vector[own]] = -np.inf
        # The k-th largest of the columns' maxima is never above the k-th largest score.
        best = scores[:, :folds * FOLDED].reshape(len(block), folds, FOLDED).max(axis=1) if folds else scores
        least = np.partition(best, -k, axis=1)[:, -k] if best.shape[1] > k else np.full(len(block), -np.inf)
        enough = scores >= np.maximum(least - slack, -2).astype(np.float32)[:, None]
        row, near = np.divmod(np.flatnonzero(enough), len(vectors))
        ends = np.searchsorted(row, np.arange(len(block) + 1))
        for query, first, end in zip(block, ends, ends[1:]):
            some = near[first:end]
            exact = (vectors[some] * query).sum(axis=1)
            order = np.lexsort((ids[some], -exact))[:k]
            yield ids[some][order], exact[order]


def _matrix(column) -> np.ndarray:
    return np.stack(column).astype(np.float64) if len(column) else np.zeros((0, 1))


def in_blocks(vectors: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``vector_block`` and ``query_block`` beside their ``curve`` and ``range``.

    Every vector of a range meets every query of it in exactly one pair of blocks, each of
    about ``BLOCK_ROWS`` rows at most.  Ranges that only one table has are left out.
    """
    where = ["curve", "range"]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(where).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    grid = blocks(vectors, "vector_blocks").join(blocks(asked, "query_blocks"), where)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(F.broadcast(grid), where).select(  # a row per range
            "vec_id", "vector", *where, F.pmod(F.xxhash64("vec_id", "vector"), f"{own}_blocks").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
        )

    return dealt(vectors, "vector", "query"), dealt(asked, "query", "vector")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = TARGET_RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    ``queries`` is a condition on ``vectors``; a query is never its own neighbour.
    Null, zero and non-finite vectors take no part, nor do rows without an id or
    of another length than most.  Repeated rows count once.  Of equal vectors only the
    ``k + 1`` smallest ids are searched, because no other copy can be among the results.
    """
    read = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).filter(usable("vector") & F.col("vec_id").isNotNull())
    widths = read.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], result)
    width, total = widths["width"], widths["count"]
    read = read.filter(F.size("vector") == width)

    ranges = max(32, -(-total // RANGE_VECTORS))
    curves = Orderings.fit(_matrix(hashed_sample(read, SAMPLE_VECTORS, "vec_id", "vector").toPandas().vector), ranges)
    ask = hashed_sample(read.filter("asks"), SAMPLE_QUERIES, "vec_id", "vector").toPandas()
    if ask.empty:
        return vectors.sparkSession.createDataFrame([], result)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = curves.ranges(_matrix(batch.vector))
                yield batch.assign(ranges=list(found.astype(np.int32)))

    def placed(rows: DataFrame, name: str) -> DataFrame:
        return stored(rows.select("vec_id", "vector").mapInPandas(place, "vec_id long, vector array<float>, ranges array<int>"), name)

    # The hash comes first because numbers sort faster than vectors.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    ranked = read.select("vec_id", "vector", F.dense_rank().over(copies).alias("copy"),
                         F.rank().over(copies).alias("first"), F.row_number().over(copies).alias("row"))
    searched = placed(ranked.filter((F.col("copy") <= k + 1) & (F.col("row") == F.col("first"))), "vectors")
    orderings, reach = _reach(searched, curves, ask, k, recall, ranges)

    def by_range(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "vector", F.posexplode(F.slice("ranges", 1, orderings)).alias("curve", "range"))

    asked = by_range(placed(read.filter("asks").select("vec_id", "vector").distinct(), "queries")).withColumn(
        "range",
        F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)),
                             F.least(F.col("range") + reach, F.lit(ranges - 1)))),
    )

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if one.empty or other.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "scores": []})
        ids, scores = zip(*_nearest(
            _matrix(one.vector), one.vec_id.to_numpy(), _matrix(other.vector), other.vec_id.to_numpy(), k
        ), strict=True)
        return pd.DataFrame({"query_id": one.vec_id, "ids": ids, "scores": scores})

    block = ["curve", "range", "vector_block", "query_block"]
    vector_blocks, query_blocks = in_blocks(by_range(searched), asked)
    lists = query_blocks.groupBy(block).cogroup(vector_blocks.groupBy(block)).applyInPandas(
        compare, "query_id long, ids array<long>, scores array<double>")
    # A neighbour is found once in each ordering at most, so the first k * orderings rows hold k different ones.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = lists.select("query_id", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))
    first = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k * orderings)
    return first.select("query_id", "vec_id", "score").distinct().withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _reach(searched: DataFrame, curves: Orderings, ask: pd.DataFrame, k: int, recall: float,
           ranges: int) -> tuple[int, int]:
    """Orderings to use, and ranges to look at on either side in each, so that sample queries find
    ``recall`` of their true nearest with the fewest comparisons."""
    queries, query_ids = _matrix(ask.vector), ask.vec_id.to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, ids = _matrix(batch.column("vector").to_numpy(False)), np.asarray(batch.column("vec_id"))
                place = {v: i for i, v in enumerate(ids.tolist())}
                for number, (near, scores) in enumerate(_nearest(queries, query_ids, vectors, ids, k)):
                    rows = [place[i] for i in near.tolist()]
                    yield pa.RecordBatch.from_pydict({
                        "query": pa.array([number] * len(near), pa.int32()), "score": scores,
                        "ranges": batch.column("ranges").take(pa.array(rows, pa.int64())),
                    })

    near = searched.mapInArrow(search, "query int, score double, ranges array<int>")
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    true = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k).toPandas()
    if true.empty:
        return 1, ranges
    placed = curves.ranges(queries)
    away = np.abs(np.stack(true.ranges) - placed[true["query"].to_numpy()])

    def compared(choice: tuple[int, int]) -> int:
        orderings, reach = choice
        own = placed[:, :orderings]
        return int((np.minimum(own + reach, ranges - 1) - np.maximum(own - reach, 0) + 1).sum())

    choices = [(n, int(np.quantile(away[:, :n].min(axis=1), recall, method="higher"))) for n in range(1, CURVES + 1)]
    return min(choices, key=compared)
