"""Hard negatives for contrastive training: rows of another class that score nearly like a positive.

Scores are integer inner products of vectors whose components are scaled and
floored, so they are exact and alike on every machine.  To score few pairs, each
vector keeps its angles to some reference directions.  By the triangle inequality
on the sphere these give an interval for the angle between two vectors; times the
norms, with room for rounding, that bounds their score.  Vectors of one class
with like angles stand together in windows, and only windows whose bounds overlap
the wanted scores are scored.

Anchors meet all vectors block by block; what leaves a block is a short list per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.tables import stored

SCALE = 256
#: Integer norms from here on could overflow 64-bit scores.
MAX_NORM = 1 << 28
DIRECTIONS = 16
#: Vectors of a window, of a block at most and at least, anchors of a block, and anchors scored at once.
WINDOW, MOST, LEAST, ANCHORS, AT_ONCE = 128, 65_536, 2_048, 16_384, 64
#: Room for rounding: radians of an angle, and part of a score.
SLACK, PART = 1e-6, 1e-9
_VECTORS = "vec_id long, label long, ints array<int>, norm double, angles array<double>"


def _matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Lists as rows of doubles; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), max(width, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _angles(ints: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    width = max(ints.shape[1], directions.shape[1])
    ints, directions = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (ints, directions))
    lengths = np.maximum(norms, 1)[:, None] * np.maximum(np.linalg.norm(directions, axis=1), 1)
    return np.arccos(np.clip(ints @ directions.T / lengths, -1, 1))


def _prepared(vectors: DataFrame, id_col: str, vector_col: str, label: Column) -> DataFrame:
    """Integer vectors with their norms and their angles to the reference directions."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    norm = F.sqrt(F.aggregate("ints", F.lit(0.0), lambda n, x: n + x.cast("double") * x.cast("double")))
    taking_part = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), label.cast("long").alias("label"),
        F.when(finite, scaled).alias("ints"),
    ).dropna().withColumn("norm", norm).where(F.col("norm") < MAX_NORM)
    one = F.min(F.struct("label", F.col("ints").cast("array<int>").alias("ints"), "norm"))
    rows = stored(taking_part.groupBy("vec_id").agg(one.alias("v")).select("vec_id", "v.*"), "integer-vectors")

    mixed = F.xxhash64("vec_id")
    picked = rows.where("norm > 0").groupBy(F.pmod(mixed, F.lit(DIRECTIONS))).agg(F.min_by("ints", mixed).alias("ints"))
    directions = _matrix(pa.array([r.ints for r in picked.select("ints").collect()], pa.list_(pa.int32())))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = batch.column("norm").to_numpy()
            angles = _angles(_matrix(batch.column("ints")), norms, directions)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(angles), pa.list_(pa.float64()))], [*batch.schema.names, "angles"])

    return stored(rows.mapInArrow(measure, _VECTORS), "measured-vectors")


class _Block:
    """Vectors in windows of one class and like angles, with the bounds of each window."""

    def __init__(self, table: pa.Table, width: int):
        angles, labels = _matrix(table["angles"]), table["label"].to_numpy()
        nearest = angles.argmin(axis=1) if angles.shape[1] else np.zeros(len(labels), np.int64)
        least = angles.min(axis=1, initial=np.pi)
        order = np.lexsort((least, nearest, labels))
        self.ids, self.labels = table["vec_id"].to_numpy()[order], labels[order]
        self.ints, norms, angles = _matrix(table["ints"], width)[order], table["norm"].to_numpy()[order], angles[order]
        classes = np.flatnonzero(np.diff(self.labels, prepend=self.labels[0] - 1))
        ends = [*classes[1:], len(order)]
        self.starts = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(classes, ends, strict=True)])
        self.ends = np.append(self.starts[1:], len(order))
        self.window_labels = self.labels[self.starts]
        self.angle_range = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)
        self.norm_range = np.minimum.reduceat(norms, self.starts), np.maximum.reduceat(norms, self.starts)

    def bounds(self, norm: float, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that a vector can have with any of each window."""
        low, high = self.angle_range
        apart = np.maximum(low - angles, angles - high).max(axis=1, initial=0) - SLACK
        most = np.minimum(high + angles, 2 * np.pi - low - angles).min(axis=1, initial=np.pi) + SLACK
        nearest, farthest = np.cos(np.maximum(apart, 0)), np.cos(np.minimum(most, np.pi))
        short, long = self.norm_range
        room = PART * norm * long + 1
        return (norm * farthest * np.where(farthest < 0, long, short) - room,
                norm * nearest * np.where(nearest < 0, short, long) + room)

    def scores(self, anchors: np.ndarray, wanted: np.ndarray, exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """Integer scores of the anchors with all vectors, and which of them were wanted, by window."""
        scores = np.zeros((len(anchors), len(self.ids)), np.int64)
        known = np.repeat(wanted, self.ends - self.starts, axis=1)
        for w in np.flatnonzero(wanted.any(axis=0)):
            who, some = np.flatnonzero(wanted[:, w]), slice(self.starts[w], self.ends[w])
            if exact:  # doubles hold these sums exactly
                scores[who, some] = anchors[who] @ self.ints[some].T
            else:
                scores[who, some] = anchors[who].astype(np.int64) @ self.ints[some].T.astype(np.int64)
        return scores, known


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:k]


def _search(k: int, band: tuple[int, int] | None):
    """Each anchor's ``k`` best of its own class, or for each of its positives the ``k`` best others within ``band``."""

    def search(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if vectors.num_rows and anchors.num_rows:
            width = max(pc.max(pc.list_value_length(t["ints"])).as_py() for t in (vectors, anchors))
            ints, block = _matrix(anchors["ints"], width), _Block(vectors, width)
            ids, labels, norms = (anchors[c].to_numpy() for c in ("vec_id", "label", "norm"))
            angles, positives = _matrix(anchors["angles"]), anchors["positives"].to_pylist()
            exact = norms.max() * block.norm_range[1].max() < 2**53
            for start in range(0, len(ids), AT_ONCE):
                some = range(start, min(start + AT_ONCE, len(ids)))
                wanted = np.array([_wanted(block, labels[i], norms[i], angles[i], positives[i], k, band) for i in some])
                scores, known = block.scores(ints[start:some.stop], wanted, exact)
                for i, row, there in zip(some, scores, known, strict=True):
                    at = np.flatnonzero(there & (block.ids != ids[i]))
                    for other, score in [(None, None)] if band is None else _pairs(positives[i]):
                        within = at
                        if band is not None:
                            value = 100 * row[at]
                            within = at[(value >= band[0] * score) & (value <= band[1] * score)]
                        best = within[_first(block.ids[within], row[within], k)]
                        found += [(ids[i], other, score, block.ids[j], row[j]) for j in best]
        columns = list(zip(*found, strict=True)) or [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=_FOUND)

    return search


def _pairs(positives: list[dict]) -> list[tuple[int, int]]:
    return [(p["id"], p["score"]) for p in positives]


_FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _wanted(block: _Block, label: int, norm: float, angles: np.ndarray, positives: list | None, k: int,
            band: tuple[int, int] | None) -> np.ndarray:
    """Windows that may hold wanted scores."""
    low, high = block.bounds(norm, angles)
    if band is None:
        same = block.window_labels == label
        # Enough vectors, the anchor itself aside, surely reach this score: lower windows hold none of the best.
        order = np.argsort(-np.where(same, low, -np.inf))
        enough = np.searchsorted(np.cumsum((block.ends - block.starts)[order]), k + 1)
        sure = low[order[enough]] if enough < len(order) and same[order[enough]] else -np.inf
        return same & (high >= sure)
    edges = [(band[0] * score, band[1] * score) for _, score in _pairs(positives) if score >= 0]
    if not edges:
        return np.zeros(len(low), bool)
    return (block.window_labels != label) & (100 * high >= min(e[0] for e in edges)) & (100 * low <= max(e[1] for e in edges))


def _met(vectors: DataFrame, anchors: DataFrame, k: int, band: tuple[int, int] | None) -> DataFrame:
    """Anchors searched against every block of vectors, their lists merged."""
    spark = vectors.sparkSession
    n, m = vectors.count(), anchors.count()
    blocks = max(1, -(-n // MOST), min(2 * spark.sparkContext.defaultParallelism, n // LEAST))
    groups = max(1, -(-m // ANCHORS))
    block, group = (F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int") for parts in (blocks, groups))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = vectors.select("*", block.alias("block"), every(groups).alias("group"))
    right = anchors.select("*", every(blocks).alias("block"), group.alias("group"))
    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(
        _search(k, band), ", ".join(f"{c} long" for c in _FOUND))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on ``vec_id``, ``label`` an expression over ``vectors``.
    A score is the inner product of components ``floor(256 * x)``.  An anchor's positives
    are the ``positives`` rows of its class with the highest scores; for each, the
    ``negatives`` best rows of other classes whose score is between ``band`` percent of the
    positive's are returned, ranked from 1.  Ties go to the smaller id; fewer rows are
    returned where fewer exist, and none for a positive with a negative score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part, nor do vectors with an integer norm of 2**28 or more.  A shorter vector counts as
    ending in zeros.  Of rows that share an id, the one with the smallest label, then the
    smallest vector, counts.  Other columns are not read.
    """
    rows = _prepared(vectors, id_col, vector_col, label)
    nothing = F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives")
    anchors = stored(rows.where(is_anchor).select("*", nothing), "anchors")
    own = _met(rows, anchors, positives, None)
    # At most ``positives`` rows per anchor.
    lists = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    chosen = stored(anchors.drop("positives").join(lists, "vec_id"), "anchors-with-positives")
    return _met(rows, chosen, negatives, band).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
