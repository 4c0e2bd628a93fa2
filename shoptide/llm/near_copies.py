"""Near copies: documents whose sets of five-word shingles are alike.

A MinHash LSH forest finds candidates.  Each tree sorts documents by a few
min-hashes; documents that share a long prefix are surely alike, and the prefix
is shortened until documents at the threshold share one in some tree with the
wanted recall.  Candidates are verified on their whole shingle sets, group by
group and block by block: what leaves a task is one row per document, never a
row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.graph import components
from shoptide.llm.tables import slices, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH, RECALL = 20, 10, 0.9999
#: A block of a candidate group holds about so many documents or shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_500, 1_000_000
KEPT_WORDS = 400_000
#: Bits of the filter that keeps texts without candidates from being shuffled: 8 MB.
FILTER_BITS = 1 << 26
#: A text with a word: any character that does not separate words.
_WORD = r"[^\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def prefix_length(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that two documents of this similarity share in some tree with this recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


class Shingles:
    """Hashes of the distinct runs of ``size`` words; a shorter text is one run."""

    def __init__(self, size: int = SHINGLE_WORDS):
        self._size = size
        self._known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        known = self._known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self._size, len(words))
        count = len(words) - size + 1
        runs = np.full(count, size, np.uint64)
        for i in range(size):
            runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count])
        return np.unique(runs)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def tree_keys(sets: list[np.ndarray], length: int, trees: int = TREES) -> np.ndarray:
    """One number per document (rows) and tree (columns): the prefix of its min-hashes."""
    rng = np.random.default_rng(17)
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    keys = np.empty((len(sets), trees), np.uint64)
    for tree in range(trees):
        key = np.full(len(sets), tree, np.uint64)
        for _ in range(length):
            salt, factor = rng.integers(0, 2**63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((values ^ salt) * (factor | np.uint64(1)), starts)
            key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        keys[:, tree] = key
    return keys


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """``copy, n, keys`` of each distinct text with words; ``copy`` identifies the text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in slices(batches):
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            rows = [i for i, s in enumerate(sets) if len(s)]
            if rows:
                sets = [sets[i] for i in rows]
                yield pa.RecordBatch.from_arrays([
                    batch.column("copy").take(pa.array(rows)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(list(tree_keys(sets, length).view(np.int64))),
                ], ["copy", "n", "keys"])

    return docs.select("copy", "text").mapInArrow(sketch, "copy binary, n long, keys array<long>")


def _shared(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``one`` with every set of ``other``."""
    shared = np.zeros((len(one), len(other)), np.float32)
    a, b = np.concatenate(one), np.concatenate(other)
    common = np.intersect1d(a, b)

    def places(values: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        column = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
        hit = common[column] == values if len(common) else np.zeros(len(values), bool)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(column[hit], kind="stable")
        return column[hit][order], owner[hit][order]

    (column_a, row_a), (column_b, row_b) = places(a, one), places(b, other)
    times_a, times_b = (np.bincount(c, minlength=len(common)) for c in (column_a, column_b))
    # Shingles that few documents have: list the pairs.  The others: multiply matrices.
    rare = times_a * times_b <= 64
    keep = rare[column_a]
    partners = times_b[column_a[keep]]
    first = np.cumsum(times_b) - times_b
    within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    left = np.repeat(row_a[keep], partners)
    right = row_b[np.repeat(first[column_a[keep]], partners) + within]
    shared += np.bincount(left * len(other) + right, minlength=shared.size).reshape(shared.shape)
    often = np.flatnonzero(~rare)
    for start in range(0, len(often), 2048):
        some = often[start:start + 2048]
        dense = []
        for column, row, sets in ((column_a, row_a, one), (column_b, row_b, other)):
            low, high = np.searchsorted(column, [some[0], some[-1] + 1])
            place = np.searchsorted(some, column[low:high])
            inside = some[np.minimum(place, len(some) - 1)] == column[low:high]
            matrix = np.zeros((len(sets), len(some)), np.float32)
            matrix[row[low:high][inside], place[inside]] = 1
            dense.append(matrix)
        shared += dense[0] @ dense[1].T
    return shared


def verified_links(one: list[np.ndarray], other: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``one`` are alike to which of ``other``."""
    shared = _shared(one, other)
    sizes = np.array([len(s) for s in one])[:, None] + np.array([len(s) for s in other])[None, :]
    return shared >= similarity * (sizes - shared) - 1e-3


def _roots(alike: np.ndarray) -> np.ndarray:
    """The first member of each member's connected part."""
    root = np.arange(len(alike))
    while True:
        least = np.where(alike, root[None, :], len(alike)).min(axis=1)
        least = np.minimum(root, least)
        least = np.minimum(least, least[least])
        if (least == root).all():
            return root
        root = least


def _verify(similarity: float):
    """Links within each (group, one block, other block), for rows sorted by it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield from zip(*(column.to_pylist() if i < 6 else column.to_numpy(zero_copy_only=False)
                                 for i, column in enumerate(batch.slice(start, 1000).columns)), strict=True)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (_, i, j), members in groupby(rows(batches), key=lambda row: row[:3]):
            members = list({row[4]: row for row in members}.values())
            first = [row for row in members if row[3] == i]
            second = first if i == j else [row for row in members if row[3] == j]
            if not first or not second:
                continue
            alike = verified_links([r[6] for r in first], [r[6] for r in second], similarity)
            if i == j:
                np.fill_diagonal(alike, False)
                whole, names = alike, [row[4] for row in first]
            else:
                n, m = alike.shape
                whole = np.block([[np.zeros((n, n), bool), alike], [alike.T, np.zeros((m, m), bool)]])
                names = [row[4] for row in first + second]
            copies = np.array([row[5] for row in (first if i == j else first + second)])
            links, root = whole @ copies, _roots(whole)
            out += [(names[k], int(links[k]), names[root[k]]) for k in np.flatnonzero(links)]
            if len(out) > 10_000:
                yield _linked(out)
                out = []
        yield _linked(out)

    return verify


def _linked(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    kinds = (pa.binary(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["copy", "links", "root"]
    )


def _perhaps_in(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``texts`` without nearly all that are in no group, so that few are shuffled.

    A bit per candidate, by its hash, is sent to every task: ``FILTER_BITS`` at most.
    """
    bit = F.pmod(F.xxhash64("copy"), F.lit(FILTER_BITS))
    bits = groups.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.expr("int(place div 8) + 1"), F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("bucket", F.bitmap_bucket_number(bit)).withColumn("place", F.bitmap_bit_position(bit))
    found = found.join(F.broadcast(bits), "bucket").withColumn("byte", byte)
    return found.where("(shiftright(byte, int(place % 8)) & 1) = 1").select("copy", "text")


def near_copy_groups(docs: DataFrame, similarity: float = SIMILARITY, text_col: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """``doc_id, class_id, n_links``, one row per input row.

    ``n_links`` counts the other documents whose Jaccard similarity is at least
    ``similarity``, exact copies included.  ``class_id`` is the smallest id among the
    documents that links connect.  A text of one to four words is one shingle; a
    null or empty text has no links and a class of its own.  Repeated rows count as
    copies.  Other columns of ``docs`` are not read.
    """
    read = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.unhex(F.md5(F.col(text_col))).alias("copy")
    )
    rows = stored(read.select("doc_id", F.when(F.col("text").rlike(_WORD), F.col("copy")).alias("copy")), "copies")
    texts = rows.filter("copy is not null").groupBy("copy").agg(F.count("*").alias("copies"))
    sketches = stored(_sketches(read, prefix_length(similarity)), "sketches")

    keys = sketches.select("copy", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("copy").alias("first"), F.max("copy").alias("last"))
    candidates = keys.join(shared.filter("first != last"), "key")
    groups = components(candidates.select(F.col("copy").alias("a"), F.col("first").alias("b")))
    groups = stored(groups.join(texts, F.col("node") == F.col("copy")).join(
        sketches.select("copy", "n").distinct(), "copy").select("copy", "root", "copies", "n"), "groups")
    sizes = groups.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    blocked = groups.join(sizes, "root").withColumn(
        "block", F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in slices(batches):
            found = [shingles(text).view(np.int64) for text in batch.column("text").to_pylist()]
            place = batch.schema.get_field_index("text")
            columns = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.int64()))],
                                             ["root", "blocks", "block", "copy", "copies", "shingles"])

    whole = _perhaps_in(read.filter("copy is not null").select("copy", "text"), groups).join(blocked, "copy")
    whole = whole.dropDuplicates(["copy"]).select("root", "blocks", "block", "copy", "copies", "text").mapInArrow(
        sets, "root binary, blocks int, block int, copy binary, copies long, shingles array<long>"
    )
    # Every two blocks of a group meet once; a group of one block meets itself.
    met = whole.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
        "block", "copy", "copies", "shingles",
    )
    met = met.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
    links = stored(met.mapInArrow(_verify(similarity), "copy binary, links long, root binary"), "alike")

    classes = components(links.select(F.col("copy").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("copy").agg(F.sum("links").alias("links"))
    linked = texts.join(counts, "copy", "left").join(
        classes.withColumnRenamed("node", "copy"), "copy", "left"
    ).select(
        "copy", F.coalesce("root", "copy").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    named = rows.join(linked, "copy", "left")
    least = named.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(least, "root", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY, text_col: str = "text",
                        id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    A row repeated in full stays once.  Documents without an id, and documents
    without words, stay.  All columns pass unchanged.
    """
    groups = near_copy_groups(docs, similarity, text_col, id_col)
    first = groups.filter("doc_id = class_id").select(F.col("doc_id").alias(id_col)).distinct()
    known = docs.join(first, id_col).select(*docs.columns, F.md5(text_col).alias("_copy"))
    return known.dropDuplicates([id_col, "_copy"]).drop("_copy").union(docs.filter(F.col(id_col).isNull()))
