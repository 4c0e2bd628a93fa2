"""Decontamination, the Merkle manifest and hard-negative mining against brute force."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptide.llm import decontamination, hard_negatives, manifest, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_overlaps(text, items, size=10):
    """Words inside any window of an item, and the items of those windows."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        k = min(size, len(parts))
        for i in range(len(parts) - k + 1 if k else 0):
            for j in range(len(own) - k + 1):
                if own[j:j + k] == parts[i:i + k]:
                    hit.update(range(j, j + k))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def made_up(seed: int, n: int, kinds: int = 6) -> str:
    """Made-up text of few different words, so that runs repeat often."""
    rng = np.random.default_rng(seed)
    return " ".join(["ab", "Ça", "x1", "the", "of", "été", "b2", "zz"][i] for i in rng.integers(0, kinds, n))


@pytest.fixture(scope="module")
def items(spark):
    rows = [(i, made_up(i, n, 3)) for i, n in enumerate([30, 14, 10, 9, 4, 2, 25])]
    rows += [(20, None), (21, " .,"), (22, made_up(0, 30, 3)), (23, "Solo"), (24, made_up(90, 40, 8))]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up(100 + i, 60, 3), "en") for i in range(25)]
    rows += [(30, None, None), (31, "", "de"), (32, "...", "de"), (33, "a solo, b", "fr"), (33, "a solo, b", "fr"),
             (34, "ab-" + made_up(90, 40, 8).upper().replace(" ", " - ") + "!", None), (None, made_up(0, 30, 3), "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("items", F.lit(1))


@pytest.mark.parametrize("set_words", [250_000, 40])
def test_overlaps_match_brute_force(docs, items, set_words, monkeypatch):
    monkeypatch.setattr(decontamination, "SET_WORDS", set_words)
    known = [tuple(r) for r in items.collect()]
    found = decontamination.benchmark_overlaps(docs, items).collect()
    got = sorted((r.doc_id or -1, r.n_words, r.n_hit, tuple(r["items"])) for r in found)
    expected = []
    for row in docs.collect():
        n, hit, names = brute_overlaps(row.text, known)
        expected.append((row.doc_id or -1, n, hit, tuple(names)))
    assert got == sorted(expected)
    assert any(hit and hit < n for _, n, hit, _ in got)


def test_long_items_lose_no_window_at_their_cuts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_WORDS", 3)
    text = " ".join(f"w{i}" for i in range(40))
    items = spark.createDataFrame([("long", text)], "item_id string, text string")
    rows = [(i, " ".join(f"w{j}" for j in range(i, i + 10))) for i in range(31)]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert found.where("n_hit = 10").count() == 31


def test_removal_cuts_passages_and_drops_covered_documents(spark, items):
    passage = made_up(90, 40, 8)
    rows = [(1, f"Before it: {passage}. After {'word ' * 60}", 5), (2, passage, 6), (3, "clean, text", 7), (4, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    cut = decontamination.without_benchmark(docs, items.where("item_id = 24"))
    kept = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and sorted(kept) == [1, 3, 4]
    assert kept[1].text == f"Before it: . After {'word ' * 60}" and kept[1].spans == 5
    assert kept[3].text == "clean, text" and kept[4].text is None
    none = decontamination.without_benchmark(docs.limit(0), items.limit(0))
    assert none.collect() == [] and decontamination.benchmark_overlaps(docs, items.limit(0)).where("n_hit > 0").count() == 0


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings on the way to it."""
    proofs, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        up, under = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    proofs[leaf] += run[:i] + run[i + 1:]
            up.append(sha(*run))
            under.append([leaf for part in below[start:start + fanout] for leaf in part])
        nodes, below = up, under
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_a_tree_built_by_hand(docs, fanout):
    rows = docs.collect()
    groups: dict = {}
    for row in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.text)))
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: brute_tree([leaf for *_, leaf in sorted(groups[n])], fanout) for n in names}
    root, above = brute_tree([trees[n][0] for n in names], fanout)
    expected = sorted(
        (leaf, trees[n][0], root, sha(*proof, *above[i]))
        for i, n in enumerate(names)
        for (*_, leaf), proof in zip(sorted(groups[n]), trees[n][1], strict=True))
    found = manifest.merkle_manifest(docs, ["doc_id", "text"], "lang", "doc_id", fanout)
    got = found.select("leaf", "subroot", "root", manifest.proof_digest(F.col("path")),
                       manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected
    assert {r.folded for r in got} == {root}


def test_manifest_of_nothing_and_of_one_row(docs):
    assert manifest.merkle_manifest(docs.limit(0), ["doc_id"], "lang", "doc_id").collect() == []
    (row,) = manifest.merkle_manifest(docs.where("doc_id = 31"), ["doc_id"], "lang", "doc_id").collect()
    assert row.leaf == row.subroot == row.root == sha("2:31") and row.path == []


def test_manifest_query_finds_every_altered_row(spark, data_root):
    found = queries.document_manifest(spark, f"{data_root}/sf0.001")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0)
    assert found.where(altered == F.col("verified")).count() == 0 and found.where(altered).count() > 0


def brute_negatives(rows, positives, negatives, band):
    """Every pair scored with Python integers."""
    ints = {i: ([int(np.floor(256.0 * x)) for x in v], label) for i, v, label in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(ints[a][0], ints[b][0], strict=False))

    out = []
    for a in (i for i in ints if i % 3 == 0):
        best = sorted((-score(a, b), b) for b in ints if b != a and ints[b][1] == ints[a][1])[:positives]
        for high, p in best:
            near = sorted((-score(a, b), b) for b in ints if ints[b][1] != ints[a][1]
                          and band[0] * -high <= 100 * score(a, b) <= band[1] * -high)[:negatives]
            out += [(a, p, rank, n, -high, -s) for rank, (s, n) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 90_000.0])
def test_negatives_match_all_pairs(spark, size, monkeypatch):
    for name, value in (("WINDOW", 4), ("MOST", 70), ("ANCHORS", 30), ("AT_ONCE", 7)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, [float(x) for x in size * (centres[i % 4] + rng.normal(size=6) * 0.4)], i % 5 % 3) for i in range(200)]
    rows += [(200 + i, rows[6][1], i % 3) for i in range(8)] + [(300, [0.0] * 6, 1), (303, [size, size], 2)]
    odd = [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")], 1), (403, [float("inf")], 1),
           (404, [1.0] * 6, None), (405, [1e300] * 6, 1), (None, [1.0] * 6, 1), rows[9]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("norm", F.lit(1))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0, F.col("label"), 4, 6)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 4, 6, (30, 90))
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 3 == 0, F.col("label")).collect() == []


def test_bounds_leave_windows_out_when_classes_are_tight():
    """Filtering works: an anchor in one tight cluster has bounds far below its own score for the others."""
    import pyarrow as pa

    rng = np.random.default_rng(1)
    ints = np.repeat(np.eye(8) * 200, 64, axis=0).round() + rng.integers(-3, 4, (512, 8))
    norms = np.linalg.norm(ints, axis=1)
    angles = hard_negatives._angles(ints, norms, np.eye(8))
    block = hard_negatives._Block(pa.table({
        "vec_id": np.arange(512), "label": np.arange(512) // 64, "norm": norms,
        "ints": pa.array(list(ints.astype(np.int32))), "angles": pa.array(list(angles))}), 8)
    low, high = block.bounds(norms[0], angles[0])
    true = block.ints @ ints[0]
    for w, (start, end) in enumerate(zip(block.starts, block.ends, strict=True)):
        assert low[w] <= true[start:end].min() and true[start:end].max() <= high[w]
    assert (high < 0.3 * norms[0] ** 2).sum() >= len(high) * 7 // 8
