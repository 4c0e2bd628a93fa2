"""Each text operator against a brute-force version, on small and odd rows."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoptide.llm import (
    bpe, chats, near_copies, neighbours, packing, personal, quality, queries, repeats, secrets, tables, toxicity,
)
from shoptide.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, source string, kept string, spans int"
WORDS = "the of and river stone light old house under walked bright seven often bread winter".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(0, 40)) for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up rows: nulls, empties, copies, near copies, shared passages, odd characters."""
    base, passage = prose(1, 300), prose(2, 60)
    changed = base.split()
    changed[7] = "changed"
    return [
        (1, base, "a", "x", 1), (2, base, None, None, None), (3, " ".join(changed), "a", None, 2),
        (4, None, "b", None, None), (5, "", "b", None, None), (6, "   \n ", None, None, 3),
        (7, f"{prose(3, 80)} {passage} {prose(4, 50)}", "c", None, 4),
        (8, f"{prose(5, 90)} {passage}", "c", None, 4), (8, f"{prose(5, 90)} {passage}", "c", None, 4),
        (None, prose(6, 40), None, None, None), (10, "é中🙂 " * 200, "a", None, None),
        (11, "short text", "a", None, None), (12, "ab" * 3000, "d", None, None),
        (13, "<|endoftext|>x <|ENDOFTEXT|> H̱ ΟΔΟΣ\x1c\x85!", "d", None, None),
        (14, "\x01 a\x01b word\x01, don't. (İstanbul)?! naïve; naïve", "d", None, None),
        (17, "KADİ. क़. שׁ, KADİ क़ שׁ plain, é! é?! ǅ. ß: ﬁ; Ⅷ. x́, x́", "e", None, None),
        (15, "\n", "d", None, None), (16, "\n", "d", None, None),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same_rows(found, expected) -> bool:
    return collections.Counter(found) == collections.Counter(expected)


def test_quality_counts_match_a_loop(docs, texts, empty):
    def count(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(again))

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.quality_verdicts(docs).select(*columns).collect()
    assert same_rows(map(tuple, found), [(row[0], *count(row[1])) for row in texts])
    assert quality.quality_verdicts(empty).count() == 0


def test_random_strings_are_reported_and_words_are_not(spark, empty):
    rng = np.random.default_rng(4)
    letters = secrets.ALPHABETS["base62"]
    # Made-up credentials for the test.
    keys = ["".join(letters[i] for i in rng.integers(0, 62, 44)) for _ in range(20)]
    rows = [(i, f"see {key} here") for i, key in enumerate(keys)]
    rows += [(100, "z" * 60), (101, "internationalisation_of_documentation_pages"), (102, None),
             (103, 'Password: "hunter2hunter2" token=abc'), (104, "AKIA" + "Z" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: [tuple(s) for s in row.spans] for row in secrets.find_secrets(docs).collect()}
    assert sum(found[i] == [(4, 48, "random")] for i in range(20)) >= 18
    assert found[100] == found[101] == found[102] == []
    assert found[103] == [(0, 25, "assign")] and found[104] == [(0, 16, "access")]
    masked = {row.doc_id: row.text for row in secrets.redact_secrets(docs).collect()}
    assert masked[103] == '<secret>" token=abc' and masked[102] is None
    assert secrets.find_secrets(empty).count() == 0


def test_tokens_equal_the_library_and_decode_back(docs, texts, empty):
    file = bpe.tokenizer_file()
    rules = Tokenizer.from_str(file)
    found = bpe.decode_ids(bpe.encode_texts(docs, file), file).collect()
    expected = []
    for doc_id, text, *_ in texts:
        ids = rules.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, tuple(ids), rules.decode(ids, skip_special_tokens=False)))
    assert same_rows([(row.doc_id, tuple(row.ids), row.decoded) for row in found], expected)
    assert bpe.encode_texts(empty, file).count() == 0


def test_packing_keeps_every_token_once(docs, texts, empty):
    file = bpe.tokenizer_file()
    rules = Tokenizer.from_str(file)
    pieces = packing.pack(docs, file, sequence_tokens=256).collect()
    documents = collections.defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p.start):
        documents[piece.doc_id].append(piece)
    for doc_id, text, *_ in texts:
        ids = [*rules.encode(text or "", add_special_tokens=False).ids, 2]
        own = documents[doc_id]
        copies = sum(row[0] == doc_id for row in texts)
        assert collections.Counter(np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()) == {
            i: n * copies for i, n in collections.Counter(ids).items()}
        assert {p.doc_tokens for p in own} == {len(ids)}
        for piece in own:
            assert np.frombuffer(piece.ids, "<u4").tolist() == ids[piece.start:piece.start + piece.length]
    sequences = collections.defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0
    assert packing.pack(empty, file).count() == 0


def test_packing_follows_the_mixture(spark):
    rows = [(i, "word " * 30, "a" if i % 4 else "b") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    pieces = packing.pack(docs, bpe.tokenizer_file(), sequence_tokens=1024).join(docs, "doc_id")
    shares = pieces.groupBy("sequence_id").agg(
        (F.sum(F.when(F.col("source") == "b", F.col("length"))) / F.sum("length")).alias("b"), F.sum("length").alias("n")
    ).filter("n = 1024").collect()
    assert all(abs(row.b - 0.25) < 0.1 for row in shares)


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for k in range(60):
        data = rng.integers(0, (2, 3, 256)[k % 3], int(rng.integers(1, 80))).astype(np.uint8)
        data = np.tile(data, 3) if k % 4 == 0 else data
        order, rank = suffix_array(data)
        text = data.tobytes()
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == expected
        lengths = [0]
        for a, b in zip(expected, expected[1:], strict=False):
            n = 0
            while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                n += 1
            lengths.append(n)
        assert common_prefixes(data, order, rank).tolist() == lengths


@pytest.mark.parametrize("shard", [4000, 1])
def test_repeats_are_removed_to_the_byte(docs, texts, empty, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_CONTEXTS", shard)
    data = [(text or "").encode() for _, text, *_ in texts]
    times = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = []
    for (doc_id, *_), d in zip(texts, data, strict=True):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if times[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected.append((doc_id, len(d), int(gone.sum()), spans, np.frombuffer(d, np.uint8)[~gone].tobytes()))
    found = repeats.repeat_report(docs).collect()
    assert same_rows([(*row[:4], bytes(row[4])) for row in found], expected)
    assert repeats.remove_repeats(docs).schema == docs.schema
    assert repeats.repeat_report(empty).count() == 0


@pytest.mark.parametrize("block", [1500, 2])
def test_near_copies_match_all_pairs(spark, docs, texts, empty, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", block)
    sets = []
    for _, text, *_ in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    alike = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)]
             for i, a in enumerate(sets)]
    found = near_copies.near_copy_groups(docs).collect()
    assert same_rows([(row.doc_id, row.n_links) for row in found],
                     [(row[0], sum(links)) for row, links in zip(texts, alike, strict=True)])
    classes = {row.doc_id: row.class_id for row in found}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[7] == 7 and classes[5] == 5
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 17]
    assert near_copies.near_copy_groups(empty).count() == 0


def test_toxicity_finds_unseen_misspellings(spark, empty):
    rng = np.random.default_rng(8)
    # Made-up insults, so that the test holds no real ones.
    rows = [(i, prose(i, 60) + (f" {rng.choice(['grumblefax', 'snorkwit'])} " if i % 3 == 0 else " ") + prose(-i % 999, 9))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (401, None)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = toxicity.toxicity_scores(docs.filter("doc_id >= 402"), model).collect()
    assert np.mean([(row.score >= 0.5) == (row.doc_id % 3 == 0) for row in scored]) > 0.95
    assert model.score(f"{prose(1, 20)} grumblefaxx") > model.score(prose(1, 20))
    assert 0 <= model.score(None) <= 1
    assert toxicity.toxicity_scores(empty, toxicity.fit(empty, labels)).count() == 0


def test_toxicity_does_not_depend_on_where_an_insult_stands():
    # Made-up insults, so that the test holds no real ones.
    insult = "grumblefax snorkwit blatherskunk grumblefax snorkwit blatherskunk".split()
    weights = np.full(toxicity.BUCKETS, -1.0)
    weights[toxicity.gram_buckets(insult)[0]] = 8.0
    model = toxicity.ToxicityModel(weights, -2.0)
    words = ["stone"] * 60
    scores = [model.score(" ".join([*words[:16 + k], *insult, *words[16 + k:]])) for k in range(16)]
    assert min(scores) > 0.5 and np.ptp(scores) < 1e-9
    assert model.score(" ".join(words)) < 0.1


def test_no_text_that_counts_as_toxic_is_kept(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "stone"), (2, "river")], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for score in (0.25, 0.35, 0.45, 0.55):
        model = toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS), float(np.log(score / (1 - score))))
        monkeypatch.setattr(toxicity, "fit", lambda *_, model=model: model)
        clean = queries.document_toxicity(spark, scratch).filter("predicted = 0").count()
        docs = spark.read.parquet(f"{scratch}/documents.parquet")
        assert corpus_pipeline.leave_out_toxic(spark, docs, scratch).count() == clean == (2 if score < 0.3 else 0)


@pytest.mark.parametrize("block", [neighbours.BLOCK_ROWS, 40])
def test_neighbours_reach_the_wanted_recall(spark, block, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 12)).astype("f4")
    vectors[100:160] = vectors[7]  # many copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [1.0, None] * 6), (2080, [])]
    rows += [(20, vectors[20].tolist()), (300, vectors[300].tolist())] * 30  # repeated rows count once
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20).collect()
    near = collections.defaultdict(dict)
    for row in found:
        near[row.query_id][row.rank] = row.vec_id
    exact = vectors.astype(float)
    assert set(near) == set(range(0, 1500, 20))
    hits = 0
    for query, got in near.items():
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(got.values()))
        assert sorted(got) == list(range(1, 21))
    assert hits / (20 * len(near)) >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_dense_range_is_compared_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    schema = "vec_id long, vector array<float>, curve int, range int"
    vectors = spark.createDataFrame([(i, [float(i)], 0, 5 if i < 900 else i % 5) for i in range(1000)], schema)
    asked = spark.createDataFrame([(i, [float(i)], 0, 5 if i < 250 else 9) for i in range(260)], schema)
    met, sizes = collections.Counter(), collections.Counter()
    block = ("vector_block", "query_block")
    one, other = (table.collect() for table in neighbours.in_blocks(vectors, asked))
    queries_of = collections.defaultdict(list)
    for row in other:
        queries_of[tuple(row[b] for b in block)].append(row.vec_id)
    for row in one:
        place = tuple(row[b] for b in block)
        sizes[place] += 1
        met.update((row.vec_id, query) for query in queries_of[place])
    assert max(sizes.values()) <= 150 and max(map(len, queries_of.values())) <= 150
    assert len(met) == 900 * 250 and set(met.values()) == {1}


def test_vectors_without_structure_are_compared_about_once(spark, monkeypatch):
    compared, in_blocks = [], neighbours.in_blocks

    def counted(vectors, asked):
        pairs = vectors.groupBy("curve", "range").count().join(
            asked.groupBy("curve", "range").agg(F.count("*").alias("queries")), ["curve", "range"])
        compared.append(pairs.agg(F.sum(F.col("count") * F.col("queries"))).first()[0])
        return in_blocks(vectors, asked)

    monkeypatch.setattr(neighbours, "in_blocks", counted)
    vectors = np.random.default_rng(4).normal(size=(2000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).count() == 100 * 20
    assert compared[0] <= 1.1 * 2000 * 100


def test_a_sample_holds_different_rows_and_is_always_the_same(spark):
    rows = spark.range(5000).selectExpr("if(id < 2000, 7, id) AS a")  # two fifths are copies
    found = [row.a for row in tables.hashed_sample(rows, 50, "a").collect()]
    assert len(set(found)) == 50
    assert found == [row.a for row in tables.hashed_sample(rows.repartition(7), 50, "a").collect()]
    assert tables.hashed_sample(rows.limit(3), 50, "a").count() == 1


def test_personal_data_patterns_and_tagger():
    # Made-up addresses and numbers for the test.
    text = "mail jo.b@example.com or +1 (555) 010-0199, host 10.0.0.7, 999.1.1.1, card 4111 1111 1111 1111."
    assert [(text[a:b], kind) for a, b, kind in sorted(personal.known_spans(text))] == [
        ("jo.b@example.com", "email"), ("+1 (555) 010-0199", "phone"), ("10.0.0.7", "ip"),
        ("4111 1111 1111 1111", "card"),
    ]
    texts = [" ".join(WORDS[(i * j) % len(WORDS)] for j in range(60)) for i in range(1, 40)]
    codes, tags = personal.training_windows(texts, 3000)
    model = personal.tagger.fit(codes, tags, 9, 350)
    codes, tags = personal.training_windows(texts, 300, seed=99)
    found = model.best_path(model.emissions(codes.T), np.full(300, personal.WINDOW)).T
    right = ((found == tags) & (tags > 0)).sum()
    assert 2 * right / ((found > 0).sum() + (tags > 0).sum()) > 0.85


def test_spelled_out_emails_are_found_far_from_any_digit(spark):
    texts = [" ".join(WORDS[(i * j) % len(WORDS)] for j in range(60)) for i in range(1, 40)]
    model = personal.fit(spark.createDataFrame([(text,) for text in texts], "text string"))
    rng = np.random.default_rng(12)
    rows, places = [], {}
    for i in range(60):
        # Made-up addresses for the test.
        user, host = ("".join(chr(97 + c) for c in rng.integers(0, 26, n)) for n in (9, 7))
        item = f"{user} at {host} dot com" if i % 2 else f"{user}[at]{host}[dot]com"
        before = texts[i % len(texts)][:150].rsplit(" ", 1)[0] + " "
        rows.append((i, f"{before}{item} {texts[-i % len(texts)]}"))
        places[i] = (len(before), len(before) + len(item), "learned_email")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: [tuple(s) for s in row.spans] for row in personal.find_personal_data(docs, model).collect()}
    for form in (0, 1):
        assert sum(places[i] in found[i] for i in range(form, 60, 2)) >= 20


def test_chats_keep_only_maximal_conversations(spark):
    # Made-up conversations: 2 begins with 1, 3 copies 2, 4 differs, 5 has odd rows.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "hello"), (3, 5, "user", "hi"),
             (3, 9, "bot", "hello"), (4, 0, "user", "hi"), (4, 1, "bot", "no"), (5, None, None, None),
             (5, 1, "user", "a"), (5, 1, "user", "a"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: (row.n_turns, row.n_copies, row.text) for row in chats.format_chats(table).collect()}
    assert found == {
        2: (2, 2, "<|user|>\nhi\n<|bot|>\nhello\n"), 4: (2, 1, "<|user|>\nhi\n<|bot|>\nno\n"),
        5: (2, 1, "<||>\n\n<|user|>\na\n"),
    }


def test_digest_of_a_piece_is_that_of_its_ids(docs):
    piece = packing.pack(docs, bpe.tokenizer_file()).select("ids", F.crc32("ids").alias("crc")).first()
    assert zlib.crc32(piece.ids) == piece.crc and len(hashlib.sha256(piece.ids).hexdigest()) == 64
