"""Jobs over the text tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import (
    bpe, chats, decontamination, hard_negatives, manifest, near_copies, neighbours, packing, personal, quality, repeats, secrets, toxicity,
)
from shoptide.llm.tables import table


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _found_spans(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each known kind, a digest of their spans, and all spans as text."""

    def of(*some: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*some))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(_span_list(of(*kinds)), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by known shape and by randomness."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    return _found_spans(found, ("assign", "access", "hex"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    verdicts = quality.quality_verdicts(table(spark, folder, "documents"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair tokens of every document and the text they decode to, as digests."""
    file = bpe.tokenizer_file()
    encoded = bpe.encode_texts(table(spark, folder, "documents"), file)
    return bpe.decode_ids(encoded, file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences, one row per piece."""
    pieces = packing.pack(table(spark, folder, "documents"), bpe.tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def _held_out() -> Column:
    """A quarter of the documents, by id, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model trained on labels outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~_held_out()))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that is not the beginning of another, rendered for training."""
    return chats.format_chats(table(spark, folder, "conversations"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document."""
    docs = table(spark, folder, "documents")
    return _found_spans(personal.find_personal_data(docs, personal.fit(docs)), personal.KINDS)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class and number of links of every document."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that occur elsewhere are removed."""
    report = repeats.repeat_report(table(spark, folder, "documents"))
    return report.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark item too, and which items those are."""
    found = decontamination.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest for all documents, a proof for each, and whether each still matches.

    To show that the proofs catch changes, one row in seven is checked as if its length
    had been altered.
    """
    altered = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in MANIFEST_COLUMNS]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, manifest.row_digest(*altered))
    found = manifest.merkle_manifest(
        table(spark, folder, "documents"), list(MANIFEST_COLUMNS), "lang", "doc_id", keep={"changed": changed})
    folded = found.withColumn("folded_root", manifest.folded(F.coalesce("changed", "leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for the positives of every hundredth embedding.

    One label in seven is moved to the next class, as noisy labels would be.
    """
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, noisy)
