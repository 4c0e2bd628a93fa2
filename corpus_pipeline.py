"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the one
before it kept; ``run`` writes every result to the shared checkpoint folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import bpe, near_copies, packing, repeats, secrets, toxicity
from shoptide.llm.tables import stored, table


def leave_out_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on ``labels`` does not find toxic."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    scored = toxicity.toxicity_scores(docs, model, score_col="_toxicity")
    return scored.filter(F.col("_toxicity") < toxicity.TOXIC).drop("_toxicity")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere."""
    return _counted(repeats.remove_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _counted(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with every source in proportion."""
    return packing.pack(docs, bpe.tokenizer_file())


def _counted(docs: DataFrame) -> DataFrame:
    """Brings the stored length in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", leave_out_toxic),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
