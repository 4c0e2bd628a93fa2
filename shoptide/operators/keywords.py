"""Search keywords from search-result page views.

The word list is a fixed segmentation dictionary (a few hundred words), read
once and compiled into the tokenising pattern; the texts themselves never
leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.text import token_pattern, tokens


def dictionary_words(words: DataFrame) -> list[str]:
    """The distinct segmentation words of Han script: a vocabulary, which does not grow with the logs.

    Only Han runs are cut by words; one in another script would cut longer words that contain it.
    """
    return [r[0] for r in words.select("word").where(F.col("word").rlike(r"^\p{IsHan}+$")).distinct().collect()]


def search_pages(pages: DataFrame) -> DataFrame:
    """Page views that show results of a typed search."""
    return pages.where(
        F.col("page.item").isNotNull()
        & (F.col("page.last_page_id") == "search")
        & (F.col("page.item_type") == "keyword")
    )


def search_tokens(pages: DataFrame, words: list[str]) -> DataFrame:
    """One row per token occurrence: ``msg_offset, position, keyword, ts``."""
    pattern = token_pattern(words)
    return search_pages(pages).select(
        "msg_offset", "ts", F.posexplode(tokens(F.col("page.item"), pattern)).alias("position", "keyword")
    ).select("msg_offset", F.col("position").cast("int").alias("position"), "keyword", "ts")
