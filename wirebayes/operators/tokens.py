"""Cleaned text and raw tokens of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wirebayes.functions.text import normalized_text, raw_tokens


def normalize_text(articles: DataFrame, join_hyphens: bool = False) -> DataFrame:
    """doc_id and the cleaned text (a-z and single spaces)."""
    return articles.select("doc_id", normalized_text("text", join_hyphens).alias("clean_text"))


def tokenize_raw(articles: DataFrame) -> DataFrame:
    """doc_id and its white-space separated raw tokens (case and punctuation kept)."""
    return articles.select("doc_id", raw_tokens("text").alias("tokens"))
