"""Exact duplicates by content-defined chunk recipes, in built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.session import materialize
from wirebayes.sources.tables import read_table

# A chunk ends at the first line or sentence end after 512 characters, and at
# 8,192 characters at the latest. The second branch takes what has no such end.
CHUNK_PATTERN = r"(?s).{512,8192}?(?:\n|[.!?] )|.{1,8192}"


def chunks(text: Column) -> Column:
    """The text cut into chunks whose ends depend on the text around them; joined, they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def with_whole_texts(recipes: DataFrame, ambiguous: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the whole text to recipes that hold an ambiguous chunk identifier, and an empty text to the others."""
    to_compare = (
        recipes.select("id", "text_sha256", F.explode("recipe").alias("chunk_id"))
        .join(ambiguous, "chunk_id", "left_semi")
        .select("id", "text_sha256")
        .distinct()
        .join(texts.select("id", "text", F.sha2("text", 256).alias("text_sha256")).distinct(), ["id", "text_sha256"])
        .withColumnRenamed("text", "whole_text")
    )
    return recipes.join(to_compare, ["id", "text_sha256"], "left").withColumn(
        "whole_text", F.coalesce("whole_text", F.lit(""))
    )


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents with identical text and keep the row with the largest id.

    Returns one row per document: id, keep_id, group_size, kept, text_sha256.
    A NULL text counts as empty; empty texts are equal to each other. Of rows that
    share an id and a text, all are kept. Other columns of ``documents`` are ignored.

    Each distinct chunk crosses the network once, to verify that its 64-bit
    identifier stands for one text only. Documents are then compared by their
    ordered identifier lists. A document holding a chunk whose identifier stands for
    several texts is compared by its whole text as well, so no two different texts meet.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    recipes = materialize(
        texts.select(
            "id",
            F.transform(chunks(F.col("text")), lambda c: F.xxhash64(c)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    distinct_chunks = (
        texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
        .select(F.xxhash64("chunk").alias("chunk_id"), "chunk")
        .distinct()
    )
    ambiguous = materialize(distinct_chunks.groupBy("chunk_id").count().filter("count > 1").select("chunk_id"))
    if ambiguous.isEmpty():
        keyed = recipes.withColumn("whole_text", F.lit(""))
    else:
        keyed = with_whole_texts(recipes, ambiguous, texts)
    groups = keyed.groupBy("recipe", "whole_text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return keyed.join(groups, ["recipe", "whole_text"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def deduplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another document's text exactly, and which row of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


DEDUPLICATE_TEXTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
