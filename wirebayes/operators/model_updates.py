"""Incremental maintenance of the topic model's counts.

State, as three tables that only grow:
  articles  doc_id, split, received_at, batch, line_no, tokens  -- every delivered version
  labels    doc_id, revision, labels                            -- every revision
  counts    label, term, n                                      -- changes of n(t,c); NULL term rows change N_c

An update takes newly arrived article lines and label rows. Only the affected
doc_ids are touched: their old contribution (from the rows before the update)
is retracted with negative counts and their new contribution is added. The
current counts are the sum of all changes. Because a document's contribution
depends only on its latest version and highest revision, the result is the same
for any arrival order and equals the counts computed from scratch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wirebayes.functions.labels import select_label_set
from wirebayes.functions.text import remove_terms, tokens
from wirebayes.operators.common import top_per_group

ARTICLE_STATE = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("split", StringType()),
        StructField("received_at", TimestampType()),
        StructField("batch", StringType()),
        StructField("line_no", LongType()),
        StructField("tokens", ArrayType(StringType())),
    ]
)
LABEL_STATE = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("revision", IntegerType()),
        StructField("labels", ArrayType(StringType())),
    ]
)
COUNT_STATE = StructType(
    [StructField("label", StringType()), StructField("term", StringType()), StructField("n", LongType())]
)


def article_versions(article_rows: DataFrame, stop_terms: Iterable[str]) -> DataFrame:
    """Raw article lines as state rows: training tokens without stop words."""
    return article_rows.select(
        "doc_id", "split", "received_at", "batch", "line_no",
        remove_terms(tokens("text"), stop_terms).alias("tokens"),
    )


def label_versions(label_rows: DataFrame) -> DataFrame:
    """Raw label rows as state rows with their parsed label set."""
    return label_rows.select("doc_id", "revision", select_label_set("label_line").alias("labels"))


def latest_articles(rows: DataFrame) -> DataFrame:
    return top_per_group(
        rows, ["doc_id"], [F.col("received_at").desc(), F.col("batch").desc(), F.col("line_no").desc()]
    )


def latest_labels(rows: DataFrame) -> DataFrame:
    return top_per_group(rows, ["doc_id"], [F.col("revision").desc()])


def contributions(articles: DataFrame, labels: DataFrame, sign: int = 1) -> DataFrame:
    """label, term, n of training articles: one NULL-term row per example, term counts per label item."""
    marker = F.array(F.lit(None).cast("string"))
    examples = (
        articles.filter(F.col("split") == "train")
        .join(labels, "doc_id")
        .select(F.explode("labels").alias("label"), F.concat("tokens", marker).alias("terms"))
    )
    return examples.select("label", F.explode("terms").alias("term")).groupBy("label", "term").agg(
        (F.count("*") * sign).alias("n")
    )


def count_changes(
    articles: DataFrame, labels: DataFrame, new_articles: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """label, term, n: what new rows change in the counts (n may be negative).

    ``articles`` and ``labels`` hold all rows so far, ``new_articles`` and ``new_labels``
    the new ones, all in state form. Only documents with a new row are looked at.
    """
    affected = new_articles.select("doc_id").unionByName(new_labels.select("doc_id")).distinct()
    old_articles = articles.join(affected, "doc_id", "left_semi")
    old_labels = labels.join(affected, "doc_id", "left_semi")
    return (
        contributions(latest_articles(old_articles.unionByName(new_articles)), latest_labels(old_labels.unionByName(new_labels)))
        .unionByName(contributions(latest_articles(old_articles), latest_labels(old_labels), -1))
        .groupBy("label", "term")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .filter(F.col("n") != 0)
    )


def net_counts(changes: DataFrame) -> DataFrame:
    """label, term, n: the sum of all changes; counts that are back at zero disappear."""
    return changes.groupBy("label", "term").agg(F.sum("n").cast("bigint").alias("n")).filter(F.col("n") != 0)


def class_stats_from_counts(counts: DataFrame) -> DataFrame:
    """label, n_docs, n_tokens from the counts state."""
    return (
        counts.groupBy("label")
        .agg(
            F.sum(F.when(F.col("term").isNull(), F.col("n"))).cast("bigint").alias("n_docs"),
            F.coalesce(F.sum(F.when(F.col("term").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_tokens"),
        )
        .filter(F.col("n_docs") > 0)
    )
