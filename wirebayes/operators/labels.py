"""Topic label lines: current revisions, label sets and label statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebayes.functions.labels import label_items, select_label_set
from wirebayes.operators.common import safe_ratio, top_per_group

EMPTY_MARKER = "empty list"


def current_label_lines(article_topics: DataFrame) -> DataFrame:
    """The highest revision of each doc_id's label line (repeats are copies)."""
    return top_per_group(
        article_topics.select("doc_id", "revision", "updated_at", "label_line"),
        ["doc_id"],
        [F.col("revision").desc()],
    )


def current_topic_labels(article_topics: DataFrame) -> DataFrame:
    """Current label line per doc_id with its parsed label set."""
    return current_label_lines(article_topics).select(
        "doc_id", "revision", "updated_at", "label_line", select_label_set("label_line").alias("labels")
    )


def select_labels(article_topics: DataFrame) -> DataFrame:
    """doc_id and its label set (lower-case topic codes of the current line)."""
    return current_label_lines(article_topics).select("doc_id", select_label_set("label_line").alias("labels"))


def explode_labels(label_sets: DataFrame) -> DataFrame:
    """One row per doc_id and item of its set; empty sets give no row."""
    return label_sets.select("doc_id", F.explode("labels").alias("label"))


def explode_labels_outer(label_sets: DataFrame) -> DataFrame:
    """As ``explode_labels`` but an empty set gives one row with a NULL label."""
    return label_sets.select("doc_id", F.explode_outer("labels").alias("label"))


def label_text(article_topics: DataFrame) -> DataFrame:
    """Current line rewritten to its topic codes (case kept), or the 'empty list' marker."""
    items = label_items("label_line")
    return current_label_lines(article_topics).select(
        "doc_id",
        F.when(F.size(items) == 0, F.lit(EMPTY_MARKER)).otherwise(F.array_join(items, ",")).alias("label_text"),
    )


def topic_label_changes(article_topics: DataFrame) -> DataFrame:
    """doc_ids whose label set differs between the lowest and the highest revision."""
    rows = article_topics.select("doc_id", "revision", "updated_at", "label_line").dropDuplicates(["doc_id", "revision"])
    per_doc = rows.groupBy("doc_id").agg(
        F.min_by(F.struct("revision", "label_line"), "revision").alias("old"),
        F.max_by(F.struct("revision", "label_line", "updated_at"), "revision").alias("new"),
        F.count("*").alias("n_revisions"),
    )
    return (
        per_doc.filter(F.col("n_revisions") >= 2)
        .select(
            "doc_id",
            select_label_set("old.label_line").alias("old_labels"),
            select_label_set("new.label_line").alias("new_labels"),
            F.col("old.revision").alias("old_revision"),
            F.col("new.revision").alias("new_revision"),
            F.col("new.updated_at").alias("changed_at"),
        )
        .filter(F.col("old_labels") != F.col("new_labels"))
    )


def label_cardinality(label_sets: DataFrame) -> DataFrame:
    """How many doc_ids have 0, 1, 2, ... distinct labels."""
    return (
        label_sets.groupBy(F.size(F.array_distinct("labels")).alias("n_labels"))
        .agg(F.count("*").alias("n_articles"))
    )


def label_cooccurrence(label_sets: DataFrame) -> DataFrame:
    """Number of doc_ids whose distinct label set holds both labels of a pair (a < b).

    Pairs are generated inside each row from that row's own small label set, so
    the work is per article and never pairs rows of different articles.
    """
    distinct = F.array_sort(F.array_distinct("labels"))
    pairs = F.flatten(
        F.transform(
            distinct,
            lambda a, i: F.transform(F.slice(distinct, i + 2, F.size(distinct)), lambda b: F.struct(a.alias("label_a"), b.alias("label_b"))),
        )
    )
    return (
        label_sets.filter(F.size(F.array_distinct("labels")) >= 2)
        .select(F.inline(pairs))
        .groupBy("label_a", "label_b")
        .agg(F.count("*").alias("n_articles"))
    )


def labelled_share(df: DataFrame, group: list[str]) -> DataFrame:
    """Articles per ``group`` and label, with their share of the group's labelled articles.

    ``df`` holds one row per article with the ``group`` columns and a non-empty
    array of distinct ``labels``. One aggregation produces both counts: each
    article contributes its labels plus one NULL marker that counts the article
    itself; a window over the small aggregated table then attaches the group
    total (NULL group values form their own group).
    """
    counted = df.select(*group, F.explode(F.concat("labels", F.array(F.lit(None).cast("string")))).alias("label"))
    agg = counted.groupBy(*group, "label").agg(F.count("*").alias("n_articles"))
    total = F.max(F.when(F.col("label").isNull(), F.col("n_articles"))).over(Window.partitionBy(*group))
    return (
        agg.withColumn("__total", total)
        .filter(F.col("label").isNotNull())
        .select(*group, "label", "n_articles", safe_ratio(F.col("n_articles"), F.col("__total")).alias("share"))
    )
