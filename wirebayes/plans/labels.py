"""Label jobs: current label table, label sets, relabelling audit and topic mixes.
Each public function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.functions.time import utc_month
from wirebayes.operators import labels as lab
from wirebayes.plans.corpus import LABEL_SETS_CTE, TopicCorpus
from wirebayes.session import save_table, scratch_path
from wirebayes.sources.lines import write_lines
from wirebayes.sources.tables import SCHEMAS
from wirebayes.streaming.state import BatchTable


def merge_label_revisions(revisions: DataFrame, table_path: str, delivery: int) -> DataFrame:
    """Merge one delivery of label revisions into the label table at ``table_path`` and return it.

    A higher revision replaces a lower one, whatever the order of deliveries. Merging a
    delivery again changes nothing.
    """
    table = BatchTable(revisions.sparkSession, table_path, SCHEMAS["article_topics"])
    table.append(lab.current_label_lines(revisions), delivery)
    return lab.current_topic_labels(table.read())


def current_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label table after merging all revisions: current label line and topic set of each article."""
    return merge_label_revisions(TopicCorpus(spark, data_dir).article_topics, scratch_path(spark, "labels"), 0)


def select_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.select_labels(TopicCorpus(spark, data_dir).article_topics)


def explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.explode_labels(TopicCorpus(spark, data_dir).labels)


def explode_labels_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.explode_labels_outer(TopicCorpus(spark, data_dir).labels)


def write_label_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the label file and return its rows: doc_id, label_text.

    The file has one line per article in doc_id order: the topic codes of the current
    line (case kept), or 'empty list'.
    """
    lines = save_table(lab.label_text(TopicCorpus(spark, data_dir).article_topics), "label_text")
    write_lines(lines, "label_text", [F.col("doc_id")], path or scratch_path(spark, "label_lines"))
    return lines


def topic_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.topic_label_changes(TopicCorpus(spark, data_dir).article_topics)


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_cardinality(TopicCorpus(spark, data_dir).labels)


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_cooccurrence(TopicCorpus(spark, data_dir).labels)


def feed_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    docs = corpus.current.select("doc_id", "feed").join(corpus.labels, "doc_id").select(
        "feed", F.array_distinct("labels").alias("labels")
    )
    return lab.labelled_share(docs.filter(F.size("labels") > 0), ["feed"])


def class_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    docs = (
        corpus.current.filter(F.col("published_at").isNotNull())
        .select("doc_id", utc_month("published_at").alias("month"))
        .join(corpus.labels, "doc_id")
        .select("month", F.array_distinct("labels").alias("labels"))
    )
    return lab.labelled_share(docs.filter(F.size("labels") > 0), ["month"])


# Reference SQL (DuckDB dialect) for the label queries.
_CURRENT_LINES = """current_lines AS (
  SELECT doc_id, label_line FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC) AS rn FROM article_topics)
  WHERE rn = 1)"""
WRITE_LABEL_LINES_SQL = "WITH " + _CURRENT_LINES + """
SELECT doc_id,
       CASE WHEN len(items) = 0 THEN 'empty list' ELSE array_to_string(items, ',') END AS label_text
FROM (SELECT doc_id, list_filter(string_split(coalesce(label_line, ''), ','), lambda x: contains(x, 'CAT')) AS items
      FROM current_lines)"""
LABEL_CARDINALITY_SQL = "WITH " + LABEL_SETS_CTE + """
SELECT len(list_distinct(labels))::INTEGER AS n_labels, count(*) AS n_articles FROM label_sets GROUP BY 1"""
LABEL_COOCCURRENCE_SQL = "WITH " + LABEL_SETS_CTE + """,
items AS (SELECT DISTINCT doc_id, unnest(labels) AS label FROM label_sets)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_articles
FROM items a JOIN items b ON a.doc_id = b.doc_id AND a.label < b.label
GROUP BY a.label, b.label"""
