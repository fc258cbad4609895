"""Article ingestion and delivery checks. Each public function takes (spark, data_dir)
unless it writes tables, in which case it also takes the output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.operators import articles as art
from wirebayes.operators import versions
from wirebayes.plans.corpus import TopicCorpus
from wirebayes.session import save_table, scratch_path


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-articles table and return it: latest version of each doc_id with n_versions."""
    corpus = TopicCorpus(spark, data_dir)
    return save_table(art.with_version_counts(corpus.current, corpus.articles), "current_articles")


def quarantine_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split delivered lines: rejected ones into a quarantine table, the others into current articles.

    Both tables are written under ``out_dir``. Returns the quarantine table, with every
    reason of each rejected line.
    """
    articles = TopicCorpus(spark, data_dir).articles
    out_dir = out_dir or scratch_path(spark, "delivery")
    art.quarantine_articles(articles).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    art.current_articles(art.valid_articles(articles)).write.mode("errorifexists").parquet(f"{out_dir}/current_articles")
    return spark.read.parquet(f"{out_dir}/quarantine")


def batch_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.batch_line_check(TopicCorpus(spark, data_dir).articles)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.late_arrival_report(TopicCorpus(spark, data_dir).articles)


def article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current article texts in (batch, line_no) order, NULL as empty: the line-file layout."""
    return TopicCorpus(spark, data_dir).current.select(
        "batch", "line_no", F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every correction of an article, in the archive or at a partner outlet, the words it removed and added."""
    return versions.correction_changes(TopicCorpus(spark, data_dir).published_lines)


def duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and reprints with the same words under different ids."""
    return versions.duplicate_articles(art.current_articles(TopicCorpus(spark, data_dir).published_lines))


# Reference SQL (DuckDB dialect) for the delivery checks.
BATCH_LINE_CHECK_SQL = """
SELECT batch, n_rows, n_lines, max_line_no, max_line_no + 1 - n_lines AS missing_lines,
       n_rows - n_lines AS repeated_rows, n_docs,
       (max_line_no + 1 - n_lines = 0 AND n_rows = n_lines) AS ok
FROM (SELECT batch, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, max(line_no) AS max_line_no,
             count(DISTINCT doc_id) AS n_docs FROM articles GROUP BY batch)"""
LATE_ARRIVAL_REPORT_SQL = """
WITH lines AS (
  SELECT DISTINCT batch, line_no, feed, published_at, received_at FROM articles WHERE published_at IS NOT NULL),
delays AS (
  SELECT feed, CAST(timezone('UTC', published_at) AS DATE) AS day,
         epoch_us(received_at) - epoch_us(published_at) AS delay FROM lines)
SELECT feed, day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 86400000000) AS n_late,
       count(*) FILTER (WHERE delay > 86400000000) / count(*) AS late_share,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM delays GROUP BY feed, day"""
