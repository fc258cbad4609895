"""Delivered article lines: current versions, validation and delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebayes.functions.time import utc_day
from wirebayes.operators.common import safe_ratio, top_per_group

ARTICLE_COLUMNS = ["doc_id", "batch", "line_no", "split", "feed", "published_at", "received_at", "text"]


def current_articles(articles: DataFrame) -> DataFrame:
    """Latest version of each article: the greatest received_at, then batch, then line_no."""
    return top_per_group(
        articles.select(*ARTICLE_COLUMNS),
        ["doc_id"],
        [F.col("received_at").desc(), F.col("batch").desc(), F.col("line_no").desc()],
    )


def with_version_counts(current: DataFrame, articles: DataFrame) -> DataFrame:
    """``current`` with n_versions, the distinct lines each article was delivered in."""
    versions = articles.groupBy("doc_id").agg(F.count_distinct("batch", "line_no").alias("n_versions"))
    return current.join(versions, "doc_id").select(*ARTICLE_COLUMNS, "n_versions")


def distinct_lines(articles: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (batch, line_no) carrying ``columns``; repeated lines are copies."""
    keep = ["batch", "line_no"] + [c for c in columns if c not in ("batch", "line_no")]
    return articles.select(*keep).dropDuplicates(["batch", "line_no"])


QUARANTINE_RULES = ["null_text", "no_letters", "null_feed", "null_published_at", "split_mismatch"]


def quarantine_reasons(articles: DataFrame) -> DataFrame:
    """Every delivered line with the list of validation rules it breaks, in rule order."""
    checks = [
        F.when(F.col("text").isNull(), F.lit("null_text")),
        F.when(F.col("text").isNotNull() & ~F.col("text").rlike("[A-Za-z]"), F.lit("no_letters")),
        F.when(F.col("feed").isNull(), F.lit("null_feed")),
        F.when(F.col("published_at").isNull(), F.lit("null_published_at")),
        F.when(
            ~F.coalesce(F.col("batch").startswith(F.concat(F.lit("x_"), F.col("split"), F.lit("_"))), F.lit(False)),
            F.lit("split_mismatch"),
        ),
    ]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return articles.withColumn("reasons", reasons)


def quarantine_articles(articles: DataFrame) -> DataFrame:
    """Distinct delivered lines that break at least one rule: batch, line_no, doc_id, reasons."""
    flagged = quarantine_reasons(articles).filter(F.size("reasons") > 0)
    return distinct_lines(flagged, ["doc_id", "reasons"]).select("batch", "line_no", "doc_id", "reasons")


def valid_articles(articles: DataFrame) -> DataFrame:
    """Delivered lines that break no rule (the complement of ``quarantine_articles``)."""
    return quarantine_reasons(articles).filter(F.size("reasons") == 0).drop("reasons")


def batch_line_check(articles: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct lines, gaps in line numbering, repeats, documents."""
    per_batch = articles.groupBy("batch").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.max("line_no").alias("max_line_no"),
        F.count_distinct("doc_id").alias("n_docs"),
    )
    return per_batch.select(
        "batch",
        "n_rows",
        "n_lines",
        "max_line_no",
        (F.col("max_line_no") + 1 - F.col("n_lines")).alias("missing_lines"),
        (F.col("n_rows") - F.col("n_lines")).alias("repeated_rows"),
        "n_docs",
        ((F.col("max_line_no") + 1 - F.col("n_lines") == 0) & (F.col("n_rows") == F.col("n_lines"))).alias("ok"),
    )


def delay_micros():
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("published_at"))


LATE_AFTER_MICROS = 24 * 3_600_000_000


def late_arrival_report(articles: DataFrame) -> DataFrame:
    """Per feed and UTC publication day: lines, late lines (> 24 h), late share, max delay in hours."""
    lines = distinct_lines(articles.filter(F.col("published_at").isNotNull()), ["feed", "published_at", "received_at"])
    delay = delay_micros()
    return (
        lines.groupBy("feed", utc_day("published_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(delay > LATE_AFTER_MICROS).alias("n_late"),
            (F.max(delay) / 3_600_000_000.0).alias("max_delay_hours"),
        )
        .select("feed", "day", "n_rows", "n_late", safe_ratio(F.col("n_late"), F.col("n_rows")).alias("late_share"),
                "max_delay_hours")
    )
