"""Declared schemas of the corpus tables and a reader that applies them.

Reading with a declared schema means a file with a missing or retyped column
fails at read time instead of silently changing results, and Spark never has to
infer anything. Column pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTICLES_SCHEMA = StructType(
    [
        StructField("doc_id", LongType(), False),
        StructField("batch", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("split", StringType(), False),
        StructField("feed", StringType(), True),
        StructField("published_at", TimestampType(), True),
        StructField("received_at", TimestampType(), False),
        StructField("text", StringType(), True),
    ]
)

ARTICLE_TOPICS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType(), False),
        StructField("label_line", StringType(), True),
        StructField("revision", IntegerType(), False),
        StructField("updated_at", TimestampType(), False),
    ]
)

SUBMISSIONS_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("doc_id", LongType(), False),
        StructField("prediction", StringType(), True),
        StructField("submitted_at", TimestampType(), False),
    ]
)

STOP_WORDS_SCHEMA = StructType(
    [
        StructField("term", StringType(), False),
        StructField("list_name", StringType(), False),
    ]
)

DOCUMENTS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType(), False),
        StructField("text", StringType(), True),
        StructField("lang", StringType(), True),
        StructField("source", StringType(), True),
        StructField("n_chars", LongType(), True),
    ]
)

LABELS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType(), False),
        StructField("quality", IntegerType(), True),
        StructField("toxic", IntegerType(), True),
    ]
)

BENCHMARK_SCHEMA = StructType([StructField("item_id", LongType(), False), StructField("text", StringType(), True)])

SEARCHES_SCHEMA = StructType([StructField("search_id", LongType(), False), StructField("query", StringType(), True)])

SCHEMAS = {
    "articles": ARTICLES_SCHEMA,
    "reprints": ARTICLES_SCHEMA,
    "article_topics": ARTICLE_TOPICS_SCHEMA,
    "topic_reviews": ARTICLE_TOPICS_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "searches": SEARCHES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Declared non-null columns are read as nullable (parquet readers do not
    enforce nullability); validation lives in the operators that need it.
    """
    schema = SCHEMAS[name]
    nullable = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(nullable).parquet(table_path(data_dir, name))
