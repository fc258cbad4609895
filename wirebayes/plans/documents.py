"""Naive Bayes tasks on the shared ``documents`` table: language, multi-label topics,
quality and toxicity. Training documents are those with doc_id % 5 <> 0; the
rest are held out. Each public function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.functions.labels import select_label_set
from wirebayes.functions.text import drop_short, tokens
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.evaluate import verdict
from wirebayes.sources.tables import read_table

FOLDS = 5


def _is_test() -> F.Column:
    return F.col("doc_id") % FOLDS == 0


def single_label_task(docs: DataFrame, label: F.Column) -> DataFrame:
    """Train on the non-held-out documents with ``label`` as the class; predict the held-out ones.

    Returns doc_id, prediction, score, actual for every held-out document; the
    caller decides which documents take part. NULL classes are no example.
    """
    data = docs.select("doc_id", label.alias("actual"), tokens("text").alias("tokens"))
    train = data.filter(~_is_test() & F.col("actual").isNotNull()).select(F.col("actual").alias("label"), "tokens")
    model = nb.fit(train)
    test = data.filter(_is_test())
    return nb.predict(model, test.select("doc_id", "tokens")).join(test.select("doc_id", "actual"), "doc_id")


def classify_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return single_label_task(docs, F.col("lang")).select("doc_id", "prediction", "score")


def _labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return docs.join(labels, "doc_id", "left")


def _binary_task(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    docs = _labelled_documents(spark, data_dir).filter(F.col(column).isNotNull())
    out = single_label_task(docs, F.col(column).cast("string"))
    return out.select("doc_id", "prediction", "actual", (F.col("prediction") == F.col("actual")).alias("correct"))


def document_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _binary_task(spark, data_dir, "quality")


def document_toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _binary_task(spark, data_dir, "toxic")


def derived_label_line() -> F.Column:
    """Topic line of a shared document: source, a language code for non-English, quality and toxicity flags."""
    return F.concat_ws(
        ",",
        F.upper("source"),
        F.when(F.col("lang") != "en", F.concat(F.upper("lang"), F.lit("CAT"))),
        F.when(F.col("quality") == 1, F.lit("QCAT")),
        F.when(F.col("toxic") == 1, F.lit("TCAT")),
    )


def classify_document_multilabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-label topic task on documents: train per label item, predict held-out, judge."""
    docs = _labelled_documents(spark, data_dir).select(
        "doc_id", tokens("text").alias("tokens"), select_label_set(derived_label_line()).alias("labels")
    )
    train = docs.filter(~_is_test()).select(F.explode("labels").alias("label"), "tokens")
    model = nb.fit(train)
    test = docs.filter(_is_test())
    scored = nb.predict(model, test.select("doc_id", drop_short("tokens", 3).alias("tokens")))
    return scored.join(test.select("doc_id", "labels"), "doc_id").select(
        "doc_id", "prediction", verdict(F.col("prediction"), F.col("labels")).alias("verdict")
    )
