"""The topic model on plain text files whose lines belong together by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.functions.labels import select_label_set
from wirebayes.functions.text import ascii_lower, drop_short, remove_terms, tokens
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.evaluate import verdict
from wirebayes.plans.corpus import MIN_TEST_TOKEN_LEN
from wirebayes.session import save_table
from wirebayes.sources.lines import read_numbered_lines, write_lines


def read_pair(spark: SparkSession, text_path: str, label_path: str, strip_labels: bool) -> DataFrame:
    """line_no, text, label_line of two files; raises ValueError when they differ in line count."""
    texts = read_numbered_lines(spark, text_path).withColumnRenamed("value", "text")
    labels = read_numbered_lines(spark, label_path, strip=strip_labels).withColumnRenamed("value", "label_line")
    n_texts, n_labels = texts.count(), labels.count()
    if n_texts != n_labels:
        raise ValueError(f"{text_path} has {n_texts} lines, {label_path} has {n_labels}")
    return texts.join(labels, "line_no")


def classify_files(
    spark: SparkSession, train_text: str, train_labels: str, test_text: str, test_labels: str,
    stop_terms: list[str], out_path: str,
) -> DataFrame:
    """Train on one pair of files, predict and judge another: line_no, prediction, verdict.

    The predictions are also written to ``out_path``, one lower-case line per test line.
    """
    train = read_pair(spark, train_text, train_labels, strip_labels=True)
    clean = remove_terms(tokens("text"), stop_terms)
    model = nb.fit(train.select(F.explode(select_label_set("label_line")).alias("label"), clean.alias("tokens")))
    test = read_pair(spark, test_text, test_labels, strip_labels=False)
    docs = test.select(F.col("line_no").alias("doc_id"), drop_short(clean, MIN_TEST_TOKEN_LEN).alias("tokens"))
    predicted = nb.predict(model, docs).select(F.col("doc_id").alias("line_no"), "prediction")
    judged = predicted.join(test, "line_no").select(
        "line_no", "prediction", verdict(F.col("prediction"), select_label_set("label_line")).alias("verdict")
    )
    judged = save_table(judged, "judged-lines")
    lines = judged.select("line_no", ascii_lower(F.col("prediction")).alias("line"))
    write_lines(lines, "line", [F.col("line_no")], out_path)
    return judged
