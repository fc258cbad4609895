"""Texts are split into tokens once, and tokens are not copied into the rows made from them."""

import math

import pytest
from pyspark.sql import functions as F

from wirebayes.functions.text import tokens
from wirebayes.operators import features
from wirebayes.operators import naive_bayes as nb
from wirebayes.plans.experiments import under_each_list


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def documents(spark, tmp_path):
    rows = [(1, "The bank, the U.S. bank."), (2, None), (3, "the")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    return spark.read.parquet(f"{tmp_path}/texts").select("doc_id", tokens("text").alias("tokens"))


def test_terms_do_not_carry_the_tokens(spark, tmp_path):
    counts = features.term_counts(documents(spark, tmp_path), with_length=True)
    assert {tuple(r) for r in counts.collect()} == {(1, 5, "the", 2), (1, 5, "bank", 2), (1, 5, "us", 1), (3, 1, "the", 1)}
    assert "size(tokens" not in plan_of(counts.select("doc_id", "term", F.col("n") / F.col("len"))).split("Generate")[0]


def test_weighted_terms_stay_with_their_document(spark, tmp_path):
    """The IDF table comes to the terms; they are neither stored nor moved by term."""
    weights = features.tf_idf(documents(spark, tmp_path))
    assert {(r.doc_id, r.term): r.tfidf for r in weights.collect()} == pytest.approx({
        (1, "the"): 2 / 5 * math.log(3 / 2), (1, "bank"): 2 / 5 * math.log(3), (1, "us"): math.log(3) / 5, (3, "the"): math.log(3 / 2)
    })
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "InMemoryTableScan" not in plan and "hashpartitioning(term" not in plan


def test_each_text_is_split_once_for_all_stop_lists(spark, tmp_path):
    kept = under_each_list(documents(spark, tmp_path), {"none": [], "short": ["the"], "long": ["bank", "the"]})
    assert {(r.doc_id, r.variant): r.tokens for r in kept.collect()} == {
        (1, "none"): ["the", "bank", "the", "us", "bank"], (1, "short"): ["bank", "us", "bank"], (1, "long"): ["us"],
        (2, "none"): [], (2, "short"): [], (2, "long"): [],
        (3, "none"): ["the"], (3, "short"): [], (3, "long"): [],
    }
    assert plan_of(kept).count("regexp_extract_all") == 1


def test_terms_to_score_are_counted_within_their_document(spark, tmp_path):
    terms = nb.doc_terms(documents(spark, tmp_path))
    assert {tuple(r) for r in terms.collect()} == {
        (1, 5, "the", 2), (1, 5, "bank", 2), (1, 5, "us", 1), (2, 0, None, 0), (3, 1, "the", 1)
    }
    assert "Aggregate" not in plan_of(terms)


def test_scores_of_more_classes_than_share_a_row(spark):
    """Class k has the term "a" k times and "b" once."""
    n = 2 * nb.LANES + 3
    examples = spark.createDataFrame([(f"{k:03}", ["a"] * k + ["b"]) for k in range(n)], "label string, tokens array<string>")
    docs = spark.createDataFrame([(1, ["a", "b", "a", "z"]), (2, [])], "doc_id long, tokens array<string>")
    scores = {(r.doc_id, r.label): r.score for r in nb.score_documents(nb.fit(examples), docs).collect()}
    assert len(scores) == 2 * n
    for k in range(n):
        expected = 2 * math.log(k + 1) + math.log(2) - 4 * math.log(k + 1 + 2) - math.log(n)
        assert scores[1, f"{k:03}"] == pytest.approx(expected)
        assert scores[2, f"{k:03}"] == pytest.approx(-math.log(n))
