"""Job-level laws: arrival order does not change results, sketches stay within their bounds, exact top-k
searches equal brute force."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import normalized
from wirebayes.operators import features
from wirebayes.plans import articles, text_stats, topic_model, topic_runs
from wirebayes.plans.corpus import TopicCorpus
from wirebayes.session import scratch_path
from wirebayes.sources.lines import read_numbered_lines, write_lines


@pytest.fixture(scope="module", params=["odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_incremental_counts_any_order(spark, data_dir):
    expected = topic_model.class_term_counts(spark, data_dir)
    forward = topic_runs.replay_arrivals(spark, data_dir, scratch_path(spark, "inc-f"))
    backward = topic_runs.replay_arrivals(spark, data_dir, scratch_path(spark, "inc-b"), reverse=True)
    same(forward.term_counts(), expected)
    same(backward.term_counts(), expected)


def test_texts_are_split_once_for_all_updates(spark, tmp_path, monkeypatch):
    """Three months of arrivals: an article, its correction and a later relabelling, all made up."""
    lines = [(1, "b1", 0, "train", "2024-01-05", "gold gold"), (2, "b1", 1, "train", "2024-01-05", "oil"), (1, "b2", 0, "train", "2024-02-05", "gold")]
    spark.createDataFrame(lines, "doc_id long, batch string, line_no long, split string, received_at string, text string").withColumn(
        "received_at", F.col("received_at").cast("timestamp")
    ).write.parquet(f"{tmp_path}/articles.parquet")
    topics = [(1, "aCAT", 1, "2024-01-06"), (2, "aCAT", 1, "2024-01-06"), (2, "bCAT", 2, "2024-03-06")]
    spark.createDataFrame(topics, "doc_id long, label_line string, revision int, updated_at string").withColumn(
        "updated_at", F.col("updated_at").cast("timestamp")
    ).write.parquet(f"{tmp_path}/article_topics.parquet")
    spark.createDataFrame([("the", "english")], "term string, list_name string").write.parquet(f"{tmp_path}/stop_words.parquet")
    split, split_texts = [], topic_runs.mu.article_versions
    monkeypatch.setattr(topic_runs.mu, "article_versions", lambda *a: split.append(a) or split_texts(*a))
    state = topic_runs.replay_arrivals(spark, str(tmp_path), scratch_path(spark, "inc-once"))
    assert {tuple(r) for r in state.term_counts().collect()} == {("acat", "gold", 1), ("bcat", "oil", 1)}
    assert len(state.articles.batches()) == 3 and len(split) == 1


def test_numbered_lines_round_trip(spark, data_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        path = scratch_path(spark, "lines")
        lines = articles.article_lines(spark, data_dir)
        write_lines(lines, "text", [F.col("batch"), F.col("line_no")], path)
        got = read_numbered_lines(spark, path)
        assert got.rdd.getNumPartitions() >= 1
        strip = F.regexp_replace("text", "^[ \\t\\r]+|[ \\t\\r]+$", "")
        ordered = lines.select(F.row_number().over(Window.orderBy("batch", "line_no")).alias("i"), strip.alias("v"))
        expected = ordered.select((F.col("i") - 1).alias("line_no"), F.col("v").alias("value"))
        same(got, expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sketches_within_bounds(spark, data_dir):
    toks = TopicCorpus(spark, data_dir).tokens(extra_columns=["feed"])
    exact_v = toks.select(F.explode("tokens")).distinct().count()
    est = text_stats.approx_vocabulary_size(spark, data_dir).first().estimate
    assert abs(est - exact_v) <= 0.02 * exact_v
    exact = {r.feed: r.v for r in toks.select("feed", F.explode("tokens").alias("t")).groupBy("feed").agg(
        F.count_distinct("t").alias("v")).collect()}
    for r in text_stats.approx_distinct_terms_per_feed(spark, data_dir).collect():
        assert abs(r.estimate - exact.get(r.feed, 0)) <= 0.05 * exact.get(r.feed, 0)


def test_model_laws(spark, data_dir):
    priors = topic_model.class_priors(spark, data_dir).agg(F.sum("prior")).first()[0]
    assert priors == pytest.approx(1.0)
    likes = topic_model.term_likelihoods(spark, data_dir).groupBy("label").agg(F.sum("prob").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in likes)
    margin = topic_model.prediction_margin(spark, data_dir)
    assert margin.filter(F.col("margin") < 0).count() == 0
    same(margin.select("doc_id", "prediction"), topic_model.classify_topics(spark, data_dir))


@pytest.mark.parametrize("count", [features.term_counts, features.term_frequency])
def test_terms_are_counted_within_each_article(spark, capsys, count):
    """No table of all articles' terms is built in memory."""
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, [])], "doc_id long, tokens array<string>")
    counted = count(docs)
    assert {r.term for r in counted.collect() if r.doc_id == 1} == {"a", "b"}
    counted.explain()
    assert "Aggregate" not in capsys.readouterr().out
