"""Streams over folders of part files, in several micro-batches, in any order and after a stop."""

import os
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from wirebayes.plans import articles, labels, topic_model, topic_runs
from wirebayes.plans.corpus import TopicCorpus
from wirebayes.session import scratch_path
from wirebayes.sources.tables import ARTICLES_SCHEMA
from wirebayes.streaming import feeds, jobs

ORDER = {"articles": "received_at", "article_topics": "updated_at", "submissions": "submitted_at"}
PARTS = 4


def write_parts(source, folder, name, newest_first, parts=range(PARTS)):
    """Store a table as a folder of part files that arrive oldest or newest first."""
    table = pq.read_table(f"{source}/{name}.parquet").sort_by(ORDER[name])
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    size = -(-len(table) // PARTS)
    for i in parts:
        path = f"{folder}/{name}.parquet/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        arrival = 1_700_000_000 + 60 * (PARTS - i if newest_first else i)
        os.utime(path, (arrival, arrival))


@pytest.fixture(scope="module", params=["oldest first", "newest first"])
def parts_dir(request, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    for name in ORDER:
        write_parts(f"{data_root}/odd", folder, name, request.param == "newest first")
    shutil.copy(f"{data_root}/odd/stop_words.parquet", folder)
    return str(folder)


def same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def batch_feed_volume(spark, data_dir):
    lines = jobs.kept_lines(TopicCorpus(spark, data_dir).articles)
    hour = F.date_trunc("hour", "published_at").alias("window_start")
    return lines.groupBy(hour, "feed").agg(F.count_distinct("doc_id"), F.count_distinct("batch", "line_no"))


def batch_daily_terms(spark, data_dir):
    corpus = TopicCorpus(spark, data_dir)
    lines = jobs.kept_lines(corpus.articles).dropDuplicates(["batch", "line_no"])
    words = F.explode(jobs.remove_terms(jobs.tokens("text"), corpus.stop_terms(None))).alias("term")
    return lines.select(F.to_date("published_at").alias("day"), words).groupBy("day", "term").count()


def test_ingest(spark, parts_dir):
    table = jobs.run_table_stream(spark, parts_dir, "articles", scratch_path(spark, "s"), files_per_trigger=1)
    assert len(table.batches()) == PARTS
    current = jobs.with_version_counts(jobs.current_articles(table.read()), table.read())
    same(current, articles.ingest_articles(spark, parts_dir))


def test_labels(spark, parts_dir):
    table = jobs.run_table_stream(spark, parts_dir, "article_topics", scratch_path(spark, "s"), files_per_trigger=1)
    same(jobs.current_topic_labels(table.read()), labels.current_topic_labels(spark, parts_dir))


def test_classification(spark, parts_dir):
    table = jobs.run_classify_stream(spark, parts_dir, scratch_path(spark, "s"), files_per_trigger=1)
    same(topic_runs.latest_predictions(table.read()).select("doc_id", "prediction"), topic_model.classify_topics(spark, parts_dir))


def test_feed_volume_and_closed_hours(spark, parts_dir):
    lines, closed = jobs.run_feed_volume(spark, parts_dir, scratch_path(spark, "s"), files_per_trigger=1)
    expected = batch_feed_volume(spark, parts_dir)
    same(jobs.feed_volume(lines.read()), expected)
    # The last emission of every closed hour is its final count.
    last = {}
    for batch in closed.batches():
        for r in closed.read(batch + 1).subtract(closed.read(batch)).collect() if batch else closed.read(1).collect():
            last[r.window_start, r.feed] = (r.n_articles, r.n_rows)
    final = {(r[0], r[1]): (r[2], r[3]) for r in expected.collect()}
    newest = TopicCorpus(spark, parts_dir).articles.agg(F.max("received_at")).first()[0]
    assert last == {k: v for k, v in final.items() if (newest - k[0]).total_seconds() >= 25 * 3600}


def test_daily_terms(spark, parts_dir):
    same(jobs.run_daily_term_counts(spark, parts_dir, scratch_path(spark, "s"), 1), batch_daily_terms(spark, parts_dir))


def test_model_counts(spark, parts_dir):
    state = jobs.run_model_count_stream(spark, parts_dir, scratch_path(spark, "s"), files_per_trigger=1)
    same(state.class_stats(), topic_model.class_stats(spark, parts_dir))


def test_stop_and_restart(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    state = scratch_path(spark, "s")
    write_parts(source, tmp_path, "articles", False, [0, 1])
    first = jobs.run_table_stream(spark, str(tmp_path), "articles", state, 1)
    files = {f: os.listdir(f.removeprefix("file:")) for f in first.batches().values()}
    write_parts(source, tmp_path, "articles", False, [2, 3])
    table = jobs.run_table_stream(spark, str(tmp_path), "articles", state, 1)
    # The second run wrote new folders only, with the rows of its own files.
    assert len(table.batches()) == 4
    assert {f: os.listdir(f.removeprefix("file:")) for f in files} == files
    same(jobs.current_articles(table.read()), TopicCorpus(spark, source).current)
    # A replayed micro-batch changes nothing.
    table.append(table.read(1), 0)
    assert len(table.batches()) == 4 and table.read().count() == jobs.BatchTable.read(table).count()


def test_test_lines_before_the_first_model(spark, data_root, tmp_path):
    source = pq.read_table(f"{data_root}/odd/articles.parquet")
    topics = pq.read_table(f"{data_root}/odd/article_topics.parquet")
    for name in ("articles", "article_topics"):
        os.makedirs(tmp_path / f"{name}.parquet")
    is_test = [s == "test" for s in source["split"].to_pylist()]
    parts = [
        ("articles", source.filter(is_test)), ("articles", source.filter([not t for t in is_test])),
        ("article_topics", topics.slice(0, 0)), ("article_topics", topics),
    ]
    for i, (name, rows) in enumerate(parts):
        path = tmp_path / f"{name}.parquet" / f"part-{i}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (1_700_000_000 + 60 * i,) * 2)
    shutil.copy(f"{data_root}/odd/stop_words.parquet", tmp_path)
    table = jobs.run_classify_with_refresh(spark, str(tmp_path), scratch_path(spark, "s"), files_per_trigger=1)
    got = topic_runs.latest_predictions(table.read()).select("doc_id", "prediction")
    same(got, topic_model.classify_topics(spark, str(tmp_path)))


def test_resumed_classification_after_a_correction(spark, data_root, tmp_path):
    source = pq.read_table(f"{data_root}/odd/articles.parquet").to_pandas()
    tests = source[source.split == "test"].drop_duplicates("doc_id").reset_index(drop=True)
    tests["batch"] = ["x_test_%06d" % (i % 6) for i in range(len(tests))]
    correction = tests.head(3).assign(batch="x_test_000099", text="oil shares market", received_at=source.received_at.max())
    rest = source[source.split == "train"]
    for name in ("article_topics", "stop_words"):
        shutil.copy(f"{data_root}/odd/{name}.parquet", tmp_path)

    def deliver(*parts):
        import pandas as pd

        rows = pd.concat(parts).astype({"published_at": "datetime64[us, UTC]", "received_at": "datetime64[us, UTC]"})
        spark.createDataFrame(rows[source.columns]).write.parquet(f"{tmp_path}/{len(parts)}/articles.parquet")
        for name in ("article_topics", "stop_words"):
            shutil.copy(tmp_path / f"{name}.parquet", tmp_path / str(len(parts)))
        return f"{tmp_path}/{len(parts)}"

    before, after = deliver(rest, tests), deliver(rest, tests, correction)
    state = scratch_path(spark, "resume")
    stopped = topic_runs.run_resumable_classification(spark, before, state, max_steps=3)
    assert 0 < stopped.count() < len(tests)
    same(topic_runs.run_resumable_classification(spark, before, state), topic_model.classify_topics(spark, before))
    same(topic_runs.run_resumable_classification(spark, after, state), topic_model.classify_topics(spark, after))


def test_several_hundred_classes(spark):
    docs = spark.range(400).selectExpr("id doc_id", "array(concat('w', id), 'common') tokens", "concat('c', id) label")
    model = topic_model.nb.fit(docs.select("label", "tokens"))
    got = topic_model.nb.predict(model, docs.select("doc_id", "tokens")).collect()
    assert len(got) == 400 and all(r.prediction == f"c{r.doc_id}" for r in got)


def batch_silences(rows, hours=12):
    """(feed, since, until) of all gaps between (feed, received_at) rows, and of feeds silent at the end."""
    times = defaultdict(set)
    for feed, at in rows:
        times[feed].add(at)
    now, gap = max(at for _, at in rows), timedelta(hours=hours)
    found = set()
    for feed, seen in times.items():
        after = sorted(seen)
        if feed is not None:
            found |= {(feed, a, b) for a, b in zip(after, after[1:]) if b - a > gap}
            found |= {(feed, after[-1], None)} if now - after[-1] > gap else set()
    return found


def test_silent_feeds(spark, parts_dir):
    table = feeds.run_silent_feeds(spark, parts_dir, scratch_path(spark, "s"), files_per_trigger=1)
    assert len(table.batches()) == PARTS
    expected = batch_silences([tuple(r) for r in TopicCorpus(spark, parts_dir).articles.select("feed", "received_at").collect()])
    assert any(until is None for _, _, until in expected) and any(until for _, _, until in expected)
    assert {tuple(r) for r in feeds.silences(table).collect()} == expected


def test_a_silence_is_reported_while_it_lasts_and_corrected_later(spark, tmp_path):
    """Deliveries are made up: feed a stops after the first hour, b goes on."""
    start = datetime(2026, 1, 1)
    state = scratch_path(spark, "s")
    seen = []

    def deliver(part, rows):
        lines = [(1, f"x_train_{part}", i, "train", feed, None, start + timedelta(hours=h), "text") for i, (feed, h) in enumerate(rows)]
        df = spark.createDataFrame(lines, ARTICLES_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/articles.parquet")
        seen.extend((feed, start + timedelta(hours=h)) for feed, h in rows)
        found = {tuple(r) for r in feeds.silences(feeds.run_silent_feeds(spark, str(tmp_path), state)).collect()}
        assert found == batch_silences(seen)
        return {(feed, (since - start).total_seconds() / 3600, until and (until - start).total_seconds() / 3600) for feed, since, until in found}

    assert deliver(0, [("a", 0), ("b", 0), ("a", 1), ("b", 12)]) == set()
    assert deliver(1, [("b", 20), (None, 30)]) == {("a", 1, None)}
    assert deliver(2, [("a", 40)]) == {("a", 1, 40), ("b", 20, None)}
    assert deliver(3, [("a", 20), ("a", 20)]) == {("a", 1, 20), ("a", 20, 40), ("b", 20, None)}
    assert deliver(4, [("a", 10), ("a", 30)]) == {("b", 20, None)}
