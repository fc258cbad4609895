"""Reports, outputs and experiments against plain Python over the same small tables."""

import math
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest

from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.evaluate import confusion_matrix
from wirebayes.operators.labels import EMPTY_MARKER
from wirebayes.plans import articles, experiments, labels, text_stats, topic_model, topic_reports
from wirebayes.session import scratch_path
from wirebayes.sources.lines import write_lines


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


def read_lines(spark, path):
    """The lines of the part files in name order."""
    rows = spark.read.text(path).selectExpr("value", "_metadata.file_name f", "monotonically_increasing_id() i")
    return [r.value for r in sorted(rows.collect(), key=lambda r: (r.f, r.i))]


def test_prediction_file_follows_the_articles(spark, data_dir):
    path = scratch_path(spark, "predictions")
    predicted = {r.doc_id: r.prediction for r in topic_model.classify_topics(spark, data_dir, path).collect()}
    tests = [r for r in articles.ingest_articles(spark, data_dir).collect() if r.split == "test"]
    expected = [predicted[r.doc_id] for r in sorted(tests, key=lambda r: (r.batch, r.line_no))]
    assert read_lines(spark, path) == expected
    got = sorted(topic_model.write_predictions(spark, data_dir).collect())
    assert [tuple(r) for r in got] == list(enumerate(expected))


def test_label_file_is_in_id_order(spark, data_dir):
    path = scratch_path(spark, "labels")
    rows = sorted(labels.write_label_lines(spark, data_dir, path).collect())
    assert read_lines(spark, path) == [r.label_text for r in rows]
    assert all(r.label_text == EMPTY_MARKER or all("CAT" in x for x in r.label_text.split(",")) for r in rows)


def test_delivery_is_split_into_quarantine_and_current_articles(spark, data_dir):
    folder = scratch_path(spark, "delivery")
    rejected = {(r.batch, r.line_no): r.reasons for r in articles.quarantine_articles(spark, data_dir, folder).collect()}
    lines = {(r.batch, r.line_no): r for r in spark.read.parquet(f"{data_dir}/articles.parquet").collect()}
    for key, r in lines.items():
        reasons = [name for name, broken in (
            ("null_text", r.text is None),
            ("no_letters", r.text is not None and not any(c.isascii() and c.isalpha() for c in r.text)),
            ("null_feed", r.feed is None),
            ("null_published_at", r.published_at is None),
            ("split_mismatch", not r.batch.startswith(f"x_{r.split}_")),
        ) if broken]
        assert rejected.get(key, []) == reasons
    current = spark.read.parquet(f"{folder}/current_articles")
    assert current.count() == len({r.doc_id for k, r in lines.items() if k not in rejected})


def test_label_table_merges_revisions_in_any_order(spark):
    schema = "doc_id long, label_line string, revision int, updated_at timestamp"
    old = spark.createDataFrame([(1, "CCAT", 1, None), (2, "GCAT", 1, None)], schema)
    new = spark.createDataFrame([(1, "MCAT,ECAT", 2, None), (3, None, 1, None)], schema)
    expected = {1: ["mcat", "ecat"], 2: ["gcat"], 3: []}
    for order in ([old, new], [new, old], [old, new, new, old]):
        path = scratch_path(spark, "label-table")
        for delivery, rows in enumerate(order):
            table = labels.merge_label_revisions(rows, path, delivery)
        assert {r.doc_id: r.labels for r in table.collect()} == expected
    before = labels.merge_label_revisions(old, path, 0).count()
    assert before == 3


def test_confusion_counts(spark):
    rows = [("r", 1, "a", ["a", "b"], "T"), ("r", 2, "c", ["a", "b", "a"], "F"), ("r", 3, None, ["a"], "F"),
            ("r", 4, "a", [], "S"), ("r", 5, "a", ["a"], "T")]
    df = spark.createDataFrame(rows, "run_id string, doc_id long, prediction string, gold_labels array<string>, verdict string")
    got = {(r.prediction, r.gold_label): (r.n_articles, r.n_single) for r in confusion_matrix(df).collect()}
    assert got == {("a", "a"): (2, 1), ("c", "a"): (1, 0), ("c", "b"): (1, 0), (None, "a"): (1, 1)}


def test_accuracy_by_confidence(spark, data_dir):
    margin = {r.doc_id: r for r in topic_model.prediction_margin(spark, data_dir).collect()}
    gold = {r.doc_id: r.labels for r in labels.select_labels(spark, data_dir).collect() if r.labels}
    order = sorted((i for i in margin if i in gold), key=lambda i: (round(margin[i].margin, 9), i))
    expected = Counter(10 * at // len(order) + 1 for at in range(len(order)))
    right = sum(margin[i].prediction in gold[i] for i in order)
    got = sorted(topic_reports.accuracy_by_confidence(spark, data_dir).collect())
    assert {r.level: r.n_articles for r in got} == expected
    assert sum(r.n_correct for r in got) == right
    assert all(a.min_margin <= b.min_margin for a, b in zip(got, got[1:]))
    sweep = {r.alpha: r for r in experiments.smoothing_sweep(spark, data_dir).collect()}
    assert sweep[1.0].n_true == right


def test_feed_drift_laws(spark, data_dir):
    cells = defaultdict(list)
    for r in topic_reports.feed_drift(spark, data_dir).collect():
        cells[r.feed, r.month].append(r)
    assert cells
    for rows in cells.values():
        assert sum(r.predicted_share for r in rows) == pytest.approx(1)
        if rows[0].labelled_share is not None:
            assert sum(r.labelled_share for r in rows) == pytest.approx(1)
            shift = sum(abs(r.predicted_share - r.labelled_share) for r in rows) / 2
            assert all(r.mix_shift == pytest.approx(shift) for r in rows)


def test_suspects_are_the_wrong_predictions_of_each_fold(spark, data_dir):
    wrong = Counter(r.doc_id % 5 for r in experiments.suspect_labels(spark, data_dir).collect())
    folds = experiments.cross_validated_accuracy(spark, data_dir).collect()
    assert {r.fold: r.n_articles - r.n_correct for r in folds} == {f: wrong[f] for f in range(5)}
    assert all(r.gap is None or r.gap >= 0 for r in experiments.suspect_labels(spark, data_dir).collect())


def test_subtopics_belong_to_the_topic(spark, data_dir):
    got = topic_reports.classify_subtopics(spark, data_dir).collect()
    assert {(r.doc_id, r.topic) for r in got} == {tuple(r) for r in topic_model.classify_topics(spark, data_dir).collect()}
    assert all(r.subtopic is None or r.subtopic.strip()[0].lower() == r.topic.strip()[0] for r in got)
    assert any(r.subtopic for r in got)


def test_trending_terms(spark, data_dir):
    dates = {r.doc_id: r.published_at for r in articles.ingest_articles(spark, data_dir).collect()}
    weeks = defaultdict(Counter)
    for r in text_stats.remove_stop_words(spark, data_dir).collect():
        if dates[r.doc_id] is not None:
            day = dates[r.doc_id].astimezone(timezone.utc).date()
            weeks[day - timedelta(days=day.weekday())].update(r.tokens)
    vocabulary = len(set().union(*weeks.values()))
    before, expected = Counter(), {}
    for week in sorted(weeks):
        now = weeks[week]
        if before:
            t, t_before = sum(now.values()), sum(before.values())
            gain = {w: n * math.log((n + 1) / (t + vocabulary) * (t_before + vocabulary) / (before[w] + 1)) for w, n in now.items()}
            top = sorted(gain, key=lambda w: (-round(gain[w], 9), w))[:20]
            expected.update({(week, i): (w, now[w], before[w]) for i, w in enumerate(top, 1)})
        before += now
    assert {(r.week, r["rank"]): (r.term, r.n, r.n_before) for r in text_stats.trending_terms(spark, data_dir).collect()} == expected


def test_terms_that_explain_a_prediction(spark, data_dir):
    margin = {r.doc_id: r.margin for r in topic_model.prediction_margin(spark, data_dir).collect()}
    by_doc = defaultdict(list)
    for r in topic_model.explain_prediction(spark, data_dir).orderBy("doc_id", "rank").collect():
        by_doc[r.doc_id].append(r.contribution)
    assert by_doc
    assert all(1 <= len(c) <= 5 and c == sorted(c, reverse=True) for c in by_doc.values())
    assert any(margin[d] > 0 for d in by_doc)


def test_a_second_run_replaces_the_prediction_file(spark):
    path = scratch_path(spark, "replaced")
    for value in ("old", "new"):
        write_lines(spark.createDataFrame([(i, f"{value} {i}") for i in range(5)], "i long, line string"), "line", ["i"], path)
    assert read_lines(spark, path) == [f"new {i}" for i in range(5)]


#: Made-up word counts of two classes. Both words tell the classes apart equally well: 3 / 1 = 9 / 3.
TIED = {"one": {"low": 8, "high": 2}, "two": {"low": 2, "high": 0}}


def tied_model(spark):
    rows = [(label, term, n) for label, terms in TIED.items() for term, n in terms.items() if n]
    rows += [(label, None, 1) for label in TIED]
    return nb.fit_from_counts(spark.createDataFrame(rows, "label string, term string, n long"))


def test_equal_contributions_are_ranked_by_term(spark):
    docs = spark.createDataFrame([(1, ["low", "high"])], "doc_id long, tokens array<string>")
    got = nb.explain_prediction(tied_model(spark), docs).orderBy("rank").collect()
    assert got[0].contribution == pytest.approx(got[1].contribution, abs=1e-12)
    assert [r.term for r in got] == ["high", "low"]


def test_first_letter_of_a_topic(spark):
    df = spark.createDataFrame([(" gcat",), ("G12",), ("\tgcat",), ("",)], "code string")
    assert [r[0] for r in df.select(topic_reports.initial("code")).collect()] == ["g", "g", "g", ""]
