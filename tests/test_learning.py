"""Learning beyond the plain model, against plain Python over the same articles."""

import math
from collections import Counter, defaultdict

import pytest

from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.label_sets import predict_label_sets
from wirebayes.plans import labels, topic_model, topic_reports
from wirebayes.plans.corpus import TopicCorpus


class Model:
    """Weighted add-one Naive Bayes over (label, tokens, weight)."""

    def __init__(self, examples, vocabulary):
        self.docs, self.counts, self.v = Counter(), defaultdict(Counter), vocabulary
        for label, words, weight in examples:
            self.docs[label] += weight
            for w, n in Counter(words).items():
                self.counts[label][w] += weight * n

    def scores(self, words):
        total = sum(self.docs.values())
        return {
            c: math.log(n / total) + sum(math.log((self.counts[c][w] + 1) / (self.tokens[c] + self.v)) for w in words)
            for c, n in self.docs.items()
        }

    @property
    def tokens(self):
        if not hasattr(self, "_tokens"):
            self._tokens = {c: sum(t.values()) for c, t in self.counts.items()} | {c: 0 for c in self.docs if c not in self.counts}
        return self._tokens

    def posteriors(self, words):
        s = self.scores(words)
        top = max(s.values())
        total = sum(math.exp(x - top) for x in s.values())
        return {c: math.exp(x - top) / total for c, x in s.items()}


def brute_semi_supervised(examples, unlabelled):
    v = len({w for _, words in examples for w in words} | {w for words in unlabelled for w in words})
    known = [(c, words, 1) for c, words in examples]
    model, before = Model(known, v), None
    while True:
        now = [model.posteriors(words) for words in unlabelled]
        model = Model(known + [(c, words, p) for words, post in zip(unlabelled, now) for c, p in post.items()], v)
        if not now or before and max(abs(a[c] - b[c]) for a, b in zip(now, before) for c in a) <= 1e-6:
            return model
        before = now


def check(got, model, tests):
    for r in got:
        scores = model.scores(tests[r.doc_id])
        best = max(scores.values())
        assert r.prediction == min(c for c, s in scores.items() if abs(s - best) < 1e-6)
        assert r.score == pytest.approx(best, abs=1e-5)
    assert {r.doc_id for r in got} == set(tests)


def test_unlabelled_documents_move_the_model(spark):
    """Word counts are made up: "c" and "d" occur only without labels, each beside one class."""
    examples = [("x", ["a", "a", "b"]), ("y", ["b", "e"]), ("y", [])]
    unlabelled = [["a", "c", "c"], ["e", "d", "b"], ["c", "a"], [], ["d", "e", "e", "c"]]
    model = nb.fit_semi_supervised(
        spark.createDataFrame(examples, "label string, tokens array<string>"),
        spark.createDataFrame(list(enumerate(unlabelled)), "doc_id long, tokens array<string>"),
    )
    tests = dict(enumerate([["c"], ["d"], [], ["z", "c", "d"]]))
    got = nb.predict(model, spark.createDataFrame(list(tests.items()), "doc_id long, tokens array<string>")).collect()
    check(got, brute_semi_supervised(examples, unlabelled), tests)
    assert got[0].prediction is not None and {r.prediction for r in got if r.doc_id in (0, 1)} == {"x", "y"}


def test_without_unlabelled_documents_nothing_changes(spark):
    examples = spark.createDataFrame([("x", ["a", "b"]), ("y", ["b"])], "label string, tokens array<string>")
    none = spark.createDataFrame([], "doc_id long, tokens array<string>")
    tests = spark.createDataFrame([(1, ["a"]), (2, ["b", "q"])], "doc_id long, tokens array<string>")
    plain, both = (nb.predict(m, tests).collect() for m in (nb.fit(examples), nb.fit_semi_supervised(examples, none)))
    assert sorted(plain) == sorted(both)


def test_semi_supervised_topics_of_a_whole_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    corpus = TopicCorpus(spark, data_dir)
    examples = [(r.label, r.tokens) for r in topic_model.attach_labels(spark, data_dir).collect()]
    labelled = {r.doc_id for r in corpus.labels.collect() if r.labels}
    unlabelled = [r.tokens for r in corpus.train_tokens().collect() if r.doc_id not in labelled]
    tests = {r.doc_id: r.tokens for r in corpus.test_tokens().collect()}
    assert unlabelled
    check(topic_model.semi_supervised_topics(spark, data_dir).collect(), brute_semi_supervised(examples, unlabelled), tests)


def mean_tempered(rows, b):
    return sum(1 / (1 + sum(math.exp(b * x) for x in others)) for _, others in rows) / len(rows)


def brute_exponent(rows):
    """Halve the range of exponents until it is a point; None if no exponent or every one fits."""
    accuracy = sum(ok for ok, _ in rows) / len(rows)
    low, high = 0.0, 1e6
    if not mean_tempered(rows, low) <= accuracy + 1e-12 or mean_tempered(rows, high) <= accuracy:
        return None
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if mean_tempered(rows, middle) < accuracy else (low, middle)
    return high


def check_calibration(got, by_level):
    by_level = by_level | {0: [r for rows in by_level.values() for r in rows]}
    overall = brute_exponent(by_level[0])
    assert [r.level for r in got] == sorted(by_level)
    for r in got:
        rows = by_level[r.level]
        assert (r.n_articles, r.accuracy) == (len(rows), pytest.approx(sum(ok for ok, _ in rows) / len(rows)))
        assert r.mean_posterior == pytest.approx(mean_tempered(rows, 1))
        expected = brute_exponent(rows)
        assert r.exponent == (None if expected is None else pytest.approx(expected, rel=1e-6, abs=1e-9))
        assert r.tempered_posterior == (None if overall is None else pytest.approx(mean_tempered(rows, overall), abs=1e-7))
    return {r.level: r.exponent for r in got}


def test_calibration_equals_halving(spark):
    """Log scores are made up: level 1 is overconfident, 2 underconfident, 3 always right, 4 worse than guessing."""
    levels = {
        1: [(i % 3 > 0, [-5.0 - i, -9.0]) for i in range(30)],
        2: [(i % 10 > 0, [-0.1 * i - 0.2, -1.0]) for i in range(30)],
        3: [(True, [-3.0, -4.0])] * 4,
        4: [(i == 0, [-1.0, -2.0]) for i in range(5)],
        5: [(i % 2 == 0, [0.0, -60.0 - i]) for i in range(6)],
    }
    rows = [(k, *r) for k, level in levels.items() for r in level]
    found = check_calibration(
        sorted(topic_reports.calibrate(spark.createDataFrame(rows, "level int, correct boolean, others array<double>")).collect()), levels
    )
    assert found[1] < 1 < found[2] and found[3] is found[4] is found[5] is None


def test_calibration_of_a_whole_table(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = defaultdict(dict)
    for r in topic_model.score_documents(spark, data_dir).collect():
        scores[r.doc_id][r.label] = r.score
    margin = {r.doc_id: r for r in topic_model.prediction_margin(spark, data_dir).collect()}
    gold = {r.doc_id: r.labels for r in labels.select_labels(spark, data_dir).collect() if r.labels}
    order = sorted((i for i in margin if i in gold), key=lambda i: (round(margin[i].margin, 9), i))
    by_level = defaultdict(list)
    for at, i in enumerate(order):
        best = margin[i].prediction
        others = [s - scores[i][best] for label, s in scores[i].items() if label != best]
        by_level[10 * at // len(order) + 1].append((best in gold[i], others))
    check_calibration(sorted(topic_reports.prediction_calibration(spark, data_dir).collect()), dict(by_level))


def brute_label_sets(training, tests):
    """``training``: (set of labels, tokens). One pair of models per label, scored token by token."""
    v = len({w for _, words in training for w in words})
    found = {}
    for i, words in tests.items():
        gaps = {}
        for label in set().union(*(s for s, _ in training)):
            score = {}
            for side in (True, False):
                docs = [t for s, t in training if (label in s) == side]
                n, counts = len(docs), Counter(w for t in docs for w in t)
                if n:
                    score[side] = math.log(n / len(training)) + sum(math.log((counts[w] + 1) / (counts.total() + v)) for w in words)
            gaps[label] = score[True] - score[False] if len(score) == 2 else None
        given = {c: g for c, g in gaps.items() if g is None or round(g, 9) > 0}
        nearest = min(gaps, key=lambda c: (-round(gaps[c] or 0, 9), c))
        found.update({(i, c): g for c, g in (given or {nearest: gaps[nearest]}).items()})
    return found


def test_label_sets(spark):
    """Word counts are made up. In the second table every document has label x."""
    tests = {1: ["a", "a"], 2: ["b", "c"], 3: [], 4: ["new", "a", "c"]}
    docs = spark.createDataFrame(list(tests.items()), "doc_id long, tokens array<string>")
    one = [({"x"}, ["a", "a", "b"]), ({"x", "y"}, ["a", "c"]), ({"z"}, ["b", "b", "c"]), ({"y"}, []), ({"z"}, ["d"])]
    for training in (one, [(s | {"x"}, t) for s, t in one]):
        df = spark.createDataFrame([(sorted(s) * 2, t) for s, t in training], "labels array<string>, tokens array<string>")
        got = {(r.doc_id, r.label): r.gap for r in predict_label_sets(df, docs).collect()}
        expected = brute_label_sets(training, tests)
        assert got == {k: None if g is None else pytest.approx(g) for k, g in expected.items()}


def test_topic_sets_of_a_whole_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    corpus = TopicCorpus(spark, data_dir)
    gold = {r.doc_id: set(r.labels) for r in corpus.labels.collect() if r.labels}
    training = [(gold[r.doc_id], r.tokens) for r in corpus.train_tokens().collect() if r.doc_id in gold]
    tests = {r.doc_id: r.tokens for r in corpus.test_tokens().collect()}
    some = dict(sorted(tests.items())[:25])
    got = topic_model.predict_topic_sets(spark, data_dir).collect()
    assert {r.doc_id for r in got} == set(tests)
    expected = brute_label_sets(training, some)
    assert {(r.doc_id, r.label): r.gap for r in got if r.doc_id in some} == {k: pytest.approx(g, abs=1e-6) for k, g in expected.items()}


def test_expected_counts_of_all_classes_come_from_one_row_per_term(spark):
    labels = [f"{k:03}" for k in range(nb.LANES + 2)]
    posteriors = spark.createDataFrame(
        [(d, [(c, (k + d) / 100) for k, c in enumerate(labels)]) for d in (1, 2)],
        "doc_id long, posteriors array<struct<label: string, posterior: double>>",
    )
    terms = spark.createDataFrame([(1, 3, "a", 3), (2, 2, "a", 1), (2, 2, "b", 1), (3, 0, None, 0)], "doc_id long, len int, term string, m long")
    got = {(r.label, r.term): r.n for r in nb.expected_counts(terms, posteriors).collect()}
    expected = {(c, "a"): (3 * (k + 1) + k + 2) / 100 for k, c in enumerate(labels)}
    assert got == pytest.approx(expected | {(c, "b"): (k + 2) / 100 for k, c in enumerate(labels)})
