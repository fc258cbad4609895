"""Text, label and evaluation queries recomputed in plain Python from the tables."""

import math
import re
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from wirebayes.plans import documents, experiments, labels, text_stats, topic_model

TABLES = ("articles", "article_topics", "submissions", "stop_words")


class Corpus:
    """The tables as Python rows, with the views that the queries share."""

    def __init__(self, spark, folder):
        self.articles, self.topics, self.submissions, stop_words = (
            spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in TABLES
        )
        self.current = {}
        for r in sorted(self.articles, key=lambda r: (r.received_at, r.batch, r.line_no)):
            self.current[r.doc_id] = r
        self.revisions = defaultdict(dict)
        for r in self.topics:
            self.revisions[r.doc_id][r.revision] = r
        self.labels = {i: self.label_set(rows[max(rows)].label_line) for i, rows in self.revisions.items()}
        self.stop = {r.term.strip(" \t") for r in stop_words} - {""}
        self.tokens = {i: self.split(r.text) for i, r in self.current.items()}
        self.clean = {i: [t for t in ts if t not in self.stop] for i, ts in self.tokens.items()}
        self.examples = [
            (i, label) for i, r in self.current.items() if r.split == "train" for label in self.labels.get(i, [])
        ]
        self.counts = defaultdict(Counter)
        for i, label in self.examples:
            self.counts[label].update(self.clean[i])

    @staticmethod
    def lower(text):
        return "".join(c.lower() if c.isascii() else c for c in text)

    def label_set(self, line):
        return [self.lower(x) for x in (line or "").split(",") if "CAT" in x]

    def split(self, text):
        text = re.sub("[.;:?!']", "", self.lower(text or ""))
        return re.findall("[a-z]+", re.sub("&quot|&amp", " ", text))

    def month(self, i):
        at = self.current[i].published_at if i in self.current else None
        return at and at.astimezone(timezone.utc).date().replace(day=1)

    def chosen(self):
        """{(run_id, doc_id): row}: the latest submission, ties to the smallest prediction, NULL last."""
        order = lambda r: (-r.submitted_at.timestamp(), r.prediction is None, r.prediction or "")
        return {(r.run_id, r.doc_id): r for r in sorted(self.submissions, key=order, reverse=True)}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def corpus(spark, folder):
    return Corpus(spark, folder)


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_tokens_and_stop_words(spark, folder, corpus):
    assert {r.term for r in text_stats.read_stop_word_list(spark, folder).collect()} == corpus.stop
    assert {r.doc_id: r.tokens for r in text_stats.tokenize(spark, folder).collect()} == corpus.tokens
    assert {r.doc_id: r.tokens for r in text_stats.remove_stop_words(spark, folder).collect()} == corpus.clean
    long = {i: [t for t in ts if len(t) >= 3] for i, ts in corpus.tokens.items()}
    assert {r.doc_id: r.tokens for r in text_stats.drop_short_tokens(spark, folder).collect()} == long
    for r in text_stats.normalize_text(spark, folder).collect():
        assert re.fullmatch("[a-z ]*", r.clean_text) and "  " not in r.clean_text
        assert r.clean_text.split() == corpus.tokens[r.doc_id]


def test_label_queries(spark, folder, corpus):
    assert {r.doc_id: r.labels for r in labels.select_labels(spark, folder).collect()} == corpus.labels
    items = Counter((i, x) for i, xs in corpus.labels.items() for x in xs)
    assert Counter(map(tuple, labels.explode_labels(spark, folder).collect())) == items
    outer = items + Counter((i, None) for i, xs in corpus.labels.items() if not xs)
    assert Counter(map(tuple, labels.explode_labels_outer(spark, folder).collect())) == outer
    changed = {}
    for i, rows in corpus.revisions.items():
        old, new = rows[min(rows)], rows[max(rows)]
        if len(rows) > 1 and corpus.label_set(old.label_line) != corpus.label_set(new.label_line):
            changed[i] = (corpus.label_set(old.label_line), corpus.label_set(new.label_line), old.revision, new.revision, new.updated_at)
    assert {r[0]: tuple(r)[1:] for r in labels.topic_label_changes(spark, folder).collect()} == changed


def shares(corpus, group):
    """{(group, label): (articles, share)} of labelled articles; groups that are False are left out."""
    n, total = Counter(), Counter()
    for i in corpus.current:
        if corpus.labels.get(i) and group(i) is not False:
            total[group(i)] += 1
            n.update((group(i), x) for x in set(corpus.labels[i]))
    return {k: (v, round(v / total[k[0]], 12)) for k, v in n.items()}


def test_label_shares(spark, folder, corpus):
    got = {(r.feed, r.label): (r.n_articles, round(r.share, 12)) for r in labels.feed_class_profile(spark, folder).collect()}
    assert got == shares(corpus, lambda i: corpus.current[i].feed)
    got = {(r.month, r.label): (r.n_articles, round(r.share, 12)) for r in labels.class_share_by_month(spark, folder).collect()}
    assert got == shares(corpus, lambda i: corpus.month(i) or False)


def test_training_examples(spark, folder, corpus):
    got = Counter((r.doc_id, r.label, tuple(r.tokens)) for r in topic_model.attach_labels(spark, folder).collect())
    assert got == Counter((i, label, tuple(corpus.clean[i])) for i, label in corpus.examples)
    n, stop = Counter(), Counter()
    for i, label in corpus.examples:
        n[label] += len(corpus.tokens[i])
        stop[label] += len(corpus.tokens[i]) - len(corpus.clean[i])
    for r in topic_model.stop_word_coverage(spark, folder).collect():
        assert (r.n_tokens, r.n_stop) == (n[r.label], stop[r.label]) and close(r.share, r.n_stop / r.n_tokens)


def test_terms_of_classes(spark, folder, corpus):
    got = {(r.label, r["rank"]): (r.term, r.n) for r in topic_model.class_top_terms(spark, folder).collect()}
    expected = {}
    for label, counts in corpus.counts.items():
        for i, (n, term) in enumerate(sorted((-n, t) for t, n in counts.items())[:20], 1):
            expected[label, i] = term, -n
    assert got == expected
    size = {label: sum(c.values()) for label, c in corpus.counts.items()}
    everything = sum(corpus.counts.values(), Counter())
    v = len(everything)
    for label, counts in list(corpus.counts.items())[:2]:
        rest = sum(size.values()) - size[label]
        weight = {t: math.log((n + 1) / (size[label] + v) * (rest + v) / (everything[t] - n + 1)) for t, n in counts.items()}
        rows = [r for r in topic_model.discriminative_terms(spark, folder).filter(f"label = '{label}'").collect()]
        best = sorted(weight.values(), reverse=True)[:20]
        assert [r.weight for r in sorted(rows, key=lambda r: r["rank"])] == pytest.approx(best)
        assert all(close(r.weight, weight[r.term]) and r.n == counts[r.term] for r in rows)


def test_count_vectors(spark, folder, corpus):
    ids = {t: i for i, t in enumerate(sorted({t for c in corpus.counts.values() for t in c}))}
    expected = {
        i: dict(Counter(ids[t] for t in corpus.clean[i] if t in ids)) for i, r in corpus.current.items() if r.split == "test"
    }
    assert {r.doc_id: r.vector for r in topic_model.count_vectors(spark, folder).collect()} == expected


def test_term_statistics(spark, folder, corpus):
    df = Counter(t for ts in corpus.clean.values() for t in set(ts))
    weight = {
        i: {t: n / len(ts) * math.log(len(corpus.clean) / df[t]) for t, n in Counter(ts).items()} for i, ts in corpus.clean.items()
    }
    rows = defaultdict(list)
    for r in text_stats.top_tfidf_terms(spark, folder).orderBy("doc_id", "rank").collect():
        assert close(r.tfidf, weight[r.doc_id][r.term])
        rows[r.doc_id].append(r.tfidf)
    assert rows == {i: pytest.approx(sorted(w.values(), reverse=True)[:5]) for i, w in weight.items() if w}

    counts = sorted(Counter(t for ts in corpus.tokens.values() for t in ts).values(), reverse=True)
    x, y = [math.log(i) for i in range(1, len(counts) + 1)], [math.log(n) for n in counts]
    mx, my = sum(x) / len(x), sum(y) / len(y)
    slope = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
    fit = text_stats.zipf_fit(spark, folder).first()
    assert fit.n_terms == len(counts) and close(fit.slope, slope) and close(fit.intercept, my - slope * mx)

    exact = Counter(t for ts in corpus.clean.values() for t in ts)
    total, hundredth = sum(exact.values()), exact.most_common(100)[-1][1]
    top = {r.term: r.n_est for r in text_stats.approx_top_terms(spark, folder).collect()}
    assert len(top) == 100 and all(abs(n - exact[t]) <= 0.001 * total and exact[t] >= hundredth - 0.002 * total for t, n in top.items())

    lengths = defaultdict(list)
    for i, ts in corpus.tokens.items():
        lengths[corpus.current[i].feed].append(len(ts))
    for r in text_stats.approx_length_percentiles(spark, folder).collect():
        own = sorted(lengths[r.feed])
        assert r.n_articles == len(own)
        assert all(own[math.ceil(p * len(own) / 100) - 1] == v for p, v in ((50, r.p50), (90, r.p90), (99, r.p99)))


def test_vocabulary_growth(spark, folder, corpus):
    months = defaultdict(list)
    for i in corpus.current:
        if corpus.month(i):
            months[corpus.month(i)].append(i)
    seen, n = set(), 0
    got = {r.month: (r.n_articles, r.cum_tokens, r.cum_terms) for r in text_stats.vocabulary_growth(spark, folder).collect()}
    for month in sorted(months):
        for i in months[month]:
            seen.update(corpus.tokens[i])
            n += len(corpus.tokens[i])
        assert got.pop(month) == (len(months[month]), n, len(seen))
    assert not got


def test_stop_list_variants(spark, folder, corpus):
    got = {r.variant: r for r in experiments.stop_list_ablation(spark, folder).collect()}
    assert set(got) == {"none", "english", "all", "english_zipf"}
    base = {r.alpha: r for r in experiments.smoothing_sweep(spark, folder).collect()}[1.0]
    assert tuple(got["all"])[1:] == tuple(base)[1:]
    tests = sum(r.split == "test" for r in corpus.current.values())
    assert all(r.n_true + r.n_false + r.n_skipped == tests for r in got.values())


def test_document_classifiers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    held_out = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if r.doc_id % 5 == 0}
    language = {r.doc_id: r.prediction for r in documents.classify_document_language(spark, folder).collect()}
    assert set(language) == set(held_out)
    assert sum(language[i] == lang for i, lang in held_out.items()) >= 0.9 * len(held_out)
    known = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.doc_id in held_out}
    for query, column in ((documents.document_quality_classifier, "quality"), (documents.document_toxicity_classifier, "toxic")):
        rows = query(spark, folder).collect()
        assert {r.doc_id: r.actual for r in rows} == {i: str(r[column]) for i, r in known.items() if r[column] is not None}
        assert all(r.correct == (r.prediction == r.actual) for r in rows)
    assert {r.verdict for r in documents.classify_document_multilabel(spark, folder).collect()} <= {"T", "F", "S"}
