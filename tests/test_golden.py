"""Hand-checkable cases: the cleaning rule, label parsing, verdicts, the textbook
Naive Bayes example and TF-IDF, and multi-label training."""

import math

import pytest
from pyspark.sql import functions as F

from wirebayes.functions.labels import label_items, select_label_set
from wirebayes.functions.text import normalized_text, raw_tokens, tokens
from wirebayes.operators import features
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.evaluate import verdict
from wirebayes.operators.labels import EMPTY_MARKER, label_text


def test_cleaning_rule(spark):
    cases = [
        ("U.S. isn't up 3.5%!", ["us", "isnt", "up"], None),
        ("AT&amp;T said &quot;Buy&quot;", ["at", "t", "said", "buy"], None),
        ("well-known e-mail", ["well", "known", "e", "mail"], ["wellknown", "email"]),
        ("end.Next a+b", ["endnext", "a", "b"], None),
        ("café naïve", ["caf", "na", "ve"], None),
        ("&lt;IBM.N&gt; &ampere", ["ltibmn", "gt", "ere"], None),
        ("1996 -- 42", [], None),
        ("", [], None),
        (None, [], None),
        ("Kelvin ÉTÉ", ["elvin", "t"], None),  # Kelvin sign and É are not ASCII letters
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, text string")
    rows = df.select(
        "i", tokens("text").alias("t"), tokens("text", join_hyphens=True).alias("h"), normalized_text("text").alias("n")
    ).orderBy("i").collect()
    for (text, expected, hyphen), row in zip(cases, rows):
        assert row.t == expected, text
        if hyphen is not None:
            assert row.h == hyphen
        assert set(row.n) <= set("abcdefghijklmnopqrstuvwxyz ")
        assert "  " not in row.n
        assert [w for w in row.n.split(" ") if w] == expected


def test_raw_tokens_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("Chinese\tBeijing  Chinese\n",)], "text string")
    assert df.select(raw_tokens("text")).first()[0] == ["Chinese", "Beijing", "Chinese"]


def test_label_sets_and_verdicts(spark):
    cases = [
        ("C15,CCAT", ["ccat"], "ccat", "T"),
        ("ECAT,M11,MCAT", ["ecat", "mcat"], "mcat", "T"),
        ("CATALOG", ["catalog"], "ccat", "F"),
        ("GCAT", ["gcat"], "GCAT", "F"),
        ("C15,ccat", [], "ccat", "S"),
        ("", [], "ccat", "S"),
        (None, [], "ccat", "S"),
        (" GCAT,CCAT,CCAT,", [" gcat", "ccat", "ccat"], None, "F"),
    ]
    df = spark.createDataFrame([(i, c[0], c[2]) for i, c in enumerate(cases)], "i int, line string, p string")
    rows = df.select(
        "i", select_label_set("line").alias("labels"), verdict(F.col("p"), select_label_set("line")).alias("v")
    ).orderBy("i").collect()
    for (line, labels, _, v), row in zip(cases, rows):
        assert row.labels == labels, line
        assert row.v == v, line
    kept = df.select(label_items("line").alias("items")).collect()
    assert kept[0].items == ["CCAT"] and kept[4].items == ["ccat"][:0]


def test_label_text_marker(spark):
    topics = spark.createDataFrame(
        [(1, "C15,ccat", 1), (2, "C15,CCAT", 1), (2, "GCAT,MCAT", 2), (3, None, 1)],
        "doc_id bigint, label_line string, revision int",
    ).withColumn("updated_at", F.current_timestamp())
    got = {r.doc_id: r.label_text for r in label_text(topics).collect()}
    assert got == {1: EMPTY_MARKER, 2: "GCAT,MCAT", 3: EMPTY_MARKER}


@pytest.fixture
def textbook(spark):
    train = spark.createDataFrame(
        [
            (1, "Chinese Beijing Chinese", "c"),
            (2, "Chinese Chinese Shanghai", "c"),
            (3, "Chinese Macao", "c"),
            (4, "Tokyo Japan Chinese", "j"),
        ],
        "doc_id bigint, text string, label string",
    )
    test = spark.createDataFrame(
        [(5, "Chinese Chinese Chinese Tokyo Japan"), (6, "India Japan")], "doc_id bigint, text string"
    )
    return train.withColumn("tokens", raw_tokens("text")), test.withColumn("tokens", raw_tokens("text"))


def test_textbook_naive_bayes(spark, textbook):
    train, test = textbook
    model = nb.fit(train.select("label", "tokens"))
    s = model.summaries[None]
    assert (s.n_examples, s.vocab_size) == (4, 6)
    assert [(c.label, c.n_docs, c.n_tokens) for c in s.classes] == [("c", 3, 8), ("j", 1, 3)]
    likes = {(r.label, r.term): r.prob for r in nb.term_likelihoods(model).collect()}
    assert likes[("c", "Chinese")] == pytest.approx(6 / 14)
    assert likes[("j", "Japan")] == pytest.approx(2 / 9)
    assert likes[("j", "Beijing")] == pytest.approx(1 / 9)
    for lbl in ("c", "j"):
        assert sum(v for (c, _), v in likes.items() if c == lbl) == pytest.approx(1.0)
    scores = {(r.doc_id, r.label): r.score for r in nb.score_documents(model, test).collect()}
    assert scores[(5, "c")] == pytest.approx(-8.107690, abs=1e-6)
    assert scores[(5, "j")] == pytest.approx(-8.906681, abs=1e-6)
    assert scores[(6, "c")] == pytest.approx(-5.565797, abs=1e-6)
    assert scores[(6, "j")] == pytest.approx(-5.087596, abs=1e-6)
    preds = {r.doc_id: r.prediction for r in nb.predict(model, test).collect()}
    assert preds == {5: "c", 6: "j"}
    posts = nb.class_posteriors(model, test).groupBy("doc_id").agg(F.sum("posterior").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in posts)


def test_textbook_tfidf(spark, textbook):
    train, _ = textbook
    rows = {(r.doc_id, r.term): (r.tf, r.tfidf) for r in features.tfidf_weights(train.select("doc_id", "tokens")).collect()}
    assert len(rows) == 9
    assert rows[(1, "Chinese")] == (pytest.approx(2 / 3), 0.0)
    assert rows[(4, "Chinese")][0] == pytest.approx(1 / 3)
    assert rows[(3, "Macao")][1] == pytest.approx(0.693147, abs=1e-6)
    assert rows[(1, "Beijing")][1] == pytest.approx(0.462098, abs=1e-6)


def test_multilabel_training(spark):
    docs = spark.createDataFrame(
        [(0, "Oil rises; oil up"), (1, "The vote"), (2, "ignored words"), (3, "1996")], "doc_id bigint, text string"
    )
    lines = spark.createDataFrame(
        [(0, "C15,CCAT,MCAT"), (1, "GCAT,GPOL"), (2, "C15"), (3, "CCAT")], "doc_id bigint, label_line string"
    )
    stop = ["the"]
    toks = docs.select("doc_id", F.filter(tokens("text"), lambda t: ~t.isin(stop)).alias("tokens"))
    sets = lines.select("doc_id", select_label_set("label_line").alias("labels"))
    model = nb.fit(nb.training_examples(toks, sets).select("label", "tokens"))
    s = model.summaries[None]
    assert (s.n_examples, s.vocab_size) == (4, 4)
    assert {(c.label, c.n_docs, c.n_tokens) for c in s.classes} == {("ccat", 2, 4), ("gcat", 1, 1), ("mcat", 1, 4)}
    test = spark.createDataFrame(
        [(10, "Oil up"), (11, ""), (12, "vote vote"), (13, "zebra")], "doc_id bigint, text string"
    ).select("doc_id", F.filter(tokens("text"), lambda t: F.length(t) >= 3).alias("tokens"))
    scores = {(r.doc_id, r.label): math.exp(r.score) for r in nb.score_documents(model, test).collect()}
    expected = {
        10: (3 / 16, 1 / 20, 3 / 32),
        11: (1 / 2, 1 / 4, 1 / 4),
        12: (1 / 128, 1 / 25, 1 / 256),
        13: (1 / 16, 1 / 20, 1 / 32),
    }
    for doc, vals in expected.items():
        for lbl, v in zip(("ccat", "gcat", "mcat"), vals):
            assert scores[(doc, lbl)] == pytest.approx(v)
    preds = {r.doc_id: r.prediction for r in nb.predict(model, test).collect()}
    assert preds == {10: "ccat", 11: "ccat", 12: "gcat", 13: "ccat"}


def test_fit_rejects_empty_training_set(spark):
    empty = spark.createDataFrame([], "label string, tokens array<string>")
    with pytest.raises(ValueError):
        nb.fit(empty)
    no_terms = spark.createDataFrame([("a", [])], "label string, tokens array<string>")
    with pytest.raises(ValueError):
        nb.fit(no_terms)
