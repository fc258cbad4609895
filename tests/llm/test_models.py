"""Language identification, toxicity, token counts and vector search."""

import itertools
import os

import numpy as np
import pytest

from tests.llm.samples import frame, odd_texts, words
from wirebayes.llm import language_id, token_attribution, toxicity, vector_search


def two_languages(spark):
    texts = [" ".join(words(i, 80, "aeioumnst")) for i in range(30)] + [" ".join(words(i, 80, "zkwyxhjqu")) for i in range(30)]
    df = frame(spark, texts)
    return df.selectExpr("doc_id", "text", "if(doc_id <= 30, 'soft', 'hard') lang")


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = language_id.document_languages(spark, folder)
    gold = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    held = got.where("held_out").join(gold, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.98 * held.count()


def test_spans_of_mixed_text(spark):
    model = language_id.train_language_model(two_languages(spark))
    soft, hard = " ".join(words(90, 40, "aeioumnst")), " ".join(words(91, 25, "zkwyxhjqu"))
    texts = [f"{soft} {hard}", None, "", "12 -- !", soft]
    got = {r.doc_id: r for r in language_id.identify_languages(frame(spark, texts), model).collect()}
    assert [s.lang for s in got[1].spans] == ["soft", "hard"]
    assert abs(got[1].spans[1].char_start - len(soft) - 1) <= 10
    assert got[1].lang_pred == "soft" and 0.5 < got[1].score < 1
    assert [(got[i].lang_pred, got[i].score, got[i].spans) for i in (2, 3, 4)] == [("und", 0.0, [])] * 3
    assert (got[5].lang_pred, got[5].score) == ("soft", 1.0)
    assert language_id.identify_languages(frame(spark, texts).limit(0), model).count() == 0
    assert language_id.train_language_model(two_languages(spark).limit(0)).languages == []


def test_script_narrows_languages(spark):
    df = frame(spark, ["быстрый текст " * 20, "quick text here " * 20]).selectExpr("doc_id", "text", "if(doc_id = 1, 'ru', 'en') lang")
    model = language_id.train_language_model(df)
    got = language_id.identify_languages(frame(spark, ["слово ждёт", "word waits"]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "ru", 2: "en"}


def test_best_path_is_optimal():
    rng = np.random.default_rng(1)
    for _ in range(100):
        scores = rng.normal(size=(6, 3)).astype(np.float32)
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(map(value, itertools.product(range(3), repeat=6)))
        assert value(language_id.best_path(scores, 0.7)) == pytest.approx(best, abs=1e-5)
        assert value(language_id.label_words(scores, np.zeros(6, dtype=np.int64), 1, 0.7)) == pytest.approx(best, abs=1e-5)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "1 - quality low_quality", "toxic")
    labelled = documents.join(labels, "doc_id").cache()
    chain = toxicity.train_toxicity_chain(labelled.where("doc_id % 4 <> 0"), ["low_quality", "toxic"])
    test = labelled.where("doc_id % 4 = 0")
    scored = toxicity.score_toxicity(test, chain).selectExpr("doc_id", "toxic >= 0.5 said").join(test, "doc_id")
    n = {(r.said, r.toxic): r["count"] for r in scored.groupBy("said", "toxic").count().collect()}
    labelled.unpersist()
    assert n[True, 1] >= 0.8 * (n[True, 1] + n.get((False, 1), 0))
    assert n.get((True, 0), 0) <= 0.01 * n[False, 0]


def test_toxicity_of_odd_rows(spark):
    # Made-up insults, so that the models have something to learn.
    texts = [" ".join(words(i, 20) + ["idiot", "scum"] * (i % 2)) for i in range(60)]
    df = frame(spark, texts).selectExpr("doc_id", "text", "int(doc_id % 2 = 0) toxic", "if(doc_id > 50, null, int(doc_id % 2 = 0)) insult")
    chain = toxicity.train_toxicity_chain(df, ["insult", "toxic"])
    got = toxicity.score_toxicity(frame(spark, ["you idiot", None, "", "12 !", "fine words"]), chain).orderBy("doc_id").collect()
    assert got[0].toxic > 0.5 and got[0].insult > 0.5
    assert all(r.toxic == 0 and r.insult == 0 for r in got[1:4])
    assert got[4].toxic < 0.5
    empty = toxicity.train_toxicity_chain(df.limit(0), ["insult", "toxic"])
    assert toxicity.score_toxicity(df.limit(0), empty).count() == 0


def test_probabilities_for_later_models_are_out_of_fold():
    """A document's own label has no influence on the probability that later models see, those of other folds have."""
    rng = np.random.default_rng(4)
    rows, features = np.repeat(np.arange(12), 5), rng.integers(1, 20, 60)
    y = (np.arange(12) % 4 < 2).astype(float)
    fit = lambda y: toxicity.out_of_fold(rows, features, np.zeros((12, 0)), y, 20, 3)
    before = fit(y)
    for i in range(12):
        flipped = fit(np.where(np.arange(12) == i, 1 - y, y))
        same_fold = np.arange(12) % 3 == i % 3
        assert np.array_equal(flipped[same_fold], before[same_fold])
        assert not np.allclose(flipped[~same_fold], before[~same_fold])


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_section_tokens_add_up(spark, ranks, rule):
    texts = odd_texts() + ["a\n\n\nb  \n é😀\n", "\n"]
    with open(ranks, "rb") as f:
        encoding, _ = token_attribution.encoder(f.read())
    got = token_attribution.attribute_tokens(frame(spark, texts), ranks, rule).orderBy("doc_id", "section").collect()
    for i, t in enumerate(texts, 1):
        mine = [r for r in got if r.doc_id == i]
        assert sum(r.n_tokens for r in mine) == mine[0].doc_tokens == len(encoding.encode_ordinary(t or ""))
        assert "".join((t or "")[r.char_start : r.char_end] for r in mine) == (t or "")
        assert len(mine) == (t or "").count("\n") + 1


def test_rules_for_crossing_tokens():
    ends, sizes, starts = np.array([2, 7, 9]), np.array([2, 5, 2]), np.array([0, 3, 6])
    owners = {r: token_attribution.section_of_tokens(ends, sizes, starts, r).tolist() for r in token_attribution.RULES}
    assert owners == {"first_byte": [0, 0, 2], "last_byte": [0, 2, 2], "most_bytes": [0, 1, 2]}


def brute_nearest(rows, queries, k):
    usable = {i: np.array(v, dtype=np.float32).astype(np.float64) for i, v in rows
              if v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in usable:
            score = lambda v: float((v * usable[q]).sum() / (np.linalg.norm(v) * np.linalg.norm(usable[q])))
            near = sorted((-round(score(v), 12), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            out[q] = [i for _, i in near[:k]]
    return out


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, rows[5][1]) for i in range(30)]  # one very common vector
    rows += [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] + [1.0] * 7), (504, [float("inf")] * 8), (505, [])]
    rows += [(600, [1.0, 2.0]), (601, [2.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = [0, 5, 17, 410, 500, 501, 503, 600]
    got = {}
    for r in vector_search.nearest_neighbours(df, df.where(df.vec_id.isin(queries))).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == brute_nearest(rows, queries, 5)
    assert vector_search.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_recall_of_sharded_search(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {}
    for r in vector_search.similar_embeddings(spark, folder).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    expected = brute_nearest(rows, [i for i, _ in rows if i % 50 == 0], 5)
    found = sum(len(got[q] & set(near)) for q, near in expected.items())
    assert found >= 0.95 * sum(map(len, expected.values()))
