"""Quality votes, sampling towards a target and ranked search against plain Python over the same texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import frame, odd_texts, words
from wirebayes.llm import importance_sampling, quality_votes, ranked_search
from wirebayes.sources.tables import read_table

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [w.translate(TO_LOWER) for w in TERM.findall(text or "")]


def prose(seed, n):
    """Made-up sentences, one per line."""
    found = words(seed, n)
    return "\n".join(" ".join(found[i : i + 12]) + "." for i in range(0, n, 12))


# -- quality ------------------------------------------------------------------


def counted(text):
    found = SPACED.findall(text or "")
    runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    covered = {i + j for i in range(len(found) - 2) for j in range(3) if runs[tuple(found[i : i + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_counts(spark):
    texts = odd_texts() + ["a a a a a", "x\r\nx\n x\nx", "é# é# é#\n\n\né# é# é#", "| <b> |", "a b c d a b c"]
    got = {r.doc_id: tuple(r)[1:6] for r in quality_votes.text_counts(frame(spark, texts)).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts, 1)}


def test_votes_tell_good_from_bad_documents(spark):
    """No labels are given; every kind of fault is rare and seen by two or three of the rules."""
    good = [prose(i, 150) for i in range(60)]
    bad = [" ".join(w + "***" for w in words(i, 150)) for i in range(5)]
    bad += ["\n".join([prose(i, 48).upper()] * 3) for i in range(5)] + ["\n".join([prose(i, 12)] * 12) for i in range(5)]
    judged = quality_votes.judge_quality(frame(spark, good + bad)).collect()
    kept = {r.doc_id for r in judged if r.quality >= 0.5}
    assert kept == set(range(1, 61))


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    truth = rng.random(40_000) < 0.8
    on_good, on_bad = np.array([0.95, 0.9, 0.99, 0.85]), np.array([0.8, 0.7, 0.6, 0.9])
    right = rng.random((len(truth), 4)) < np.where(truth[:, None], on_good, on_bad)
    votes = np.where(right == truth[:, None], 1, -1) * (rng.random(right.shape) < 0.9)
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    model = quality_votes.learn_accuracies(list("abcd"), patterns, times.astype(float))
    assert model.prior == pytest.approx(0.8, abs=0.02)
    assert list(model.right_on_good.values()) == pytest.approx(on_good, abs=0.03)
    assert list(model.right_on_bad.values()) == pytest.approx(on_bad, abs=0.05)


def test_document_quality_of_a_whole_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        texts = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/{folder}", "documents").collect()}
        rows = quality_votes.document_quality(spark, f"{data_root}/{folder}").collect()
        assert len(rows) == len(texts)
        for r in rows:
            n, _, _, _, repeated = expected = counted(texts[r.doc_id])
            assert tuple(r)[1:6] == expected
            assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
            assert not (r.base_failed and r.kept)
    quality = {r.doc_id: r.quality for r in read_table(spark, f"{data_root}/odd", "labels").collect()}
    judged = [(r.kept, quality[r.doc_id]) for r in rows if not r.base_failed and quality.get(r.doc_id) is not None]
    for label in (0, 1):
        assert np.mean([kept == label for kept, truth in judged if truth == label]) > 0.9


def test_quality_of_an_empty_table(spark):
    assert quality_votes.judge_quality(frame(spark, ["a"]).limit(0)).count() == 0


# -- sampling towards a target ---------------------------------------------------


def brute_sample(documents, target, percent, min_words):
    def features(text):
        found = terms(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]], len(found)

    s, t = (Counter(b for text in texts for b in features(text)[0]) for texts in ([d for _, d in documents], target))
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)
    ]
    rows, long = [], []
    for i, text in documents:
        found, n = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score))
        long += [(-score, i)] if n >= min_words else []
    rank = {i: r for r, (_, i) in enumerate(sorted(long)[: percent * len(long) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_sample_equals_brute_force(spark):
    shared = "the same line in many texts"
    texts = odd_texts() + [f"{shared}\n---\n{' '.join(words(i, 30))}\n\n{shared}\r\nend" for i in range(40)]
    target = [" ".join(words(i, 30)) for i in range(5)] + [None, "", shared]
    df = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = importance_sampling.sample_like_target(frame(spark, texts), df, percent=40, min_words=10).collect()
    assert sorted(map(tuple, got)) == brute_sample(list(enumerate(texts, 1)), target, 40, 10)
    assert importance_sampling.sample_like_target(frame(spark, texts).limit(0), df).count() == 0


def test_sample_of_a_whole_table(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    documents = [(r.doc_id, r.text) for r in read_table(spark, data_dir, "documents").collect()]
    target = [r.text for r in read_table(spark, data_dir, "benchmark").collect()]
    got = importance_sampling.documents_like_benchmark(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == brute_sample(documents, target, 25, 20)


# -- ranked search ------------------------------------------------------------------


def brute_search(documents, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in documents]
    n_documents, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = defaultdict(list)
    for row, (_, c) in enumerate(counts):
        m = 25 + 75 * c.total() * n_documents // max(1, n_words)
        for term, tf in c.items():
            holders[term].append((row, 1_000_000_000 * tf // (1000 * tf + 8 * m)))
    found = []
    for q, text in queries:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * len(holders[term]) + 1)))
            for row, impact in holders[term]:
                scores[row] += weight * impact
        best = sorted((-s, counts[row][0]) for row, s in scores.items() if s)[:k]
        found += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_postings,summary_cells", [(2_000_000, 4_000_000), (500, 100)])
def test_search_equals_brute_force(spark, monkeypatch, shard_postings, summary_cells):
    """Few different words, so that posting lists have several blocks and many documents tie."""
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard_postings)
    monkeypatch.setattr(ranked_search, "SUMMARY_CELLS", summary_cells)
    rng, few = random.Random(5), words(9, 60)
    texts = odd_texts() + [" ".join(rng.choices(few, k=rng.randint(1, 40))) for _ in range(500)]
    texts += texts[20:40]
    queries = [(i, " ".join(rng.choices(few, k=rng.randint(1, 12)))) for i in range(30)]
    queries += [(90, None), (91, ""), (92, "unknownword"), (93, texts[0].upper()), (94, "日本語 12")]
    asked = spark.createDataFrame(queries, "query_id long, text string")
    got = ranked_search.ranked_search(frame(spark, texts).repartition(3), asked, k=7).collect()
    assert sorted(map(tuple, got)) == brute_search(list(enumerate(texts, 1)), queries, 7)


def test_search_without_documents_or_queries(spark):
    asked = spark.createDataFrame([(1, "one two")], "query_id long, text string")
    assert ranked_search.ranked_search(frame(spark, ["one"]).limit(0), asked).count() == 0
    assert ranked_search.ranked_search(frame(spark, ["one"]), asked.limit(0)).count() == 0


def test_benchmark_search_of_a_whole_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    documents = [(r.doc_id, r.text) for r in read_table(spark, data_dir, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, data_dir, "benchmark").collect()]
    got = ranked_search.benchmark_search(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == brute_search(documents, items, 10)
