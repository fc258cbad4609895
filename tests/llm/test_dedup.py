"""Exact, near, line and passage deduplication against plain brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import duck, normalized
from tests.llm.samples import frame, odd_texts, words
from wirebayes.llm import exact_dedup, near_dedup, repeated_spans
from wirebayes.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_groups_match_reference_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        expected = duck(f"{data_root}/{folder}").execute(exact_dedup.DEDUPLICATE_TEXTS_SQL).fetchall()
        got = exact_dedup.deduplicate_texts(spark, f"{data_root}/{folder}").collect()
        assert normalized(got) == normalized(expected)


def test_exact_groups_of_odd_rows(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, texts)).collect()}
    same = {}
    for i, t in enumerate(texts, 1):
        same.setdefault(t or "", []).append(i)
    for i, t in enumerate(texts, 1):
        group = same[t or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert exact_dedup.exact_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_chunks_join_to_the_text(spark):
    texts = [" ".join(words(3, 5000)), "a. b\n" * 3000, "x" * 20_000, "é😀\n" * 2000, ""]
    df = frame(spark, texts).select("text", exact_dedup.chunks("text").alias("parts"))
    for r in df.collect():
        assert "".join(r.parts) == r.text
        assert all(len(p) <= 8200 for p in r.parts)


def test_equal_identifiers_of_different_chunks_are_told_apart(spark):
    recipes = spark.createDataFrame([(1, [5], "p"), (2, [5], "q"), (3, [6], "r")], "id long, recipe array<long>, text_sha256 string")
    texts = spark.createDataFrame([(1, "first"), (2, "second"), (3, "third")], "id long, text string")
    recipes = recipes.drop("text_sha256").join(texts, "id").selectExpr("id", "recipe", "sha2(text, 256) text_sha256")
    ambiguous = spark.createDataFrame([(5,)], "chunk_id long")
    got = exact_dedup.with_whole_texts(recipes, ambiguous, texts).collect()
    assert {r.id: r.whole_text for r in got} == {1: "first", 2: "second", 3: ""}


def shingles(text, size):
    found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def brute_components(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in enumerate(texts, 1)}
    root = {i: i for i in sets}
    for a in sets:
        for b in range(1, a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def edited(text, n, seed):
    rng, found = random.Random(seed), text.split()
    for _ in range(n):
        found[rng.randrange(len(found))] = "edit%d" % rng.randrange(10**6)
    return " ".join(found)


@pytest.mark.parametrize("node_shingles", [2_000_000, 3_000])
def test_near_duplicates_match_brute_force(spark, node_shingles):
    bases = [" ".join(words(i, 120)) for i in range(10, 16)]
    texts = odd_texts() + [edited(b, k % 4, 100 * k + i) for i, b in enumerate(bases) for k in range(12)]
    got = near_dedup.near_duplicates(frame(spark, texts), 3, 85, node_shingles=node_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_in_a_crowded_node_meet_their_original(spark):
    base = " ".join(words(80, 300))
    texts = [edited(base, 7, i) for i in range(80)] + [base]
    got = near_dedup.near_duplicates(frame(spark, texts), 3, 85, node_shingles=2_000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts, 3, 85)


def test_pairs_that_meet_only_in_deep_nodes(spark):
    texts = [t for i in range(300) for b in [words(3000 + i, 90)] for t in (" ".join(b), " ".join(b[:80] + words(9000 + i, 10)))]
    got = near_dedup.near_duplicates(frame(spark, texts), 1, 79, node_shingles=100).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(1, 601, 2))


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(frame(spark, odd_texts()).limit(0)).count() == 0
    got = near_dedup.near_duplicates(frame(spark, [None, "", " "])).collect()
    assert all(r.kept and r.n_shingles == 0 for r in got)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def brute_cleaned(texts, size):
    seen, out = {}, {}
    for i, t in enumerate(texts, 1):
        found = WORD.findall(t or "")
        covered = [False] * len(found)
        for at in range(len(found) - size + 1):
            if seen.setdefault(tuple(found[at : at + size]), i) < i:
                covered[at : at + size] = [True] * size
        out[i] = (len(found), sum(covered), " ".join(w for w, c in zip(found, covered) if not c))
    return out


def test_repeated_passages_match_brute_force(spark):
    shared = [" ".join(words(i, n)) for i, n in ((50, 12), (51, 13), (52, 14), (53, 80))]
    texts = odd_texts()
    for i in range(40):
        own = words(200 + i, 90)
        texts.append(" ".join(own[:30] + [shared[i % 4]] + own[30:60] + [shared[(i + 1) % 4]] + own[60:]))
    texts += [" ".join("ab"[random.Random(i).randrange(2)] for i in range(s, s + 60)) for s in range(0, 90, 30)]
    got = repeated_spans.remove_repeated_spans(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == brute_cleaned(texts, 13)
    assert repeated_spans.remove_repeated_spans(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("shard_words", [1, 20, 10**6])
def test_matching_statistics_in_shards(shard_words):
    rng = random.Random(4)
    for _ in range(200):
        docs = sorted(rng.randrange(5) for _ in range(6))
        passages = [(d, " ".join(rng.choice("ab") for _ in range(rng.randrange(3, 9)))) for d in docs]
        got = {(i, w) for i, a, b in repeated_spans.spans_seen_before(passages, 3, shard_words) for w in range(a, b)}
        expected = set()
        passages = [(d, p.split()) for d, p in passages]
        for number, (doc, found) in enumerate(passages):
            before = {tuple(w[i : i + 3]) for d, w in passages if d < doc for i in range(len(w) - 2)}
            for i in range(len(found) - 2):
                if tuple(found[i : i + 3]) in before:
                    expected |= {(number, w) for w in range(i, i + 3)}
        assert got == expected


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def changed(line, n, seed):
    """``line`` with n words replaced, all over the line."""
    rng, out = random.Random(seed), list(line)
    for at in rng.sample(range(len(line)), n):
        out[at] = "new%d" % rng.randrange(10**9)
    return out
