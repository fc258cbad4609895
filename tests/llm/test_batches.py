"""Source mixing, length packing and the whole pipeline."""

import itertools
import random
from collections import Counter

import corpus_pipeline
from tests.llm.samples import frame, odd_texts, words
from wirebayes.llm import length_packing, source_mixing
from wirebayes.llm.token_attribution import default_ranks, encoder, with_token_count
from wirebayes.session import scratch_path


def test_schedule_stays_within_one_block():
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    order = source_mixing.pfair_schedule({"a": 500, "b": 300, "c": 200}, weights)
    seen = Counter()
    for source, block, slot, release, deadline, _ in order:
        assert release <= slot < deadline and block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - w * (slot + 1)) < 1 for s, w in weights.items())


def test_schedule_after_a_source_runs_out():
    order = source_mixing.pfair_schedule({"a": 2, "b": 40, None: 20, "z": 3}, {"a": 1, "b": 2, None: 1})
    assert Counter(r[0] for r in order) == {"a": 2, "b": 40, None: 20, "z": 3}
    assert [r[2] for r in order] == list(range(65))
    rest = Counter(r[0] for r in order[20:50])
    assert abs(rest["b"] - 20) <= 1 and abs(rest[None] - 10) <= 1
    assert {r[0] for r in order[-3:]} == {"z"}


def test_every_document_is_mixed_once(spark):
    df = frame(spark, odd_texts() * 10)
    got = source_mixing.mix_sources(df, {"a": 3, "b": 1}, n_blocks=30)
    assert got.columns[: len(df.columns)] == df.columns
    assert sorted(r.doc_id for r in got.collect()) == list(range(1, 151))
    blocks = Counter((r.source, r.mix_block) for r in got.collect())
    assert max(blocks.values()) == 5 and len(blocks) == 30
    assert source_mixing.mix_sources(df.limit(0)).count() == 0


def padding(lengths, counts, cuts):
    return sum(c * (min(b for b in cuts if b >= n) - n) for n, c in zip(lengths, counts))


def test_boundaries_are_optimal():
    rng = random.Random(6)
    for _ in range(60):
        lengths = sorted(rng.sample(range(50), 7))
        counts = [rng.randint(1, 9) for _ in lengths]
        for k in (1, 2, 3, 9):
            got = length_packing.optimal_boundaries(lengths, counts, k)
            best = min(padding(lengths, counts, [*c, lengths[-1]]) for c in itertools.combinations(lengths[:-1], min(k, 7) - 1))
            assert len(got) <= k and padding(lengths, counts, got) == best
    assert length_packing.optimal_boundaries([], [], 3) == []


def test_batches_fit_the_budget(spark):
    texts = odd_texts() + [" ".join(words(i, i % 70)) for i in range(200)] + ["東京都の天気は晴れです。" * (1 + i) for i in range(5)]
    with open(default_ranks(), "rb") as f:
        encoding, _ = encoder(f.read())
    tokens = {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(texts, 1)}
    df = with_token_count(frame(spark, texts), default_ranks())
    got = length_packing.pack_by_length(df, df.n_tokens, token_budget=500, n_buckets=5).collect()
    assert {r.doc_id: r.n_tokens for r in got} == tokens
    batches = Counter((r.bucket, r.batch) for r in got)
    bound = {r.bucket: r.padded_to for r in got}
    for r in got:
        assert r.n_tokens <= r.padded_to
        assert r.place < batches[r.bucket, r.batch]
    assert all(n == 1 or n * bound[b] <= 500 for (b, _), n in batches.items())
    assert len({(r.bucket, r.batch, r.place) for r in got}) == len(got) == len(texts)
    assert length_packing.pack_by_length(df.limit(0), df.n_tokens).count() == 0


def test_batches_of_whole_table(spark, data_root):
    folder = f"{data_root}/odd"
    got = length_packing.packed_batches(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    batches = Counter((r.bucket, r.batch) for r in got)
    assert all(batches[r.bucket, r.batch] * r.padded_to <= 16_384 for r in got if batches[r.bucket, r.batch] > 1)


def test_documents_that_share_an_id_keep_their_own_language(spark):
    texts = ["быстрый текст и ждёт слово " * 9, "quick text here waits for words " * 9]
    docs = frame(spark, texts).selectExpr("1L doc_id", "text", "if(doc_id = 1, 'ru', 'en') lang", "source", "n_chars")
    got = corpus_pipeline.keep_identified(spark, docs, "").collect()
    assert sorted((r.lang, r.text) for r in got) == sorted(zip(["ru", "en"], texts))


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        seen.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert seen[0] >= seen[1] > seen[2] >= seen[3] == seen[4] == seen[5]
    assert docs.select("bucket", "batch", "place").distinct().count() == seen[5]


def test_documents_without_an_id_stay(spark):
    texts = [" ".join(words(90 + i, 40)) for i in range(6)] + [None]
    docs = frame(spark, texts).selectExpr("if(doc_id > 3, null, doc_id) doc_id", "text", "lang", "source", "n_chars")
    for stage in (corpus_pipeline.keep_identified, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
        assert sorted(r.text for r in docs.collect()) == sorted(texts[:6])


def test_pipeline_of_nothing(spark, tmp_path):
    empty = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], empty).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
