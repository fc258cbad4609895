"""Draws documents by how much they read like a target corpus, from counts of distinct lines."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.language_id import in_parts
from wirebayes.llm.terms import find_terms
from wirebayes.operators.common import with_global_position
from wirebayes.session import save_table
from wirebayes.sources.tables import read_table

N_BUCKETS = 10_000
#: Lines are common if more than one line in this many equals them. So there are fewer common lines than this.
COMMON = 10_000


def pair(first: int, second: bytes) -> int:
    """The bucket of two neighbouring words, given the checksum of the first."""
    return crc32(second, crc32(b" ", first)) % N_BUCKETS


def line_features(line: bytes) -> list[int]:
    """The buckets of all words of a line and of all pairs of neighbouring words, repeats kept."""
    words = find_terms(line)
    sums = [crc32(w) for w in words]
    return [c % N_BUCKETS for c in sums] + [pair(c, w) for c, w in zip(sums, words[1:])]


def line_key(line: bytes) -> bytes:
    return blake2b(line, digest_size=16).digest()


def split_text(text: bytes) -> tuple[list[bytes], list[int]]:
    """The keys of the lines that have a word, and the buckets of the word pairs that span two of them."""
    keys, crossing, last = [], [], None
    for line in text.split(b"\n"):
        words = find_terms(line)
        if words:
            keys.append(line_key(line))
            if last is not None:
                crossing.append(pair(crc32(last), words[0]))
            last = words[-1]
    return keys, crossing


def cut_into_lines(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, distinct lines) of a corpus with columns id and text, as saved tables.

    Documents: row (a number of their own), id, keys of their lines that have a word, and
    ``crossing``, the features that span two lines. Distinct lines: key, how often the line
    occurs, and its features.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_parts([t or b"" for t in batch.column(1).cast(pa.large_binary()).to_pylist()]):
                keys, crossing = zip(*map(split_text, texts))
                columns = [pa.array(keys, pa.list_(pa.binary())), pa.array(crossing, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *columns], ["id", "keys", "crossing"])
                at += len(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for lines in in_parts(batch.column(0).cast(pa.large_binary()).to_pylist()):
                columns = [pa.array(map(line_key, lines)), pa.array(map(line_features, lines), pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1).slice(at, len(lines))], ["key", "features", "n"])
                at += len(lines)

    rows = texts.mapInArrow(split, "id long, keys array<binary>, crossing array<int>")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")
    distinct = lines.groupBy("line").agg(F.count("*").alias("n")).mapInArrow(count, "key binary, features array<int>, n long")
    return (
        save_table(rows.withColumn("row", F.monotonically_increasing_id()), "documents-by-line"),
        save_table(distinct, "distinct-lines"),
    )


def bucket_counts(rows: DataFrame, lines: DataFrame) -> list[int]:
    """Occurrences of the features in each bucket: those of a line times its occurrences, and those between lines."""
    within = lines.select(F.explode("features").alias("bucket"), "n")
    between = rows.select(F.explode("crossing").alias("bucket"), F.lit(1).cast("long").alias("n"))
    found = dict(within.union(between).groupBy("bucket").agg(F.sum("n")).collect())
    return [found.get(b, 0) for b in range(N_BUCKETS)]


def sample_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw documents without replacement, more likely the more their features are typical of ``target``.

    Features are words and pairs of neighbouring words, hashed into buckets. A bucket's gain
    is 1000 times the log of how much more frequent it is in ``target`` than in ``documents``.
    Returns one row per document: id, n_features, weight (the floored mean of the gains), score
    (weight plus Gumbel noise that depends only on ``seed`` and the id) and rank. Of the
    documents with at least ``min_words`` words, the ``percent`` with the highest scores are
    drawn and ranked from 1; all others have no rank.

    Repeated lines cost nothing extra: newlines cut the texts into lines, the features of
    each distinct line are found once and multiplied by its occurrences, and features that
    span two lines are added separately. What comes to the driver is one count per bucket.

    A NULL text, or one without words, has no features and weight 0. Documents without an
    id share one value of the noise. Repeated rows are documents of their own.
    """
    text = F.col(text_column).alias("text")
    rows, lines = cut_into_lines(documents.select(F.col(id_column).cast("long").alias("id"), text))
    corpus = bucket_counts(rows, lines)
    wanted = bucket_counts(*cut_into_lines(target.select(F.lit(None).cast("long").alias("id"), text)))
    s_all, t_all = sum(corpus), sum(wanted)
    gains = [
        math.floor(1000 * math.log((t + 1) * (s_all + N_BUCKETS) / ((s + 1) * (t_all + N_BUCKETS))))
        for s, t in zip(corpus, wanted)
    ]
    gain = F.from_json(F.lit(json.dumps(gains)), "array<long>")

    def summed(features: str) -> list[Column]:
        total = F.aggregate(features, F.lit(0).cast("long"), lambda so_far, b: so_far + gain[b])
        return [F.size(features).cast("long").alias("n_features"), total.alias("total")]

    # Common lines are joined by broadcast, so that no task gets all documents that have one.
    n_lines = lines.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    is_common = F.col("n") * COMMON > n_lines
    common = lines.where(is_common).select("key", *summed("features"))
    others = lines.where(~is_common).select("key", *summed("features"))
    of_documents = rows.select("row", F.explode("keys").alias("key")).join(F.broadcast(common), "key", "left")
    parts = [
        rows.select("row", "id", *summed("crossing")),
        of_documents.where("total is not null").select("row", F.lit(None).alias("id"), "n_features", "total"),
        of_documents.where("total is null").select("row", "key").join(others, "key")
        .select("row", F.lit(None).alias("id"), "n_features", "total"),
    ]
    totals = reduce(DataFrame.union, parts).groupBy("row").agg(
        F.max("id").alias("id"), F.sum("n_features").alias("n_features"), F.sum("total").alias("total")
    )
    weight = F.when(F.col("n_features") == 0, 0).otherwise(F.expr("(total - pmod(total, n_features)) div n_features"))
    uniform = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(uniform, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = save_table(
        totals.select("id", "n_features", weight.alias("weight"), F.floor(-1000 * F.log(-F.log(uniform))).alias("noise"))
        .select("id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score")),
        "scored-documents",
    )
    # n words have n - 1 pairs.
    long_enough = F.col("n_features") >= 2 * min_words - 1
    n_drawn = percent * scored.where(long_enough).count() // 100
    placed = with_global_position(scored.where(long_enough), [F.col("score").desc(), F.col("id"), F.col("n_features")], "place")
    rank = F.when(F.col("place") < n_drawn, F.col("place") + 1)
    none = F.lit(None).cast("long")
    return (
        placed.withColumn("rank", rank).drop("place").union(scored.where(~long_enough).withColumn("rank", none))
        .withColumnRenamed("id", id_column)
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark texts."""
    return sample_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
