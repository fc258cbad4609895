"""Token-budget batches inside length buckets whose boundaries minimise padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.ranks import hash_pieces, with_group_position
from wirebayes.llm.token_attribution import default_ranks, with_token_count
from wirebayes.session import save_table
from wirebayes.sources.tables import read_table


def length_bin(length: Column) -> Column:
    """The length rounded down to nine significant bits, so any corpus has a few thousand bins at most."""
    bits = F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")))
    step = F.pow(F.lit(2.0), F.greatest(bits - 8, F.lit(0)))
    return (F.floor(length / step) * step).cast("long")


def optimal_boundaries(lengths: list[int], counts: list[int], n_buckets: int) -> list[int]:
    """Upper boundaries of at most ``n_buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. Dynamic programming over the histogram:
    the best cut of the first j lengths into k buckets extends the best cut of a
    shorter prefix into k - 1 buckets by one bucket padded to length j.
    """
    if not lengths:
        return []
    top = np.array(lengths, dtype=np.float64)
    rows = np.concatenate([[0.0], np.cumsum(np.array(counts, dtype=np.float64))])
    n = len(top)
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    cuts = []
    for _ in range(min(n_buckets, n)):
        now, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        now[0] = 0.0
        for j in range(1, n + 1):
            padded = best[:j] + (rows[j] - rows[:j]) * top[j - 1]
            cut[j] = padded.argmin()
            now[j] = padded[cut[j]]
        best = now
        cuts.append(cut)
    out, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        out.append(int(top[j - 1]))
        j = cut[j]
    return out[::-1]


def pack_by_length(
    documents: DataFrame,
    length: Column,
    token_budget: int = 16_384,
    n_buckets: int = 16,
    id_column: str = "doc_id",
    order: tuple[Column, list[Column]] | None = None,
) -> DataFrame:
    """Assign every document to a length bucket and a batch.

    ``length`` is the number of tokens of a document. It is read several times, so a count
    that a tokenizer makes should be stored first, as ``packed_batches`` does.
    Adds n_tokens, bucket (from 0, shortest first), padded_to (the bucket's boundary),
    batch (from 0 within the bucket) and place (within the batch). A batch holds as
    many documents as fit ``token_budget`` when padded; a document longer than the
    budget is a batch of its own. NULL lengths count as 0. Boundaries are optimal for
    the histogram of all documents, binned to nine significant bits; each bin is
    represented by its longest document. ``order`` is a pair (piece, columns) that
    fixes which documents meet in a batch, see ``with_group_position``; by default it
    is a hash of the id, which spreads similar documents. Columns of the added names
    that ``documents`` already has are replaced.
    """
    added = ["n_tokens", "bucket", "padded_to", "batch", "place"]
    documents = documents.withColumn("__length", F.coalesce(length, F.lit(0)).cast("long")).drop(*added)
    histogram = (
        documents.groupBy(length_bin(F.col("__length")).alias("bin"))
        .agg(F.max("__length").alias("longest"), F.count("*").alias("n"))
        .orderBy("bin")
        .collect()
    )
    boundaries = optimal_boundaries([r.longest for r in histogram], [r.n for r in histogram], n_buckets)
    n_rows = sum(r.n for r in histogram)
    limits = F.array(*[F.lit(b).cast("long") for b in boundaries]) if boundaries else F.array(F.lit(0).cast("long"))
    # Inside transform, the length is a bound variable: it is counted once per document, not once per boundary.
    with_bucket = F.transform(
        F.array("__length"), lambda n: F.struct(n.alias("n"), F.size(F.filter(limits, lambda b: b < n)).alias("bucket"))
    )[0]
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    piece, columns = order or (hash_pieces(id_column, n_rows), [F.xxhash64(id_column, F.lit(1)), F.col(id_column)])
    bucketed = (
        documents.withColumn("__length", with_bucket)
        .withColumns({"n_tokens": F.col("__length.n"), "bucket": F.col("__length.bucket")})
        .withColumn("padded_to", F.element_at(limits, F.col("bucket") + 1))
        .drop("__length")
    )
    return (
        with_group_position(bucketed, "bucket", piece, columns, "__at")
        .withColumn("batch", F.floor(F.col("__at") / per_batch))
        .withColumn("place", (F.col("__at") % per_batch).cast("int"))
        .drop("__at")
    )


def packed_batches(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """The length bucket and batch of every document, with its padding, in tokens. Each text is encoded once."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = save_table(with_token_count(documents, rank_path or default_ranks()), "token-counts")
    packed = pack_by_length(counted, F.col("n_tokens"))
    return packed.select(
        "doc_id", "n_tokens", "bucket", "padded_to", "batch", "place",
        (F.col("padded_to") - F.col("n_tokens")).alias("padding"),
    )
