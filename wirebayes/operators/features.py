"""Term features: lengths, counts, TF, DF, IDF, TF-IDF, vocabularies and count vectors.

Every operator takes a DataFrame of (doc_id, tokens) -- cleaned tokens,
stop-word-free tokens or raw white-space tokens alike -- so the same plan
serves each variant. Term frequency is length-normalised with true division;
IDF is ln(N / df), natural log, unsmoothed; nothing is vector-normalised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebayes.operators.common import top_per_group, with_global_position
from wirebayes.session import save_table


def document_lengths(token_sets: DataFrame) -> DataFrame:
    """doc_id, n_tokens (repeats counted)."""
    return token_sets.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"))


def counted_terms(tokens: str) -> Column:
    """The distinct terms of a token array with their counts: array<struct<term, n>>.

    Equal tokens stand together once sorted; a term's count is the way to the next term.
    """
    def runs(ordered: Column) -> Column:
        starts = F.filter(
            F.transform(ordered, lambda t, i: F.when((i == 0) | (t != F.get(ordered, i - 1)), i)), lambda i: i.isNotNull()
        )
        return with_value(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(ordered, i).alias("term"),
            (F.coalesce(F.get(at, k + 1), F.size(ordered)) - i).cast("bigint").alias("n"),
        )))

    return with_value(F.sort_array(tokens), runs)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def term_counts(token_sets: DataFrame, with_length: bool = False) -> DataFrame:
    """doc_id, term, n (and len when asked): one row per document and distinct term.

    Each document is counted on its own, so memory is bounded by the longest document,
    not by the number of documents in a task.
    """
    length = ["len"] if with_length else []
    return with_length_first(token_sets, ["doc_id"]).select("doc_id", "len", F.inline(counted_terms("tokens"))).select(
        "doc_id", *length, "term", "n"
    )


def with_length_first(token_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys..., len, tokens: the length is taken before the tokens are turned into rows.

    If it were taken afterwards, each of a document's rows would carry a copy of all its tokens.
    """
    return token_sets.select(*keys, F.size("tokens").alias("len"), "tokens")


def term_frequency(token_sets: DataFrame) -> DataFrame:
    """doc_id, term, tf = n / len."""
    return term_counts(token_sets, with_length=True).select(
        "doc_id", "term", (F.col("n") / F.col("len")).alias("tf")
    )


def document_frequency(token_sets: DataFrame) -> DataFrame:
    """term, df: number of documents containing the term."""
    return (
        token_sets.select(F.explode(F.array_distinct("tokens")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


def inverse_document_frequency(token_sets: DataFrame) -> DataFrame:
    """term, df, idf = ln(N / df), N counting every document (empty ones included).

    N is a scalar subquery over the documents, evaluated once by Spark and
    folded into the plan as a constant.
    """
    n_docs = token_sets.agg(F.count("*")).scalar()
    return document_frequency(token_sets).select("term", "df", F.log(n_docs / F.col("df")).alias("idf"))


def tfidf_weights(token_sets: DataFrame) -> DataFrame:
    """doc_id, term, tf, idf, tfidf: one row per document and distinct term.

    The IDF of all terms is saved first. It has one row per term, so Spark knows its size and
    sends it to the documents' terms, which then stay where they are; a vocabulary too large
    for that is joined by a shuffle. The terms themselves are never stored.
    """
    idf = save_table(inverse_document_frequency(token_sets).select("term", "idf"), "idf")
    tf = F.col("n") / F.col("len")
    return term_counts(token_sets, with_length=True).join(idf, "term").select(
        "doc_id", "term", tf.alias("tf"), "idf", (tf * F.col("idf")).alias("tfidf")
    )


def tf_idf(token_sets: DataFrame) -> DataFrame:
    """doc_id, term, tfidf."""
    return tfidf_weights(token_sets).select("doc_id", "term", "tfidf")


def top_tfidf_terms(token_sets: DataFrame, k: int = 5) -> DataFrame:
    """Each document's k terms of highest TF-IDF (ties to the smaller term), ranked from 1."""
    return top_per_group(
        tf_idf(token_sets), ["doc_id"], [F.col("tfidf").desc(), F.col("term").asc()], k, rank_col="rank"
    ).select("doc_id", "term", "tfidf", "rank")


def vocabulary(terms: DataFrame) -> DataFrame:
    """term, term_id: distinct terms numbered from 0 in ascending binary order.

    Dense ids come from a distributed sort plus per-partition offsets, never
    from a single-task global window.
    """
    distinct = terms.select("term").distinct()
    return with_global_position(distinct, [F.col("term").asc()], "term_id").select("term", "term_id")


def count_vectors(token_sets: DataFrame, vocab: DataFrame) -> DataFrame:
    """doc_id, vector: map term_id -> count over the vocabulary; unknown terms left out.

    Documents without a known term get an empty map. Each map is built from
    one document's own distinct terms, so its size is bounded by that document.
    """
    counts = term_counts(token_sets).join(vocab, "term")
    per_doc = counts.groupBy("doc_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("term_id", "n")))).alias("vector")
    )
    empty = F.create_map().cast("map<bigint,bigint>")
    return token_sets.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("vector"), empty).alias("vector")
    )


def unit_vectors(token_sets: DataFrame) -> DataFrame:
    """doc_id, term, w: TF-IDF weights divided by the document's Euclidean norm.

    Zero weights and documents with a zero norm are dropped: they can never
    contribute to a cosine similarity. The weights are kept, as they are read for the norms too.
    """
    weights = tf_idf(token_sets).filter(F.col("tfidf") != 0).persist(StorageLevel.MEMORY_AND_DISK)
    norms = weights.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    return weights.join(norms, "doc_id").select("doc_id", "term", (F.col("tfidf") / F.col("norm")).alias("w"))

