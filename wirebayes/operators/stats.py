"""Corpus statistics: word frequencies, Zipf's law, length distributions,
vocabulary growth and approximate (sketch-based) summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebayes.functions.time import utc_month
from wirebayes.operators.common import with_global_position


def corpus_term_counts(token_sets: DataFrame) -> DataFrame:
    """term, n: occurrences over all documents (partial aggregation before the shuffle)."""
    return token_sets.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count("*").alias("n"))


def ranked_terms(counts: DataFrame) -> DataFrame:
    """term, n, rank: position by n descending then term ascending, from 1, no shared ranks."""
    positioned = with_global_position(counts, [F.col("n").desc(), F.col("term").asc()], "__pos")
    return positioned.select("term", "n", (F.col("__pos") + 1).alias("rank"))


def zipf_head(counts: DataFrame, exclude: DataFrame, k: int) -> DataFrame:
    """The k most frequent terms not in ``exclude`` (term column), ranked from 1."""
    kept = counts.join(exclude, "term", "left_anti")
    head = kept.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    # ``head`` holds at most k rows, so this window runs over k rows only.
    return head.select("term", "n", F.row_number().over(w).cast("bigint").alias("rank"))


def zipf_fit(ranked: DataFrame) -> DataFrame:
    """Least-squares fit of ln(n) against ln(rank): n_terms, slope, intercept, r2."""
    x, y = F.log(F.col("rank")), F.log(F.col("n"))
    sums = ranked.agg(
        F.count("*").alias("k"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    )
    k = F.col("k")
    sxx = F.col("sxx") - F.col("sx") * F.col("sx") / k
    syy = F.col("syy") - F.col("sy") * F.col("sy") / k
    sxy = F.col("sxy") - F.col("sx") * F.col("sy") / k
    enough = k >= 2
    slope = F.when(enough, F.try_divide(sxy, sxx))
    return sums.select(
        k.cast("bigint").alias("n_terms"),
        slope.alias("slope"),
        F.when(enough, (F.col("sy") - slope * F.col("sx")) / k).alias("intercept"),
        F.when(enough, F.try_divide(sxy * sxy, sxx * syy)).alias("r2"),
    )


def exact_percentiles(lengths: DataFrame, group: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """group..., p<P> for each P: the smallest length L with at least P% of the group <= L.

    Lengths are first reduced to a histogram (group, length, count) -- bounded
    by the number of distinct lengths -- and the cumulative counts come from a
    window over that histogram, so no group's raw rows meet in one task. The
    comparison is in integers: cum * 100 >= P * n.
    """
    hist = lengths.groupBy(*group, "n_tokens").agg(F.count("*").alias("c"))
    w = Window.partitionBy(*group).orderBy("n_tokens")
    cum = hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "total", F.sum("c").over(Window.partitionBy(*group))
    )
    aggs = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("n_tokens"))).alias(f"p{p}") for p in percents
    ]
    return cum.groupBy(*group).agg(*aggs)


def length_summary(lengths: DataFrame, group: Sequence[str]) -> DataFrame:
    """group..., n_articles, max_tokens, mean_tokens."""
    return lengths.groupBy(*group).agg(
        F.count("*").alias("n_articles"),
        F.max("n_tokens").alias("max_tokens"),
        F.avg("n_tokens").alias("mean_tokens"),
    )


def vocabulary_growth(dated_tokens: DataFrame) -> DataFrame:
    """month, n_articles, cum_tokens, cum_terms from (doc_id, published_at, tokens).

    Each term is reduced to the first month it occurs (one distributed
    aggregation); new terms per month are then summed cumulatively over the
    small per-month table.
    """
    docs = dated_tokens.select(utc_month("published_at").alias("month"), "tokens")
    per_month = docs.groupBy("month").agg(
        F.count("*").alias("n_articles"), F.sum(F.size("tokens")).cast("bigint").alias("n_tokens")
    )
    first_seen = (
        docs.select("month", F.explode("tokens").alias("term"))
        .groupBy("term")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count("*").alias("new_terms"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # One row per month: the window runs over the number of months only.
    return (
        per_month.join(first_seen, "month", "left")
        .select(
            "month",
            "n_articles",
            F.sum("n_tokens").over(w).cast("bigint").alias("cum_tokens"),
            F.sum(F.coalesce("new_terms", F.lit(0))).over(w).cast("bigint").alias("cum_terms"),
        )
    )
