"""Neighbouring words: which pairs occur together more often than chance explains."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebayes.session import materialize

#: Strength from which a pair is listed: by chance, fewer than one pair in a thousand gets there.
LEAST_STRENGTH = 10.83


def neighbouring_pairs(token_sets: DataFrame) -> DataFrame:
    """word_a, word_b, n: every two neighbouring tokens of one document, with their count."""
    pairs = F.arrays_zip(F.col("tokens").alias("word_a"), F.slice("tokens", 2, F.size("tokens")).alias("word_b"))
    # The last token has no neighbour after it.
    return token_sets.select(F.inline(pairs)).filter("word_b is not null").groupBy("word_a", "word_b").agg(F.count("*").alias("n"))


def log_likelihood_ratio(n: Column, n_a: Column, n_b: Column, total: Column) -> Column:
    """How far a pair's table of counts is from independence: twice the sum of O * ln(O / E) over its four cells."""
    cells = [(n, n_a, n_b), (n_a - n, n_a, total - n_b), (n_b - n, total - n_a, n_b), (total - n_a - n_b + n, total - n_a, total - n_b)]
    terms = [F.when(seen > 0, seen * F.log(seen.cast("double") * total / (row.cast("double") * column))).otherwise(0.0)
             for seen, row, column in cells]
    return 2 * sum(terms[1:], terms[0])


def collocations(token_sets: DataFrame, stop_terms: Iterable[str], least_strength: float = LEAST_STRENGTH) -> DataFrame:
    """word_a, word_b, n, expected, strength of pairs that occur twice or more and more often than expected.

    Stop words count as neighbours but are not listed. The counts of single words come from
    the pair counts, so the text is read once, and only pairs that can be listed are joined.
    """
    pairs = materialize(neighbouring_pairs(token_sets))
    first = pairs.groupBy("word_a").agg(F.sum("n").alias("n_a"))
    second = pairs.groupBy("word_b").agg(F.sum("n").alias("n_b"))
    total = F.lit(pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0])
    stops = list(stop_terms)
    listed = pairs.filter((F.col("n") >= 2) & ~F.col("word_a").isin(stops) & ~F.col("word_b").isin(stops))
    return (
        listed.join(first, "word_a").join(second, "word_b")
        .select("word_a", "word_b", "n", (F.col("n_a").cast("double") * F.col("n_b") / total).alias("expected"),
                log_likelihood_ratio(F.col("n"), F.col("n_a"), F.col("n_b"), total).alias("strength"))
        .filter((F.col("n") > F.col("expected")) & (F.col("strength") >= least_strength))
    )
