"""All labels of a document: one yes-or-no Naive Bayes model per label, trained and applied together."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebayes.operators.naive_bayes import RANK_DECIMALS, doc_terms, example_counts
from wirebayes.session import materialize


def predict_label_sets(training: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id, label, gap: every label whose yes side is likelier than its no side, or else the nearest one.

    ``training`` has labels (non-empty) and tokens, one row per document; ``docs`` has doc_id,
    tokens. The yes side of a label's add-one model is trained on the documents that have it,
    the no side on all others. Counts of the no side are those of all documents less those of
    the yes side, so all models come from one set of counts, and each term of a document is
    joined once. A label that every training document has is given to all, with gap NULL.
    """
    # Every document counts once under each of its labels, and once under NULL, which stands for all.
    everything = F.concat(F.array_distinct("labels"), F.array(F.lit(None).cast("string")))
    counts = materialize(example_counts(training.select(F.explode(everything).alias("label"), "tokens")))
    is_term = F.col("term").isNotNull()
    sizes = counts.groupBy("label").agg(
        F.sum(F.when(~is_term, F.col("n"))).alias("docs"), F.coalesce(F.sum(F.when(is_term, F.col("n"))), F.lit(0)).alias("tokens"),
        F.count("term").alias("terms"),
    ).collect()
    total = next((r for r in sizes if r.label is None), None)
    if total is None:
        raise ValueError("no training document has a label")
    models = [
        {
            "label": r.label,
            "prior": math.log(r.docs / (total.docs - r.docs)) if r.docs < total.docs else None,
            "per_token": math.log((total.tokens - r.tokens + total.terms) / (r.tokens + total.terms)) if total.terms else 0.0,
        }
        for r in sizes if r.label is not None
    ]
    constant = F.from_json(F.lit(json.dumps(models)), "array<struct<label: string, prior: double, per_token: double>>")
    by_term = counts.filter(is_term).groupBy("term").agg(
        F.max(F.when(F.col("label").isNull(), F.col("n"))).alias("n_all"),
        F.map_from_entries(F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", "n")))).alias("n_yes"),
    )
    n_yes = F.coalesce(F.element_at("n_yes", F.col("label")), F.lit(0))
    adds = F.col("m") * (F.log(n_yes + F.lit(1.0)) - F.log(F.coalesce("n_all", F.lit(0)) - n_yes + F.lit(1.0)))
    gaps = (
        doc_terms(docs).join(by_term, "term", "left")
        .select("doc_id", "len", "m", "n_all", "n_yes", F.inline(constant))
        .groupBy("doc_id", "len", "label", "prior", "per_token").agg(F.sum(adds).alias("terms"))
        .select("doc_id", "label", (F.col("prior") + F.col("len") * F.col("per_token") + F.col("terms")).alias("gap"))
    )
    nearest_first = Window.partitionBy("doc_id").orderBy(F.round("gap", RANK_DECIMALS).desc_nulls_first(), "label")
    given = F.col("gap").isNull() | (F.round("gap", RANK_DECIMALS) > 0) | (F.col("place") == 1)
    return gaps.withColumn("place", F.row_number().over(nearest_first)).filter(given).drop("place")
