"""Model experiments: cross-validation, smoothing strengths and stop-list variants.

Examples are counted in one pass for all models of an experiment: by fold for
cross-validation, once for all smoothing strengths, by variant for stop lists.
The scoring join matches documents to the model of their own key. Each public
function takes (spark, data_dir).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.functions.text import drop_short, remove_terms, tokens
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.common import safe_ratio
from wirebayes.operators.evaluate import accuracy_table, verdict
from wirebayes.plans.corpus import MIN_TEST_TOKEN_LEN, TopicCorpus
from wirebayes.plans.text_stats import zipf_stop_words
from wirebayes.plans.topic_model import fit_topic_model

FOLDS = 5
DEFAULT_ALPHAS = (0.1, 0.5, 1.0, 2.0)


def cross_validation(corpus: TopicCorpus, folds: int = FOLDS) -> tuple[DataFrame, nb.NaiveBayesModel]:
    """Labelled training articles with their fold, and a model per fold that has not seen it.

    Examples are counted once, by their own fold. A fold's model is the sum over all folds
    less that fold.
    """
    stops = corpus.stop_terms(None)
    labelled = (
        corpus.docs("train")
        .join(corpus.labels, "doc_id")
        .filter(F.size("labels") > 0)
        .select("doc_id", "labels", (F.col("doc_id") % folds).cast("int").alias("fold"), remove_terms(tokens("text"), stops).alias("tokens"))
    )
    examples = labelled.select("fold", F.explode("labels").alias("label"), "tokens")
    own = nb.example_counts(examples, by="fold").groupBy("label", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("fold", "n"))).alias("own"), F.sum("n").alias("total")
    )
    each_fold = F.explode(F.array(*[F.lit(f) for f in range(folds)])).alias("fold")
    others = own.select("label", "term", "own", "total", each_fold).select(
        "fold", "label", "term", (F.col("total") - F.coalesce(F.element_at("own", F.col("fold")), F.lit(0))).alias("n")
    )
    counts = others.filter("n > 0").persist(StorageLevel.MEMORY_AND_DISK)
    return labelled, nb.fit_from_counts(counts, by="fold")


def cross_validated_accuracy(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Per fold: held-out articles, correct predictions and accuracy."""
    labelled, model = cross_validation(TopicCorpus(spark, data_dir), folds)
    held_out = labelled.select("fold", "doc_id", drop_short("tokens", MIN_TEST_TOKEN_LEN).alias("tokens"))
    predicted = nb.predict(model, held_out).join(labelled.select("doc_id", "labels"), "doc_id")
    correct = F.coalesce(F.array_contains("labels", F.col("prediction")), F.lit(False))
    return predicted.groupBy("fold").agg(
        F.count("*").alias("n_articles"), F.count_if(correct).alias("n_correct")
    ).select("fold", "n_articles", "n_correct", safe_ratio(F.col("n_correct"), F.col("n_articles")).alias("accuracy"))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training articles whose labels lack the topic preferred by a model that never saw them.

    gap is how far that topic's log score lies above the best of the article's own labels.
    """
    labelled, model = cross_validation(TopicCorpus(spark, data_dir))
    held_out = labelled.select("fold", "doc_id", drop_short("tokens", MIN_TEST_TOKEN_LEN).alias("tokens"))
    scored = nb.score_arrays(model, held_out).join(labelled.select("doc_id", "labels"), "doc_id")
    own = F.array_max(F.transform(F.filter("scores", lambda s: F.array_contains("labels", s["label"])), lambda s: s["score"]))
    return (
        scored.withColumn("best", nb.ranked(F.col("scores"))[0])
        .filter(~F.array_contains("labels", F.col("best.label")))
        .select("doc_id", "labels", F.col("best.label").alias("prediction"),
                F.greatest(F.col("best.score") - own, own - own).alias("gap"))
    )


def _judged(predicted: DataFrame, corpus: TopicCorpus, key: str) -> DataFrame:
    """Accuracy per model key of predictions for current test articles against current labels.

    Articles without a label row are judged 'S' like those without a code.
    """
    gold = predicted.join(corpus.labels, "doc_id", "left").select(
        key, verdict(F.col("prediction"), F.coalesce("labels", F.array().cast("array<string>"))).alias("verdict")
    )
    return accuracy_table(gold, [key])


def smoothing_sweep(spark: SparkSession, data_dir: str, alphas: Sequence[float] = DEFAULT_ALPHAS) -> DataFrame:
    """Held-out accuracy of the topic model for each smoothing strength; the counts are the same for all."""
    corpus = TopicCorpus(spark, data_dir)
    predicted = nb.predict(fit_topic_model(corpus), corpus.test_tokens(), [float(a) for a in alphas])
    return _judged(predicted, corpus, "alpha").select("alpha", "n_true", "n_false", "n_skipped", "accuracy")


def stop_list_variants(corpus: TopicCorpus, zipf_terms: int = 20) -> dict[str, list[str]]:
    """Stop lists compared by the ablation: none, base, both lists, base plus Zipf head."""
    english = corpus.stop_terms(["english"])
    zipf = [r.term for r in zipf_stop_words(corpus.spark, corpus.data_dir, zipf_terms, ("english",)).collect()]
    return {
        "none": [],
        "english": english,
        "all": corpus.stop_terms(["english", "news"]),
        "english_zipf": sorted(set(english) | set(zipf)),
    }


def under_each_list(docs: DataFrame, variants: dict[str, list[str]]) -> DataFrame:
    """doc_id, variant, tokens: every document without the terms of each stop list. Texts are split into tokens once."""
    kept = [
        F.struct(F.lit(name).alias("variant"), remove_terms("tokens", terms).alias("tokens"))
        for name, terms in variants.items()
    ]
    return docs.select("doc_id", F.inline(F.array(*kept)))


def stop_list_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the topic model under each stop-list variant."""
    corpus = TopicCorpus(spark, data_dir)
    variants = stop_list_variants(corpus)

    examples = nb.training_examples(corpus.train_tokens(stop_lists=False), corpus.labels).select("label", "tokens")
    # Examples are counted once, with all terms. A variant's counts are those of the terms it keeps.
    keeps = [F.when(F.col("term").isNull() | ~F.col("term").isin(terms), F.lit(name)) for name, terms in variants.items()]
    variant = F.explode(F.array_compact(F.array(*keeps))).alias("variant")
    counts = nb.example_counts(examples).select(variant, "label", "term", "n")
    model = nb.fit_from_counts(counts.persist(StorageLevel.MEMORY_AND_DISK), by="variant")
    predicted = nb.predict(model, under_each_list(corpus.test_tokens(stop_lists=False), variants))
    return _judged(predicted, corpus, "variant").select("variant", "n_true", "n_false", "n_skipped", "accuracy")
