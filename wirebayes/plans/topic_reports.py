"""Reports on the topic model's predictions: confidence, drift of feeds and subtopics.

Each public function takes (spark, data_dir).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wirebayes.functions.text import ascii_lower
from wirebayes.functions.time import utc_month
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.common import safe_ratio, with_global_position
from wirebayes.operators.labels import current_label_lines
from wirebayes.plans.corpus import TopicCorpus
from wirebayes.plans.topic_model import fit_topic_model
from wirebayes.session import save_table

LEVELS = 10
#: A feed's topic mix has moved when more than this share of it differs from the labelled mix.
MOVED_SHARE = 0.25


def confidence_levels(corpus: TopicCorpus) -> DataFrame:
    """Labelled test articles with their prediction's margin and level of confidence, 1 to LEVELS, least confident first.

    ``others`` holds how far each other class's log score lies below that of the prediction.
    The articles are put in order by a distributed sort; a level is a tenth of them.
    """
    ranked = nb.ranked(F.col("scores"))
    judged = (
        nb.score_arrays(fit_topic_model(corpus), corpus.test_tokens())
        .withColumn("best", ranked[0])
        .join(corpus.labels.filter(F.size("labels") > 0), "doc_id")
        .select(
            "doc_id",
            F.greatest(F.col("best.score") - F.get(ranked, 1)["score"], F.when(F.size("scores") > 1, 0.0)).alias("margin"),
            F.array_contains("labels", F.col("best.label")).alias("correct"),
            F.transform(F.filter("scores", lambda s: s["label"] != F.col("best.label")), lambda s: s["score"] - F.col("best.score"))
            .alias("others"),
        )
    )
    placed = with_global_position(judged, [F.round("margin", nb.RANK_DECIMALS).asc_nulls_first(), F.col("doc_id")], "position")
    return placed.withColumn("level", (F.floor(LEVELS * F.col("position") / placed.count()) + 1).cast("int"))


def others_odds(exponent: Column | float) -> Column:
    """The odds of all other classes together against the prediction, its posterior tempered by ``exponent``."""
    return F.aggregate("others", F.lit(0.0), lambda so_far, below: so_far + F.exp(exponent * below))


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the predictions in ten levels of margin, least confident first."""
    return (
        confidence_levels(TopicCorpus(spark, data_dir)).groupBy("level")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if("correct").alias("n_correct"),
            F.min("margin").alias("min_margin"),
            F.avg(1 / (1 + others_odds(1.0))).alias("mean_posterior"),
        )
        .select("level", "n_articles", "n_correct", safe_ratio(F.col("n_correct"), F.col("n_articles")).alias("accuracy"),
                "min_margin", "mean_posterior")
    )


def calibrate(levels: DataFrame) -> DataFrame:
    """Per level, and over all as level 0, the exponent at which the mean tempered posterior equals the accuracy.

    ``levels`` has level, correct and others. Each round is one aggregation over all articles
    at the present exponents, one per level; Newton's method on the logarithm of the share
    left to the other classes gives the next ones. A step that leaves the range known to
    hold the solution halves that range instead. Only sums per level come to the driver.
    """
    spark = levels.sparkSession
    levels = save_table(levels.select("level", "correct", "others"), "confidence-levels")

    def sums(exponents: dict[int, float]) -> dict[int, Row]:
        """Per level: articles, correct ones, and for its own exponent and that of level 0 the left share and its slope."""
        own = F.element_at(F.create_map(*[F.lit(x) for pair in exponents.items() for x in pair]), F.col("level"))
        columns = []
        for name, b in (("own", own), ("all", F.lit(exponents[0]))):
            odds = others_odds(b)
            slope = F.aggregate("others", F.lit(0.0), lambda so_far, below: so_far + below * F.exp(b * below))
            columns += [F.sum(odds / (1 + odds)).alias(name), F.sum(slope / (1 + odds) ** 2).alias(f"{name}_slope")]
        # An exponent without limit leaves others only what ties with the prediction.
        ties = F.size(F.filter("others", lambda below: below > -(10.0**-nb.RANK_DECIMALS)))
        columns += [F.count("*").alias("n"), F.count_if("correct").alias("right"), F.sum(ties / (1 + ties)).alias("least")]
        found = {r.level: r for r in levels.groupBy("level").agg(*columns).collect()}
        whole = {c: sum(r[c] for r in found.values()) for c in ("all", "all_slope", "n", "right", "least")}
        return found | {0: Row(**whole, own=whole["all"], own_slope=whole["all_slope"])}

    every_level = dict.fromkeys(range(LEVELS + 1), 1.0)
    first, at_zero = sums(every_level), sums(dict.fromkeys(every_level, 0.0))
    if not first[0].n:
        return spark.createDataFrame([], CALIBRATION)
    # A share between what the largest and the smallest exponent leave has exactly one solution.
    exponents = {k: 1.0 for k, r in first.items() if r.least < r.n - r.right <= at_zero[k].own * (1 + 1e-12)}
    low, high, found, open_levels = dict.fromkeys(exponents, 0.0), dict.fromkeys(exponents, math.inf), first, set(exponents)
    while open_levels:
        for k in sorted(open_levels):
            r, b, wrong = found[k], exponents[k], found[k].n - found[k].right
            if r.own > wrong:
                low[k] = b
            else:
                high[k] = b
            step = b - math.log(r.own / wrong) * r.own / r.own_slope if r.own and r.own_slope else math.nan
            if not low[k] < step < high[k]:
                step = (low[k] + high[k]) / 2 if high[k] < math.inf else 2 * b
            exponents[k] = step
            if abs(step - b) <= 1e-12 * max(b, 1e-3) or high[k] < 1e-12:
                open_levels.discard(k)
        found = sums(every_level | exponents)
    rows = [
        (k, r.n, r.right / r.n, 1 - r.own / r.n, exponents.get(k), 1 - found[k].all / r.n if 0 in exponents else None)
        for k, r in sorted(first.items())
    ]
    return spark.createDataFrame(rows, CALIBRATION)


CALIBRATION = "level int, n_articles long, accuracy double, mean_posterior double, exponent double, tempered_posterior double"


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far posteriors must be tempered to match the accuracy at each level of confidence.

    An exponent below 1 means that the posteriors are overconfident.
    """
    return calibrate(confidence_levels(TopicCorpus(spark, data_dir)))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's monthly mix of predicted topics beside the mix of its labels.

    mix_shift is the share of the mix that would have to change topic to match the labels;
    a feed's month has moved when that is more than MOVED_SHARE.
    """
    corpus = TopicCorpus(spark, data_dir)
    articles = corpus.current.select("doc_id", F.struct("feed").alias("of"), "published_at")
    predictions = nb.predict(fit_topic_model(corpus), corpus.test_tokens()).select("doc_id", F.col("prediction").alias("label"))
    predicted = (
        predictions.join(articles.filter("published_at is not null"), "doc_id")
        .groupBy("of", utc_month("published_at").alias("month"), "label").agg(F.count("*").alias("n_predicted"))
    )
    labelled = (
        articles.join(corpus.labels, "doc_id").select("of", F.explode(F.array_distinct("labels")).alias("label"))
        .groupBy("of", "label").agg(F.count("*").alias("n"))
    )
    labelled = labelled.select("of", "label", (F.col("n") / F.sum("n").over(Window.partitionBy("of"))).alias("labelled_share"))
    months = predicted.select("of", "month").distinct()
    cells = predicted.select("of", "month", "label").union(
        months.join(labelled, "of").select("of", "month", "label")
    ).distinct()
    has_labels = labelled.select("of", F.lit(0.0).alias("none")).distinct()
    month = Window.partitionBy("of", "month")
    return (
        cells.join(predicted, ["of", "month", "label"], "left").join(labelled, ["of", "label"], "left").join(has_labels, "of", "left")
        .withColumn("n_predicted", F.coalesce("n_predicted", F.lit(0)))
        .withColumn("labelled_share", F.coalesce("labelled_share", "none"))
        .withColumn("predicted_share", F.col("n_predicted") / F.sum("n_predicted").over(month))
        .withColumn("mix_shift", F.sum(F.abs(F.col("predicted_share") - F.col("labelled_share"))).over(month) / 2)
        .select("of.feed", "month", "label", "n_predicted", "predicted_share", "labelled_share", "mix_shift",
                (F.col("mix_shift") > MOVED_SHARE).alias("moved"))
    )


def initial(code: str) -> Column:
    """The first letter of a topic code, leading white space and case ignored."""
    return ascii_lower(F.substring(F.regexp_replace(code, r"^\s+", ""), 1, 1))


def subtopic_codes(article_topics: DataFrame) -> DataFrame:
    """doc_id, initial, code: the codes of each current label line that are not top-level topics."""
    code = F.explode(F.split(F.coalesce("label_line", F.lit("")), ",")).alias("code")
    return (
        current_label_lines(article_topics).select("doc_id", code)
        .filter(F.col("code").rlike(r"\S") & ~ascii_lower(F.col("code")).contains("cat"))
        .select("doc_id", initial("code").alias("initial"), "code")
    )


def classify_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic of each test article and, within it, the most likely finer code.

    All topics' models are trained in one pass, keyed by the topic's first letter, which its
    codes share.
    """
    corpus = TopicCorpus(spark, data_dir)
    tests = corpus.test_tokens()
    topics = nb.predict(fit_topic_model(corpus), tests).select(
        "doc_id", F.col("prediction").alias("topic"), initial("prediction").alias("initial")
    )
    examples = corpus.train_tokens().join(subtopic_codes(corpus.article_topics), "doc_id").select(
        "initial", F.col("code").alias("label"), "tokens"
    )
    try:
        model = nb.fit(examples, by="initial", need_terms=False)
    except nb.EmptyModelError:
        return topics.select("doc_id", "topic", F.lit(None).cast("string").alias("subtopic"))
    known = tests.join(topics, "doc_id").filter(F.col("initial").isin(list(model.summaries)))
    best = nb.predict(model, known.select("initial", "doc_id", "tokens")).select("doc_id", F.col("prediction").alias("subtopic"))
    return topics.select("doc_id", "topic").join(best, "doc_id", "left")
