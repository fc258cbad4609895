"""Judging submitted predictions against multi-label gold topic codes.

Verdicts: 'S' (skipped) when the article has no gold code, 'T' when the
prediction equals any gold code exactly, otherwise 'F'. A NULL prediction
equals nothing. Gold codes are the items of the current label line containing
'CAT', lower-cased; the prediction is compared as submitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebayes.functions.labels import select_label_set
from wirebayes.functions.text import ascii_lower
from wirebayes.operators.common import safe_ratio, top_per_group
from wirebayes.operators.labels import current_label_lines


def chosen_predictions(submissions: DataFrame) -> DataFrame:
    """run_id, doc_id, prediction, submitted_at: the latest submission per run and article.

    Ties on submitted_at go to the smallest prediction, NULL last.
    """
    return top_per_group(
        submissions.select("run_id", "doc_id", "prediction", "submitted_at"),
        ["run_id", "doc_id"],
        [F.col("submitted_at").desc(), F.col("prediction").asc_nulls_last()],
    )


def gold_labels(article_topics: DataFrame) -> DataFrame:
    """doc_id, gold_labels: lower-cased 'CAT' codes of the current line, in line order."""
    return current_label_lines(article_topics).select("doc_id", select_label_set("label_line").alias("gold_labels"))


def verdict(prediction, gold) -> F.Column:
    return (
        F.when(F.size(gold) == 0, F.lit("S"))
        .when(F.coalesce(F.array_contains(gold, prediction), F.lit(False)), F.lit("T"))
        .otherwise(F.lit("F"))
    )


def prediction_verdicts(submissions: DataFrame, article_topics: DataFrame) -> DataFrame:
    """run_id, doc_id, prediction, gold_labels, verdict for articles on both sides."""
    joined = chosen_predictions(submissions).join(gold_labels(article_topics), "doc_id")
    return joined.select(
        "run_id", "doc_id", "prediction", "gold_labels", verdict(F.col("prediction"), F.col("gold_labels")).alias("verdict")
    )


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """run_id, verdict, n (verdicts that do not occur give no row)."""
    return verdicts.groupBy("run_id", "verdict").agg(F.count("*").alias("n"))


def accuracy_table(verdicts: DataFrame, group: list[str]) -> DataFrame:
    """group..., n_true, n_false, n_skipped, accuracy = T / (T + F), NULL when nothing is judged."""
    counted = verdicts.groupBy(*group).agg(
        F.count_if(F.col("verdict") == "T").alias("n_true"),
        F.count_if(F.col("verdict") == "F").alias("n_false"),
        F.count_if(F.col("verdict") == "S").alias("n_skipped"),
    )
    return counted.withColumn("accuracy", safe_ratio(F.col("n_true"), F.col("n_true") + F.col("n_false")))


def accuracy_by_run(submissions: DataFrame, counts: DataFrame) -> DataFrame:
    """run_id, n_true, n_false, n_skipped, accuracy of every run in ``submissions``.

    ``counts`` has run_id, verdict, n. Runs without a judged article have accuracy NULL.
    """
    n = {v: F.coalesce(F.sum(F.when(F.col("verdict") == v, F.col("n"))), F.lit(0)).cast("bigint") for v in "TFS"}
    runs = submissions.select("run_id").distinct().join(counts, "run_id", "left")
    totals = runs.groupBy("run_id").agg(n["T"].alias("n_true"), n["F"].alias("n_false"), n["S"].alias("n_skipped"))
    return totals.withColumn("accuracy", safe_ratio(F.col("n_true"), F.col("n_true") + F.col("n_false")))


def per_class_metrics(verdicts: DataFrame) -> DataFrame:
    """run_id, label, tp, fp, fn, precision, recall, f1 over pairs with gold codes.

    Two narrow passes over the judged pairs -- one per gold code, one per
    prediction -- feed a single group-by on (run_id, label).
    """
    pairs = verdicts.filter(F.size("gold_labels") > 0).select(
        "run_id", "prediction", F.array_distinct("gold_labels").alias("gold")
    )
    from_gold = pairs.select(
        "run_id",
        F.explode("gold").alias("label"),
        "prediction",
    ).select(
        "run_id",
        "label",
        F.when(F.col("prediction") == F.col("label"), 1).otherwise(0).alias("tp"),
        F.lit(0).alias("fp"),
        F.when(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)), 0).otherwise(1).alias("fn"),
    )
    from_prediction = pairs.filter(F.col("prediction").isNotNull()).select(
        "run_id",
        F.col("prediction").alias("label"),
        F.lit(0).alias("tp"),
        F.when(F.array_contains("gold", F.col("prediction")), 0).otherwise(1).alias("fp"),
        F.lit(0).alias("fn"),
    )
    totals = from_gold.unionByName(from_prediction).groupBy("run_id", "label").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return totals.select(
        "run_id",
        "label",
        "tp",
        "fp",
        "fn",
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def verdicts_by_prediction(verdicts: DataFrame) -> DataFrame:
    """run_id, prediction (NULL its own group), verdict, n."""
    return verdicts.groupBy("run_id", "prediction", "verdict").agg(F.count("*").alias("n"))


def confusion_matrix(verdicts: DataFrame) -> DataFrame:
    """run_id, prediction, gold_label, n_articles, n_single (articles with one gold code only).

    A right prediction counts once, under the code it matches; any other counts under
    each gold code of its article.
    """
    judged = verdicts.filter(F.size("gold_labels") > 0).withColumn("gold", F.array_distinct("gold_labels"))
    under = F.when(F.col("verdict") == "T", F.array("prediction")).otherwise(F.col("gold"))
    return (
        judged.select("run_id", "prediction", F.explode(under).alias("gold_label"), (F.size("gold") == 1).alias("single"))
        .groupBy("run_id", "prediction", "gold_label")
        .agg(F.count("*").alias("n_articles"), F.count_if("single").alias("n_single"))
    )


def normalized_prediction(c) -> F.Column:
    """Prediction with spaces trimmed and ASCII letters lower-cased."""
    return ascii_lower(F.trim(c))


def run_agreement(submissions: DataFrame) -> DataFrame:
    """run_a, run_b, n_both, n_agree, agreement for every pair of runs (run_a < run_b).

    After choosing one prediction per run and article, each article holds at
    most one row per run. Its runs are gathered into one small array per
    article (bounded by the number of runs) and the run pairs are formed inside
    that row.
    """
    chosen = chosen_predictions(submissions).select(
        "doc_id", "run_id", normalized_prediction(F.col("prediction")).alias("p")
    )
    per_doc = chosen.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("run_id", "p"))).alias("runs"))
    pairs = F.flatten(
        F.transform(
            "runs",
            lambda a, i: F.transform(
                F.slice(F.col("runs"), i + 2, F.size("runs")),
                lambda b: F.struct(
                    a["run_id"].alias("run_a"),
                    b["run_id"].alias("run_b"),
                    F.coalesce(a["p"] == b["p"], F.lit(False)).alias("agree"),
                ),
            ),
        )
    )
    counted = per_doc.select(F.inline(pairs)).groupBy("run_a", "run_b").agg(
        F.count("*").alias("n_both"), F.count_if("agree").alias("n_agree")
    )
    # Pairs of runs that never predict the same article still get a row: the
    # distinct run ids (one per run) are paired inside a single row.
    run_ids = submissions.select("run_id").distinct().agg(F.array_sort(F.collect_list("run_id")).alias("ids"))
    grid = run_ids.select(
        F.inline(
            F.flatten(
                F.transform(
                    "ids",
                    lambda a, i: F.transform(
                        F.slice(F.col("ids"), i + 2, F.size("ids")),
                        lambda b: F.struct(a.alias("run_a"), b.alias("run_b")),
                    ),
                )
            )
        )
    )
    return grid.join(counted, ["run_a", "run_b"], "left").select(
        "run_a",
        "run_b",
        F.coalesce("n_both", F.lit(0)).alias("n_both"),
        F.coalesce("n_agree", F.lit(0)).alias("n_agree"),
        safe_ratio(F.coalesce("n_agree", F.lit(0)), F.coalesce("n_both", F.lit(0))).alias("agreement"),
    )


def verdicts_at_submission(submissions: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Each submission judged by the label line valid when it was handed in, and by today's.

    Valid at a time is the highest revision issued until then, today the highest of all;
    equal revisions go to the latest. Submissions and label lines of an article are laid
    on one time line, along which the highest revision so far is carried: one shuffle,
    however many revisions there are. Articles without a label line are left out.
    """
    lines = label_lines.select(
        "doc_id", F.col("updated_at").alias("at"), F.struct("revision", "updated_at", "label_line").alias("line"),
        F.lit(None).cast("struct<run_id: string, prediction: string>").alias("submission"),
    )
    handed_in = submissions.select("run_id", "doc_id", "submitted_at", "prediction").distinct().select(
        "doc_id", F.col("submitted_at").alias("at"), F.lit(None).cast(lines.schema["line"].dataType).alias("line"),
        F.struct("run_id", "prediction").alias("submission"),
    )
    article = Window.partitionBy("doc_id")
    until_now = article.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    judged = (
        lines.unionByName(handed_in)
        .withColumn("then", F.max("line").over(until_now))
        .withColumn("today", F.max("line").over(article))
        .filter(F.col("submission").isNotNull() & F.col("today").isNotNull())
    )
    prediction = F.col("submission.prediction")
    return judged.select(
        "submission.run_id", "doc_id", F.col("at").alias("submitted_at"), "submission.prediction", "then.revision",
        verdict(prediction, select_label_set("then.label_line")).alias("verdict"),
        verdict(prediction, select_label_set("today.label_line")).alias("current_verdict"),
    )


def accuracy_rollup(verdicts: DataFrame) -> DataFrame:
    """Accuracy by run, by run and feed, by run and month, and by all three.

    ``verdicts`` has run_id, feed, month and verdict. ``level`` tells the subtotals from
    groups whose feed or month is unknown: both have NULL there.
    """
    levels = {"run": ["run_id"], "feed": ["run_id", "feed"], "month": ["run_id", "month"], "feed_month": ["run_id", "feed", "month"]}
    counted = verdicts.groupingSets([[F.col(c) for c in columns] for columns in levels.values()], "run_id", "feed", "month").agg(
        F.grouping("feed").alias("all_feeds"), F.grouping("month").alias("all_months"),
        *[F.count_if(F.col("verdict") == v).alias(name) for v, name in (("T", "n_true"), ("F", "n_false"), ("S", "n_skipped"))],
    )
    by_feed, by_month = F.col("all_feeds") == 0, F.col("all_months") == 0
    level = F.when(by_feed & by_month, "feed_month").when(by_feed, "feed").when(by_month, "month").otherwise("run")
    return counted.select(
        level.alias("level"), "run_id", "feed", "month", "n_true", "n_false", "n_skipped",
        safe_ratio(F.col("n_true"), F.col("n_true") + F.col("n_false")).alias("accuracy"),
    )


#: Times that the articles of two runs are drawn again to see how much their accuracy gap varies.
DRAWS = 20_000


def run_significance(verdicts: DataFrame) -> DataFrame:
    """The accuracy gap of every two runs on the articles both were judged on, with its 95 % interval.

    Drawing articles with replacement changes only how many are in favour of each run. So
    the articles are counted first, and each draw is one multinomial number of these counts:
    the work of drawing does not grow with the articles.
    """
    judged = verdicts.filter(F.col("verdict") != "S").select("doc_id", F.struct("run_id", (F.col("verdict") == "T").alias("right")).alias("run"))
    runs = judged.groupBy("doc_id").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    pairs = F.flatten(F.transform("runs", lambda a, i: F.transform(
        F.slice("runs", i + 2, F.size("runs")),
        lambda b: F.struct(a["run_id"].alias("run_a"), b["run_id"].alias("run_b"),
                           (a["right"].cast("int") - b["right"].cast("int")).alias("gain")),
    )))
    counted = runs.select(F.inline(pairs)).groupBy("run_a", "run_b").agg(
        F.count("*").alias("n"), F.count_if(F.col("gain") == 1).alias("a_only"), F.count_if(F.col("gain") == -1).alias("b_only")
    )

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for r in rows.itertuples():
                drawn = np.random.default_rng(0).multinomial(r.n, [r.a_only / r.n, r.b_only / r.n, 1 - (r.a_only + r.b_only) / r.n], DRAWS)
                low, high = np.percentile((drawn[:, 0] - drawn[:, 1]) / r.n, [2.5, 97.5])
                found.append((r.run_a, r.run_b, r.n, (r.a_only - r.b_only) / r.n, low, high, bool(low > 0 or high < 0)))
            yield pd.DataFrame(found, columns=["run_a", "run_b", "n_articles", "gap", "low", "high", "differs"])

    return counted.mapInPandas(
        draw, "run_a string, run_b string, n_articles long, gap double, low double, high double, differs boolean"
    )
