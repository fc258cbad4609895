"""Multinomial Naive Bayes with additive smoothing, as joins and aggregates.

Model, for training examples (label, tokens) -- an article with k labels is k
examples -- and smoothing strength alpha (1 gives the add-one model):

  N      number of examples          N_c     examples of class c
  T_c    tokens of class c           V       distinct terms over all examples
  n(t,c) occurrences of term t in the examples of class c

  score(d, c) = ln(N_c / N) + sum over tokens t of d (repeats kept) of
                ln((n(t,c) + alpha) / (T_c + alpha V))

Only the non-zero counts are stored. The per-token sum is rearranged so that a
document needs only the terms the class has seen:

  score(d, c) = ln(N_c/N) + len(d) (ln alpha - ln(T_c + alpha V))
                + sum over distinct t in d with n(t,c) > 0 of m(t,d) (ln(n(t,c) + alpha) - ln alpha)

``fit`` runs one aggregation over the exploded examples: every example emits its
tokens plus one NULL marker, so a single group-by on (label, term) yields both
n(t,c) and N_c. The class-level summary (one row per class) is brought to the
driver and becomes one constant of the scoring plan, whatever the number of
classes; the term counts stay a distributed table. Scoring joins each test
document's distinct terms to the term counts and sums per document and class;
Spark picks the join. The counts of LANES classes stand side by side in one row,
so a term of a document is one row for all of them, not one per class.

Several models can be trained and applied at once by giving a key column
(``by``): cross-validation folds, smoothing strengths or stop-list variants.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebayes.operators.common import top_per_group
from wirebayes.operators.features import counted_terms
from wirebayes.session import materialize

# Rounding applied to scores only when choosing the best class, so that scores
# equal up to floating-point summation order fall to the label order.
TIE_DECIMALS = 6
# The same for ranks of terms and articles.
RANK_DECIMALS = 9
# So many classes share a row when documents are scored.
LANES = 8


@dataclass
class ClassSummary:
    label: str
    n_docs: float  # whole numbers, unless examples are weighted
    n_tokens: float


@dataclass
class ModelSummary:
    n_examples: float
    vocab_size: int
    alpha: float
    classes: list[ClassSummary] = field(default_factory=list)

    def log_prior(self, c: ClassSummary) -> float:
        return math.log(c.n_docs / self.n_examples)

    def log_unseen(self, c: ClassSummary, alpha: float | None = None) -> float:
        a = self.alpha if alpha is None else alpha
        if self.vocab_size == 0:
            return 0.0
        return math.log(a) - math.log(c.n_tokens + a * self.vocab_size)


class EmptyModelError(ValueError):
    """There is nothing to train on: no example, or no term in any example."""


@dataclass
class NaiveBayesModel:
    """A fitted model: per-model summaries on the driver, term counts as a table."""

    term_counts: DataFrame  # [by], label, term, n  (n > 0)
    summaries: dict  # model key (None without ``by``) -> ModelSummary
    by: str | None


def training_examples(docs: DataFrame, label_sets: DataFrame, by: str | None = None) -> DataFrame:
    """One example per document and item of its label set: [by], doc_id, label, tokens.

    ``docs`` has doc_id, tokens (and ``by`` when given); ``label_sets`` has
    doc_id, labels. Documents without a label row or with an empty set add
    nothing; an item listed twice gives two examples.
    """
    keys = [by] if by else []
    return docs.join(label_sets, "doc_id").select(*keys, "doc_id", F.explode("labels").alias("label"), "tokens")


def _check(condition: bool, message: str) -> None:
    if not condition:
        raise EmptyModelError(message)


def example_counts(examples: DataFrame, by: str | None = None) -> DataFrame:
    """[by], label, term, n of examples with columns [by], label, tokens; NULL-term rows hold N_c."""
    keys = [by] if by else []
    marker = F.lit(None).cast("string")
    return (
        examples.select(*keys, "label", F.explode(F.concat("tokens", F.array(marker))).alias("term"))
        .groupBy(*keys, "label", "term")
        .agg(F.count("*").alias("n"))
    )


def fit(examples: DataFrame, alpha: float = 1.0, by: str | None = None, need_terms: bool = True) -> NaiveBayesModel:
    """Train from examples with columns [by], label, tokens, smoothed by ``alpha``.

    Raises EmptyModelError when there are no examples or, unless ``need_terms`` is false,
    a model has an empty vocabulary. A model without terms predicts its largest prior.
    """
    return fit_from_counts(example_counts(examples, by).persist(StorageLevel.MEMORY_AND_DISK), alpha, by, need_terms)


def fit_from_counts(
    counts: DataFrame, alpha: float = 1.0, by: str | None = None, need_terms: bool = True, vocab_size: int | None = None
) -> NaiveBayesModel:
    """A model from a counts table: [by], label, term, n, with NULL-term rows holding N_c.

    The distinct terms are counted unless ``vocab_size`` (of a single model) is given.
    """
    keys = [by] if by else []
    per_class = (
        counts.groupBy(*keys, "label")
        .agg(
            F.sum(F.when(F.col("term").isNull(), F.col("n"))).alias("n_docs"),
            F.coalesce(F.sum(F.when(F.col("term").isNotNull(), F.col("n"))), F.lit(0)).alias("n_tokens"),
        )
        .filter(F.col("n_docs") > 0)
        .collect()
    )
    term_counts = counts.filter(F.col("term").isNotNull())
    if vocab_size is None:
        per_model = term_counts.groupBy(*keys).agg(F.count_distinct("term").alias("v")).collect()
        vocab = {(r[by] if by else None): r["v"] for r in per_model}
    else:
        vocab = {None: vocab_size}

    summaries: dict = {}
    for r in per_class:
        key = r[by] if by else None
        s = summaries.setdefault(key, ModelSummary(0, vocab.get(key, 0), float(alpha)))
        s.classes.append(ClassSummary(r["label"], r["n_docs"], r["n_tokens"]))
        s.n_examples += r["n_docs"]
    _check(len(summaries) > 0, "empty training set: no example has a label")
    for key, s in summaries.items():
        _check(s.n_examples > 0, f"empty training set for model {key!r}")
        _check(s.vocab_size > 0 or not need_terms, f"empty vocabulary for model {key!r}")
        s.classes.sort(key=lambda c: c.label)
    return NaiveBayesModel(term_counts, summaries, by)


def _constant(model: NaiveBayesModel, value, schema: str) -> Column:
    """``value(summary)`` of the row's model, as a constant of type ``schema``.

    The values travel as one JSON string that Spark parses once, so the plan does not
    grow with the number of classes.
    """
    if model.by is None:
        return F.from_json(F.lit(json.dumps(value(model.summaries[None]))), schema)
    pairs = {str(k): value(s) for k, s in model.summaries.items()}
    return F.element_at(F.from_json(F.lit(json.dumps(pairs)), f"map<string, {schema}>"), F.col(model.by).cast("string"))


def doc_terms(docs: DataFrame, by: str | None = None) -> DataFrame:
    """[by], doc_id, len, term, m: distinct terms of each document with their counts.

    A document without tokens keeps one row with a NULL term (m = 0), so every
    document survives the later joins. Each document is counted on its own, so memory
    does not grow with the number of documents in a task.
    """
    keys = [by] if by else []
    return (
        docs.select(*keys, "doc_id", F.size("tokens").alias("len"), "tokens")
        .select(*keys, "doc_id", "len", F.inline_outer(counted_terms("tokens")).alias("term", "m"))
        .withColumn("m", F.coalesce("m", F.lit(0)))
    )


def score_arrays(model: NaiveBayesModel, docs: DataFrame, alphas: list[float] | None = None) -> DataFrame:
    """[by], doc_id, scores: array<struct<label, score>> sorted by label.

    ``docs`` has doc_id, tokens (and the model key column when the model has one). With
    ``alphas``, the same counts are scored under each of these smoothing strengths, giving
    one row per document and ``alpha``; the terms are joined once for all of them.
    """
    return score_terms(model, doc_terms(docs, model.by), alphas)


def score_terms(model: NaiveBayesModel, terms: DataFrame, alphas: list[float] | None = None) -> DataFrame:
    """As ``score_arrays``, for documents whose terms are counted already (see ``doc_terms``)."""
    keys = [model.by] if model.by else []
    strengths = alphas or [next(iter(model.summaries.values())).alpha]
    # Logarithms are taken once per class and term, not once per term of a document.
    place = F.element_at(_constant(model, lambda s: {c.label: i for i, c in enumerate(s.classes)}, "map<string, int>"), F.col("label"))
    counts = model.term_counts.select(*keys, "term", "n", place.alias("place")).filter("place is not null")
    gains = [
        F.max(F.when(F.col("place") % LANES == lane, F.log(F.col("n") + a) - F.log(F.lit(a)))).alias(f"gain_{i}_{lane}")
        for i, a in enumerate(strengths) for lane in range(LANES)
    ]
    by_term = counts.groupBy(*keys, "term", F.floor(F.col("place") / LANES).cast("int").alias("part")).agg(*gains)
    joined = terms.join(by_term, [*keys, "term"], "left")
    sums = F.array(*[
        F.array(*[F.sum(F.col("m") * F.col(f"gain_{i}_{lane}")) for lane in range(LANES)]) for i in range(len(strengths))
    ])
    per_part = joined.groupBy(*keys, "doc_id", "len", "part").agg(sums.alias("sums"))
    seen = F.map_from_entries(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("part", "sums"))))
    per_doc = per_part.groupBy(*keys, "doc_id", "len").agg(seen.alias("seen"))
    constants = _constant(
        model,
        lambda s: [{"label": c.label, "part": i // LANES, "lane": i % LANES, "log_prior": s.log_prior(c),
                    "log_unseen": [s.log_unseen(c, a) for a in strengths]}
                   for i, c in enumerate(s.classes)],
        "array<struct<label: string, part: int, lane: int, log_prior: double, log_unseen: array<double>>>",
    )

    def scores(i: int) -> Column:
        return F.transform(
            constants,
            lambda c: F.struct(
                c["label"].alias("label"),
                (
                    c["log_prior"]
                    + F.col("len") * c["log_unseen"][i]
                    + F.coalesce(F.get(F.element_at("seen", c["part"])[i], c["lane"]), F.lit(0.0))
                ).alias("score"),
            ),
        )

    if alphas is None:
        return per_doc.select(*keys, "doc_id", scores(0).alias("scores"))
    each = F.array(*[F.struct(F.lit(float(a)).alias("alpha"), scores(i).alias("scores")) for i, a in enumerate(alphas)])
    return per_doc.select(*keys, "doc_id", F.inline(each)).select("alpha", *keys, "doc_id", "scores")


def ranked(scores: Column) -> Column:
    """Scores sorted best first: score descending (rounded for ties), then label ascending."""
    keyed = F.transform(
        scores,
        lambda s: F.struct(
            (-F.round(s["score"], TIE_DECIMALS)).alias("k"), s["label"].alias("label"), s["score"].alias("score")
        ),
    )
    return F.array_sort(keyed)


def score_documents(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """[by], doc_id, label, score: every document under every class of its model."""
    keys = [model.by] if model.by else []
    return score_arrays(model, docs).select(*keys, "doc_id", F.inline("scores"))


def predict(model: NaiveBayesModel, docs: DataFrame, alphas: list[float] | None = None) -> DataFrame:
    """[alpha], [by], doc_id, prediction, score: best class (ties to the smallest label)."""
    scored = score_arrays(model, docs, alphas)
    best = ranked(F.col("scores"))[0]
    return scored.withColumn("__best", best).select(
        *[c for c in scored.columns if c != "scores"],
        F.col("__best.label").alias("prediction"), F.col("__best.score").alias("score"),
    )


def prediction_margin(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """doc_id, prediction, runner_up, margin (NULL runner-up and margin with one class)."""
    keys = [model.by] if model.by else []
    r = ranked(F.col("scores"))
    first, second = r[0], F.get(r, 1)
    return score_arrays(model, docs).select(
        *keys,
        "doc_id",
        first["label"].alias("prediction"),
        second["label"].alias("runner_up"),
        F.greatest(first["score"] - second["score"], F.lit(0.0)).alias("margin"),
    )


def posterior_arrays(scored: DataFrame) -> DataFrame:
    """``scored`` with posteriors: array<struct<label, posterior>>, the softmax of its log scores, shifted by the best."""
    top = F.array_max(F.transform("scores", lambda s: s["score"]))
    total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s["score"] - F.col("__top")))
    posts = F.transform(
        "scores",
        lambda s: F.struct(s["label"].alias("label"), (F.exp(s["score"] - F.col("__top")) / F.col("__total")).alias("posterior")),
    )
    return scored.withColumn("__top", top).withColumn("__total", total).withColumn("posteriors", posts).drop("__top", "__total")


def class_posteriors(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """doc_id, label, posterior of every document under every class."""
    keys = [model.by] if model.by else []
    return posterior_arrays(score_arrays(model, docs)).select(*keys, "doc_id", F.inline("posteriors"))


def term_likelihoods(model: NaiveBayesModel) -> DataFrame:
    """Dense table: every class x every vocabulary term with prob and prior (single model)."""
    s = model.summaries[None]
    classes = _constant(
        model,
        lambda s: [{"label": c.label, "den": float(c.n_tokens + s.alpha * s.vocab_size), "prior": c.n_docs / s.n_examples}
                   for c in s.classes],
        "array<struct<label: string, den: double, prior: double>>",
    )
    vocab = model.term_counts.select("term").distinct()
    grid = vocab.select("term", F.inline(classes))
    return grid.join(model.term_counts, ["label", "term"], "left").select(
        "label",
        "term",
        ((F.coalesce(F.col("n"), F.lit(0)) + F.lit(s.alpha)) / F.col("den")).alias("prob"),
        "prior",
    )


def explain_prediction(model: NaiveBayesModel, docs: DataFrame, k: int = 5) -> DataFrame:
    """Top-k terms of each document pushing its prediction over the runner-up.

    The counts of all classes come with the term in one join, as a map by class.
    """
    margin = prediction_margin(model, docs).filter(F.col("runner_up").isNotNull())
    by_term = model.term_counts.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts")
    )
    terms = (
        doc_terms(docs).filter(F.col("term").isNotNull()).join(margin, "doc_id").join(by_term, "term", "left")
    )
    alpha = model.summaries[None].alpha
    sizes = _constant(
        model, lambda s: {c.label: float(c.n_tokens + s.alpha * s.vocab_size) for c in s.classes}, "map<string, double>"
    )

    def log_likelihood(label: str) -> Column:
        n = F.coalesce(F.element_at("counts", F.col(label)), F.lit(0))
        return F.log(n + F.lit(alpha)) - F.log(F.element_at(sizes, F.col(label)))

    contribution = F.col("m") * (log_likelihood("prediction") - log_likelihood("runner_up"))
    scored = terms.select("doc_id", "term", F.col("m").alias("occurrences"), contribution.alias("contribution"))
    return top_per_group(
        scored, ["doc_id"], [F.round("contribution", RANK_DECIMALS).desc(), F.col("term").asc()], k, rank_col="rank"
    ).select("doc_id", "term", "occurrences", "contribution", "rank")


def expected_counts(terms: DataFrame, posteriors: DataFrame) -> DataFrame:
    """label, term, n: occurrences of each term, each counted under every class with the posterior of its document.

    ``terms`` as from ``doc_terms``; ``posteriors`` has doc_id and posteriors, in the same order of classes for all.
    """
    parts = F.transform(F.sequence(F.lit(1), F.size("posteriors"), F.lit(LANES)), lambda at: F.slice("posteriors", at, LANES))
    weights = posteriors.select("doc_id", F.explode(parts).alias("part")).select(
        "doc_id", F.col("part.label").alias("labels"), *[F.get("part.posterior", F.lit(i)).alias(f"p_{i}") for i in range(LANES)]
    )
    sums = F.array(*[F.sum(F.col("m") * F.col(f"p_{i}")) for i in range(LANES)])
    summed = terms.filter("m > 0").join(weights, "doc_id").groupBy("term", "labels").agg(sums.alias("n"))
    each = summed.select("term", F.inline(F.arrays_zip("labels", "n")).alias("label", "n"))
    return each.filter("label is not null").select("label", "term", "n")


#: Posteriors have settled when none moves by more than this in one round.
SETTLED = 1e-6


def fit_semi_supervised(examples: DataFrame, unlabelled: DataFrame, alpha: float = 1.0) -> NaiveBayesModel:
    """Train on labelled examples (label, tokens) and unlabelled documents (doc_id, tokens) together.

    Expectation-maximisation: each unlabelled document counts under every class with its
    posterior under the model before, until the posteriors settle. The unlabelled terms are
    counted once. A round moves them twice and ends in two saved tables, so neither the plan
    nor the loss of an executor grows with the rounds. The vocabulary is that of all documents.
    """
    labelled = materialize(example_counts(examples).withColumn("n", F.col("n").cast("double")))
    terms = materialize(doc_terms(unlabelled))
    known = labelled.select("term").union(terms.select("term")).filter(F.col("term").isNotNull())
    vocab_size = known.agg(F.count_distinct("term")).head()[0]

    def model_of(counts: DataFrame) -> NaiveBayesModel:
        return fit_from_counts(counts, alpha, vocab_size=vocab_size)

    model, before = model_of(labelled), None
    while True:
        posteriors = materialize(posterior_arrays(score_terms(model, terms)).select("doc_id", "posteriors"))
        # As in ``example_counts``, rows without a term hold the number of documents.
        expected = expected_counts(terms, posteriors).union(
            posteriors.select(F.inline("posteriors")).select("label", F.lit(None).cast("string").alias("term"), "posterior")
        )
        model = model_of(materialize(labelled.union(expected).groupBy("label", "term").agg(F.sum("n").alias("n"))))
        if before is not None:
            old = before.select("doc_id", F.col("posteriors").alias("old"))
            moved = F.zip_with("posteriors", "old", lambda new, old: F.abs(new["posterior"] - old["posterior"]))
            most = posteriors.join(old, "doc_id").agg(F.max(F.array_max(moved))).head()[0]
        if before is not None and (most or 0.0) <= SETTLED or posteriors.isEmpty():
            return model
        before = posteriors
