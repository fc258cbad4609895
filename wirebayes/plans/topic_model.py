"""Topic model jobs: train the add-one Naive Bayes on training articles, score and
predict test articles, and inspect the model.

Each public function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.functions.text import ascii_lower
from wirebayes.operators import features
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.common import top_per_group
from wirebayes.operators.label_sets import predict_label_sets
from wirebayes.plans.corpus import CORPUS_CTES, TopicCorpus
from wirebayes.session import save_table, scratch_path
from wirebayes.sources.lines import read_numbered_lines as number_lines
from wirebayes.sources.lines import write_lines


def training_examples(corpus: TopicCorpus, stop_lists=None) -> DataFrame:
    """doc_id, label, tokens: each current train article once per item of its label set."""
    return nb.training_examples(corpus.train_tokens(stop_lists), corpus.labels)


def fit_topic_model(corpus: TopicCorpus, stop_lists=None, alpha: float = 1.0) -> nb.NaiveBayesModel:
    return nb.fit(training_examples(corpus, stop_lists).select("label", "tokens"), alpha=alpha)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_examples(TopicCorpus(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = training_examples(TopicCorpus(spark, data_dir))
    return ex.agg(F.count("*").alias("n_examples"), F.count_distinct("doc_id").alias("n_articles"))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = training_examples(TopicCorpus(spark, data_dir))
    return ex.select(F.explode("tokens").alias("term")).agg(F.count_distinct("term").alias("v"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = training_examples(TopicCorpus(spark, data_dir))
    return features.vocabulary(ex.select(F.explode("tokens").alias("term")))


def class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = training_examples(TopicCorpus(spark, data_dir))
    return ex.groupBy("label").agg(
        F.count("*").alias("n_docs"), F.sum(F.size("tokens")).cast("bigint").alias("n_tokens")
    )


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = training_examples(TopicCorpus(spark, data_dir))
    return ex.select("label", F.explode("tokens").alias("term")).groupBy("label", "term").agg(F.count("*").alias("n"))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = training_examples(TopicCorpus(spark, data_dir))
    per_class = ex.groupBy("label").agg(F.count("*").alias("n_c"))
    n = ex.agg(F.count("*")).scalar()
    return per_class.select("label", (F.col("n_c") / n).alias("prior"))


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.term_likelihoods(fit_topic_model(TopicCorpus(spark, data_dir)))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    return nb.score_documents(fit_topic_model(corpus), corpus.test_tokens())


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    return nb.predict(fit_topic_model(corpus), corpus.test_tokens())


def semi_supervised_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test article with a model that also learns from training articles without a topic."""
    corpus = TopicCorpus(spark, data_dir)
    labelled = corpus.labels.filter(F.size("labels") > 0)
    unlabelled = corpus.train_tokens().join(labelled, "doc_id", "left_anti")
    model = nb.fit_semi_supervised(training_examples(corpus).select("label", "tokens"), unlabelled)
    return nb.predict(model, corpus.test_tokens())


def predict_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All topics that each test article deals with, and how clearly."""
    corpus = TopicCorpus(spark, data_dir)
    training = corpus.train_tokens().join(corpus.labels.filter(F.size("labels") > 0), "doc_id")
    return predict_label_sets(training.select("labels", "tokens"), corpus.test_tokens())


def write_prediction_lines(corpus: TopicCorpus, predictions: DataFrame, path: str) -> None:
    """Write the prediction file: one lower-case class per line, in (batch, line_no) order of the articles."""
    placed = predictions.join(corpus.current.select("doc_id", "batch", "line_no"), "doc_id")
    lines = placed.select("batch", "line_no", ascii_lower(F.col("prediction")).alias("line"))
    write_lines(lines, "line", [F.col("batch"), F.col("line_no")], path)


def classify_topics(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Predict one topic per current test article, write the prediction file and return the predictions."""
    corpus = TopicCorpus(spark, data_dir)
    model = fit_topic_model(corpus)
    predictions = save_table(nb.predict(model, corpus.test_tokens()).select("doc_id", "prediction"), "predictions")
    write_prediction_lines(corpus, predictions, path or scratch_path(spark, "prediction_lines"))
    return predictions


def write_predictions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The prediction file of a classification run, read back: line_no, prediction."""
    path = path or scratch_path(spark, "prediction_lines")
    classify_topics(spark, data_dir, path)
    return number_lines(spark, path, strip=False).select("line_no", F.col("value").alias("prediction"))


def class_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    return nb.class_posteriors(fit_topic_model(corpus), corpus.test_tokens())


def prediction_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    return nb.prediction_margin(fit_topic_model(corpus), corpus.test_tokens())


def explain_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    return nb.explain_prediction(fit_topic_model(corpus), corpus.test_tokens())


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    ex = training_examples(corpus)
    vocab = features.vocabulary(ex.select(F.explode("tokens").alias("term")))
    return features.count_vectors(corpus.tokens("test", stop_lists=None), vocab)


def class_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    counts = class_term_counts(spark, data_dir)
    return top_per_group(counts, ["label"], [F.col("n").desc(), F.col("term").asc()], k, rank_col="rank").select(
        "label", "term", "n", "rank"
    )


def discriminative_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per class, the k terms with the highest log-likelihood ratio against all other classes."""
    model = fit_topic_model(TopicCorpus(spark, data_dir))
    s = model.summaries[None]
    t_total = sum(c.n_tokens for c in s.classes)
    counts = model.term_counts
    totals = counts.groupBy("term").agg(F.sum("n").alias("n_all"))
    tc = F.element_at(F.from_json(F.lit(json.dumps({c.label: c.n_tokens for c in s.classes})), "map<string, bigint>"), F.col("label"))
    v, a = float(s.vocab_size), s.alpha
    weight = F.log((F.col("n") + a) / (tc + a * v)) - F.log(
        (F.col("n_all") - F.col("n") + a) / (F.lit(t_total) - tc + a * v)
    )
    scored = counts.join(totals, "term").select("label", "term", "n", weight.alias("weight"))
    order = [F.round("weight", nb.RANK_DECIMALS).desc(), F.col("term").asc()]
    return top_per_group(scored, ["label"], order, k, rank_col="rank").select(
        "label", "term", "n", "weight", "rank"
    )


def stop_word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: all training tokens, those the stop list removes, and their share."""
    corpus = TopicCorpus(spark, data_dir)
    stops = corpus.stop_terms(None)
    ex = nb.training_examples(corpus.train_tokens(stop_lists=False), corpus.labels)
    n_stop = F.size(F.filter("tokens", lambda t: t.isin(stops))) if stops else F.lit(0)
    per_class = ex.groupBy("label").agg(
        F.sum(F.size("tokens")).cast("bigint").alias("n_tokens"), F.sum(n_stop).cast("bigint").alias("n_stop")
    )
    return per_class.select(
        "label", "n_tokens", "n_stop", F.try_divide(F.col("n_stop").cast("double"), F.col("n_tokens")).alias("share")
    )


# Reference SQL: the model written as the direct per-token sum over a dense
# class x token grid, the form the rearranged sparse plan must agree with.
TRAINING_CTES = """,
examples AS (
  SELECT d.doc_id, l.label FROM doc_tokens d
  JOIN (SELECT doc_id, unnest(labels) AS label FROM label_sets) l USING (doc_id)
  WHERE d.split = 'train'),
train_terms AS (
  SELECT d.doc_id, t.term FROM doc_tokens d, unnest(d.tokens) AS t(term)
  WHERE d.split = 'train' AND t.term NOT IN (SELECT term FROM stop_terms)),
class_docs AS (SELECT label, count(*) AS n_docs FROM examples GROUP BY label),
n_total AS (SELECT count(*) AS n FROM examples),
counts AS (
  SELECT e.label, tt.term, count(*) AS n FROM examples e JOIN train_terms tt USING (doc_id)
  GROUP BY e.label, tt.term),
class_tokens AS (SELECT label, sum(n) AS t FROM counts GROUP BY label),
vocab AS (SELECT count(DISTINCT term) AS v FROM counts),
classes AS (
  SELECT c.label, c.n_docs, ln(c.n_docs / n_total.n) AS log_prior, coalesce(ct.t, 0) AS t
  FROM class_docs c CROSS JOIN n_total LEFT JOIN class_tokens ct USING (label))"""

SCORING_CTES = TRAINING_CTES + """,
test_terms AS (
  SELECT d.doc_id, t.term FROM doc_tokens d, unnest(d.tokens) AS t(term)
  WHERE d.split = 'test' AND t.term NOT IN (SELECT term FROM stop_terms) AND length(t.term) >= 3),
token_scores AS (
  SELECT tt.doc_id, c.label, sum(ln((coalesce(k.n, 0) + 1) / (c.t + vocab.v))) AS s
  FROM test_terms tt CROSS JOIN classes c CROSS JOIN vocab
  LEFT JOIN counts k ON k.label = c.label AND k.term = tt.term
  GROUP BY tt.doc_id, c.label),
scores AS (
  SELECT d.doc_id, c.label, c.log_prior + coalesce(ts.s, 0) AS score
  FROM (SELECT doc_id FROM doc_tokens WHERE split = 'test') d CROSS JOIN classes c
  LEFT JOIN token_scores ts ON ts.doc_id = d.doc_id AND ts.label = c.label),
best AS (
  SELECT doc_id, label, score FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) AS rn FROM scores)
  WHERE rn = 1)"""

CLASSIFY_TOPICS_SQL = "WITH " + CORPUS_CTES + SCORING_CTES + "\nSELECT doc_id, label AS prediction FROM best"
PREDICT_SQL = "WITH " + CORPUS_CTES + SCORING_CTES + "\nSELECT doc_id, label AS prediction, score FROM best"
SCORE_DOCUMENTS_SQL = "WITH " + CORPUS_CTES + SCORING_CTES + "\nSELECT doc_id, label, score FROM scores"
CLASS_STATS_SQL = (
    "WITH " + CORPUS_CTES + TRAINING_CTES
    + "\nSELECT label, n_docs, CAST(t AS BIGINT) AS n_tokens FROM classes"
)
CLASS_PRIORS_SQL = "WITH " + CORPUS_CTES + TRAINING_CTES + "\nSELECT label, exp(log_prior) AS prior FROM classes"
CLASS_TERM_COUNTS_SQL = "WITH " + CORPUS_CTES + TRAINING_CTES + "\nSELECT label, term, n FROM counts"
VOCABULARY_SIZE_SQL = "WITH " + CORPUS_CTES + TRAINING_CTES + "\nSELECT v FROM vocab"
CORPUS_SIZE_SQL = (
    "WITH " + CORPUS_CTES + TRAINING_CTES
    + "\nSELECT count(*) AS n_examples, count(DISTINCT doc_id) AS n_articles FROM examples"
)
VOCABULARY_SQL = (
    "WITH " + CORPUS_CTES + TRAINING_CTES
    + "\nSELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM (SELECT DISTINCT term FROM counts)"
)
