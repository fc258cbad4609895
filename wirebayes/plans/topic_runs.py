"""Long-running topic model jobs: resumable classification and incremental model updates.
Each public function takes (spark, data_dir); the state folders live under the
session's checkpoint folder unless given."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from wirebayes.functions.time import utc_month
from wirebayes.operators import model_updates as mu
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.common import top_per_group
from wirebayes.plans.corpus import MIN_TEST_TOKEN_LEN, TopicCorpus
from wirebayes.plans.topic_model import fit_topic_model
from wirebayes.session import scratch_path
from wirebayes.streaming.state import BatchTable

FINISHED = StructType([StructField("batch", StringType())])
PREDICTIONS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("batch", StringType()),
        StructField("line_no", LongType()),
        StructField("prediction", StringType()),
    ]
)
VERSION = ["received_at", "batch", "line_no"]


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """The prediction of each article's latest version."""
    return top_per_group(predictions, ["doc_id"], [F.col(c).desc() for c in VERSION])


def save_model(model: nb.NaiveBayesModel, path: str) -> None:
    """Write the model as tables: term counts and the class summary."""
    spark = model.term_counts.sparkSession
    model.term_counts.write.parquet(f"{path}/term_counts")
    s = model.summaries[None]
    rows = [(c.label, c.n_docs, c.n_tokens, s.vocab_size, s.alpha) for c in s.classes]
    spark.createDataFrame(rows, "label string, n_docs bigint, n_tokens bigint, vocab_size bigint, alpha double") \
        .write.parquet(f"{path}/classes")


def load_model(spark: SparkSession, path: str) -> nb.NaiveBayesModel:
    classes = spark.read.parquet(f"{path}/classes").collect()
    if not classes:
        raise ValueError("saved model has no classes")
    summary = nb.ModelSummary(0, int(classes[0].vocab_size), float(classes[0].alpha))
    for r in sorted(classes, key=lambda r: r.label):
        summary.classes.append(nb.ClassSummary(r.label, int(r.n_docs), int(r.n_tokens)))
        summary.n_examples += int(r.n_docs)
    return nb.NaiveBayesModel(spark.read.parquet(f"{path}/term_counts"), {None: summary}, None)


def saved_model(corpus: TopicCorpus, path: str) -> nb.NaiveBayesModel:
    """The model saved under ``path``, trained and saved first if no complete one is there."""
    models = BatchTable(corpus.spark, path, StructType([StructField("path", StringType())]))
    if not models.batches():
        folder = f"{path}/{uuid.uuid4().hex}"
        save_model(fit_topic_model(corpus), folder)
        models.append(corpus.spark.createDataFrame([(folder,)], models.schema), 0)
    return load_model(corpus.spark, models.read().first().path)


def run_resumable_classification(
    spark: SparkSession, data_dir: str, state_dir: str, n_steps: int = 8, max_steps: int | None = None
) -> DataFrame:
    """Classify current test articles in steps of whole delivery batches, resuming from ``state_dir``.

    The model is trained once and reused on restart. A run prepares the tokens of the
    articles in unfinished batches once, stored by step, and each step reads only its own
    part. A step appends its predictions, then records its batches as finished, so a stop
    loses at most the current step. A correction comes in a new batch; its prediction
    replaces that of the earlier version. ``max_steps`` ends the run early.
    """
    corpus = TopicCorpus(spark, data_dir)
    model = saved_model(corpus, f"{state_dir}/model")
    finished = BatchTable(spark, f"{state_dir}/finished", FINISHED)
    predictions = BatchTable(spark, f"{state_dir}/predictions", PREDICTIONS)
    step = F.pmod(F.xxhash64("batch"), F.lit(n_steps))
    todo = corpus.tokens("test", None, MIN_TEST_TOKEN_LEN, VERSION).join(finished.read(), "batch", "left_anti")
    prepared = scratch_path(spark, "resumable-tokens")
    todo.withColumn("step", step).write.partitionBy("step").parquet(prepared)
    schema = StructType([*todo.schema.fields, StructField("step", IntegerType())])
    first = max([-1, *predictions.batches(), *finished.batches()]) + 1
    for number in range(n_steps if max_steps is None else min(n_steps, max_steps)):
        docs = spark.read.schema(schema).parquet(prepared).filter(F.col("step") == number)
        if docs.isEmpty():
            continue
        predicted = nb.predict(model, docs.select("doc_id", "tokens")).join(docs.select("doc_id", *VERSION), "doc_id")
        predictions.append(predicted, first + number)
        finished.append(docs.select("batch").distinct(), first + number)
    return latest_predictions(predictions.read()).select("doc_id", "prediction")


def classify_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a full resumable run in a fresh state folder."""
    return run_resumable_classification(spark, data_dir, scratch_path(spark, "classify_resumable"))


class ModelState:
    """The three growing tables of ``model_updates`` in a folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.articles = BatchTable(spark, f"{state_dir}/articles", mu.ARTICLE_STATE)
        self.labels = BatchTable(spark, f"{state_dir}/labels", mu.LABEL_STATE)
        self.changes = BatchTable(spark, f"{state_dir}/changes", mu.COUNT_STATE)

    def apply(self, batch: int, new_articles: DataFrame, new_labels: DataFrame) -> None:
        """Add the rows of update ``batch`` and what they change in the counts."""
        self.articles.append(new_articles, batch)
        self.labels.append(new_labels, batch)
        self.changes.append(
            mu.count_changes(self.articles.read(batch), self.labels.read(batch), new_articles, new_labels), batch
        )

    def counts(self) -> DataFrame:
        return mu.net_counts(self.changes.read())

    def term_counts(self) -> DataFrame:
        return self.counts().filter(F.col("term").isNotNull())

    def class_stats(self) -> DataFrame:
        return mu.class_stats_from_counts(self.counts())


def by_month(rows: DataFrame, arrived_at: str, name: str) -> DataFrame:
    """``rows`` with their arrival_month, stored by it, so that each month is read on its own."""
    path = scratch_path(rows.sparkSession, name)
    dated = rows.withColumn("arrival_month", utc_month(arrived_at))
    dated.write.partitionBy("arrival_month").parquet(path)
    return rows.sparkSession.read.schema(dated.schema).parquet(path)


def replay_arrivals(spark: SparkSession, data_dir: str, state_dir: str, reverse: bool = False) -> ModelState:
    """Feed the tables to a ``ModelState`` as monthly arrivals.

    Article lines arrive by the UTC month of received_at and label rows by the
    month of updated_at; each month is one update. ``reverse`` replays the
    months newest first, which must give the same counts. Texts are split into tokens
    once, before the first update.
    """
    corpus = TopicCorpus(spark, data_dir)
    # Lines of a month are delivered together; dealt out by article, all tasks share them.
    lines = mu.article_versions(corpus.articles.repartition("doc_id"), corpus.stop_terms(None))
    arts = by_month(lines, "received_at", "arrived-articles")
    labs = by_month(corpus.article_topics, "updated_at", "arrived-labels")
    months = sorted(
        {r.arrival_month for part in (arts, labs) for r in part.select("arrival_month").distinct().collect()}, reverse=reverse
    )
    state = ModelState(spark, state_dir)
    for version, m in enumerate(months):
        arrived = F.col("arrival_month") == m
        state.apply(version, arts.filter(arrived).drop("arrival_month"), mu.label_versions(labs.filter(arrived)))
    return state


def incremental_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-term counts kept current by monthly updates (equal to counting from scratch)."""
    state = replay_arrivals(spark, data_dir, scratch_path(spark, "model_state"))
    return state.term_counts()
