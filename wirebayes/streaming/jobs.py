"""Structured Streaming jobs over the corpus tables.

A job reads a table with ``readStream``, whether it is one file or a folder of part files,
and keeps its progress in a checkpoint folder, so a stopped job resumes at the first
unfinished micro-batch. Each micro-batch only appends its own rows to the job's tables
(``BatchTable``). Latest versions and repeated lines are settled by key when the tables are
read, never by a watermark, so rows may come in any order and none is lost.

Every job function takes (spark, data_dir), runs the stream until the available input is
processed (``availableNow``) and returns the resulting table as a DataFrame. The ``run_*``
functions take the state folder, for use as long-running services, and the number of files
a micro-batch may take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from wirebayes.functions.text import drop_short, remove_terms, tokens
from wirebayes.functions.time import utc_day, utc_hour
from wirebayes.operators import model_updates as mu
from wirebayes.operators import naive_bayes as nb
from wirebayes.operators.articles import LATE_AFTER_MICROS, current_articles, delay_micros, with_version_counts
from wirebayes.operators.common import top_per_group
from wirebayes.operators.evaluate import accuracy_by_run, chosen_predictions, gold_labels, verdict
from wirebayes.operators.labels import current_topic_labels
from wirebayes.plans.corpus import MIN_TEST_TOKEN_LEN, TopicCorpus
from wirebayes.plans.topic_runs import PREDICTIONS, VERSION, ModelState, latest_predictions, saved_model
from wirebayes.session import scratch_path
from wirebayes.sources.tables import SCHEMAS, table_path
from wirebayes.streaming.state import BatchTable


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a streaming source with its declared schema.

    A folder is streamed file by file. A table that is a single file is found in its folder by name.
    """
    schema = StructType([StructField(f.name, f.dataType, True) for f in SCHEMAS[name].fields])
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def run_stream(rows: DataFrame, state_dir: str, each, output_mode: str = "append") -> None:
    """Process what is available, calling ``each(batch, batch_id)`` per micro-batch; its errors end the run."""
    query = (
        rows.writeStream.foreachBatch(each)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- current articles and labels ---------------------------------------------


def run_table_stream(
    spark: SparkSession, data_dir: str, name: str, state_dir: str, files_per_trigger: int | None = None
) -> BatchTable:
    """Append the distinct rows of each micro-batch of table ``name``."""
    table = BatchTable(spark, f"{state_dir}/{name}", SCHEMAS[name])
    run_stream(
        read_stream(spark, data_dir, name, files_per_trigger), state_dir,
        lambda batch, batch_id: table.append(batch.distinct(), batch_id),
    )
    return table


def stream_ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = run_table_stream(spark, data_dir, "articles", scratch_path(spark, "stream_ingest")).read()
    return with_version_counts(current_articles(lines), lines)


def stream_label_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_topic_labels(
        run_table_stream(spark, data_dir, "article_topics", scratch_path(spark, "stream_labels")).read()
    )


# -- classification ---------------------------------------------------------


def test_versions(rows: DataFrame, stop_terms: list[str]) -> DataFrame:
    """doc_id, version columns and scoring tokens of the latest version of each test article in ``rows``."""
    tests = rows.filter(F.col("split") == "test").select(
        "doc_id", *VERSION, drop_short(remove_terms(tokens("text"), stop_terms), MIN_TEST_TOKEN_LEN).alias("tokens")
    )
    return top_per_group(tests, ["doc_id"], [F.col(c).desc() for c in VERSION])


def predict_versions(model: nb.NaiveBayesModel, versions: DataFrame) -> DataFrame:
    return nb.predict(model, versions.select("doc_id", "tokens")).join(versions.drop("tokens"), "doc_id")


def run_classify_stream(
    spark: SparkSession, data_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> BatchTable:
    """Predict arriving test articles with the model saved in ``state_dir``, trained there on the first run."""
    corpus = TopicCorpus(spark, data_dir)
    model = saved_model(corpus, f"{state_dir}/model")
    stops = corpus.stop_terms(None)
    table = BatchTable(spark, f"{state_dir}/predictions", PREDICTIONS)
    run_stream(
        read_stream(spark, data_dir, "articles", files_per_trigger), state_dir,
        lambda batch, batch_id: table.append(predict_versions(model, test_versions(batch, stops)), batch_id),
    )
    return table


def stream_classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = run_classify_stream(spark, data_dir, scratch_path(spark, "stream_classify")).read()
    return latest_predictions(predictions).select("doc_id", "prediction")


ARTICLE_STRUCT = StructType([StructField(f.name, f.dataType, True) for f in SCHEMAS["articles"].fields])
TOPIC_STRUCT = StructType([StructField(f.name, f.dataType, True) for f in SCHEMAS["article_topics"].fields])


def arrivals(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Article lines and label rows as one stream, each row a struct in its own column."""
    articles = read_stream(spark, data_dir, "articles", files_per_trigger).select(
        F.struct(*ARTICLE_STRUCT.names).alias("article"), F.lit(None).cast(TOPIC_STRUCT).alias("topic")
    )
    topics = read_stream(spark, data_dir, "article_topics", files_per_trigger).select(
        F.lit(None).cast(ARTICLE_STRUCT).alias("article"), F.struct(*TOPIC_STRUCT.names).alias("topic")
    )
    return articles.unionByName(topics)


def split_arrivals(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(article lines, label rows) of one micro-batch of ``arrivals``."""
    return batch.filter("article is not null").select("article.*"), batch.filter("topic is not null").select("topic.*")


REFRESHED = StructType([*PREDICTIONS.fields, StructField("model_version", LongType())])
WAITING = StructType([*PREDICTIONS.fields[:-1], StructField("tokens", ArrayType(StringType()))])


def run_classify_with_refresh(
    spark: SparkSession, data_dir: str, state_dir: str, refresh_every: int = 1, files_per_trigger: int | None = None
) -> BatchTable:
    """Classify arriving test lines while the model follows arriving training data.

    Every micro-batch adds to the model's counts (``ModelState``); every ``refresh_every``
    micro-batches the model is rebuilt from them. Test lines that come before anything can
    be trained wait in a table and are predicted with the first model. ``model_version`` is
    the micro-batch after which the model that scored a line was built.
    """
    stops = TopicCorpus(spark, data_dir).stop_terms(None)
    state = ModelState(spark, f"{state_dir}/model_state")
    waiting = BatchTable(spark, f"{state_dir}/test_versions", WAITING)
    table = BatchTable(spark, f"{state_dir}/predictions", REFRESHED)
    current: dict = {}

    def each(batch: DataFrame, batch_id: int) -> None:
        articles, topics = split_arrivals(batch)
        state.apply(batch_id, mu.article_versions(articles, stops), mu.label_versions(topics))
        waiting.append(test_versions(articles, stops), batch_id)
        if not current or batch_id % refresh_every == 0:
            try:
                current.update(model=nb.fit_from_counts(state.counts()), version=batch_id)
            except nb.EmptyModelError:
                pass  # keep the last model; without one, test lines go on waiting
        if current:
            none_predicted = not any(b < batch_id for b in table.batches())
            lines = waiting.read() if none_predicted else waiting.read().join(
                articles.select(*VERSION).distinct(), VERSION, "left_semi"
            )
            latest = top_per_group(lines, ["doc_id"], [F.col(c).desc() for c in VERSION])
            table.append(
                predict_versions(current["model"], latest).withColumn("model_version", F.lit(current["version"])), batch_id
            )

    run_stream(arrivals(spark, data_dir, files_per_trigger), state_dir, each)
    return table


def stream_classify_with_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    table = run_classify_with_refresh(spark, data_dir, scratch_path(spark, "stream_refresh"))
    return latest_predictions(table.read()).select("doc_id", "prediction", "model_version")


# -- counts by publication time ------------------------------------------------


def kept_lines(articles: DataFrame) -> DataFrame:
    """Lines published at a known time and received within 24 hours of it."""
    return articles.filter(F.col("published_at").isNotNull() & (delay_micros() <= LATE_AFTER_MICROS))


HOURLY_LINES = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("feed", StringType()),
        StructField("doc_id", LongType()),
        StructField("batch", StringType()),
        StructField("line_no", LongType()),
    ]
)
CLOSED_HOURS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("feed", StringType()),
        StructField("n_articles", LongType()),
        StructField("n_rows", LongType()),
    ]
)
CLOCK = StructType([StructField("received_at", TimestampType())])


def feed_volume(lines: DataFrame) -> DataFrame:
    """window_start, feed, n_articles, n_rows of hourly lines; repeated lines count once."""
    return lines.groupBy("window_start", "feed").agg(
        F.count_distinct("doc_id").alias("n_articles"), F.count_distinct("batch", "line_no").alias("n_rows")
    )


def run_feed_volume(
    spark: SparkSession, data_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> tuple[BatchTable, BatchTable]:
    """(hourly lines, emitted hours) of the article stream.

    An hour closes once a row has come that was received 24 hours or more after its end.
    It is emitted then, and again whenever a later micro-batch brings one of its lines.
    """
    lines = BatchTable(spark, f"{state_dir}/hourly_lines", HOURLY_LINES)
    closed = BatchTable(spark, f"{state_dir}/closed_hours", CLOSED_HOURS)
    clock = BatchTable(spark, f"{state_dir}/clock", CLOCK)

    def each(batch: DataFrame, batch_id: int) -> None:
        own = kept_lines(batch).withColumn("window_start", utc_hour("published_at")).select(*HOURLY_LINES.names).distinct()
        lines.append(own, batch_id)
        clock.append(batch.agg(F.max("received_at").alias("received_at")), batch_id)
        before = clock.read(batch_id).agg(F.max("received_at")).scalar()
        now = clock.read(batch_id + 1).agg(F.max("received_at")).scalar()
        hours = lines.read(batch_id + 1).withColumn("closes", F.col("window_start") + F.expr("interval 25 hours"))
        touched = own.select("window_start", F.lit(True).alias("touched")).distinct()
        due = hours.join(touched, "window_start", "left").filter(
            (F.col("closes") <= now) & (F.col("touched") | before.isNull() | (F.col("closes") > before))
        )
        closed.append(feed_volume(due), batch_id)

    run_stream(read_stream(spark, data_dir, "articles", files_per_trigger), state_dir, each)
    return lines, closed


def stream_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and lines per hour and feed, hours that are still open included."""
    return feed_volume(run_feed_volume(spark, data_dir, scratch_path(spark, "stream_feed_volume"))[0].read())


DATED_LINES = StructType(
    [
        StructField("batch", StringType()),
        StructField("line_no", LongType()),
        StructField("published_at", TimestampType()),
        StructField("tokens", ArrayType(StringType())),
    ]
)


def run_daily_term_counts(
    spark: SparkSession, data_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """day, term, n over the kept lines of the article stream, each line once."""
    stops = TopicCorpus(spark, data_dir).stop_terms(None)
    lines = BatchTable(spark, f"{state_dir}/dated_lines", DATED_LINES)
    run_stream(
        read_stream(spark, data_dir, "articles", files_per_trigger), state_dir,
        lambda batch, batch_id: lines.append(
            kept_lines(batch).dropDuplicates(["batch", "line_no"]).withColumn("tokens", remove_terms(tokens("text"), stops)),
            batch_id,
        ),
    )
    once = lines.read().dropDuplicates(["batch", "line_no"])
    return once.select(utc_day("published_at").alias("day"), F.explode("tokens").alias("term")).groupBy("day", "term").agg(
        F.count("*").alias("n")
    )


def stream_daily_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_term_counts(spark, data_dir, scratch_path(spark, "stream_terms"))


# -- model counts -------------------------------------------------------------


def run_model_count_stream(
    spark: SparkSession, data_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> ModelState:
    """Class statistics from article and label rows arriving in any order.

    Articles and label lines wait in the state until their counterpart arrives; replaced
    versions and revisions are retracted.
    """
    stops = TopicCorpus(spark, data_dir).stop_terms(None)
    state = ModelState(spark, f"{state_dir}/model_state")

    def each(batch: DataFrame, batch_id: int) -> None:
        articles, topics = split_arrivals(batch)
        state.apply(batch_id, mu.article_versions(articles, stops), mu.label_versions(topics))

    run_stream(arrivals(spark, data_dir, files_per_trigger), state_dir, each)
    return state


def stream_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_count_stream(spark, data_dir, scratch_path(spark, "stream_model")).class_stats()


# -- scoreboard ----------------------------------------------------------------

SCORE_CHANGES = StructType(
    [StructField("run_id", StringType()), StructField("verdict", StringType()), StructField("n", LongType())]
)


def run_scoreboard_stream(
    spark: SparkSession, data_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Accuracy of every run. Each micro-batch adds the verdicts it changes; replaced predictions are retracted."""
    gold = gold_labels(TopicCorpus(spark, data_dir).article_topics)
    submitted = BatchTable(spark, f"{state_dir}/submissions", SCHEMAS["submissions"])
    changes = BatchTable(spark, f"{state_dir}/changes", SCORE_CHANGES)

    def judged(rows: DataFrame, sign: int) -> DataFrame:
        return chosen_predictions(rows).join(gold, "doc_id").select(
            "run_id", verdict(F.col("prediction"), F.col("gold_labels")).alias("verdict"), F.lit(sign).alias("n")
        )

    def each(batch: DataFrame, batch_id: int) -> None:
        submitted.append(batch.distinct(), batch_id)
        before = submitted.read(batch_id).join(batch.select("run_id", "doc_id").distinct(), ["run_id", "doc_id"], "left_semi")
        changed = judged(before.unionByName(batch), 1).unionByName(judged(before, -1))
        changes.append(changed.groupBy("run_id", "verdict").agg(F.sum("n").cast("bigint").alias("n")), batch_id)

    run_stream(read_stream(spark, data_dir, "submissions", files_per_trigger), state_dir, each)
    return accuracy_by_run(submitted.read(), changes.read().groupBy("run_id", "verdict").agg(F.sum("n").alias("n")))


def stream_run_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_scoreboard_stream(spark, data_dir, scratch_path(spark, "stream_scoreboard"))
