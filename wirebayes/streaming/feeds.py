"""Feeds that stop delivering, watched on the stream of article lines.

For each feed, Spark's state store keeps its deliveries as stretches of time in which two
rows never lie further apart than the allowed gap. A row that arrives late joins the stretch
it belongs to, or joins two into one, so the order of arrival doesn't matter. What lies between
two stretches is a silence, and so is the time after the last one once any feed has delivered
something later than the allowed gap. Only feeds with new rows are touched by a micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wirebayes.operators.common import top_per_group
from wirebayes.session import scratch_path
from wirebayes.streaming.jobs import read_stream, run_stream
from wirebayes.streaming.state import BatchTable

SILENT_AFTER_HOURS = 12
MICROS_PER_HOUR = 3_600_000_000

#: version counts the micro-batches that had rows of the feed; times are microseconds since 1970.
STRETCHES = StructType(
    [
        StructField("version", LongType()),
        StructField("first", ArrayType(LongType())),
        StructField("last", ArrayType(LongType())),
    ]
)
FEED_STRETCHES = StructType([StructField("feed", StringType()), *STRETCHES.fields])


def join_stretches(first: np.ndarray, last: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Join stretches of time that overlap or lie at most ``gap`` apart."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.append(True, first[1:] - last[:-1] > gap)
    return first[new], last[np.append(new[1:], True)]


def run_silent_feeds(
    spark: SparkSession, data_dir: str, state_dir: str, hours: int = SILENT_AFTER_HOURS, files_per_trigger: int | None = None
) -> BatchTable:
    """Follow the deliveries of every feed; ``silences`` turns the returned table into a report at any time."""
    gap = hours * MICROS_PER_HOUR

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, first, last = state.get if state.exists else (0, [], [])
        first, last = np.array(first, dtype=np.int64), np.array(last, dtype=np.int64)
        for rows in parts:
            times = rows["received"].to_numpy()
            first, last = join_stretches(np.append(first, times), np.append(last, times), gap)
        state.update((version + 1, first.tolist(), last.tolist()))
        yield pd.DataFrame({"feed": [key[0]], "version": [version + 1], "first": [first.tolist()], "last": [last.tolist()]})

    table = BatchTable(spark, f"{state_dir}/feed_stretches", FEED_STRETCHES)
    deliveries = read_stream(spark, data_dir, "articles", files_per_trigger).select("feed", F.unix_micros("received_at").alias("received"))
    followed = deliveries.groupBy("feed").applyInPandasWithState(
        follow, FEED_STRETCHES, STRETCHES, "update", GroupStateTimeout.NoTimeout
    )
    run_stream(followed, state_dir, table.append, output_mode="update")
    return table


def silences(table: BatchTable, hours: int = SILENT_AFTER_HOURS) -> DataFrame:
    """feed, silent_since, resumed_at of every silence known so far; resumed_at is NULL while one lasts.

    Rows without a feed are a group of their own, which only tells how far time has got.
    """
    now = table.read().agg(F.max(F.element_at("last", -1))).scalar()
    latest = top_per_group(table.read(), ["feed"], [F.col("version").desc()]).filter(F.col("feed").isNotNull())
    between = F.arrays_zip(F.col("last").alias("since"), F.slice("first", 2, F.size("first")).alias("until"))
    return (
        latest.select("feed", F.inline(between))
        .filter(F.col("until").isNotNull() | (now - F.col("since") > hours * MICROS_PER_HOUR))
        .select("feed", F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros("until").alias("resumed_at"))
    )


def silent_feeds(spark: SparkSession, data_dir: str, hours: int = SILENT_AFTER_HOURS) -> DataFrame:
    """Every time a feed delivered nothing for more than ``hours`` hours."""
    return silences(run_silent_feeds(spark, data_dir, scratch_path(spark, "silent_feeds"), hours), hours)
