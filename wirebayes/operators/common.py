"""Small relational building blocks used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirebayes.session import materialize


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` under ``order``.

    Written as ``row_number() <= k`` so the optimizer inserts a partial
    WindowGroupLimit before the shuffle: every map task keeps at most ``k`` rows
    per key, so even a key holding a large share of the rows reaches its final
    task already cut down to ``k`` rows per upstream partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the zero-based position of each row in the total order ``order``.

    A global ``row_number()`` would run in a single task. Instead the rows are
    range-partitioned and sorted by ``order`` (a distributed sort), the result is
    checkpointed so its partitioning is fixed, each partition is counted, and a
    running sum over the (partition-count sized) table of counts gives every
    partition its offset. The position is offset + index within the partition.
    ``order`` must be a total order (ties broken by a unique column).
    """
    sorted_df = materialize(df.orderBy(*order))
    pid = F.spark_partition_id()
    # The lower 33 bits of monotonically_increasing_id are the record index
    # within its partition.
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    indexed = sorted_df.withColumn("__pid", pid).withColumn("__idx", local)
    counts = indexed.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    # ``offsets`` has one row per partition of ``sorted_df``: bounded by the
    # partition count, so broadcasting it is always safe.
    return (
        indexed.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + F.col("__idx"))
        .drop("__pid", "__idx", "__off")
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
