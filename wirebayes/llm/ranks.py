"""Exact positions of rows within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_pieces(row_id: str, n_rows: int, rows_per_piece: int = 50_000) -> Column:
    """A column that cuts groups into pieces of about ``rows_per_piece`` rows by the hash of ``row_id``."""
    return F.pmod(F.xxhash64(row_id), F.lit(max(1, -(-n_rows // rows_per_piece))))


def with_group_position(df: DataFrame, group: str, piece: Column, order: list[Column], name: str) -> DataFrame:
    """Add the zero-based position of each row in its group, ordered by ``piece``, then ``order``.

    No task sees a whole group: rows are numbered inside one piece of a group, and
    the sizes of the pieces before it are added. ``df`` is read twice, so ``piece``
    must give the same value each time. A NULL group is a group like any other.
    """
    pieces = df.withColumn("__piece", piece).withColumn("__group", F.struct(group))
    sizes = pieces.groupBy("__group", "__piece").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__group").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__group", "__piece", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__group", "__piece").orderBy(*order)
    return (
        pieces.withColumn("__inside", F.row_number().over(inside) - 1)
        .join(offsets, ["__group", "__piece"])
        .withColumn(name, F.col("__before") + F.col("__inside"))
        .drop("__group", "__piece", "__before", "__inside")
    )
