"""Line-delimited text files: numbered reading and ordered writing.

Source files pair documents, labels and predictions by their zero-based line
number, so reading must number lines exactly across all splits of a file.
DataFrames have no zipWithIndex; instead each line carries the file it came
from and its byte offset inside it. Ordering by (file, offset) is the file
order, and dense positions follow from a distributed sort plus per-partition
offsets (``with_global_position``), so no step runs in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.operators.common import with_global_position

# Leading and trailing white space stripped from each line: spaces, tabs, CR.
STRIP = "^[ \\t\\r]+|[ \\t\\r]+$"


def read_numbered_lines(spark: SparkSession, path: str, strip: bool = True) -> DataFrame:
    """line_no, value: every line of a text file with its zero-based position, stripped unless told not to.

    The byte offset of a line is its split's start plus the length of the
    earlier lines of that split. Spark's text source exposes the split start
    (``_metadata.file_block_start``) but not a line's offset, so lines are
    ordered by (file, split start, position inside the split), where the last
    is the line's index within its input partition: one input partition reads
    exactly one split, in order. That ordering is materialised before it is
    numbered, so both passes see the same partitions.
    """
    raw = spark.read.option("wholetext", "false").text(path)
    # One input split per partition: no packing of several files or splits.
    keyed = raw.select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
        (F.regexp_replace("value", STRIP, "") if strip else F.col("value")).alias("value"),
    )
    numbered = with_global_position(
        keyed, [F.col("__file"), F.col("__block"), F.col("__row")], "line_no"
    )
    return numbered.select("line_no", "value")


def write_lines(df: DataFrame, column: str, order: list, path: str) -> None:
    """Write one line per row of ``column`` in ``order`` as text part files, in place of what ``path`` held.

    The sort is distributed (range partitioning); part files are numbered in
    order, so concatenating them in name order gives the ordered file. The new
    file takes its place only once it is complete. An earlier one is not
    deleted but set aside, in a folder beside it named ``<path>.replaced-...``.
    """
    new = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    df.orderBy(*order).select(F.coalesce(F.col(column), F.lit("")).alias("value")).write.mode("errorifexists").text(new)
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path.rstrip("/"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        move(fs, target, target.suffix(f".replaced-{uuid.uuid4().hex}"))
    move(fs, hadoop.Path(new), target)


def move(fs, old, new) -> None:
    if not fs.rename(old, new):
        raise OSError(f"can't move {old} to {new}")
