"""Session-level helpers: checkpoint folder and scratch tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one. Only a local-mode session without either gets a fresh
    temporary folder; on a cluster an unset folder is an error, because a
    machine-local path would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="wirebayes-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Keeps the partitioning of ``df`` (needed where positions are derived from
    partition ids after a global sort).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Whether Spark deletes the shuffle files of a query once it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint root, or ``folder``, and read it back.

    The shuffle files behind it are no longer needed then and are freed at once, so a job of
    several such steps needs the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``save_table`` whose tables are deleted at the end of the block.

    Nothing that is computed later may depend on them.
    """
    folder = scratch_path(spark, name)
    try:
        yield lambda df, table: save_table(df, table, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
