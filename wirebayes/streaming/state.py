"""Tables that grow by one folder per micro-batch.

Micro-batch ``b`` writes its own rows into a new folder and nothing else; Spark's _SUCCESS
marker is its commit. A replayed micro-batch that is already complete is left as it is, and
folders without a marker are never read, so nothing is applied twice and nothing is ever
deleted. What a key's current row is, is decided when the table is read, from all rows of
that key. Folders are listed through the Hadoop file system API, so any shared store works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType([type(f)(f.name, f.dataType, True) for f in schema.fields])

    def batches(self) -> dict[int, str]:
        """The folder of every complete micro-batch, by its id."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "b=*/_SUCCESS")) or []
        folders = sorted((s.getPath().getParent().toString() for s in done), reverse=True)
        return {int(f.rpartition("/b=")[2].partition("-")[0]): f for f in folders}

    def append(self, df: DataFrame, batch: int) -> None:
        """Add the rows of micro-batch ``batch``, unless they are there already."""
        if batch not in self.batches():
            df.select(*self.schema.names).write.parquet(f"{self.path}/b={batch:012d}-{uuid.uuid4().hex}")

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of all complete micro-batches, or of those with an id below ``before``."""
        paths = [f for b, f in self.batches().items() if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
