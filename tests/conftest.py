import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["articles", "article_topics", "submissions", "stop_words", "documents", "labels", "reprints", "topic_reviews"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalized(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        if isinstance(v, list):
            return tuple(v)
        return v

    def key(t):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)

    return sorted((tuple(norm(x) for x in r) for r in rows), key=key)
