"""From raw documents to packed training batches, in five stages.

Each stage takes the documents that the one before kept, as (spark, docs, data_dir),
and returns a DataFrame that is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from wirebayes.llm.length_packing import pack_by_length
from wirebayes.llm.line_dedup import remove_repeated_lines
from wirebayes.llm.near_dedup import near_duplicates
from wirebayes.llm.source_mixing import mix_sources
from wirebayes.llm.token_attribution import default_ranks, with_token_count
from wirebayes.session import save_table, scratch_path
from wirebayes.sources.tables import read_table

#: Rows of one file that stay together when documents are packed in stored order.
PIECE_ROWS = 10_000


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language; replace ``lang`` by the language found in the text.

    Rejected are texts that are NULL or have no letter. A text in several languages
    stays, under the language of most of its letters. Rows are judged one by one, so
    those without an id or with the id of another are treated like any other.
    """
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = identify_languages(rows, train_language_model(docs), columns=["row"])
    known = found.where(F.col("lang_pred") != UNDETERMINED)
    return known.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat a line kept elsewhere, and documents made of such lines only."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without an id are not compared and stay.
    """
    kept = near_duplicates(docs.where("doc_id is not null")).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id").select(*docs.columns).union(docs.where("doc_id is null"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store the documents in the order of the mixed stream; the files hold it from first to last."""
    return (
        mix_sources(docs)
        .repartitionByRange("mix_slot", "doc_id")
        .sortWithinPartitions("mix_slot", "doc_id")
        .select(*docs.columns)
    )


def pack_in_stored_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batches of documents of similar length in tokens, filled in stored order, so each batch follows the source mix."""
    placed = docs.select("doc_id", "source", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    piece = F.struct("file", F.floor(F.col("row") / PIECE_ROWS))
    counted = save_table(with_token_count(placed, default_ranks()), "token-counts")
    return pack_by_length(counted, F.col("n_tokens"), order=(piece, [F.col("row")])).drop("file", "row")


STAGES = [
    ("language identification", keep_identified),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_by_source),
    ("length packing", pack_in_stored_order),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of ``data_dir`` and return the packed batches."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
