"""Token counts per section of a document, from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wirebayes.sources.tables import read_table

# Splits a text into the pieces that the byte-level vocabularies merge within.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RULES = ("first_byte", "last_byte", "most_bytes")
SCHEMA = "id long, section int, char_start long, char_end long, n_tokens long, doc_tokens long"


@lru_cache(maxsize=2)
def encoder(rank_file: bytes):
    """The tokenizer of a rank file, and the byte length of each of its tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def section_of_tokens(ends: np.ndarray, sizes: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token. Tokens and sections are consecutive byte spans.

    A token that crosses a section boundary belongs to the section of its first byte,
    of its last byte, or of most of its bytes (the earlier one if they are equal).
    """
    first = np.searchsorted(starts, ends - sizes, side="right") - 1
    if rule == "first_byte":
        return first
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    if rule == "last_byte":
        return last
    out = first.copy()
    for t in np.flatnonzero(first != last):
        edges = np.clip(np.append(starts[first[t] : last[t] + 1], ends[t]), ends[t] - sizes[t], ends[t])
        out[t] = first[t] + np.diff(edges).argmax()
    return out


def count_section_tokens(text: str, encoding, token_sizes: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Character starts of the sections of ``text`` (its lines) with its end, and the tokens of each."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(raw == 10) + 1])
    sizes = token_sizes[np.array(encoding.encode_ordinary(text), dtype=np.int64)]
    owner = section_of_tokens(np.cumsum(sizes), sizes, starts, rule)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return characters[np.append(starts, len(raw))], np.bincount(owner, minlength=len(starts))


def attribute_tokens(
    documents: DataFrame,
    rank_path: str,
    rule: str = "first_byte",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokens of every line of every document: one row per document and line.

    Returns id, section (line number from 0), char_start, char_end (exclusive; the line
    break belongs to the line it ends), n_tokens and doc_tokens. A document is encoded
    once as a whole, so the sections' counts add up to its true token count; ``rule``
    (see ``section_of_tokens``) says where tokens across a line break go. A NULL or
    empty text has one empty section without tokens. Repeated rows are counted each.
    ``rank_path`` is a tiktoken rank file that the driver can read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(rank_path, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, token_sizes = encoder(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [count_section_tokens(t.as_py() or "", encoding, token_sizes, rule) for t in part.column(1)]
                sections = np.array([len(n) for _, n in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(len(found)), sections))),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sections])),
                        pa.array(np.concatenate([c[:-1] for c, _ in found])),
                        pa.array(np.concatenate([c[1:] for c, _ in found])),
                        pa.array(np.concatenate([n for _, n in found])),
                        pa.array(np.repeat([n.sum() for _, n in found], sections)),
                    ],
                    names=["id", "section", "char_start", "char_end", "n_tokens", "doc_tokens"],
                )

    counted = documents.select(id_column, text_column).mapInArrow(count, SCHEMA)
    return counted.withColumnRenamed("id", id_column)


def with_token_count(documents: DataFrame, rank_path: str, text_column: str = "text") -> DataFrame:
    """``documents`` with n_tokens, the tokens of the whole text, in place of the text.

    A NULL text has no tokens. An n_tokens column that ``documents`` already has is replaced.
    """
    with open(rank_path, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = encoder(ranks.value)
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sizes, pa.int64())], schema.names)

    others = documents.drop(text_column, "n_tokens")
    schema = StructType([*others.schema.fields]).add("n_tokens", LongType())
    return documents.select(F.col(text_column).alias("__text"), *others.columns).mapInArrow(count, schema)


def default_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def section_token_counts(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every line of every document."""
    return attribute_tokens(read_table(spark, data_dir, "documents"), rank_path or default_ranks())
