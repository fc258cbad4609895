"""Toxicity categories by a classifier chain of linear models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.language_id import character_table, in_parts
from wirebayes.sources.tables import read_table

HASH_BITS = 22
PREFIXES = (4, 5)


@dataclass
class ToxicityChain:
    """A linear model per category. Its inputs are text features, then the probabilities of earlier categories."""

    categories: list[str]
    slots: np.ndarray  # hashed feature -> position in the weights, 0 for features not used
    weights: list[np.ndarray]  # per category: bias, one weight per used feature, one per earlier category


def hashed_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of all texts, with the number of the text each comes from."""
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lower = character_table()[points]
    letter = np.flatnonzero(lower)
    if not len(letter):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(np.concatenate([[True], np.diff(letter) > 1]))
    size = np.diff(np.append(first, len(letter)))
    text = np.searchsorted(offsets, letter[first], side="right") - 1
    letters = lower[letter].astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(first, size)
    power = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15, dtype=np.uint64))
    hashes, owners = [np.add.reduceat(letters * power[place], first)], [text]
    for n in PREFIXES:
        long = first[size > n]
        hashes.append(sum(letters[long + i] * power[i] for i in range(n)) + np.uint64(n))
        owners.append(text[size > n])
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.concatenate(owners)


def present_features(texts: list[str], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs sorted by text; ``keep`` renumbers features and drops those it maps to 0."""
    features, owners = hashed_features(texts)
    if keep is not None:
        features = keep[features].astype(np.int64)
        features, owners = features[features > 0], owners[features > 0]
    pairs = np.unique((owners << HASH_BITS) | features)
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def linear(weights: np.ndarray, rows: np.ndarray, features: np.ndarray, n: int, dense: np.ndarray) -> np.ndarray:
    """Probability of each of ``n`` rows; ``dense`` holds the probabilities of earlier categories."""
    k = dense.shape[1]
    sparse = np.bincount(rows, weights=weights[features], minlength=n)
    return 1 / (1 + np.exp(-np.clip(weights[0] + sparse + dense @ weights[len(weights) - k :], -30, 30)))


def fit_linear(rows: np.ndarray, features: np.ndarray, dense: np.ndarray, y: np.ndarray, n_weights: int,
               steps: int = 150, rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by Adam on all rows at once. Rows whose ``y`` is NaN have no influence."""
    n, k = dense.shape
    weights, mean, square = (np.zeros(n_weights + k) for _ in range(3))
    known = ~np.isnan(y)
    for step in range(1, steps + 1):
        error = np.where(known, linear(weights, rows, features, n, dense) - np.nan_to_num(y), 0) / max(1, known.sum())
        slope = np.concatenate([np.bincount(features, weights=error[rows], minlength=n_weights), dense.T @ error])
        slope[0] = error.sum()
        slope[1:] += decay * weights[1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def out_of_fold(rows: np.ndarray, features: np.ndarray, dense: np.ndarray, y: np.ndarray, n_weights: int, n_folds: int) -> np.ndarray:
    """The probability of each row by a model fitted without the fold that the row is in."""
    fold = np.arange(len(y)) % n_folds
    out = np.zeros(len(y))
    for f in range(n_folds):
        weights = fit_linear(rows, features, dense, np.where(fold == f, np.nan, y), n_weights)
        out = np.where(fold == f, linear(weights, rows, features, len(y), dense), out)
    return out


def train_toxicity_chain(
    labelled: DataFrame,
    categories: Sequence[str],
    max_documents: int = 12_000,
    n_features: int = 4_000,
    n_folds: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityChain:
    """Fit one linear model per category, in the order given.

    ``labelled`` has a 0/1 column per category, NULL where unknown. At most
    ``max_documents`` of its rows are used, chosen evenly by the hash of their id.
    Each model also gets the probabilities of the categories before it. For training,
    these are out-of-fold: the model that gives a document's probability has not seen
    that document, so later models learn how far earlier ones can be trusted.
    """
    known = labelled.where(F.col(text_column).isNotNull())
    share = min(1.0, max_documents / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(F.col(id_column), F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_parts(batch.column(0).to_pylist()):
                rows, features = present_features(texts)
                bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
                features = features.astype(np.int32)
                packed = [features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                same = [c.slice(at, len(texts)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), *same], ["features", "id", "y"])
                at += len(texts)

    labels = F.array(*[F.col(c).cast("double") for c in categories])
    texts = sample.select(text_column, F.col(id_column).cast("string").alias("id"), labels.alias("y"))
    # In the order of their ids, so that the folds are the same in every run.
    docs = texts.mapInArrow(extract, "features binary, id string, y array<double>").toArrow().sort_by("id")
    n, packed = len(docs), docs["features"].to_pylist()
    hashed = np.frombuffer(b"".join(packed), dtype=np.int32)
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(p) // 4 for p in packed])
    y = np.array(docs["y"].to_pylist(), dtype=np.float64).reshape(n, len(categories))

    # Features that best tell a category's documents from others, by how far their rates differ.
    chosen = []
    for j in range(len(categories)):
        with_it, without = (np.bincount(hashed[(y[:, j] == v)[rows]], minlength=1 << HASH_BITS) for v in (1, 0))
        a, b = with_it / max(1, (y[:, j] == 1).sum()), without / max(1, (y[:, j] == 0).sum())
        differ = np.where(with_it + without >= 3, np.abs(a - b) / np.sqrt(a + b + 1e-3), 0)
        top = np.argsort(-differ, kind="stable")[: n_features // len(categories)]
        chosen.append(top[differ[top] > 0])
    chosen = np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
    slots = np.zeros(1 << HASH_BITS, dtype=np.uint16)
    slots[chosen] = np.arange(1, len(chosen) + 1)
    used = slots[hashed] > 0
    rows, features = rows[used], slots[hashed[used]].astype(np.int64)

    earlier = np.zeros((n, 0))
    weights = []
    for j in range(len(categories)):
        weights.append(fit_linear(rows, features, earlier, y[:, j], len(chosen) + 1))
        unseen = out_of_fold(rows, features, earlier, y[:, j], len(chosen) + 1, n_folds)
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(list(categories), slots, weights)


def predict_chain(texts: list[str], chain: ToxicityChain) -> np.ndarray:
    """Probabilities (texts, categories); each category sees those of the categories before it."""
    rows, features = present_features(texts, chain.slots)
    out = np.zeros((len(texts), 0))
    for w in chain.weights:
        out = np.column_stack([out, linear(w, rows, features, len(texts), out)])
    return out


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The probability of each toxicity category for every document: id and one double per category.

    Whole texts are read. A NULL text or a text without letters has probability 0 in
    every category. Repeated rows get one result each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    names = [f"p{i}" for i in range(len(chain.categories))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_parts([t or "" for t in batch.column(1).to_pylist()]):
                p = predict_chain(texts, shared.value)
                p[[not any(map(str.isalpha, t)) for t in texts]] = 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(p[:, i]) for i in range(p.shape[1]))], ["id", *names]
                )
                at += len(texts)

    scored = documents.select(id_column, text_column).mapInArrow(score, f"id long, {', '.join(f'{n} double' for n in names)}")
    return scored.toDF(id_column, *chain.categories)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the verdict at 0.5. The chain judges low quality first, then toxicity."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    labelled = documents.join(labels.where("toxic is not null"), "doc_id")
    chain = train_toxicity_chain(labelled, ["low_quality", "toxic"])
    return score_toxicity(documents, chain).select(
        "doc_id", (F.col("toxic") >= 0.5).alias("is_toxic"), F.col("toxic").alias("score"), "low_quality"
    )
