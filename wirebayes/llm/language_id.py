"""Language identification by words: script ranges, trigram scores and a Viterbi path with a switching penalty."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirebayes.sources.tables import read_table

N_FEATURES = 1 << 16
UNDETERMINED = "und"
#: First code point of each script, by Unicode block. What lies between the listed scripts is "other".
SCRIPTS = [
    (0x0000, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"), (0x20000, "han"), (0x30000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
PART_CHARACTERS = 500_000
DETECT_SCHEMA = "lang_pred string, score double, spans array<struct<char_start: long, char_end: long, lang: string>>"
SPANS = pa.list_(pa.struct([("char_start", pa.int64()), ("char_end", pa.int64()), ("lang", pa.string())]))


@dataclass
class LanguageModel:
    """Trigram log probabilities per language, and the languages that use each script."""

    languages: list[str]
    trigrams: np.ndarray  # (N_FEATURES, languages)
    allowed: np.ndarray  # (scripts, languages)


@lru_cache(maxsize=1)
def character_table() -> np.ndarray:
    """For every code point its lower-case form if it is a letter, else 0."""
    return np.array(
        [ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.int32
    )


def words_of(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The words (runs of letters) of all texts: trigram features of their letters and the words' places.

    Returns features per letter, and per word: first letter's index in features, text
    number, first and last-plus-one character within the text, script.
    """
    lengths = np.array([len(t) + 1 for t in texts])
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lower = character_table()[points]
    letter = np.flatnonzero(lower)
    if not len(letter):
        return (np.zeros(0, dtype=np.int64),) * 6
    padded = np.concatenate([[0], lower, [0]])
    features = (padded[letter] * 31 + padded[letter + 1]) * 31 + padded[letter + 2]
    features = (features.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(16)
    first = np.flatnonzero(np.concatenate([[True], np.diff(letter) > 1]))
    starts = letter[first]
    ends = letter[np.append(first[1:], len(letter)) - 1] + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    text = np.searchsorted(offsets, starts, side="right") - 1
    block = np.searchsorted([s for s, _ in SCRIPTS], points[starts], side="right") - 1
    script = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])[block]
    return features, first, text, starts - offsets[text], ends - offsets[text], script


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises the sum of scores less ``penalty`` per switch (Viterbi)."""
    n, k = scores.shape
    best, back = scores[0].copy(), np.zeros((n, k), dtype=np.int32)
    stay = np.arange(k)
    for i in range(1, n):
        top = int(best.argmax())
        switch = best[top] - penalty > best
        back[i] = np.where(switch, top, stay)
        best = np.where(switch, best[top] - penalty, best) + scores[i]
    path = np.empty(n, dtype=np.int64)
    path[-1] = best.argmax()
    for i in range(n - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def label_words(scores: np.ndarray, text: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """The best path of every text.

    A text stays in the language with the largest total unless some stretch of words
    gains more than ``penalty`` by leaving it. The largest possible gain of a stretch
    is found for all texts at once; only texts that may switch need the full path.
    """
    first = np.searchsorted(text, np.arange(n_texts + 1))
    totals = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)])
    main = (totals[first[1:]] - totals[first[:-1]]).argmax(axis=1)
    path = main[text]
    others = scores.copy()
    own = others[np.arange(len(path)), path]
    others[np.arange(len(path)), path] = -np.inf
    gain = np.clip(others.max(axis=1) - own, -1e3, 1e3).astype(np.float64)
    # Each text lies far below the one before, so the running minimum starts anew with it.
    total = np.cumsum(gain)
    level = total - (total - gain)[first[:-1].clip(max=len(path) - 1)][text] - text * 1e9
    before = np.minimum.accumulate(level - gain)
    may_switch = np.unique(text[level - before > penalty])
    for t in may_switch:
        path[first[t] : first[t + 1]] = best_path(scores[first[t] : first[t + 1]], penalty)
    return path


def word_scores(model: LanguageModel, features: np.ndarray, first: np.ndarray, script: np.ndarray) -> np.ndarray:
    scores = np.add.reduceat(model.trigrams[features], first, axis=0)
    allowed = model.allowed[script]
    return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, np.float32(-100.0))


def detect(texts: list[str], model: LanguageModel, penalty: float) -> Iterator[tuple]:
    """(language, share of the letters in it, spans) of each text."""
    features, first, text, start, end, script = words_of(texts)
    if not len(first) or not model.languages:
        letters = np.bincount(text, minlength=len(texts)) > 0
        yield from ((model.languages[0] if model.languages and x else UNDETERMINED, 0.0, []) for x in letters)
        return
    path = label_words(word_scores(model, features, first, script), text, len(texts), penalty)
    k = len(model.languages)
    letters = np.bincount(text * k + path, weights=end - start, minlength=len(texts) * k).reshape(-1, k)
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(path) != 0)]))
    last = np.append(edge[1:], len(path)) - 1
    bounds = np.searchsorted(text[edge], np.arange(len(texts) + 1))
    for t in range(len(texts)):
        if not letters[t].any():
            yield UNDETERMINED, 0.0, []
            continue
        spans = [
            {"char_start": int(start[edge[i]]), "char_end": int(end[last[i]]), "lang": model.languages[path[edge[i]]]}
            for i in range(bounds[t], bounds[t + 1])
        ]
        yield model.languages[letters[t].argmax()], float(letters[t].max() / letters[t].sum()), spans


def in_parts(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive runs of whole texts with about PART_CHARACTERS characters, to bound memory."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= PART_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Learn trigram probabilities of each language from documents with a language.

    Learns from ``max_documents`` documents at most, chosen evenly by the hash of their
    id. Rows without text or language are ignored. The counts are summed on the
    executors; the driver receives at most one number per language and feature.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
    share = min(1.0, max_documents / max(1, known.select(id_column).count()))
    sample = known.where(F.pmod(F.xxhash64(F.col(id_column), F.lit(9)), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(1).unique().to_pylist():
                rows = pa.compute.equal(batch.column(1), lang)
                for texts in in_parts(batch.column(0).filter(rows).to_pylist()):
                    features, first, _, start, end, script = words_of(texts)
                    total = totals.setdefault(lang, np.zeros(N_FEATURES + len(SCRIPT_NAMES), dtype=np.int64))
                    total[:N_FEATURES] += np.bincount(features, minlength=N_FEATURES)
                    letters = np.bincount(script, weights=end - start, minlength=len(SCRIPT_NAMES))
                    total[N_FEATURES:] += letters.astype(np.int64)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "feature", "n"]
            )

    # Features are the trigrams, then the letters in each script.
    summed = (
        sample.select(text_column, lang_column)
        .mapInArrow(count, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(summed["lang"].unique().to_pylist())
    totals = np.zeros((N_FEATURES + len(SCRIPT_NAMES), len(languages)), dtype=np.int64)
    lang = pa.compute.index_in(summed["lang"], pa.array(languages, pa.string())).to_numpy()
    totals[summed["feature"].to_numpy(), lang] = summed["n"].to_numpy()
    counts, used = totals[:N_FEATURES] + 0.5, totals[N_FEATURES:]
    return LanguageModel(
        languages,
        np.log(counts / counts.sum(axis=0)).astype(np.float32),
        used > 0.01 * np.maximum(1, used.sum(axis=0)),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 30.0,
    columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """The language of every document and of the spans within it.

    Returns ``columns`` as they are, lang_pred, score and spans (char_start, char_end, lang). Each word may
    only be in a language that uses its script. The labels of a document's words
    maximise the sum of word scores less ``switch_penalty`` (a difference of natural
    log likelihoods) per change of language. lang_pred is the language of most letters,
    score their share. A text that is NULL or has no letter is ``und`` with score 0 and
    no spans. Only the text is used; repeated rows get one result each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_parts([t or "" for t in batch.column(0).to_pylist()]):
                langs, scores, spans = zip(*detect(texts, shared.value, switch_penalty))
                same = [c.slice(at, len(texts)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*same, pa.array(langs), pa.array(scores), pa.array(spans, SPANS)], schema.names)
                at += len(texts)

    kept = documents.select(*columns)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(DETECT_SCHEMA).fields])
    return documents.select(F.col(text_column).alias("__text"), *columns).mapInArrow(label, schema)


def held_out(id_column: str = "doc_id"):
    """Documents set aside from training: a fixed quarter, by the checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
