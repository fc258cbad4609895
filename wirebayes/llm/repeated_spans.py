"""Removal of passages that repeat across documents, found with suffix automata of reference passages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.shingles import byte_parts, rows_of_repeated_keys, window_hashes, word_hashes
from wirebayes.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words in the hash that picks the anchor of a window.
ANCHOR_WORDS = 4


class SuffixAutomaton:
    """All word sequences of the passages added so far, as one small automaton."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: list[str]) -> None:
        """Add a passage. Sequences never run from one passage into the next."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
                continue
            state = len(self.next)
            self.next.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            at = last
            while at != -1 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at != -1:
                known = self.next[at][word]
                exact = self.length[known] == self.length[at] + 1
                self.link[state] = known if exact else self._split(at, word, known)
            last = state

    def _split(self, at: int, word: str, known: int) -> int:
        """A state of its own for the sequences of ``known`` that are no longer than those of ``at`` and ``word``."""
        state = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = state
        while at != -1 and self.next[at].get(word) == known:
            self.next[at][word] = state
            at = self.link[at]
        return state

    def matched(self, words: list[str]) -> Iterator[int]:
        """For each word, how many words up to it are the longest sequence that the automaton knows."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            yield size


def anchors(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows of ``min_words`` words: (hash, text, first word, end word).

    The anchor of a window is its sequence of ANCHOR_WORDS words with the smallest hash, so
    equal windows have equal anchors. Consecutive windows with the same anchor are one
    passage, from the first word of the first to the last word of the last window.
    """
    hashes, starts = window_hashes(words, bounds, ANCHOR_WORDS)
    width = min_words - ANCHOR_WORDS + 1
    if len(hashes) < width:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    whole = np.flatnonzero(starts[width - 1 :] - starts[: len(starts) - width + 1] == width - 1)
    chosen = np.lib.stride_tricks.sliding_window_view(hashes, width).argmin(axis=1)[whole] + whole
    begins = starts[whole]
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (np.diff(begins) != 1)])[: len(chosen)])
    last = np.append(first[1:], len(chosen)) - 1
    text = np.searchsorted(bounds, begins[first], side="right") - 1
    return hashes[chosen[first]], text, begins[first] - bounds[text], begins[last] - bounds[text] + min_words


def spans_seen_before(passages: list[tuple], min_words: int, shard_words: int) -> Iterator[tuple[int, int, int]]:
    """(passage, first word, end word) of spans that also occur in a passage with a smaller id.

    ``passages`` are (id, text), by ascending id; the result has their positions in the
    list. Reference passages are taken in shards of about ``shard_words`` words; all later
    passages run through the automaton of each shard. Only passages with something new
    become references. Words are split when needed, so a common anchor costs little memory.
    A passage that the automaton knows from end to end is remembered: later copies of it
    have the same matches.
    """
    covered: dict[int, np.ndarray] = {}
    at = 0
    while at < len(passages):
        automaton, held, resume = SuffixAutomaton(), 0, len(passages)
        waiting: list[tuple[int, str, list[str]]] = []
        complete: dict[str, int] = {}
        for i in range(at, len(passages)):
            doc, text = passages[i]
            if waiting and waiting[0][0] != doc:
                for _, whole, earlier in waiting:
                    automaton.add(earlier)
                    complete[whole] = len(earlier)
                    held += len(earlier)
                waiting = []
            if text in complete:
                covered[i] = np.ones(complete[text], dtype=bool)
                continue
            words = WORD.findall(text)
            known = 0
            if held:
                for end, size in enumerate(automaton.matched(words), 1):
                    if size >= min_words:
                        covered.setdefault(i, np.zeros(len(words), dtype=bool))[end - min_words : end] = True
                        known += 1
            if known == len(words) - min_words + 1:
                complete[text] = len(words)
                continue
            if held >= shard_words:
                resume = min(resume, i)
            else:
                waiting.append((doc, text, words))
        at = resume
    for i, inside in covered.items():
        if inside.all():
            yield i, 0, len(inside)
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
        yield from ((i, int(a), int(b)) for a, b in zip(edges[::2], edges[1::2]))


def repeated_spans(
    documents: DataFrame,
    min_words: int = 13,
    shard_words: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns (id, first_word, end_word), words counted from 0 and the end excluded; spans of
    a document may overlap. Every window of ``min_words`` words belongs to one anchor.
    Windows whose anchor is in one document only cannot repeat and stay where they are. The
    passages around a shared anchor meet in one task, where those of smaller ids form the
    reference. NULL, empty and short texts and rows without an id have no spans; a passage
    that repeats only within its own document is not a repeat.
    """
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in byte_parts(batch.column(1)):
                words, _, _, bounds = word_hashes(data, offsets, fold_case=False)
                hashes, text, _, _ = anchors(words, bounds, min_words)
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[: len(hashes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[new].view(np.int64)), batch.column(0).take(pa.array(text[new] + at))], ["anchor", "id"]
                )

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            for at, data, offsets in byte_parts(batch.column(1)):
                words, starts, ends, bounds = word_hashes(data, offsets, fold_case=False)
                hashes, text, first, end = anchors(words, bounds, min_words)
                keep = np.concatenate([np.zeros(0, bool), *(
                    np.isin(hashes[a:b].view(np.int64), wanted[at + i].values.to_numpy())
                    for i, (a, b) in enumerate(zip(np.searchsorted(text, np.arange(len(offsets) - 1)),
                                                   np.searchsorted(text, np.arange(1, len(offsets)))))
                )])
                hashes, text, first, end = hashes[keep], text[keep], first[keep], end[keep]
                raw = data.tobytes()
                begin, stop = starts[bounds[text] + first].tolist(), ends[bounds[text] + end - 1].tolist()
                # A passage that a document repeats is one row, with all its places.
                places: dict[tuple, list[int]] = {}
                for owner, anchor, a, b, word in zip(text.tolist(), hashes.view(np.int64).tolist(), begin, stop, first.tolist()):
                    places.setdefault((owner, anchor, raw[a:b]), []).append(word)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[1] for k in places], pa.int64()), batch.column(0).take(pa.array([k[0] + at for k in places], pa.int64())),
                     pa.array([v[0] for v in places.values()], pa.int32()),
                     pa.array([v[1:] or None for v in places.values()], pa.list_(pa.int32())),
                     pa.array([k[2] for k in places], pa.binary()).cast(pa.string())],
                    ["anchor", "id", "first_word", "also_at", "passage"],
                )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, passages, places = None, [], []

        def spans() -> Iterator[tuple[int, int, int]]:
            for at, a, b in spans_seen_before(passages, min_words, shard_words):
                doc, first, also_at = places[at]
                yield from ((doc, place + a, place + b) for place in (first, *also_at))

        for batch in batches:
            found = []
            for anchor, doc, first, also_at, passage in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != here:
                    found += spans()
                    here, passages, places = anchor, [], []
                places.append((doc, first, also_at or ()))
                passages.append((doc, passage))
            yield as_spans(found)
        yield as_spans(list(spans()))

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("content")).where("id is not null")
    shared = (
        texts.mapInArrow(find_anchors, "anchor long, id long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id")
        .mapInArrow(rows_of_repeated_keys, "anchor long, id long")
        .groupBy("id")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    return (
        texts.join(shared, "id")
        .mapInArrow(cut_passages, "anchor long, id long, first_word int, also_at array<int>, passage string")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id", "first_word")
        .mapInArrow(match, "id long, first_word int, end_word int")
        .withColumnRenamed("id", id_column)
    )


def as_spans(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))],
        ["id", "first_word", "end_word"],
    )


def remove_repeated_spans(
    documents: DataFrame, min_words: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the words that ``repeated_spans`` covers.

    Returns id, n_words, n_removed and kept_text, the remaining words joined by one blank.
    A document is returned even if nothing is left of it; a NULL text counts as empty. Rows
    that share an id are treated as one document's versions and lose the same spans.
    """
    spans = (
        repeated_spans(documents, min_words, id_column=id_column, text_column=text_column)
        .groupBy(id_column)
        .agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                ids, texts, spans = (c.slice(at, 200) for c in batch.columns)
                counts, removed, kept = [], [], []
                bounds = np.cumsum([0, *(n or 0 for n in pa.compute.list_value_length(spans).to_pylist())])
                first, end = (spans.flatten().field(i).to_numpy() for i in (0, 1))
                for text, a, b in zip(texts.to_pylist(), bounds, bounds[1:]):
                    words = WORD.findall(text or "")
                    stay = words
                    if b > a:
                        # +1 where a span starts and -1 where it ends: inside a span the sum is above 0.
                        edges = np.bincount(first[a:b], minlength=len(words) + 1) - np.bincount(end[a:b], minlength=len(words) + 1)
                        stay = list(compress(words, (np.cumsum(edges) == 0).tolist()))
                    counts.append(len(words))
                    removed.append(len(words) - len(stay))
                    kept.append(" ".join(stay))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"],
                )

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("content"))
    # The same rows as in repeated_spans, so Spark moves the texts to their documents once for both.
    known = texts.where("id is not null").join(spans.withColumnRenamed(id_column, "id"), "id", "left")
    nothing = F.lit(None).cast(known.schema["spans"].dataType).alias("spans")
    return (
        known.unionByName(texts.where("id is null").select("id", "content", nothing))
        .mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_column)
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 13 words seen in an earlier document are removed."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
