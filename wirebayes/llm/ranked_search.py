"""Ranked search over posting lists that are cut into blocks of similar documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.language_id import in_parts
from wirebayes.llm.terms import find_terms
from wirebayes.operators.common import top_per_group
from wirebayes.session import save_table
from wirebayes.sources.tables import read_table

#: Postings that one part of the index holds in memory.
SHARD_POSTINGS = 800_000
#: Documents that a block has on average, and dimensions in which their similarity is measured.
BLOCK, DIMENSIONS = 64, 16
#: Cells of the table in which summaries are formed, one row per block and one column per term.
SUMMARY_CELLS = 4_000_000
#: Characters of the queries that are searched for in one pass over the documents.
QUERY_CHARACTERS = 20_000_000


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row, each given by its start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """The index of some documents: what each term adds to each document, by document and by term.

    Documents are numbered from 0; ``bounds`` says where each one's terms begin. The posting
    list of a term is cut into blocks when a query first needs it, and kept.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        self.ids, self.bounds, self.terms, self.impacts = ids, bounds, terms, impacts
        document = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.argsort(terms, kind="stable")
        self.listed = document[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, dtype=np.int64)
        np.maximum.at(self.highest, terms, impacts)
        # Random signs keep the similarity of two documents in a few dimensions.
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (n_terms, DIMENSIONS))
        self.place = np.stack([np.bincount(document, impacts * signs[terms, i], len(ids)) for i in range(DIMENSIONS)], axis=1)
        self.place /= np.linalg.norm(self.place, axis=1, keepdims=True) + 1e-9
        self.place = self.place.astype(np.float32)
        self.at_once = max(1, SUMMARY_CELLS // n_terms)
        self.blocks: dict[int, tuple[np.ndarray, ...]] = {}

    def blocks_of(self, term: int) -> tuple[np.ndarray, ...]:
        """The documents with ``term`` by block, where blocks begin, and the summary of each block.

        Every document joins the most similar of some evenly spaced ones. A summary holds,
        for every term in the block, the most it adds to one of its documents: (where each
        summary begins, terms, highest impacts).
        """
        if term not in self.blocks:
            documents = self.listed[self.lists[term] : self.lists[term + 1]]
            centres = documents[::BLOCK]
            block = np.concatenate([
                np.argmax(self.place[documents[i : i + 4096]] @ self.place[centres].T, axis=1)
                for i in range(0, len(documents), 4096)
            ])
            order = np.argsort(block, kind="stable")
            documents, block = documents[order], np.unique(block[order], return_inverse=True)[1]
            edges = np.searchsorted(block, np.arange(block[-1] + 2))
            found = [self.summaries(documents, edges[i : i + self.at_once + 1]) for i in range(0, block[-1] + 1, self.at_once)]
            counts, terms, highest = (np.concatenate(c) for c in zip(*found))
            self.blocks[term] = documents, edges, np.cumsum(counts) - counts, terms, highest
        return self.blocks[term]

    def summaries(self, documents: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
        """How many terms each block between ``edges`` has, and the terms with their highest impacts, block by block."""
        inside = documents[edges[0] : edges[-1]]
        sizes = self.bounds[inside + 1] - self.bounds[inside]
        at = ranges(self.bounds[inside], sizes)
        block = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        highest = np.zeros((len(edges) - 1, len(self.highest)), dtype=np.int64)
        np.maximum.at(highest.reshape(-1), np.repeat(block * len(self.highest), sizes) + self.terms[at], self.impacts[at])
        used = highest > 0
        return used.sum(axis=1), np.nonzero(used)[1], highest[used]

    def scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.bounds[documents + 1] - self.bounds[documents]
        at = ranges(self.bounds[documents], sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.impacts[at], np.cumsum(sizes) - sizes)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        """Improve ``best``, the (ids, scores) of the best ``k`` documents so far, by those of this shard.

        A block is skipped only if its summary shows that none of its documents can get into
        the best. Once the terms that are left can't lift a document there, the search ends.
        """
        ids, scores = best
        most = weights[terms] * self.highest[terms]
        order = np.argsort(-most, kind="stable")
        left, seen = int(most.sum()), np.zeros(len(self.ids), dtype=bool)
        for term, adds in zip(terms[order].tolist(), most[order].tolist()):
            needed = int(scores[-1]) if len(scores) == k else 1
            if left < needed or not adds:
                break
            left -= adds
            documents, block, starts, inside, highest = self.blocks_of(term)
            bound = np.add.reduceat(weights[inside] * highest, starts)
            chosen = np.flatnonzero(bound >= needed)
            found = documents[ranges(block[chosen], block[chosen + 1] - block[chosen])]
            found = found[~seen[found]]
            if len(found):
                seen[found] = True
                ids, scores = np.append(ids, self.ids[found]), np.append(scores, self.scores(found, weights))
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
        return ids, scores


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """(id, terms) of all queries that have a term, in blocks of about QUERY_CHARACTERS characters."""
    size = queries.agg(F.sum(F.length("text"))).head()[0] or 0
    n_blocks = -(-size // QUERY_CHARACTERS)
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).collect()
        found = [(r.id, Counter(find_terms((r.text or "").encode()))) for r in rows]
        yield [(i, terms) for i, terms in found if terms]


def count_terms(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For every text: id, n (all its words), and the numbers and counts of those in ``vocabulary``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            at = 0
            for part in in_parts([t or b"" for t in batch.column(1).cast(pa.large_binary()).to_pylist()]):
                found = [find_terms(t) for t in part]
                counts = [Counter(known[w] for w in words if w in known) for words in found]
                columns = [pa.array([len(words) for words in found]),
                           *(pa.array([list(v) for v in values], pa.list_(pa.int32()))
                             for values in (counts, (c.values() for c in counts)))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), *columns], ["id", "n", "terms", "counts"])
                at += len(part)

    return texts.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def search_block(texts: DataFrame, queries: list[tuple[int, Counter]], k: int) -> DataFrame:
    """The best ``k`` documents of every query: query_id, rank, id, score."""
    terms = sorted(set().union(*(q for _, q in queries)))
    number = {t: i for i, t in enumerate(terms)}
    counted = save_table(count_terms(texts, number), "query-terms-of-documents")
    n_documents, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head()
    in_documents = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * in_documents.get(i, 0) + 1))) for i in range(len(terms))]
    wanted = [
        (np.array([number[t] for t in q]), np.array([weight[number[t]] * n for t, n in q.items()], dtype=np.int64)) for _, q in queries
    ]
    shared = texts.sparkSession.sparkContext.broadcast(([i for i, _ in queries], wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, all_wanted = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in all_wanted]
        weights = np.zeros(len(terms), dtype=np.int64)
        for shard in shards(batches, n_documents, n_words, len(terms)):
            for i, (own, of_query) in enumerate(all_wanted):
                weights[own] = of_query
                best[i] = shard.search(own, weights, best[i], k)
                weights[own] = 0
        found = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [np.concatenate([b[i] for b in best]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(query_ids, pa.int64()).take(pa.array(found)), *map(pa.array, columns)],
            ["query", "query_id", "id", "score"],
        )

    named = counted.where("id is not null and size(terms) > 0").select("id", "n", "terms", "counts")
    found = named.mapInArrow(search, "query long, query_id long, id long, score long")
    return top_per_group(found, ["query"], [F.col("score").desc(), F.col("id")], k, rank_col="rank").select(
        "query_id", "rank", "id", "score"
    )


def shards(batches: Iterator[pa.RecordBatch], n_documents: int, n_words: int, n_terms: int) -> Iterator[Shard]:
    """Index the documents of a task in parts of about SHARD_POSTINGS postings."""
    waiting: list[tuple[np.ndarray, ...]] = []

    def index() -> Shard:
        ids, sizes, terms, impacts = (np.concatenate(c) for c in zip(*waiting))
        return Shard(ids, np.concatenate([[0], np.cumsum(sizes)]), terms, impacts, n_terms)

    for batch in batches:
        ids, n = (batch.column(i).to_numpy() for i in (0, 1))
        sizes = pa.compute.list_value_length(batch.column(2)).to_numpy()
        terms, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        # Long documents need more occurrences for the same effect.
        longer = np.repeat(25 + 75 * n * n_documents // n_words, sizes)
        waiting.append((ids, sizes, terms, 1_000_000_000 * counts // (1000 * counts + 8 * longer)))
        if sum(len(w[2]) for w in waiting) >= SHARD_POSTINGS:
            yield index()
            waiting.clear()
    if waiting and sum(len(w[0]) for w in waiting):
        yield index()


def ranked_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "query_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each query best: query id, rank from 1, document id, score.

    A document's score sums, over the words of the query, how rare the word is times how
    much it occurs in the document for its length. Documents with score 0 are not listed;
    equal scores are ranked by id. All scores are whole numbers, so they don't depend on the
    order of the work.

    The documents are indexed in shards, for the words of the queries. Each posting list is
    cut into blocks of similar documents. A block's summary holds, for every word, the most
    it adds to any document of the block, and the block is skipped only if that can't reach
    the best ``k`` found so far. So the result is exact. No task holds more than one shard.

    A NULL text or query has no words; queries without words have no rows. Documents without
    an id count in the statistics but are never listed. Repeated rows are listed each.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id_column).cast("long").alias("id"), F.col(query_text_column).alias("text"))
    found = [search_block(texts, block, k) for block in query_blocks(asked) if block]
    nothing = documents.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    return reduce(DataFrame.union, found, nothing).toDF(query_id_column, "rank", id_column, "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item, to see what of it the corpus holds."""
    return ranked_search(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), query_id_column="item_id"
    )
