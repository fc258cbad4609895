"""Near-duplicate documents by a chosen-path set similarity join."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.components import connected_components
from wirebayes.llm.shingles import BASE, byte_parts, mix, powers, window_hashes, word_hashes
from wirebayes.session import materialize
from wirebayes.sources.tables import read_table

#: Turns taken before a node is first compared, and levels at which a node can be compared.
FIRST_DEPTH, LEVELS = 3, 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and where each text's shingles begin.

    A shingle is ``size`` consecutive words, A-Z lower-cased. A text with fewer words
    has its whole word sequence as its only shingle; without words it has none.
    """
    words, _, _, bounds = word_hashes(data, offsets, fold_case=True)
    hashes, starts = window_hashes(words, bounds, size)
    text = np.searchsorted(bounds, starts, side="right") - 1
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for n in range(1, size):
        texts = short[counts[short] == n]
        own = words[bounds[texts][:, None] + np.arange(n)]
        hashes = np.concatenate([hashes, mix((own * powers(BASE, size)[:n]).sum(axis=1, dtype=np.uint64) + np.uint64(n))])
        text = np.concatenate([text, texts])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[: len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits that tell the texts' shingle sets apart: two sums of mixed hashes."""
    totals = np.zeros((len(shingles) + 1, 2), dtype=np.uint64)
    np.cumsum(shingles, out=totals[1:, 0])
    np.cumsum(mix(shingles + np.uint64(1)), out=totals[1:, 1])
    return (totals[bounds[1:]] - totals[bounds[:-1]]).view(np.int64)


def trees_per_level(percent: int, n_trees: int) -> list[int]:
    """How many trees each level needs to miss no more pairs at ``percent`` than ``n_trees`` miss at the first."""
    meet = [(percent / 100) ** (FIRST_DEPTH + level) for level in range(LEVELS)]
    if not 0 < meet[0] < 1:
        return [n_trees] * LEVELS
    return [n_trees] + [math.ceil(n_trees * math.log1p(-meet[0]) / math.log1p(-m)) for m in meet[1:]]


def tree_paths(shingles: np.ndarray, bounds: np.ndarray, trees: range) -> np.ndarray:
    """The nodes that each text visits from FIRST_DEPTH on: (texts, trees, LEVELS)."""
    sizes = np.diff(bounds)
    filled = sizes > 0
    out = np.zeros((len(sizes), len(trees), LEVELS), dtype=np.uint64)
    if filled.any():
        for place, tree in enumerate(trees):
            node = np.full(filled.sum(), mix(np.array([tree + 1], dtype=np.uint64))[0])
            for depth in range(1, FIRST_DEPTH + LEVELS):
                turn = (shingles ^ np.repeat(node, sizes[filled])) * np.uint64(0xD6E8FEB86659FD93)
                turn = (turn ^ (turn >> np.uint64(32))) * np.uint64(BASE)
                node = mix(np.minimum.reduceat(turn, bounds[:-1][filled]) ^ node)
                if depth >= FIRST_DEPTH:
                    out[filled, place, depth - FIRST_DEPTH] = node
    return out.view(np.int64)


class Union:
    """Disjoint sets of the numbers below ``n``."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, members: np.ndarray) -> None:
        roots = np.unique(self.root[members])
        self.root[np.isin(self.root, roots)] = roots[0]


def node_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets of one node that connect all sets at or above the similarity.

    Every pair of sets is compared, except pairs that earlier links already connect.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    groups, links = Union(len(sets)), []
    marked = np.zeros(tokens.max() + 1, dtype=np.int32)
    for i in range(len(sets)):
        if (groups.root == groups.root[i]).all():
            continue
        own = tokens[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[tokens], starts)
        marked[own] = 0
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        near = np.flatnonzero(near & (groups.root != groups.root[i]))
        if len(near):
            links += [(i, int(j)) for j in near]
            groups.join(np.append(near, i))
    return links


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    n_trees: int = 12,
    node_shingles: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: id, n_shingles, component_id (the smallest id reachable
    over links, its own included) and kept (id = component_id). A NULL or empty text, or
    one without words, has no shingles and no links. Rows that share an id are joined.

    Documents with the same set are one class. In each of ``n_trees`` trees, a document
    follows a path: at every node it takes its minwise shingle under a hash function of
    that node, so similar documents tend to take the same turns. Nodes are compared
    exhaustively on full sets once they hold at most ``node_shingles`` shingles; larger
    nodes branch further. Two documents of similarity s meet at the first node in a tree
    with probability s ** 3: at s = 0.85 they miss each other in all 12 trees once in
    100,000 times. Deeper nodes are met less often, s ** 6 at the last level, so documents
    that get there follow further trees (see ``trees_per_level``): each level misses no more
    than the first, and all four together at most four in 100,000. What is still too large
    after the last branching is cut into pieces, and every two pieces are compared.
    """
    def sketch(batches: Iterator[pa.RecordBatch], trees: range) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in byte_parts(batch.column(1)):
                shingles, bounds = shingle_sets(data, offsets, shingle_words)
                sizes = np.diff(bounds)
                paths = tree_paths(shingles, bounds, trees)
                full = np.repeat(sizes > 0, len(trees) * LEVELS)
                keys = set_keys(shingles, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sizes)),
                        pa.array(sizes),
                        pa.array(keys[:, 0]),
                        pa.array(keys[:, 1]),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, len(trees) * LEVELS, 0))]).astype(np.int32)),
                            pa.array(paths.reshape(-1)[full]),
                        ),
                    ],
                    ["id", "n_shingles", "key_a", "key_b", "paths"],
                )

    def sketched(rows: DataFrame, trees: range) -> DataFrame:
        return rows.mapInArrow(
            lambda batches: sketch(batches, trees), "id long, n_shingles long, key_a long, key_b long, paths array<long>"
        )

    def split_paths(rows: DataFrame, trees: range) -> DataFrame:
        path = F.transform(F.sequence(F.lit(0), F.lit(len(trees) - 1)), lambda t: F.slice("paths", t * LEVELS + 1, LEVELS))
        return rows.select("id", "n_shingles", F.explode(path).alias("path"))

    sketches = materialize(sketched(documents.select(id_column, text_column), range(n_trees)))
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("key_a", "key_b", "n_shingles").agg(F.min("id").alias("class_id"))
    members = filled.select("id", "key_a", "key_b", "n_shingles").join(classes, ["key_a", "key_b", "n_shingles"])
    same_set = members.select(F.col("id").alias("a"), F.col("class_id").alias("b")).where("a <> b")

    heads = filled.join(classes.select(F.col("class_id").alias("id"), "key_a", "key_b"), ["id", "key_a", "key_b"])
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    nodes, crowded = small_nodes(split_paths(heads, range(n_trees)), node_shingles)
    needed = trees_per_level(percent, n_trees)
    for level in range(1, LEVELS):
        if len(crowded) < level:
            break
        trees = range(needed[level - 1], needed[level])
        if trees:
            deep = sketched(texts.join(crowded[level - 1].distinct(), "id"), trees).where("n_shingles > 0")
            more, deeper = small_nodes(split_paths(materialize(deep), trees), node_shingles)
            nodes = nodes.union(more)
            both = min(len(crowded), len(deeper))
            crowded = [a.union(b) for a, b in zip(crowded, deeper)] + crowded[both:] + deeper[both:]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sets = None, [], []
        found: list[tuple[int, int]] = []
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, data, offsets in byte_parts(batch.column(2)):
                shingles, bounds = shingle_sets(data, offsets, shingle_words)
                for i in range(len(offsets) - 1):
                    if keys[at + i] != node:
                        found += [(ids[a], ids[b]) for a, b in node_links(sets, percent)] if len(sets) > 1 else []
                        node, ids, sets = keys[at + i], [], []
                    ids.append(batch.column(1)[at + i].as_py())
                    sets.append(shingles[bounds[i] : bounds[i + 1]].copy())
            if found:
                yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]})
                found = []
        found = [(ids[a], ids[b]) for a, b in node_links(sets, percent)] if len(sets) > 1 else []
        if found:
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]})

    links = (
        nodes.join(texts, "id")
        .select("node", "id", "text")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(compare, "a long, b long")
    )
    components = connected_components(links.union(same_set))
    return (
        sketches.select("id", "n_shingles")
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.col("id") == F.coalesce("component", "id")).alias("kept"),
        )
    )


def small_nodes(per_tree: DataFrame, node_shingles: int) -> tuple[DataFrame, list[DataFrame]]:
    """Give each document and tree its first node that is small enough: (node, id).

    Nodes with a single document are left out. Nodes too large at the last level are cut
    into pieces by a hash of document and node, and every two pieces are a node. Also
    returns, for each level that had nodes too large, the ids in them.
    """
    placed, crowded, open_rows = [], [], per_tree
    for level in range(LEVELS):
        at = open_rows.withColumn("node", F.element_at("path", level + 1))
        sizes = materialize(
            at.groupBy("node").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("total")).where("docs > 1")
        )
        placed.append(at.join(sizes.where(F.col("total") <= node_shingles), "node").select("node", "id"))
        large = sizes.where(F.col("total") > node_shingles)
        if large.isEmpty():
            break
        open_rows = materialize(at.join(large, "node"))
        crowded.append(open_rows.select("id"))
        if level == LEVELS - 1:
            pieces = F.least(F.ceil(2 * F.col("total") / node_shingles), "docs")
            cut = open_rows.select("node", "id", pieces.alias("pieces"), F.pmod(F.xxhash64("id", "node"), pieces).alias("piece"))
            other = F.explode(F.expr("array_except(sequence(0L, pieces - 1), array(piece))"))
            pairs = cut.select("node", "id", "piece", other.alias("other"))
            placed.append(pairs.select(F.xxhash64("node", F.least("piece", "other"), F.greatest("piece", "other")).alias("node"), "id"))
        open_rows = open_rows.drop("node", "docs", "total")
    return reduce(DataFrame.union, placed), crowded


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
