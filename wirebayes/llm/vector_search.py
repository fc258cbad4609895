"""Approximate nearest neighbours: a navigable small-world graph per shard, with the shards' results merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.operators.common import top_per_group
from wirebayes.session import materialize

#: Links that a vector chooses, and vectors of a layer for each one in the layer above.
N_LINKS = 16
INDEX_SCHEMA = (
    "shard int, dimension int, ids array<long>, vectors binary, "
    "layers array<struct<starts: array<int>, neighbours: array<int>>>"
)


def link_layer(unit: np.ndarray, n_links: int, n_candidates: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every vector of one layer as a flat array, with the start of each list.

    A vector links to near vectors that lie in different directions: a candidate is left
    out if it is nearer to a chosen neighbour than to the vector itself. Links work both ways.
    """
    n = len(unit)
    k = min(n_candidates, n - 1)
    links = []
    for at in range(0, n if k else 0, 512):
        own = unit[at : at + 512]
        rows = np.arange(len(own))
        cosine = own @ unit.T
        cosine[rows, rows + at] = -2
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        near = near[rows[:, None], np.argsort(-cosine[rows[:, None], near], axis=1, kind="stable")]
        chosen = np.zeros((len(own), n_links, unit.shape[1]), dtype=np.float32)
        count = np.zeros(len(own), dtype=np.int64)
        for c in near.T:
            between = np.einsum("ijk,ik->ij", chosen, unit[c])
            between[np.arange(n_links) >= count[:, None]] = -2
            take = rows[(count < n_links) & (between.max(axis=1) < cosine[rows, c])]
            chosen[take, count[take]] = unit[c[take]]
            count[take] += 1
            links += [(take + at) * n + c[take], c[take] * n + take + at]
    flat = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *links]))
    return np.searchsorted(flat, np.arange(n + 1) * n), flat % n


def build_layers(unit: np.ndarray, n_links: int, n_candidates: int) -> list[dict]:
    """The graph of one shard, finest layer first. Each layer holds every ``n_links``-th vector of the one before."""
    layers = []
    while True:
        starts, neighbours = link_layer(unit, n_links, n_candidates)
        layers.append({"starts": starts.tolist(), "neighbours": neighbours.tolist()})
        if len(unit) <= n_links:
            return layers
        unit = unit[::n_links]


class Graph:
    """A shard's graph, ready to be searched."""

    def __init__(self, unit: np.ndarray, layers: list[dict], n_links: int) -> None:
        self.n_links = n_links
        self.layers = []
        for x in layers:
            self.layers.append((unit, np.array(x["starts"]), np.array(x["neighbours"], dtype=np.int64), np.zeros(len(unit), bool)))
            unit = unit[::n_links]

    def search(self, query: np.ndarray, k: int, width: int) -> np.ndarray:
        """About the ``k`` nearest: walk towards the query layer by layer, keeping ``width`` candidates in the last."""
        here = np.zeros(1, dtype=np.int64)
        for layer in self.layers[:0:-1]:
            here = walk(*layer, query, here, self.n_links, 4)[:4] * self.n_links
        return walk(*self.layers[0], query, here, width, 16)[:k]


def walk(unit: np.ndarray, starts: np.ndarray, neighbours: np.ndarray, seen: np.ndarray,
         query: np.ndarray, here: np.ndarray, width: int, step: int) -> np.ndarray:
    """The best ``width`` vectors found in one layer, best first.

    Visits the neighbours of the ``step`` best candidates at a time, until those of the
    best ``width`` are all visited. ``seen`` is all false before and after.
    """
    nodes, scores, fresh = here, unit[here] @ query, np.ones(len(here), dtype=bool)
    seen[here] = True
    touched = [here]
    while fresh.any():
        visit = np.flatnonzero(fresh)[:step]
        fresh[visit] = False
        found = np.concatenate([neighbours[starts[x] : starts[x + 1]] for x in nodes[visit].tolist()])
        found = np.unique(found[~seen[found]])
        if len(found):
            seen[found] = True
            touched.append(found)
            nodes = np.concatenate([nodes, found])
            scores = np.concatenate([scores, unit[found] @ query])
            fresh = np.concatenate([fresh, np.ones(len(found), dtype=bool)])
            best = np.argsort(-scores, kind="stable")[:width]
            nodes, scores, fresh = nodes[best], scores[best], fresh[best]
    for x in touched:
        seen[x] = False
    return nodes


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector, dimension) of vectors that have a direction: no NULL, NaN or infinite component, not all zero."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn(
        "dimension", F.size("vector")
    )


def build_index(
    distinct: DataFrame, shard_size: int = 16_384, n_candidates: int = 64
) -> DataFrame:
    """One row per shard of about ``shard_size`` vectors: ids, vectors and the layers of the graph.

    ``distinct`` has columns id, vector and dimension. Vectors of different dimension are
    in different shards.
    """
    n_shards = max(1, -(-distinct.count() // shard_size))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        vectors = np.array(table["vector"].to_pylist(), dtype=np.float32)
        unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True).astype(np.float32)
        return pa.Table.from_pylist(
            [{"shard": key[0].as_py(), "dimension": key[1].as_py(), "ids": table["id"].to_pylist(),
              "vectors": vectors.tobytes(), "layers": build_layers(unit, N_LINKS, n_candidates)}],
            schema=pa.schema([
                ("shard", pa.int32()), ("dimension", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()),
                ("layers", pa.list_(pa.struct([(c, pa.list_(pa.int32())) for c in ("starts", "neighbours")])))]),
        )

    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    return distinct.withColumn("shard", shard).groupBy("shard", "dimension").applyInArrow(build, INDEX_SCHEMA)


def search_index(index: DataFrame, queries: DataFrame, k: int, width: int = 200, block_size: int = 1000) -> DataFrame:
    """The ``k`` nearest vectors in every shard for every query: (query_id, id, score).

    ``queries`` has columns id, vector and dimension. They are sent to the shards in
    blocks of about ``block_size``. Scores are cosines in double precision of the original vectors.
    """
    shards = index.select("shard", "dimension")
    n_blocks = max(1, -(-queries.count() // block_size))
    blocks = (
        queries.groupBy("dimension", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .join(shards, "dimension")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], dtype=np.float32).reshape(len(row["ids"]), -1).astype(np.float64)
                norms = np.linalg.norm(vectors, axis=1)
                graph = Graph((vectors / norms[:, None]).astype(np.float32), row["layers"], N_LINKS)
                found: dict[str, list] = {"query_id": [], "id": [], "score": []}
                for q in row["queries"]:
                    query = np.array(q["vector"], dtype=np.float64)
                    size = np.linalg.norm(query)
                    near = graph.search((query / size).astype(np.float32), k, width)
                    found["query_id"] += [q["id"]] * len(near)
                    found["id"] += [row["ids"][i] for i in near]
                    found["score"] += [float((vectors[i] * query).sum() / (norms[i] * size)) for i in near]
                yield pa.RecordBatch.from_pydict(found)

    return (
        blocks.join(index, ["shard", "dimension"])
        .select("ids", "vectors", "layers", "queries")
        .mapInArrow(search, "query_id long, id long, score double")
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of largest cosine for every query, its own row left out.

    Returns query_id, rank (from 1), id and score; ties go to the smaller id. If there are
    fewer than ``k`` candidates, all are returned. Vectors that are NULL, empty, zero, or
    hold a NULL or non-finite component take no part, on either side; vectors of different
    dimension are never compared. ``queries`` has the columns of ``vectors``.

    Equal vectors are one node of the graph. As ties go to the smaller id, only the first
    ``k + 1`` ids of equal vectors can be in a result, so nothing is lost.
    """
    valid = usable(vectors, id_column, vector_column)
    first_ids = materialize(top_per_group(valid.distinct(), ["vector"], [F.col("id")], k + 1, "place"))
    distinct = first_ids.where("place = 1").drop("place")
    index = materialize(build_index(distinct))
    found = search_index(index, usable(queries, id_column, vector_column).distinct(), k + 1)
    same = distinct.select(F.col("id").alias("node"), "vector").join(first_ids.select("vector", "id"), "vector")
    candidates = (
        found.withColumnRenamed("id", "node").join(same.select("node", "id"), "node").where("id <> query_id")
    )
    return top_per_group(candidates, ["query_id"], [F.col("score").desc(), F.col("id")], k, "rank").select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    embeddings = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))
