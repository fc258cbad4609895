"""Interleaving of document sources to target weights by proportionate-fair (Pfair) scheduling."""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.ranks import hash_pieces, with_group_position
from wirebayes.sources.tables import read_table

SCHEDULE_SCHEMA = "source string, block long, slot long, release long, deadline long, weight double"


def pfair_schedule(blocks: dict, weights: dict) -> list[tuple]:
    """Order the blocks of all sources: (source, block, slot, release, deadline, weight).

    Block ``j`` of a source with weight ``w`` may not run before slot ``floor(j / w)``
    and is due by slot ``ceil((j + 1) / w)``, both counted from the start of a phase.
    Of the released blocks, the one with the earliest deadline runs. A source is thus
    always within one block of its share. When a source runs out, a new phase starts
    and the others share its weight in proportion. Sources without a weight above 0
    follow at the end, weighted by their blocks.
    """
    out = []
    left = {s: n for s, n in blocks.items() if n > 0}
    done = dict.fromkeys(left, 0)
    slot = 0
    while left:
        active = {s: Fraction(weights[s]).limit_denominator(10**6) for s in left if weights.get(s, 0) > 0}
        active = {s: w for s, w in active.items() if w > 0} or {s: Fraction(n) for s, n in left.items()}
        total = sum(active.values())
        share = {s: w / total for s, w in active.items()}
        window = lambda s, j: (j * share[s].denominator // share[s].numerator,
                               -(-(j + 1) * share[s].denominator // share[s].numerator))
        order = {s: i for i, s in enumerate(sorted(active, key=lambda s: (s is None, s or "")))}
        waiting = [(*window(s, 0), order[s], s, 0) for s in active]
        heapq.heapify(waiting)
        ready: list = []
        start, ended = slot, False
        while not ended:
            while waiting and waiting[0][0] <= slot - start:
                release, deadline, i, s, j = heapq.heappop(waiting)
                heapq.heappush(ready, (deadline, i, release, s, j))
            deadline, i, release, s, j = heapq.heappop(ready)
            out.append((s, done[s], slot, start + release, start + deadline, float(share[s])))
            slot += 1
            done[s] += 1
            left[s] -= 1
            ended = left[s] == 0
            heapq.heappush(waiting, (*window(s, j + 1), i, s, j + 1))
        left = {s: n for s, n in left.items() if n > 0}
    return out


def mix_sources(
    documents: DataFrame,
    weights: dict | None = None,
    n_blocks: int = 20_000,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add the place of every document in a stream whose sources follow ``weights``.

    Adds mix_block (number of the block within its source), mix_slot (place of the
    block in the stream), mix_release, mix_deadline and mix_weight. No document is
    left out or repeated. ``weights`` maps a source to any number above 0; by default
    a source weighs the square root of its documents, which lifts small sources. A
    NULL source is a source of its own. A block holds a ``n_blocks``-th of the
    documents (at least one), so the schedule made on the driver has ``n_blocks`` rows
    and one more per source, whatever the size of the corpus. Columns of these names
    that ``documents`` already has are replaced.
    """
    spark = documents.sparkSession
    added = ["mix_block", "mix_slot", "mix_release", "mix_deadline", "mix_weight"]
    documents = documents.drop(*added)
    counts = {r[0]: r[1] for r in documents.groupBy(source_column).count().collect()}
    total = sum(counts.values())
    size = max(1, -(-total // n_blocks))
    weights = weights or {s: n**0.5 for s, n in counts.items()}
    schedule = spark.createDataFrame(
        pfair_schedule({s: -(-n // size) for s, n in counts.items()}, weights), SCHEDULE_SCHEMA
    ).select(F.struct(F.col("source").alias("s"), F.col("block").alias("b")).alias("__block"),
             F.struct("block", "slot", "release", "deadline", "weight").alias("__mix"))
    placed = with_group_position(
        documents, source_column, hash_pieces(id_column, total), [F.xxhash64(id_column, F.lit(1)), F.col(id_column)], "__at"
    )
    block = F.struct(F.col(source_column).alias("s"), F.floor(F.col("__at") / size).alias("b"))
    return (
        placed.withColumn("__block", block)
        .join(F.broadcast(schedule), "__block")
        .select(*[F.col(f"`{c}`") for c in documents.columns],
                *[F.col(f"__mix.{c.removeprefix('mix_')}").alias(c) for c in added])
    )


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the mixed training stream."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
