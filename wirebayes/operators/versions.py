"""Versions and copies of articles: what a correction changed, and which articles have the same words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebayes.functions.text import tokens
from wirebayes.operators.articles import distinct_lines


def word_changes(old: Sequence[str], new: Sequence[str]) -> tuple[list[str], list[str]]:
    """(removed, added): what to take out of ``old`` and put into ``new`` so that the same words remain, as many as possible.

    The longest common subsequence, one word of ``new`` at a time. Bit i of a row is 0 where
    the common part of the words so far grows with word i of ``old``, so a whole row of the
    table is one integer. The rows are then followed backwards.
    """
    start, end, shorter = 0, 0, min(len(old), len(new))
    while start < shorter and old[start] == new[start]:
        start += 1
    while end < shorter - start and old[-1 - end] == new[-1 - end]:
        end += 1
    old, new = old[start : len(old) - end], new[start : len(new) - end]
    places: dict[str, int] = {}
    for i, word in enumerate(old):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(old)) - 1
    rows = [full]
    for word in new:
        row, same = rows[-1], places.get(word, 0)
        rows.append(((row + (row & same)) | (row & ~same)) & full)
    removed, added, i, j = [], [], len(old), len(new)
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
            removed.append(old[i])
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
            added.append(new[j])
        else:
            i, j = i - 1, j - 1
    return [*old[:i], *reversed(removed)], [*new[:j], *reversed(added)]


def correction_changes(lines: DataFrame) -> DataFrame:
    """The words each version of an article removed from and added to the one before it.

    Versions are the distinct (batch, line_no) rows of a doc_id in the order they were
    received. Only articles with several versions are tokenised and compared.
    """
    order = Window.partitionBy("doc_id").orderBy("received_at", "batch", "line_no")
    versions = distinct_lines(lines, ["doc_id", "received_at", "text"]).withColumn("old_text", F.lag(F.struct("text")).over(order))
    pairs = versions.filter(F.col("old_text").isNotNull()).select(
        "doc_id", "batch", "line_no", tokens("old_text.text").alias("old"), tokens("text").alias("new")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            changes = [word_changes(list(old), list(new)) for old, new in zip(rows.old, rows.new)]
            yield rows[["doc_id", "batch", "line_no"]].assign(removed=[r for r, _ in changes], added=[a for _, a in changes])

    changed = pairs.mapInPandas(compare, "doc_id long, batch string, line_no long, removed array<string>, added array<string>")
    return changed.withColumns({f"n_{c}": F.size(c).cast("long") for c in ("removed", "added")})


def duplicate_articles(articles: DataFrame) -> DataFrame:
    """Articles whose words equal those of another one: group_id, doc_id, split, n_copies, in_both_splits.

    ``articles`` has one row per doc_id. A group is known by the SHA-256 of its words, so
    that only 32 bytes of each text move. Groups are summed up before they are joined to
    their articles; no task needs a whole group.
    """
    words = F.array_join(tokens("text"), " ")
    keyed = articles.select("doc_id", "split", words.alias("words")).filter("words <> ''").select(
        "doc_id", "split", F.unhex(F.sha2("words", 256)).alias("key")
    )
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("n_copies"), (F.min("split") != F.max("split")).alias("in_both_splits")
    )
    return keyed.join(groups.filter("n_copies > 1"), "key").select("group_id", "doc_id", "split", "n_copies", "in_both_splits")
