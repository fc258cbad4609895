"""Periods in which a term is in unusually many articles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days times terms that a task looks at together.
CELLS = 2_000_000
#: Costs that differ by no more than this are equal; the way with fewer burst days is taken then.
TIE = 1e-9


def burst_days(gain: np.ndarray, entry_cost: float) -> np.ndarray:
    """The cheapest states of each term's days, True for burst: (terms, days).

    ``gain`` is how much cheaper each day is as a burst day. Each change from normal to burst
    costs ``entry_cost``; changing back is free.
    """
    n_terms, n_days = gain.shape
    came_from_burst = np.zeros((2, n_days, n_terms), dtype=bool)
    normal, burst = np.zeros(n_terms), np.full(n_terms, np.inf)
    normal_days, all_burst_days = np.zeros(n_terms), np.zeros(n_terms)

    def cheaper(a: np.ndarray, a_days: np.ndarray, b: np.ndarray, b_days: np.ndarray) -> np.ndarray:
        return (a < b - TIE) | ((a <= b + TIE) & (a_days < b_days))

    for day in range(n_days):
        leave = cheaper(burst, all_burst_days, normal, normal_days)
        stay = ~cheaper(normal + entry_cost, normal_days, burst, all_burst_days)
        came_from_burst[0, day], came_from_burst[1, day] = leave, stay
        burst_before, days_before = burst, all_burst_days
        burst = np.where(stay, burst, normal + entry_cost) - gain[:, day]
        all_burst_days = np.where(stay, all_burst_days, normal_days) + 1
        normal, normal_days = np.where(leave, burst_before, normal), np.where(leave, days_before, normal_days)
    state = cheaper(burst, all_burst_days, normal, normal_days)
    states = np.zeros((n_terms, n_days), dtype=bool)
    for day in reversed(range(n_days)):
        states[:, day] = state
        state = came_from_burst[state.astype(int), day, np.arange(n_terms)]
    return states


def term_bursts(dated_terms: DataFrame) -> DataFrame:
    """term, start_day, end_day, n_articles, weight of every burst.

    ``dated_terms`` has day and terms, the distinct terms of one article, for every article.
    Each day of a term is normal or a burst day, on which twice its usual share of articles
    has it. A burst must save more than entering it costs. So only terms in enough articles
    can have one, and the others are left out before their days are put together. What comes
    to the driver is the number of articles per day.
    """
    per_day = dict(dated_terms.groupBy("day").agg(F.count("*")).collect())
    schema = "term string, start_day date, end_day date, n_articles long, weight double"
    if not per_day:
        return dated_terms.sparkSession.createDataFrame([], schema)
    first: date = min(per_day)
    articles = np.array([per_day.get(first + timedelta(days=i), 0) for i in range((max(per_day) - first).days + 1)])
    entry_cost = math.log(len(articles))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = max(1, CELLS // len(articles))
        for rows in (batch[i : i + size] for batch in batches for i in range(0, len(batch), size)):
            with_term = np.zeros((len(rows), len(articles)), dtype=np.int64)
            for i, days in enumerate(rows.days):
                for d in days:
                    with_term[i, d["offset"]] = d["n"]
            share = with_term.sum(axis=1, keepdims=True) / articles.sum()
            gain = with_term * math.log(2) + (articles - with_term) * (np.log1p(-2 * share) - np.log1p(-share))
            states = np.pad(burst_days(gain, entry_cost), ((0, 0), (1, 1))).astype(np.int8)
            change = np.diff(states, axis=1)
            (term, start), (_, end) = np.nonzero(change == 1), np.nonzero(change == -1)
            up_to = [np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (with_term, gain)]
            n_articles, weight = (x[term, end] - x[term, start] for x in up_to)
            yield pd.DataFrame({
                "term": rows.term.to_numpy()[term], "start_day": [first + timedelta(days=int(d)) for d in start],
                "end_day": [first + timedelta(days=int(d) - 1) for d in end], "n_articles": n_articles, "weight": weight,
            })

    counts = dated_terms.select(F.date_diff("day", F.lit(first)).alias("offset"), F.explode("terms").alias("term")).groupBy(
        "term", "offset"
    ).agg(F.count("*").alias("n"))
    series = counts.groupBy("term").agg(F.sum("n").alias("total"), F.collect_list(F.struct("offset", "n")).alias("days"))
    possible = (F.col("total") * math.log(2) > entry_cost) & (2 * F.col("total") < int(articles.sum()))
    return series.filter(possible).select("term", "days").mapInPandas(find, schema)
