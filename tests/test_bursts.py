"""Bursts of terms against plain Python that tries every way to choose the burst days."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta, timezone
from itertools import groupby, product

import pytest

from wirebayes.operators.articles import current_articles
from wirebayes.operators.bursts import term_bursts
from wirebayes.plans import text_stats
from wirebayes.plans.corpus import TopicCorpus


def costs(seen, articles):
    p = sum(seen) / sum(articles)
    return [[-r * math.log(q) - (d - r) * math.log(1 - q) for r, d in zip(seen, articles)] for q in (p, 2 * p)]


def best_states(seen, articles):
    """The cheapest of all 2 ** days states, ties to fewer burst days."""
    normal, burst = costs(seen, articles)
    entry = math.log(len(seen))

    def cost(states):
        enters = sum(s and not before for before, s in zip((0, *states), states))
        return round(sum(b if s else n for n, b, s in zip(normal, burst, states)) + entry * enters, 8), sum(states)

    return min(product((0, 1), repeat=len(seen)), key=cost)


def step_by_step(seen, articles):
    """The same for long series: the best states up to each day, by their last state."""
    normal, burst = costs(seen, articles)
    best = {0: (0.0, 0, ())}
    for n, b in zip(normal, burst):
        ways = {0: [(c + n, k, s + (0,)) for c, k, s in best.values()],
                1: [(c + b + (last == 0) * math.log(len(seen)), k + 1, s + (1,)) for last, (c, k, s) in best.items()]}
        best = {last: min(w, key=lambda x: (round(x[0], 7), x[1])) for last, w in ways.items()}
    return min(best.values(), key=lambda x: (round(x[0], 7), x[1]))[2]


def expected_bursts(docs, states_of):
    """``docs``: (day, set of terms) of every article."""
    first, last = min(d for d, _ in docs), max(d for d, _ in docs)
    n_days = (last - first).days + 1
    articles, seen = Counter((d - first).days for d, _ in docs), defaultdict(Counter)
    for d, terms in docs:
        for t in terms:
            seen[t][(d - first).days] += 1
    articles, found = [articles[i] for i in range(n_days)], {}
    for term, days in seen.items():
        series = [days[i] for i in range(n_days)]
        if 2 * sum(series) < sum(articles) and sum(series) >= 3:
            normal, burst = costs(series, articles)
            for state, run in groupby(enumerate(states_of(series, articles)), key=lambda x: x[1]):
                run = [i for i, _ in run]
                if state:
                    found[term, first + timedelta(days=run[0])] = (
                        first + timedelta(days=run[-1]), sum(series[i] for i in run), sum(normal[i] - burst[i] for i in run)
                    )
    return found


def check(got, expected):
    got = {(r.term, r.start_day): (r.end_day, r.n_articles, r.weight) for r in got}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    assert all(v[2] == pytest.approx(expected[k][2], abs=1e-6) for k, v in got.items())


def test_bursts_are_the_cheapest_of_all_states(spark):
    """Made-up days: terms with an event each, days without articles, and a term on every day."""
    rng, docs = random.Random(8), []
    for day in range(9):
        for _ in range(0 if day == 5 else 40):
            terms = {t for t, event in zip("abcdef", (1, 3, 4, 6, 7, 20)) if rng.random() < (0.5 if abs(day - event) <= 1 else 0.03)}
            docs.append((date(2026, 3, 1) + timedelta(days=day), terms | {"always"}))
    df = spark.createDataFrame([(d, sorted(t)) for d, t in docs], "day date, terms array<string>")
    expected = expected_bursts(docs, best_states)
    assert len(expected) >= 5
    check(term_bursts(df).collect(), expected)
    assert term_bursts(df.limit(0)).count() == 0


def test_bursts_of_a_whole_table(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    corpus = TopicCorpus(spark, data_dir)
    stops = set(corpus.stop_terms(None))
    rows = current_articles(corpus.published_lines).select("published_at", text_stats.token_expr("text").alias("t")).collect()
    docs = [(r.published_at.astimezone(timezone.utc).date(), set(r.t) - stops) for r in rows if r.published_at]
    check(text_stats.term_bursts(spark, data_dir).collect(), expected_bursts(docs, step_by_step))
