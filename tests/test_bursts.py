"""Bursts of terms against trying every sequence of states."""

import datetime as dt
from itertools import product
from math import log

import numpy as np
from pyspark.sql import functions as F

from trendlens.operators.bursts import burst_days, bursting_terms


def cheapest(found, articles):
    """The cheapest states of one term, 1 for a burst; of equal ones the first in order."""
    n, p = len(articles), sum(found) / sum(articles)
    if 2 * p >= 1:
        return (0,) * n

    def cost(states):
        total = 0.0
        for before, now, r, d in zip((0, *states), states, found, articles):
            q = 2 * p if now else p
            total -= r * log(q) + (d - r) * log(1 - q)
            total += log(n) if now > before else 0
        return total

    costs = {states: cost(states) for states in product((0, 1), repeat=n)}
    return min(s for s, c in costs.items() if c <= min(costs.values()) + 1e-9)


def test_states_equal_trying_all_sequences():
    rng = np.random.default_rng(8)
    for days in (1, 2, 5, 9):
        articles = rng.integers(1, 40, days)
        found = np.minimum(rng.integers(0, 3, (60, days)) * rng.integers(0, 12, (60, days)), articles)
        found = found[found.sum(1) > 0].astype(float)
        states, _ = burst_days(found, articles.astype(float))
        assert [tuple(s) for s in states.astype(int).tolist()] == [cheapest(f, articles) for f in found.tolist()]


def test_bursts_are_dated_over_days_with_articles(spark):
    first = dt.date(2018, 1, 1)
    # The 6th is without articles; "flood" fills the days around it.
    rows = []
    for day in (d for d in range(12) if d != 5):
        for i in range(20):
            words = ["flood", "flood"] if day in (4, 6, 7) and i < 15 else ["news"] if i < 2 else ["calm"]
            rows.append((first + dt.timedelta(days=day), words))
    rows += [(first, None), (first, ["once"])]
    tokens = spark.createDataFrame(rows, "published_date date, filtered_words array<string>")
    found = [r for r in bursting_terms(tokens).collect() if r.term == "flood"]
    assert [(r.start_date, r.end_date, r.n_articles) for r in found] == [(dt.date(2018, 1, 5), dt.date(2018, 1, 8), 45)]
    p = 45 / 221
    assert abs(found[0].weight - (45 * log(2) + 15 * log((1 - 2 * p) / (1 - p)))) < 1e-9
    assert bursting_terms(tokens.filter(F.lit(False))).collect() == []
