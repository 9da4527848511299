"""Bursts: periods in which a term is suddenly in far more articles than usual."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.features import MIN_DOC_FREQ

#: In a burst a term is in this many times its usual share of articles.
BURST_RATE = 2.0
#: Two sequences of states within this of each other cost the same.
SAME_COST = 1e-9
#: Terms whose series are worked out together.
TERMS_AT_ONCE = 1024

BURSTS = "array<struct<first: int, last: int, n_articles: bigint, weight: double>>"


def burst_days(found: np.ndarray, articles: np.ndarray, rate: float = BURST_RATE) -> tuple[np.ndarray, np.ndarray]:
    """Which days of each term are in a burst, and what each day gains by it.

    ``found`` has a row for each term and a column for each day: the articles
    that hold the term, out of ``articles`` that day. A day is normal or in a
    burst, and the counts cost what they are unlikely under its share. Going
    into a burst costs the log of the number of days. The cheapest sequence of
    states holds; of equal ones, the one that is normal where they first differ.
    """
    days = len(articles)
    share = (found.sum(1) / articles.sum())[:, None]
    able = rate * share < 1
    usual = np.where(able, share, 0.25)

    def cost(q: np.ndarray) -> np.ndarray:
        return -(found * np.log(q) + (articles - found) * np.log1p(-q))

    normal, burst = cost(usual), cost(np.where(able, rate * share, 0.5))
    start = np.log(days)
    # The least cost from each day on, after a normal day and after one in a burst.
    rest = np.zeros((2, days + 1, len(found)))
    for day in range(days - 1, -1, -1):
        stay, go = normal[:, day] + rest[0, day + 1], burst[:, day] + rest[1, day + 1]
        rest[0, day], rest[1, day] = np.minimum(stay, go + start), np.minimum(stay, go)
    best, spent = rest[0, 0] + SAME_COST, np.zeros(len(found))
    in_burst = np.zeros((len(found), days), bool)
    before = np.zeros(len(found), bool)
    for day in range(days):
        now = spent + normal[:, day] + rest[0, day + 1] > best
        spent += np.where(now, burst[:, day] + np.where(before, 0, start), normal[:, day])
        in_burst[:, day] = before = now
    return in_burst & able, normal - burst


def _bursts(days: pa.Array, counts: pa.Array, articles: np.ndarray) -> list[list[dict]]:
    """The bursts of some terms, whose articles are given by the numbers of their days."""
    found = np.zeros((len(days), len(articles)))
    found[pc.list_parent_indices(days).to_numpy(), days.flatten().to_numpy()] = counts.flatten().to_numpy()
    state, gain = burst_days(found, articles)
    edges = np.diff(np.pad(state.astype(np.int8), ((0, 0), (1, 1))))
    bursts: list[list[dict]] = [[] for _ in range(len(days))]
    for (term, first), (_, end) in zip(np.argwhere(edges == 1).tolist(), np.argwhere(edges == -1).tolist(), strict=True):
        n, weight = int(found[term, first:end].sum()), float(gain[term, first:end].sum())
        bursts[term].append({"first": first, "last": end - 1, "n_articles": n, "weight": weight})
    return bursts


def bursting_terms(tokens: DataFrame, min_articles: int = MIN_DOC_FREQ) -> DataFrame:
    """``(term, start_date, end_date, n_articles, weight)`` of every burst of every term.

    ``tokens`` has ``published_date`` and ``filtered_words``; articles with a
    null list are left out. The series has one entry for each day with
    articles, so a day without any does not end a burst. Only these daily
    totals reach the driver; a term's own series is never longer.
    """
    held = tokens.filter(F.col("filtered_words").isNotNull())
    daily = held.groupBy("published_date").agg(F.count(F.lit(1)).alias("n")).orderBy("published_date").collect()
    dates, articles = [r.published_date for r in daily], np.array([r.n for r in daily], float)
    spark = tokens.sparkSession
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(dates)), "day int, published_date date"))
    series = (
        held.select("published_date", F.explode(F.array_distinct("filtered_words")).alias("term"))
        .groupBy("term", "published_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(numbers, "published_date")
        .groupBy("term")
        .agg(F.collect_list(F.struct("day", "n")).alias("s"), F.sum("n").alias("total"))
        .filter(F.col("total") >= min_articles)
    )

    def bursts(days: pa.Array, counts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(days), TERMS_AT_ONCE):
            rows += _bursts(days.slice(at, TERMS_AT_ONCE), counts.slice(at, TERMS_AT_ONCE), articles)
        kinds = [("first", pa.int32()), ("last", pa.int32()), ("n_articles", pa.int64()), ("weight", pa.float64())]
        return pa.array(rows, pa.list_(pa.struct(kinds)))

    found = series.select("term", F.explode(F.arrow_udf(bursts, BURSTS)("s.day", "s.n")).alias("b"))
    ends = [numbers.select(F.col("day").alias(f"b_{end}"), F.col("published_date").alias(f"{name}_date")) for end, name in (("first", "start"), ("last", "end"))]
    return (
        found.select("term", F.col("b.first").alias("b_first"), F.col("b.last").alias("b_last"), "b.n_articles", "b.weight")
        .join(F.broadcast(ends[0]), "b_first")
        .join(F.broadcast(ends[1]), "b_last")
        .select("term", "start_date", "end_date", "n_articles", "weight")
    )
