"""Varied selections: relevant articles that repeat little of each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.sources.staging import stage


def overlap(a: Column, b: Column) -> Column:
    """Share of the words in either of two lists of distinct words that are in both."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def varied_choice(candidates: DataFrame, articles: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Up to ``n`` candidates for each of ``keys``: (keys, place, id, relevance, overlap).

    ``candidates`` has the keys, ``id`` and ``relevance``; ``articles`` has
    ``id`` and ``tokens``, the distinct words of each. Each place goes to the
    candidate with the highest relevance less its largest overlap with the
    earlier places, compared at 6 decimals, then to the smallest id.

    Articles are joined to the keys they are candidates for once. Each place
    then takes one scan of that table beside the few articles chosen so far,
    and every task sends on only its best candidate for each key.
    """
    hits = candidates.groupBy("id").agg(F.collect_list(F.struct(*keys, "relevance")).alias("hits"))
    pool = stage(articles.select("id", "tokens").join(hits, "id"), "candidates").df
    places: list[DataFrame] = []
    for place in range(1, n + 1):
        rest = pool.select("id", "tokens", F.inline("hits"))
        if places:
            chosen = reduce(DataFrame.union, places).groupBy(*keys).agg(F.collect_list(F.struct("id", "tokens")).alias("chosen"))
            rest = rest.join(chosen, keys).filter(~F.array_contains("chosen.id", F.col("id")))
            largest = F.array_max(F.transform("chosen", lambda c: overlap(F.col("tokens"), c["tokens"])))
        else:
            largest = F.lit(0.0)
        valued = rest.withColumn("overlap", largest)
        order = F.struct(-F.round(F.col("relevance") - F.col("overlap"), 6), "id")
        best = valued.groupBy(*keys).agg(F.min_by(F.struct("id", "relevance", "overlap", "tokens"), order).alias("best"))
        places.append(stage(best.select(*keys, F.lit(place).alias("place"), "best.*"), "chosen").df)
    return reduce(DataFrame.union, places).drop("tokens")
