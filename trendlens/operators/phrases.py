"""Words next to each other: a positional index for phrase searches, and phrases mined from texts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.search import only_terms


def positions_of(tokens: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """``(term, id, positions)``: where each term stands in each article, counted from 0.

    ``tokens`` has ``id`` and ``tokens``. With ``terms`` all other words are
    dropped before anything is shuffled, but still count as places.
    """
    placed = tokens.select("id", F.posexplode("tokens").alias("position", "term"))
    return only_terms(placed, terms).groupBy("term", "id").agg(F.collect_list("position").alias("positions"))


def word_pairs(word_sets: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered pair of two different words of each row's ``words``."""
    firsts = word_sets.select(*keys, "words", F.explode("words").alias("first_word"))
    return firsts.select(*keys, "first_word", F.explode("words").alias("second_word")).filter("first_word != second_word")


def phrase_hits(positions: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(first_word, second_word, id, n_hits)``: articles in which the second word directly follows the first.

    A phrase is found where a position of its second word is one more than one
    of its first.
    """
    wanted = phrases.select("first_word", "second_word").distinct()
    first = positions.select(F.col("term").alias("first_word"), "id", F.transform("positions", lambda p: p + 1).alias("next"))
    second = positions.select(F.col("term").alias("second_word"), "id", "positions")
    hits = F.size(F.array_intersect("next", "positions")).cast("long")
    found = wanted.join(first, "first_word").join(second, ["second_word", "id"])
    return found.select("first_word", "second_word", "id", hits.alias("n_hits")).filter("n_hits > 0")


def log_likelihood_ratio(a: Column, row: Column, column: Column, total: Column) -> Column:
    """How far a pair's count ``a`` is from chance, given the counts of its two words among all pairs."""

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    cells = [
        (a, row * column / total),
        (row - a, row * (total - column) / total),
        (column - a, (total - row) * column / total),
        (total - row - column + a, (total - row) * (total - column) / total),
    ]
    return 2 * sum((part(o, e) for o, e in cells[1:]), part(*cells[0]))


def frequent_phrases(tokens: DataFrame, stop_words: Iterable[str], min_articles: int = 2) -> DataFrame:
    """Pairs of neighbouring words found together more often than chance, in ``min_articles`` or more.

    ``tokens`` has ``id`` and ``words``. Neither word may be a stop word; words
    on both sides of one are no pair. Returns the pair's count, the number of
    articles and the log-likelihood ratio, rounded to 6 decimals.
    """
    stops = sorted(set(stop_words))
    neighbours = F.arrays_zip(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))
    pairs = (
        tokens.filter(F.size("words") > 1)
        .select("id", F.inline(neighbours).alias("first_word", "second_word"))
        .filter(~F.col("first_word").isin(stops) & ~F.col("second_word").isin(stops))
    )
    counts = (
        pairs.groupBy("first_word", "second_word", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("first_word", "second_word")
        .agg(F.sum("n").alias("n_pairs"), F.count(F.lit(1)).alias("n_articles"))
        .persist()
    )
    by_first = counts.groupBy("first_word").agg(F.sum("n_pairs").alias("row"))
    by_second = counts.groupBy("second_word").agg(F.sum("n_pairs").alias("column"))
    all_pairs = counts.select(F.sum("n_pairs")).scalar().cast("double")
    compared = (
        counts.filter(F.col("n_articles") >= min_articles)
        .join(by_first, "first_word")
        .join(by_second, "second_word")
        .select("*", F.col("row").cast("double").alias("r"), F.col("column").cast("double").alias("c"), all_pairs.alias("total"))
        .filter("n_pairs * total > r * c")
    )
    ratio = log_likelihood_ratio(F.col("n_pairs"), F.col("r"), F.col("c"), F.col("total"))
    return compared.select("first_word", "second_word", "n_pairs", "n_articles", F.round(ratio, 6).alias("llr"))
