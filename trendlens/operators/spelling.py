"""Misspelt query words: indexed terms one edit away, found through shortened forms.

Two words one edit apart (a character inserted, deleted or replaced, or two
neighbours swapped) become equal when at most one character is taken out of
each. The vocabulary is therefore joined to the query words on these shortened
forms, and only pairs that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(word: str) -> Column:
    """The word itself and the word without each of its characters."""
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))),
    )
    return F.array_distinct(F.concat(F.array(word), without))


def one_edit_apart(word: str, term: str) -> Column:
    """Whether one edit, a swap of neighbours included, or none turns ``word`` into ``term``."""
    swapped = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1))),
        lambda i: F.concat(
            F.substring(word, F.lit(1), i - 1),
            F.substring(word, i + 1, F.lit(1)),
            F.substring(word, i, F.lit(1)),
            F.substring(word, i + 2, F.length(word)),
        ),
    )
    return (F.levenshtein(word, term) <= 1) | F.array_contains(swapped, F.col(term))


def spelt_like(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, term): the terms that each of ``words`` stands for.

    ``words`` and ``vocabulary`` have one column, ``word`` and ``term``,
    without repeats. A word of the vocabulary stands for itself, any other for
    every term one edit away; a word without such a term has no row.
    """
    met = (
        vocabulary.select("term", F.explode(shortened("term")).alias("form"))
        .join(words.select("word", F.explode(shortened("word")).alias("form")), "form")
        .select("word", "term")
        .distinct()
        .filter(one_edit_apart("word", "term"))
    )
    terms = met.groupBy("word").agg(F.collect_set("term").alias("terms"))
    known = F.array_contains("terms", F.col("word"))
    return terms.select("word", F.explode(F.when(known, F.array("word")).otherwise(F.col("terms"))).alias("term"))
