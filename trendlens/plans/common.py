"""Table access and the derived inputs that many jobs share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.articles import conform_articles, stored_in_window
from trendlens.operators.features import tokenize_articles
from trendlens.sources.catalog import named_collection
from trendlens.sources.tables import read_table, stop_word_list

DEFAULT_MODEL_START = "2018-11-01"
DEFAULT_MODEL_END = "2018-12-01"
YEAR_START = "2018-01-01"
YEAR_END = "2019-01-01"


def raw_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_articles")


def stored_articles(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """The article collection of the data folder or, with ``collection``, the one of that name."""
    return named_collection(spark, collection) if collection else read_table(spark, data_dir, "stored_articles")


def topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_sets")


def stop_words(spark: SparkSession, data_dir: str, lang: str = "english") -> list[str]:
    return stop_word_list(read_table(spark, data_dir, "stop_words"), lang)


def conformed(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """The conformed collection: stored rows with a date, as calendar dates."""
    return conform_articles(stored_articles(spark, data_dir, collection))


def window_articles(spark: SparkSession, data_dir: str, start, end, collection: str | None = None) -> DataFrame:
    """Conformed articles with ``start <= date < end`` (filter reaches the scan)."""
    return conform_articles(stored_in_window(stored_articles(spark, data_dir, collection), start, end))


def window_tokens(
    spark: SparkSession, data_dir: str, start, end, collection: str | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """``(id, words, filtered_words)`` of the window's articles, and the columns in ``keep``."""
    articles = window_articles(spark, data_dir, start, end, collection)
    return tokenize_articles(articles, stop_words(spark, data_dir), keep)


def collection_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists of the whole conformed collection, with date and section."""
    return tokenize_articles(conformed(spark, data_dir), stop_words(spark, data_dir), ["published_date", "section"])
