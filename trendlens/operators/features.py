"""Text features of a modelling window: tokens, vocabulary, counts, TF-IDF.

Long-form tables (one row per article and term) are the primary output: they
are plain DataFrames that aggregate with partial (map-side) combining and
join on ``term``. The vector form that MLlib needs is built from the same
vocabulary in ``topics.py``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import remove_stop_words, tokenize

# Largest vocabulary kept, as in MLlib's CountVectorizer default.
MAX_VOCABULARY = 262_144
MIN_DOC_FREQ = 2


def tokenize_articles(articles: DataFrame, stop_words: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """``id``, ``words`` and stop-word-filtered ``filtered_words`` per article.

    A null body gives null for both lists. The columns named in ``keep`` are
    carried along.
    """
    return articles.select(
        "id",
        *keep,
        tokenize("body_text").alias("words"),
    ).withColumn("filtered_words", remove_stop_words("words", stop_words))


def article_term_counts(tokens: DataFrame, col: str = "filtered_words") -> DataFrame:
    """``(id, term, tf)`` for every term of every non-null token list.

    Explode and count with the article in the key: all tokens of an article
    sit in one input partition, so the partial aggregate does the counting
    before the shuffle and only distinct (article, term) pairs move.
    """
    return (
        tokens.select("id", F.explode(col).alias("term"))
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def build_vocabulary(
    tokens: DataFrame,
    min_doc_freq: int = MIN_DOC_FREQ,
    max_size: int = MAX_VOCABULARY,
    col: str = "filtered_words",
) -> DataFrame:
    """Terms in at least ``min_doc_freq`` articles, by total count.

    Ordered by ``total_count`` descending, then term; the first ``max_size``
    are kept and ``term_id`` is the 0-based position. The numbering step sees
    at most ``max_size`` rows (a top-k, merged from per-partition top-k).
    """
    stats = (
        article_term_counts(tokens, col)
        .groupBy("term")
        .agg(F.sum("tf").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))
        .filter(F.col("doc_freq") >= min_doc_freq)
    )
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(max_size)
    numbered = top.withColumn("term_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return numbered.select("term_id", "term", "total_count", "doc_freq")


def term_counts(tokens: DataFrame, vocabulary: DataFrame, col: str = "filtered_words") -> DataFrame:
    """``(id, term, tf)`` restricted to vocabulary terms.

    The vocabulary is capped at ``MAX_VOCABULARY`` rows, so it is a safe
    broadcast side.
    """
    vocab = F.broadcast(vocabulary.select("term"))
    return article_term_counts(tokens, col).join(vocab, "term").select("id", "term", "tf")


def corpus_size(tokens: DataFrame, col: str = "filtered_words") -> DataFrame:
    """One row, one column: articles with a non-null token list."""
    return tokens.select(F.count_if(F.col(col).isNotNull()).alias("n_docs"))


def inverse_doc_freq(tokens: DataFrame, vocabulary: DataFrame, col: str = "filtered_words") -> DataFrame:
    """``ln((N + 1) / (doc_freq + 1))`` per vocabulary term.

    ``N`` counts window articles with a non-null list, including those left
    with no vocabulary term; it enters as a scalar subquery.
    """
    n = corpus_size(tokens, col).scalar()
    return vocabulary.select(
        "term",
        "doc_freq",
        F.ln((n + F.lit(1)) / (F.col("doc_freq") + F.lit(1))).alias("idf"),
    )


def tfidf_features(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``(id, term, tf, idf, tfidf)``: raw count times IDF, not normalised."""
    return counts.join(F.broadcast(idf.select("term", "idf")), "term").select(
        "id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def null_token_audit(tokens: DataFrame) -> DataFrame:
    """One row of null and empty token-list counts of a window."""
    return tokens.agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(F.col("words").isNull()).alias("n_null_words"),
        F.count_if(F.col("filtered_words").isNull()).alias("n_null_filtered"),
        F.count_if(F.size("filtered_words") == 0).alias("n_empty_filtered"),
    )
