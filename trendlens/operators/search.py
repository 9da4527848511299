"""Ranked search over the article collection, as Spark joins and aggregates.

The index is three tables: postings ``(term, id, published_date, tf,
doc_len)``, term statistics ``(term, doc_freq)`` and one row of corpus
statistics ``(n_docs, avg_len)``. Searching is a join of query terms to
postings on ``term`` (the query side is small and broadcast), a BM25 sum per
(query, article), and a per-query top-k that Spark plans as a partial
``WindowGroupLimit`` before the shuffle, so a query matching millions of
articles never sends them all to one task.

Scoring is the Lucene form of BM25 with ``k1 = 1.2`` and ``b = 0.75``:
``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf / (tf + k1 * (1 - b + b * doc_len / avg_len))``
with ``N``, ``df`` and ``avg_len`` taken over the whole collection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import utc_date
from trendlens.functions.text import tokenize

K1 = 1.2
B = 0.75
#: Articles and queries that one task compares.
ARTICLES_AT_ONCE = 4096
QUERIES_AT_ONCE = 16384
ID_DICTIONARY_BYTES = 64 << 20


@dataclass
class SearchIndex:
    """Postings plus the statistics that BM25 needs."""

    postings: DataFrame
    term_stats: DataFrame
    corpus_stats: DataFrame


def dealt_by_article(articles: DataFrame) -> DataFrame:
    """Deal whole articles to tasks by id, so that their postings are counted and joined where they arise.

    A number keeps the dealing as it is; postings take several times the room of their texts.
    """
    return articles.repartition(int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")


def index_tokens(stored: DataFrame) -> DataFrame:
    """Indexed articles: non-null bodies, tokens, length and UTC date."""
    return (
        stored.filter(F.col("body_text").isNotNull())
        .select("id", utc_date("published_date").alias("published_date"), tokenize("body_text").alias("tokens"))
        .withColumn("doc_len", F.size("tokens").cast("long"))
    )


def only_terms(df: DataFrame, terms: DataFrame | None) -> DataFrame:
    """The rows of ``df`` whose term is in ``terms``; all of them without ``terms``."""
    return df if terms is None else df.join(terms.select("term").distinct(), "term", "left_semi")


def postings_of(tokens: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """One posting per distinct (term, article) with its count and length."""
    words = tokens.select("id", "published_date", "doc_len", F.explode("tokens").alias("term"))
    return (
        only_terms(words, terms)
        .groupBy("term", "id", "published_date", "doc_len")
        .agg(F.count(F.lit(1)).alias("tf"))
        .select("term", "id", "published_date", "tf", "doc_len")
    )


def term_stats_of(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def corpus_stats_of(tokens: DataFrame) -> DataFrame:
    return tokens.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum("doc_len"), F.lit(0)).cast("long").alias("total_len"),
    ).withColumn("avg_len", F.try_divide("total_len", "n_docs"))


def build_index(stored: DataFrame, persist: bool = True, terms: DataFrame | None = None) -> SearchIndex:
    """Index every stored article with a body, whatever its date.

    Postings are persisted (memory, spilling to disk) so term statistics,
    corpus statistics and the searches of one job share a single tokenizing
    pass; a lost cached block is recomputed from its lineage. The article
    count comes from the stored rows (articles whose body has no token still
    count); the token total is the sum of the postings' term counts.

    With ``terms`` (a column ``term``) the index answers only searches for
    those words: all other words are dropped before anything is shuffled, and
    corpus statistics, which still cover every article, come from a second
    pass over the bodies.
    """
    tokens = index_tokens(dealt_by_article(stored) if terms is None else stored)
    postings = postings_of(tokens, terms)
    if persist:
        postings = postings.persist(StorageLevel.MEMORY_AND_DISK)
    if terms is not None:
        return SearchIndex(postings, term_stats_of(postings), corpus_stats_of(tokens))
    n_docs = stored.select(F.count_if(F.col("body_text").isNotNull()).alias("n_docs"))
    total = postings.select(F.coalesce(F.sum("tf"), F.lit(0)).cast("long").alias("total_len"))
    corpus = n_docs.select(
        "n_docs", total.scalar().alias("total_len")
    ).withColumn("avg_len", F.try_divide("total_len", "n_docs"))
    return SearchIndex(postings, term_stats_of(postings), corpus)


def write_index(index: SearchIndex, dest: str, num_files: int | None = None) -> None:
    """Write the index tables under ``dest``.

    Postings are range-partitioned by (term, id) and sorted by term, so each
    term's postings sit in one file region and Parquet row-group statistics
    let a lookup of a few terms skip the rest; a very common term spans
    several files instead of loading one task. Ids return under every term of
    an article, so their dictionary gets room for all ids of a file.
    """
    spark = index.postings.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        index.postings.repartitionByRange(n, "term", "id")
        .sortWithinPartitions("term", "id")
        .write.mode("overwrite")
        .options(**{"compression": "zstd", "parquet.dictionary.page.size": ID_DICTIONARY_BYTES})
        .parquet(f"{dest}/postings")
    )
    index.term_stats.write.mode("overwrite").parquet(f"{dest}/term_stats")
    index.corpus_stats.coalesce(1).write.mode("overwrite").parquet(f"{dest}/corpus_stats")


def read_index(spark: SparkSession, path: str, terms: DataFrame | None = None) -> SearchIndex:
    """The index written to ``path``, or its part for searches of ``terms``."""
    postings = spark.read.parquet(f"{path}/postings").select("term", "id", "published_date", "tf", "doc_len")
    return SearchIndex(
        only_terms(postings, terms),
        only_terms(spark.read.parquet(f"{path}/term_stats"), terms),
        spark.read.parquet(f"{path}/corpus_stats"),
    )


def bm25(tf: Column, doc_len: Column, df: Column, n_docs: Column, avg_len: Column, k1: float = K1, b: float = B) -> Column:
    idf = F.ln(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))
    return idf * tf / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * doc_len / avg_len))


def topic_queries(topics: DataFrame) -> DataFrame:
    """``(set_id, topic, term)``: each topic's distinct non-empty words."""
    return (
        topics.select("set_id", "topic", F.explode(F.array_distinct("words")).alias("term"))
        .filter(F.col("term").isNotNull() & (F.col("term") != ""))
    )


def match_postings(index: SearchIndex, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Postings of the query terms, one row per (query keys, term, article).

    ``queries`` has the ``keys`` columns and ``term``; it is small (a list of
    saved topics or ad hoc keywords) and joins by hash on ``term``, which
    Spark broadcasts when its runtime size is under the broadcast threshold.
    """
    return queries.select(*keys, "term").join(index.postings, "term")


def score_terms(index: SearchIndex, postings: DataFrame) -> DataFrame:
    """The postings with ``term_score``, what their term adds to the BM25 score of their article."""
    stats = index.corpus_stats
    n_docs = stats.select("n_docs").scalar()
    avg_len = stats.select("avg_len").scalar()
    return postings.join(index.term_stats, "term").withColumn(
        "term_score", bm25(F.col("tf"), F.col("doc_len"), F.col("doc_freq"), n_docs, avg_len)
    )


def score_matches(index: SearchIndex, matches: DataFrame, keys: list[str]) -> DataFrame:
    """BM25 of each (query keys, article), summed over matched terms."""
    return score_terms(index, matches).groupBy(*keys, "id", "published_date").agg(F.sum("term_score").alias("score"))


def best_other_articles(
    index: SearchIndex,
    queries: DataFrame,
    k: int,
    articles_at_once: int = ARTICLES_AT_ONCE,
    queries_at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """``(query_id, id, score)``: for every article's query, candidates that hold its ``k`` best other articles.

    ``queries`` has an article's id as ``query_id`` and its ``term``s. Articles
    and queries are dealt to parts, and every part of one meets every part of
    the other in a task that passes on only its best ``k`` for each query. The
    scores of all matches, which grow with queries times articles, are never
    written or sent.
    """
    n_articles, n_queries = index.corpus_stats.first().n_docs, queries.select("query_id").distinct().count()
    parts, query_parts = -(-n_articles // articles_at_once) or 1, -(-n_queries // queries_at_once) or 1
    articles = (
        score_terms(index, index.postings)
        .groupBy("id")
        .agg(F.collect_list("term").alias("terms"), F.collect_list("term_score").alias("scores"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)).cast("array<long>")))
    )
    asked = (
        queries.groupBy("query_id")
        .agg(F.collect_list("term").alias("terms"))
        .withColumn("query_part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    )

    def best(held: pa.Table, wanted: pa.Table) -> pa.Table:
        held = held.sort_by("id")
        lists = held["terms"].combine_chunks()
        terms = lists.flatten().dictionary_encode()
        order = np.argsort(terms.indices.to_numpy(), kind="stable")
        ends = np.cumsum(np.bincount(terms.indices.to_numpy(), minlength=len(terms.dictionary)))[:-1]
        rows = np.split(pc.list_parent_indices(lists).to_numpy()[order], ends)
        adds = np.split(held["scores"].combine_chunks().flatten().to_numpy()[order], ends)
        place = {term: i for i, term in enumerate(terms.dictionary.to_pylist())}
        row_of = {id_: i for i, id_ in enumerate(held["id"].to_pylist())}
        found: list[tuple[int, int, float]] = []
        for query, (query_id, words) in enumerate(zip(wanted["query_id"].to_pylist(), wanted["terms"].to_pylist(), strict=True)):
            scores = np.zeros(held.num_rows)
            for at in filter(None.__ne__, map(place.get, words)):
                scores[rows[at]] += adds[at]
            ranked = np.where(scores > 0, np.round(scores, 6), -1)
            if query_id in row_of:
                ranked[row_of[query_id]] = -1
            # Of equal scores the first, which has the smallest id.
            for _ in range(min(k, len(ranked))):
                row = int(ranked.argmax())
                if ranked[row] < 0:
                    break
                found.append((query, row, scores[row]))
                ranked[row] = -1
        queries_found, rows_found, scores_found = zip(*found, strict=True) if found else ((), (), ())
        return pa.table(
            {
                "query_id": wanted["query_id"].take(pa.array(queries_found, pa.int64())),
                "id": held["id"].take(pa.array(rows_found, pa.int64())),
                "score": pa.array(scores_found, pa.float64()),
            }
        )

    meeting = ["part", "query_part"]
    return (
        articles.groupBy(*meeting).cogroup(asked.groupBy(*meeting)).applyInArrow(best, "query_id string, id string, score double")
    )


def top_k(scores: DataFrame, keys: list[str], k: int, id_col: str = "id") -> DataFrame:
    """The ``k`` best rows per key by score rounded to 6 decimals, then id."""
    w = Window.partitionBy(*keys).orderBy(F.round("score", 6).desc(), F.col(id_col).asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def with_article_fields(ranked: DataFrame, stored: DataFrame) -> DataFrame:
    """Attach title, UTC date, URL and section of the ranked articles.

    Joined after the top-k, so only k rows per query look up their article.
    """
    fields = stored.select("id", "title", utc_date("published_date").alias("published_date"), "url", "section")
    return ranked.drop("published_date").join(fields, "id")


def topic_word_sets(topics: DataFrame) -> DataFrame:
    """``(set_id, topic, words)``: distinct non-empty words of each topic."""
    return topics.select(
        "set_id",
        "topic",
        F.filter(F.array_distinct("words"), lambda w: w.isNotNull() & (w != "")).alias("words"),
    )


def ranked_topic_words(topics: DataFrame) -> DataFrame:
    """``(set_id, topic, pos, word)``: distinct non-empty words ordered by their
    highest weight descending, then word; ``pos`` counts from 0."""
    exploded = topics.select(
        "set_id",
        "topic",
        F.explode(F.arrays_zip("words", "weights")).alias("ww"),
    ).select("set_id", "topic", F.col("ww.words").alias("word"), F.col("ww.weights").alias("weight"))
    best = (
        exploded.filter(F.col("word").isNotNull() & (F.col("word") != ""))
        .groupBy("set_id", "topic", "word")
        .agg(F.max("weight").alias("weight"))
    )
    w = Window.partitionBy("set_id", "topic").orderBy(F.col("weight").desc(), F.col("word").asc())
    return best.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def daily_term_doc_freq(postings: DataFrame) -> DataFrame:
    """``(term, day, n_docs)``: articles per term and UTC day.

    Range conditions on dates then join against days, not articles.
    """
    return (
        postings.filter(F.col("published_date").isNotNull())
        .groupBy("term", F.col("published_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
