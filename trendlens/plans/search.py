"""Search jobs: the index, topic queries, BM25 ranking and topic statistics
computed from the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import utc_date
from trendlens.functions.text import format_weight
from trendlens.operators import phrases, spelling, variety
from trendlens.operators import search as ops
from trendlens.operators.search import SearchIndex
from trendlens.plans import common
from trendlens.plans.features import window_tfidf
from trendlens.plans.sql_fragments import BM25_EXPR, CONFORMED_CTE, INDEX_CTE
from trendlens.session import new_work_dir
from trendlens.sources.staging import stage

TOPIC_KEYS = ["set_id", "topic"]


def collection_index(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    terms: DataFrame | None = None,
    collection: str | None = None,
) -> SearchIndex:
    """The collection's search index, for searches of ``terms`` where given.

    It is read from ``index_path`` (an index written by
    ``build_search_index``), else built for this job with its postings
    persisted."""
    if index_path:
        return ops.read_index(spark, index_path, terms)
    return ops.build_index(common.stored_articles(spark, data_dir, collection), terms=terms)


def _topic_index(spark: SparkSession, data_dir: str, index_path: str | None = None) -> SearchIndex:
    """The part of the search index that holds the saved topics' words."""
    return collection_index(spark, data_dir, index_path, topic_queries(spark, data_dir))


def build_search_index(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Index every stored article with a body and write postings, term
    statistics and corpus statistics; returns the written postings."""
    dest = dest or new_work_dir(spark, "search-index")
    ops.write_index(ops.build_index(common.stored_articles(spark, data_dir)), dest)
    return ops.read_index(spark, dest).postings


BUILD_SEARCH_INDEX_SQL = f"""
WITH {INDEX_CTE}
SELECT term, id, published_date, tf, doc_len FROM postings
"""


def topic_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved topic's keyword query: its distinct non-empty words."""
    return ops.topic_queries(common.topic_sets(spark, data_dir))


TOPIC_QUERIES_SQL = f"""
WITH {INDEX_CTE}
SELECT set_id, topic, term FROM queries
"""


def _topic_matches(spark, data_dir, index: SearchIndex, queries: DataFrame | None = None) -> DataFrame:
    """Postings of each saved topic's words, or of its terms in ``queries``, inside its closed date range."""
    topics = common.topic_sets(spark, data_dir)
    queries = ops.topic_queries(topics) if queries is None else queries
    q = queries.join(topics.select(*TOPIC_KEYS, "start_date", "end_date"), TOPIC_KEYS)
    m = ops.match_postings(index, q, TOPIC_KEYS + ["start_date", "end_date"])
    return m.filter(F.col("published_date").between(F.col("start_date"), F.col("end_date")))


def _topic_scores(spark, data_dir, index_path=None) -> DataFrame:
    index = _topic_index(spark, data_dir, index_path)
    return ops.score_matches(index, _topic_matches(spark, data_dir, index), TOPIC_KEYS)


def score_articles(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """BM25 of every article in a saved topic's date range that matches any
    of its words, for all saved topics."""
    return _topic_scores(spark, data_dir, index_path).select(*TOPIC_KEYS, "id", "score")


_SCORES_CTE = f"""{INDEX_CTE},
scores AS (
  SELECT q.set_id, q.topic, p.id, any_value(p.published_date) AS published_date, sum({BM25_EXPR}) AS score
  FROM queries q
  JOIN (SELECT DISTINCT set_id, topic, start_date, end_date FROM topic_sets) t USING (set_id, topic)
  JOIN postings p ON p.term = q.term AND p.published_date BETWEEN t.start_date AND t.end_date
  JOIN term_stats s ON s.term = q.term
  CROSS JOIN corpus c
  GROUP BY q.set_id, q.topic, p.id
)"""

SCORE_ARTICLES_SQL = f"""
WITH {_SCORES_CTE}
SELECT set_id, topic, id, score FROM scores
"""


def related_articles(spark: SparkSession, data_dir: str, n: int = 5, index_path: str | None = None) -> DataFrame:
    """For every saved topic, the ``n`` most relevant articles in its range."""
    ranked = ops.top_k(_topic_scores(spark, data_dir, index_path), TOPIC_KEYS, n)
    out = ops.with_article_fields(ranked, common.stored_articles(spark, data_dir))
    return out.select(*TOPIC_KEYS, "rank", "id", "score", "title", "published_date", "url", "section")


RELATED_ARTICLES_SQL = f"""
WITH {_SCORES_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY set_id, topic ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank
  FROM scores
)
SELECT r.set_id, r.topic, r.rank, r.id, r.score, a.title,
       CAST(a.published_date AT TIME ZONE 'UTC' AS DATE) AS published_date, a.url, a.section
FROM ranked r JOIN stored_articles a USING (id) WHERE r.rank <= 5
"""


def fuzzy_keyword_search(spark: SparkSession, data_dir: str, n: int = 5, index_path: str | None = None) -> DataFrame:
    """As ``related_articles``, but a topic's word that no article holds also
    finds the terms one edit away from it, such as words that lost a letter in
    cleaning; ``terms`` lists the query terms that an article contains."""
    words = topic_queries(spark, data_dir).withColumnRenamed("term", "word")
    stored = common.stored_articles(spark, data_dir)
    if index_path:
        vocabulary = ops.read_index(spark, index_path).term_stats.select("term")
    else:
        vocabulary = ops.index_tokens(stored).select(F.explode("tokens").alias("term")).distinct()
    meant = spelling.spelt_like(words.select("word").distinct(), vocabulary)
    queries = stage(words.join(meant, "word").select(*TOPIC_KEYS, "term").distinct(), "query-terms").df
    index = collection_index(spark, data_dir, index_path, queries)
    matches = _topic_matches(spark, data_dir, index, queries)
    ranked = ops.top_k(ops.score_matches(index, matches, TOPIC_KEYS), TOPIC_KEYS, n)
    held = (
        matches.join(F.broadcast(ranked.select(*TOPIC_KEYS, "id")), [*TOPIC_KEYS, "id"])
        .groupBy(*TOPIC_KEYS, "id")
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))
    )
    out = ops.with_article_fields(ranked.join(held, [*TOPIC_KEYS, "id"]), stored)
    return out.select(*TOPIC_KEYS, "rank", "id", "score", "terms", "title", "published_date", "url", "section")


FUZZY_KEYWORD_SEARCH_SQL = f"""
WITH {INDEX_CTE},
words AS (SELECT DISTINCT term AS word FROM queries),
meant AS (
  SELECT word, word AS term FROM words WHERE word IN (SELECT term FROM term_stats)
  UNION ALL
  SELECT w.word, t.term FROM words w JOIN term_stats t ON abs(length(t.term) - length(w.word)) <= 1
  WHERE w.word NOT IN (SELECT term FROM term_stats) AND len(list_filter(range(0, length(w.word) + 1), lambda i:
    left(w.word, i) = left(t.term, i) AND (
      substr(w.word, i + 2) = substr(t.term, i + 1) OR substr(w.word, i + 1) = substr(t.term, i + 2)
      OR substr(w.word, i + 2) = substr(t.term, i + 2)
      OR (substr(w.word, i + 3) = substr(t.term, i + 3) AND substr(w.word, i + 1, 1) = substr(t.term, i + 2, 1)
          AND substr(w.word, i + 2, 1) = substr(t.term, i + 1, 1))))) > 0
),
wider AS (SELECT DISTINCT q.set_id, q.topic, m.term FROM queries q JOIN meant m ON m.word = q.term),
scores AS (
  SELECT q.set_id, q.topic, p.id, sum({BM25_EXPR}) AS score, list_sort(list(q.term)) AS terms
  FROM wider q
  JOIN (SELECT DISTINCT set_id, topic, start_date, end_date FROM topic_sets) t USING (set_id, topic)
  JOIN postings p ON p.term = q.term AND p.published_date BETWEEN t.start_date AND t.end_date
  JOIN term_stats s ON s.term = q.term
  CROSS JOIN corpus c
  GROUP BY q.set_id, q.topic, p.id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY set_id, topic ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank
  FROM scores
)
SELECT r.set_id, r.topic, r.rank, r.id, r.score, r.terms, a.title,
       CAST(a.published_date AT TIME ZONE 'UTC' AS DATE) AS published_date, a.url, a.section
FROM ranked r JOIN stored_articles a USING (id) WHERE r.rank <= 5
"""


def topic_reading_list(spark: SparkSession, data_dir: str, n: int = 5, index_path: str | None = None) -> DataFrame:
    """For every saved topic, ``n`` articles that together cover it: relevant
    ones that share few words with those already chosen."""
    stored = common.stored_articles(spark, data_dir)
    scores = stage(_topic_scores(spark, data_dir, index_path).select(*TOPIC_KEYS, "id", "score"), "scores").df
    highest = scores.groupBy(*TOPIC_KEYS).agg(F.max("score").alias("highest"))
    candidates = scores.join(highest, TOPIC_KEYS).withColumn("relevance", F.col("score") / F.col("highest"))
    articles = ops.index_tokens(stored).select("id", F.array_distinct("tokens").alias("tokens"))
    out = ops.with_article_fields(variety.varied_choice(candidates, articles, TOPIC_KEYS, n), stored)
    return out.select(*TOPIC_KEYS, "place", "id", "relevance", "overlap", "title", "published_date", "url", "section")


def keyword_search(spark: SparkSession, data_dir: str, n: int = 10, index_path: str | None = None) -> DataFrame:
    """Ranked search of the whole collection for the words of topic 1 of the
    earliest saved set; the ``n`` best articles."""
    topics = common.topic_sets(spark, data_dir)
    first_set = topics.select(F.min("set_id")).scalar()
    words = topics.filter((F.col("set_id") == first_set) & (F.col("topic") == 1))
    return search_keywords(spark, data_dir, ops.topic_queries(words).select("term"), n, index_path)


def search_keywords(
    spark: SparkSession, data_dir: str, terms: DataFrame, n: int = 10, index_path: str | None = None
) -> DataFrame:
    """Ranked search of the whole collection for the terms in ``terms``."""
    q = terms.select("term").filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct()
    index = collection_index(spark, data_dir, index_path, q)
    q = q.withColumn("query", F.lit(1))
    scores = ops.score_matches(index, ops.match_postings(index, q, ["query"]), ["query"])
    # One query: a global top-n (each task keeps its n best, then they are
    # merged), numbered afterwards over at most n rows.
    order = [F.round("score", 6).desc(), F.col("id").asc()]
    best = scores.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    out = ops.with_article_fields(ranked, common.stored_articles(spark, data_dir))
    return out.select("rank", "id", "score", "title", "published_date", "url", "section")


KEYWORD_SEARCH_SQL = f"""
WITH {INDEX_CTE},
kw AS (SELECT DISTINCT term FROM queries WHERE set_id = (SELECT min(set_id) FROM topic_sets) AND topic = 1),
sc AS (
  SELECT p.id, sum({BM25_EXPR}) AS score
  FROM kw q JOIN postings p ON p.term = q.term JOIN term_stats s ON s.term = q.term CROSS JOIN corpus c
  GROUP BY p.id
),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank FROM sc)
SELECT r.rank, r.id, r.score, a.title, CAST(a.published_date AT TIME ZONE 'UTC' AS DATE) AS published_date,
       a.url, a.section
FROM ranked r JOIN stored_articles a USING (id) WHERE r.rank <= 10
"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles in which two words of a saved topic stand next to each other."""
    stored = common.stored_articles(spark, data_dir)
    topics = common.topic_sets(spark, data_dir)
    pairs = phrases.word_pairs(ops.topic_word_sets(topics), TOPIC_KEYS)
    positions = phrases.positions_of(ops.index_tokens(stored), ops.topic_queries(topics)).persist()
    hits = pairs.join(phrases.phrase_hits(positions, pairs), ["first_word", "second_word"])
    out = ops.with_article_fields(hits, stored)
    return out.select(*TOPIC_KEYS, "first_word", "second_word", "id", "n_hits", "title", "published_date", "url", "section")


PHRASE_SEARCH_SQL = f"""
WITH {INDEX_CTE},
places AS (SELECT id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place FROM idx_docs),
hits AS (
  SELECT a.set_id, a.topic, a.term AS first_word, b.term AS second_word, p.id, count(*) AS n_hits
  FROM queries a JOIN queries b ON b.set_id = a.set_id AND b.topic = a.topic AND b.term <> a.term
  JOIN places p ON p.term = a.term JOIN places n ON n.id = p.id AND n.place = p.place + 1 AND n.term = b.term
  GROUP BY ALL
)
SELECT h.*, a.title, CAST(a.published_date AT TIME ZONE 'UTC' AS DATE) AS published_date, a.url, a.section
FROM hits h JOIN stored_articles a USING (id)
"""


def similar_articles(
    spark: SparkSession,
    data_dir: str,
    start: str = common.DEFAULT_MODEL_START,
    end: str = common.DEFAULT_MODEL_END,
    n_terms: int = 5,
    n: int = 3,
    index_path: str | None = None,
) -> DataFrame:
    """For each window article, the ``n`` most similar other articles of the
    collection, found by searching with its top TF-IDF terms."""
    tfidf = window_tfidf(common.window_tokens(spark, data_dir, start, end))
    w = Window.partitionBy("id").orderBy(F.col("tfidf").desc(), F.col("term").asc())
    best_terms = (
        tfidf.withColumn("r", F.row_number().over(w))
        .filter(F.col("r") <= n_terms)
        .select(F.col("id").alias("query_id"), "term")
    )
    queries = stage(best_terms, "queries").df
    index = collection_index(spark, data_dir, index_path, queries)
    ranked = ops.top_k(ops.best_other_articles(index, queries, n), ["query_id"], n)
    return ranked.select(
        F.col("query_id").alias("id"), "rank", F.col("id").alias("similar_id"), "score"
    )


def topic_hit_counts(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """For every saved topic: distinct words and articles in range matching one."""
    topics = common.topic_sets(spark, data_dir)
    hits = (
        _topic_matches(spark, data_dir, _topic_index(spark, data_dir, index_path))
        .select(*TOPIC_KEYS, "id")
        .distinct()
        .groupBy(*TOPIC_KEYS)
        .agg(F.count(F.lit(1)).alias("n_hits"))
    )
    words = ops.topic_word_sets(topics).select(*TOPIC_KEYS, F.size("words").cast("int").alias("n_words"))
    return words.join(hits, TOPIC_KEYS, "left").select(
        *TOPIC_KEYS, "n_words", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits")
    )


_MATCHES_CTE = f"""{INDEX_CTE},
matches AS (
  SELECT DISTINCT q.set_id, q.topic, p.id
  FROM queries q
  JOIN (SELECT DISTINCT set_id, topic, start_date, end_date FROM topic_sets) t USING (set_id, topic)
  JOIN postings p ON p.term = q.term AND p.published_date BETWEEN t.start_date AND t.end_date
)"""

TOPIC_HIT_COUNTS_SQL = f"""
WITH {_MATCHES_CTE}
SELECT t.set_id, t.topic,
       CAST(len(list_distinct(list_filter(t.words, lambda w: w IS NOT NULL AND w <> ''))) AS INTEGER) AS n_words,
       (SELECT count(*) FROM matches m WHERE m.set_id = t.set_id AND m.topic = t.topic) AS n_hits
FROM topic_sets t
"""


def topic_section_mix(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """For every saved topic, its matching articles per section."""
    matched = _topic_matches(spark, data_dir, _topic_index(spark, data_dir, index_path)).select(*TOPIC_KEYS, "id").distinct()
    sections = common.stored_articles(spark, data_dir).select("id", "section")
    return matched.join(sections, "id").groupBy(*TOPIC_KEYS, "section").agg(F.count(F.lit(1)).alias("n_hits"))


TOPIC_SECTION_MIX_SQL = f"""
WITH {_MATCHES_CTE}
SELECT m.set_id, m.topic, a.section, count(*) AS n_hits
FROM matches m JOIN stored_articles a USING (id) GROUP BY ALL
"""


def _assignments(spark, data_dir, index_path=None) -> DataFrame:
    scores = _topic_scores(spark, data_dir, index_path)
    best = scores.groupBy("set_id", "id").agg(
        F.max(
            F.struct(
                F.round("score", 6).alias("r"),
                (-F.col("topic")).alias("neg_topic"),
                F.col("score"),
                F.col("published_date"),
            )
        ).alias("b")
    )
    return best.select(
        "set_id",
        "id",
        (-F.col("b.neg_topic")).cast("int").alias("topic"),
        F.col("b.score").alias("score"),
        F.col("b.published_date").alias("published_date"),
    )


def assign_articles_to_topics(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Each scored article's best topic within each saved run."""
    return _assignments(spark, data_dir, index_path).select("set_id", "id", "topic", "score")


_ASSIGN_CTE = f"""{_SCORES_CTE},
assigned AS (
  SELECT set_id, id, topic, score, published_date FROM (
    SELECT *, row_number() OVER (PARTITION BY set_id, id ORDER BY round(score, 6) DESC, topic) AS rn FROM scores
  ) WHERE rn = 1
)"""

ASSIGN_ARTICLES_TO_TOPICS_SQL = f"""
WITH {_ASSIGN_CTE}
SELECT set_id, id, topic, score FROM assigned
"""


def topic_daily_volume(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Daily number of articles assigned to each saved topic."""
    return (
        _assignments(spark, data_dir, index_path)
        .groupBy("set_id", "topic", F.col("published_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


TOPIC_DAILY_VOLUME_SQL = f"""
WITH {_ASSIGN_CTE}
SELECT set_id, topic, published_date AS day, count(*) AS n_articles FROM assigned GROUP BY ALL
"""


def topic_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved topic's words by weight, with four-decimal weight text."""
    topics = common.topic_sets(spark, data_dir)
    pairs = topics.select(
        *TOPIC_KEYS,
        "start_date",
        "end_date",
        F.posexplode(F.arrays_zip("words", "weights")).alias("pos", "ww"),
    ).select(
        *TOPIC_KEYS, "start_date", "end_date", "pos",
        F.col("ww.words").alias("word"), F.col("ww.weights").alias("weight"),
    )
    w = Window.partitionBy(*TOPIC_KEYS).orderBy(F.col("weight").desc(), F.col("word").asc(), F.col("pos").asc())
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).select(
        *TOPIC_KEYS, "rank", "word", "weight", format_weight("weight").alias("weight_text"), "start_date", "end_date"
    )


def topic_word_coverage(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """For every word of every saved topic, window articles containing it."""
    topics = common.topic_sets(spark, data_dir)
    index = _topic_index(spark, data_dir, index_path)
    words = ops.topic_queries(topics).withColumnRenamed("term", "word").join(
        topics.select(*TOPIC_KEYS, "start_date", "end_date"), TOPIC_KEYS
    )
    # Only the postings of topic words are aggregated: the semi join against
    # the (small) word list runs before the per-day counting.
    wanted = words.select(F.col("word").alias("term")).distinct()
    daily = ops.daily_term_doc_freq(index.postings.join(wanted, "term", "left_semi"))
    in_window = (F.col("day") >= F.col("start_date")) & (F.col("day") < F.col("end_date"))
    df = (
        words.join(daily, (words.word == daily.term) & in_window, "left")
        .groupBy(*TOPIC_KEYS, "word", "start_date", "end_date")
        .agg(F.coalesce(F.sum("n_docs"), F.lit(0)).cast("long").alias("doc_freq"))
    )
    n_window = _window_sizes(common.stored_articles(spark, data_dir), topics)
    return df.join(n_window, ["start_date", "end_date"]).select(
        *TOPIC_KEYS,
        "word",
        "doc_freq",
        "n_window",
        F.when(F.col("n_window") > 0, F.col("doc_freq") / F.col("n_window")).alias("share"),
    )


def _window_sizes(stored: DataFrame, topics: DataFrame) -> DataFrame:
    """``(start_date, end_date, n_window)``: dated articles with a body per
    saved range, counted per day first so the range join sees days only."""
    days = (
        stored.filter(F.col("body_text").isNotNull() & F.col("published_date").isNotNull())
        .groupBy(utc_date("published_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    windows = topics.select("start_date", "end_date").distinct()
    in_window = (F.col("day") >= F.col("start_date")) & (F.col("day") < F.col("end_date"))
    return (
        windows.join(days, in_window, "left")
        .groupBy("start_date", "end_date")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_window"))
    )


_WINDOW_WORDS_CTE = f"""{CONFORMED_CTE},
win_docs AS (
  SELECT t.set_id, t.topic, c.id,
         list_filter(regexp_split_to_array(lower(c.body_text), '[ \\t\\n\\r\\f\\x0B]'), lambda x: x <> '') AS words
  FROM (SELECT DISTINCT set_id, topic, start_date, end_date FROM topic_sets) t
  JOIN conformed c ON c.published_date >= t.start_date AND c.published_date < t.end_date
  WHERE c.body_text IS NOT NULL
),
n_win AS (
  SELECT t.set_id, t.topic, count(d.id) AS n_window
  FROM (SELECT DISTINCT set_id, topic FROM topic_sets) t LEFT JOIN win_docs d USING (set_id, topic) GROUP BY ALL
),
tw AS (
  SELECT DISTINCT set_id, topic, w.word FROM topic_sets, unnest(words) AS w(word)
  WHERE w.word IS NOT NULL AND w.word <> ''
)"""

TOPIC_WORD_COVERAGE_SQL = f"""
WITH {_WINDOW_WORDS_CTE}
SELECT tw.set_id, tw.topic, tw.word,
       (SELECT count(*) FROM win_docs d WHERE d.set_id = tw.set_id AND d.topic = tw.topic
          AND list_contains(d.words, tw.word)) AS doc_freq,
       n.n_window,
       CASE WHEN n.n_window > 0 THEN
         (SELECT count(*) FROM win_docs d WHERE d.set_id = tw.set_id AND d.topic = tw.topic
            AND list_contains(d.words, tw.word)) / n.n_window END AS share
FROM tw JOIN n_win n USING (set_id, topic)
"""


def topic_coherence(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """UMass coherence of each saved topic over its modelling window.

    Word pairs are formed inside each row (a topic's short word list, or the
    positions of the topic words one article contains), never by joining
    articles to each other.
    """
    topics = common.topic_sets(spark, data_dir)
    index = _topic_index(spark, data_dir, index_path)
    ranked = ops.ranked_topic_words(topics).join(topics.select(*TOPIC_KEYS, "start_date", "end_date"), TOPIC_KEYS)
    in_window = (F.col("published_date") >= F.col("start_date")) & (F.col("published_date") < F.col("end_date"))
    matched = ranked.join(index.postings, ranked.word == index.postings.term).filter(in_window)
    doc_counts = matched.groupBy(*TOPIC_KEYS, "pos").agg(F.count(F.lit(1)).alias("d"))
    per_doc = matched.groupBy(*TOPIC_KEYS, "id").agg(F.array_sort(F.collect_list("pos")).alias("ps"))
    co = (
        per_doc.select(
            *TOPIC_KEYS,
            F.explode(
                F.flatten(
                    F.transform("ps", lambda i: F.transform(F.filter("ps", lambda j: j > i), lambda j: F.struct(i.alias("i"), j.alias("j"))))
                )
            ).alias("p"),
        )
        .groupBy(*TOPIC_KEYS, F.col("p.i").alias("i"), F.col("p.j").alias("j"))
        .agg(F.count(F.lit(1)).alias("dij"))
    )
    sizes = ranked.groupBy(*TOPIC_KEYS).agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.select(
        *TOPIC_KEYS,
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.col("n") - 1),
                    lambda i: F.transform(
                        F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda j: j > i),
                        lambda j: F.struct(i.alias("i"), j.alias("j")),
                    ),
                )
            )
        ).alias("p"),
    ).select(*TOPIC_KEYS, F.col("p.i").alias("i"), F.col("p.j").alias("j"))
    di = doc_counts.select(*TOPIC_KEYS, F.col("pos").alias("i"), "d")
    terms = (
        pairs.join(di, TOPIC_KEYS + ["i"])
        .join(co, TOPIC_KEYS + ["i", "j"], "left")
        .select(*TOPIC_KEYS, F.ln((F.coalesce("dij", F.lit(0)) + F.lit(1)) / F.col("d")).alias("c"))
        .groupBy(*TOPIC_KEYS)
        .agg(F.count(F.lit(1)).cast("int").alias("n_pairs"), F.sum("c").alias("coherence"))
    )
    return topics.select(*TOPIC_KEYS).join(terms, TOPIC_KEYS, "left").select(
        *TOPIC_KEYS, F.coalesce("n_pairs", F.lit(0)).cast("int").alias("n_pairs"), "coherence"
    )


TOPIC_COHERENCE_SQL = f"""
WITH {_WINDOW_WORDS_CTE},
rw AS (
  SELECT set_id, topic, word, row_number() OVER (PARTITION BY set_id, topic ORDER BY weight DESC, word) - 1 AS pos
  FROM (SELECT set_id, topic, word, max(weight) AS weight
        FROM (SELECT set_id, topic, unnest(words) AS word, unnest(weights) AS weight FROM topic_sets)
        WHERE word IS NOT NULL AND word <> '' GROUP BY ALL)
),
dw AS (
  SELECT rw.set_id, rw.topic, rw.pos, rw.word,
         (SELECT count(*) FROM win_docs d WHERE d.set_id = rw.set_id AND d.topic = rw.topic
            AND list_contains(d.words, rw.word)) AS d
  FROM rw
),
pr AS (
  SELECT a.set_id, a.topic, a.d AS di,
         (SELECT count(*) FROM win_docs d WHERE d.set_id = a.set_id AND d.topic = a.topic
            AND list_contains(d.words, a.word) AND list_contains(d.words, b.word)) AS dij
  FROM dw a JOIN dw b ON a.set_id = b.set_id AND a.topic = b.topic AND a.pos < b.pos
  WHERE a.d > 0
)
SELECT t.set_id, t.topic, CAST(count(pr.di) AS INTEGER) AS n_pairs, sum(ln((pr.dij + 1.0) / pr.di)) AS coherence
FROM topic_sets t LEFT JOIN pr USING (set_id, topic) GROUP BY t.set_id, t.topic
"""


def recurring_topics(spark: SparkSession, data_dir: str, min_jaccard: float = 0.2) -> DataFrame:
    """Pairs of saved topics from different runs sharing many words.

    Candidate pairs come from an inverted list (topics joined on a shared
    word), so only topics with a word in common are ever compared.
    """
    words = ops.topic_queries(common.topic_sets(spark, data_dir))
    sizes = words.groupBy(*TOPIC_KEYS).agg(F.count(F.lit(1)).alias("size"))
    a = words.select(F.col("set_id").alias("set_a"), F.col("topic").alias("topic_a"), "term")
    b = words.select(F.col("set_id").alias("set_b"), F.col("topic").alias("topic_b"), "term")
    shared = (
        a.join(b, "term")
        .filter(F.col("set_a") < F.col("set_b"))
        .groupBy("set_a", "topic_a", "set_b", "topic_b")
        .agg(F.count(F.lit(1)).cast("int").alias("shared"))
    )
    sa = sizes.select(F.col("set_id").alias("set_a"), F.col("topic").alias("topic_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("set_id").alias("set_b"), F.col("topic").alias("topic_b"), F.col("size").alias("size_b"))
    out = shared.join(sa, ["set_a", "topic_a"]).join(sb, ["set_b", "topic_b"]).withColumn(
        "jaccard", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    )
    return out.filter(F.col("jaccard") >= min_jaccard).select("set_a", "topic_a", "set_b", "topic_b", "shared", "jaccard")


RECURRING_TOPICS_SQL = """
WITH ws AS (
  SELECT DISTINCT set_id, topic, u.term FROM topic_sets, unnest(words) AS u(term)
  WHERE u.term IS NOT NULL AND u.term <> ''
),
sz AS (SELECT set_id, topic, count(*) AS size FROM ws GROUP BY ALL),
sh AS (
  SELECT a.set_id AS set_a, a.topic AS topic_a, b.set_id AS set_b, b.topic AS topic_b, count(*) AS shared
  FROM ws a JOIN ws b ON a.term = b.term AND a.set_id < b.set_id GROUP BY ALL
)
SELECT set_a, topic_a, set_b, topic_b, CAST(shared AS INTEGER) AS shared,
       shared / (x.size + y.size - shared) AS jaccard
FROM sh JOIN sz x ON x.set_id = set_a AND x.topic = topic_a JOIN sz y ON y.set_id = set_b AND y.topic = topic_b
WHERE shared / (x.size + y.size - shared) >= 0.2
"""

TOPIC_WORD_REPORT_SQL = """
SELECT set_id, topic,
       CAST(row_number() OVER (PARTITION BY set_id, topic ORDER BY weight DESC, word, pos) AS INTEGER) AS rank,
       word, weight,
       CAST(CAST(round(CAST(CAST(weight AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DECIMAL(38, 4)) AS VARCHAR) AS weight_text,
       start_date, end_date
FROM (SELECT set_id, topic, start_date, end_date, unnest(words) AS word, unnest(weights) AS weight,
             unnest(generate_series(1, len(words))) AS pos
      FROM topic_sets)
"""


def _similar_sql() -> str:
    from trendlens.plans.features import _VOCAB_SQL_BODY
    from trendlens.plans.sql_fragments import TOKENS_CTE

    return f"""
WITH {TOKENS_CTE},
win AS (SELECT * FROM tokens WHERE published_date >= DATE '{common.DEFAULT_MODEL_START}'
                               AND published_date < DATE '{common.DEFAULT_MODEL_END}')
{_VOCAB_SQL_BODY},
idf AS (SELECT term, ln(((SELECT count(filtered_words) FROM win) + 1.0) / (doc_freq + 1)) AS idf FROM vocab),
tfidf AS (SELECT tc.id, tc.term, tc.tf * idf.idf AS tfidf FROM tc JOIN idf USING (term)),
q AS (SELECT id AS query_id, term FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY tfidf DESC, term) AS r FROM tfidf) WHERE r <= 5),
{INDEX_CTE.strip()},
sc AS (
  SELECT q.query_id, p.id, sum({BM25_EXPR}) AS score
  FROM q JOIN postings p ON p.term = q.term AND p.id <> q.query_id
  JOIN term_stats s ON s.term = q.term CROSS JOIN corpus c
  GROUP BY q.query_id, p.id
)
SELECT query_id AS id, rank, id AS similar_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank
  FROM sc
) WHERE rank <= 3
"""


SIMILAR_ARTICLES_SQL = _similar_sql()
