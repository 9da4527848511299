"""Jobs that build the text features of a modelling window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import parse_window
from trendlens.operators import features as ops
from trendlens.plans import common
from trendlens.plans.sql_fragments import TOKENS_CTE
from trendlens.session import new_work_dir

_START, _END = common.DEFAULT_MODEL_START, common.DEFAULT_MODEL_END


def tokenize_articles(spark: SparkSession, data_dir: str, start: str = _START, end: str = _END) -> DataFrame:
    """Token lists of the window's articles, before and after stop words."""
    return common.window_tokens(spark, data_dir, start, end)


def _window_sql(select: str, start: str = _START, end: str = _END) -> str:
    return f"""
WITH {TOKENS_CTE},
win AS (SELECT * FROM tokens WHERE published_date >= DATE '{start}' AND published_date < DATE '{end}')
{select}
"""


TOKENIZE_ARTICLES_SQL = _window_sql("SELECT id, words, filtered_words FROM win")


def build_vocabulary(spark: SparkSession, data_dir: str, start: str = _START, end: str = _END) -> DataFrame:
    """Vocabulary of the window: terms in two or more articles, by count."""
    return ops.build_vocabulary(common.window_tokens(spark, data_dir, start, end))


_VOCAB_SQL_BODY = """,
tc AS (SELECT id, t.term, count(*) AS tf FROM win, unnest(filtered_words) AS t(term) GROUP BY ALL),
stats AS (SELECT term, sum(tf) AS total_count, count(*) AS doc_freq FROM tc GROUP BY term HAVING count(*) >= 2),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_id,
         term, total_count, doc_freq
  FROM stats ORDER BY total_count DESC, term LIMIT 262144
)"""

BUILD_VOCABULARY_SQL = f"""
WITH {TOKENS_CTE},
win AS (SELECT * FROM tokens WHERE published_date >= DATE '{_START}' AND published_date < DATE '{_END}')
{_VOCAB_SQL_BODY}
SELECT term_id, term, total_count, doc_freq FROM vocab
"""


def term_counts(spark: SparkSession, data_dir: str, start: str = _START, end: str = _END) -> DataFrame:
    """Counts of vocabulary terms per window article."""
    tokens = common.window_tokens(spark, data_dir, start, end)
    return ops.term_counts(tokens, ops.build_vocabulary(tokens))


TERM_COUNTS_SQL = f"""
WITH {TOKENS_CTE},
win AS (SELECT * FROM tokens WHERE published_date >= DATE '{_START}' AND published_date < DATE '{_END}')
{_VOCAB_SQL_BODY}
SELECT tc.id, tc.term, tc.tf FROM tc JOIN vocab USING (term)
"""


def inverse_doc_freq(spark: SparkSession, data_dir: str, start: str = _START, end: str = _END) -> DataFrame:
    """IDF of every vocabulary term of the window."""
    tokens = common.window_tokens(spark, data_dir, start, end)
    return ops.inverse_doc_freq(tokens, ops.build_vocabulary(tokens))


INVERSE_DOC_FREQ_SQL = f"""
WITH {TOKENS_CTE},
win AS (SELECT * FROM tokens WHERE published_date >= DATE '{_START}' AND published_date < DATE '{_END}')
{_VOCAB_SQL_BODY}
SELECT term, doc_freq, ln(((SELECT count(filtered_words) FROM win) + 1.0) / (doc_freq + 1)) AS idf FROM vocab
"""


def window_tfidf(tokens: DataFrame) -> DataFrame:
    vocab = ops.build_vocabulary(tokens)
    return ops.tfidf_features(ops.term_counts(tokens, vocab), ops.inverse_doc_freq(tokens, vocab))


def tfidf_features(
    spark: SparkSession,
    data_dir: str,
    start: str = _START,
    end: str = _END,
    dest: str | None = None,
) -> DataFrame:
    """TF-IDF of every window article in long form, written for reuse.

    The feature table is written under ``dest`` (a fresh folder under the
    shared checkpoint root by default) and read back.
    """
    parse_window(start, end)
    dest = dest or new_work_dir(spark, "tfidf")
    window_tfidf(common.window_tokens(spark, data_dir, start, end)).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


TFIDF_FEATURES_SQL = f"""
WITH {TOKENS_CTE},
win AS (SELECT * FROM tokens WHERE published_date >= DATE '{_START}' AND published_date < DATE '{_END}')
{_VOCAB_SQL_BODY},
idf AS (SELECT term, ln(((SELECT count(filtered_words) FROM win) + 1.0) / (doc_freq + 1)) AS idf FROM vocab)
SELECT tc.id, tc.term, tc.tf, idf.idf, tc.tf * idf.idf AS tfidf FROM tc JOIN idf USING (term)
"""


def null_token_audit(spark: SparkSession, data_dir: str, start: str = _START, end: str = _END) -> DataFrame:
    """Null and empty token lists of a modelling window."""
    return ops.null_token_audit(common.window_tokens(spark, data_dir, start, end))


NULL_TOKEN_AUDIT_SQL = _window_sql(
    """SELECT count(*) AS n_articles, count(*) FILTER (WHERE words IS NULL) AS n_null_words,
       count(*) FILTER (WHERE filtered_words IS NULL) AS n_null_filtered,
       count(*) FILTER (WHERE len(filtered_words) = 0) AS n_empty_filtered FROM win"""
)


def window_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved run's date range: corpus size, tokens, terms and vocabulary.

    Articles are first reduced to per-day and per-(day, term) counts; the
    saved windows (a short list) then join those by date range, so the cost
    follows days and terms, not articles times windows.
    """
    toks = common.collection_tokens(spark, data_dir).filter(F.col("filtered_words").isNotNull())
    windows = common.topic_sets(spark, data_dir).select("start_date", "end_date").distinct()
    daily = toks.groupBy(F.col("published_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.size("filtered_words")).alias("n_tokens")
    )
    day_terms = (
        toks.select(F.col("published_date").alias("day"), F.explode(F.array_distinct("filtered_words")).alias("term"))
        .groupBy("day", "term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    in_window = (F.col("day") >= F.col("start_date")) & (F.col("day") < F.col("end_date"))
    docs = (
        windows.join(daily, in_window, "left")
        .groupBy("start_date", "end_date")
        .agg(
            F.coalesce(F.sum("n_docs"), F.lit(0)).cast("long").alias("n_docs"),
            F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"),
        )
    )
    terms = (
        windows.join(day_terms, in_window)
        .groupBy("start_date", "end_date", "term")
        .agg(F.sum("df").alias("doc_freq"))
        .groupBy("start_date", "end_date")
        .agg(
            F.count(F.lit(1)).alias("n_terms"),
            F.least(F.count_if(F.col("doc_freq") >= ops.MIN_DOC_FREQ), F.lit(ops.MAX_VOCABULARY)).alias("vocab_size"),
        )
    )
    return docs.join(terms, ["start_date", "end_date"], "left").select(
        "start_date",
        "end_date",
        "n_docs",
        "n_tokens",
        F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
        F.coalesce("vocab_size", F.lit(0)).cast("long").alias("vocab_size"),
    )


WINDOW_VOCABULARY_STATS_SQL = f"""
WITH {TOKENS_CTE},
w AS (SELECT DISTINCT start_date, end_date FROM topic_sets),
wt AS (
  SELECT w.start_date, w.end_date, t.id, t.filtered_words
  FROM w JOIN tokens t ON t.published_date >= w.start_date AND t.published_date < w.end_date
  WHERE t.filtered_words IS NOT NULL
),
docs AS (SELECT start_date, end_date, count(*) AS n_docs, sum(len(filtered_words)) AS n_tokens FROM wt GROUP BY ALL),
td AS (SELECT DISTINCT start_date, end_date, id, u.term FROM wt, unnest(filtered_words) AS u(term)),
terms AS (
  SELECT start_date, end_date, count(*) AS n_terms, least(count(*) FILTER (WHERE df >= 2), 262144) AS vocab_size
  FROM (SELECT start_date, end_date, term, count(*) AS df FROM td GROUP BY ALL) GROUP BY ALL
)
SELECT w.start_date, w.end_date, coalesce(d.n_docs, 0) AS n_docs, coalesce(d.n_tokens, 0) AS n_tokens,
       coalesce(t.n_terms, 0) AS n_terms, coalesce(t.vocab_size, 0) AS vocab_size
FROM w LEFT JOIN docs d USING (start_date, end_date) LEFT JOIN terms t USING (start_date, end_date)
"""
