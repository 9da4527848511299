"""Term trend jobs over the whole collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import articles as art_ops
from trendlens.operators import trends as ops
from trendlens.operators.bursts import bursting_terms as find_bursts
from trendlens.operators.features import tokenize_articles
from trendlens.operators.phrases import frequent_phrases
from trendlens.plans import common
from trendlens.plans.sql_fragments import CLEAN_RAW_CTE, TOKENS_CTE


def _trends(spark, data_dir):
    return ops.term_trends(common.collection_tokens(spark, data_dir))


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly document frequency and share of every filtered term."""
    return _trends(spark, data_dir)


_TRENDS_CTE = f"""{TOKENS_CTE},
md AS (SELECT date_trunc('month', published_date)::DATE AS month, count(*) AS n_docs
       FROM tokens WHERE filtered_words IS NOT NULL GROUP BY 1),
art AS (SELECT DISTINCT id, date_trunc('month', published_date)::DATE AS month, section, u.term
       FROM tokens, unnest(filtered_words) AS u(term)),
tt AS (SELECT month, term, count(*) AS doc_freq, any_value(md.n_docs) AS n_docs,
              count(*) / any_value(md.n_docs) AS share
       FROM art JOIN md USING (month) GROUP BY month, term)"""

TERM_TRENDS_SQL = f"""
WITH {_TRENDS_CTE}
SELECT month, term, doc_freq, n_docs, share FROM tt
"""


def rising_terms(spark: SparkSession, data_dir: str, min_doc_freq: int = 5, n: int = 10) -> DataFrame:
    """Per month, the ten terms whose share rose most over the month before."""
    months = common.conformed(spark, data_dir).select(F.trunc("published_date", "month").alias("month"))
    return ops.rising_terms(_trends(spark, data_dir), months, min_doc_freq, n)


RISING_TERMS_SQL = f"""
WITH {_TRENDS_CTE},
months AS (SELECT DISTINCT date_trunc('month', published_date)::DATE AS month FROM conformed),
cand AS (
  SELECT t.month, t.term, t.doc_freq, t.share, coalesce(p.share, 0.0) AS prev_share,
         t.share - coalesce(p.share, 0.0) AS rise
  FROM tt t
  LEFT JOIN tt p ON p.term = t.term AND p.month = (t.month - INTERVAL 1 MONTH)::DATE
  WHERE t.doc_freq >= 5 AND (t.month - INTERVAL 1 MONTH)::DATE IN (SELECT month FROM months)
)
SELECT month, rank, term, doc_freq, share, prev_share, rise FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY rise DESC, term) AS INTEGER) AS rank FROM cand
) WHERE rank <= 10
"""


def emerging_terms(spark: SparkSession, data_dir: str, min_doc_freq: int = 3) -> DataFrame:
    """Terms that first appear after the collection's first month, already in
    several articles."""
    first = common.conformed(spark, data_dir).select(
        F.min(F.trunc("published_date", "month")).alias("first_month")
    )
    return ops.emerging_terms(_trends(spark, data_dir), first, min_doc_freq)


EMERGING_TERMS_SQL = f"""
WITH {_TRENDS_CTE},
firsts AS (SELECT term, min(month) AS month FROM tt GROUP BY term)
SELECT f.term, f.month, t.doc_freq, t.share
FROM firsts f JOIN tt t USING (term, month)
WHERE f.month <> (SELECT min(date_trunc('month', published_date)::DATE) FROM conformed)
  AND t.doc_freq >= 3
"""


def section_top_terms(
    spark: SparkSession, data_dir: str, start: str = common.YEAR_START, end: str = common.YEAR_END, n: int = 10
) -> DataFrame:
    """Per section, the ten filtered terms found in the most articles of a year."""
    arts = common.window_articles(spark, data_dir, start, end)
    toks = tokenize_articles(arts, common.stop_words(spark, data_dir), ["published_date", "section"])
    return ops.section_top_terms(toks, n)


SECTION_TOP_TERMS_SQL = f"""
WITH {TOKENS_CTE},
art AS (SELECT DISTINCT id, section, u.term FROM tokens, unnest(filtered_words) AS u(term)
       WHERE published_date >= DATE '2018-01-01' AND published_date < DATE '2019-01-01'),
df AS (SELECT section, term, count(*) AS doc_freq FROM art GROUP BY ALL)
SELECT section, rank, term, doc_freq FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY section ORDER BY doc_freq DESC, term) AS INTEGER) AS rank FROM df
) WHERE rank <= 10
"""


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct filtered terms per month (HyperLogLog++)."""
    return ops.approx_distinct_terms(common.collection_tokens(spark, data_dir))


def approx_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, terms in a large share of articles, from one sketch pass."""
    return ops.approx_term_frequencies(common.collection_tokens(spark, data_dir))


def approx_body_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned body length per
    section key."""
    raw = common.raw_articles(spark, data_dir).filter(art_ops.body_survives_cleaning())
    cleaned = art_ops.with_cleaned_fields(raw)
    return ops.approx_length_quantiles(
        cleaned.select("section_id", F.length("clean_body").alias("len")), "section_id", "len"
    )


# Exact statistics the estimates above approximate, for checking them.
EXACT_DISTINCT_TERMS_SQL = f"""
WITH {TOKENS_CTE}
SELECT date_trunc('month', published_date)::DATE AS month, count(DISTINCT id) AS n_articles,
       count(DISTINCT u.term) AS distinct_terms
FROM tokens LEFT JOIN LATERAL unnest(filtered_words) AS u(term) ON TRUE GROUP BY 1
"""

EXACT_BODY_LENGTHS_SQL = f"""
WITH {CLEAN_RAW_CTE}
SELECT section_id, length(c_body) AS len FROM clean WHERE c_body IS NOT NULL AND c_body <> ''
"""


def topic_phrases(
    spark: SparkSession, data_dir: str, start: str = common.YEAR_START, end: str = common.YEAR_END
) -> DataFrame:
    """Two-word phrases of the window's articles: neighbours more often than chance."""
    return frequent_phrases(common.window_tokens(spark, data_dir, start, end), common.stop_words(spark, data_dir))


TOPIC_PHRASES_SQL = f"""
WITH {TOKENS_CTE},
win AS (SELECT id, words FROM tokens WHERE published_date >= DATE '2018-01-01' AND published_date < DATE '2019-01-01'),
places AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM win),
pairs AS (
  SELECT a.id, a.word AS first_word, b.word AS second_word FROM places a JOIN places b ON b.id = a.id AND b.place = a.place + 1
  CROSS JOIN sw WHERE NOT list_contains(sw.l, a.word) AND NOT list_contains(sw.l, b.word)
),
counts AS (SELECT first_word, second_word, count(*) AS a, count(DISTINCT id) AS n_articles FROM pairs GROUP BY ALL),
totals AS (
  SELECT *, CAST(sum(a) OVER (PARTITION BY first_word) AS DOUBLE) AS r,
         CAST(sum(a) OVER (PARTITION BY second_word) AS DOUBLE) AS c, CAST(sum(a) OVER () AS DOUBLE) AS n
  FROM counts
)
SELECT first_word, second_word, a AS n_pairs, n_articles,
       round(2 * (a * ln(a * n / (r * c))
                  + CASE WHEN r > a THEN (r - a) * ln((r - a) * n / (r * (n - c))) ELSE 0 END
                  + CASE WHEN c > a THEN (c - a) * ln((c - a) * n / ((n - r) * c)) ELSE 0 END
                  + CASE WHEN n - r - c + a > 0
                         THEN (n - r - c + a) * ln((n - r - c + a) * n / ((n - r) * (n - c))) ELSE 0 END), 6) AS llr
FROM totals WHERE n_articles >= 2 AND a * n > r * c
"""


def bursting_terms(
    spark: SparkSession, data_dir: str, start: str = common.YEAR_START, end: str = common.YEAR_END
) -> DataFrame:
    """Periods of the window in which a term was in far more articles than usual."""
    return find_bursts(common.window_tokens(spark, data_dir, start, end, keep=["published_date"]))
