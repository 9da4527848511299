"""Jobs that follow one event across days: running stories of a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import stories as ops
from trendlens.plans import common
from trendlens.plans.sql_fragments import TOKENS_CTE


def story_threads(
    spark: SparkSession, data_dir: str, start: str = common.YEAR_START, end: str = common.YEAR_END
) -> DataFrame:
    """The window's articles grouped into stories: close in time and wording,
    linked directly or through others."""
    tokens = common.window_tokens(spark, data_dir, start, end, keep=["published_date"])
    members = ops.story_members(ops.staged_vectors(tokens))
    return ops.story_threads(common.window_articles(spark, data_dir, start, end), members)


_STORIES_CTE = f"""{TOKENS_CTE},
win AS (SELECT * FROM tokens WHERE published_date >= DATE '2018-01-01' AND published_date < DATE '2019-01-01'),
tc AS (SELECT id, published_date, t.term, count(*) AS tf FROM win, unnest(filtered_words) AS t(term) GROUP BY ALL),
idf AS (SELECT term, ln(((SELECT count(filtered_words) FROM win) + 1.0) / (count(*) + 1)) AS idf
        FROM tc GROUP BY term HAVING count(*) >= 2),
vec AS (SELECT id, published_date, term, tf * idf AS w, sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id)) AS norm
        FROM tc JOIN idf USING (term) WHERE idf > 0),
links AS (
  SELECT a.id AS a, b.id AS b FROM vec a JOIN vec b USING (term)
  WHERE a.id <> b.id AND abs(a.published_date - b.published_date) <= 3
  GROUP BY ALL HAVING round(sum(a.w / a.norm * b.w / b.norm), 6) >= 0.5
),
reached AS (SELECT id, id AS other FROM win UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
story_of AS (SELECT id, min(other) AS story FROM reached GROUP BY id)"""

STORY_THREADS_SQL = f"""
WITH RECURSIVE {_STORIES_CTE}
SELECT id, story, published_date, count(*) OVER s AS n_articles, min(published_date) OVER s AS first_date,
       max(published_date) OVER s AS last_date
FROM win JOIN story_of USING (id) WINDOW s AS (PARTITION BY story)
"""
