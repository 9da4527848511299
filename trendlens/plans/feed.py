"""Jobs that monitor the landed raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import feed as ops
from trendlens.plans import common
from trendlens.plans.sql_fragments import CLEAN_RAW_CTE

_REASON = """CASE WHEN id IS NULL THEN 'null_id' WHEN pub_date IS NULL THEN 'bad_date'
                  WHEN c_body IS NULL OR c_body = '' THEN 'empty_body' END"""


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row that cannot enter the collection, with its first failure."""
    return ops.quarantine_rows(common.raw_articles(spark, data_dir))


QUARANTINE_RAW_ROWS_SQL = f"""
WITH {CLEAN_RAW_CTE}
SELECT row_index, source_file, ingested_at, id, web_publication_date AS raw_date, reason
FROM (SELECT *, {_REASON} AS reason FROM clean) WHERE reason IS NOT NULL
"""


def latest_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed version of each article id, uncleaned."""
    cols = [
        "id", "row_index", "web_publication_date", "web_title", "body_text",
        "section_id", "content_type", "source_file", "ingested_at",
    ]
    return ops.latest_versions(common.raw_articles(spark, data_dir), cols).select(*cols)


LATEST_ARTICLE_VERSIONS_SQL = """
SELECT id, row_index, web_publication_date, web_title, body_text, section_id, content_type, source_file, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, row_index DESC) AS rn
      FROM raw_articles WHERE id IS NOT NULL)
WHERE rn = 1
"""


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, distinct ids, repeats and each defect class."""
    return ops.landing_file_summary(common.raw_articles(spark, data_dir))


LANDING_FILE_SUMMARY_SQL = f"""
WITH {CLEAN_RAW_CTE},
dup AS (SELECT source_file, sum(n - 1) AS n_repeated
        FROM (SELECT source_file, count(*) AS n FROM raw_articles
              GROUP BY row_index, api_url, body_text, id, is_hosted, pillar_id, pillar_name, section_id,
                       section_name, content_type, web_publication_date, web_title, web_url,
                       filtered_body_text, source_file, ingested_at)
        GROUP BY source_file)
SELECT source_file, max(ingested_at) AS ingested_at, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       any_value(dup.n_repeated) AS n_repeated,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE pub_date IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE c_body IS NULL OR c_body = '') AS n_empty_body,
       count(*) FILTER (WHERE pub_date IS NOT NULL
                        AND CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) - pub_date > 7) AS n_late
FROM clean JOIN dup USING (source_file) GROUP BY source_file
"""


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Landed rows that arrived more than ``days`` after publication."""
    return ops.late_rows(common.raw_articles(spark, data_dir), days)


LATE_ARRIVALS_SQL = f"""
WITH {CLEAN_RAW_CTE}
SELECT row_index, id, section_id, pub_date AS published_date, ingested_at,
       CAST(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) - pub_date AS INTEGER) AS delay_days
FROM clean WHERE pub_date IS NOT NULL AND CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) - pub_date > 7
"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that landed more than once unchanged."""
    return ops.duplicate_deliveries(common.raw_articles(spark, data_dir))


DUPLICATE_DELIVERIES_SQL = """
SELECT row_index, id, count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_articles
GROUP BY row_index, api_url, body_text, id, is_hosted, pillar_id, pillar_name, section_id, section_name,
         content_type, web_publication_date, web_title, web_url, filtered_body_text, source_file, ingested_at
HAVING count(*) > 1
"""


def revised_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose title or body changed between landed versions."""
    return ops.revised_articles(common.raw_articles(spark, data_dir))


REVISED_ARTICLES_SQL = """
SELECT id, count(DISTINCT (web_title, body_text)) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (web_title,)) > 1 AS title_changed,
       count(DISTINCT (body_text,)) > 1 AS body_changed
FROM raw_articles WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT (web_title, body_text)) >= 2
"""


def section_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section keys whose display name or pillar differs between rows."""
    return ops.section_label_conflicts(common.raw_articles(spark, data_dir))


SECTION_LABEL_CONFLICTS_SQL = """
SELECT section_id, count(*) AS n_rows, count(DISTINCT section_name) AS n_names,
       count(DISTINCT CASE WHEN pillar_id IS NOT NULL AND pillar_name IS NOT NULL
                           THEN (pillar_id, pillar_name) END) AS n_pillars,
       count(*) FILTER (WHERE section_name IS NULL) AS n_null_name,
       count(*) FILTER (WHERE pillar_id IS NULL) AS n_null_pillar,
       count(DISTINCT section_name) > 1
         OR count(DISTINCT CASE WHEN pillar_id IS NOT NULL AND pillar_name IS NOT NULL
                                THEN (pillar_id, pillar_name) END) > 1 AS conflict
FROM raw_articles GROUP BY section_id
"""


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct article ids per section key and landing month."""
    return ops.approx_distinct_articles(common.raw_articles(spark, data_dir))


EXACT_DISTINCT_ARTICLES_SQL = """
SELECT section_id, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month,
       count(*) AS n_rows, count(DISTINCT id) AS distinct_ids
FROM raw_articles GROUP BY ALL
"""
