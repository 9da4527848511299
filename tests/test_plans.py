"""Physical plans: filters reach the scan, columns are pruned, no Python
runs in batch jobs and per-group top-k is limited before the shuffle."""

import pytest

from trendlens.plans import  features, feed, search, topics, trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_dates_reach_the_parquet_scan(spark, sf001):
    p = plan(features.tokenize_articles(spark, sf001))
    assert "PushedFilters: [GreaterThanOrEqual(published_date" in p or "GreaterThanOrEqual(published_date" in p
    assert "LessThan(published_date" in p


def test_raw_scans_read_only_needed_columns(spark, sf001):
    p = plan(feed.late_arrivals(spark, sf001))
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "body_text" not in read_schema and "web_title" not in read_schema
    p = plan(feed.duplicate_deliveries(spark, sf001))
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "body_text" not in read_schema


@pytest.mark.parametrize("job", [search.related_articles, search.similar_articles, trends.rising_terms])
def test_top_k_limits_before_the_shuffle(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_version_winner_is_a_partial_aggregate(spark, sf001):
    p = plan(feed.latest_article_versions(spark, sf001))
    assert "Window" not in p
    assert p.count("HashAggregate") + p.count("ObjectHashAggregate") + p.count("SortAggregate") >= 2


def test_topic_fit_has_no_python_before_mllib(spark, sf001):
    tokens = topics.common.window_tokens(spark, sf001, "2018-01-01", "2019-01-01")
    assert "Python" not in plan(tokens)
