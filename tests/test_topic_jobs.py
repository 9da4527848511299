"""Laws of the topic jobs on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trendlens.operators.features import build_vocabulary, tokenize_articles
from trendlens.plans import common, topics


def check_laws(rows, group_keys, n):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in group_keys), []).append(r)
    for key, rs in groups.items():
        rs = sorted(rs, key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert len(rs) <= n
        weights = [r.weight for r in rs]
        assert all(0 < w < 1 for w in weights)
        assert weights == sorted(weights, reverse=True)
        assert sum(weights) <= 1 + 1e-9
        assert len({r.term for r in rs}) == len(rs)
    return groups


def test_fit_topics_laws_and_repeatability(spark, sf001):
    a = topics.fit_topics(spark, sf001).collect()
    b = topics.fit_topics(spark, sf001).collect()
    assert len(a) == 35
    check_laws(a, ["topic"], 7)
    # Same terms and ranks; weights agree up to floating-point summation order.
    key = lambda rows: sorted((r.topic, r.rank, r.term, round(r.weight, 9)) for r in rows)
    assert key(a) == key(b)
    vocab = {r.term for r in build_vocabulary(common.window_tokens(spark, sf001, "2018-11-01", "2018-12-01")).collect()}
    assert {r.term for r in a} <= vocab


def test_fit_topics_refuses_bad_windows(spark, sf001):
    with pytest.raises(ValueError):
        topics.fit_topics(spark, sf001, k=1)
    with pytest.raises(ValueError):
        topics.fit_topics(spark, sf001, start="2030-01-01", end="2030-02-01")
    with pytest.raises(ValueError):
        topics.fit_topics(spark, sf001, start="2018-12-01", end="2018-11-01")


def test_monthly_topic_trends_fits_each_month_on_its_own_vocabulary(spark, sf001):
    rows = topics.monthly_topic_trends(spark, sf001).collect()
    groups = check_laws(rows, ["month", "topic"], 7)
    months = sorted({k[0] for k in groups})
    assert all(m.year == 2018 and m.day == 1 for m in months)
    words = common.stop_words(spark, sf001)
    m = months[0]
    nxt = m.replace(month=m.month + 1) if m.month < 12 else m.replace(year=m.year + 1, month=1)
    arts = common.window_articles(spark, sf001, m, nxt)
    vocab = {r.term for r in build_vocabulary(tokenize_articles(arts, words)).collect()}
    assert {r.term for r in rows if r.month == m} <= vocab


def test_section_topic_models_laws(spark, sf001):
    rows = topics.section_topic_models(spark, sf001).collect()
    groups = check_laws(rows, ["section", "topic"], 7)
    words = common.stop_words(spark, sf001)
    arts = common.window_articles(spark, sf001, dt.date(2018, 1, 1), dt.date(2019, 1, 1)).cache()
    sizes = {}
    for (section,) in arts.filter("section is not null").select("section").distinct().collect():
        sizes[section] = build_vocabulary(tokenize_articles(arts.filter(F.col("section") == section), words)).count()
    expected = {(s, t): min(7, n) for s, n in sizes.items() if n for t in (1, 2, 3)}
    assert {key: len(rs) for key, rs in groups.items()} == expected


def test_mixture_and_dominant_volume(spark, sf001):
    mix = topics.article_topic_mixture(spark, sf001)
    sums = mix.groupBy("id").agg(F.sum("share").alias("s"), F.count(F.lit(1)).alias("k")).collect()
    assert sums and all(abs(r.s - 1) < 1e-6 and r.k == 5 for r in sums)
    vol = topics.dominant_topic_volume(spark, sf001).collect()
    assert sum(r.n_articles for r in vol) == len(sums)
    assert all(str(r.day) >= "2018-11-01" and str(r.day) < "2018-12-01" for r in vol)


def test_find_trends_shape(spark, sf001):
    rows = topics.find_trends(spark, sf001).collect()
    assert {r.topic for r in rows} == {1, 2, 3, 4, 5}
    for r in rows:
        assert len(r.words) == 7
        if r.id is not None:
            assert 1 <= r["rank"] <= 5
            assert "2018-11-01" <= str(r.published_date) <= "2018-12-01"


def test_topic_count_sweep_reports_every_k(spark, sf001):
    import math

    rows = {r.k: r for r in topics.topic_count_sweep(spark, sf001, ks=(2, 3, 5)).collect()}
    assert sorted(rows) == [2, 3, 5]
    sizes = {(r.n_docs, r.vocab_size) for r in rows.values()}
    assert len(sizes) == 1
    assert all(math.isfinite(r.log_likelihood) and math.isfinite(r.log_perplexity) for r in rows.values())


def test_topic_drift_links_point_one_month_back(spark, sf001):
    rows = topics.topic_drift(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.prev_month.month == (r.month.month - 2) % 12 + 1
        assert 0.0 <= r.similarity <= 1.0 + 1e-9
        assert (r.prev_topic is None) == (r.shared_terms == 0)
