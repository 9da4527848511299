"""Sketch-based estimates against exact answers."""

import pytest

from tests.conftest import duck
from trendlens.plans import feed, trends


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_terms_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute(trends.EXACT_DISTINCT_TERMS_SQL).fetchall()}
    got = trends.approx_distinct_terms(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, distinct = exact[r.month]
        assert r.n_articles == n
        assert abs(r.distinct_terms - distinct) <= 0.05 * max(distinct, 1)


def test_distinct_articles_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(sf001).execute(feed.EXACT_DISTINCT_ARTICLES_SQL).fetchall()}
    got = feed.approx_distinct_articles(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, distinct = exact[(r.section_id, r.month)]
        assert r.n_rows == n
        assert abs(r.distinct_ids - distinct) <= 0.05 * max(distinct, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_terms_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = {(r.month, r.term): r for r in trends.term_trends(spark, d).collect()}
    got = {(r.month, r.term): r for r in trends.approx_term_frequencies(spark, d).collect()}
    for key, r in exact.items():
        if r.share >= 0.05:
            assert key in got
    for key, r in got.items():
        e = exact[key]
        assert e.share >= 0.04
        assert r.n_docs == e.n_docs
        assert abs(r.est_doc_freq - e.doc_freq) <= 0.005 * e.n_docs + 1e-9


def test_length_quantiles_within_rank_tolerance(spark, sf001):
    lengths = {}
    for sec, n in duck(sf001).execute(trends.EXACT_BODY_LENGTHS_SQL).fetchall():
        lengths.setdefault(sec, []).append(n)
    for r in trends.approx_body_length_quantiles(spark, sf001).collect():
        vals = sorted(lengths[r.section_id])
        frac = sum(v <= r.length for v in vals) / len(vals)
        at_most_below = sum(v < r.length for v in vals) / len(vals)
        assert at_most_below <= r.p + 0.01 and frac >= r.p - 0.01
