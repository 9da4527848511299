"""BM25 ranking on a seven-article corpus with hand-computed scores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import STORED_SCHEMA, TOPIC_SETS_SCHEMA, mini_corpus, stop_word_rows, ts, write_folder
from trendlens.operators import search as ops
from trendlens.plans import search


@pytest.fixture(scope="module")
def folder(spark):
    may = (dt.date(2018, 5, 1), dt.date(2018, 6, 1))
    topics = [
        (1, 1, *may, ["rugby", "cup"], [0.5, 0.4]),
        (1, 2, *may, ["rugby"], [0.9]),
        (1, 3, *may, ["brexit", "trade", "vote", "vote", ""], [0.3, 0.2, 0.1, 0.1, 0.05]),
        (1, 4, *may, ["brexit"], [0.7]),
        (2, 1, *may, ["nowhere"], [0.7]),
    ]
    return write_folder(
        spark,
        {
            "stored_articles": (mini_corpus(), STORED_SCHEMA),
            "topic_sets": (topics, TOPIC_SETS_SCHEMA),
            "stop_words": stop_word_rows(),
        },
    )


def ranked(df, topic):
    rows = df.filter(F.col("topic") == topic).orderBy("rank").collect()
    return [(r.id, round(r.score, 6)) for r in rows]


def test_corpus_statistics_cover_all_articles(spark, folder):
    index = ops.build_index(spark.read.parquet(f"{folder}/stored_articles.parquet"))
    stats = index.corpus_stats.first()
    assert stats.n_docs == 7
    assert stats.avg_len == pytest.approx(22 / 7)


def test_related_articles_scores(spark, folder):
    rel = search.related_articles(spark, folder).filter(F.col("set_id") == 1)
    assert ranked(rel, 1) == [("a3", 0.765765), ("a4", 0.676094), ("a6", 0.523365)]
    assert ranked(rel, 2) == [("a6", 0.523365), ("a3", 0.382883), ("a4", 0.338047)]
    assert ranked(rel, 3) == [("a1", 1.289323), ("a2", 0.868822), ("a4", 0.475638)]
    assert ranked(rel, 4) == [("a2", 0.443043), ("a1", 0.338047)]


def test_topic_without_hits_has_no_rows(spark, folder):
    assert search.related_articles(spark, folder).filter(F.col("set_id") == 2).count() == 0
    hits = {(r.set_id, r.topic): (r.n_words, r.n_hits) for r in search.topic_hit_counts(spark, folder).collect()}
    assert hits[(2, 1)] == (1, 0)
    assert hits[(1, 3)] == (3, 3)


def test_topic_queries_drop_repeats_and_empty_words(spark, folder):
    q = search.topic_queries(spark, folder).filter((F.col("set_id") == 1) & (F.col("topic") == 3))
    assert sorted(r.term for r in q.collect()) == ["brexit", "trade", "vote"]


def test_related_top_k_is_planned_before_the_shuffle(spark, folder):
    plan = search.related_articles(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_assignment_picks_best_topic(spark, folder):
    rows = {r.id: r.topic for r in search.assign_articles_to_topics(spark, folder).filter("set_id = 1").collect()}
    assert rows["a3"] == 1
    assert rows["a1"] == 3


def test_model_and_search_windows(spark, folder):
    from trendlens.operators.articles import conform_articles, date_window, search_window, stored_in_window

    stored = spark.read.parquet(f"{folder}/stored_articles.parquet")
    arts = conform_articles(stored)
    half_open = sorted(r.id for r in date_window(arts, "2018-05-01", "2018-06-01").collect())
    closed = sorted(r.id for r in search_window(arts, "2018-05-01", "2018-06-01").collect())
    assert half_open == ["a1", "a2", "a3", "a4", "a5"]
    assert closed == ["a1", "a2", "a3", "a4", "a5", "a6"]
    pushed = sorted(r.id for r in stored_in_window(stored, "2018-05-01", "2018-06-01", end_inclusive=True).collect())
    assert pushed == closed
    with pytest.raises(ValueError):
        date_window(arts, "2018-06-01", "2018-05-01")


def test_best_other_articles_equal_ranking_all_matches(spark):
    # Made-up articles of few words, so that many scores are equal.
    rows = [(f"a{i:02d}", ts(2018, 5, 1), None, " ".join(f"w{i * j % 7}" for j in range(1 + i % 5)), None, None) for i in range(60)]
    index = ops.build_index(spark.createDataFrame(rows, STORED_SCHEMA))
    queries = spark.createDataFrame([(f"a{i:02d}", f"w{w}") for i in range(0, 60, 3) for w in {i % 7, i % 4, 99}], "query_id string, term string")
    matches = ops.match_postings(index, queries, ["query_id"]).filter("id != query_id")
    columns = ["query_id", "rank", "id", F.round("score", 6)]
    wanted = ops.top_k(ops.score_matches(index, matches, ["query_id"]), ["query_id"], 3).select(*columns).collect()
    found = ops.best_other_articles(index, queries, 3, articles_at_once=16, queries_at_once=6)
    assert found.count() > len(wanted)
    assert sorted(ops.top_k(found, ["query_id"], 3).select(*columns).collect()) == sorted(wanted)


def test_postings_are_counted_where_their_article_lies(spark):
    postings = ops.postings_of(ops.index_tokens(ops.dealt_by_article(spark.createDataFrame(mini_corpus(), STORED_SCHEMA))))
    plan = postings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(id" in plan
