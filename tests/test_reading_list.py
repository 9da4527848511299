"""Reading lists against choosing one article after another by hand."""

from collections import defaultdict

import pytest

from trendlens.plans import search


def chosen_by_hand(scores, tokens, n):
    left = {i: s / max(scores.values()) for i, s in scores.items()}
    out = []
    while left and len(out) < n:
        overlaps = {
            i: max((len(tokens[i] & tokens[j]) / len(tokens[i] | tokens[j]) for j, _, _ in out), default=0.0) for i in left
        }
        best = min(left, key=lambda i: (-round(left[i] - overlaps[i], 6), i))
        out.append((best, pytest.approx(left.pop(best)), pytest.approx(overlaps[best])))
    return out


def test_reading_lists_match_choosing_by_hand(spark, odd):
    scores = defaultdict(dict)
    for r in search.score_articles(spark, odd).collect():
        scores[r.set_id, r.topic][r.id] = r.score
    stored = spark.read.parquet(f"{odd}/stored_articles.parquet").filter("body_text is not null").collect()
    tokens = {r.id: set(r.body_text.lower().split()) for r in stored}
    found = defaultdict(list)
    for r in search.topic_reading_list(spark, odd).orderBy("set_id", "topic", "place").collect():
        found[r.set_id, r.topic].append((r.id, r.relevance, r.overlap))
        assert r.place == len(found[r.set_id, r.topic])
    assert found.keys() == scores.keys()
    for topic, rows in found.items():
        assert rows == chosen_by_hand(scores[topic], tokens, 5)
