"""Links between articles of near days, and the stories they make."""

import random
from collections import Counter
from datetime import date, timedelta
from math import log, sqrt

import numpy as np
from pyspark.sql import functions as F

from trendlens.operators import stories


def tokens_of(spark, rows):
    return spark.createDataFrame(rows, "id string, published_date date, filtered_words array<string>").repartition(3)


def plain_links(rows, days, least):
    n = len(rows)
    df = Counter(t for *_, words in rows for t in set(words))
    idf = {t: log((n + 1) / (c + 1)) for t, c in df.items() if c >= 2}
    vectors = [{t: c * idf[t] for t, c in Counter(words).items() if idf.get(t)} for *_, words in rows]
    norms = [sqrt(sum(w * w for w in v.values())) for v in vectors]
    links = set()
    for i, (a, a_day, _) in enumerate(rows):
        for j, (b, b_day, _) in enumerate(rows[:i]):
            if norms[i] and norms[j] and abs((a_day - b_day).days) <= days:
                dot = sum(w * vectors[j].get(t, 0) for t, w in vectors[i].items())
                if round(dot / norms[i] / norms[j], 6) >= least:
                    links.add((min(a, b), max(a, b)))
    return links


def test_links_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    frequent = [1 / (i + 1) for i in range(30)]
    rows = [
        (f"a{i:03d}", date(2018, 1, 1) + timedelta(days=rng.randint(0, 20)), rng.choices(words, frequent, k=rng.randint(0, 12)))
        for i in range(150)
    ]
    vectors = stories.staged_vectors(tokens_of(spark, rows))
    for days, least in ((3, 0.5), (0, 0.8)):
        found = stories.similar_pairs(vectors, days, least).collect()
        assert len(found) == len({(min(r), max(r)) for r in found})
        assert {(min(r), max(r)) for r in found} == plain_links(rows, days, least)
        # The same from groups of a few articles that meet one another.
        small = stories.similar_pairs(vectors, days, least, group_size=7).collect()
        assert sorted((min(r), max(r)) for r in small) == sorted(plain_links(rows, days, least))


def test_spanning_links_connect_the_same_articles():
    rng = np.random.default_rng(5)
    for density in (0, 0.03, 0.1, 0.9):
        linked = rng.random((40, 30)) < density
        kept = stories.spanning_links(linked)
        assert not (kept & ~linked).any() and kept.sum() <= 69

        def reached(links):
            near = np.block([[np.eye(40), links], [links.T, np.eye(30)]])
            return np.linalg.matrix_power(near, 70) > 0

        assert (reached(kept) == reached(linked)).all()


def test_stories_last_longer_than_a_link_reaches(spark):
    day = date(2018, 3, 1)
    flood, vote = ["flood", "river", "rescue"], ["vote", "party"]
    rows = [(f"f{i}", day + timedelta(days=3 * i), flood) for i in range(4)]
    rows += [("late", day + timedelta(days=13), flood), ("none", day, None), ("empty", day, []), ("alone", day, ["once"])]
    # The same report three hundred times on one day.
    rows += [(f"v{i:03d}", day, vote) for i in range(300)]
    tokens = tokens_of(spark, rows)
    members = stories.story_members(stories.staged_vectors(tokens))
    found = {r.id: r for r in stories.story_threads(tokens, members).collect()}
    assert len(found) == len(rows)
    assert {found[f"f{i}"].story for i in range(4)} == {"f0"}
    assert (found["f2"].n_articles, found["f2"].first_date, found["f2"].last_date) == (4, day, day + timedelta(days=9))
    assert all(found[i].story == i and found[i].n_articles == 1 for i in ("late", "none", "empty", "alone"))
    assert {found[f"v{i:03d}"].story for i in range(300)} == {"v000"} and found["v007"].n_articles == 300
    assert stories.story_members(stories.staged_vectors(tokens.filter(F.lit(False)))).collect() == []
