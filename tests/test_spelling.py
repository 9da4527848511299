"""Terms found for misspelt words against comparing every pair."""

import random

from tests.builders import STORED_SCHEMA, TOPIC_SETS_SCHEMA, mini_corpus, write_folder
from trendlens.operators.spelling import spelt_like
from trendlens.plans import search


def edits(word, letters):
    """Every string one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return out | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def test_terms_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    letters = "abé🎈"
    vocabulary = {"".join(rng.choices(letters, k=rng.randrange(1, 6))) for _ in range(150)}
    words = {"".join(rng.choices(letters, k=rng.randrange(1, 6))) for _ in range(80)} | {"zzzzzz"}
    found = spelt_like(
        spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(t,) for t in vocabulary], "term string")
    ).collect()
    expected = {(w, w) for w in words & vocabulary} | {(w, t) for w in words - vocabulary for t in edits(w, letters) & vocabulary}
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_misspelt_words_find_what_the_right_ones_find(spark):
    may = ("2018-05-01", "2018-06-01")
    topics = [(1, 1, *may, ["rugby", "cup"], [0.5, 0.4]), (1, 2, *may, ["rubgy", "cupp"], [0.5, 0.4]), (1, 3, *may, ["xyzzy"], [1.0])]
    columns = TOPIC_SETS_SCHEMA.replace(" date", " string")
    folder = write_folder(spark, {"stored_articles": (mini_corpus(), STORED_SCHEMA), "topic_sets": (topics, columns)})
    typed = spark.read.parquet(f"{folder}/topic_sets.parquet").selectExpr(
        "set_id", "topic", "date(start_date) start_date", "date(end_date) end_date", "words", "weights"
    )
    rows = typed.collect()
    folder = write_folder(spark, {"stored_articles": (mini_corpus(), STORED_SCHEMA), "topic_sets": (rows, TOPIC_SETS_SCHEMA)})
    found = search.fuzzy_keyword_search(spark, folder).orderBy("topic", "rank").collect()
    by_topic = {t: [(r.rank, r.id, round(r.score, 6), r.terms) for r in found if r.topic == t] for t in (1, 2, 3)}
    assert [i for _, i, _, _ in by_topic[1]] == ["a3", "a4", "a6"]
    assert by_topic[2] == by_topic[1]
    assert by_topic[3] == []
