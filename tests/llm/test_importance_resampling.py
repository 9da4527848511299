"""The draw of target-like documents against a plain version, and the distributed selection against sorting."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from trendlens.llm.importance_resampling import ORDER, cutoff_key, resample

DOCS = "doc_id long, text string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_draw(docs, target, percent, min_words):
    source, wanted = [f for _, t in docs for f in features(t)], [f for t in target for f in features(t)]
    gain = {
        b: math.floor(1000 * math.log((wanted.count(b) + 1) * (len(source) + 10000) / ((source.count(b) + 1) * (len(wanted) + 10000))))
        for b in set(source)
    }
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(found), weight, score))
    able = sorted((r for r in rows if (r[1] + 1) // 2 >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_draw_equals_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["Law", "court", "é", "judge", "goal", "ball", "team-mate", "7", "the", "x_y"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, ". - !"), (203, docs[5][1]), (204, docs[5][1]), (205, "court " * 3000)]
    target = ["the court and the judge", None, "law court judge 7"]
    drawn = resample(
        spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), 40, 5
    )
    assert sorted(map(tuple, drawn.collect())) == plain_draw(docs, target, 40, 5)


def test_target_like_documents_are_drawn_first(spark):
    law, sport = "court judge law appeal ruling ", "goal ball team match striker "
    docs = spark.createDataFrame([(i, (law if i % 4 == 0 else sport) * 20) for i in range(400)], DOCS)
    drawn = resample(docs, spark.createDataFrame([(law * 200,)], "text string")).filter("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 101))
    assert sum(r.doc_id % 4 == 0 for r in drawn) > 80


@pytest.mark.parametrize("partitions", [1, 7])
def test_cutoff_is_the_key_that_sorting_gives(spark, partitions):
    rng = random.Random(partitions)
    # One score holds a third of the rows.
    keys = [(rng.choice([5, rng.randint(-50, 50), rng.randint(0, 9)]), rng.randint(0, 20), i) for i in range(300)]
    table = spark.createDataFrame(keys, ", ".join(f"{c} long" for c in ORDER)).repartition(partitions).persist()
    ordered = sorted(keys)
    for k in (1, 2, 150, 299, 300):
        assert cutoff_key(table, k) == ordered[k - 1]
    with pytest.raises(ValueError):
        cutoff_key(table, 301)


def test_odd_tables(spark):
    """Empty tables, null and repeated ids, other columns with the names used inside."""
    nothing = spark.createDataFrame([], DOCS)
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(nothing, target).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b"), (1, "a b"), (2, None)], DOCS)
    named = docs.withColumns({"rank": F.lit("x"), "_row": F.lit("y"), "features": F.lit(0), "score": F.lit("z")})
    for wanted in (target, target.limit(0)):
        rows = resample(named, wanted, 50, 1).collect()
        assert len(rows) == 5
        assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
