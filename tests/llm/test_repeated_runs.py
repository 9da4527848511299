"""Runs of repeated words against trying every period at every place."""

import random

from pyspark.sql import functions as F

from trendlens.llm.repeated_runs import find_runs, run_digests


def plain_runs(words, repeats, least):
    runs = set()
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(all(words[k] == words[k + q] for k in range(at, at + length - q)) for q in range(1, period))
            if length >= max(least, repeats * period) and not smaller:
                runs.add((at, length, period))
            at = end + 1
    return sorted(runs)


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_runs_equal_plain_search(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(400):
        words = rng.choices("a b é".split()[: rng.randint(1, 3)], k=rng.randint(0, 30))
        part = rng.choices("abcdef", k=rng.randint(1, 6))
        at = rng.randint(0, len(words))
        texts.append(words[:at] + (part * 8)[: rng.randint(0, 40)] + words[at:])
    docs = spark.createDataFrame([(i, rng.choice(" \t\n").join(t)) for i, t in enumerate(texts)], "i int, text string")
    for repeats, least in ((4, 6), (2, 2)):
        for row in docs.select("i", find_runs(F.col("text"), repeats, least).alias("f")).collect():
            words = texts[row.i]
            runs = plain_runs(words, repeats, least)
            assert [tuple(r) for r in row.f.runs] == runs
            assert row.f.collapsed == plain_collapse(words, runs)


def test_digests_name_the_most_repetitive_run(spark):
    rows = [(1, "x " + "a b " * 5 + "y " + "c " * 7), (2, "a b " * 4 + "z " + "c d " * 4), (3, None), (4, " \n"), (5, "no run")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("another column"))
    found = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(found[1])[1:6] == (2, 12, 7, 1, 7000)
    assert tuple(found[2])[1:6] == (2, 0, 8, 2, 4000)
    assert all(tuple(found[i])[1:6] == (0, None, None, None, None) for i in (3, 4, 5))
    assert found[3].collapsed_sha256 == found[4].collapsed_sha256 != found[5].collapsed_sha256
    assert run_digests(docs.limit(0)).collect() == []


def test_very_long_repetition(spark):
    docs = spark.range(1).select(F.repeat(F.lit("one two three "), 60_000).alias("text"))
    found = docs.select(find_runs(F.col("text")).alias("f")).first().f
    assert [tuple(r) for r in found.runs] == [(0, 180_000, 3)]
    assert found.collapsed == "one two three"
