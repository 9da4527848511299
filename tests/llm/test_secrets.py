"""Secrets found by form and by entropy. All keys and passwords here are made up for the tests."""

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from trendlens.llm.secrets import find_secrets, random_windows, secrets_in_documents


def spans(spark, *texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(2)
    return [[tuple(s) for s in r.f] for r in docs.select("i", find_secrets(F.col("text")).alias("f")).orderBy("i").collect()]


def plain_windows(text, size, bits):
    """Every window's entropy counted anew; covered places joined to stretches."""
    covered = set()
    for at in range(len(text) - size + 1):
        part = text[at : at + size]
        entropy = -sum(n / size * math.log2(n / size) for n in Counter(part).values())
        if entropy >= bits and re.search("[0-9]", part) and re.search("[a-z]", part):
            covered |= set(range(at, at + size))
    places = sorted(covered)
    starts = [p for p in places if p - 1 not in covered]
    ends = [p + 1 for p in places if p + 1 not in covered]
    return list(zip(starts, ends))


def test_sliding_entropy_equals_counting_each_window():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(rng.choice(["ab1", "0123456789abcdef", string.ascii_letters + "12"]), k=rng.randint(0, 60)))
        text = text[:20] + "a" * rng.randint(0, 30) + text[20:]
        # No entropy of a window of 8 lies between 1.999 and 2.
        for bits in (1.2, 1.999, 2.4):
            assert list(random_windows(text, "0a", 8, bits)) == plain_windows(text, 8, bits)


def test_kinds_and_places(spark):
    key = "k9Qv" + "Zr4LmX8sTb2NwYc7Hd"
    found = spans(
        spark,
        'é PassWord: "abc" then api_key = "abcdef"',
        "AKIA" + "Q7RM2XW9TB4KLP6Z and AKIASHORT",
        "deadbeef" * 3 + " " + "ABC",
        f"bare {key} here",
        "internationalisation_of_long_identifiers a/b/c/2018/11/30/some-long-slug-of-a-story",
        None,
        "",
    )
    assert found[0] == [("assign", 23, 40)]
    assert found[1] == [("access", 0, 20), ("entropy", 0, 20)]
    assert found[2] == [("hex", 0, 24)]
    assert found[3] == [("entropy", 5, 5 + len(key))]
    assert found[4:] == [[], [], []]


def test_harmless_strings_are_left_alone(spark):
    digest = "9f86d081884c7d659a2feaa0c55ad015"
    found = spans(
        spark,
        "id 3f2b8c1e-9a4d-4e7b-8c6f-1d5a9e3b7f02",
        "see https://news.example/a/k9QvZr4LmX8sTb2NwYc7Hd for more",
        f"sha256: {digest}",
        "key k9QvZr4LmX8sEXAMPLE2NwYc7Hd",
        digest,
    )
    assert [[k for k, *_ in f] for f in found] == [[], [], ["hex"], [], ["hex", "entropy"]]


def plain_spans(text):
    """The forms as plain patterns; matches that are too short are dropped."""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], s, e) for s, k, e in sorted(found)]


def test_forms_equal_plain_patterns(spark):
    rng = random.Random(2)
    parts = ["token", "PASSWORD", "api_key", "secret", "=", ":", " ", '"', "'", "abc12", "AKIA", "AKIAAKIA", "XY9", "0af3", "é", "\n", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(800)]
    for text, found in zip(texts, spans(spark, *texts)):
        assert [s for s in found if s[0] != "entropy"] == plain_spans(text)


def test_long_strings_take_linear_time(spark):
    rng = random.Random(1)
    blob = "".join(rng.choices(string.ascii_letters + string.digits, k=400_000))
    found = spans(spark, blob, "AKIA" * 100_000, "token=" + "a1b2c3d4e5f6 " * 30_000)
    assert sum(end - start for _, start, end in found[0]) > 390_000
    assert len(found[2]) >= 1
