"""Streaming jobs over landing files made up for the tests."""

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
import pytest

from tests.builders import RAW_SCHEMA, TOPIC_SETS_SCHEMA, raw_row, ts
from trendlens.streaming import alerts
from trendlens.streaming.snapshots import SnapshotTable
from trendlens.streaming.sources import landed_rows

STOPS = ["the", "a"]


def land(spark, folder, name, rows, order):
    """Write ``rows`` as one landing file ``<name>.parquet`` in ``folder``."""
    staging = tempfile.mkdtemp(prefix="trendlens-staging-")
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    shutil.copyfile(os.path.join(staging, part), target)
    t = 1_600_000_000 + order * 100
    os.utime(target, (t, t))


FILE_1 = [
    raw_row(1, "x", "2018-05-01T10:00:00Z", "X one", "the rugby cup", "sport", "f1", ts(2018, 5, 1, 12)),
    raw_row(2, "y", "2018-05-01T10:00:00Z", "Y", "brexit vote", "politics", "f1", ts(2018, 5, 1, 12)),
    raw_row(3, None, "2018-05-01", "no id", "text", "politics", "f1", ts(2018, 5, 1, 12)),
    raw_row(4, "z", "TBC", "bad date", "text", "politics", "f1", ts(2018, 5, 1, 12)),
    raw_row(5, "old", "2018-01-02", "late", "late words", "world", "f1", ts(2018, 5, 1, 12)),
]
FILE_2 = [
    # A revision of x: new section, new day, new words.
    raw_row(6, "x", "2018-05-03T10:00:00Z", "X two", "rugby final", "world", "f2", ts(2018, 5, 3, 9)),
    raw_row(6, "x", "2018-05-03T10:00:00Z", "X two", "rugby final", "world", "f2", ts(2018, 5, 3, 9)),
    raw_row(7, "e", "2018-05-03", "empty", " !!! ", "world", "f2", ts(2018, 5, 3, 9)),
]
FILE_3 = [
    # An older version of y lands late: it must not win.
    raw_row(8, "y", "2018-04-01", "Y old", "older text", "politics", "f3", ts(2018, 4, 2, 9)),
]


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="trendlens-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    return base, landing


def run_counts(spark, base, landing, query_fn, *extra):
    table = SnapshotTable(spark, os.path.join(base, "counts"), ["published_date", "item"])
    q = query_fn(landed_rows(spark, landing, 1), *extra, table, os.path.join(base, "cp"), available_now=True)
    q.awaitTermination()
    return table


def test_alerts_are_raised_once_for_the_first_version(spark, folders):
    base, landing = folders
    day = dt.date(2018, 1, 1)
    saved = [
        (1, 1, day, day, ["rugby", "cup", "rugby", "", "never"], [1.0] * 5),
        (1, 2, day, day, ["brexit", "deal", "tariff"], [1.0] * 3),
        (1, 3, day, day, ["", None], [1.0] * 2),
        (2, 1, day, day, ["brexit", "deal"], [1.0] * 2),
    ]
    topics = spark.createDataFrame(saved, TOPIC_SETS_SCHEMA)
    folder, checkpoint = os.path.join(base, "alerts"), os.path.join(base, "cp")

    def raised():
        query = alerts.topic_alert_query(landed_rows(spark, landing, 1), topics, folder, checkpoint, available_now=True)
        query.awaitTermination()
        return sorted(map(tuple, alerts.read_alerts(spark, folder).collect()))

    assert raised() == []
    land(spark, landing, "f1", FILE_1, 1)
    first = [(1, 1, "x", dt.datetime(2018, 5, 1, 12), dt.date(2018, 5, 1)), (2, 1, "y", dt.datetime(2018, 5, 1, 12), dt.date(2018, 5, 1))]
    assert raised() == first
    # Later versions, one on the topic and one no longer, raise nothing.
    again = raw_row(9, "y", "2018-05-09", "Y", "brexit deal", "politics", "f4", ts(2018, 5, 9))
    land(spark, landing, "f2", FILE_2 + [again], 2)
    third = first + [(1, 2, "y", dt.datetime(2018, 5, 9), dt.date(2018, 5, 9))]
    assert raised() == sorted(third)
    # A stop before the last micro-batch was committed: it runs again and repeats no alert.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    os.remove(os.path.join(commits, f".{last}.crc"))
    assert raised() == sorted(third)
    assert spark.read.parquet(folder).count() == 3
