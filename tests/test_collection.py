"""Loading, ingesting and rebuilding the collection: batches, restarts, replays."""

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import duck, normalise
from trendlens.operators import search
from trendlens.operators.ingest import LandingIngest, final_collection
from trendlens.plans import common


def scratch():
    return tempfile.mkdtemp(prefix="trendlens-collection-")


def test_replayed_batch_changes_nothing(spark, sf001):
    raw = common.raw_articles(spark, sf001)
    stored = common.stored_articles(spark, sf001)
    ingest = LandingIngest(spark, os.path.join(scratch(), "ingest"))
    ingest.run(raw, stored)
    before = normalise(final_collection(ingest).collect())
    assert ingest.apply_batch(raw, stored, batch_id=0) is False
    assert ingest.apply_batch(raw, stored) is True
    assert normalise(final_collection(ingest).collect()) == before


def test_quarantine_lists_every_invalid_row(spark, sf001):
    ingest = LandingIngest(spark, os.path.join(scratch(), "ingest"))
    ingest.run(common.raw_articles(spark, sf001), None, files_per_batch=40)
    got = normalise(ingest.quarantine().select("row_index", "source_file", "reason").collect())
    from trendlens.plans.feed import QUARANTINE_RAW_ROWS_SQL

    want = duck(sf001).execute(f"SELECT row_index, source_file, reason FROM ({QUARANTINE_RAW_ROWS_SQL})").fetchall()
    assert got == normalise(want)


def test_batches_rewrite_only_the_months_they_touch(spark, sf001):
    raw = common.raw_articles(spark, sf001)
    stored = common.stored_articles(spark, sf001)
    ingest = LandingIngest(spark, os.path.join(scratch(), "ingest"))
    ingest.run(raw, stored, files_per_batch=20, max_batches=1)
    after_first = ingest.month_paths()
    ingest.run(raw, stored, files_per_batch=20, max_batches=1)
    after_second = ingest.month_paths()
    changed = {m for m in after_second if after_first.get(m) != after_second[m]}
    assert 0 < len(changed) < len(after_second) / 2
