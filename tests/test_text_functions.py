"""Cleaning, dates, tokens and formatting on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlens.functions import (
    clean_body,
    clean_title,
    format_weight,
    parse_bound,
    parse_publication_date,
    remove_stop_words,
    tokenize,
)
from trendlens.functions.dates import midnight_utc, utc_date


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_clean_title_deletes_and_defaults(spark):
    assert one(spark, clean_title("s"), "Labour's £900 vote | Café") == "Labours 900 vote  Caf"
    assert one(spark, clean_title("s"), None) == "N/A"
    assert one(spark, clean_title("s"), "!!!") == ""
    assert one(spark, clean_title("s"), " padded ") == " padded "


def test_clean_body_trims_spaces_and_newlines(spark):
    assert one(spark, clean_body("s"), "  It's well-known:\ta £5 café.\n") == "Its wellknowna 5 caf"
    assert one(spark, clean_body("s"), "\n\n ?! \n") == ""
    assert one(spark, clean_body("s"), None) is None


def test_clean_body_cuts_long_bodies(spark):
    assert len(one(spark, clean_body("s"), "a" * 40000)) == 32766
    assert one(spark, clean_body("s", max_chars=5), "abc defgh") == "abc d"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2018-05-01T23:30:00Z", dt.date(2018, 5, 1)),
        ("2018-05-01T23:30:00.000Z", dt.date(2018, 5, 1)),
        ("2018-05-01T23:30:00+01:00", dt.date(2018, 5, 1)),
        ("2018-05-01", dt.date(2018, 5, 1)),
        ("01/05/2018", None),
        ("2018-13-45", None),
        ("2018-02-30", None),
        ("0000-00-00", None),
        ("TBC", None),
        ("", None),
        (None, None),
    ],
)
def test_publication_date(spark, text, expected):
    assert one(spark, parse_publication_date("s"), text) == expected


def test_tokenize_drops_empty_pieces(spark):
    assert one(spark, tokenize("s"), "A  b\nC") == ["a", "b", "c"]
    assert one(spark, tokenize("s", keep_empty=True), "A  b\nC") == ["a", "", "b", "c"]
    assert one(spark, tokenize("s"), "x\ty\rz\fw\x0bv") == ["x", "y", "z", "w", "v"]
    assert one(spark, tokenize("s"), "It's 2018, ok.") == ["it's", "2018,", "ok."]
    assert one(spark, tokenize("s"), None) is None


def test_stop_words_keep_order_and_repeats(spark):
    stops = ["the", "don't", "a"]
    words = ["the", "vote", "don't", "don’t", "vote", "a", "cup"]
    out = one(spark, remove_stop_words(F.col("s"), stops), words, "s array<string>")
    assert out == ["vote", "don’t", "vote", "cup"]
    assert one(spark, remove_stop_words(F.col("s"), stops), None, "s array<string>") is None


@pytest.mark.parametrize(
    "w,text", [(0.00015, "0.0002"), (0.0276, "0.0276"), (0.1, "0.1000"), (0.49997, "0.5000"), (0.0, "0.0000")]
)
def test_format_weight(spark, w, text):
    assert one(spark, format_weight("s"), w, "s double") == text


def test_utc_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2018, 5, 1, 2, 0, tzinfo=dt.timezone.utc)
        assert one(spark, utc_date("s"), ts, "s timestamp") == dt.date(2018, 5, 1)
        mid = one(spark, midnight_utc("s"), dt.date(2018, 5, 1), "s date")
        assert mid.astimezone(dt.timezone.utc) == dt.datetime(2018, 5, 1, tzinfo=dt.timezone.utc)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_bound_fails_loudly():
    assert parse_bound("2018-05-01") == dt.date(2018, 5, 1)
    with pytest.raises(ValueError):
        parse_bound("2018-5-1x")
    with pytest.raises(ValueError):
        parse_bound("01/05/2018")
