"""Article records: cleaning raw export rows, conforming stored rows, windows.

Every step is a column expression or a filter, so Catalyst pushes date and
null filters into the Parquet scan and prunes unused columns (the raw feed
has 16 columns; jobs read the handful they need).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.dates import parse_bound, parse_window, utc_date, utc_day_start
from trendlens.functions.text import (
    CLEAN_PATTERN,
    MAX_BODY_CHARS,
    clean_title,
    parse_publication_date,
    trimmed_clean_body,
)

ARTICLE_COLUMNS = ["id", "published_date", "title", "body_text", "url", "section"]


def with_cleaned_fields(
    raw: DataFrame,
    pattern: str = CLEAN_PATTERN,
    max_chars: int = MAX_BODY_CHARS,
) -> DataFrame:
    """Add the cleaned article fields to landed rows, keeping raw columns.

    Adds ``published_date`` (date or null), ``title``, ``clean_body`` (cut to
    ``max_chars``), ``clean_len_uncut`` (length before the cut) and
    ``url``/``section``. Rows are not filtered.
    """
    trimmed = trimmed_clean_body("body_text", pattern)
    return (
        raw
        .withColumn("_trimmed", trimmed)
        .withColumn("published_date", parse_publication_date("web_publication_date"))
        .withColumn("title", clean_title("web_title", pattern))
        .withColumn("clean_body", F.substring("_trimmed", 1, max_chars))
        .withColumn("clean_len_uncut", F.length("_trimmed"))
        .withColumn("url", F.col("web_url"))
        .withColumn("section", F.col("section_name"))
        .drop("_trimmed")
    )


def has_body(c: str | Column = "clean_body") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "")


# With the default cleaner a body survives cleaning and trimming exactly when
# it holds an ASCII letter or digit: everything else is deleted or trimmed.
_SURVIVING_CHAR = "[a-zA-Z0-9]"


def body_survives_cleaning(raw_body: str | Column = "body_text", pattern: str = CLEAN_PATTERN) -> Column:
    """Whether the cleaned, trimmed body is non-empty, tested on the raw body.

    Filters are pushed below the projection that cleans, so testing the
    cleaned body would run the cleaning regex twice per row; a search for one
    surviving character is equivalent and cheap.
    """
    col = F.col(raw_body) if isinstance(raw_body, str) else raw_body
    if pattern == CLEAN_PATTERN:
        return col.isNotNull() & col.rlike(_SURVIVING_CHAR)
    return has_body(F.substring(trimmed_clean_body(col, pattern), 1, MAX_BODY_CHARS))


def clean_articles(
    raw: DataFrame,
    pattern: str = CLEAN_PATTERN,
    max_chars: int = MAX_BODY_CHARS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Landed export rows to article records, dropping empty cleaned bodies.

    Repeated rows and ids stay. ``keep`` names extra raw columns to carry
    along (for example ``ingested_at`` and ``row_index`` when versions of an
    id must be compared later).
    """
    cleaned = with_cleaned_fields(raw.filter(body_survives_cleaning("body_text", pattern)), pattern, max_chars)
    return cleaned.select(
        "id",
        "published_date",
        "title",
        F.col("clean_body").alias("body_text"),
        "url",
        "section",
        *keep,
    )


def conform_articles(stored: DataFrame) -> DataFrame:
    """Stored collection rows to typed articles with UTC calendar dates.

    Rows whose timestamp is null cannot be conformed and are dropped; every
    other field is copied unchanged.
    """
    return stored.filter(F.col("published_date").isNotNull()).select(
        "id",
        utc_date("published_date").alias("published_date"),
        "title",
        "body_text",
        "url",
        "section",
    )


def stored_in_window(stored: DataFrame, start, end, end_inclusive: bool = False) -> DataFrame:
    """Stored rows whose UTC date lies in the window, filtered on the raw timestamp.

    Comparing the stored timestamp with midnight-UTC literals is exactly the
    date condition and, unlike a derived date, reaches the Parquet scan as a
    pushed filter.
    """
    s, e = _closed(start, end) if end_inclusive else parse_window(start, end)
    upper = e + dt.timedelta(days=1) if end_inclusive else e
    ts = F.col("published_date")
    return stored.filter((ts >= F.lit(utc_day_start(s))) & (ts < F.lit(utc_day_start(upper))))


def _closed(start, end) -> tuple[dt.date, dt.date]:
    s, e = parse_bound(start), parse_bound(end)
    if e < s:
        raise ValueError(f"window start {s} must not be after its end {e}")
    return s, e


def date_window(df: DataFrame, start, end, col: str = "published_date") -> DataFrame:
    """Half-open window ``start <= date < end``; null dates fall out."""
    s, e = parse_window(start, end)
    c = F.col(col)
    return df.filter((c >= F.lit(s)) & (c < F.lit(e)))


def search_window(df: DataFrame, start, end, col: str = "published_date") -> DataFrame:
    """Closed window ``start <= date <= end``, as topic searches use."""
    s, e = _closed(start, end)
    return df.filter(F.col(col).between(F.lit(s), F.lit(e)))


def newest_first(df: DataFrame, col: str = "published_date") -> DataFrame:
    """Global sort by date, newest first, ties by id and then content for a stable order."""
    return df.orderBy(F.col(col).desc_nulls_last(), F.col("id").asc_nulls_last(), F.xxhash64(*df.columns))


def section_counts(articles: DataFrame) -> DataFrame:
    """Articles per section; a null section is its own group."""
    return articles.groupBy("section").agg(F.count(F.lit(1)).alias("n_articles"))


def monthly_article_counts(articles: DataFrame) -> DataFrame:
    """Articles and body characters per (month, section)."""
    return articles.groupBy(
        F.trunc("published_date", "month").alias("month"), "section"
    ).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.coalesce(F.sum(F.length("body_text")), F.lit(0)).cast("long").alias("n_chars"),
    )


def body_length_profile(raw: DataFrame, max_chars: int = MAX_BODY_CHARS) -> DataFrame:
    """Per raw section, the length profile of cleaned bodies and cut count."""
    cleaned = with_cleaned_fields(raw.filter(body_survives_cleaning()), max_chars=max_chars)
    return cleaned.groupBy("section_id").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg(F.length("clean_body")).alias("avg_chars"),
        F.max(F.length("clean_body")).cast("long").alias("max_chars"),
        F.count_if(F.col("clean_len_uncut") > max_chars).alias("n_cut"),
    )


def window_counts(conformed: DataFrame, windows: DataFrame) -> DataFrame:
    """For each (start_date, end_date), articles in the half-open model window,
    the closed search window and the whole collection.

    The collection is first reduced to one row per day, so the range join
    against the windows touches days, not articles.
    """
    daily = conformed.groupBy(F.col("published_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = conformed.select(F.count(F.lit(1)).alias("n_collection"))
    w = windows.select("start_date", "end_date").distinct()
    joined = w.join(
        daily,
        (daily.day >= w.start_date) & (daily.day <= w.end_date),
        "left",
    )
    counts = joined.groupBy("start_date", "end_date").agg(
        F.coalesce(F.sum(F.when(F.col("day") < F.col("end_date"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("n_window"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_search"),
    )
    return counts.withColumn("n_collection", total.scalar())
