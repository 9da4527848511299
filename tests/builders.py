"""Small tables made up for the tests, written as a data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from trendlens.sources.tables import RAW_ARTICLES_SCHEMA, STORED_ARTICLES_SCHEMA

UTC = dt.timezone.utc

TOPIC_SETS_SCHEMA = (
    "set_id long, topic int, start_date date, end_date date, words array<string>, weights array<double>"
)


def ts(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=UTC)


def mini_corpus():
    """Seven stored articles; a1 and a3 each hold one double space."""
    bodies = [
        ("a1", ts(2018, 5, 1), "brexit vote  trade deal"),
        ("a2", ts(2018, 5, 10), "the brexit trade talks brexit"),
        ("a3", ts(2018, 5, 20), "rugby cup  final"),
        ("a4", ts(2018, 5, 31), "rugby cup players vote"),
        ("a5", ts(2018, 5, 15), "zebra"),
        ("a6", ts(2018, 6, 1), "rugby rugby tour"),
        ("a7", ts(2018, 4, 30), "brexit cup"),
    ]
    return [(i, d, f"title {i}", b, f"https://news.example/{i}", "Sport" if "rugby" in b else "Politics") for i, d, b in bodies]


def write_folder(spark, tables: dict, root: str | None = None) -> str:
    """Write ``{name: (rows, schema)}`` as ``<root>/<name>.parquet`` files."""
    root = root or tempfile.mkdtemp(prefix="trendlens-data-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def stop_word_rows(words=("the", "a", "of", "don't")):
    return [(w, "english", i + 1) for i, w in enumerate(words)], "word string, lang string, position int"


def raw_row(row_index, id, date, title, body, section_id, source_file, ingested_at, content_type="article"):
    """One landed export row with the unused columns filled in."""
    return (
        row_index, f"https://api.example/{id}", body, id, False, "pillar/news", "News", section_id,
        section_id.title() if section_id else None, content_type, date, title,
        f"https://news.example/{id}", None, source_file, ingested_at,
    )


RAW_SCHEMA = RAW_ARTICLES_SCHEMA
STORED_SCHEMA = STORED_ARTICLES_SCHEMA
