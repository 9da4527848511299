"""Collections under a name, and the run from export files to their trends."""

import datetime as dt
import uuid

import pytest

from tests.builders import RAW_SCHEMA, STORED_SCHEMA, raw_row, stop_word_rows, ts, write_folder
from tests.conftest import duck, normalise
from trendlens.plans import common, topics
from trendlens.session import new_work_dir
from trendlens.sources.catalog import named_collection
from trendlens.sources.tables import write_raw_export_csv

INCOMING = "id string, published_date date, title string, body_text string, url string, section string, ingested_at timestamp, row_index long"


def new_name():
    return f"articles_{uuid.uuid4().hex}"


def article(id, title, row_index, day=dt.date(2018, 5, 1)):
    return (id, day, title, "some words", None, "News", None, row_index)


def test_whole_run_equals_trends_of_the_same_articles_stored(spark, sf001):
    export = new_work_dir(spark, "export")
    write_raw_export_csv(common.raw_articles(spark, sf001), export)
    name = new_name()
    found = topics.trends_from_export(spark, sf001, export, name).drop("weights").collect()

    articles = duck(sf001).execute(r"""
        SELECT id, CAST(CAST(left(web_publication_date, 10) AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS published_date,
               coalesce(regexp_replace(web_title, '[^a-zA-Z0-9 \n]', '', 'g'), 'N/A') AS title,
               left(trim(regexp_replace(body_text, '[^a-zA-Z0-9 \n]', '', 'g'), ' ' || chr(10)), 32766) AS body_text,
               web_url AS url, section_name AS section
        FROM raw_articles
        WHERE id IS NOT NULL AND regexp_matches(body_text, '[a-zA-Z0-9]')
          AND year(try_cast(left(web_publication_date, 10) AS DATE)) = 2018 AND web_publication_date LIKE '____-__-__%'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_index DESC) = 1""").fetchall()
    assert normalise(named_collection(spark, name).collect()) == normalise(articles)

    folder = write_folder(spark, {"stored_articles": (articles, STORED_SCHEMA)})
    common.read_table(spark, sf001, "stop_words").write.parquet(f"{folder}/stop_words.parquet")
    stored = topics.find_trends(spark, folder, "2018-05-01", "2018-06-01", 5, 8, 6).drop("weights").collect()
    assert {r.topic for r in found} == {1, 2, 3, 4, 5}
    assert normalise(found) == normalise(stored)


def test_a_window_without_shared_words_is_refused(spark):
    export = new_work_dir(spark, "export")
    rows = [raw_row(i, f"a{i}", "2018-05-02", 'Odd, "title"', f"word{i}", "news", "f", ts(2018, 5, 3)) for i in range(3)]
    write_raw_export_csv(spark.createDataFrame(rows, RAW_SCHEMA), export)
    folder = write_folder(spark, {"stop_words": stop_word_rows()})
    with pytest.raises(ValueError, match="no term"):
        topics.trends_from_export(spark, folder, export, new_name())
