"""Reading export CSV files and writing extracts, with awkward fields.

The rows below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from tests.builders import RAW_SCHEMA, raw_row, ts
from trendlens.operators.articles import clean_articles
from trendlens.plans import common
from trendlens.sources import  read_raw_export_csv, write_raw_export_csv


HEADER = (
    ",apiUrl,bodyText,id,isHosted,pillarId,pillarName,sectionId,sectionName,type,"
    "webPublicationDate,webTitle,webUrl,filtered_bodyText\n"
)


def write_text(content: str) -> str:
    d = tempfile.mkdtemp(prefix="trendlens-csv-")
    with open(os.path.join(d, "articles-2018050100.csv"), "w", encoding="utf-8") as f:
        f.write(content)
    return d


def test_export_csv_quotes_newlines_and_dates(spark):
    content = HEADER + (
        '1,u1,"say ""hi"", ok",a1,false,p,P,world,World news,article,2018-05-01T23:30:00Z,T1,w1,\n'
        '2,u2,"first line\nsecond line",a2,true,p,P,world,World news,article,junk,T2,w2,x\n'
        '3,u3,plain,a3,notabool,p,P,uk,UK news,article,2018-05-02,"",w3,\n'
    )
    rows = {r.id: r for r in read_raw_export_csv(spark, write_text(content)).collect()}
    assert rows["a1"].body_text == 'say "hi", ok'
    assert rows["a2"].body_text == "first line\nsecond line"
    assert rows["a3"].is_hosted is None and rows["a3"].body_text == "plain"
    assert rows["a1"].row_index == 1 and rows["a1"].source_file.endswith("articles-2018050100.csv")
    cleaned = {r.id: r for r in clean_articles(read_raw_export_csv(spark, write_text(content))).collect()}
    assert cleaned["a1"].published_date == dt.date(2018, 5, 1)
    assert cleaned["a2"].published_date is None
    assert cleaned["a1"].body_text == "say hi ok"


def test_landed_rows_round_trip_through_export_csv(spark):
    rows = [
        raw_row(1, "a", "2018-05-01T10:00:00Z", ' "quoted" | title ', "body, with comma\nand newline", "world", "f", ts(2018, 5, 1)),
        raw_row(2, "b", None, None, None, "uk", "f", ts(2018, 5, 1)),
        raw_row(3, "c", "", "", "  ", "uk", "f", ts(2018, 5, 1)),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    dest = os.path.join(tempfile.mkdtemp(prefix="trendlens-csv-"), "export")
    write_raw_export_csv(df, dest)
    back = {r.id: r for r in read_raw_export_csv(spark, dest).collect()}
    assert back["a"].web_title == ' "quoted" | title '
    assert back["a"].body_text == "body, with comma\nand newline"
    assert back["b"].body_text is None and back["b"].web_title is None
    assert back["c"].body_text == "  "
    assert back["c"].web_title == "" and back["c"].web_publication_date == ""


def landed_rows(spark) -> str:
    """A data folder of 60 landed rows with few ids and dates and with line breaks in the bodies."""
    rows = [
        raw_row(i, f"a{i % 7}", f"2018-05-{1 + i % 5:02d}T10:00:00Z", f"title {i}", f"first line {i}\nsecond line", "uk", "f", ts(2018, 5, 1))
        for i in range(60)
    ]
    data_dir = tempfile.mkdtemp(prefix="trendlens-csv-")
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(os.path.join(data_dir, "raw_articles.parquet"))
    return data_dir


def read_only_csv(folder: str) -> bytes:
    folder = folder.removeprefix("file:")
    (name,) = [name for name in os.listdir(folder) if name.endswith(".csv")]
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()
