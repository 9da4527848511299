"""Named Parquet tables and the raw export CSV.

A data folder holds one Parquet table per name (``raw_articles.parquet``,
``stored_articles.parquet``, ``topic_sets.parquet``, ``stop_words.parquet``).
The export CSV is the format the news feed delivers; its 14 columns bind by
position to a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 14 columns of a news export file, in file order, as declared by the
# feed (the first, unnamed column is the export's line number).
RAW_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("null", T.IntegerType()),
        T.StructField("apiUrl", T.StringType()),
        T.StructField("bodyText", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("isHosted", T.BooleanType()),
        T.StructField("pillarId", T.StringType()),
        T.StructField("pillarName", T.StringType()),
        T.StructField("sectionId", T.StringType()),
        T.StructField("sectionName", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("webPublicationDate", T.StringType()),
        T.StructField("webTitle", T.StringType()),
        T.StructField("webUrl", T.StringType()),
        T.StructField("filtered_bodyText", T.StringType()),
    ]
)

# Export column -> landed table column, in export order.
RAW_COLUMNS = [
    ("null", "row_index"),
    ("apiUrl", "api_url"),
    ("bodyText", "body_text"),
    ("id", "id"),
    ("isHosted", "is_hosted"),
    ("pillarId", "pillar_id"),
    ("pillarName", "pillar_name"),
    ("sectionId", "section_id"),
    ("sectionName", "section_name"),
    ("type", "content_type"),
    ("webPublicationDate", "web_publication_date"),
    ("webTitle", "web_title"),
    ("webUrl", "web_url"),
    ("filtered_bodyText", "filtered_body_text"),
]

RAW_ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField(landed, T.LongType() if landed == "row_index" else f.dataType)
        for (export, landed), f in zip(RAW_COLUMNS, RAW_EXPORT_SCHEMA.fields)
    ]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STORED_ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("published_date", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("body_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("section", T.StringType()),
    ]
)

# Largest stop list accepted; a stop list is a small fixed dictionary that is
# inlined into the plan, so anything bigger is a mistake in the input.
MAX_STOP_WORDS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stop_word_list(stop_words: DataFrame, lang: str = "english") -> list[str]:
    """The stop words of one language, in list order.

    The list is bounded (a dictionary, not data), checked against
    ``MAX_STOP_WORDS`` before it is brought to the driver.
    """
    rows = (
        stop_words.filter(F.col("lang") == lang)
        .select("word", "position")
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list for {lang!r} exceeds {MAX_STOP_WORDS} words")
    return [r.word for r in sorted(rows, key=lambda r: (r.position, r.word))]


def read_raw_export_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    escape: str = '"',
) -> DataFrame:
    """Read landed export CSV files into the landed-table layout.

    Columns bind by position to ``RAW_EXPORT_SCHEMA``. ``multi_line`` and a
    doubled-quote ``escape`` keep quoted bodies with newlines and quotes in
    one field; a bad value in one field nulls only that field. Each row gets
    the file it came from and the file's modification time as its landing
    time. ``multi_line`` files cannot be split, so many moderate files scale
    better than one huge one.
    """
    df = (
        spark.read.schema(RAW_EXPORT_SCHEMA)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An unquoted empty field is null, a quoted "" an empty string.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    landed = [F.col(f"`{export}`").alias(name) for export, name in RAW_COLUMNS]
    return df.select(
        *landed,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    ).withColumn("row_index", F.col("row_index").cast("long"))


def write_raw_export_csv(raw: DataFrame, dest: str) -> None:
    """Write landed rows back out in the export's 14-column CSV layout."""
    cols = [F.col(name).alias(export) for export, name in RAW_COLUMNS]
    (
        raw.select(*cols)
        .withColumn("null", F.col("null").cast("int"))
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(dest)
    )
