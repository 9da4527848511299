"""The article collection: loading extracts, ingesting landed files, changes.

The collection is a Parquet table partitioned by publication month
(``pub_month``). Every write goes to a new folder, never over the table being
read; readers switch to it once it is complete.

Which version of an article wins is decided the same way everywhere: among
valid landed rows of one id, the latest ``ingested_at``, then the highest
``row_index``. That is a max over a struct, an associative aggregate, so the
result does not depend on how rows are split into files, batches or
partitions, and a hot id is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import midnight_utc, month_start, utc_date
from trendlens.functions.text import MAX_BODY_CHARS, clean_title, trimmed_clean_body
from trendlens.operators.feed import with_validity
from trendlens.sources.tables import STORED_ARTICLES_SCHEMA

COLLECTION_COLUMNS = ["id", "published_date", "title", "body_text", "url", "section"]
# Month names as article ids spell them.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
PARTITION_COLUMN = "pub_month"
VERSION_COLUMNS = ["_ingested_at", "_row_index"]


def valid_versions(raw: DataFrame) -> DataFrame:
    """Valid landed rows, cleaned, with their version keys.

    ``published_date`` becomes midnight UTC of the parsed date.
    """
    return versions_of(with_validity(raw))


# Columns of ``with_validity`` output that ingesting needs.
CHECKED_COLUMNS = [
    "id", "row_index", "source_file", "ingested_at", "web_publication_date", "reason",
    "published_date", "title", "clean_body", "url", "section",
]


def versions_of(checked: DataFrame) -> DataFrame:
    """Valid rows of ``with_validity`` output as cleaned, versioned articles."""
    v = checked.filter(F.col("reason").isNull())
    return v.select(
        "id",
        midnight_utc("published_date").alias("published_date"),
        "title",
        F.col("clean_body").alias("body_text"),
        "url",
        "section",
        F.col("ingested_at").alias("_ingested_at"),
        F.col("row_index").alias("_row_index"),
    )


def winning_versions(versions: DataFrame) -> DataFrame:
    """One row per id: the latest landed version (then highest row index)."""
    rest = [c for c in COLLECTION_COLUMNS if c != "id"]
    best = versions.groupBy("id").agg(F.max(F.struct(*VERSION_COLUMNS, *rest)).alias("v"))
    return best.select("id", *[F.col(f"v.{c}").alias(c) for c in rest + VERSION_COLUMNS])


def upsert(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace rows of ``current`` by newer ``winners`` of the same id.

    ``current`` may carry version columns (rows from earlier ingests) or
    not (rows of a collection loaded some other way, which any landed
    version replaces). A winner older than the version already applied
    leaves the row alone, so replaying a batch changes nothing.
    """
    cur = current
    for c in VERSION_COLUMNS:
        if c not in cur.columns:
            cur = cur.withColumn(c, F.lit(None).cast("timestamp" if c == "_ingested_at" else "long"))
    cur = cur.select(*COLLECTION_COLUMNS, *VERSION_COLUMNS, F.lit(True).alias("_in_cur"))
    w = winners.select(*COLLECTION_COLUMNS, *VERSION_COLUMNS, F.lit(True).alias("_in_new"))
    old_version = F.struct(*[F.col(f"cur.{c}") for c in VERSION_COLUMNS])
    new_version = F.struct(*[F.col(f"new.{c}") for c in VERSION_COLUMNS])
    j = cur.alias("cur").join(w.alias("new"), "id", "full_outer")
    # A row without a version has no landed row behind it (it was loaded some
    # other way); any valid landed version replaces it.
    take_new = F.col("_in_new").isNotNull() & (
        F.col("_in_cur").isNull() | F.col("cur._ingested_at").isNull() | (new_version > old_version)
    )
    cols = [
        F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c)
        for c in COLLECTION_COLUMNS[1:] + VERSION_COLUMNS
    ]
    return j.select("id", *cols)


def load_extract(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Load cleaned incoming articles into a collection.

    ``incoming`` has the article columns plus ``ingested_at`` and
    ``row_index``; among rows of one id the latest landed wins, then the
    highest row index. Winners replace stored rows with the same id; other
    stored rows are returned unchanged. Incoming dates become midnight UTC.
    """
    versions = incoming.filter(F.col("id").isNotNull()).select(
        "id",
        midnight_utc("published_date").alias("published_date"),
        "title",
        "body_text",
        "url",
        "section",
        F.col("ingested_at").alias("_ingested_at"),
        F.col("row_index").alias("_row_index"),
    )
    winners = winning_versions(versions)
    kept = stored.select(*COLLECTION_COLUMNS).join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(winners.select(*COLLECTION_COLUMNS))


def write_collection(
    collection: DataFrame, dest: str, keep_versions: bool = True, num_files: int | None = None
) -> None:
    """Write a collection at ``dest`` partitioned by publication month.

    Rows are range-partitioned by (month, id) before the write: each task
    writes one or a few adjacent months, and a month holding a large share
    of the articles is split across several tasks instead of one.
    """
    cols = COLLECTION_COLUMNS + ([c for c in VERSION_COLUMNS if c in collection.columns] if keep_versions else [])
    out = collection.select(*cols).withColumn(PARTITION_COLUMN, month_start(utc_date("published_date")))
    n = num_files or int(out.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        out.repartitionByRange(n, PARTITION_COLUMN, "id")
        .write.mode("overwrite")
        .partitionBy(PARTITION_COLUMN)
        .parquet(dest)
    )


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """The collection written at ``path``; one without articles has no rows."""
    df = spark.read.schema(STORED_ARTICLES_SCHEMA).parquet(path)
    return df.select(*COLLECTION_COLUMNS)


def version_history(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Every version of each article with the period in which it was current.

    The stored row comes first, with no start; landed ``versions`` follow by
    landing time, of which each article has at most one (the highest row
    index). A version that changes nothing is left out.
    """
    values = COLLECTION_COLUMNS[1:]
    landed = (
        versions.groupBy("id", F.col("_ingested_at").alias("valid_from"))
        .agg(F.max(F.struct("_row_index", *values)).alias("v"))
        .select("id", "valid_from", *[f"v.{c}" for c in values])
    )
    first = stored.select("id", F.lit(None).cast("timestamp").alias("valid_from"), *values)
    in_order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    value = F.struct(*values)
    changed = (
        first.unionByName(landed)
        .withColumn("_same", value.eqNullSafe(F.lag(value).over(in_order)))
        .filter(~F.col("_same"))
    )
    return changed.select(
        "id",
        F.row_number().over(in_order).cast("int").alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        *values,
    )


def repaired_articles(stored: DataFrame) -> DataFrame:
    """Stored articles with missing dates and sections recovered and text cleaned.

    A date comes from the ``/yyyy/mon/dd/`` part of the id, a section from
    the one that most articles with the same first part of the id have.
    ``repaired`` tells whether anything changed.
    """
    months = F.array(*[F.lit(m) for m in MONTHS])
    in_id = rf"/([0-9]{{4}})/({'|'.join(MONTHS)})/([0-9]{{2}})/"
    year, month, day = (F.regexp_extract("id", in_id, i) for i in (1, 2, 3))
    date = F.concat_ws("-", year, F.lpad(F.array_position(months, month).cast("string"), 2, "0"), day).try_cast("date")
    desk = F.substring_index("id", "/", 1)
    usual = (
        stored.filter(F.col("section").isNotNull())
        .groupBy(desk.alias("_desk"), "section")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_desk")
        .agg(F.min(F.struct(-F.col("n"), "section")).alias("most"))
        .select("_desk", F.col("most.section").alias("_usual"))
    )
    mended = {
        "published_date": F.coalesce("published_date", midnight_utc(date)),
        "title": clean_title("title"),
        "body_text": F.substring(trimmed_clean_body("body_text"), 1, MAX_BODY_CHARS),
        "section": F.coalesce("section", "_usual"),
    }
    new = stored.withColumn("_desk", desk).join(usual, "_desk", "left").select(
        "id", "url", F.struct(*[F.col(c) for c in mended]).alias("old"), F.struct(*[v.alias(c) for c, v in mended.items()]).alias("new")
    )
    return new.select(
        "id", "new.published_date", "new.title", "new.body_text", "url", "new.section", (~F.col("old").eqNullSafe(F.col("new"))).alias("repaired")
    )


def change_log(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """``(id, change)`` of an ingest: insert, update, same or kept.

    ``winners`` are the winning valid versions of the landed rows. Values are
    compared null-safely and exactly.
    """
    s = stored.select(*COLLECTION_COLUMNS, F.lit(True).alias("_in_stored")).alias("s")
    w = winners.select(*COLLECTION_COLUMNS, F.lit(True).alias("_in_landed")).alias("w")
    j = s.join(w, "id", "full_outer")
    same = F.lit(True)
    for c in COLLECTION_COLUMNS[1:]:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}"))
    stored_present = F.col("_in_stored").isNotNull()
    landed_present = F.col("_in_landed").isNotNull()
    change = (
        F.when(~stored_present, F.lit("insert"))
        .when(~landed_present, F.lit("kept"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return j.select("id", change.alias("change"))
