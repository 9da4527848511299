"""Quality of the landed raw feed: validity, versions, repeats, lateness.

Landed rows are never deduplicated by the feed; the jobs here report on it.
Rows equal in ``row_index`` are copies of one export line, so exact repeats
are found by grouping on that key rather than on all sixteen columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.dates import utc_date
from trendlens.operators.articles import body_survives_cleaning, with_cleaned_fields

VERSION_ORDER = ["ingested_at", "row_index"]


def with_validity(raw: DataFrame) -> DataFrame:
    """Add the cleaned fields and ``reason``: the first failed check or null.

    Checks in order: ``null_id``, ``bad_date`` (date text not parseable),
    ``empty_body`` (cleaned body null or empty).
    """
    cleaned = with_cleaned_fields(raw)
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("published_date").isNull(), F.lit("bad_date"))
        .when(~body_survives_cleaning("body_text"), F.lit("empty_body"))
    )
    return cleaned.withColumn("reason", reason)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every landed row that cannot enter the collection, with its reason."""
    return quarantined(with_validity(raw))


def quarantined(checked: DataFrame) -> DataFrame:
    """The failing rows of ``with_validity`` output, as quarantine records."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "row_index",
        "source_file",
        "ingested_at",
        "id",
        F.col("web_publication_date").alias("raw_date"),
        "reason",
    )


def latest_versions(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null id: the latest landed, then highest ``row_index``.

    A max over a struct led by the version keys: a hash aggregate with
    map-side partial results, so an id landed millions of times is reduced
    in every input task before anything is shuffled.
    """
    rest = [c for c in columns if c not in ("id", *VERSION_ORDER)]
    best = (
        raw.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("v"))
    )
    return best.select("id", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER + rest])


def landing_file_summary(raw: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landed file: rows, ids, repeats and defect counts."""
    v = with_validity(raw)
    delay = F.datediff(utc_date("ingested_at"), F.col("published_date"))
    return v.groupBy("source_file").agg(
        F.max("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        (F.count(F.lit(1)) - F.count_distinct("row_index")).alias("n_repeated"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
        F.count_if(F.col("published_date").isNull()).alias("n_bad_date"),
        F.count_if(~body_survives_cleaning("body_text")).alias("n_empty_body"),
        F.count_if(F.col("published_date").isNotNull() & (delay > late_days)).alias("n_late"),
    )


def late_rows(raw: DataFrame, days: int = 7) -> DataFrame:
    """Rows that landed more than ``days`` calendar days after publication."""
    dated = raw.select(
        "row_index",
        "id",
        "section_id",
        F.try_to_date(F.substring("web_publication_date", 1, 10), "yyyy-MM-dd").alias("published_date"),
        "ingested_at",
    )
    delay = F.datediff(utc_date("ingested_at"), F.col("published_date")).cast("int")
    return dated.withColumn("delay_days", delay).filter(
        F.col("published_date").isNotNull() & (F.col("delay_days") > days)
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Export lines that landed more than once unchanged."""
    return (
        raw.groupBy("row_index")
        .agg(
            F.first("id").alias("id"),
            F.count(F.lit(1)).alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("copies") > 1)
        .select("row_index", "id", "copies", "first_ingested_at", "last_ingested_at")
    )


def revised_articles(raw: DataFrame) -> DataFrame:
    """Ids whose (title, body) changed between landed versions.

    Distinct versions are counted with nulls equal to nulls; the inner
    distinct runs as a partial aggregate, so repeated identical deliveries
    collapse before the shuffle.
    """
    versions = (
        raw.filter(F.col("id").isNotNull())
        .groupBy("id", "web_title", "body_text")
        .agg(F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"))
    )
    return (
        versions.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("first_at").alias("first_ingested_at"),
            F.max("last_at").alias("last_ingested_at"),
            (F.count_distinct(F.struct("web_title")) > 1).alias("title_changed"),
            (F.count_distinct(F.struct("body_text")) > 1).alias("body_changed"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def section_label_conflicts(raw: DataFrame) -> DataFrame:
    """Per section key: distinct display names and pillars, and conflicts."""
    pillar = F.when(
        F.col("pillar_id").isNotNull() & F.col("pillar_name").isNotNull(),
        F.struct("pillar_id", "pillar_name"),
    )
    return (
        raw.groupBy("section_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("section_name").alias("n_names"),
            F.count_distinct(pillar).alias("n_pillars"),
            F.count_if(F.col("section_name").isNull()).alias("n_null_name"),
            F.count_if(F.col("pillar_id").isNull()).alias("n_null_pillar"),
        )
        .withColumn("conflict", (F.col("n_names") > 1) | (F.col("n_pillars") > 1))
    )


def approx_distinct_articles(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (section key, landing month): exact rows and estimated distinct ids."""
    return raw.groupBy(
        "section_id", F.trunc(utc_date("ingested_at"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"),
    )
