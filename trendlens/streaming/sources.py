"""Streaming sources of landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.tables import RAW_ARTICLES_SCHEMA


def landed_rows(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed raw rows from Parquet files arriving under ``landing_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch. A landed file is read whole within one micro-batch.
    """
    reader = spark.readStream.schema(RAW_ARTICLES_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)
