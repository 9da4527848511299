"""Article collections kept under a name in the session's catalog.

A collection is a table over a folder of Parquet files, sorted by publication
date so that a scan of a date range skips the files outside it. Loading writes
a new folder and then points the table to it: readers see the collection
before or after a load, never in between. Earlier folders are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.collection import COLLECTION_COLUMNS, load_extract
from trendlens.session import new_work_dir
from trendlens.sources.tables import STORED_ARTICLES_SCHEMA


def named_collection(spark: SparkSession, name: str) -> DataFrame:
    """The articles of the collection ``name``, in the layout of the stored articles."""
    return spark.table(name).select(*COLLECTION_COLUMNS)


def load_named_collection(spark: SparkSession, name: str, incoming: DataFrame, folder: str | None = None) -> DataFrame:
    """Load ``incoming`` articles into the collection ``name``, which is made if it doesn't exist.

    ``incoming`` has the article columns with calendar dates, and
    ``ingested_at`` and ``row_index`` to tell which row of an id is the
    latest. Rows without an id are left out; rows of the collection with other
    ids stay as they are. ``folder`` must be new; by default it lies in the
    shared folder.
    """
    exists = spark.catalog.tableExists(name)
    current = named_collection(spark, name) if exists else spark.createDataFrame([], STORED_ARTICLES_SCHEMA)
    folder = folder or new_work_dir(spark, "collection")
    loaded = load_extract(current, incoming).select(*COLLECTION_COLUMNS)
    loaded.repartitionByRange("published_date", "id").sortWithinPartitions("published_date").write.parquet(folder)
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(folder)}")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=STORED_ARTICLES_SCHEMA)
    return named_collection(spark, name)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
