"""A keyed result table maintained by micro-batches.

``merge(updates, batch_id)`` replaces the rows of the updated keys. The table
is laid out by the month of a date key: a merge reads and rewrites only the
months that hold updated keys, writes them to new folders, records them in a
manifest and then appends ``batch_id`` to the commit log. Readers follow the
latest committed folder of each month, so the table stays readable while it
changes, and a replayed batch (same id, after a restart) is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.sources.staging import read_if_written

_COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])
_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("path", T.StringType()),
    ]
)
_MONTH = "_month"
_NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


class SnapshotTable:
    """Keyed table under ``root``, laid out by the month of ``date_key``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], date_key: str = "published_date"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.date_key = date_key
        self.commits_path = f"{self.root}/_commits"
        self.manifest_path = f"{self.root}/_manifest"

    def last_batch(self) -> int | None:
        row = read_if_written(self.spark, self.commits_path, _COMMIT_SCHEMA).agg(F.max("batch_id").alias("b")).first()
        return row.b if row else None

    def month_paths(self) -> dict:
        """``{month: folder}`` of the committed table (bounded by months)."""
        committed = read_if_written(self.spark, self.commits_path, _COMMIT_SCHEMA).distinct()
        manifest = read_if_written(self.spark, self.manifest_path, _MANIFEST_SCHEMA).join(committed, "batch_id")
        latest = manifest.groupBy("month").agg(F.max(F.struct("batch_id", "path")).alias("v"))
        return {r.month: r.v.path for r in latest.collect()}

    def read(self) -> DataFrame | None:
        paths = sorted(self.month_paths().values())
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        last = self.last_batch()
        if last is not None and batch_id <= last:
            return
        updates = updates.withColumn(_MONTH, F.trunc(self.date_key, "month")).persist()
        months = [r[0] for r in updates.select(_MONTH).distinct().collect()]
        if months:
            current = self.month_paths()
            touched = sorted({p for m, p in current.items() if m in set(months)})
            fresh = updates
            if touched:
                before = self.spark.read.parquet(*touched).withColumn(_MONTH, F.trunc(self.date_key, "month"))
                kept = before.join(updates.select(*self.keys), self.keys, "left_anti")
                fresh = kept.unionByName(updates)
            folder = f"{self.root}/v{batch_id:010d}"
            fresh.write.mode("overwrite").partitionBy(_MONTH).parquet(folder)
            rows = [(batch_id, m, self._month_folder(folder, m)) for m in months]
            self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.manifest_path
            )
        self.spark.createDataFrame([(batch_id,)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )
        updates.unpersist()

    @staticmethod
    def _month_folder(folder: str, month: dt.date | None) -> str:
        return f"{folder}/{_MONTH}={month.isoformat() if month is not None else _NULL_MONTH}"
