"""Incremental, restartable ingest of landed export files into a collection.

The collection is kept by publication month. State lives in one folder:

    <root>/months/<batch>-<tag>/pub_month=<m>/   month folders written by a batch
    <root>/quarantine/<batch>-<tag>/              invalid rows of a batch, with reason
    <root>/_manifest/                             (batch, tag, month, folder) rows
    <root>/_commits/                              (batch, tag, landing file) rows

A batch takes the next landing files in ``ingested_at`` order, validates and
cleans their rows once, and finds the months it touches: the months of its
winning versions and the current months of the ids it replaces. Only those
months are read, merged and written again, so the cost of a batch follows
the months it changes, not the size of the collection. Every other month
keeps pointing at the folder an earlier batch wrote.

Appending the batch's rows to ``_commits`` is the commit. Readers and
restarts only follow manifest rows of committed (batch, tag) pairs, so a
stop at any point loses nothing and repeats nothing, and the old collection
stays readable until the new months are complete. A batch reads its input
months from storage, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.dates import month_start, utc_date
from trendlens.operators.collection import (
    CHECKED_COLUMNS,
    COLLECTION_COLUMNS,
    PARTITION_COLUMN,
    VERSION_COLUMNS,
    upsert,
    versions_of,
    winning_versions,
    write_collection,
)
from trendlens.operators.feed import quarantined, with_validity
from trendlens.sources.staging import read_if_written

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("quarantine", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField(PARTITION_COLUMN, T.DateType()),
        T.StructField("path", T.StringType()),
    ]
)

VERSIONED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("published_date", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("body_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_row_index", T.LongType()),
    ]
)

_NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _month_of(c: str = "published_date"):
    return month_start(utc_date(c))


class LandingIngest:
    """Ingest state of one collection rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"
        self.manifest_path = f"{self.root}/_manifest"

    # -- reading state -------------------------------------------------
    def commits(self) -> DataFrame:
        return read_if_written(self.spark, self.commits_path, COMMIT_SCHEMA)

    def last_batch(self) -> int | None:
        """Id of the latest committed batch, or ``None``."""
        row = self.commits().agg(F.max("batch_id").alias("b")).first()
        return row.b if row else None

    def month_paths(self, months: list | None = None) -> dict:
        """``{month: folder}`` of the committed collection (bounded by months).

        ``months`` restricts the answer to those months.
        """
        committed = self.commits().select("batch_id", "tag").distinct()
        manifest = read_if_written(self.spark, self.manifest_path, MANIFEST_SCHEMA).join(committed, ["batch_id", "tag"])
        latest = manifest.groupBy(PARTITION_COLUMN).agg(F.max(F.struct("batch_id", "path")).alias("v"))
        out = {r[PARTITION_COLUMN]: r.v.path for r in latest.collect()}
        if months is not None:
            wanted = set(months)
            out = {m: p for m, p in out.items() if m in wanted}
        return {m: p for m, p in out.items() if p is not None}

    def _read_months(self, paths: list[str], with_versions: bool) -> DataFrame:
        if not paths:
            df = self.spark.createDataFrame([], VERSIONED_SCHEMA)
        else:
            df = self.spark.read.schema(VERSIONED_SCHEMA).parquet(*paths)
        cols = COLLECTION_COLUMNS + (VERSION_COLUMNS if with_versions else [])
        return df.select(*cols)

    def collection(self, with_versions: bool = False) -> DataFrame | None:
        """The committed collection, or ``None`` before the first commit."""
        if self.last_batch() is None:
            return None
        return self._read_months(sorted(self.month_paths().values()), with_versions)

    def quarantine(self) -> DataFrame | None:
        paths = [r.quarantine for r in self.commits().select("quarantine").distinct().collect() if r.quarantine]
        return self.spark.read.parquet(*paths) if paths else None

    # -- running -------------------------------------------------------
    def pending_files(self, raw: DataFrame) -> DataFrame:
        """``(source_file, ingested_at)`` of the landing files not yet committed."""
        files = raw.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at"))
        done = self.commits().filter(F.col("source_file").isNotNull()).select("source_file")
        return files.filter(F.col("source_file").isNotNull()).join(done, "source_file", "left_anti")

    def run(
        self,
        raw: DataFrame,
        base: DataFrame | None = None,
        files_per_batch: int | None = None,
        max_batches: int | None = None,
    ) -> int:
        """Ingest pending files; returns the number of batches committed.

        ``base`` is the collection to start from when nothing is committed
        yet (``None`` starts empty). ``files_per_batch`` bounds a batch, which
        takes the oldest pending files; ``max_batches`` stops early (a later
        run resumes). The names of the files stay in tables throughout.
        """
        batches = 0
        while max_batches is None or batches < max_batches:
            pending = self.pending_files(raw)
            if pending.isEmpty():
                break
            if files_per_batch:
                pending = pending.orderBy("ingested_at", "source_file").limit(files_per_batch)
            whole = files_per_batch is None and self.last_batch() is None
            self.apply_batch(raw if whole else raw.join(pending, "source_file", "left_semi"), base)
            batches += 1
        return batches

    def apply_batch(self, rows: DataFrame, base: DataFrame | None = None, batch_id: int | None = None) -> bool:
        """Merge landed ``rows`` into the collection as one committed batch.

        ``batch_id`` defaults to the next id; a batch id already committed
        (a replay after a restart) is skipped. Returns whether it committed.
        """
        last = self.last_batch()
        if batch_id is None:
            batch_id = 0 if last is None else last + 1
        elif last is not None and batch_id <= last:
            return False
        tag = uuid.uuid4().hex[:8]
        # Validate and clean once; quarantine, merge and commit all read it.
        checked = with_validity(rows).select(*CHECKED_COLUMNS).persist()
        winners = winning_versions(versions_of(checked)).persist()
        quarantine = f"{self.root}/quarantine/{batch_id:08d}-{tag}"
        quarantined(checked).write.mode("overwrite").parquet(quarantine)
        folder = f"{self.root}/months/{batch_id:08d}-{tag}"

        if last is None:
            # First batch: merge into the starting collection and lay all of
            # it out by month.
            start = base.select(*COLLECTION_COLUMNS) if base is not None else self._read_months([], False)
            write_collection(upsert(start, winners), folder)
            written = self._written_months(folder)
            self._append_manifest(batch_id, tag, {m: self._month_folder(folder, m) for m in written})
        else:
            # Months touched: those of the winners and the current months of
            # the ids they may replace (an id scan of the collection, no
            # bodies). Only those months are read, merged and written.
            current_paths = self.month_paths()
            current_ids = self._read_months(sorted(current_paths.values()), False).select("id", "published_date")
            old_months = current_ids.join(winners.select("id"), "id", "left_semi").select(_month_of().alias("m"))
            new_months = winners.select(_month_of().alias("m"))
            affected = [r.m for r in old_months.union(new_months).distinct().collect()]
            if affected:
                wanted = set(affected)
                before = self._read_months(sorted({p for m, p in current_paths.items() if m in wanted}), True)
                write_collection(upsert(before, winners), folder)
                written = self._written_months(folder)
                self._append_manifest(
                    batch_id, tag, {m: (self._month_folder(folder, m) if m in written else None) for m in affected}
                )
        files = checked.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at"))
        self._append_commit(files, batch_id, tag, quarantine)
        winners.unpersist()
        checked.unpersist()
        return True

    # -- writing state -------------------------------------------------
    def _written_months(self, folder: str) -> set:
        try:
            df = self.spark.read.parquet(folder)
        except Exception as exc:  # an empty merge writes no month folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return set()
            raise
        if PARTITION_COLUMN not in df.columns:
            return set()
        return {r[0] for r in df.select(PARTITION_COLUMN).distinct().collect()}

    @staticmethod
    def _month_folder(folder: str, month: dt.date | None) -> str:
        value = month.isoformat() if month is not None else _NULL_MONTH
        return f"{folder}/{PARTITION_COLUMN}={value}"

    def _append_manifest(self, batch_id: int, tag: str, paths: dict) -> None:
        rows = [(batch_id, tag, m, p) for m, p in paths.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def _append_commit(self, files: DataFrame, batch_id: int, tag: str, quarantine: str | None) -> None:
        commit = files.select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(tag).alias("tag"),
            "source_file",
            "ingested_at",
            F.lit(quarantine).cast("string").alias("quarantine"),
        )
        # An empty batch still records its id, so a replay is recognised.
        marker = self.spark.createDataFrame([(batch_id, tag, None, None, quarantine)], COMMIT_SCHEMA)
        commit.unionByName(marker).coalesce(1).write.mode("append").parquet(self.commits_path)


def final_collection(ingest: LandingIngest, base: DataFrame | None = None) -> DataFrame:
    """The committed collection without version columns.

    Before anything is committed it is ``base`` (or empty).
    """
    df = ingest.collection()
    if df is None:
        df = base if base is not None else ingest._read_months([], False)
    return df.select(*COLLECTION_COLUMNS)


__all__ = ["LandingIngest", "final_collection", "VERSION_COLUMNS"]
