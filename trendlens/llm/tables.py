"""Shared pieces of the training-data jobs: tables, words, prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.sources.staging import stage

#: The only characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


BYTE_CHARACTERS = _byte_characters()


class KnownEntries(dict):
    """A table that works out missing entries and keeps the first ``size`` of them.

    Frequent entries come early. Making room for later ones cost more time
    than it saved on texts with many rare words.
    """

    def __init__(self, work_out: Callable[[str], bytes], size: int):
        super().__init__()
        self.work_out, self.size = work_out, size

    def __missing__(self, key: str) -> bytes:
        found = self.work_out(key)
        if len(self) < self.size:
            self[key] = found
        return found


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def running_totals(
    df: DataFrame, value: str, order: Sequence[str], groups: Sequence[str] = (), label: str = "totals"
) -> DataFrame:
    """Add ``position`` and ``before``: rows, and the sum of ``value``, ahead of each row in its group.

    Rows are dealt to ranges of (groups, order). Each range sums its own rows;
    only one total per range and group is summed across ranges, so a group
    that holds most rows still spreads over many tasks. Ties in ``order`` keep
    their input order; nulls come first and form a group of their own.
    """
    numbered = stage(df.withColumn("_row", F.monotonically_increasing_id()), label)
    ranged = numbered.df.repartitionByRange(*groups, *order, "_row").withColumn("_range", F.spark_partition_id())
    rows = stage(ranged, label).df
    numbered.drop()
    within = Window.partitionBy("_range", *groups).orderBy(*order, "_row")
    local = rows.withColumns(
        {
            "position": F.row_number().over(within).cast("long") - 1,
            "before": F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value),
        }
    )
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range", *groups).agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    offsets = totals.select(
        F.col("_range").alias("_o_range"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
    )
    same = F.col("_range") == F.col("_o_range")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return local.join(offsets, same).select(
        *df.columns,
        (F.col("position") + F.col("_rows_before")).alias("position"),
        (F.col("before") + F.col("_sum_before")).alias("before"),
    )
