"""Balanced contiguous shards from global prefix sums of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import read_table, running_totals

SHARDS = 16


def balanced_shards(sizes: DataFrame, shards: int = SHARDS, size: str = "size", order: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    Rows are ordered by ``order``, nulls first, ties in input order. The total
    of the long column ``size``, which must be positive, is cut at equal
    targets; a row goes where its middle byte falls, so a shard differs from
    its target by at most the largest row. No rows give no shards. Columns
    named shard or slot are replaced.
    """
    rows = sizes.drop("shard", "slot", "position", "before")
    placed = running_totals(rows, size, [order], label="shards")
    total = placed.agg(F.sum(size)).first()[0] or 1
    middle = F.col("before") + F.col(size) / 2
    cut = placed.withColumn("shard", F.floor(middle / total * shards).cast("int"))
    firsts = cut.groupBy("shard").agg(F.min("position").alias("_first"))
    # One row for each shard.
    return cut.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("position") - F.col("_first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, text_col: str = "text", id_col: str = "doc_id") -> None:
    """Write the documents to ``path`` as one folder for each shard, in order of their ids."""
    sized = docs.withColumn("size", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1)
    placed = balanced_shards(sized, shards, order=id_col)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by size, with the text's CRC-32 for checks after a copy."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
