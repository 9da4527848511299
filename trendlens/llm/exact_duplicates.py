"""Exact duplicates by distributed radix partitioning: documents split by successive bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import lower_ascii, read_table
from trendlens.sources.staging import stage

ADDED = ["keep_id", "group_size", "kept"]
#: Rows of one group of equal texts that are labelled together.
PART_ROWS = 1024


def exact_duplicates(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", first_digit: int = 256, growth: int = 4
) -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size and kept.

    Texts are equal when identical after A-Z are lower-cased; a null text
    equals an empty one. Of equal texts the row with the largest id is kept; a
    null id loses to any other, and of rows that repeat an id one is kept.
    Columns of ``docs`` named like the added ones are replaced.

    All documents start in one group. Each pass splits the open groups by
    their texts' next characters, the first most significant. A group of one
    is unique, and a group whose texts end is equal; neither is read again.
    Digits widen by ``growth``, so the passes grow with the logarithm of the
    longest text. Passes count digits before the shuffle, and join counts back
    to rows, so a group holding most rows spreads over many tasks.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c not in ADDED]).alias("doc"),
        docs[id_col].alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.lit(0).cast("long").alias("group"),
        F.coalesce(docs[text_col], F.lit("")).alias("rest"),
    )
    levels, width = [], first_digit
    while True:
        digits = rows.withColumn("digit", lower_ascii(F.substring("rest", 1, width)))
        # Written, the counts are a table of their own, so the planner may split a large group's rows in the join.
        split = stage(digits.groupBy("group", "digit").agg(F.count("*").alias("size"), F.min("row").alias("next")), "radix").df
        open_ = (F.col("size") > 1) & (F.length("digit") == width)
        level = digits.join(split, ["group", "digit"]).select(
            "doc",
            "id",
            "row",
            F.col("next").alias("group"),
            "size",
            open_.alias("open"),
            F.when(open_, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        )
        level = stage(level, "radix").df
        levels.append(level.filter("not open").select("doc", "id", "row", "group", "size", F.lit(width).alias("level")))
        rows = level.filter("open").select("doc", "id", "row", "group", "rest")
        if rows.isEmpty():
            break
        width *= growth
    done = reduce(DataFrame.union, levels)
    # The row that stays goes to every part of its group, so a large group spreads over many tasks.
    parts = F.floor(F.col("size") / PART_ROWS)
    copies = done.filter("size > 1").withColumn("part", F.pmod("row", parts + 1))
    last = (
        copies.groupBy("level", "group", "size")
        .agg(F.max(F.struct("id", "row")).alias("last"))
        .select("level", "group", "last", F.explode(F.sequence(F.lit(0).cast("long"), parts)).alias("part"))
    )
    equal = copies.join(last, ["level", "group", "part"])
    alone = done.filter("size = 1").select("doc.*", F.col("id").alias("keep_id"), F.col("size").alias("group_size"), F.lit(True).alias("kept"))
    return equal.select(
        "doc.*", F.col("last.id").alias("keep_id"), F.col("size").alias("group_size"), (F.col("row") == F.col("last.row")).alias("kept")
    ).union(alone)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one for each different text, with their own columns only."""
    return exact_duplicates(docs).filter("kept").select(*docs.columns)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays in its place, and its text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    hashed = docs.select(
        "doc_id", "text", F.sha2(lower_ascii(F.coalesce("text", F.lit(""))).cast("binary"), 256).alias("text_sha256")
    )
    found = exact_duplicates(hashed)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
