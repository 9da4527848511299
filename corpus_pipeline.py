"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns what it keeps. Stages are
written as Parquet in the shared folder and read again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm.bpe import encode_documents
from trendlens.llm.exact_duplicates import drop_exact_duplicates
from trendlens.llm.mixing import mix_sources
from trendlens.llm.near_duplicates import drop_near_duplicates
from trendlens.llm.quality_rules import keep_good_documents
from trendlens.llm.tables import read_table
from trendlens.sources.staging import stage


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw blocks of every source to its target weight."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), "corpus").df
    return docs
