"""Alerts for saved topics: one for each article, when its first version on the topic lands."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.text import tokenize
from trendlens.operators.feed import with_validity
from trendlens.operators.search import topic_word_sets
from trendlens.sources.staging import read_if_written
from trendlens.streaming.jobs import start_query

ALERT_SCHEMA = "set_id long, topic int, id string, alerted_at timestamp, row_index long, published_date date"
TOPIC_TYPE = "array<struct<set_id: bigint, topic: int, words: array<string>>>"
#: Saved topics are a short list that becomes part of the plan.
MAX_TOPICS = 10_000


def matching_topics(tokens: Column, topics: DataFrame) -> Column:
    """The saved topics of whose distinct words ``tokens`` holds at least half.

    Topics without words match nothing.
    """
    rows = topic_word_sets(topics).filter(F.size("words") > 0).limit(MAX_TOPICS + 1).collect()
    if len(rows) > MAX_TOPICS:
        raise ValueError(f"more than {MAX_TOPICS} saved topics")
    saved = F.from_json(F.lit(json.dumps([r.asDict() for r in rows])), TOPIC_TYPE)
    words = F.array_intersect(tokens, F.lit(sorted({w for r in rows for w in r.words})).cast("array<string>"))

    def on_topic(found: Column) -> Column:
        return F.filter(saved, lambda t: 2 * F.size(F.array_intersect(t["words"], found)) >= F.size(t["words"]))

    # The lambda's argument is worked out once; a column named in on_topic would be anew for each topic.
    return F.flatten(F.transform(F.array(words), on_topic))


def topic_alerts(raw_stream: DataFrame, topics: DataFrame) -> DataFrame:
    """New alerts of each micro-batch.

    For every (topic, article) the state store keeps the first landed row on
    the topic: the earliest, of equal ones that with the highest row number. A
    row passes on only in the micro-batch that brought it.
    """
    landed = with_validity(raw_stream).filter(F.col("reason").isNull())
    matches = landed.select(
        "id",
        "ingested_at",
        "row_index",
        "published_date",
        F.current_timestamp().alias("seen"),
        F.explode(matching_topics(tokenize("clean_body"), topics)).alias("match"),
    )
    first = F.min(F.struct("ingested_at", (-F.col("row_index")).alias("order"), "published_date", "seen"))
    firsts = matches.groupBy("match.set_id", "match.topic", "id").agg(first.alias("first"), F.max("seen").alias("now"))
    return firsts.filter("first.seen = now").select(
        "set_id",
        "topic",
        "id",
        F.col("first.ingested_at").alias("alerted_at"),
        (-F.col("first.order")).alias("row_index"),
        "first.published_date",
    )


def topic_alert_query(
    raw_stream: DataFrame, topics: DataFrame, folder: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Write the alerts of landing articles under ``folder``, a subfolder for each micro-batch.

    A micro-batch that is run again after a stop writes the same alerts to the
    same subfolder, so none is lost or raised twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    writer = topic_alerts(raw_stream, topics).writeStream.outputMode("update").foreachBatch(write)
    return start_query(writer, checkpoint, available_now)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """``(set_id, topic, id, alerted_at, published_date)`` of all alerts raised so far.

    Where rows that landed at the same time came in several micro-batches, the
    one with the highest row number counts.
    """
    first = F.min(F.struct("alerted_at", -F.col("row_index"), "published_date"))
    alerts = read_if_written(spark, folder, ALERT_SCHEMA).groupBy("set_id", "topic", "id").agg(first.alias("first"))
    return alerts.select("set_id", "topic", "id", "first.alerted_at", "first.published_date")
