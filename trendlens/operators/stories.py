"""Running stories: articles linked by time and wording."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.features import build_vocabulary, inverse_doc_freq, term_counts
from trendlens.operators.graph import connected_components
from trendlens.sources.staging import stage

MAX_DAYS = 3
MIN_COSINE = 0.5
COSINE_DECIMALS = 6
#: Articles of a group that is compared with another one in one task.
GROUP_SIZE = 2048


def unit_vectors(tokens: DataFrame) -> DataFrame:
    """``(id, published_date, terms, counts, weights)``: TF-IDF vectors of length 1.

    ``terms`` are vocabulary ids in ascending order, so the rarest terms come
    last, each with its count in the article and its weight. Articles whose terms all weigh nothing have no vector.
    """
    vocabulary = build_vocabulary(tokens)
    weights = inverse_doc_freq(tokens, vocabulary).join(vocabulary.select("term", "term_id"), "term")
    weight = F.col("tf") * F.col("idf")
    vectors = (
        term_counts(tokens, vocabulary)
        .join(F.broadcast(weights.filter("idf > 0").select("term", "term_id", "idf")), "term")
        .groupBy("id")
        .agg(
            F.array_sort(F.collect_list(F.struct("term_id", "tf", weight.alias("w")))).alias("v"),
            F.sqrt(F.sum(weight * weight)).alias("norm"),
        )
        .select(
            "id",
            F.col("v.term_id").alias("terms"),
            F.col("v.tf").alias("counts"),
            F.transform("v.w", lambda w: w / F.col("norm")).alias("weights"),
        )
    )
    return tokens.select("id", "published_date").join(vectors, "id")


def cosines(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Dot products of every vector of ``a`` with every one of ``b``, added up term by term."""

    def by_term(vectors: pa.Table) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        lists = vectors["terms"].combine_chunks()
        terms, rows = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
        weights = vectors["weights"].combine_chunks().flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        found, starts = np.unique(terms[order], return_index=True)
        return found, np.split(rows[order], starts[1:]), np.split(weights[order], starts[1:])

    (a_terms, a_rows, a_weights), (b_terms, b_rows, b_weights) = by_term(a), by_term(b)
    dots = np.zeros((a.num_rows, b.num_rows))
    for i, j in zip(*np.intersect1d(a_terms, b_terms, return_indices=True)[1:], strict=True):
        dots[a_rows[i][:, None], b_rows[j]] += np.outer(a_weights[i], b_weights[j])
    return dots


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """As few of the links between rows and columns as still connect all that they connect."""
    kept, rows_left, columns_left = np.zeros_like(linked), linked.any(1), linked.any(0)
    while rows_left.any():
        rows = np.flatnonzero(rows_left)[:1]
        while len(rows):
            rows_left[rows] = False
            columns = np.flatnonzero(linked[rows].any(0) & columns_left)
            if not len(columns):
                break
            kept[rows[linked[np.ix_(rows, columns)].argmax(0)], columns] = True
            columns_left[columns] = False
            rows = np.flatnonzero(linked[:, columns].any(1) & rows_left)
            kept[rows, columns[linked[np.ix_(rows, columns)].argmax(1)]] = True
    return kept


def similar_pairs(
    vectors: DataFrame, max_days: int = MAX_DAYS, min_cosine: float = MIN_COSINE, spanning: bool = False, group_size: int = GROUP_SIZE
) -> DataFrame:
    """``(a, b)``: pairs at most ``max_days`` apart whose cosine, rounded, is ``min_cosine`` or more.

    Days are dealt to blocks of ``max_days + 1``, so only articles of the same
    and the next block meet. Blocks are cut into groups of about ``group_size``
    articles, and each two groups that meet are compared in one task: vectors
    travel once for each group they meet, not once for each article. With
    ``spanning``, two groups give only as many pairs as connect the same articles.
    """
    least = round(min_cosine - 0.5 * 10**-COSINE_DECIMALS, COSINE_DECIMALS + 6)
    days = F.unix_date("published_date")
    dated = vectors.select("id", days.alias("day"), F.floor(days / F.lit(max_days + 1)).alias("block"), "terms", "weights")
    blocks = dated.groupBy("block").agg(F.ceil(F.count("*") / F.lit(group_size)).alias("groups"))
    grouped = dated.join(blocks, "block").withColumn("group", F.pmod(F.xxhash64("id"), "groups")).drop("groups")
    groups = blocks.select("block", F.explode(F.expr("sequence(0, groups - 1)")).alias("group"))
    later = groups.select(F.col("block").alias("b_block"), F.col("group").alias("b_group"))
    meetings = (
        groups.withColumn("b_block", F.explode(F.array("block", F.col("block") + 1)))
        .join(later, "b_block")
        .filter("block < b_block or group <= b_group")
        .withColumn("meeting", F.struct("block", "group", "b_block", "b_group"))
    )
    same = F.col("block").eqNullSafe(F.col("b_block")) & (F.col("group") == F.col("b_group"))
    sides = meetings.select("meeting", "block", "group", F.lit(True).alias("first")).union(
        meetings.filter(~same).select("meeting", "b_block", "b_group", F.lit(False))
    )

    def linked_articles(articles: pa.Table) -> pa.Table:
        meeting = articles["meeting"][0].as_py()
        within = (meeting["block"], meeting["group"]) == (meeting["b_block"], meeting["b_group"])
        a = articles.filter(articles["first"])
        b = a if within else articles.filter(pc.invert(articles["first"]))
        apart = np.abs(a["day"].to_numpy()[:, None] - b["day"].to_numpy())
        linked = (cosines(a, b) >= least) & (apart <= max_days)
        linked = np.triu(linked, 1) if within else linked
        rows, columns = np.nonzero(spanning_links(linked) if spanning else linked)
        return pa.table({"a": a["id"].take(pa.array(rows)), "b": b["id"].take(pa.array(columns))})

    met = grouped.join(sides, ["block", "group"]).select("meeting", "first", "id", "day", "terms", "weights")
    return met.groupBy("meeting").applyInArrow(linked_articles, "a string, b string")


def story_members(vectors: DataFrame, max_days: int = MAX_DAYS, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, story)`` of every article that is linked to another, directly or through others.

    ``story`` is the smallest id in the story. Articles of one day with equal
    vectors are linked to the first of them, and only that one is compared
    with other articles: a report repeated a thousand times makes a thousand
    links, not a million pairs.
    """
    digest = F.sha2(F.to_json(F.struct("terms", "counts")), 256)
    copies = vectors.select("id", "published_date", digest.alias("digest"))
    firsts = copies.groupBy("published_date", "digest").agg(F.min("id").alias("first"))
    repeated = copies.join(firsts, ["published_date", "digest"]).filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    compared = vectors.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    links = similar_pairs(compared, max_days, min_cosine, spanning=True).union(repeated)
    return connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("story"))


def story_threads(articles: DataFrame, members: DataFrame) -> DataFrame:
    """Every article with its story, and the story's size and first and last day.

    An article that is in no story of ``members`` is one of its own.
    """
    placed = articles.select("id", "published_date").join(members, "id", "left").withColumn("story", F.coalesce("story", "id"))
    stories = placed.groupBy("story").agg(
        F.count(F.lit(1)).alias("n_articles"), F.min("published_date").alias("first_date"), F.max("published_date").alias("last_date")
    )
    return placed.join(stories, "story").select("id", "story", "published_date", "n_articles", "first_date", "last_date")


def staged_vectors(tokens: DataFrame) -> DataFrame:
    """The unit vectors, written once for the joins that read them."""
    tokens = tokens.persist()
    vectors = stage(unit_vectors(tokens), "vectors").df
    tokens.unpersist()
    return vectors
