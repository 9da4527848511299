"""Term series over the whole collection: monthly document frequencies,
rising and emerging terms, per-section top terms and sketches.

All of them start from distinct (article, term) pairs, made inside each row
with ``array_distinct`` before anything is exploded or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def article_terms(tokens: DataFrame, col: str = "filtered_words") -> DataFrame:
    """``(id, published_date, section, term)``: distinct terms per article."""
    return tokens.select(
        "id", "published_date", "section", F.explode(F.array_distinct(col)).alias("term")
    )


def monthly_docs(tokens: DataFrame, col: str = "filtered_words") -> DataFrame:
    """``(month, n_docs)``: articles with a non-null token list per month."""
    return (
        tokens.filter(F.col(col).isNotNull())
        .groupBy(F.trunc("published_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def term_trends(tokens: DataFrame) -> DataFrame:
    """``(month, term, doc_freq, n_docs, share)`` over all months."""
    df = (
        article_terms(tokens)
        .groupBy(F.trunc("published_date", "month").alias("month"), "term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    return df.join(monthly_docs(tokens), "month").withColumn(
        "share", F.col("doc_freq") / F.col("n_docs")
    ).select("month", "term", "doc_freq", "n_docs", "share")


def rising_terms(trends: DataFrame, months_with_articles: DataFrame, min_doc_freq: int = 5, n: int = 10) -> DataFrame:
    """Per month, the ``n`` terms whose share rose most over the previous month.

    Months whose preceding calendar month has no articles are skipped.
    """
    prev = trends.select(
        F.add_months("month", 1).alias("month"), "term", F.col("share").alias("prev_share")
    )
    has_prev = months_with_articles.select(F.add_months("month", 1).alias("month")).distinct()
    cand = (
        trends.filter(F.col("doc_freq") >= min_doc_freq)
        .join(has_prev, "month", "left_semi")
        .join(prev, ["month", "term"], "left")
        .withColumn("prev_share", F.coalesce("prev_share", F.lit(0.0)))
        .withColumn("rise", F.col("share") - F.col("prev_share"))
    )
    w = Window.partitionBy("month").orderBy(F.col("rise").desc(), F.col("term").asc())
    return (
        cand.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("month", "rank", "term", "doc_freq", "share", "prev_share", "rise")
    )


def emerging_terms(trends: DataFrame, first_month: DataFrame, min_doc_freq: int = 3) -> DataFrame:
    """Terms whose first month is not the collection's first month and that
    already reach ``min_doc_freq`` articles there.

    ``first_month`` is one row with the collection's earliest month.
    """
    first = trends.groupBy("term").agg(F.min(F.struct("month", "doc_freq", "share")).alias("f"))
    return first.select(
        "term", F.col("f.month").alias("month"), F.col("f.doc_freq").alias("doc_freq"), F.col("f.share").alias("share")
    ).filter((F.col("month") != first_month.scalar()) & (F.col("doc_freq") >= min_doc_freq))


def section_top_terms(tokens: DataFrame, n: int = 10) -> DataFrame:
    """Per section, the ``n`` terms in the most articles (ties by term)."""
    df = article_terms(tokens).groupBy("section", "term").agg(F.count(F.lit(1)).alias("doc_freq"))
    w = Window.partitionBy("section").orderBy(F.col("doc_freq").desc(), F.col("term").asc())
    return (
        df.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("section", "rank", "term", "doc_freq")
    )


def approx_distinct_terms(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact article count and HyperLogLog++ distinct-term estimate."""
    per_article = tokens.select(
        F.trunc("published_date", "month").alias("month"), F.col("filtered_words")
    )
    counts = per_article.groupBy("month").agg(F.count(F.lit(1)).alias("n_articles"))
    terms = (
        per_article.select("month", F.explode("filtered_words").alias("term"))
        .groupBy("month")
        .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
    )
    return counts.join(terms, "month", "left").select(
        "month", "n_articles", F.coalesce("distinct_terms", F.lit(0.0)).alias("distinct_terms")
    )


# Each month's terms are dealt to this many sketches by their hash, each of this
# many items. A sketch's count error is at most 3.5 / items of the pairs fed to
# it, so a month's is under 0.5% of its articles while they average fewer than
# 23,900 distinct terms; a body of 32,766 characters has at most 16,383 words.
SKETCHES = 128
SKETCH_ITEMS = 131_072


def approx_term_frequencies(
    tokens: DataFrame, min_share: float = 0.045, sketches: int = SKETCHES, sketch_items: int = SKETCH_ITEMS
) -> DataFrame:
    """Per month, terms in a large share of articles, from one sketch pass.

    Distinct (article, term) pairs feed frequent-items sketches per month and
    term hash (``approx_top_k``), merged across tasks. Every tracked item is
    read; those whose estimated share reaches ``min_share`` are listed.
    """
    listed = tokens.filter(F.col("filtered_words").isNotNull()).withColumn("month", F.trunc("published_date", "month"))
    n_docs = listed.groupBy("month").agg(F.count(F.lit(1)).alias("n_docs"))
    found = (
        listed.select("month", F.explode(F.array_distinct("filtered_words")).alias("term"))
        .groupBy("month", F.pmod(F.xxhash64("term"), F.lit(sketches)).alias("part"))
        .agg(F.expr(f"approx_top_k(term, {int(sketch_items)}, {int(sketch_items)})").alias("top"))
        .select("month", F.explode("top").alias("it"))
        .select("month", F.col("it.item").alias("term"), F.col("it.count").cast("double").alias("est_doc_freq"))
    )
    return (
        found.join(n_docs, "month")
        .filter(F.col("term").isNotNull() & (F.col("est_doc_freq") >= F.lit(min_share) * F.col("n_docs")))
        .select("month", "term", "n_docs", "est_doc_freq")
    )


def approx_length_quantiles(
    lengths: DataFrame, group: str, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``(group, p, length)``: approximate quantiles per group (bounded memory)."""
    q = lengths.groupBy(group).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("q")
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(group, F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("length"))).alias("pq")).select(
        group, F.col("pq.p").alias("p"), F.col("pq.length").cast("long").alias("length")
    )
