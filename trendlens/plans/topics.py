"""Topic model jobs: fits over a window, per month, per section, sweeps,
topic mixtures and the end-to-end trend job."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import parse_bound, parse_window
from trendlens.operators import search as search_ops
from trendlens.operators import topics as ops
from trendlens.operators.articles import conform_articles
from trendlens.operators.collection import valid_versions, winning_versions
from trendlens.operators.features import build_vocabulary, inverse_doc_freq, term_counts, tokenize_articles
from trendlens.plans import common
from trendlens.plans.articles import extract_articles
from trendlens.plans.search import collection_index
from trendlens.session import new_work_dir
from trendlens.sources.catalog import load_named_collection

_START, _END = common.DEFAULT_MODEL_START, common.DEFAULT_MODEL_END

# The fits of a topic-count sweep run as concurrent Spark jobs from this many
# driver threads, so small fits share the cluster.
PARALLEL_FITS = 4


def _fit_window(spark, data_dir, start, end, k, optimizer="em", seed=ops.DEFAULT_SEED, collection=None, **params):
    tokens = common.window_tokens(spark, data_dir, start, end, collection).cache()
    return tokens, ops.fit_lda(tokens, k, optimizer=optimizer, seed=seed, **params)


def fit_topics(
    spark: SparkSession,
    data_dir: str,
    start: str = _START,
    end: str = _END,
    k: int = 5,
    n: int = 7,
    seed: int = ops.DEFAULT_SEED,
) -> DataFrame:
    """LDA (EM) on the window's TF-IDF; each topic's ``n`` heaviest words.

    Refuses ``k < 2`` and a window with an empty vocabulary.
    """
    s, e = parse_window(start, end)
    _, fit = _fit_window(spark, data_dir, s, e, k, seed=seed)
    return ops.top_topic_terms(fit, n).select(
        F.lit(s).alias("start_date"), F.lit(e).alias("end_date"), "topic", "rank", "term", "weight"
    )


def save_window_model(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    start: str = _START,
    end: str = _END,
    k: int = 5,
    seed: int = ops.DEFAULT_SEED,
) -> None:
    """Fit the window's topic model as ``fit_topics`` does and save it in a new folder.

    Refuses a window with an empty vocabulary.
    """
    s, e = parse_window(start, end)
    tokens, fit = _fit_window(spark, data_dir, s, e, k, seed=seed)
    ops.save_topic_model(fit, inverse_doc_freq(tokens, fit.vocabulary), folder)
    ops.unpersist(fit)
    tokens.unpersist()


def label_new_articles(
    spark: SparkSession, data_dir: str, since: str = _END, model: str | None = None
) -> DataFrame:
    """Topics of the landed articles published from ``since`` on, by a saved model.

    ``model`` is a folder written by ``save_window_model``; without it the
    default window's model is fitted and saved first. New articles never
    change the model, so topics stay comparable from day to day.
    """
    if not model:
        model = new_work_dir(spark, "topic-model")
        save_window_model(spark, data_dir, model)
    landed = conform_articles(winning_versions(valid_versions(common.raw_articles(spark, data_dir))))
    new = landed.filter(F.col("published_date") >= F.lit(parse_bound(since)))
    tokens = tokenize_articles(new, common.stop_words(spark, data_dir), ["published_date"])
    return ops.label_articles(spark, model, tokens, ["published_date"])


def online_topic_fit(
    spark: SparkSession,
    data_dir: str,
    start: str = common.YEAR_START,
    end: str = common.YEAR_END,
    k: int = 10,
    n: int = 10,
    seed: int = ops.DEFAULT_SEED,
    max_iter: int = ops.ONLINE_ITERATIONS,
    subsampling_rate: float = ops.ONLINE_SUBSAMPLING,
) -> DataFrame:
    """LDA by online variational Bayes over mini-batches, for long windows.

    Each iteration touches a ``subsampling_rate`` share of the documents, so
    cost per iteration stays bounded as the window grows.
    """
    s, e = parse_window(start, end)
    _, fit = _fit_window(
        spark, data_dir, s, e, k, optimizer="online", seed=seed, max_iter=max_iter,
        subsamplingRate=subsampling_rate, optimizeDocConcentration=True,
    )
    return ops.top_topic_terms(fit, n).select("topic", "rank", "term", "weight")


def _mixture(spark, data_dir, start, end, k, seed):
    tokens, fit = _fit_window(spark, data_dir, start, end, k, seed=seed)
    with_terms = term_counts(tokens, fit.vocabulary).select("id")
    return ops.topic_mixture(fit, with_terms)


def article_topic_mixture(
    spark: SparkSession, data_dir: str, start: str = _START, end: str = _END, k: int = 5, seed: int = ops.DEFAULT_SEED
) -> DataFrame:
    """Topic shares of every window article with a vocabulary term."""
    return _mixture(spark, data_dir, start, end, k, seed)


def dominant_topic_volume(
    spark: SparkSession, data_dir: str, start: str = _START, end: str = _END, k: int = 5, seed: int = ops.DEFAULT_SEED
) -> DataFrame:
    """Daily count of window articles per dominant topic."""
    dom = ops.dominant_topics(_mixture(spark, data_dir, start, end, k, seed))
    days = common.window_articles(spark, data_dir, start, end).select("id", F.col("published_date").alias("day"))
    return dom.join(days, "id").groupBy("day", "topic").agg(F.count(F.lit(1)).alias("n_articles"))


def _fit_groups(groups, fit_one, parallel: int = PARALLEL_FITS) -> list[DataFrame]:
    """Run ``fit_one`` for each group key on driver threads; skip empty ones."""

    def run(g):
        try:
            return fit_one(g)
        except ops.EmptyVocabularyError:
            return None

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, groups))
    return [r for r in results if r is not None]


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for f in frames:
        out = out.unionByName(f)
    return out


def _group_topics(tokens: DataFrame, column: str, k: int, n: int, seed: int) -> DataFrame:
    """A topic fit for every value of ``column``, each with its own vocabulary and IDF.

    Groups are months or sections, a short list. Their fits run as concurrent
    jobs over the cached tokens; a group with an empty vocabulary has no rows.
    """
    tokens = tokens.cache()
    spark = tokens.sparkSession
    kind = tokens.schema[column].dataType

    def fit_group(value) -> DataFrame:
        fit = ops.fit_lda(tokens.filter(F.col(column) == F.lit(value)), k, seed=seed)
        terms = [(value, *r) for r in ops.top_topic_terms(fit, n).select("topic", "rank", "term", "weight").collect()]
        ops.unpersist(fit)
        return spark.createDataFrame(terms, schema)

    schema = f"{column} {kind.simpleString()}, topic int, rank int, term string, weight double"
    values = [r[0] for r in tokens.select(column).distinct().orderBy(column).collect()]
    topics = _union(_fit_groups(values, fit_group), spark.createDataFrame([], schema))
    tokens.unpersist()
    return topics


def monthly_topic_trends(
    spark: SparkSession, data_dir: str, year: int = 2018, k: int = 5, n: int = 7, seed: int = ops.DEFAULT_SEED
) -> DataFrame:
    """A topic fit for every month of ``year`` with its own vocabulary and IDF.

    Months with an empty vocabulary have no rows.
    """
    tokens = common.window_tokens(
        spark, data_dir, dt.date(year, 1, 1), dt.date(year + 1, 1, 1), keep=["published_date"]
    )
    return _group_topics(tokens.withColumn("month", F.trunc("published_date", "month")), "month", k, n, seed)


def section_topic_models(
    spark: SparkSession,
    data_dir: str,
    start: str = common.YEAR_START,
    end: str = common.YEAR_END,
    k: int = 3,
    n: int = 7,
    seed: int = ops.DEFAULT_SEED,
) -> DataFrame:
    """A separate topic fit per non-null section over the window.

    Each section has its own vocabulary and IDF; a section whose vocabulary is
    empty has no rows.
    """
    tokens = common.window_tokens(spark, data_dir, start, end, keep=["section"])
    return _group_topics(tokens.filter(F.col("section").isNotNull()), "section", k, n, seed)


def topic_count_sweep(
    spark: SparkSession,
    data_dir: str,
    start: str = _START,
    end: str = _END,
    ks: tuple[int, ...] = (2, 3, 4, 5, 6, 8, 10),
    seed: int = ops.DEFAULT_SEED,
) -> DataFrame:
    """Fit the window for several topic counts and report fit quality.

    Per ``k``: articles and vocabulary size, the model's log-likelihood and
    log-perplexity bound on its own documents (lower perplexity is better),
    and the log prior of the EM fit.
    """
    tokens = common.window_tokens(spark, data_dir, start, end).cache()
    vocab = build_vocabulary(tokens).cache()

    def fit_k(k: int) -> DataFrame:
        fit = ops.fit_lda(tokens, k, seed=seed, vocabulary=vocab)
        q = ops.fit_quality(fit)
        n_docs = fit.vectors.count()
        return spark.createDataFrame(
            [(k, n_docs, len(fit.terms), q["log_likelihood"], q["log_perplexity"])],
            "k int, n_docs long, vocab_size long, log_likelihood double, log_perplexity double",
        )

    empty = spark.createDataFrame(
        [], "k int, n_docs long, vocab_size long, log_likelihood double, log_perplexity double"
    )
    return _union(_fit_groups(list(ks), fit_k), empty)


def topic_drift(
    spark: SparkSession, data_dir: str, year: int = 2018, k: int = 5, n: int = 7, seed: int = ops.DEFAULT_SEED
) -> DataFrame:
    """Link each month's topics to the most similar topics of the month before.

    Similarity is the cosine of the topics' top-word weight vectors.
    """
    monthly = monthly_topic_trends(spark, data_dir, year, k, n, seed).cache()
    terms = monthly.select(
        F.col("month").alias("period"),
        F.add_months("month", -1).alias("prev_period"),
        "topic",
        "term",
        "weight",
    )
    links = ops.link_to_previous(terms)
    return links.select(
        F.col("period").alias("month"),
        "topic",
        F.col("prev_period").alias("prev_month"),
        "prev_topic",
        "similarity",
        "shared_terms",
    )


def find_trends(
    spark: SparkSession,
    data_dir: str,
    start: str = _START,
    end: str = _END,
    k: int = 5,
    n_words: int = 7,
    n_articles: int = 5,
    end_inclusive: bool = True,
    seed: int = ops.DEFAULT_SEED,
    index_path: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """The trend job: topics of a date range and the articles most related to
    each.

    Fits LDA on the window's TF-IDF, takes each topic's ``n_words`` heaviest
    words, and ranks collection articles dated in the search window
    (``[start, end]``, or ``[start, end)`` with ``end_inclusive=False``) by
    BM25 over those words. One row per (topic, related article); a topic with
    no related article has one row with null article fields. The articles are
    the stored ones of the data folder or those of the named ``collection``;
    ``index_path`` must hold an index of the same articles.
    """
    s, e = parse_window(start, end)
    _, fit = _fit_window(spark, data_dir, s, e, k, seed=seed, collection=collection)
    words = ops.top_topic_terms(fit, n_words).cache()
    stored = common.stored_articles(spark, data_dir, collection)
    index = collection_index(spark, data_dir, index_path, words, collection)
    last = e if end_inclusive else e - dt.timedelta(days=1)
    matches = search_ops.match_postings(index, words.select("topic", "term").distinct(), ["topic"]).filter(
        F.col("published_date").between(F.lit(s), F.lit(last))
    )
    scores = search_ops.score_matches(index, matches, ["topic"])
    related = search_ops.with_article_fields(search_ops.top_k(scores, ["topic"], n_articles), stored)
    topic_words = words.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))), lambda x: x["term"]).alias("words"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))), lambda x: x["weight"]).alias("weights"),
    )
    return topic_words.join(related, "topic", "left").select(
        F.lit(s).alias("start_date"),
        F.lit(e).alias("end_date"),
        "topic",
        "words",
        "weights",
        "rank",
        "id",
        "score",
        "title",
        "published_date",
        "url",
        "section",
    )


def trends_from_export(
    spark: SparkSession,
    data_dir: str,
    export_csv: str,
    collection: str,
    extract_start: str = common.YEAR_START,
    extract_end: str = common.YEAR_END,
    start: str = "2018-05-01",
    end: str = "2018-06-01",
    k: int = 5,
    n_words: int = 8,
    n_articles: int = 6,
    seed: int = ops.DEFAULT_SEED,
) -> DataFrame:
    """From export files to trends: extract, load into the named collection, find its trends.

    The extract is written as part files, which are read in parallel. Of
    rows with one id the one with the highest line number wins. The window must
    lie in a period with words shared between articles; otherwise it is
    refused. ``data_dir`` only gives the stop words.
    """
    parse_window(start, end)
    extract = extract_articles(
        spark, data_dir, extract_start, extract_end, single_file=False, export_csv=export_csv, keep=("row_index",)
    )
    load_named_collection(spark, collection, extract.withColumn("ingested_at", F.lit(None).cast("timestamp")))
    return find_trends(spark, data_dir, start, end, k, n_words, n_articles, seed=seed, collection=collection)
