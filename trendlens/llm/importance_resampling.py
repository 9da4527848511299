"""Drawing the documents that read most like a target collection.

Words and pairs of neighbouring words are hashed to buckets. A bucket that is
more frequent in the target than in the documents has a positive gain, and a
document's weight is the mean gain of its features. Random noise on the
weights makes taking the highest scores a draw without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import UPPER, read_table, running_totals
from trendlens.sources.staging import stage

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
)


def feature_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of every word, then of every pair of neighbouring words, as unsigned 16-bit integers.

    A null text or one without words gives an empty binary.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must lie between 1 and 65536")

    def hashed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").translate(_WORD_BYTES).split()
            single = list(map(zlib.crc32, words))
            # The checksum of a pair goes on from that of its first word.
            pairs = map(zlib.crc32, [b" " + word for word in words[1:]], single)
            rows.append((np.array([*single, *pairs], np.int64) % buckets).astype("<u2").tobytes())
        return pa.array(rows, pa.binary())

    return F.arrow_udf(hashed, "binary")(text)


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in the column ``features``: one number for each bucket, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), "<u2"), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    parts = features.select("features").mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of its smoothed share in the target over that in the source, rounded down."""
    all_source, all_target, buckets = float(source.sum()), float(target.sum()), len(source)
    gains = [
        floor(1000 * log((t + 1.0) * (all_source + buckets) / ((s + 1.0) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ]
    return np.array(gains, np.int64)


def mean_gain(features: Column, gains: np.ndarray) -> Column:
    """The mean gain of a row's features, rounded down; 0 without features."""

    def weigh(rows: pa.Array) -> pa.Array:
        found = (gains[np.frombuffer(row.as_py(), "<u2")] for row in rows)
        return pa.array([int(g.sum()) // len(g) if len(g) else 0 for g in found], pa.int64())

    return F.arrow_udf(weigh, "long")(features)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel-distributed number, rounded down; the id and the seed decide it."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    first = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((first + 0.5) / 4294967296)))


ORDER = ["_rank_key", "_id_key", "_row"]


def _up_to(keys: np.ndarray, pivot: tuple[int, int, int]) -> np.ndarray:
    (a, b, c), (x, y, z) = keys, pivot
    return (a < x) | ((a == x) & ((b < y) | ((b == y) & (c <= z))))


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, int, int]:
    """The ``k``-th smallest of the distinct keys (three longs in the columns ``ORDER``), 1 being the smallest.

    In each round every partition names the median of its remaining keys. The
    median of these, weighted by how many keys remain in each partition, is
    larger than at least a quarter of the remaining keys and smaller than at
    least a quarter, so whichever side the wanted key is on, a quarter or
    more falls away. Only medians and sizes reach the driver: two rows a
    partition.
    """

    def halves(pivot: tuple[int, int, int] | None):
        """Size and median of the keys up to the pivot and of those above it."""

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) for batch in batches if batch.num_rows]
            if not parts:
                return
            held = np.concatenate(parts, axis=1)
            held = held[:, np.lexsort(held[::-1])]
            cut = held.shape[1] if pivot is None else int(_up_to(held, pivot).sum())
            for upper, part in ((False, held[:, :cut]), (True, held[:, cut:])):
                if n := part.shape[1]:
                    row = [[upper], [n], *[[int(v)] for v in part[:, (n - 1) // 2]]]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in row], names=["upper", "n", *ORDER])

        return summarize

    def middle(rows: list) -> tuple[int, int, int]:
        medians, seen, total = sorted((tuple(r[c] for c in ORDER), r.n) for r in rows), 0, sum(r.n for r in rows)
        for key, n in medians:
            seen += n
            if 2 * seen >= total:
                return key
        raise ValueError("no keys")

    key = F.struct(*ORDER)
    schema = "upper boolean, n long, " + ", ".join(f"{c} long" for c in ORDER)
    remaining, pivot, low, high = keys.select(*ORDER), None, None, None
    while True:
        rows = remaining.mapInArrow(halves(pivot), schema).collect()
        lower = [r for r in rows if not r.upper]
        n = sum(r.n for r in lower)
        if pivot is None:
            side = lower
            if not 1 <= k <= n:
                raise ValueError(f"no key {k} among {n}")
        elif k == n:
            return pivot
        elif k < n:
            side, high = lower, pivot
        else:
            side, low, k = [r for r in rows if r.upper], pivot, k - n
        if sum(r.n for r in side) == 1:
            return middle(side)
        pivot = middle(side)
        remaining = keys.select(*ORDER)
        if low is not None:
            remaining = remaining.filter((F.col(ORDER[0]) >= low[0]) & (key > _literal(low)))
        if high is not None:
            remaining = remaining.filter((F.col(ORDER[0]) <= high[0]) & (key <= _literal(high)))


def _literal(key: tuple[int, int, int]) -> Column:
    return F.struct(*[F.lit(v).cast("long").alias(c) for v, c in zip(key, ORDER, strict=True)])


def resample(
    docs: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``share_percent`` of the ``docs`` (doc_id, text) with ``min_words`` or more, by likeness to the ``target`` texts.

    Returns one row for each document with its number of features, weight,
    score and ``rank`` in the draw (1 is the highest score; ties go to the
    smaller id). Documents not drawn have no rank. A null text has no
    features and weight 0. A null id comes before all others; rows with one
    id are drawn like any others. An empty table gives no rows, an empty
    target leaves only the documents' own frequencies to decide.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), feature_buckets(docs.text, buckets).alias("features"))
    hashed = stage(ids, "features")
    gains = bucket_gains(
        bucket_counts(hashed.df, buckets), bucket_counts(target.select(feature_buckets(target.text, buckets).alias("features")), buckets)
    )
    weighed = hashed.df.select(
        "doc_id", (F.length("features") / 2).cast("long").alias("n_features"), mean_gain(F.col("features"), gains).alias("weight")
    ).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    lowest = F.lit(-(1 << 63)).cast("long")
    scored = stage(
        weighed.select(
            "*",
            (-F.col("score")).alias(ORDER[0]),
            F.coalesce("doc_id", lowest).alias(ORDER[1]),
            F.monotonically_increasing_id().alias(ORDER[2]),
            # n words have 2 * n - 1 features.
            (F.col("n_features") >= 2 * min_words - 1).alias("_long_enough"),
        ),
        "scores",
    ).df
    hashed.drop()
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = scored.filter("_long_enough")
    drawn = share_percent * eligible.count() // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = _literal(cutoff_key(eligible, drawn))
    wins = F.col("_long_enough") & (F.struct(*ORDER) <= last)
    winners = running_totals(scored.filter(wins).withColumn("_one", F.lit(1)), "_one", ORDER, label="drawn")
    return winners.select(*columns, (F.col("position") + 1).alias("rank")).unionByName(
        scored.filter(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight, score and rank in a draw of those that read like the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
