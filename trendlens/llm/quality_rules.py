"""Quality rules: repetition counts and compression bands that reject degenerate text."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import read_table

#: Compressed size over size that running prose keeps to, by length in bytes: (from length, lowest, highest).
#: Short texts compress less, and the frame of the format weighs on them.
DOCUMENT_BANDS = (
    (0, 0.40, 2.00),
    (200, 0.40, 0.95),
    (400, 0.38, 0.80),
    (800, 0.36, 0.72),
    (1600, 0.34, 0.66),
    (6400, 0.30, 0.62),
)
CHUNK_BYTES = 2048
CHUNK_BAND = (0.30, 0.66)
#: Share of a text's chunks that may lie outside their band.
BAD_CHUNKS = 1 / 3
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
#: What is not the start of a word's code point: white space and the continuation bytes of UTF-8.
NOT_WORD_CHARS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = ", ".join(f"{c} bigint" for c in COUNTS) + ", ratio double, n_chunks bigint, n_bad_chunks bigint, in_band boolean"


def repeated_window_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``window`` words (a power of two) found at least twice.

    Windows are named exactly: equal names of two neighbouring halves give
    equal names of the whole, from single words up.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    names = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    width = 1
    while width < window:
        joined = names[:-width] * (names.max() + 1) + names[width:]
        distinct, names, counts = np.unique(joined, return_inverse=True, return_counts=True)
        if len(distinct) == len(joined):
            return 0
        width *= 2
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.flatnonzero(counts[names] > 1)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _judge(text: bytes, zstd: zstandard.ZstdCompressor) -> tuple:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    ratio = len(zstd.compress(text)) / len(text) if text else 1.0
    _, lowest, highest = DOCUMENT_BANDS[bisect_right(DOCUMENT_BANDS, len(text), key=lambda band: band[0]) - 1]
    starts = [*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(text) % CHUNK_BYTES:
        starts.append(len(text) - CHUNK_BYTES)
    chunks, bad = len(starts), 0
    for at in starts:
        size = len(zstd.compress(text[at : at + CHUNK_BYTES])) / CHUNK_BYTES
        bad += not CHUNK_BAND[0] <= size <= CHUNK_BAND[1]
    return (
        len(words),
        len(text.translate(None, NOT_WORD_CHARS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        ratio,
        chunks,
        bad,
        lowest <= ratio <= highest and bad <= BAD_CHUNKS * chunks,
    )


def _judged(texts: pa.Array) -> pa.Array:
    zstd = zstandard.ZstdCompressor(level=3)
    columns = zip(*[_judge(t.as_py() or b"", zstd) for t in texts], strict=True) if len(texts) else [[]] * 9
    kinds = [pa.int64()] * 5 + [pa.float64(), pa.int64(), pa.int64(), pa.bool_()]
    names = [*COUNTS, "ratio", "n_chunks", "n_bad_chunks", "in_band"]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def quality(text: Column) -> Column:
    """Counts and compression verdict of a text, as a struct.

    ``in_band`` is false for text that compresses too well (repetition) or too
    badly (encoded or random data), as a whole or in over a third of its
    chunks of 2,048 bytes, the last of which ends with the text. A null text counts as empty; an empty text is in
    its band and has no words.
    """
    return F.arrow_udf(_judged, RESULT)(text.cast("binary"))


def with_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add one struct column ``quality``: the counts, base_failed and kept.

    base_failed: fewer than 20 words, or over 30% of them in repeated windows.
    kept: neither that nor out of band. A column named quality is replaced.
    """
    measured = docs.withColumn("quality", quality(docs[text_col]))
    failed = (F.col("quality.n_words") < 20) | (100 * F.col("quality.n_repeat_words") > 30 * F.col("quality.n_words"))
    return measured.withColumn(
        "quality", F.col("quality").withField("base_failed", failed).withField("kept", ~failed & F.col("quality.in_band"))
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    judged = with_quality(docs.select(F.struct("*").alias("doc"), F.col("text").alias("text")))
    return judged.filter("quality.kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        *[f"quality.{c}" for c in COUNTS],
        "quality.base_failed",
        "quality.kept",
        "quality.ratio",
        "quality.n_chunks",
        "quality.n_bad_chunks",
    )
