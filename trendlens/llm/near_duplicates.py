"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.tables import read_table
from trendlens.operators.graph import connected_components
from trendlens.sources.staging import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Posting lists up to this length are compared in one task, which takes seconds; longer ones are split.
LONGEST_LIST = 32_768


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) of every row: the 64-bit SimHash of the text's word shingles.

    A bit is set when more than half of the shingle hashes set it. A text with
    fewer words than a shingle counts as one shingle; a null, empty or blank
    text has fingerprint 0.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["id", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(of_batches, "id long, fp long")


def _byte_masks(shared: int) -> list[int]:
    """Every choice of ``shared`` of the eight byte positions, as a signed 64-bit mask."""
    masks = [sum(0xFF << (8 * p) for p in chosen) for chosen in combinations(range(8), shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_of(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among one posting list's fingerprints.

    For each pair the positions with equal bytes are tallied. Pairs below the
    guaranteed minimum are dropped before their bit distance is verified.
    """
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            fp = reached.pop()
            differing = rest ^ fp
            tally = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (tally >= 8 - max_distance) & (np.bitwise_count(differing) <= max_distance)
            for other in rest[near]:
                yield int(fp), int(other)
            reached.extend(rest[near])
            rest = rest[~near]


def _links_in_lists(max_distance: int, longest: int):
    """From postings sorted by key, the links in each list, or its members alone where it is too long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(pairs: list[tuple[int, int | None]]) -> pa.RecordBatch:
            a, b = zip(*pairs, strict=True) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        held_keys, held, long_key = np.empty(0, np.int64), np.empty(0, np.uint64), None  # key of a list found too long
        for batch in batches:
            keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
            fps = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            found: list[tuple[int, int | None]] = []
            sizes = np.diff(starts)
            for i in np.flatnonzero((sizes > 1) | (keys[starts[:-1]] == long_key)):
                found += _signed(fps[starts[i] : starts[i + 1]], keys[starts[i]] == long_key, max_distance)
            last = starts[-1]
            if len(keys) - last > longest or keys[last] == long_key:
                long_key = keys[last]
                found += _signed(fps[last:], True, max_distance)
                held_keys, held = keys[:0], fps[:0]
            else:
                held_keys, held = keys[last:], fps[last:]
            yield table(found)
        yield table(_signed(held, False, max_distance) if len(held) > 1 else [])

    return of_batches


def _signed(members: np.ndarray, too_long: bool, max_distance: int) -> list[tuple[int, int | None]]:
    if too_long:
        return [(int(x), None) for x in members.view(np.int64)]
    pairs = np.array(list(_links_of(members, max_distance)), dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return [(a, b) for a, b in pairs.tolist()]


def _links_through_midpoints(dense: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints of lists too long to compare pair by pair.

    Two fingerprints are linked exactly when some value lies within half the
    distance of both. Each one meets the others at all values that near, and
    whoever meets there is hung on the smallest; no pairs are formed.
    """
    flips = [0]
    for n in range(1, max_distance // 2 + 1):
        flips += [sum(1 << p for p in bits) for bits in combinations(range(64), n)]
    flips = [x - (1 << 64) if x >> 63 else x for x in flips]
    near = dense.select("a", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    met = near.withColumn("centre", F.col("a").bitwiseXOR(F.col("flip")))
    return met.select("a", F.min("a").over(Window.partitionBy("centre")).alias("b")).filter("a != b").distinct()


def fingerprint_links(fps: DataFrame, max_distance: int = MAX_DISTANCE, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Fingerprints that differ in d bits share at least 8 - d of their 8 bytes
    in place. The index therefore has one posting list for every choice of
    that many byte positions and their values; only fingerprints that reach
    the minimum tally meet in a list. Of the links in a list, a spanning
    forest is kept: no component is split, and a group of many near copies
    does not give all its pairs.
    """
    if max_distance not in (2, 4):
        raise ValueError("max_distance must be 2 or 4")
    masks = F.array(*map(F.lit, _byte_masks(8 - max_distance)))
    postings = (
        fps.select("fp", F.explode(masks).alias("mask"))
        .select(F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"), "fp")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    found = stage(postings.mapInArrow(_links_in_lists(max_distance, longest_list), "a long, b long"), "near").df
    dense = found.filter("b is null").select("a").distinct()
    return found.filter("b is not null").union(_links_through_midpoints(dense, max_distance))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(id, fp, component_id) of every row; component_id is the smallest id reachable through links.

    Rows with equal fingerprints are linked, those without words included.
    Repeated rows stay rows of one component. A row whose id is null keeps its
    component's smallest id, which is null only if all ids there are. Columns
    other than the id and the text are not read.
    """
    rows = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints").df
    distinct = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    components = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    labelled = distinct.join(components, distinct.fp == components.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(firsts, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with the columns of ``docs``.

    The document of the smallest id stays. Rows that repeat an id are one
    document and stay or go together; rows without an id stay.
    """
    copies = near_duplicate_groups(docs).filter("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    # Written, the list has a known size, by which the planner picks the join.
    return docs.join(stage(copies, "copies").df, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the first document of its near copies."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
