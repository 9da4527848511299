"""A training mix: sources packed into blocks and drawn to target weights."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import WORD_PATTERN, read_table, running_totals, word_count
from trendlens.sources.staging import stage

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 2048
#: Small blocks keep every source near its target in small collections too.
FINE_BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
PERMUTATION_ROUNDS = 24


@dataclass(frozen=True)
class SourceShare:
    number: int
    source: str | None
    size: int
    target: float
    blocks: int
    slots: int


def source_shares(
    sizes: dict[str | None, int], weights: tuple[int, ...], share: float, most: int, block_words: int
) -> list[SourceShare]:
    """Target words of each source, by code point with null last.

    Weights repeat along the sources. A target stops at ``most`` times its
    source; the excess is shared again by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), order
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if per_weight * weight[s] > most * sizes[s]]
        targets |= {s: float(most * sizes[s]) for s in full} if full else {s: per_weight * weight[s] for s in open_}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    shares = []
    for i, s in enumerate(order):
        blocks = -(-sizes[s] // block_words)
        slots = min(most * blocks, round(targets[s] / sizes[s] * blocks)) if sizes[s] else 0
        shares.append(SourceShare(i, s, sizes[s], targets[s], blocks, slots))
    return shares


#: Slots of a shard that are listed at once.
SLOTS_AT_ONCE = 1 << 16
#: The unbroken runs of the pieces that were drawn at least ``copy`` times.
UNBROKEN_RUNS = """aggregate(
    filter(pieces, p -> p.times >= copy),
    cast(array() as array<struct<start: bigint, end: bigint>>),
    (runs, p) -> if(
        size(runs) > 0 and element_at(runs, -1).end = p.first_word,
        concat(slice(runs, 1, size(runs) - 1), array(struct(element_at(runs, -1).start as start, p.end as end))),
        concat(runs, array(struct(p.first_word as start, p.end as end)))
    )
)"""


def draw_counts(slots: list[int], shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source number, first slot, slots): multinomial source counts for each output shard.

    Each shard draws in proportion to what the sources still owe, so that all
    shards together take exactly ``slots``.
    """
    rng = np.random.default_rng(seed)
    owed, taken, draws = np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64), []
    for shard in range(shards):
        counts, missing = np.zeros_like(owed), int(owed.sum()) // (shards - shard)
        while missing:
            rest = owed - counts
            if missing == rest.sum():
                counts += rest
                break
            counts = np.minimum(owed, counts + rng.multinomial(missing, rest / rest.sum()))
            missing = int(owed.sum()) // (shards - shard) - int(counts.sum())
        draws += [(shard, i, int(taken[i]), int(n)) for i, n in enumerate(counts) if n]
        owed, taken = owed - counts, taken + counts
    return draws


def permuted(index: Column, size: Column, key: Column, rounds: int = PERMUTATION_ROUNDS) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key`` and computed for one index at a time.

    Each round pairs every index with another one and swaps the pair or not,
    as a hash of round and pair decides.
    """

    def swap_or_not(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        return F.when(F.xxhash64(key, turn, F.greatest(at, other)).bitwiseAND(F.lit(1)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap_or_not)


def drawn_pieces(
    sized: DataFrame,
    order: str,
    block_words: int = BLOCK_WORDS,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    most: int = MOST_REPEATS,
    shards: int = OUTPUT_SHARDS,
    seed: int = 7,
) -> DataFrame:
    """Which words of which documents the mix takes.

    ``sized`` has source and size (words) besides its own columns. Each
    source's documents, in the given order, are one run of words packed into
    blocks. Returns one row for each document, block it touches and output
    ``shard`` that drew the block, with source_size, target, the document's
    position in its source, first_word and words (the piece of the document in
    that block) and times, how often the shard drew it. A block that no shard
    drew, and a document without words, have one row with a null shard.
    The sources' sizes pass through the driver: a mix names its sources.
    """
    rows = sized.drop("position", "before")
    placed = stage(running_totals(rows, "size", [order], ["source"], label="mix"), "mix").df
    sizes = {r.source: r.n for r in placed.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    shares = source_shares(sizes, weights, share, most, block_words)
    spark = sized.sparkSession
    named = spark.createDataFrame(
        [(s.number, s.source, s.size, s.target, s.blocks) for s in shares],
        "number int, _source string, source_size long, target double, blocks long",
    )
    draws = spark.createDataFrame(
        draw_counts([s.slots for s in shares], shards, seed), "shard int, number int, first long, n long"
    )
    slots = (
        draws.join(named.select("number", "blocks"), "number")
        .repartition(shards, "number", "shard")
        .withColumn("part", F.explode(F.expr(f"sequence(first, first + n - 1, {SLOTS_AT_ONCE})")))
        .withColumn("slot", F.explode(F.expr(f"sequence(part, least(part + {SLOTS_AT_ONCE}, first + n) - 1)")))
    )
    turn = F.xxhash64(F.lit(seed), "number", F.floor(F.col("slot") / F.col("blocks")))
    drawn = (
        slots.select("number", "shard", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), turn).alias("block"))
        .groupBy("number", "block", "shard")
        .agg(F.count("*").alias("times"))
    )
    pieces = (
        placed.join(named, placed.source.eqNullSafe(named._source))
        .withColumn("block", F.expr(f"explode(sequence(before div {block_words}, greatest(before, before + size - 1) div {block_words}))"))
        .withColumn("_from", F.greatest("before", F.col("block") * block_words))
        .withColumn("_to", F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * block_words))
    )
    # Both sides grow with the texts; the planner takes the drawn blocks, made from a few rows, for small.
    return pieces.join(drawn.hint("merge"), ["number", "block"], "left").select(
        *rows.columns,
        "source_size",
        "target",
        "position",
        "shard",
        (F.col("_from") - F.col("before")).alias("first_word"),
        (F.col("_to") - F.col("_from")).alias("words"),
        F.coalesce("times", F.lit(0)).alias("times"),
    )


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document drawn twice gives two rows. Where only some blocks of a
    document were drawn, each unbroken run of them gives a row with the words
    in it, and n_chars is their length. Documents without words, and those
    that no block drawn holds, do not appear. Rows may repeat ids; each counts
    as a document.
    """
    keyed = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "mix").df
    sized = keyed.select("row", F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("size"))
    taken = (
        drawn_pieces(sized, "row", block_words)
        .filter("times > 0 and words > 0")
        .groupBy("row", "size", "first_word", (F.col("first_word") + F.col("words")).alias("end"))
        .agg(F.sum("times").alias("times"))
        .groupBy("row", "size")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "end", "times"))).alias("pieces"))
        .select("row", "size", F.expr(f"flatten(transform(sequence(1, array_max(pieces.times)), copy -> {UNBROKEN_RUNS}))").alias("runs"))
    )
    words = F.regexp_extract_all("doc.text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), F.lit(0))

    def passages(parts: Column) -> Column:
        return F.transform("runs", lambda r: F.array_join(F.slice(parts, (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int")), ""))

    # The lambda's argument is worked out once for a text, not once for each run.
    cut = F.flatten(F.transform(F.array(words), passages))
    whole = F.forall("runs", lambda r: r["end"] - r["start"] == F.col("size"))
    texts = F.when(whole, F.transform("runs", lambda r: F.col("doc.text"))).otherwise(cut)
    mixed = keyed.join(taken, "row").select("doc", F.explode(texts).alias("text"))
    replaced = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*[replaced.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(docs.text).alias("size"))
    return (
        drawn_pieces(sized, "doc_id", FINE_BLOCK_WORDS)
        .groupBy("doc_id", "source", "position", "size", "source_size", "target")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )
