"""Bigram language-model scores from counts held in a log-frequency Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import read_table
from trendlens.sources.staging import stage

#: A filter is made for this many n-gram levels at most; larger corpora are scored in several passes.
MOST_NGRAMS = 1 << 27
#: Words that make at least one in this many tokens are scored in place; rarer ones are joined to their counts.
MOST_FREQUENT = 1 << 22
#: Counts are kept as whole powers of this base.
LEVEL_BASE = 1.25
PROBES = 6
#: Bits of a filter for each n-gram that it is made for.
FILTER_BITS = 8
#: Frequent n-grams take several levels each; these are the means for words and bigrams.
WORD_LEVELS = 4
PAIR_LEVELS = 3
#: Distinct bigrams are estimated from one in this many hashes.
PAIR_SAMPLE = 16
#: A filter has one segment for each value of a hash's ten leading bits, so hashes in order read it from end to end.
SEGMENT_SHIFT = 54
SEGMENTS = 1 << 64 - SEGMENT_SHIFT
#: Words of 64 bits in a segment at least, so that a few frequent n-grams do not fill it.
LEAST_SEGMENT = 16
#: Hashes that are looked up together; their arrays stay in a core's cache.
LOOKUP = 1 << 15
#: Weight of the bigram estimate beside that of single words.
BIGRAM_WEIGHT = 0.2
BLOCK_TOKENS = 1 << 20
#: Stands for the end of a text, which is also what its first word follows; no word contains a space.
END = xxhash.xxh64_intdigest(b" ")


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit mix of every value, different for every salt."""
    x = x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _mixed(before, 1) + word


@dataclass
class CountFilter:
    """Approximate counts of hashed n-grams.

    An n-gram of count c is stored once for each level up to that of c, and
    read by probing level after level until one is missing. What was stored is
    never missed; an absent n-gram is found with the chance that PROBES bits
    are set: about one in 50 when the filter holds as many levels as it is made for.
    """

    bits: np.ndarray
    least: int
    #: The level of the highest count there can be; lookups end there even where all bits are set.
    top: int

    @staticmethod
    def levels(counts: np.ndarray, least: int) -> np.ndarray:
        return 1 + np.floor(np.log(counts / least) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)

    @staticmethod
    def walk(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each n-gram's probes begin, and the step from one to the next through all levels."""
        return _mixed(hashes, 2), _mixed(hashes, 3) | np.uint64(1)

    @staticmethod
    def places(begin: np.ndarray, step: np.ndarray, level: int, segment_bits: int) -> Iterator[np.ndarray]:
        """Bit places, within its segment, of each n-gram at a level."""
        for probe in range(level * PROBES, (level + 1) * PROBES):
            yield ((begin + np.uint64(probe) * step) >> np.uint64(32)) * np.uint64(segment_bits) >> np.uint64(32)

    def level_of(self, hashes: np.ndarray, most: float = math.inf) -> np.ndarray:
        """The highest stored level, up to ``most``, of each n-gram; 0 where it is absent."""
        if len(hashes) > LOOKUP:
            return np.concatenate([self.level_of(hashes[i : i + LOOKUP], most) for i in range(0, len(hashes), LOOKUP)])
        levels = np.zeros(len(hashes), np.int64)
        alive, level, segment_bits = np.arange(len(hashes)), 0, len(self.bits) // SEGMENTS * 8
        start, (begin, step) = (hashes >> np.uint64(SEGMENT_SHIFT)) * np.uint64(segment_bits), self.walk(hashes)
        while len(alive) and level < min(most, self.top):
            level += 1
            found = np.ones(len(alive), bool)
            for place in self.places(begin, step, level, segment_bits):
                at = start + place
                found &= (self.bits.take((at >> np.uint64(3)).view(np.int64)) >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            alive, start, begin, step = alive[found], start[found], begin[found], step[found]
            levels[alive] = level
        return levels

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """The middle of each n-gram's level; 0 where it is absent."""
        levels = self.level_of(hashes)
        return np.where(levels > 0, self.least * LEVEL_BASE ** (levels - 0.5), 0.0)


def _hashed(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first text, last text + 1, hashes) of blocks of whole texts; END closes every text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        words = (text.as_py() or b"").lower().split()
        held.append(np.array([*map(xxhash.xxh64_intdigest, words), END], np.uint64))
        size += len(words) + 1
        if size >= BLOCK_TOKENS or i == len(texts) - 1:
            yield first, i + 1, np.concatenate(held)
            first, held, size = i + 1, [], 0


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token ahead of each one; END ahead of a text's first word."""
    return np.concatenate((np.array([END], np.uint64), tokens[:-1]))


def _counted(texts: DataFrame, hashes: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(segment, hash, n) over all texts of what ``hashes`` makes of their tokens.

    Each batch counts its own first. Counts are dealt by segment, as the
    filter's builder needs them, so they are shuffled once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [hashes(tokens) for _, _, tokens in _hashed(batch.column(0))]
            found, n = np.unique(np.concatenate(made) if made else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["hash", "n"])

    counted = texts.mapInArrow(count, "hash long, n long").withColumn("segment", F.shiftrightunsigned("hash", SEGMENT_SHIFT))
    return counted.repartition("segment").groupBy("segment", "hash").agg(F.sum("n").alias("n"))


def build_filter(counts: DataFrame, tokens: int, size: int) -> CountFilter:
    """A filter of all n-grams (segment, hash, n), none of which is counted more than ``tokens`` times.

    Each task sets the bits of whole segments. The filter that the driver
    puts together and sends to the workers has eight bits for each of ``size``
    levels.
    """
    segment_bits = 64 * max(LEAST_SEGMENT, size * FILTER_BITS // SEGMENTS // 64)

    def segment(table: pa.Table) -> pa.Table:
        hashes = table["hash"].to_numpy().view(np.uint64)
        levels = CountFilter.levels(table["n"].to_numpy(), 1)
        bits = np.zeros(segment_bits, np.uint8)
        begin, step = CountFilter.walk(hashes)
        for level in range(1, int(levels.max()) + 1):
            reached = levels >= level
            for place in CountFilter.places(begin[reached], step[reached], level, segment_bits):
                bits[place] = 1
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"segment": pa.array([int(hashes[0] >> np.uint64(SEGMENT_SHIFT))], pa.int64()), "bits": pa.array([packed], pa.binary())})

    built = stage(counts.groupBy("segment").applyInArrow(segment, "segment long, bits binary"), "filter")
    bits = np.zeros((SEGMENTS, segment_bits // 8), np.uint8)
    # The driver reads one part at a time, so it holds the filter only once.
    for row in built.df.toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    built.drop()
    return CountFilter(bits.reshape(-1), 1, int(CountFilter.levels(np.array([max(tokens, 1)]), 1)[0]))


def _parts(size: int, most: int) -> int:
    """The power of two of parts that ``size`` is split into so that each has at most about ``most``."""
    return 1 << max(0, -(-size // most) - 1).bit_length()


@dataclass(frozen=True)
class Share:
    """The bigrams of one pass: those whose first word, second word and own hash end in given bits."""

    word_parts: int
    pair_parts: int
    before: int
    word: int
    pair: int

    @property
    def passes(self) -> int:
        return self.word_parts**2 * self.pair_parts

    def holds(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        last, own = np.uint64(self.word_parts - 1), np.uint64(self.pair_parts - 1)
        return (before & last == self.before) & (word & last == self.word) & (_pairs(before, word) & own == self.pair)


@dataclass
class LanguageModel:
    """Word and bigram counts of a training corpus for one share of the bigrams, for scoring on the workers."""

    tokens: int
    vocabulary: int
    share: Share
    first_words: CountFilter
    words: CountFilter
    bigrams: CountFilter

    def log_probabilities(self, tokens: np.ndarray, distinct: np.ndarray, which: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it, 0 for tokens of other shares; ``tokens`` is ``distinct[which]``."""
        before = _before(tokens)
        mine = np.flatnonzero(self.share.holds(before, tokens))
        known = self.words.counts(distinct)
        first_known = known if self.first_words is self.words else self.first_words.counts(distinct)
        # The last token is an END, as is what the first one follows.
        count, ahead = known[which][mine], first_known[np.roll(which, 1)][mine]
        both = (count > 0) & (ahead > 0)
        # Frequent bigrams take the most probes and recur the most, so each is looked up once.
        bigrams, place = np.unique(_pairs(before[mine], tokens[mine])[both], return_inverse=True)
        pair = np.zeros(len(mine))
        pair[both] = self.bigrams.counts(bigrams)[place]
        alone = (count + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))
        follows = np.minimum(1.0, pair / np.maximum(ahead, 1))
        logs = np.zeros(len(tokens))
        logs[mine] = np.log10(BIGRAM_WEIGHT * follows + (1 - BIGRAM_WEIGHT) * alone)
        return logs


def shares(texts: DataFrame, tokens: int, vocabulary: int, most: int = MOST_NGRAMS) -> tuple[list[Share], int]:
    """The passes in which filters of ``most`` levels hold every n-gram, and the levels of bigrams in each."""
    size = tokens
    if tokens > most:

        def sample(tokens: np.ndarray) -> np.ndarray:
            pairs = _pairs(_before(tokens), tokens)
            return pairs[(pairs >> np.uint64(32)) % np.uint64(PAIR_SAMPLE) == 0]

        size = min(tokens, PAIR_LEVELS * PAIR_SAMPLE * _counted(texts, sample).count())
    of_words = _parts(WORD_LEVELS * vocabulary, most)
    of_pairs = _parts(-(-size // of_words**2), most)
    each = product(range(of_words), range(of_words), range(of_pairs))
    return [Share(of_words, of_pairs, *which) for which in each], -(-size // (of_words**2 * of_pairs))


def models(texts: DataFrame, counts: DataFrame, tokens: int, vocabulary: int, most: int = MOST_NGRAMS) -> Iterator[LanguageModel]:
    """The model of all ``texts`` (one binary column), one share of the bigrams after the other.

    ``counts`` has the texts' words (segment, hash, n). Every word and bigram
    is in the filters, however rare; only the number of shares grows with the
    corpus, not what the driver and the workers hold at a time.
    """
    passes, size = shares(texts, tokens, vocabulary, most)

    def words_of(part: int, parts: int) -> CountFilter:
        mine = counts.filter(F.col("hash").bitwiseAND(F.lit(parts - 1)) == part)
        return build_filter(mine, tokens, -(-WORD_LEVELS * vocabulary // parts))

    first_words = words = None
    for i, share in enumerate(passes):

        def of_share(tokens: np.ndarray, share: Share = share) -> np.ndarray:
            before = _before(tokens)
            mine = share.holds(before, tokens)
            return _pairs(before[mine], tokens[mine])

        if i == 0 or share.before != passes[i - 1].before:
            first_words = words_of(share.before, share.word_parts)
        if share.word == share.before:
            words = first_words
        elif share.word != passes[i - 1].word:
            words = words_of(share.word, share.word_parts)
        yield LanguageModel(tokens, vocabulary, share, first_words, words, build_filter(_counted(texts, of_share), tokens, size))


def _added_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """(row, score) of every text (row, text): what the tokens of the model's share add to its score."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, tokens in _hashed(batch.column(1)):
                ends = np.flatnonzero(tokens == END)
                logs = shared.value.log_probabilities(tokens, *np.unique(tokens, return_inverse=True))
                sums = np.add.reduceat(logs, np.concatenate(([0], ends[:-1] + 1)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(sums)], names=["row", "score"])

    return texts.mapInArrow(score, "row long, score double")


def score_texts(docs: DataFrame, held_out: str, text_col: str = "text", most: int = MOST_NGRAMS) -> DataFrame:
    """Add scores to ``docs``, learnt from the rows whose ``held_out`` is false.

    n_tokens, n_known and train_tokens count tokens of the text, those seen in
    training, and all of training. base_score is the smoothed log10
    probability of the text's words alone, from exact counts; score is the
    model's. A null text is empty: its one token is its end. Without training
    rows every token is unknown. Where filters of ``most`` levels do not
    hold all n-grams, the texts are read once for each share of them and their
    scores are added up. Columns of ``docs`` named like the added ones
    are replaced; repeated rows are scored alike.
    """
    spark = docs.sparkSession
    texts = docs.filter(~F.col(held_out)).select(F.col(text_col).cast("binary").alias("text"))
    # Tokens are words in ASCII lower case and one end for each text.
    counts = stage(_counted(texts, lambda tokens: tokens), "words").df
    trained = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    passes = models(texts, counts, trained.n, trained.v, most)
    least = max(1, -(-trained.n // MOST_FREQUENT))
    frequent = counts.filter(F.col("n") >= least).toArrow()
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = next(passes)
    shared = spark.sparkContext.broadcast((model, hashes[order], frequent["n"].to_numpy()[order]))
    total = trained.n + 0.5 * (trained.v + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hashes, n = shared.value
        for batch in batches:
            for first, last, tokens in _hashed(batch.column(1)):
                ends = np.flatnonzero(tokens == END)
                starts = np.concatenate(([0], ends[:-1] + 1))
                distinct, which = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(hashes, distinct), max(len(hashes) - 1, 0))
                found = hashes[at] == distinct if len(hashes) else np.zeros(len(distinct), bool)
                exact = np.zeros(len(distinct))
                exact[found] = np.log10((n[at[found]] + 0.5) / total)
                text = np.repeat(np.arange(last - first), ends - starts + 1)
                rest = ~found[which]
                keys, times = np.unique(text[rest] * len(distinct) + which[rest], return_counts=True)
                offsets = np.searchsorted(keys, np.arange(last - first + 1) * len(distinct)).astype(np.int32)
                rare = pa.StructArray.from_arrays(
                    [pa.array(distinct[keys % len(distinct)].view(np.int64)), pa.array(times)], names=["hash", "times"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(ends - starts + 1),
                        pa.array(np.add.reduceat(found[which].astype(np.int64), starts)),
                        pa.array(np.add.reduceat(exact[which], starts)),
                        pa.array(np.add.reduceat(model.log_probabilities(tokens, distinct, which), starts)),
                        pa.ListArray.from_arrays(pa.array(offsets), rare),
                    ],
                    names=["doc", "n_tokens", "known", "exact", "score", "rare"],
                )

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    carried = [c for c in docs.columns if c not in (*added, text_col)]
    numbered = docs.select(
        F.struct(F.monotonically_increasing_id().alias("row"), F.struct(*carried).alias("doc")).alias("doc"), F.col(text_col).cast("binary").alias("text")
    )
    if model.share.passes > 1:
        numbered = stage(numbered, "texts").df
    kind = f"doc {numbered.schema['doc'].dataType.simpleString()}, n_tokens long, known long, exact double, score double"
    scored = numbered.mapInArrow(score, f"{kind}, rare array<struct<hash: long, times: long>>")
    rows = stage(scored.select("doc.*", "n_tokens", "known", "exact", "score", "rare"), "scores").df
    shared.destroy()
    scores = rows.select("row", "score")
    for model in passes:
        scores = scores.union(stage(_added_scores(numbered.select("doc.row", "text"), model), "scores").df)
    if model.share.passes > 1:
        rows = rows.drop("score").join(scores.groupBy("row").agg(F.sum("score").alias("score")), "row")
    rare = (
        rows.select("row", F.inline("rare"))
        .join(counts.select("hash", "n"), "hash", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / total)).alias("rare_exact"),
        )
    )
    return rows.join(rare, "row", "left").select(
        "doc.*",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(trained.n).cast("long").alias("train_tokens"),
        (F.col("exact") + F.coalesce("rare_exact", F.lit(0.0))).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a fifth of them, by a hash of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), "held_out")
