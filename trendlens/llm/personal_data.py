"""Personal data found by patterns, and by contexts learnt from what the patterns find."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import lower_ascii, read_table
from trendlens.sources.staging import stage

#: Kinds in the order of their reports. A match may begin only where a run of its characters begins or the last
#: match ended, and repeated groups do not backtrack; the matches are the leftmost and longest all the same.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Words with a digit or an at sign, and runs of such words, are what contexts can reveal.
SLOT_WORD = r"[^\s0-9@]*+[0-9@]\S*+"
SLOT = rf"(?<!\S){SLOT_WORD}(?:\x20{SLOT_WORD})*+"
#: Array entries that are summed or searched as one block, so that a text's time grows little faster than its spans.
BLOCK = 128
#: A context must lead to this many different seeds.
LEAST_SEEDS = 3
#: Up to so many contexts are sent to the workers; more are joined by shuffling, with the same result.
MOST_SENT = 1 << 18
#: Share of a context's occurrences that must lead to identifiers.
LEAST_CONFIDENCE = 0.5
ROUNDS = 3


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks_of(values: Column) -> Column:
    """The array cut into arrays of up to BLOCK entries; the last one may be empty."""
    return once(
        values,
        lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda i: F.slice(v, i * BLOCK + 1, F.lit(BLOCK))),
    )


def running_sums(values: Column) -> Column:
    """The sum of an integer array up to and with each of its entries."""

    def last(sums: Column) -> Column:
        return F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))

    def of_block(block: Column) -> Column:
        return F.aggregate(block, F.expr("cast(array() as array<int>)"), lambda sums, v: F.concat(sums, F.array(last(sums) + v)))

    def joined(blocks: Column) -> Column:
        return once(
            of_block(F.transform(blocks, last)),
            lambda ends: F.flatten(
                F.transform(blocks, lambda block, i: F.transform(block, lambda v: v + F.coalesce(F.get(ends, i - 1), F.lit(0))))
            ),
        )

    return once(F.transform(blocks_of(values), of_block), joined)


def spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as (start, end, value, gap), places in code points.

    ``gap`` is the text between a match and the one before it; the lengths of
    gaps and matches give the places.
    """

    def placed(match: Column) -> Column:
        lengths = F.transform(match["values"], lambda v, i: F.length(v) + F.length(F.get(match["gaps"], i)))
        return once(
            running_sums(lengths),
            lambda ends: F.transform(
                match["values"],
                lambda v, i: F.struct(
                    (F.get(ends, i) - F.length(v)).alias("start"),
                    F.get(ends, i).alias("end"),
                    v.alias("value"),
                    F.get(match["gaps"], i).alias("gap"),
                ),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = once(F.struct(values.alias("values"), F.split(text, pattern, -1).alias("gaps")), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,value:string,gap:string>>)"))


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        # Luhn's rule: every second digit from the right counts double, less nine where that has two digits.
        reversed_ = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
        worth = F.transform(reversed_, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
        return F.length(digits).between(14, 19) & (F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0)
    return F.lit(True)


def _found(text: Column) -> Column:
    """Spans of all kinds as (start, kind number, end)."""

    def of_kind(number: int, kind: str) -> Column:
        valid = F.filter(spans(text, PATTERNS[kind]), lambda s: _passes(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*[of_kind(i, kind) for i, kind in enumerate(KINDS)]))


def _last_words(text: Column, n: int) -> Column:
    return F.substring_index(F.trim(F.regexp_replace(text, r"\s+", " ")), " ", -n)


def _slots(text: Column, seeds: Column) -> Column:
    """Identifier-like runs of words with a context, and the kind of the seed each one holds, if any.

    Contexts are the two words and the single word ahead of a run, of any length.
    """

    def seed_kind(s: Column, blocks: Column) -> Column:
        near = F.filter(blocks, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
        inside = F.filter(F.flatten(near["seeds"]), lambda seed: (seed["start"] < s["end"]) & (seed["end"] > s["start"]))
        return F.get(inside, F.lit(0))["kind"]

    def contexts(runs: Column, tails: Column, i: Column) -> Column:
        # Two runs and the gaps after them hold two words at least.
        ahead = F.concat_ws(" ", F.get(runs, i - 2)["value"], F.get(tails, i - 1), F.get(runs, i - 1)["value"], F.get(tails, i))
        return once(
            lower_ascii(_last_words(ahead, 2)),
            lambda two: F.filter(F.array_distinct(F.array(two, F.substring_index(two, " ", -1))), lambda c: c != ""),
        )

    def slots(runs: Column, tails: Column, blocks: Column) -> Column:
        def slot(s: Column, i: Column) -> Column:
            value = F.regexp_replace(s["value"], r"[\p{Punct}&&[^)]]+$", "")
            return F.struct(
                s["start"].alias("start"),
                (s["start"] + F.length(value)).alias("end"),
                value.alias("value"),
                contexts(runs, tails, i).alias("contexts"),
                seed_kind(s, blocks).alias("kind"),
            )

        return F.filter(F.transform(runs, slot), lambda s: (F.size(s["contexts"]) > 0) & (s["end"] > s["start"]))

    bounded = F.transform(
        blocks_of(seeds), lambda b: F.struct(F.get(b, F.lit(0))["start"].alias("start"), F.array_max(b["end"]).alias("end"), b.alias("seeds"))
    )
    return once(
        spans(text, SLOT),
        lambda runs: once(
            F.transform(runs, lambda s: _last_words(s["gap"], 2)), lambda tails: once(bounded, lambda blocks: slots(runs, tails, blocks))
        ),
    )


def learn_contexts(slots: DataFrame, texts: DataFrame) -> DataFrame:
    """(context, leads_to): contexts that reveal identifiers, each with the kind that it mostly leads to.

    ``slots`` has (context, value, kind), kind null where no pattern knows the
    value; ``texts`` has one column of all texts. Contexts and the values they
    lead to form a graph. A context's confidence is the sum of its values'
    scores over all its occurrences in the texts, also those that lead to plain words; a value's score
    is the chance that not all of its contexts err, and 1 for a seed. The two
    words and the single word before a value are one piece of evidence, so
    the stronger of the two lengths counts.
    """
    seeds = slots.filter("kind is not null")
    # A value counts once for a context, under the first of its kinds.
    values = seeds.groupBy("context", "value").agg(F.min("kind").alias("kind"), F.count("*").alias("n"))
    kinds = values.groupBy("context", "kind").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    candidates = (
        kinds.groupBy("context")
        .agg(F.sum("different").alias("different"), F.max(F.struct("n", (-F.col("kind")).alias("kind"))).alias("most"))
        .filter(F.col("different") >= LEAST_SEEDS)
        .select("context", (-F.col("most.kind")).alias("leads_to"))
    )
    candidates = stage(candidates, "contexts").df
    n = candidates.count()
    if not n:
        return candidates

    def sent(contexts: DataFrame) -> DataFrame:
        return F.broadcast(contexts) if n <= MOST_SENT else contexts

    words = F.split(lower_ascii(F.trim("text")), r"\s+")
    two = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda w, after: F.concat(w, F.lit(" "), after))
    # The last word has none after it: null, which joins nothing.
    found = texts.toDF("text").select(F.explode(F.concat(words, two)).alias("context"))
    if n <= MOST_SENT:
        found = found.join(sent(candidates.select("context")), "context", "left_semi")
    occurrences = found.groupBy("context").agg(F.count("*").alias("occurrences"))
    contexts = stage(occurrences.join(sent(candidates), "context"), "contexts").df
    edges = stage(
        slots.join(sent(contexts), "context")
        .groupBy("context", "leads_to", "occurrences", "value")
        .agg(F.count("*").alias("n"), F.max(F.col("kind").isNotNull().cast("double")).alias("seed")),
        "contexts",
    ).df
    scored = edges.withColumn("score", F.col("seed"))
    for turn in range(ROUNDS):
        confidence = scored.groupBy("context", "leads_to").agg(
            F.least(F.sum(F.col("n") * F.col("score")) / F.first("occurrences"), F.lit(0.999)).alias("confidence")
        )
        if turn < ROUNDS - 1:
            backed = edges.join(sent(confidence.select("context", "confidence")), "context")
            # Only contexts of two words hold a space.
            errs = [F.sum(F.when(F.contains("context", F.lit(" ")) == two_words, F.log(1 - F.col("confidence"))).otherwise(0.0)) for two_words in (True, False)]
            values = backed.groupBy("value").agg((1 - F.exp(F.least(*errs))).alias("chance"))
            scored = edges.join(values, "value").withColumn("score", F.greatest("seed", "chance"))
    return stage(confidence.filter(F.col("confidence") >= LEAST_CONFIDENCE).select("context", "leads_to"), "contexts").df


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``revealed``: arrays of (start, kind, end) in code points, kind numbered as in KINDS.

    base holds what the patterns find: e-mail and IP addresses, card numbers
    with a valid check digit and international phone numbers. revealed holds
    further identifier-like words that follow a context which, over all
    texts, mostly leads to such data; they overlap no base span. A null text
    has no spans. Repeated rows count as separate texts. Columns of ``docs``
    with the added names are replaced.
    """
    carried = [c for c in docs.columns if c not in ("base", "revealed")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Most texts have neither a digit nor an at sign, and so nothing to look for.
    possible = F.when(text.rlike("[0-9@]"), text)
    found = docs.select(F.struct(*[c for c in carried if c != text_col]).alias("doc"), possible.alias("text"))
    based = found.withColumn("base", F.when(F.col("text").isNotNull(), _found(F.col("text"))))
    slots = F.when(F.size("base") >= 0, _slots(F.col("text"), F.col("base")))
    none = "cast(array() as array<struct<start:int,kind:int,end:int>>)"
    kept = based.select(F.monotonically_increasing_id().alias("row"), "doc", F.coalesce("base", F.expr(none)).alias("base"), slots.alias("slots"))
    rows = stage(kept, "personal").df
    slots = rows.select("row", F.inline("slots"))
    contexts = learn_contexts(slots.select(F.explode("contexts").alias("context"), "value", "kind"), docs.select(text_col))
    revealed = (
        slots.filter("kind is null")
        .select("row", "start", "end", F.posexplode("contexts").alias("place", "context"))
        .join(contexts, "context")
        .groupBy("row", "start", "end")
        .agg(F.min_by("leads_to", "place").alias("kind"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("revealed"))
    )
    return rows.join(revealed, "row", "left").select("doc.*", "base", F.coalesce("revealed", F.expr(none)).alias("revealed"))


def _listed(spans_: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans_), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(F.concat("base", "revealed")).alias("spans")
    )
