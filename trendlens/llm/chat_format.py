"""Chat transcripts repaired to legal turns at least cost, then rendered."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import read_table, running_totals
from trendlens.sources.staging import stage

#: States of a transcript: the role of its last turn. A turn of unknown role has role 0.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = ("", "system", "user", "assistant")
#: The roles that may come next. A transcript may end after any turn.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Costs of the repairs: joining a turn to the one before, giving it another role, inserting an empty turn.
MERGE, RELABEL, INSERT = 2, 3, 4
UNREACHABLE = 1 << 40
#: Turns that are repaired together. Longer transcripts are repaired in runs of runs.
RUN = 256

Costs = Sequence[int]


@cache
def inserted(before: int, after: int) -> tuple[int, ...] | None:
    """The fewest empty turns that lead from state ``before`` to a turn of role ``after``."""
    edge: list[tuple[int, tuple[int, ...]]] = [(before, ())]
    for state, turns in edge:
        if after in NEXT[state]:
            return turns
        edge += [(s, (*turns, s)) for s in NEXT[state] if s not in turns]
    return None


@cache
def turn_costs(role: int) -> tuple[int, ...]:
    """Least cost of a turn of this role from every state (rows) to every state (columns)."""
    costs = []
    for before in STATES:
        for after in STATES:
            turns = inserted(before, after)
            options = [INSERT * len(turns)] if turns is not None else []
            if before == after != START:
                options.append(MERGE)
            costs.append(min(options) + (RELABEL if role != after else 0) if options else UNREACHABLE)
    return tuple(costs)


def run_costs(costs: Sequence[Costs]) -> list[int]:
    """Least cost through a run, from every state to every state."""
    total = [0 if a == b else UNREACHABLE for a in STATES for b in STATES]
    for step in costs:
        total = [
            min(UNREACHABLE, *(total[4 * a + m] + step[4 * m + b] for m in STATES)) for a in STATES for b in STATES
        ]
    return total


def run_states(costs: Sequence[Costs], first: int, last: int) -> list[int]:
    """The states after each step of the cheapest way from ``first`` to ``last``; the lowest state wins a tie."""
    reached, back = [0 if s == first else UNREACHABLE for s in STATES], []
    for step in costs:
        options = [min((reached[m] + step[4 * m + b], m) for m in STATES) for b in STATES]
        reached = [min(UNREACHABLE, cost) for cost, _ in options]
        back.append([m for _, m in options])
    states = [last]
    for came_from in reversed(back):
        states.append(came_from[states[-1]])
    return states[-2::-1]


def _run_costs(runs: pa.Array) -> pa.Array:
    return pa.array([run_costs(r) for r in runs.to_pylist()], pa.list_(pa.int64()))


def _run_states(runs: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    given = zip(runs.to_pylist(), firsts.to_pylist(), lasts.to_pylist(), strict=True)
    return pa.array([run_states(*g) for g in given], pa.list_(pa.int32()))


def _grouped(steps: DataFrame) -> DataFrame:
    """Runs of up to RUN steps, in order: (conv, at, steps, costs)."""
    ordered = F.sort_array(F.collect_list(F.struct("at", "costs")))
    runs = steps.groupBy("conv", F.floor(F.col("at") / RUN).alias("run")).agg(ordered.alias("steps"))
    costs = F.arrow_udf(_run_costs, "array<bigint>")(F.col("steps.costs"))
    return runs.select("conv", F.col("run").alias("at"), "steps", costs.alias("costs"))


def _with_states(steps: DataFrame) -> DataFrame:
    """(conv, at, before, after) of every step: the states around it in the cheapest transcript.

    The costs of a run form a table like a single turn's, so runs are steps of
    longer runs. Once a transcript is one run its end is chosen, and the states
    inside are settled from the longest runs down.
    """
    runs = stage(_grouped(steps), "chat").df
    if runs.filter("at > 0").isEmpty():
        from_start = F.slice("costs", 1, 4)
        last = F.array_position(from_start, F.array_min(from_start)).cast("int") - 1
        settled = runs.select("conv", "steps", F.lit(START).alias("before"), last.alias("after"))
    else:
        states = _with_states(runs.select("conv", "at", "costs"))
        settled = runs.select("conv", "at", "steps").join(states, ["conv", "at"])
    inside = F.arrow_udf(_run_states, "array<int>")(F.col("steps.costs"), F.col("before"), F.col("after"))
    return (
        settled.select("conv", "before", F.col("steps.at").alias("ats"), inside.alias("states"))
        .withColumn("befores", F.expr("slice(concat(array(before), states), 1, size(states))"))
        .select("conv", F.inline(F.arrays_zip("ats", "befores", "states")))
        .toDF("conv", "at", "before", "after")
    )


def _rendered(text: Column, before: Column, after: Column) -> Column:
    """A turn as it follows the state before it: merged, or with its own header after any empty turns."""

    def opening(b: int, a: int) -> str | None:
        turns = inserted(b, a)
        merged = b == a != START and (turns is None or INSERT * len(turns) > MERGE)
        if merged or turns is None:
            return "\n" if merged else None
        empty = "".join(f"<|{ROLES[t]}|>\n<|end|>\n" for t in turns)
        return ("" if b == START else "<|end|>\n") + empty + f"<|{ROLES[a]}|>\n"

    openings = F.array(*[F.lit(opening(b, a)) for b in STATES for a in STATES])
    return F.concat(F.element_at(openings, 4 * before + after + 1), text)


def repaired_transcripts(turns: DataFrame) -> DataFrame:
    """Legal transcripts of all conversations (conv_id, turn, role, text), at the least cost of repairs.

    A legal transcript has an optional system turn, then user and assistant
    in turns. Roles are read without regard to case and outer spaces; any
    other role, null included, must be given a new one. A null text is empty.
    Turns are taken by number, nulls first and ties in input order, and
    repeated turns are merged like any others. Turns with a null conv_id form
    one conversation. Other columns are not read.

    Returns (conv_id, part, n_turns, n_merged, n_relabelled, n_inserted,
    transcript). A conversation of up to 256 turns has one part; the
    transcript of a longer one is that of its parts, in order.
    """
    known = F.array(*map(F.lit, ROLES[1:]))
    role = F.array_position(known, F.coalesce(F.lower(F.trim("role")), F.lit(""))).cast("int")
    numbered = running_totals(
        turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one")),
        "one",
        ["turn"],
        ["conv_id"],
        label="turns",
    ).select(F.struct("conv_id").alias("conv"), F.col("position").alias("at"), "role", "text")
    placed = stage(numbered, "turns").df
    by_role = F.array(*[F.array(*[F.lit(c).cast("long") for c in turn_costs(r)]) for r in STATES])
    states = _with_states(placed.select("conv", "at", F.element_at(by_role, F.col("role") + 1).alias("costs")))
    n_inserted = F.array(*[F.lit(len(inserted(b, a) or ())) for b in STATES for a in STATES])
    merged = (F.col("before") == F.col("after")).cast("long")
    repaired = placed.join(states, ["conv", "at"]).select(
        "conv",
        "at",
        merged.alias("merged"),
        (F.col("role") != F.col("after")).cast("long").alias("relabelled"),
        F.when(merged == 1, 0).otherwise(F.element_at(n_inserted, 4 * F.col("before") + F.col("after") + 1)).alias("inserted"),
        _rendered(F.col("text"), F.col("before"), F.col("after")).alias("piece"),
    )
    parts = repaired.groupBy("conv", F.floor(F.col("at") / RUN).alias("part")).agg(
        F.count("*").alias("n_turns"),
        F.sum("merged").alias("n_merged"),
        F.sum("relabelled").alias("n_relabelled"),
        F.sum("inserted").cast("long").alias("n_inserted"),
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
    )
    ends = placed.groupBy("conv").agg(F.floor(F.max("at") / RUN).alias("last"))
    text = F.concat(F.array_join("pieces.piece", ""), F.when(F.col("part") == F.col("last"), "<|end|>\n").otherwise(""))
    return parts.join(ends, "conv").select(
        "conv.conv_id", "part", "n_turns", "n_merged", "n_relabelled", "n_inserted", text.alias("transcript")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a repaired transcript, ready for chat training."""
    return repaired_transcripts(read_table(spark, data_dir, "conversations"))
