"""Repaired transcripts against a search over all legal role sequences."""

import itertools

from trendlens.llm import chat_format as chat

ROLES = {"system": 1, "user": 2, "assistant": 3}


def cheapest(roles):
    best = chat.UNREACHABLE
    for states in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, before = 0, 0
        for role, after in zip(roles, states, strict=True):
            cost += chat.turn_costs(ROLES.get(role, 0))[4 * before + after]
            before = after
        best = min(best, cost)
    return best


def test_repairs_cost_least_and_long_conversations_split(spark, monkeypatch):
    monkeypatch.setattr(chat, "RUN", 3)
    # Made-up conversations with wrong, unknown and missing roles.
    talks = {
        1: ["user", "assistant"],
        2: ["assistant", "assistant", "user", "system", None, "user", "user", "assistant"],
        3: ["system"],
        4: ["tool", "tool", "user", "assistant", "user", "user", "user"],
        None: [None],
    }
    rows = [(c, i, r, f"<{i}>", 0) for c, roles in talks.items() for i, r in enumerate(roles)]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at int")
    found = chat.repaired_transcripts(given).orderBy("conv_id", "part").collect()
    for conv, roles in talks.items():
        parts = [r for r in found if r.conv_id == conv]
        cost = sum(chat.MERGE * r.n_merged + chat.RELABEL * r.n_relabelled + chat.INSERT * r.n_inserted for r in parts)
        assert cost == cheapest(roles)
        whole = "".join(r.transcript for r in parts)
        assert all(f"<{i}>" in whole for i in range(len(roles)))
        order = [line[2:-2] for line in whole.split("\n") if line in {f"<|{r}|>" for r in ROLES}]
        state = 0
        for role in order:
            assert ROLES[role] in chat.NEXT[state]
            state = ROLES[role]
        assert whole.count("<|end|>") == len(order)


def test_no_turns_give_no_transcripts(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.repaired_transcripts(none).count() == 0
