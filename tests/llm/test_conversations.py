"""Repair of conversations against an exhaustive search."""

from __future__ import annotations

import heapq
import random
import re

from flightlens.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WHOLE, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def searched(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """All edit sequences in the order of cost and initials, until one gives a legal conversation."""
    names = {"u": "user", "a": "assistant"}
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, i, out = heapq.heappop(heap)
        roles = "".join(role[:1] or "?" for role, _ in out)
        if not BEGUN.match(roles):
            continue
        if i == len(turns) and WHOLE.match(roles):
            return cost, audit, list(out)
        for role in names.values():
            heapq.heappush(heap, (cost + 3, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            role, text = turns[i]
            said = text.rstrip(" \t\n\v\f\r")
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, out))
            if said and turns[i] not in turns[:i]:
                late = 0 if said[-1] in ".!?" else 3
                heapq.heappush(heap, (cost + late, audit + "K", i + 1, (*out, turns[i])))
                for other in names.values():
                    heapq.heappush(heap, (cost + 3 + late, audit + "R", i + 1, (*out, (other, text))))


def test_equals_an_exhaustive_search(spark):
    # Invented turns; few texts, so that some repeat.
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Well.\n"]
    conversations = {c: [(draw.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), draw.choice(texts))
                         for _ in range(draw.randint(1, 5))] for c in range(150)}
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        cost, audit, repaired = searched(turns)
        assert (found[c].cost, found[c].audit, [tuple(t) for t in found[c].turns]) == (cost, audit, repaired)


def test_counts_nulls_ties_and_long_conversations(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 0, "user", "Hi.", ""), (1, 4, "assistant", "so", ""), (1, None, None, None, ""),
            (None, 1, "user", "Hi.", ""), (2, None, "user", "b.", ""), (2, None, "assistant", "a.", "")]
    rows += [(3, i, "user", f"{i}.", "") for i in range(20_001)] + [(4, 0, "user", "word " * 400_000 + ".", "")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = found[1]
    # The null turn comes first and is blank; the repeat must go; the last turn breaks off.
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (3, 1, 1, 1, 2, 11, "DKDK")
    assert (found[None].gaps, found[None].cost, found[None].audit) == (0, 3, "KI")
    # Turns without a number are read in the order of their roles.
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 6, "IKKI")
    assert (found[3].cost, len(found[3].turns)) == (30_003, 20_002)
    assert found[4].turns[0].text == rows[-1][3]


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
