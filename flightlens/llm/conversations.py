"""Repair of conversations whose turns are blank, repeated, cut off or out of order."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
#: What a repaired conversation ends with so far: nothing, a system turn, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The role that may follow, apart from one system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
OF_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, turns array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each turn: blank, said before with the same role, or without a closing mark."""
    seen, found = set(), []
    for turn in turns:
        said = turn[1].rstrip(SPACES)
        found.append(BLANK if not said else DUPLICATE if turn in seen else FINE if said[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def suffix_bounds(roles: list[int | None], found: list[int]) -> list[tuple[int, int, int, int]]:
    """For each turn and last role, a cost that repairing the turns from there on can't go below.

    The bounds leave out that a conversation must end with an answer.
    """
    after_user = after_answer = at_start = 0
    bounds = [(0, 0, 0, 0)]
    for role, fault in zip(reversed(roles), reversed(found)):
        late = UNFINISHED * (fault == TRUNCATED)
        user, answer, start = after_user + DELETE, after_answer + DELETE, at_start + DELETE
        if fault <= TRUNCATED:
            answer = min(answer, late + after_user + (KEEP if role == USER else REROLE))
            user = min(user, late + after_answer + (KEEP if role == ASSISTANT else REROLE))
            if role == SYSTEM:
                start = min(start, late + after_answer)
        user, answer = min(user, answer + INSERT), min(answer, user + INSERT)
        after_user, after_answer, at_start = user, answer, min(start, answer)
        bounds.append((at_start, after_answer, after_user, after_answer))
    return bounds[::-1]


def edits_from(i: int, last: int, roles: list[int | None], found: list[int]) -> Iterator[tuple[str, int, int, int]]:
    """Edits open at turn ``i``, by their initials: initial, cost, next turn and then last role."""
    after = NEXT[last]
    if i == len(roles):
        yield "I", INSERT, i, after
        return
    yield "D", DELETE, i + 1, last
    yield "I", INSERT, i, after
    if found[i] <= TRUNCATED:
        late = UNFINISHED * (found[i] == TRUNCATED)
        if roles[i] == after or roles[i] == SYSTEM and last == NOTHING:
            yield "K", KEEP + late, i + 1, roles[i]
        if roles[i] != after:
            yield "R", REROLE + late, i + 1, after


def cheapest_edits(roles: list[int | None], found: list[int]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the least in ASCII order among equals.

    The result must be empty, or an optional system turn and then pairs of a user's turn and its answer.
    A depth-first search takes edits in the order of their initials.  A first dive along the
    lowest bounds gives the incumbent.  A prefix is left when its cost and bound exceed the incumbent,
    or when an earlier prefix reached the same turn and last role as cheaply: of two
    with equal cost, the earlier one is the lesser in ASCII order.
    """
    count, bounds = len(roles), suffix_bounds(roles, found)
    i, last, cost, audit = 0, NOTHING, 0, []
    while i < count or last in (SYSTEM, USER):
        letter, more, i, last = min(edits_from(i, last, roles, found), key=lambda e: (e[1] + bounds[e[2]][e[3]], -e[2]))
        cost += more
        audit.append(letter)
    best, found_by_search = (cost, "".join(audit)), False
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [("", 0, 0, 0, NOTHING)]
    while stack:
        letter, depth, cost, i, last = stack.pop()
        if cost + bounds[i][last] > best[0] - found_by_search or reached.get((i, last), cost + 1) <= cost:
            continue
        reached[i, last] = cost
        del path[max(depth - 1, 0):]
        path.append(letter)
        if i == count and last in (NOTHING, ASSISTANT):
            best, found_by_search = min(best, (cost, "".join(path))), True
            continue
        stack += [(step, depth + 1, cost + more, at, then)
                  for step, more, at, then in edits_from(i, last, roles, found)][::-1]
    return best


def edited(turns: list[tuple[str, str]], roles: list[int | None], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits; what an edit leaves open follows from the role before it."""
    out, i, last = [], 0, NOTHING
    for letter in audit:
        if letter == "K":
            out.append(turns[i])
            last = roles[i]
        elif letter != "D":
            last = NEXT[last]
            out.append((NAMES[last], turns[i][1] if letter == "R" else ""))
        i += letter != "I"
    return out


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair each conversation at the least cost, so that users and assistants take turns.

    Turns (``conv_id``, ``turn``, ``role``, ``text``) are read in the order of ``turn``, nulls first,
    then of role and text.  Only the first letter of a role counts: s, u or a.  The result has at
    most one system turn, at its start, and then pairs of a user's turn and an assistant's.
    Keeping a turn costs 0, giving it another role 3, deleting it 4, inserting an empty one 3,
    and a kept turn without a closing mark 3 more.  Blank turns and word-for-word repeats of an
    earlier turn must go.

    Returns one row per conversation: ``conv_id``; ``gaps`` (numbers missing between the first and
    last ``turn``); ``blank``, ``duplicate`` and ``truncated`` turns, each counted by its first fault;
    ``illegal`` (neighbours whose roles can't follow each other); ``cost``; ``audit``, the edits'
    initials in order (K, R, D, I); and the repaired ``turns`` (role, text).  A null role or text
    counts as one space, a null ``conv_id`` as a conversation of its own.  An empty
    table gives an empty one, and other columns are ignored.  A conversation is one row, so it must fit in a task's memory.
    """
    said = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said")))
    numbers = F.array_distinct(F.array_compact("said.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            spoken = batch.column(2).flatten()
            pairs = list(zip(spoken.field("role").to_pylist(), spoken.field("text").to_pylist()))
            ends = batch.column(2).value_lengths().to_pylist()
            rows, at = [], 0
            for size in ends:
                turns, at = pairs[at:at + size], at + size
                initials = [role[:1] for role, _ in turns]
                roles, found = [OF_INITIAL.get(x) for x in initials], faults(turns)
                cost, audit = cheapest_edits(roles, found)
                rows.append((found.count(BLANK), found.count(DUPLICATE), found.count(TRUNCATED),
                             sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                             [{"role": role, "text": text} for role, text in edited(turns, roles, audit)]))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 pa.array(columns[5], pa.string()), pa.array(columns[6], kind)],
                names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])

    return whole.select("conv_id", gaps.cast("long").alias("gaps"), "said").mapInArrow(repaired, REPAIRED)
