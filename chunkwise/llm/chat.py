"""Repair the roles of chat turns at the lowest cost, then render the chat.

A legal chat is accepted by a small automaton: perhaps a system turn, then user
and assistant in turn, with the assistant last. A dynamic programme over its
states chooses, for each recorded turn, whether to keep it, to merge it into
the turn before, to relabel it, or to insert an empty turn first.

Long conversations are cut into blocks. The cheapest way through a block, for
each state before and after it, is a small table; the tables of a conversation
are chained to fix the states at the borders, and each block is then repaired
by itself. So one endless conversation is spread over many tasks.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: The states: nothing said yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWERS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1, 2, 3, 1
#: Turn numbers that make up a block.
BLOCK_TURNS = 512
_FAR = 1 << 40

#: How a rendered turn begins and ends.
OPENING, CLOSING = "<|{}|>\n", "\n<|end|>\n"


@lru_cache(maxsize=None)
def _filling(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make ``role`` legal after ``state``; None if none do."""
    reached = {state: ()}
    for _ in ROLES:
        for s, between in list(reached.items()):
            if role in FOLLOWERS[s]:
                return between
        for s, between in list(reached.items()):
            for r in FOLLOWERS[s]:
                reached.setdefault(r, (*between, r))
    return None


@lru_cache(maxsize=None)
def _choices(role: str | None) -> list[list[tuple[int, int, str, tuple[int, ...]]]]:
    """For each state, (cost, next state, action, empty turns before) of every way to take a turn of ``role``."""
    table = []
    for state in range(4):
        ways = []
        for new in (SYSTEM, USER, ASSISTANT):
            label = 0 if ROLES[new - 1] == role else RELABEL if role in ROLES else NAME_UNKNOWN
            if new == state:
                ways.append((label + MERGE, new, "merge", ()))
            between = _filling(state, new)
            if between is not None:
                ways.append((label + INSERT * len(between), new, "relabel" if label else "keep", between))
        table.append(sorted(ways))
    return table


def closing_turns(state: int) -> tuple[int, ...]:
    """The empty turns needed for a chat to end legally after ``state``."""
    return {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}[state]


def cheapest_paths(roles: list[str | None], start: int) -> tuple[list[int], list[list[tuple | None]]]:
    """The lowest cost to each state after all turns, and how each state was reached at each turn."""
    costs, steps = [0 if s == start else _FAR for s in range(4)], []
    for role in roles:
        after, how = [_FAR] * 4, [None] * 4
        for state, ways in enumerate(_choices(role)):
            for cost, new, action, between in ways:
                if costs[state] + cost < after[new]:
                    after[new], how[new] = costs[state] + cost, (state, action, between)
        costs = after
        steps.append(how)
    return costs, steps


def repair(roles: list[str | None], start: int = START, end: int | None = None) -> list[tuple[int, str, tuple[int, ...]]]:
    """(role, action, empty turns before) for each turn, at the lowest total cost."""
    costs, steps = cheapest_paths(roles, start)
    state = end if end is not None else min(range(4), key=lambda s: costs[s] + INSERT * len(closing_turns(s)))
    path = []
    for how in reversed(steps):
        before, action, between = how[state]
        path.append((state, action, between))
        state = before
    return path[::-1]


def _block_table(roles: pa.Array) -> pa.Array:
    return pa.array([[c for s in range(4) for c in cheapest_paths(r, s)[0]] for r in roles.to_pylist()], pa.list_(pa.int64()), size=len(roles))


def _borders(tables: pa.Array) -> pa.Array:
    """The states before and after each block of a conversation, given the blocks' tables in order."""
    out = []
    for blocks in tables.to_pylist():
        costs, came = [0, _FAR, _FAR, _FAR], []
        for t in blocks:
            ways = [min((costs[s] + t[4 * s + e], s) for s in range(4)) for e in range(4)]
            costs = [c for c, _ in ways]
            came.append([s for _, s in ways])
        end, found = min(range(4), key=lambda s: costs[s] + INSERT * len(closing_turns(s))), []
        for k in reversed(range(len(blocks))):
            found.append({"start": came[k][end], "end": end, "last": k == len(blocks) - 1})
            end = came[k][end]
        out.append(found[::-1])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])), size=len(out))


def _rendered(turns: list[dict], start: int, end: int, last: bool) -> list[dict]:
    """The turns of a block after repair, each with its piece of the rendered chat."""
    rows, is_open = [], start != START

    def add(turn, role: int, action: str, text: str) -> None:
        nonlocal is_open
        if action == "merge":
            piece = "\n" + text
        else:
            piece = CLOSING * is_open + OPENING.format(ROLES[role - 1]) + text
        is_open = True
        rows.append({"turn": turn, "role": ROLES[role - 1], "action": action, "piece": piece})

    for turn, (role, action, between) in zip(turns, repair([t["role"] for t in turns], start, end)):
        for empty in between:
            add(None, empty, "insert", "")
        add(turn["turn"], role, action, turn["text"] or "")
    if last:
        for empty in closing_turns(end):
            add(None, empty, "insert", "")
        rows[-1]["piece"] += CLOSING
    return rows


def _repaired(turns: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("action", pa.string()), ("piece", pa.string())]))
    rows = zip(*(x.to_pylist() for x in (turns, start, end, last)))
    return pa.array([_rendered(*r) for r in rows], kind, size=len(turns))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """The repaired turns of every conversation with their piece of the rendered chat.

    Returns ``conv_col``, position, turn (null for an inserted one), role,
    action (keep, merge, relabel or insert) and piece. A conversation's pieces,
    joined by position, are its rendered text; they stay apart because a
    conversation has no upper length. Turns without a number come first; equal
    numbers are ordered by role and text. A null or unknown role gets the
    cheapest legal one, a null text counts as empty, and rows with a null
    ``conv_col`` make up one conversation.
    """
    block_table = F.arrow_udf(_block_table, "array<bigint>")
    find_borders = F.arrow_udf(_borders, "array<struct<start:int,end:int,last:boolean>>")
    repaired = F.arrow_udf(_repaired, "array<struct<turn:bigint,role:string,action:string,piece:string>>")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.lower(F.trim(F.col(role_col))).alias("role"), F.col(text_col).alias("text"))
    rows = rows.withColumn("block", F.floor(F.coalesce("turn", F.lit(-(1 << 40))) / BLOCK_TURNS))
    blocks = rows.groupBy("conv", "block").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    blocks = blocks.withColumn("turns", F.concat(F.filter("turns", lambda t: t["turn"].isNull()), F.filter("turns", lambda t: t["turn"].isNotNull())))
    tables = blocks.select("conv", "block", block_table(F.transform("turns", lambda t: t["role"])).alias("table"))
    chained = tables.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "table"))).alias("parts"))
    borders = (chained.select("conv", F.arrays_zip(F.transform("parts", lambda p: p["block"]).alias("block"),
                                                   find_borders(F.transform("parts", lambda p: p["table"])).alias("border")).alias("z"))
               .select("conv", F.inline("z")))
    fixed = blocks.alias("b").join(borders.alias("e"), F.col("b.conv").eqNullSafe(F.col("e.conv")) & (F.col("b.block") == F.col("e.block")))
    done = fixed.select("b.conv", "b.block", F.posexplode(repaired("turns", "border.start", "border.end", "border.last")))
    return done.select(F.col("conv").alias(conv_col), F.struct("block", F.col("pos").alias("place")).alias("position"), "col.*")
