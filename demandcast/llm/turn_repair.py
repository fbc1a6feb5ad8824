"""Repair the structure of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant
turns by turns, ending with the assistant.  Every turn is kept, given the role
that fits, or deleted, and missing turns are inserted without text.  Blank and
repeated turns must go; a truncated turn that stays costs extra.

The edits are found by iterative-deepening A*.  A depth-first search tries them
in the order of their letters and gives up a path once its cost, and what the
turns ahead cost at least, exceed a bound; the bound then rises to the least
cost that was seen beyond it.  What a state was found to cost at least is
remembered across searches, so it is not searched again in vain.  The first
path that ends well is the cheapest, and among equals the first by letter.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.grouped import partition_count

_BLANK = " \t\n\v\f\r"
_REMEMBERED = 100_000

# Where a conversation stands: nothing yet, after the system, after the user, after the assistant.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_MISSING = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}

_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5
_NEVER = 1 << 60

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _moves(turns: tuple[str, ...], at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits that are open, by letter: the edit, its cost, the next turn and the next state."""
    turn = turns[at] if at < len(turns) else None
    if turn is not None:
        yield "D", _DELETE, at + 1, state
    fitting = _AFTER[state][_MISSING[state]]
    yield "I", _INSERT, at, fitting
    if turn is not None and turn[0] not in "bd":
        extra = _TRUNCATED if turn[0] == "t" else 0
        if turn[1:] in _AFTER[state]:
            yield "K", extra, at + 1, _AFTER[state][turn[1:]]
        yield "R", extra + _REROLE, at + 1, fitting


def _search(turns: tuple[str, ...], bound: int, least: dict[tuple[int, int], int], ahead: list[int]) -> str | None:
    """The first way to a sound conversation that costs no more than ``bound``.

    ``ahead`` says what the turns from each one on cost at least whatever their
    order, ``least`` what is known of single states; failures raise the latter.
    """
    path: list[tuple[str, int]] = []
    open_states = [(0, 0, bound, _moves(turns, 0, 0))]
    beyond = [_NEVER]
    while open_states:
        at, state, left, moves = open_states[-1]
        if at == len(turns) and state in _COMPLETE:
            return "".join(edit for edit, _ in path)
        for edit, cost, then, following in moves:
            needed = cost + least.get((then, following), ahead[then])
            if needed > left:
                beyond[-1] = min(beyond[-1], needed)
                continue
            path.append((edit, cost))
            open_states.append((then, following, left - cost, _moves(turns, then, following)))
            beyond.append(_NEVER)
            break
        else:
            least[at, state] = beyond.pop()
            open_states.pop()
            if path:
                beyond[-1] = min(beyond[-1], path.pop()[1] + least[at, state])
    return None


@functools.lru_cache(_REMEMBERED)
def cheapest_edits(turns: tuple[str, ...]) -> tuple[str, int]:
    """The edits that repair a conversation, a letter each, and what they cost.

    A turn is a letter for its fault (``b`` blank, ``d`` duplicate, ``t``
    truncated, ``-`` none) and the initial of its role.
    """
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + (0 if turn[0] == "-" else _DELETE))
    ahead.reverse()
    least: dict[tuple[int, int], int] = {}
    bound = ahead[0]
    while (edits := _search(turns, bound, least, ahead)) is None:
        bound = least[0, 0]
    return edits, bound


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns, as role and text, after the edits."""
    repaired, state, ahead = [], 0, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(ahead)
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLES[_MISSING[state]]
        state = _AFTER[state][role[0]]
        repaired.append((role, text))
    return repaired


def _faults(turns: list[tuple[str, str]]) -> Iterator[str]:
    seen = set()
    for turn in turns:
        text = turn[1].rstrip(_BLANK)
        yield "b" if not text else "d" if turn in seen else "-" if text[-1] in ".!?" else "t"
        seen.add(turn)


def _examine(rows: list[tuple[int | None, str, str]]) -> tuple[list[int], str, list[tuple[str, str]]]:
    """Counts, edits and repaired turns of a conversation, from its turn numbers, roles and texts in order."""
    turns = [row[1:] for row in rows]
    initials = [role[:1] for role, _ in turns]
    faults = "".join(_faults(turns))
    edits, cost = cheapest_edits(tuple(map("".join, zip(faults, initials, strict=True))))
    numbers = {row[0] for row in rows if row[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    return [gaps, *map(faults.count, "bdt"), illegal, cost], edits, apply_edits(turns, edits)


def repair_conversations(
    rows: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
    with_turns: bool = False,
) -> DataFrame:
    """A row for each conversation: its faults, the cheapest edits and a digest of what they leave.

    Turns are taken by number, those without one first, and equal numbers by
    role and text.  The first fault of a turn counts: ``blank``, ``duplicate``
    (role and text stood earlier) or ``truncated`` (no stop at its end).
    ``gaps`` are numbers missing between the least and the greatest,
    ``illegal`` neighbours whose roles may not follow each other.  ``audit`` has
    a letter for each edit: Keep, Rerole, Delete, Insert.  ``repaired_sha256``
    is that of ``role:text`` lines; ``with_turns`` returns the turns as well.

    Ids in the same column of ``conversations`` get a row even without any
    turns.  A null role or text counts as empty; a turn without a role can be
    given one but not kept.  Rows without an id belong to no conversation and
    are left out.  A conversation is repaired as a whole, so its texts must fit
    into the memory of one task.
    """
    key = rows.schema[conv_id].dataType.simpleString()
    turns = rows.select(
        F.col(conv_id).alias("conv_id"),
        F.lit(True).alias("present"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    if conversations is not None:
        ids = conversations.select(F.col(conv_id).cast(key).alias("conv_id")).distinct()
        turns = turns.union(ids.selectExpr("conv_id", "false", "CAST(NULL AS LONG)", "''", "''"))
    order = ["conv_id", "present", "turn", "role", "text"]  # nulls come first
    sorted_turns = turns.dropna(subset=["conv_id"]).repartition(partition_count(turns), "conv_id").sortWithinPartitions(*order)

    names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    kinds = [None, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
    schema = f"conv_id {key}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"
    if with_turns:
        names.append("turns")
        kinds.append(pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
        schema += ", turns array<struct<role: string, text: string>>"

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for name, members in itertools.groupby(stream, lambda row: row[0]):
            counts, edits, repaired = _examine([row[2:] for row in members if row[1]])
            whole = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode())
            found = [{"role": role, "text": text} for role, text in repaired]
            yield name, *counts, edits, whole.hexdigest(), *[found] * with_turns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(results(batches), 1 if with_turns else 1000):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return sorted_turns.mapInArrow(run, schema)
