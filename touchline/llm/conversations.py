"""Repair of conversations whose turns are missing, repeated, empty, cut off or in the wrong role.

A good conversation has at most one system turn, at its start, and then user and
assistant turns by turns, ending with the assistant.  Four edits lead there: keep a
turn, give it another role, delete it, or insert an empty one.  The cheapest way is a
shortest path: its nodes say how many turns are done and whose turn is next, and each
step over a turn costs one whole number.  The number's high digits hold the cost.  The
digits below spell the edits in the turn's own fixed places, padded with zeros, so the
smaller of two equally dear paths is the one whose letters come first in the alphabet.
A plain minimum of integers thus decides everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
KEEP, REROLE, DELETE, INSERT = "KRDI"
LETTERS = "\0DIKR"  # by ASCII order; a letter's index is its digit
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of a cut-off turn that stays
ROLES = {"u": "user", "a": "assistant"}

# What came last: nothing, a system, a user or an assistant turn.  A conversation may end after the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role to insert or to give

DIGIT_BITS = 3
MOST_INSERTED = 2  # before one turn; a third would make a pair that can be left out
TURN_BITS = DIGIT_BITS * (MOST_INSERTED + 1)
SOURCE_BITS = 2  # for the rank of the path that a block continues
BLOCK_TURNS = 256  # turns in one number, which bounds its length
END = ("", "end")

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SCHEMA = f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired array<struct<role: string, text: string>>"
ARROW_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
BATCH_CHARS = 4_000_000  # of texts given back to Spark at once


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none (``""``)."""
    seen, faults = set(), []
    for role, text in turns:
        written = text.rstrip(SPACES)
        if not written:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if written[-1] in ENDINGS else "truncated")
        seen.add((role, text))
    return faults


@lru_cache(maxsize=None)
def _steps(initial: str, fault: str) -> list[tuple[int, int, int, int]]:
    """(from, to, cost, letters) of every way over one turn, or over the end of the conversation."""
    steps = []
    for start in range(4):
        state, inserted = start, ""
        for _ in range(MOST_INSERTED + 1):
            ways = {}
            if (initial, fault) == END:
                if state in (START, ASSISTANT):
                    ways[""] = (state, 0)
            else:
                ways[DELETE] = (state, COST[DELETE])
                if fault not in ("blank", "duplicate"):
                    extra = TRUNCATED_COST if fault == "truncated" else 0
                    ways[REROLE] = (NEXT[state, DUE[state]], COST[REROLE] + extra)
                    if (state, initial) in NEXT:
                        ways[KEEP] = (NEXT[state, initial], COST[KEEP] + extra)
            for letter, (end, cost) in ways.items():
                digits = 0
                for c in (inserted + letter).ljust(MOST_INSERTED + 1, "\0"):
                    digits = digits << DIGIT_BITS | LETTERS.index(c)
                steps.append((start, end, COST[INSERT] * len(inserted) + cost, digits))
            state, inserted = NEXT[state, DUE[state]], inserted + INSERT
    return steps


@lru_cache(maxsize=10_000)
def _block(turns: tuple[tuple[str, str], ...], starts: tuple[tuple[int, int], ...]) -> dict[int, int]:
    """The least number with which each state is reached after ``turns``, from (state, number) ``starts``.

    No two paths over the same turns spell the beginning of one another, since each ends with
    the letter of the last turn; so the rank of a start decides before any letter of the block.
    """
    low = TURN_BITS * len(turns)
    best = {state: number << low for state, number in starts}
    for i, turn in enumerate(turns, 1):
        place, reached = low - TURN_BITS * i, {}
        for start, end, cost, digits in _steps(*turn):
            if start in best:
                number = best[start] + (cost << low + SOURCE_BITS) + (digits << place)
                if end not in reached or number < reached[end]:
                    reached[end] = number
        best = reached
    return best


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns given as (initial of the role, fault)."""
    starts, pieces = {START: 0}, []
    todo = [*turns, END]
    for first in range(0, len(todo), BLOCK_TURNS):
        block = tuple(todo[first:first + BLOCK_TURNS])
        low = TURN_BITS * len(block)
        best = _block(block, tuple(starts.items()))
        # Paths are ranked by their letters so far: by the rank of their start, then by the block's letters.
        letters = (1 << low + SOURCE_BITS) - 1
        ranked = sorted(best, key=lambda state: best[state] & letters)
        pieces.append([(best[s] >> low & 3, best[s] & (1 << low) - 1, len(block)) for s in ranked])
        starts = {s: best[s] >> low + SOURCE_BITS << SOURCE_BITS | rank for rank, s in enumerate(ranked)}
    # The end leaves START and ASSISTANT; the cheaper of them, then the first by its letters.
    number = min(starts.values())
    rank, audit = number & 3, []
    for piece in reversed(pieces):
        rank, digits, size = piece[rank]
        audit.append(_spell(digits, size))
    return number >> SOURCE_BITS, "".join(reversed(audit))


def _spell(digits: int, turns: int) -> str:
    """The letters of a block, without padding."""
    octal = f"{digits:0{turns * (MOST_INSERTED + 1)}o}"
    return octal.replace("0", "").translate({ord(str(i)): c for i, c in enumerate(LETTERS)})


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that an audit's edits leave."""
    state, left, made = START, iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[DUE[state]]
        state = NEXT[state, role[:1]]
        made.append((role, text))
    return made


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, cost, audit and repaired turns of one conversation, given in order with its turn numbers."""
    faults, known = turn_faults(turns), {n for n in numbers if n is not None}
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(list(zip(initials, faults, strict=True)))
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    Turns stand in the order of ``turn``, NULLs first, then of role and text.  A turn's
    first fault counts: blank (nothing but white space), duplicate (role and text stood
    in the conversation before) or truncated (the last character is none of ``.!?``).
    Blank and duplicate turns are deleted.  NULL roles and texts are one space.  Rows
    without a ``conv_id`` are one conversation.  Other columns are ignored; an empty table
    gives an empty one.

    Gives the numbers of missing turn numbers (``gaps``), of each fault, and of neighbours
    whose roles do not follow each other (``illegal``), the ``cost``, the ``audit`` (one
    letter for each edit: Keep, Rerole, Delete, Insert) and the ``repaired`` turns.

    A task reads its conversations one after the other and holds one at a time, since the
    audit and the repaired turns of a conversation are one row.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        made, chars = [], 0
        for conv_id, members in groupby(rows, key=lambda row: row[0]):
            numbers, turns = [], []
            for _, number, role, text in members:
                numbers.append(number)
                turns.append((role, text))
                chars += len(text)
            made.append({"conv_id": conv_id, **repair(numbers, turns)})
            if chars > BATCH_CHARS or len(made) == 10_000:
                yield pa.RecordBatch.from_pylist(made, schema=ARROW_SCHEMA)
                made, chars = [], 0
        yield pa.RecordBatch.from_pylist(made, schema=ARROW_SCHEMA)

    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(work, SCHEMA)
