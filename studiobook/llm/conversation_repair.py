"""Repair of conversations whose turns are missing, repeated, blank or cut off.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  The cheapest edits that make a conversation sound are
found by dynamic programming from its end to its start: each place holds the cost
of everything after it, one number per state of the role pattern.  Such costs are
kept only at about the square root of all places; walking forward, the costs
between two of them are computed again, and the edits are written as they are
decided.  Memory therefore stays at one byte a turn, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States of the role pattern: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that may be inserted, or given to a turn, in each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A turn's code: its role's state (START for any other role), and its fault.
MUST_GO, CUT_OFF = 4, 8

DELETE_COST, INSERT_COST, REROLE_COST, CUT_OFF_COST = 4, 3, 3, 3
#: Costs after the last turn: a pair that was begun is completed by inserts.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

EDITS_SCHEMA = ("conv_id long, step long, edit string, fault string, turn long, "
                "old_role string, role string, text string")


def _may_keep(code: int, state: int) -> bool:
    role = code & 3
    return role == SYSTEM and state == START or role in ROLE_NAMES and role == NEXT[state]


@lru_cache(maxsize=100_000)
def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of the rest in each state before a turn, given the costs ``after`` it."""
    use = []
    for state in range(4):
        options = [DELETE_COST + after[state]]
        if not code & MUST_GO:
            extra = CUT_OFF_COST if code & CUT_OFF else 0
            options.append(extra + REROLE_COST + after[NEXT[state]])
            if _may_keep(code, state):
                options.append(extra + after[code & 3])
        use.append(min(options))
    once = [min(use[s], INSERT_COST + use[NEXT[s]]) for s in range(4)]
    return tuple(min(use[s], INSERT_COST + once[NEXT[s]]) for s in range(4))


def _lowered(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less their minimum: few different ones occur, so steps are remembered."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=100_000)
def _edits_at(code: int, state: int, after: tuple[int, ...]) -> tuple[tuple[tuple[str, int], ...], int]:
    """The edits up to and including one turn, least letters first, and the next state."""
    before = costs_before(code, after)
    edits: list[tuple[str, int]] = []
    while True:
        cost, following = before[state], NEXT[state]
        extra = CUT_OFF_COST if code & CUT_OFF else 0
        if cost == DELETE_COST + after[state]:
            return (*edits, ("D", state)), state
        if cost == INSERT_COST + before[following]:
            edits.append(("I", following))
            state = following
        elif _may_keep(code, state) and cost == extra + after[code & 3]:
            return (*edits, ("K", code & 3)), code & 3
        else:
            return (*edits, ("R", following)), following


def tight_edits(codes: bytes) -> Iterator[tuple[tuple[str, int], ...]]:
    """The cheapest edits for turns given by their codes, ties by the least letters.

    Yields the edits of each turn, inserts before it included, and at last the
    inserts after the last turn.  An edit is a letter (Delete, Insert, Keep,
    Rerole) and the state that it leads to.
    """
    block = isqrt(len(codes)) + 1
    costs, checkpoints = AT_END, {}
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(codes):
            checkpoints[i // block] = costs
        costs = _lowered(costs_before(codes[i], costs))
    state = START
    for start in range(0, len(codes), block):
        part = codes[start:start + block]
        after = [checkpoints.pop(start // block)]
        for code in reversed(part[1:]):
            after.append(_lowered(costs_before(code, after[-1])))
        for code in part:
            edits, state = _edits_at(code, state, after.pop())
            yield edits
    closing = []
    while AT_END[state]:
        state = NEXT[state]
        closing.append(("I", state))
    yield tuple(closing)


def _coded_turns(conversations: DataFrame) -> DataFrame:
    """Every turn twice, side by side with its conversation: first all codes, then all texts.

    One shuffle brings a conversation together; the sorts spill to disk.
    """
    conv = Window.partitionBy("conv_id")
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    initial = F.substring("role", 1, 1)
    turns = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                  F.col("turn").cast("long").alias("turn"), role.alias("role"),
                                  text.alias("text"))
             .withColumn("place", F.row_number().over(
                 conv.orderBy(F.col("turn").asc_nulls_first(), "role", "text")))
             .withColumn("seen", F.row_number().over(
                 Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    code = (F.when(initial == "s", SYSTEM).when(initial == "u", USER)
            .when(initial == "a", ASSISTANT).otherwise(START)
            + F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", CUT_OFF).otherwise(0))
    both = turns.withColumn("fault", fault).select(
        "*", code.cast("int").alias("code"), F.explode(F.array(F.lit(0), F.lit(1))).alias("part"))
    return both.select("conv_id", "part", "place", "code", "fault", "turn", "role",
                       F.when(F.col("part") == 1, F.col("text")).alias("text")
                       ).sortWithinPartitions("conv_id", "part", "place")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _as_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


_EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()),
                    ("fault", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
                    ("role", pa.string()), ("text", pa.string())])


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of conversations whose coded turns come in order, texts after codes."""
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        codes, edits, step = bytearray(), None, 0
        for _, part, _, code, fault, turn, role, text in turns:
            if part == 0:
                codes.append(code)
                continue
            edits = edits or tight_edits(bytes(codes))
            for letter, state in next(edits):
                if letter == "I":
                    yield conv_id, step, letter, None, None, None, ROLE_NAMES[state], ""
                else:
                    kept = {"K": role, "R": ROLE_NAMES.get(state)}.get(letter)
                    yield (conv_id, step, letter, fault, turn, role, kept,
                           None if letter == "D" else text)
                step += 1
        for letter, state in next(edits):
            yield conv_id, step, letter, None, None, None, ROLE_NAMES[state], ""
            step += 1


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row an edit.

    ``conversations`` holds conv_id, turn, role and text; other columns are ignored.
    Turns count in the order of ``turn``, null first, ties by role and text; a null
    role or text is empty, and a null conv_id is a conversation of its own.  A
    turn's fault is ``blank``, ``duplicate`` (role and text were seen earlier in the
    conversation) or ``truncated`` (no closing mark at its end), the first that holds;
    blank and duplicate turns must go.  Returned are conv_id, step, edit (D, I, K, R),
    fault, turn, the old role, and the role and text after the edit, null when
    deleted.  The rows of a conversation stand together and in order.  An empty
    table gives no rows.
    """
    return _coded_turns(conversations).mapInArrow(
        lambda batches: _as_batches(_repaired(_rows(batches)), _EDITS), EDITS_SCHEMA)


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()),
                      ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
                      ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
SUMMARY_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                  "cost long, audit string, repaired_sha256 string")


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, edits in groupby(rows, key=itemgetter(0)):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = before = None
        distinct = illegal = cost = 0
        audit, digest, joint = [], hashlib.sha256(), ""
        for _, _, edit, fault, turn, old_role, role, text in edits:
            audit.append(edit)
            cost += {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}[edit]
            if edit != "I":
                if fault:
                    faults[fault] += 1
                    cost += CUT_OFF_COST if fault == "truncated" and edit != "D" else 0
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        gaps = last - first + 1 - distinct if distinct else 0
        yield (conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults, cost and outcome.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring turns whose
    roles may not follow each other, ``audit`` joins the letters of the edits, and
    ``repaired_sha256`` is the hash of the repaired turns as lines of role:text.  The
    edits must come as the repair returns them, with a conversation's rows together.
    """
    return edits.mapInArrow(
        lambda batches: _as_batches(_summaries(_rows(batches)), _SUMMARY), SUMMARY_SCHEMA)
