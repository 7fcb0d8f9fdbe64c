"""Repair the turns of conversations by the cheapest edits, with tables for blocks of rows.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in pairs. While it is read, it is in one of four states. For
each row from the last to the first, a cost vector says what the rest costs
from each state. Only differences between its entries matter, so few normalised
vectors exist, and a table built once holds how every block of ``BLOCK`` rows
moves each of them (the method of Four Russians). The first pass looks up one
block after another and notes the vector behind each. The second pass starts at
the first row: it expands each block into the vectors of its rows and takes,
among the cheapest edits, the one whose letter comes first.

Both passes stream the rows of a conversation through one task and hold one
block at a time, so a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED = 5  # a truncated row costs this much more if it stays

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_WANTED = ["user", "user", "assistant", "user"]
_REACHED = [USER, USER, ASSISTANT, USER]
_COMPLETE = (NOTHING, ASSISTANT)

# A row as a digit: the initial of its role, plus 4 if it is truncated; or it must go; or there is no row.
_INITIALS = "sua"
_OTHER_ROLE, _MUST_GO, _NO_ROW = 3, 8, 9

_WHITE = " \t\n\x0b\x0c\r"
_ROWS = "step long, edit string, fault string, turn long, given_role string, role string, text string"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, COST[INSERT] + costs[_REACHED[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


_NEVER = 10**6
_END = _with_inserts([0 if s in _COMPLETE else _NEVER for s in range(4)])


def _choices(state: int, row: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a row: letter, cost, next state; by letter."""
    yield DELETE, COST[DELETE], state
    if row == _MUST_GO:
        return
    more, initial = TRUNCATED * (row >= 4), row % 4
    if state == NOTHING and initial == _INITIALS.index("s"):
        yield KEEP, more, SYSTEM
    same = initial < _OTHER_ROLE and _INITIALS[initial] == _WANTED[state][0]
    letter = KEEP if same else REROLE
    yield letter, COST[letter] + more, _REACHED[state]


def _before(costs: tuple[int, ...], row: int) -> tuple[int, ...]:
    """The cost vector before a row, given the one behind it."""
    if row == _NO_ROW:
        return costs
    return _with_inserts([min(c + costs[to] for _, c, to in _choices(s, row)) for s in range(4)])


@lru_cache(maxsize=1)
def block_table() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All normalised cost vectors, and which one each block of rows turns each of them into."""
    vectors, moves = [tuple(c - min(_END) for c in _END)], []
    for vector in vectors:
        moves.append([])
        for row in range(10):
            costs = _before(vector, row)
            found = tuple(c - min(costs) for c in costs)
            if found not in vectors:
                vectors.append(found)
            moves[-1].append(vectors.index(found))
    one = np.array(moves)
    table = one
    for _ in range(BLOCK - 1):  # put one more row before each block
        table = one[table][:, :, :].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, table


@lru_cache(maxsize=100_000)
def _expanded(vector: int, rows: tuple[int, ...], state: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The edits of a block, given the vector behind it and the state before it; and the state after it."""
    costs = [block_table()[0][vector]]
    for row in reversed(rows):
        costs.insert(0, _before(costs[0], row))
    edits: list[tuple[str, str | None]] = []
    for k, row in enumerate(rows):
        while True:
            options = [(letter, c + costs[k + 1][to], to) for letter, c, to in _choices(state, row)]
            options.append((INSERT, COST[INSERT] + costs[k][_REACHED[state]], _REACHED[state]))
            letter, _, to = min(o for o in options if o[1] == costs[k][state])
            edits.append((letter, _WANTED[state] if letter in (INSERT, REROLE) else None))
            state = to
            if letter != INSERT:
                break
    return tuple(edits), state


def _note_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from the last to the first: add each row's distance from the end and the vector behind its block."""
    _, table = block_table()
    key, place, vector, block, scale = object(), 0, 0, 0, 1
    for batch in batches:
        places, vectors = [], []
        for k, row in zip(batch.column("_key").to_pylist(), batch.column("_row").to_pylist()):
            if k != key:
                key, place, vector, block, scale = k, 0, 0, 0, 1
            elif place % BLOCK == 0:
                vector, block, scale = int(table[vector, block]), 0, 1
            places.append(place)
            vectors.append(vector)
            block, scale, place = block + row * scale, scale * 10, place + 1
        added = [pa.array(places, pa.int64()), pa.array(vectors, pa.int32())]
        names = [*batch.schema.names, "_place", "_vector"]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)


def _edit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from the first to the last: one row per edit."""
    state, step, held = NOTHING, 0, []
    for batch in batches:
        out = []
        for row in batch.select(["_key", "turn", "role", "text", "fault", "_row", "_place", "_vector"]).to_pylist():
            held.append(row)
            if row["_place"] % BLOCK:
                continue
            edits, state = _expanded(row["_vector"], tuple(r["_row"] for r in held), state)
            rest = iter(held)
            if not row["_place"]:  # the conversation ends
                while state not in _COMPLETE:
                    edits += ((INSERT, _WANTED[state]),)
                    state = _REACHED[state]
            for letter, role in edits:
                if letter == INSERT:
                    out.append((row["_key"], step, letter, None, None, None, role, ""))
                else:
                    r = next(rest)
                    gone = letter == DELETE
                    out.append((row["_key"], step, letter, r["fault"], r["turn"], r["role"], None if gone else role or r["role"], None if gone else r["text"]))
                step += 1
            held = []
            if not row["_place"]:
                state, step = NOTHING, 0
        kinds = [batch.schema.field("_key").type, pa.int64(), *[pa.string()] * 2, pa.int64(), *[pa.string()] * 3]
        columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)] if out else [pa.array([], t) for t in kinds]
        yield pa.RecordBatch.from_arrays(columns, names=["_key", *(c.split()[0] for c in _ROWS.split(", "))])


def repair_conversations(messages: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per edit that repairs the conversations of ``messages`` (``key``, turn, role, text).

    ``step`` numbers a conversation's edits. ``edit`` is K for a row that stays
    as it is (cost 0), R for one that gets another role (1), D for a deleted
    one (2) and I for an inserted turn without text (5). The edits are the
    cheapest, and of equally cheap ones those whose letters come first. ``role``
    and ``text`` are the repaired turn, null where a row was deleted; ``turn``
    and ``given_role`` are those of the row before. ``fault`` is the row's
    first fault: ``blank`` or ``duplicate`` (an earlier row has the same role
    and text), which must be deleted, or ``truncated`` (no ``.!?`` at the end),
    which costs 5 more if it stays.

    Rows count by turn, null first, then by role and text where turns repeat.
    A null role or text counts as empty, and rows without a key form one
    conversation. Other columns are left out. The rows of a partition stay in
    order.
    """
    text = F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(_WHITE)), F.lit(1))
    rows = messages.select(
        F.col(key).alias("_key"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text")
    ).repartition("_key")
    earlier = F.row_number().over(Window.partitionBy("_key", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(*".!?"), "truncated")
    initial = F.instr(F.lit(_INITIALS), F.left("role", F.lit(1)))
    digit = F.when((F.col("role") == "") | (initial == 0), _OTHER_ROLE).otherwise(initial - 1)
    digit = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).otherwise(digit + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    rows = rows.withColumn("fault", fault).withColumn("_row", digit.cast("int"))
    kind = rows.schema["_key"].dataType.simpleString()
    given = f"_key {kind}, turn long, role string, text string, fault string, _row int"
    # Of equal rows the one to keep comes first.
    # Both sorts stay within the partitions, which hold whole conversations.
    return (
        rows.sortWithinPartitions("_key", "turn", "role", "text", "_row", ascending=False)
        .mapInArrow(_note_vectors, f"{given}, _place long, _vector int")
        .sortWithinPartitions("_key", F.desc("_place"))
        .mapInArrow(_edit_rows, f"_key {kind}, {_ROWS}")
        .withColumnRenamed("_key", key)
    )


_DIGEST = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each conversation's edits; the text is hashed as it passes."""
    key, one = None, None

    def summed() -> tuple:
        turns = one["last"] - one["first"] + 1 - one["turns"] if one["turns"] else 0
        faults = (one[f] for f in ("blank", "duplicate", "truncated"))
        return (key, turns, *faults, one["illegal"], one["cost"], "".join(one["audit"]), one["hash"].hexdigest())

    for batch in batches:
        out = []
        for k, step, edit, fault, turn, given, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not step:
                if one:
                    out.append(summed())
                key, one = k, dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
                one |= {"first": None, "last": None, "before": None, "audit": [], "hash": hashlib.sha256(), "any": False}
            one["audit"].append(edit)
            one["cost"] += COST[edit] + TRUNCATED * (fault == "truncated" and edit != DELETE)
            if fault:
                one[fault] += 1
            if edit != INSERT:
                one["illegal"] += one["before"] is not None and one["before"] + given[:1] not in ("su", "ua", "au")
                one["before"] = given[:1]
                if turn is not None and turn != one["last"]:
                    one["turns"] += 1
                    one["first"], one["last"] = turn if one["first"] is None else one["first"], turn
            if role is not None:
                one["hash"].update(f"{chr(10) * one['any']}{role}:{text}".encode())
                one["any"] = True
        if out:
            yield _digest_batch(out, batch.schema.field(0))
    if one:
        yield _digest_batch([summed()], batch.schema.field(0))


def _digest_batch(rows: list[tuple], key: pa.Field) -> pa.RecordBatch:
    kinds = [key.type, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = [key.name, *(c.split()[0] for c in _DIGEST.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def repair_digests(messages: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its edits, and a hash of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring rows whose roles can't follow each other. The
    hash covers ``role:text`` of all repaired turns, joined by line breaks.
    """
    edits = repair_conversations(messages)
    return edits.mapInArrow(_digests, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {_DIGEST}")
