"""Repair of damaged conversations by the cheapest edits that restore the order of roles.

A good conversation is an optional system turn, followed by user and assistant turns in turn. Each
row becomes one symbol: its role and its fault. From the last row back, a vector of four costs says
what the rest takes from each state (nothing yet, after system, after user, after assistant).
Only a few vectors exist apart from a constant, so the change that a block of several symbols makes
to each of them is worked out beforehand, for every possible block, and conversations are processed
block by block by looking it up. The edits are then chosen from the first row on: each block is expanded
backward from the costs behind it, and of equally cheap edits the first by letter is taken.

Texts are never gathered by conversation. What is gathered is a symbol per row, the
size of the list of edits itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.relational import positions
from paysift.session import cut_lineage

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)

#: State after a kept turn of each role (by initial), after a turn given the role that fits, and after an insertion.
_KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "?": {}}
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: A symbol for each initial and fault: none, unfinished sentence, must go.
ROLES, FAULTS = "sua?", 3
SYMBOLS = len(ROLES) * FAULTS
#: Symbols of a block.
BLOCK = 4
#: Rows whose symbols are gathered first, so that no list holds more single entries.
STRETCH = 4096


def _options(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) that use up a row, by letter."""
    role, fault = ROLES[symbol % len(ROLES)], symbol // len(ROLES)
    yield "D", DELETE, state
    if fault < 2:
        if state in _KEEP[role]:
            yield "K", fault * UNFINISHED, _KEEP[role][state]
        yield "R", REROLE + fault * UNFINISHED, _NEXT[state]


def _with_insertions(costs: list[int]) -> list[int]:
    for _ in range(3):  # more insertions in a row never pay
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return costs


class Tables:
    """Cost vectors less their smallest entry, and what symbols and blocks of symbols make of them."""

    def __init__(self) -> None:
        far = 1 << 20
        end = tuple(_with_insertions([0, far, far, 0]))
        self.vectors, ids = [end], {end: 0}
        steps = []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(SYMBOLS):
                costs = _with_insertions([min(c + vector[to] for _, c, to in _options(symbol, state)) for state in range(4)])
                low = min(costs)
                before = tuple(c - low for c in costs)
                if before not in ids:
                    ids[before] = len(ids)
                    self.vectors.append(before)
                row.append((ids[before], low))
            steps.append(row)
        self.step = np.array(steps)  # vector behind, symbol -> vector before, added cost
        # Blocks are numbered with their first symbol as the highest digit; the last one is processed first.
        vector = np.repeat(np.arange(len(ids))[:, None], SYMBOLS**BLOCK, 1)
        cost, rest = np.zeros_like(vector), np.arange(SYMBOLS**BLOCK)
        for _ in range(BLOCK):
            before = self.step[vector, rest % SYMBOLS]
            vector, cost, rest = before[..., 0], cost + before[..., 1], rest // SYMBOLS
        self.block_vector, self.block_cost = vector.astype(np.int32), cost.astype(np.int32)


tables = cache(Tables)


@lru_cache(1 << 17)
def _edits(symbols: bytes, behind: int, state: int) -> tuple[str, int]:
    """(edits of a block, state after it), given the cost vector behind the block."""
    t = tables()
    ids = [(behind, 0)]
    for symbol in reversed(symbols):
        ids.append(tuple(map(int, t.step[ids[-1][0], symbol])))
    edits = ""
    for k, symbol in enumerate(symbols):
        (before, low), after = ids[len(symbols) - k], t.vectors[ids[len(symbols) - k - 1][0]]
        while True:
            cost = t.vectors[before][state] + low
            good = {edit: to for edit, c, to in _options(symbol, state) if c + after[to] == cost}
            if t.vectors[before][_NEXT[state]] + low + INSERT == cost:
                good["I"] = _NEXT[state]
            edit = min(good)
            edits, state = edits + edit, good[edit]
            if edit != "I":
                break
    return edits, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """(cost, edits) for the symbols of a conversation's rows."""
    t = tables()
    digits = np.frombuffer(symbols, np.uint8).astype(np.int64)
    head = len(digits) % BLOCK
    blocks = digits[head:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    vector, cost, behind = 0, 0, []
    for block in blocks[::-1]:
        behind.append(vector)
        cost += int(t.block_cost[vector, block])
        vector = int(t.block_vector[vector, block])
    behind.append(vector)
    for symbol in digits[:head][::-1]:
        vector, more = map(int, t.step[vector, symbol])
        cost += more
    edits, state = _edits(symbols[:head], behind.pop(), START)
    out = [edits]
    for at in range(head, len(symbols), BLOCK):
        edits, state = _edits(symbols[at : at + BLOCK], behind.pop(), state)
        out.append(edits)
    while state not in (START, ASSISTANT):
        out.append("I")
        state = _NEXT[state]
    return cost + t.vectors[vector][START], "".join(out)


def _turns_left(symbols: bytes, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """(row, new role) of each repaired turn: no row for an inserted one, no role where the old one stays."""
    row, state = 0, START
    for edit in edits:
        if edit == "K":
            state = _KEEP[ROLES[symbols[row] % len(ROLES)]][state]
            yield row, None
        elif edit != "D":
            state = _NEXT[state]
            yield None if edit == "I" else row, "user" if state == USER else "assistant"
        row += edit != "I"


def _kind(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """illegal, cost, audit and the repaired turns of each conversation, from its symbols."""
    turn = pa.struct([("place", pa.int64()), ("role", pa.string())])
    for batch in batches:
        illegal, costs, audits, repaired = [], [], [], []
        for letters, first in zip(batch.column("symbols").to_pylist(), batch.column("first").to_pylist()):
            symbols = bytes(ord(c) - ord("A") for c in letters)
            roles = [ROLES[x % len(ROLES)] for x in symbols]
            illegal.append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))))
            cost, edits = cheapest_edits(symbols)
            costs.append(cost)
            audits.append(edits)
            repaired.append([{"place": None if row is None else first + row, "role": role} for row, role in _turns_left(symbols, edits)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
             pa.array(repaired, pa.list_(turn))], ["conv_id", "illegal", "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame, order: tuple[str, ...] = ("turn",)) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    ``turns`` has conv_id, turn (a whole number), role and text. Rows are taken by the columns
    ``order``, nulls first; ties go by role and text. A row's first fault counts: *blank* text,
    *duplicate* (the conversation has the same role and text earlier) or *truncated* (the last character other
    than white space is none of ``.!?``). Edits and their costs: keep a row (0), delete it (2; blank and duplicate
    rows must go), make it a user or assistant turn (1), insert such a turn with empty text (5).
    A truncated row that stays costs 5 more.

    The first result has a row per conversation: conv_id, gaps (turn numbers missing between the
    smallest and the largest), blank, duplicate, truncated, illegal (neighbouring rows whose roles
    can't follow each other), cost, and audit: the initials of the cheapest edits in order, of
    equally cheap ones the first by letter. The second has conv_id, number (from 0), role and text
    of the repaired turns. Null roles and texts count as empty, rows without conv_id are one
    conversation, and other columns are not read.
    """
    needed = dict.fromkeys(["conv_id", "turn", *order])
    given = turns.select(*needed, *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    given = given.withColumn("said", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)))
    placed = positions(given, [F.asc_nulls_first(c) for c in dict.fromkeys(["conv_id", *order, "role", "text"])], "place")

    first = placed.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1") \
                  .select(F.col("conv_id").alias("conv"), F.col("said").alias("words"), "first")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    rows = placed.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("said") == F.col("words")), "left") \
                 .select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    initial = F.array_position(F.array(*map(F.lit, ROLES)), F.when(F.col("initial").isin(*ROLES), F.col("initial")).otherwise(ROLES[-1]))
    symbol = initial.cast("int") - 1 \
        + len(ROLES) * F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)

    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    in_order = lambda column: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", column))), lambda x: x[column]), "")
    stretches = rows.withColumn("symbol", F.char(F.lit(ord("A")) + symbol)) \
        .groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch")) \
        .agg(in_order("symbol").alias("symbols"), F.min("place").alias("place"), *map(count, ("blank", "duplicate", "truncated")))
    total = lambda name: F.sum(name).alias(name)
    found = stretches.groupBy("conv_id").agg(in_order("symbols").alias("symbols"), F.min("place").alias("first"),
                                             *map(total, ("blank", "duplicate", "truncated")))
    numbered = placed.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    edits = cut_lineage(found.select("conv_id", "symbols", "first").mapInArrow(
        _audit, f"conv_id {_kind(found)}, illegal long, cost long, audit string, repaired array<struct<place:long,role:string>>"), "edits")
    of = lambda df: df.withColumnRenamed("conv_id", "conv")
    same = F.col("conv_id").eqNullSafe(F.col("conv"))
    audits = edits.drop("repaired").join(of(numbered), same).drop("conv").join(of(found.drop("symbols", "first")), same) \
                  .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    said = placed.select("place", F.col("role").alias("old"), "text")
    repaired = edits.select("conv_id", F.posexplode("repaired").alias("number", "edit")) \
                    .select("conv_id", "number", "edit.place", "edit.role").join(said, "place", "left") \
                    .select("conv_id", "number", F.coalesce("role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return audits, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation written as ``role:text`` lines by number.

    Each conversation is read as a stream, so a long one takes no more memory than a short one.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = lambda conv, state: pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])
        now, state, kind = None, None, None
        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conv != now:
                    if state is not None:
                        yield one(now, state)
                    now, state = conv, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state is not None:
            yield one(now, state)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "number").select("conv_id", "role", "text") \
                .mapInArrow(digest, f"conv_id {_kind(turns)}, sha256 string")
