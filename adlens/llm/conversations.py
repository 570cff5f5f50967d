"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system message and then user and assistant messages in
turn, ending with an assistant's. Each message is kept, given the other role, or deleted, and
empty messages may be inserted; a dynamic programme over four states (what stands last) finds
the cheapest way. Messages are dealt out by conversation and sorted from the last to the first.
The programme's costs pass from one Arrow batch to the next, and each message adds one byte:
the best edit in each state. With that, the edits are read off from the first message on, and
of equally cheap ways the one whose edits' initials come first in ASCII order is found.
A conversation too long for memory waits in a temporary file of its task until its first
message has come.

Defined results: null roles and texts count as one space, null turns come first, and messages
of one turn are ordered by role and text; a role that starts with none of s, u and a cannot
stay; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.operators.joins import lookup

# What stands last in the repaired conversation: nothing, a system, user or assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after a user or assistant message that is allowed in each state.
NEXT = [USER, USER, ASSISTANT, USER]
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
# Edits by their initials, in ASCII order.
DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
_IMPOSSIBLE = 1 << 40
_WHITE = r"\x20\x09-\x0D"
FAULTS = ["blank", "duplicate", "truncated"]
_EDITS_DDL = "conv_id bigint, turn bigint, fault string, old_role string, edit string, cost int, role string, text string"


def _after(state: int, role: str) -> int | None:
    """The state after keeping a message of this role; None if it may not stand here."""
    if role[:1] == "s":
        return SYSTEM if state == NOTHING else None
    return NEXT[state] if ROLE_OF[NEXT[state]][0] == role[:1] else None


def _with_inserts(costs: list[int], edits: list[int]) -> tuple[tuple[int, ...], int]:
    """The costs after any insertions before a message, and the best edit of each state, two bits each."""
    for _ in range(3):
        for state in range(4):
            inserted = costs[NEXT[state]] + COST[INSERT]
            if (inserted, INSERT) < (costs[state], edits[state]):
                costs[state], edits[state] = inserted, INSERT
    return tuple(costs), sum(edit << 2 * state for state, edit in enumerate(edits))


class Programme(dict):
    """Steps of the dynamic programme: ``(costs, role's initial, fault)`` to the costs one message
    earlier, less the least of them, and the best edits. There are few such steps."""

    def __missing__(self, key: tuple[tuple[int, ...], str, str | None]) -> tuple[tuple[int, ...], int]:
        costs, role, fault = key
        new, edits = [], []
        for state in range(4):
            ways = [(costs[state] + COST[DELETE], DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault else 0
                ways.append((costs[NEXT[state]] + COST[REROLE] + extra, REROLE))
                if (kept := _after(state, role)) is not None:
                    ways.append((costs[kept] + COST[KEEP] + extra, KEEP))
            cost, edit = min(ways)
            new.append(cost)
            edits.append(edit)
        new, best = _with_inserts(new, edits)
        self[key] = tuple(c - min(new) for c in new), best
        return self[key]


# The costs behind the last message, where only insertions are left.
END, END_EDITS = _with_inserts([0, _IMPOSSIBLE, _IMPOSSIBLE, 0], [KEEP] * 4)


class Backlog:
    """Batches that are read in reverse order; beyond ``memory`` bytes they go to a file."""

    def __init__(self, memory: int = 64 << 20):
        self.held, self.memory, self.size, self.file, self.writer = [], memory, 0, None, None

    def add(self, batch: pa.RecordBatch) -> None:
        self.held.append(batch)
        self.size += batch.get_total_buffer_size()
        if self.size > self.memory:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_file(self.file, batch.schema)
            for held in self.held:
                self.writer.write_batch(held)
            self.held, self.size = [], 0

    def reversed(self) -> Iterator[pa.RecordBatch]:
        yield from reversed(self.held)
        if self.file is not None:
            self.writer.close()
            with self.file, pa.ipc.open_file(self.file) as spilled:
                for k in reversed(range(spilled.num_record_batches)):
                    yield spilled.get_batch(k)


def _edited(backlog: Backlog) -> Iterator[tuple]:
    """The edits of one conversation from its first message on, as rows of the result."""
    state, conv = NOTHING, None

    def insertions(best: int) -> Iterator[tuple]:
        nonlocal state
        while best >> 2 * state & 3 == INSERT:
            state = NEXT[state]
            yield conv, None, None, None, "I", COST[INSERT], ROLE_OF[state], ""

    for batch in backlog.reversed():
        conv = batch.column(0)[0].as_py()
        for _, turn, role, text, fault, best in zip(*[c.to_pylist()[::-1] for c in batch.columns]):
            yield from insertions(best)
            edit = best >> 2 * state & 3
            new_role = role
            if edit == KEEP:
                state = _after(state, role)
            elif edit == REROLE:
                state = NEXT[state]
                new_role = ROLE_OF[state]
            cost = COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            yield conv, turn, fault, role, INITIALS[edit], cost, new_role, text
    yield from insertions(END_EDITS)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of each conversation in a sorted batch."""
    start = 0
    for _, rows in groupby(batch.column(0).to_pylist()):
        length = sum(1 for _ in rows)
        yield batch.slice(start, length)
        start += length


def _with_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks as duplicates the messages whose equal stands right before them in the conversation,
    so in reverse order right behind them. The last row of a batch waits for the next batch."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        rows = list(zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")]))
        faults = ["duplicate" if row == before and fault != "blank" else fault
                  for row, before, fault in zip(rows, rows[1:], batch.column("fault").to_pylist())]
        yield batch.slice(0, len(faults)).set_column(4, "fault", pa.array(faults, pa.string()))
        held = batch.slice(len(faults))
    if held is not None:
        yield held


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of each conversation, from rows in reverse order."""
    steps, costs, backlog, conv = Programme(), END, None, None
    for batch in batches:
        for run in _runs(batch):
            if backlog is None or run.column(0)[0].as_py() != conv:
                if backlog is not None:
                    yield from _edited(backlog)
                conv, costs, backlog = run.column(0)[0].as_py(), END, Backlog()
            best = np.empty(run.num_rows, np.uint8)
            for k, (role, fault) in enumerate(zip(run.column("role").to_pylist(), run.column("fault").to_pylist())):
                costs, best[k] = steps[costs, role[:1], fault]
            backlog.add(run.append_column("best", pa.array(best)))
    if backlog is not None:
        yield from _edited(backlog)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    for _, group in groupby(enumerate(rows), lambda pair: pair[0] // size):
        columns = zip(*(row for _, row in group))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def with_faults(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault)`` with the first fault of each message: 'blank', 'duplicate' of an
    earlier one, 'truncated' (it does not end like a sentence), or NULL.

    Only messages that occur more than once are listed to find duplicates, by their hash.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    rows = rows.withColumn("said", F.unhex(F.sha2(F.concat_ws(":", conversation, "role", "text"), 256)))
    when = F.struct(F.col("turn").isNotNull().alias("dated"), F.col("turn").alias("turn"))
    repeated = stored(rows.groupBy("said").agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("times"))
                      .where("times > 1").drop("times"), "repeated-messages")
    # Copies within one turn stand next to each other, which shows when they are read in order.
    fault = (F.when(~F.col("text").rlike(f"[^{_WHITE}]"), "blank")
             .when(F.col("first").isNotNull() & (F.col("first") != when), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_WHITE}]*\z"), "truncated"))
    return lookup(rows, repeated, "said", how="left").select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair(messages: DataFrame) -> DataFrame:
    """One row per edit, in order within its partition: ``(conv_id, turn, fault, old_role, edit, cost, role,
    text)``. ``edit`` is K (keep), R (give the other role), D (delete) or I (insert, without turn and
    old role). The repaired conversation is the role and text of all rows but the deleted ones."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("fault", pa.string()), ("old_role", pa.string()),
                        ("edit", pa.string()), ("cost", pa.int32()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(_plan(_with_copies(batches)), schema)

    order = [F.col("conv_id"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("text")]
    return (with_faults(messages).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(run, _EDITS_DDL))


SUMMARY_DDL = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
               "audit string, repaired_sha256 string")
SOUND_PAIRS = {"su", "ua", "au"}


def _summary(conv: int | None, edits: Iterable[tuple]) -> tuple:
    faults, audit, cost, illegal, last, turns = dict.fromkeys(FAULTS, 0), bytearray(), 0, 0, None, [None, None, 0]
    text_hash, first = hashlib.sha256(), True
    for _, turn, fault, old_role, edit, edit_cost, role, text in edits:
        audit += edit.encode()
        cost += edit_cost
        if edit != "I":
            if fault:
                faults[fault] += 1
            illegal += last is not None and last + old_role[:1] not in SOUND_PAIRS
            last = old_role[:1]
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        if edit != "D":
            text_hash.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
    return conv, gaps, *faults.values(), illegal, cost, audit.decode(), text_hash.hexdigest()


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of :func:`repair`, read in their order: missing turns,
    faults, neighbours whose roles may not follow each other, the cost, the edits' initials, and
    a hash of the repaired conversation as lines of ``role:text``."""
    fields = [("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", *FAULTS, "illegal", "cost")),
              ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        yield from in_batches((_summary(conv, own) for conv, own in groupby(rows, itemgetter(0))), pa.schema(fields))

    return edits.mapInArrow(run, SUMMARY_DDL)
