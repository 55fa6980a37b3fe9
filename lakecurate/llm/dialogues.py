"""Damaged conversations repaired by the fewest edits to a form that chat training accepts.

A well-formed conversation is empty, or it has an optional system message and
then user and assistant in turn.  Blank, repeated and cut-off messages are
faults.  The cheapest edits (delete, insert, change the role, keep) come from a
dynamic program over the few states of that form, which reads each conversation
once, in order, whatever its length.

Spark brings the rows of a conversation together and sorts them, and each task
streams through its conversations: costs are carried from one Arrow batch to the
next, while the rows and one byte per state and row (how the state was reached
best) go to a spool, which moves to a local file once it grows.  At a
conversation's end the bytes are read backwards, and the rows are given out.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.storage import text_or_empty
from lakecurate.sources.parquet import stored

# A state is the initial of the last message, "" before the first.  After each, a message of one role can be put in.
STATES = ("", "s", "u", "a")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
CLOSING = {"": 0, "a": 0, "u": 1, "s": 2}  # messages to put in behind the last one
WELL_FORMED = ("su", "ua", "au")
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
HELD_BYTES = 1 << 24  # of a conversation, before it goes to a file

TURNS = "conv_id long, place long, turn long, from_role string, fault string, edit string, role string, text string"


@lru_cache(maxsize=None)
def moves(initial: str, fault: str | None) -> list[tuple[str, int, str, str, int]]:
    """What a row allows: (state before, messages put in, edit, state after, cost)."""
    found = []
    for before in STATES:
        state = before
        for inserts in range(3):  # a third would lead back to a state at hand
            cost = inserts * COST[INSERT]
            found.append((before, inserts, DELETE, state, cost + COST[DELETE]))
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST * (fault == "truncated")
                if initial == NEXT[state] or (initial == "s" and not state):
                    found.append((before, inserts, KEEP, initial, cost + COST[KEEP]))
                found.append((before, inserts, REROLE, NEXT[state], cost + COST[REROLE]))
            state = NEXT[state]
    return found


class Spool:
    """Blocks of values in the order they came, readable from either end."""

    def __init__(self, held: int):
        self._file = SpooledTemporaryFile(held)
        self._starts: list[int] = []

    def add(self, block: object) -> None:
        self._starts.append(self._file.tell())
        pickle.dump(block, self._file, pickle.HIGHEST_PROTOCOL)

    def blocks(self, step: int = 1) -> Iterator:
        for start in self._starts[::step]:
            self._file.seek(start)
            yield pickle.load(self._file)

    def close(self) -> None:
        self._file.close()


class Repair:
    """The cheapest edits of one conversation whose rows come in blocks."""

    def __init__(self, held: int = HELD_BYTES):
        # State -> (cost, rank of its edits in ASCII order).  The edits so far of two states
        # differ before either ends, so the order never changes with what follows.
        self._best = {"": (0, 0)}
        self._rows, self._ways = Spool(held), Spool(held)
        self._last: tuple | None = None

    def add(self, rows: Iterable[tuple]) -> None:
        """Rows of (turn, role, text, whether the message stands at an earlier turn too)."""
        told, ways = [], bytearray()
        for turn, role, text, repeated in rows:
            seen = text.encode().strip()
            if not seen:
                fault = "blank"
            elif repeated or self._last == (turn, role, text):
                fault = "duplicate"
            else:
                fault = None if seen[-1] in b".!?" else "truncated"
            self._last = turn, role, text
            told.append((turn, role, text, fault))
            ways += self._step(role[:1] if role[:1] in STATES else "?", fault)
        self._rows.add(told)
        self._ways.add(bytes(ways))

    def _step(self, initial: str, fault: str | None) -> bytes:
        """Takes one row into the costs; returns how each state is reached best."""
        found: dict[str, tuple] = {}
        for before, inserts, edit, after, cost in moves(initial, fault):
            if before in self._best:
                total, rank = self._best[before]
                way = total + cost, rank, INSERT * inserts + edit, before
                if after not in found or way < found[after]:
                    found[after] = way
        order = sorted(found, key=lambda state: found[state][1:3])
        self._best = {state: (found[state][0], order.index(state)) for state in found}
        # Bits: the state before, the messages put in, the edit.
        return bytes(
            STATES.index(found[s][3]) | len(found[s][2]) - 1 << 2 | "DKR".index(found[s][2][-1]) << 4 if s in found else 0 for s in STATES
        )

    def turns(self) -> Iterator[tuple]:
        """(turn, role before, fault, edit, role, text) of every row, with the new messages in their places."""
        state = min(self._best, key=lambda s: (self._best[s][0] + CLOSING[s] * COST[INSERT], self._best[s][1], CLOSING[s]))
        closing, back = CLOSING[state], bytearray()
        for ways in self._ways.blocks(-1):
            for at in range(len(ways) - 4, -4, -4):
                way = ways[at + STATES.index(state)]
                back.append(way >> 2)
                state = STATES[way & 3]
        for rows in self._rows.blocks():
            for turn, role, text, fault in rows:
                way = back.pop()
                for _ in range(way & 3):
                    state = NEXT[state]
                    yield None, None, None, INSERT, ROLES[state], ""
                edit = "DKR"[way >> 2]
                if edit == DELETE:
                    yield turn, role, fault, edit, None, None
                    continue
                state = role[:1] if edit == KEEP else NEXT[state]
                yield turn, role, fault, edit, role if edit == KEEP else ROLES[state], text
        for _ in range(closing):
            state = NEXT[state]
            yield None, None, None, INSERT, ROLES[state], ""
        self._rows.close()
        self._ways.close()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    for batch in batches:
        yield zip(*(column.to_pylist() for column in batch.columns))


def _streamed(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: pa.Schema, size: int = 2048):
    """``rows`` as a function from batches to batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batched(rows(batches), size):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*block), schema.types)], schema=schema)

    return run


def repeated_messages(rows: DataFrame) -> DataFrame:
    """Messages (by digest) that a conversation has at several turns, with the first of them."""
    place = F.struct(F.col("turn").isNotNull(), "turn")
    found = rows.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    return found.where("first <> last").select("conv_id", "role", "digest", F.col("first.turn").alias("first_turn"))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every message with its fault and edit, and the messages put in, as ``place`` orders them.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  A row's ``fault`` is the first that holds: ``blank``;
    ``duplicate`` (role and text stand earlier in the conversation); ``truncated`` (the text doesn't end in
    ``.``, ``!`` or ``?``).  Edits are ``K`` (keep), ``R`` (change the role, cost 2), ``D`` (delete, cost 3; the only one
    for blank and duplicate rows) and ``I`` (put in an empty message, cost 2); a truncated row that stays costs 1.
    Of several cheapest ways, the one whose edits come first in ASCII order is taken.  ``role`` and ``text`` are
    the repaired ones, null for deleted rows; ``from_role`` is the role before.

    Rows without a turn come first, and rows of one turn are ordered by role and text.  Null roles and
    texts count as empty, rows without a ``conv_id`` as one conversation, and repeated rows as duplicates.
    The rows of a conversation lie in one partition, in order.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    ).withColumn("digest", F.sha2("text", 256))
    # Stored, so that its size is known before the join: it is only broadcast if small.
    again = stored(repeated_messages(rows), "repeated-messages").select(
        F.col("conv_id").alias("__conv"), F.col("role").alias("__role"), F.col("digest").alias("__digest"), "first_turn"
    )
    same = rows["conv_id"].eqNullSafe(again["__conv"]) & (rows["role"] == again["__role"]) & (rows["digest"] == again["__digest"])
    later = F.col("__digest").isNotNull() & F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_turn"))
    marked = rows.join(again, same, "left").select("conv_id", "turn", "role", "text", later.alias("repeated"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        at, repair = None, None
        for rows in _rows(batches):
            for conv_id, group in groupby(rows, itemgetter(0)):
                if repair and conv_id != at:
                    yield from ((at, place, *turn) for place, turn in enumerate(repair.turns()))
                    repair = None
                at, repair = conv_id, repair or Repair()
                repair.add(row[1:] for row in group)
        if repair:
            yield from ((at, place, *turn) for place, turn in enumerate(repair.turns()))

    strings = [(name, pa.string()) for name in ("from_role", "fault", "edit", "role", "text")]
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), *strings])
    order = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return order.mapInArrow(_streamed(repaired, schema), TURNS)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation in the result of :func:`repaired_turns`: its faults, edits and a digest of what stays.

    ``gaps`` counts the numbers missing between its first and last turn; ``blank``, ``duplicate`` and
    ``truncated`` its rows by fault; ``illegal`` the neighbours whose roles may not follow each other;
    ``cost`` and ``audit`` tell the edits; ``repaired_sha256`` is of ``role:text`` of all messages, joined by newlines.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        every = (row for rows in _rows(batches) for row in rows)
        for conv_id, group in groupby(every, itemgetter(0)):
            faults = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}
            first = last = before = None
            numbers = illegal = cost = 0
            audit, digest, begun = bytearray(), hashlib.sha256(), False
            for _, _, turn, from_role, fault, edit, role, text in group:
                audit += edit.encode()
                cost += COST[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                if edit != INSERT:
                    faults[fault] += 1
                    illegal += before is not None and before + from_role[:1] not in WELL_FORMED
                    before = from_role[:1]
                    if turn is not None and turn != last:
                        first, last, numbers = turn if first is None else first, turn, numbers + 1
                if edit != DELETE:
                    digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                    begun = True
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit.decode(), digest.hexdigest()

    counts = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([*((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return turns.mapInArrow(_streamed(reported, schema), ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string")
