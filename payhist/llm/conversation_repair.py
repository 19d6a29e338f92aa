"""Cheapest repairs of broken chat conversations.

Turns can be missing, empty, repeated, cut off or given to the wrong speaker.
A conversation is repaired by the cheapest edits after which user and assistant
alternate, after a system turn if there is one.  Its turns are streamed in
order through one task; the state carried from batch to batch is the best way
to each of four states of that pattern.  How each was reached is a byte for
each turn and state, and these, like the turns, go to disk in large conversations.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payhist.session import ship_package

#: Costs of the edits, and of a turn that stays although it is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Bytes of a conversation that are kept in memory.
IN_MEMORY = 4 << 20
_ROLES = {"u": "user", "a": "assistant"}
#: The pattern: from each state, the state after a turn of each role.  A conversation may end in the states of ``_ENDS``.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (0, 3)


def _inserts(state: int) -> Iterator[tuple[str, int]]:
    """The useful runs of inserted turns from a state, as their roles, and where they lead."""
    run, seen = "", set()
    while state not in seen:
        yield run, state
        seen.add(state)
        role = "a" if "a" in _NEXT[state] else "u"
        run, state = run + role, _NEXT[state][role]


#: Each way to treat a turn: from which state, the roles inserted before it, the edit and the role that it leaves.
_STEPS = [(state, run, edit, role) for state in range(4) for run, at in _inserts(state)
          for edit, role in [("D", ""), *(("K", r) for r in _NEXT[at]), *(("R", r) for r in _NEXT[at] if r in _ROLES)]]


def _ways(role: str, fault: str) -> list[tuple[int, int, int, str, int]]:
    """For a turn of this role and fault: from, to, cost, edits and number of each step that is allowed."""
    found = []
    for number, (state, run, edit, left) in enumerate(_STEPS):
        if edit == "K" and left != role or edit != "D" and fault in ("blank", "duplicate"):
            continue
        at = state
        for r in run + left:
            at = _NEXT[at][r]
        cost = INSERT * len(run) + {"K": 0, "R": REROLE, "D": DELETE}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        found.append((state, at, cost, "I" * len(run) + edit, number))
    return found


_WAYS = {(role, fault): _ways(role, fault) for role in ("s", "u", "a", "") for fault in ("", "blank", "duplicate", "truncated")}


class Conversation:
    """One conversation while its turns arrive in order, and its repair after the last."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.first_turn = self.turn = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = self.size = 0
        self.before, self.initial = None, None
        #: Cost and rank of the best way to each state; ranks order the ways by their edits.
        self.best: list[tuple[int, int] | None] = [(0, 0), None, None, None]
        self.steps, self.turns = SpooledTemporaryFile(IN_MEMORY), SpooledTemporaryFile(IN_MEMORY)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """The next turn; ``repeated`` if an earlier turn number had the same role and text."""
        if turn is not None and turn != self.turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.distinct += 1
            self.turn = turn
        # Equal turns of one number stand side by side.
        repeated |= self.before == (turn, role, text)
        self.before = turn, role, text
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if repeated else "" if last in ".!?" else "truncated"
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        best: list = [None] * 4
        for state, to, cost, edits, number in _WAYS[initial if initial in ("s", "u", "a") else "", fault]:
            if self.best[state] is not None:
                way = self.best[state][0] + cost, self.best[state][1], edits, number
                if best[to] is None or way < best[to]:
                    best[to] = way
        rank = {way[1:3]: i for i, way in enumerate(sorted((w for w in best if w), key=lambda w: w[1:3]))}
        self.best = [way and (way[0], rank[way[1:3]]) for way in best]
        self.steps.write(bytes(way[3] if way else 255 for way in best))
        pickle.dump((turn, role, text), self.turns)
        self.size += 1

    def finish(self) -> None:
        """Choose the cheapest edits, of equally cheap ones those that come first in the alphabet."""
        self.cost, _, tail, state = min(
            (self.best[s][0] + INSERT * len(run), self.best[s][1], run, s)
            for s in range(4) if self.best[s] for run, at in _inserts(s) if at in _ENDS)
        chosen, block = bytearray(self.size), 1 << 16
        for low in range((self.size - 1) // block * block, -1, -block):
            self.steps.seek(4 * low)
            ways = self.steps.read(4 * block)
            for i in range(len(ways) // 4 - 1, -1, -1):
                chosen[low + i] = ways[4 * i + state]
                state = _STEPS[chosen[low + i]][0]
        self.chosen, self.tail = chosen, tail
        self.audit = "".join("I" * len(_STEPS[c][1]) + _STEPS[c][2] for c in chosen) + "I" * len(tail)

    def repaired(self) -> Iterator[tuple[int | None, str, str]]:
        """Turn number, role and text of each turn after the repair; inserted turns have neither number nor text."""
        self.turns.seek(0)
        for number in self.chosen:
            turn, role, text = pickle.load(self.turns)
            _, run, edit, left = _STEPS[number]
            yield from ((None, _ROLES[r], "") for r in run)
            if edit != "D":
                yield turn, role if edit == "K" else _ROLES[left], text
        yield from ((None, _ROLES[r], "") for r in self.tail)

    def report(self) -> tuple:
        gaps = self.turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, self.audit


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, place long, turn long, role string, text string"


def conversations(frames: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """The finished conversations of sorted turns."""
    current = None
    for frame in frames:
        turns = [None if missing else int(t) for t, missing in zip(frame["turn"], frame["turn"].isna())]
        for conv_id, turn, role, text, repeated in zip(frame["conv_id"].tolist(), turns, frame["role"], frame["text"], frame["repeated"]):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    current.finish()
                    yield current
                current = Conversation(conv_id)
            current.add(turn, role, text, bool(repeated))
    if current is not None:
        current.finish()
        yield current


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of ``conv_id, turn, role, text`` by conversation and in order, with ``repeated``.

    Null roles and texts become one blank.  Turns without a number come first;
    those of one number are ordered by role and text.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    key = F.md5("text")
    first = rows.groupBy("conv_id", "role", key.alias("_md5")).agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("_first"), F.max(F.struct(F.col("turn").isNotNull(), "turn")).alias("_last"))
    several = first.where("_first != _last").select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "_md5", "_first")
    same = (F.col("conv_id") == F.col("_conv")) & (F.col("role") == F.col("_role")) & (key == F.col("_md5"))
    marked = rows.join(several, same, "left").select(
        "conv_id", "turn", "role", "text",
        F.coalesce(F.struct(F.col("turn").isNotNull(), "turn") != F.col("_first"), F.lit(False)).alias("repeated"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _mapped(turns: DataFrame, rows_of: Callable[[Conversation], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """The rows that ``rows_of`` makes of each repaired conversation, in bounded parts."""
    ship_package(turns.sparkSession)
    names, kinds = schema.fieldNames(), {f.name: "Int64" for f in schema.fields if isinstance(f.dataType, T.LongType)}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for conversation in conversations(frames):
            for row in rows_of(conversation):
                held.append(row)
                size += 100 + sum(len(v) for v in row if isinstance(v, str))
                if size > IN_MEMORY:
                    yield pd.DataFrame(held, columns=names).astype(kinds)
                    held, size = [], 0
        yield pd.DataFrame(held, columns=names).astype(kinds)

    return in_order(turns).mapInPandas(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns after the cheapest repair: ``conv_id, place, turn, role, text``, with ``place`` from 0 in each conversation."""
    rows = lambda c: ((c.conv_id, place, *turn) for place, turn in enumerate(c.repaired()))
    return _mapped(turns, rows, T.StructType.fromDDL(TURNS))


def repair_reports(turns: DataFrame) -> DataFrame:
    """For each conversation its faults, the cost and letters of its edits, and a digest of what they leave.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Each
    turn counts for its first fault: ``blank`` has no word, ``duplicate`` the role
    and text of an earlier turn, ``truncated`` no closing mark at its end.  ``gaps``
    are numbers missing between the lowest and the highest, ``illegal`` neighbours
    whose roles may not follow each other.  ``audit`` has a letter for each edit in
    order: Keep, Rerole, Delete, Insert; equally cheap repairs are told apart by it.
    ``repaired_sha256`` is that of the repaired turns as lines ``role:text``.

    An empty table gives no rows.  Only the first letter of a role counts.
    """
    def rows(c: Conversation) -> Iterator[tuple]:
        digest = sha256()
        for place, (_, role, text) in enumerate(c.repaired()):
            digest.update((("\n" if place else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        yield *c.report(), digest.hexdigest()

    return _mapped(turns, rows, T.StructType.fromDDL(f"{REPORT}, repaired_sha256 string"))


def with_all_conversations(reports: DataFrame, ids: DataFrame) -> DataFrame:
    """``reports`` for every distinct ``conv_id`` of ``ids``; conversations without turns have no faults and no edits."""
    empty = sha256(b"").hexdigest()
    zero = {"long": F.lit(0).cast("long"), "bigint": F.lit(0).cast("long"), "string": F.lit("")}
    defaults = {f.name: zero[f.dataType.simpleString()] for f in reports.schema.fields} | {"repaired_sha256": F.lit(empty)}
    return ids.select("conv_id").distinct().join(reports, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col(c), defaults[c]).alias(c) for c in reports.columns if c != "conv_id"])
