"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn.  Turns may be kept, given another role, deleted or
inserted, and a Viterbi search finds the cheapest edits.

Conversations are read as a stream in order.  The search keeps one survivor
for each state and a tree of the edits that led there; a branch that no
survivor needs any more is dropped, and edits that all survivors share are
given out at once.  So a conversation of any length is held only as far as its
repair is still open, and copies of it never meet in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # for a truncated turn that stays
SOUND_PAIRS = {"su", "ua", "au"}

# What the turns so far end with: nothing, a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
# From any state, edits of this cost lead to whatever follows any other state:
# a survivor that costs more than that above the cheapest can't win.
WIDEST_GAP = 5

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    edit: str
    turn: Turn | None  # none for an inserted turn
    role: str | None  # none for a deleted one


def fault_of(text: str, seen: bool) -> str | None:
    last = _LAST.search(text)
    if last is None:
        return BLANK
    return DUPLICATE if seen else None if last[1] in ".!?" else TRUNCATED


def _steps(initial: str, fault: str | None) -> list[list[tuple[int, int, str]]]:
    """For each state the ways over one turn, with turns inserted before it:
    (next state, cost, edits), the best one for each next state."""
    out = []
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        before, inserted = state, ""
        while len(inserted) < 3:
            ways = [(before, COSTS[DELETE], DELETE)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                if before in AFTER.get(initial, {}):
                    ways.append((AFTER[initial][before], COSTS[KEEP] + extra, KEEP))
                ways.append((AFTER[NEXT_ROLE[before][0]][before], COSTS[REROLE] + extra, REROLE))
            for to, cost, edit in ways:
                way = (cost + COSTS[INSERT] * len(inserted), inserted + edit)
                best[to] = min(best.get(to, way), way)
            before, inserted = AFTER[NEXT_ROLE[before][0]][before], inserted + INSERT
        out.append([(to, cost, edits) for to, (cost, edits) in best.items()])
    return out


STEPS = {(initial, fault): _steps(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, BLANK, DUPLICATE, TRUNCATED)}
#: Turns to insert at the end, for each state.
ENDS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}


class _Node:
    """One turn's edits in the tree of survivors; ``children`` are the turns that follow."""
    __slots__ = ("parent", "edits", "turn", "children", "in_use")

    def __init__(self, parent: _Node | None, edits: str, turn: Turn | None):
        self.parent, self.edits, self.turn, self.children, self.in_use = parent, edits, turn, [], True


class Repair:
    """The repair of one conversation: feed its turns in order, then finish.

    ``emit`` gets each edit once it is settled.  Among the cheapest repairs the
    one with the least string of edit letters is taken.  Survivors are kept in
    the order of their whole strings of edits; none of these begins another,
    as each ends with the same turn, so a tie between two is decided by that
    order and then by the letters added, however long ago they parted.
    """

    def __init__(self, emit: Callable[[Edit], None]):
        self._emit = emit
        self._root = _Node(None, "", None)
        self._state = START  # after all settled edits
        self._survivors = [(START, 0, self._root)]  # (state, cost, node)

    def add(self, turn: Turn) -> None:
        best: dict[int, tuple[int, int, str]] = {}
        steps = STEPS[turn.role[:1] if turn.role[:1] in AFTER else "", turn.fault]
        for order, (state, cost, _) in enumerate(self._survivors):
            for to, more, edits in steps[state]:
                way = (cost + more, order, edits)
                if to not in best or way < best[to]:
                    best[to] = way
        limit = min(best.values())[0] + WIDEST_GAP
        old, self._survivors = self._survivors, []
        for to, (cost, order, edits) in sorted(best.items(), key=lambda way: way[1][1:]):
            if cost <= limit:
                parent = old[order][2]
                node = _Node(parent, edits, turn)
                parent.children.append(node)
                self._survivors.append((to, cost, node))
        for _, _, node in old:
            self._release(node)
        self._settle()

    def finish(self) -> int:
        """Settle everything and return the cost."""
        ways = [(cost + COSTS[INSERT] * len(ENDS[state]), order, ENDS[state]) for order, (state, cost, _) in enumerate(self._survivors)]
        cost, order, inserted = min(ways)
        for place, (_, _, node) in enumerate(self._survivors):
            if place != order:
                self._release(node)
        self._settle()
        self._give_out(inserted, None)
        return cost

    def _release(self, node: _Node) -> None:
        """Drop a node that is no survivor any more, and ancestors that led only there."""
        node.in_use = False
        while not node.children and not node.in_use and node.parent is not None:
            node.parent.children.remove(node)
            node = node.parent

    def _settle(self) -> None:
        """Give out the edits that all survivors share."""
        while not self._root.in_use and len(self._root.children) == 1:
            self._root = self._root.children[0]
            self._root.parent = None
            self._give_out(self._root.edits, self._root.turn)

    def _give_out(self, edits: str, turn: Turn | None) -> None:
        for edit in edits:
            if edit == DELETE:
                self._emit(Edit(edit, turn, None))
                continue
            role = turn.role if edit == KEEP else NEXT_ROLE[self._state]
            self._state = AFTER[role[0]][self._state]
            self._emit(Edit(edit, None if edit == INSERT else turn, role))


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, seen, present) of each conversation in a row, by turn.

    Nulls in role and text become one space, which no sound turn holds.  Turns
    with equal numbers stand in the order of role and text.  A row whose
    ``present`` is false (given or not) names a conversation but is no turn.
    """
    present = F.col("present") if "present" in conversations.columns else F.lit(True)
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")), present.alias("present"))
    order = ["turn", "role", "text"]
    alike = Window.partitionBy("conv_id", "present", "role", "text").orderBy("turn")
    return (rows.repartition("conv_id").withColumn("seen", F.row_number().over(alike) > 1)
            .sortWithinPartitions("conv_id", *order))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    """(id, turns) of each conversation; its turns must be used up before the next."""
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "seen", "present")))

    rest = rows()
    row = next(rest, None)

    def turns(conv_id):
        nonlocal row
        while row is not None and row[0] == conv_id:
            if row[5]:
                yield Turn(row[1], row[2], row[3], fault_of(row[3], row[4]))
            row = next(rest, None)

    while row is not None:
        yield row[0], turns(row[0])


BATCH = 4096
REPAIRED = "conv_id long, place long, edit string, turn long, old_role string, fault string, role string, text string"


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation (conv_id, turn, role, text) with the edits that repair it.

    One row for each edit in order, ``place`` counting from 0: 'K' keeps a
    turn, 'R' gives it another role, 'D' deletes it (role and text are null)
    and 'I' inserts an empty one.  ``fault`` is the first that applies of
    'blank', 'duplicate' (role and text were there before) and 'truncated' (no
    full stop, exclamation or question mark at the end).  Blank and duplicate
    turns are always deleted, as are, at need, turns of other roles.
    """
    def run(batches):
        rows: list[tuple] = []
        for conv_id, turns in _conversations(batches):
            places = iter(range(1 << 62))

            def emit(edit: Edit) -> None:
                turn = edit.turn or Turn(None, None, "", None)
                rows.append((conv_id, next(places), edit.edit, turn.turn, turn.role, turn.fault, edit.role,
                             turn.text if edit.role else None))
            repair = Repair(emit)
            for turn in turns:
                repair.add(turn)
                if len(rows) >= BATCH:
                    yield _batch(rows, REPAIRED)
            repair.finish()
        yield _batch(rows, REPAIRED)

    return in_order(conversations).mapInArrow(run, REPAIRED)


AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def repair_audit(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it and how it is repaired.

    ``gaps`` counts the turn numbers missing between the least and the
    greatest, ``illegal`` the neighbours whose roles can't follow each other,
    and ``blank``, ``duplicate`` and ``truncated`` the turns by their first
    fault.  ``audit`` joins the letters of all edits (see
    :func:`repaired_turns`), ``cost`` is their sum, and ``repaired_sha256``
    belongs to the repaired turns, written ``role:text`` on a line each.
    """
    def run(batches):
        rows: list[tuple] = []
        for conv_id, turns in _conversations(batches):
            edits, digest = [], hashlib.sha256()
            lines = 0

            def emit(edit: Edit) -> None:
                nonlocal lines
                edits.append(edit.edit)
                if edit.role:
                    text = edit.turn.text if edit.turn else ""
                    digest.update(f"{chr(10) if lines else ''}{edit.role}:{text}".encode())
                    lines += 1
            repair = Repair(emit)
            faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, None: 0}
            illegal, numbers, least, greatest, before = 0, 0, None, None, None
            for turn in turns:
                repair.add(turn)
                faults[turn.fault] += 1
                if before is not None:
                    illegal += before.role[:1] + turn.role[:1] not in SOUND_PAIRS
                before = turn
                if turn.turn is not None and turn.turn != greatest:
                    least, greatest, numbers = turn.turn if least is None else least, turn.turn, numbers + 1
            gaps = 0 if least is None else greatest - least + 1 - numbers
            rows.append((conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, repair.finish(),
                         "".join(edits), digest.hexdigest()))
            if len(rows) >= BATCH:
                yield _batch(rows, AUDITS)
        yield _batch(rows, AUDITS)

    return in_order(conversations).mapInArrow(run, AUDITS)


def _batch(rows: list[tuple], layout: str) -> pa.RecordBatch:
    """``rows`` as a batch; empties the list."""
    fields = [f.split() for f in layout.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(fields)
    rows.clear()
    return pa.record_batch([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])
