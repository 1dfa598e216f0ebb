"""Repair the turn structure of conversations at the least cost, by a lightest-derivation agenda.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turn at all.  Roles count by their first letter.  Every
row can be kept (free), given the role user or assistant (1) or deleted (2), and
an empty turn can be inserted anywhere (5).  Blank rows and rows seen before must
go; rows cut off in mid-sentence cost 5 more if they stay.

The cheapest repair is a lightest derivation in a weighted hypergraph.  Its items
say "row i becomes x" (an edit) and "from state q on, the rows from i can be
repaired" (a rest); an edit and the rest after it derive a longer rest.  Items
leave the agenda by cost, rows covered and edit letters.  No deduction leads to a
lighter item than its premises, so an item is final when it leaves, and work ends
once the rests that start the piece at hand are final.

A conversation streams through its task twice, first backwards to plan the edits
of each row for every state, then forwards to carry them out.  Memory holds one
batch of rows, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: Which role initial leads from which state to which.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FINAL = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_BLANKS = " \t\n\x0b\f\r"
_NONE = 1 << 62


def edits_of(row: str) -> Iterator[tuple[int, str, str]]:
    """The edits open to a row: cost, letter and the role initial it then has, none if deleted.

    ``row`` is its role initial, or a space, and the first letter of its fault, or a space.
    """
    initial, fault = row
    yield COST[DELETE], DELETE, ""
    if fault in " t":
        more = TRUNCATED_COST if fault == "t" else 0
        if initial in "sua":
            yield COST[KEEP] + more, KEEP, initial
        for role in ROLES:
            yield COST[REROLE] + more, REROLE, role


def lightest_repairs(rows: Sequence[str], after: Sequence[int | None]) -> tuple[list[list[str]], list[int]]:
    """For every row and state the edits up to and including the row's, and for every state the cost of all that follows.

    ``after`` gives the cost of what comes after the last row from each state,
    or is empty if nothing comes; insertions at the end then count as edits of
    the last row.
    """
    n = len(rows)
    agenda: list[tuple] = []
    rests: dict[tuple[int, int], tuple[int, str, int]] = {}
    edits: list[list[tuple[int, str, str]]] = [[] for _ in rows]
    for at, row in enumerate(rows):
        for cost, letter, role in edits_of(row):
            heappush(agenda, (cost, 1, letter, 0, at, role, 0))
    for state, cost in enumerate(after) if after else ((state, 0) for state in FINAL):
        heappush(agenda, (cost, 0, "", 1, n, state, state))

    def derive(edit: tuple[int, str, str], at: int, width: int) -> None:
        """Put the edit before the final rests that start at ``at``."""
        cost, letter, role = edit
        for state, follow in STEPS.items():
            after_it = state if letter == DELETE else follow.get(role)
            if (rest := rests.get((at, after_it))) and (at - width, state) not in rests:
                heappush(agenda, (cost + rest[0], n - at + width, letter, 1, at - width, state, after_it))

    wanted = len(STEPS)
    while wanted:
        cost, _, letter, is_rest, at, of, following = heappop(agenda)
        if not is_rest:
            edits[at].append((cost, letter, of))
            derive((cost, letter, of), at + 1, 1)
        elif (at, of) not in rests:
            rests[at, of] = cost, letter, following
            wanted -= at == 0
            for edit in edits[at - 1] if at else ():
                derive(edit, at, 1)
            if at < n or not after:
                for role in ROLES:
                    derive((COST[INSERT], INSERT, role), at, 0)

    def path(at: int, state: int) -> str:
        """The edits from ``state`` up to row ``at``'s own; the last row's go on to the end of the conversation."""
        letters, end = "", at + 1
        while at < end or (at == n and not after):
            _, letter, state = rests[at, state]
            if not letter:
                break
            letters += letter
            at += letter != INSERT
        return letters

    return [[path(at, state) if (at, state) in rests else "" for state in STEPS] for at in range(n)], [rests[0, state][0] for state in STEPS]


_remembered = lru_cache(1 << 14)(lightest_repairs)


def _faults(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, the first fault of each row, and which copy of the same role and text it is."""
    shown = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim(F.col("text"), F.lit(_BLANKS)), F.lit(1))
    fault: Column = F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED)
    return shown.withColumn("copy", copy).withColumn("fault", fault)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[object, int, int]]:
    """The stretches of a batch that belong to one conversation: id, first row, end."""
    runs = pc.run_end_encode(batch.column("conv_id"))
    start = 0
    for conv_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
        yield conv_id, start, end
        start = end


def _codes(batch: pa.RecordBatch) -> list[str]:
    initial = pc.utf8_slice_codeunits(batch.column("role"), 0, 1)
    fault = pc.utf8_slice_codeunits(batch.column("fault").fill_null(" "), 0, 1)
    return [(i or " ") + f for i, f in zip(initial.to_pylist(), fault.to_pylist(), strict=True)]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to rows that come last row first the edits to make from each state."""
    held, costs = _NONE, ()
    for batch in batches:
        codes, plans = _codes(batch), []
        for conv_id, start, end in _pieces(batch):
            solve = _remembered if end - start <= 32 else lightest_repairs
            found, costs = solve(tuple(codes[start:end][::-1]), tuple(costs) if conv_id == held else ())
            plans += found[::-1]
            held = conv_id
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.list_(pa.string()))], names=[*batch.schema.names, "plan"])


def _carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the plans of rows in their order and give every edit its row."""
    held, state, place = _NONE, START, 0
    for batch in batches:
        beside, edits, roles, places = [], [], [], []
        for conv_id, start, end in _pieces(batch):
            if conv_id != held:
                held, state, place = conv_id, START, 0
            said, plans = (batch.column(name).slice(start, end - start).to_pylist() for name in ("role", "plan"))
            for at, (role, plan) in enumerate(zip(said, plans, strict=True), start):
                for letter in plan[state]:
                    if letter != DELETE:
                        initial = role[0] if letter == KEEP else next(r for r in STEPS[state] if r in ROLES)
                        state = STEPS[state][initial]
                    beside.append(at)
                    edits.append(letter)
                    roles.append(role if letter == KEEP else None if letter == DELETE else ROLES[initial])
                    places.append(place)
                    place += 1
        edit = pa.array(edits, pa.string())
        own = batch.take(pa.array([None if e == INSERT else at for e, at in zip(edits, beside, strict=True)], pa.int64()))
        text = pc.if_else(pc.equal(edit, DELETE), None, own.column("text").fill_null(""))
        columns = [batch.column("conv_id").take(pa.array(beside, pa.int64())), pa.array(places, pa.int64()), edit, pa.array(roles, pa.string()), text]
        yield pa.RecordBatch.from_arrays([*columns, *[own.column(c) for c in ("turn", "role", "fault")]], names=["conv_id", "place", "edit", "role", "text", "turn", "said_role", "fault"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits of the cheapest repair of each conversation, one row each, in order within a partition.

    ``rows`` has conv_id (long), turn, role and text; other columns take no
    part.  Returned: conv_id, place (from 0), edit (K, R, D or I), the role and
    text the row has afterwards (null if deleted), and its turn, said_role and
    fault (blank, duplicate, truncated or null) before, null if inserted.  Of
    repairs that cost the same, the one whose edit letters sort first is taken.

    Null roles and texts count as one blank.  Rows go by turn, those without one
    first, and by role and text within a turn.  Rows without a conv_id form one
    conversation.
    """
    order = ["turn", "role", "text", "copy"]
    known = _faults(rows.repartition("conv_id")).sortWithinPartitions("conv_id", *[F.desc(c) for c in order])
    planned = known.mapInArrow(_plan, "conv_id long, turn long, role string, text string, copy int, fault string, plan array<string>")
    return planned.sortWithinPartitions("conv_id", *order).mapInArrow(
        _carry_out, "conv_id long, place long, edit string, role string, text string, turn long, said_role string, fault string"
    )


class _Report:
    """What one conversation had wrong and how it was repaired, added up row by row."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.digest, self.audit = conv_id, hashlib.sha256(), []
        self.first = self.turn = self.role = None
        self.turns = self.illegal = self.cost = self.kept = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)

    def add(self, edit: str, role: str | None, text: str | None, turn: int | None, said_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update(f"{'\n' if self.kept else ''}{role}:{text}".encode())
            self.kept += 1
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None:
            self.illegal += self.role[:1] + said_role[:1] not in LEGAL
        self.role = said_role
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.turns += 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edit letters and digest of the repaired text for each conv_id of ``conversations``.

    Faults are counted before the repair; ``gaps`` is how many turn numbers are
    missing and ``illegal`` how many neighbours may not follow each other.  The
    digest covers ``role:text`` of the repaired turns, joined by newlines.  A
    conversation without rows has zeros and empty texts.
    """
    names = [field.split()[0] for field in REPORT.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text", "turn", "said_role", "fault")]
            for conv_id, *row in zip(*columns, strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in now.row()], names=names)

    found = repair_conversations(rows).mapInArrow(report, REPORT).withColumnRenamed("conv_id", "found_id").withColumn("has_rows", F.lit(True))
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    joined = every.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return joined.select("conv_id", *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in names[1:]])
