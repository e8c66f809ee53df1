"""Repair broken conversations at the least cost: weighted CYK parsing over intervals of turns.

A whole conversation reads ``(system)? (user assistant)*``, a system turn never standing
alone.  The grammar is in Chomsky normal form: a nonterminal ``(p, q)`` stands for the turns
that lead from place ``p`` of that pattern to place ``q``, and the only rules are
``(p, q) -> (p, r) (r, q)`` and one edited turn.  A span's cell holds for every nonterminal
the cheapest edits, the least audit text on a tie.  Turns may be missing anywhere, so the
cells of single turns are closed under insertion.

As a cell knows both ends of its span, every way of cutting the span gives the same cell.
Spans are therefore joined bottom-up by length, each from two neighbours, and a
conversation of n turns takes n - 1 joins.  Parts of a long conversation are parsed by
different tasks, and only their cells meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import lru_cache, partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Cell = dict[tuple[int, int], tuple[int, str]]

#: Places in the pattern: before anything, after a system turn, after a user turn, after an assistant turn.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
PLACES = range(4)
#: A conversation may end where it has no turns at all, or after an assistant turn.
ENDS = (0, 3)
PAIRS = [(p, q) for p in PLACES for q in PLACES]
LEGAL = ("su", "ua", "au")
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\v\f\r"

#: Rows of one turn stand by role, then by the beginning of the text, then by its digest.
ORDER = ("turn", "role", "opening", "digest")


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in PLACES:
            if (other := right.get((r, q))) and ((p, q) not in out or cost + other[0] <= out[p, q][0]):
                both = (cost + other[0], audit + other[1])
                out[p, q] = min(both, out.get((p, q), both))
    return out


def _inserted() -> Cell:
    """The cheapest insertions between any two places."""
    one: Cell = {(p, p): (0, "") for p in PLACES}
    one |= {(p, q): (INSERT_COST, "I") for (p, role), q in MOVES.items() if role in ROLES}
    return reduce(joined, [one] * len(PLACES))


_INSERTED = _inserted()


@lru_cache(maxsize=10_000)
def turn_cell(initial: str, fault: str | None, copies: int) -> Cell:
    """The cell of one turn that stands ``copies`` times in a row; further copies must go."""
    edits: Cell = {(p, p): (DELETE_COST, "D") for p in PLACES}
    if fault in (None, "truncated"):
        extra = TRUNCATED_COST if fault else 0
        for (p, role), q in MOVES.items():
            if role == initial:
                edits[p, q] = (extra, "K")
            elif role in ROLES:
                edits[p, q] = min((RENAME_COST + extra, "R"), edits.get((p, q), (RENAME_COST + extra, "R")))
    gone = copies - 1
    edits = {pair: (cost + DELETE_COST * gone, audit + "D" * gone) for pair, (cost, audit) in edits.items()}
    return joined(joined(_INSERTED, edits), _INSERTED)


@dataclass
class Span:
    """What is known of some neighbouring turns: their faults, their ends and their cell."""

    first_role: str
    last_role: str
    first_turn: int | None
    last_turn: int | None
    n_turns: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cell: Cell

    def __add__(self, other: Span) -> Span:
        return Span(
            self.first_role,
            other.last_role,
            other.first_turn if self.first_turn is None else self.first_turn,
            self.last_turn if other.last_turn is None else other.last_turn,
            self.n_turns + other.n_turns - (self.last_turn is not None and self.last_turn == other.first_turn),
            self.blank + other.blank,
            self.duplicate + other.duplicate,
            self.truncated + other.truncated,
            self.illegal + other.illegal + (self.last_role + other.first_role not in LEGAL),
            joined(self.cell, other.cell),
        )


def _of_turn(row: dict) -> Span:
    """The span of one turn with its copies."""
    fault, copies, initial = row["fault"], row["copies"], row["role"][:1]
    more = copies - 1 if fault != "blank" else 0
    return Span(
        initial, initial, row["turn"], row["turn"], int(row["turn"] is not None),
        copies if fault == "blank" else 0, (fault == "duplicate") + more, int(fault == "truncated"),
        copies - 1, turn_cell(initial, fault, copies),
    )


_FIGURES = [field.name for field in fields(Span)][:-1]
_SPANS = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int32())]
    + [(name, pa.string() if name.endswith("role") else pa.int64()) for name in _FIGURES]
    + [("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))]
)
_SPAN_COLUMNS = (
    "conv_id long, part int, first_role string, last_role string, first_turn long, last_turn long, n_turns long,"
    " blank long, duplicate long, truncated long, illegal long, costs array<long>, audits array<string>"
)


def _of_part(row: dict) -> Span:
    """A span that another task has joined."""
    found = zip(PAIRS, row["costs"], row["audits"], strict=True)
    return Span(*(row[name] for name in _FIGURES), {pair: (cost, audit) for pair, cost, audit in found if cost is not None})


def _joined_spans(read: Callable[[dict], Span], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each conversation in sorted rows; one row for each conversation in the partition.

    Only spans of unlike length wait for their neighbour, so few cells are held at a time.
    """

    def row_of(key: tuple[int, int], waiting: list[tuple[int, Span]]) -> dict:
        whole = reduce(lambda right, left: left + right, (span for _, span in reversed(waiting)))
        costs, audits = zip(*(whole.cell.get(pair, (None, None)) for pair in PAIRS), strict=True)
        figures = {name: getattr(whole, name) for name in _FIGURES}
        return {"conv_id": key[0], "part": key[1], **figures, "costs": costs, "audits": audits}

    key, waiting = None, []
    for batch in parts:
        done = []
        for row in batch.to_pylist():
            if waiting and row["conv_id"] != key[0]:
                done.append(row_of(key, waiting))
                waiting = []
            if not waiting:
                key = (row["conv_id"], row["part"])
            waiting.append((1, read(row)))
            while len(waiting) > 1 and waiting[-2][0] == waiting[-1][0]:
                (n, left), (m, right) = waiting[-2:]
                waiting[-2:] = [(n + m, left + right)]
        yield pa.RecordBatch.from_pylist(done, _SPANS)
    if waiting:
        yield pa.RecordBatch.from_pylist([row_of(key, waiting)], _SPANS)


def ordered_turns(turns: DataFrame, missing: str) -> DataFrame:
    """The four columns of a conversation, ``missing`` for null roles and texts, and two that put equal turns in order."""
    known = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(missing)).alias(name) for name in ("role", "text")),
    )
    return known.withColumns({"opening": F.left("text", F.lit(64)), "digest": F.unhex(F.md5("text"))})


def _marked(turns: DataFrame) -> DataFrame:
    """Every different turn once, without its text: its fault and how often it stands there."""
    ending = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    state = F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated")
    once = turns.groupBy("conv_id", *ORDER, state.alias("state")).agg(F.count(F.lit(1)).alias("copies"))
    texts = ["conv_id", "role", "digest"]
    first = once.groupBy(*texts).agg(F.min(F.struct("turn")).alias("first"))
    fault = F.when(F.col("state") == "blank", "blank").when(F.struct("turn") > F.col("first"), "duplicate")
    return once.join(first, texts).select("conv_id", *ORDER, "copies", F.coalesce(fault, "state").alias("fault"))


def diagnose(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken by turn, null
    turns first, equal ones by role and text.  Only a row's first fault counts: ``blank`` (no
    text), ``duplicate`` (role and text seen before in the conversation) or ``truncated`` (no
    full stop, exclamation or question mark at the end).  ``illegal`` counts neighbours whose
    roles can't follow each other, ``gaps`` the missing turn numbers.  ``audit`` has a letter
    for each edit in order: K(eep), R(ename the role), D(elete) or I(nsert an empty turn);
    ``cost`` is its price.  Null roles and texts count as one space; rows without ``conv_id``
    are left out.  An empty table gives an empty result; other columns are not looked at.
    """
    marks = _marked(ordered_turns(turns, " "))
    ranged = marks.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    placed = ranged.select("conv_id", "turn", "role", "copies", "fault", F.spark_partition_id().alias("part"))
    parts = placed.mapInArrow(partial(_joined_spans, _of_turn), _SPAN_COLUMNS)
    whole = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(partial(_joined_spans, _of_part), _SPAN_COLUMNS)
    )
    ends = [F.struct(F.get("costs", F.lit(i)).alias("cost"), F.get("audits", F.lit(i)).alias("audit")) for i in map(PAIRS.index, ((0, q) for q in ENDS))]
    best = F.array_min(F.filter(F.array(*ends), lambda end: end["cost"].isNotNull()))
    gaps = F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns")
    return whole.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", best.alias("best")
    ).select("*", "best.cost", "best.audit").drop("best")


def _edited(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's audit on its turns, which follow it in order."""
    now, audit, at, place, position = None, "", 0, 0, 0

    def put(role: str, text: str) -> dict:
        nonlocal place, position
        place, position = MOVES[place, role[:1]], position + 1
        return {"conv_id": now, "position": position, "role": role, "text": text}

    def expected() -> str:
        return ROLES["a" if place == 2 else "u"]

    def inserted() -> Iterator[dict]:
        nonlocal at
        while audit[at : at + 1] == "I":
            at += 1
            yield put(expected(), "")

    def turns_of(batch: pa.RecordBatch) -> Iterator[dict]:
        nonlocal now, audit, at, place, position
        for row in batch.to_pylist():
            if row["audit"] is not None:
                now, audit, at, place, position = row["conv_id"], row["audit"], 0, 0, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    yield put(row["role"] if edit == "K" else expected(), row["text"])
            yield from inserted()

    for batch in parts:
        yield pa.RecordBatch.from_pylist(list(turns_of(batch)), _REPAIRED)


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def repaired(turns: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """The conversations after the edits that ``diagnose`` chose: ``conv_id``, ``position`` from 1, ``role`` and ``text``."""
    audits = diagnoses.select("conv_id", "audit")
    rows = audits.unionByName(ordered_turns(turns, " "), allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), *ORDER]
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
    return sorted_rows.mapInArrow(_edited, "conv_id long, position long, role string, text string")


def _hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    now, sha = None, None
    for batch in parts:
        done = []
        for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if position == 1:
                if sha:
                    done.append({"conv_id": now, "sha256": sha.hexdigest()})
                now, sha = conv_id, hashlib.sha256()
            sha.update((f"{role}:{text}" if position == 1 else f"\n{role}:{text}").encode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_pylist(done, schema)
    if sha:
        yield pa.RecordBatch.from_pylist([{"conv_id": now, "sha256": sha.hexdigest()}], schema)


def digests(turns: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each repaired conversation, a ``role:text`` line for each turn; none without turns.

    The turns are hashed as they come from the repair, which keeps each conversation together and in order.
    """
    return repaired(turns, diagnoses).mapInArrow(_hashed, "conv_id long, sha256 string")
