"""Repair the turn structure of conversations by generalised LR parsing with edits.

A conversation is well-formed if it is empty, or an optional system turn followed by
one or more pairs of a user and an assistant turn.  The parser reads the turns in order and keeps
every way to go on: keep a turn, give it another role, delete it, or insert an
empty one.  Ways that reach the same top of the stack merge into the cheapest, and among equally cheap ones
into the first by their edits in ASCII order.  So a conversation is read once, with four tops at most, however long it is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stack tops: before any turn, after the system turn, inside a pair, after a pair.
START, SYSTEM, OPEN, PAIRED = range(4)
# Role initials that a top accepts, and the top they lead to.
SHIFT = {START: {"s": SYSTEM, "u": OPEN}, SYSTEM: {"u": OPEN}, OPEN: {"a": PAIRED}, PAIRED: {"u": OPEN}}
COMPLETE = (START, PAIRED)
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Whatever follows, the cheapest top can take over from any other for at most one insertion and one deletion.
MARGIN = INSERT_COST + DELETE_COST

FAULTS = ("blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}

COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


@dataclass(slots=True)
class Way:
    """The cheapest edits to reach a stack top: their cost, initials, and a digest of the repaired turns."""

    cost: int
    audit: str
    digest: object
    empty: bool

    def then(self, cost: int, edit: str, turn: str | None = None) -> Way:
        digest = self.digest
        if turn is not None:
            digest = digest.copy()
            digest.update((turn if self.empty else "\n" + turn).encode("utf-8", "surrogatepass"))
        return Way(self.cost + cost, self.audit + edit, digest, self.empty and turn is None)


class Repair:
    """One conversation, fed turn by turn in order."""

    def __init__(self):
        self.tops = {START: Way(0, "", hashlib.sha256(), True)}
        # Edits that all remaining ways share, taken off their audits now and then.
        self.settled: list[str] = []
        self.first_turn = self.last_turn = self.last_initial = None
        self.n_rows = self.distinct_turns = self.illegal = 0
        self.faults = dict.fromkeys(FAULTS, 0)

    def _offer(self, tops: dict[int, Way], top: int, way: Way, cost: int, edit: str, turn: str | None) -> None:
        known = tops.get(top)
        if known is None or (way.cost + cost, way.audit + edit) < (known.cost, known.audit):
            tops[top] = way.then(cost, edit, turn)

    def _insert(self) -> None:
        """Offer insertions after every top; two in a row reach all that insertions can reach."""
        for _ in range(2):
            for top, way in list(self.tops.items()):
                for initial in SHIFT[top].keys() & ROLES.keys():
                    self._offer(self.tops, SHIFT[top][initial], way, INSERT_COST, INSERT, f"{ROLES[initial]}:")

    def _settle(self) -> None:
        limit = min(way.cost for way in self.tops.values()) + MARGIN
        self.tops = {top: way for top, way in self.tops.items() if way.cost <= limit}
        if self.n_rows % 64 == 0:
            shared = len(os.path.commonprefix([way.audit for way in self.tops.values()]))
            self.settled.append(next(iter(self.tops.values())).audit[:shared])
            for way in self.tops.values():
                way.audit = way.audit[shared:]

    def feed(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """Take in the next turn; ``repeated`` tells that an earlier one has the same role and text."""
        if self.n_rows == 0:
            self._insert()
        self.n_rows += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1
        initial = role[:1]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in LEGAL
        self.last_initial = initial
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        extra = TRUNCATED_COST if fault == "truncated" else 0
        tops: dict[int, Way] = {}
        for top, way in self.tops.items():
            self._offer(tops, top, way, DELETE_COST, DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            for accepted, following in SHIFT[top].items():
                if accepted == initial:
                    self._offer(tops, following, way, extra, KEEP, f"{role}:{text}")
                if accepted in ROLES:
                    self._offer(tops, following, way, REROLE_COST + extra, REROLE, f"{ROLES[accepted]}:{text}")
        self.tops = tops
        self._insert()
        self._settle()

    def report(self) -> tuple:
        best = min((self.tops[top] for top in COMPLETE if top in self.tops), key=lambda way: (way.cost, way.audit))
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns
        audit = "".join([*self.settled, best.audit])
        return gaps, *self.faults.values(), self.illegal, best.cost, audit, best.digest.hexdigest()


# What an empty conversation reports.
NOTHING = Repair().report()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Whole conversations one after the other, each in order, with ``repeated`` for turns said before.

    Turns are ordered by number, null first, then by role and text.  Null roles and texts are empty.
    One shuffle deals conversations to tasks; sorting inside a task spills to disk, so no conversation has to fit in memory.
    """
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("repeated", F.row_number().over(said) > 1)
    return rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")


def repairs(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row per conv_id.

    Input: conv_id, turn, role, text; other columns are ignored.  Returns conv_id and

    * ``gaps``: turn numbers missing between the first and the last one;
    * ``blank``, ``duplicate``, ``truncated``: turns without visible text, turns whose role and text came before,
      and turns that don't end with a full stop, exclamation or question mark; a turn counts for the first that holds;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: of the cheapest repair, one letter per edit (Keep, Rerole, Delete, Insert);
    * ``repaired_sha256``: of the repaired turns written as ``role:text`` and joined by line feeds.

    Blank and duplicate turns are always deleted.  A null conv_id is a conversation of its own, repeated
    rows are duplicates, and an empty table gives no rows.
    """
    rows = ordered_turns(conversations)
    conv_type = rows.schema["conv_id"].dataType
    names = [part.split(" ")[0] for part in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, ids, reports = None, None, [], []

        def finished() -> pa.RecordBatch:
            columns = [pa.array(column) for column in zip(*reports)]
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *columns], names=["conv_id", *names])

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv_id != current:
                    if repair:
                        ids.append(current)
                        reports.append(repair.report())
                    current, repair = conv_id, Repair()
                repair.feed(*turn)
            if ids:
                yield finished()
                ids, reports = [], []
        if repair:
            ids, reports = [current], [repair.report()]
            yield finished()

    return rows.mapInArrow(run, f"conv_id {conv_type.simpleString()}, {COLUMNS}")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text), ``place`` counting from 1.

    Each edit is joined to the turn that it is about, so turns of one conversation may spread over many tasks.
    """
    by_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "repeated")
    turns = ordered_turns(conversations).withColumn("row", F.row_number().over(by_order))
    by_edit = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edits = (
        repairs(conversations)
        .select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit"))
        .where("edit != ''")
        .withColumn("row", F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(by_edit)))
        .withColumn("place", F.count_if(F.col("edit") != DELETE).over(by_edit))
        .where(F.col("edit") != DELETE)
        .withColumnRenamed("conv_id", "of")
    )
    same = F.col("of").eqNullSafe(F.col("conv_id")) & (edits["row"] == turns["row"])
    found = edits.join(turns, same, "left").select("of", "place", "edit", "role", "text")
    # A system turn shifts the pairs by one place.
    leads = found.where((F.col("place") == 1) & (F.col("edit") == KEEP) & F.col("role").startswith("s")).select(
        F.col("of").alias("led"), F.lit(1).alias("shift")
    )
    placed = found.join(leads, F.col("of").eqNullSafe(F.col("led")), "left")
    own = (F.col("place") - F.coalesce("shift", F.lit(0))) % 2
    role = F.when(F.col("edit") == KEEP, F.col("role")).when(own == 1, "user").otherwise("assistant")
    return placed.select(F.col("of").alias("conv_id"), "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
