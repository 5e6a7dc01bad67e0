"""Repair the role structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. A generalised LR parser
reads the turns and tries all repairs at once: it keeps or deletes a turn, gives it another role, or inserts an empty one.
The grammar is left-recursive, so every stack reduces to one symbol above its bottom. Alternatives with an equal stack top
share one node of the graph-structured stack, which keeps the cheapest of them. What all nodes agree on is settled and
leaves the parser, so memory doesn't grow with the length of a conversation.

``TURNS -> OPEN a``, ``OPEN -> u | SYSTEM u | TURNS u``, ``SYSTEM -> s``; a conversation is ``TURNS`` or nothing.
"""

from __future__ import annotations

import hashlib
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
EMPTY, SYSTEM, OPEN, TURNS = range(4)
#: Stack top after the shift of a role initial and the reduction it allows.
SHIFTS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): OPEN, (SYSTEM, "u"): OPEN, (TURNS, "u"): OPEN, (OPEN, "a"): TURNS}
#: The role a turn needs on top of each stack when it is inserted or gets a new role.
NEEDED = {EMPTY: "user", SYSTEM: "user", TURNS: "user", OPEN: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SETTLE_EVERY = 64
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _merge(tops: dict[int, tuple[int, str]], top: int, cost: int, audit: str) -> None:
    if top not in tops or (cost, audit) < tops[top]:
        tops[top] = (cost, audit)


class Repair:
    """Parses one conversation turn by turn; ``finish`` returns the values of ``RESULT``."""

    def __init__(self):
        self.tops = self._with_insertions({EMPTY: (0, "")})
        self.waiting: list[tuple[str, str]] = []
        self.settled, self.audit = EMPTY, []
        self.text, self.lines = hashlib.sha256(), 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial = 0, None
        self.first = self.last = None
        self.turns = 0

    @staticmethod
    def _with_insertions(tops: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
        for _ in range(2):
            for top, (cost, audit) in list(tops.items()):
                _merge(tops, SHIFTS[top, NEEDED[top][0]], cost + INSERT, audit + "I")
        return tops

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        initial, end = role[:1], text.rstrip(SPACE)[-1:]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        fault = "blank" if not end else "duplicate" if seen else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        tops: dict[int, tuple[int, str]] = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for top, (cost, audit) in self.tops.items():
            _merge(tops, top, cost + DELETE, audit + "D")
            if fault in (None, "truncated"):
                if (top, initial) in SHIFTS:
                    _merge(tops, SHIFTS[top, initial], cost + extra, audit + "K")
                _merge(tops, SHIFTS[top, NEEDED[top][0]], cost + extra + REROLE, audit + "R")
        self.tops = self._with_insertions(tops)
        self.waiting.append((role, text))
        if len(self.waiting) % SETTLE_EVERY == 0:
            self._settle(commonprefix([audit for _, audit in self.tops.values()]))

    def _settle(self, audit: str) -> None:
        """Apply the edits that all alternatives share, and forget the turns they used."""
        at = 0
        for edit in audit:
            role, text = NEEDED[self.settled], ""
            if edit != "I":
                given, text = self.waiting[at]
                role = given if edit == "K" else role
                at += 1
            if edit != "D":
                self.text.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                self.settled, self.lines = SHIFTS[self.settled, role[0]], self.lines + 1
        del self.waiting[:at]
        self.audit.append(audit)
        self.tops = {top: (cost, rest[len(audit):]) for top, (cost, rest) in self.tops.items()}

    def finish(self) -> tuple:
        cost, audit = min(self.tops[top] for top in (EMPTY, TURNS) if top in self.tops)
        self._settle(audit)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.text.hexdigest()


def repair_conversations(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``rows`` (conv_id, turn, role, text).

    Turns are read in ascending order, nulls first, ties by role and text. A turn without text is blank, one whose role and
    text were seen before is a duplicate, one that doesn't end in ``.!?`` is truncated; the first of these counts. Keeping
    a turn costs 0, a new role 3, deleting 4 (the only way for blank and duplicate turns), inserting an empty turn 3, and
    each truncated turn that stays 3. Among equal costs the least ``audit`` (initials of the edits) is taken. Null roles
    and texts count as empty; a turn without a role can't be kept as it is. Returns conv_id (also null), gaps (missing turn
    numbers), blank, duplicate, truncated, illegal (neighbours in an order that the grammar lacks), cost, audit and
    repaired_sha256 (of lines ``role:text``). Conversations of ``known`` (conv_id) without a row come out empty.

    A conversation streams through one task, since its hash needs the order; its repeated texts are found before that.
    """
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("real"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turns = turns.withColumn("seen", F.row_number().over(earlier) > 1)
    if known is not None:
        none = F.lit(None)
        turns = turns.union(known.select("conv_id", none, none, none, F.lit(False), F.lit(False)).distinct())
    kind = rows.schema["conv_id"].dataType.simpleString()
    ordered = (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
               .withColumn("conv_id", F.col("conv_id").cast("string")).withColumn("turn", F.col("turn").cast("string")))

    def read(batches):
        current, repair, started = None, None, False
        for batch in batches:
            done = []
            for conv_id, turn, role, text, real, seen in zip(*(batch[c] for c in batch.columns)):
                if not started or conv_id != current:
                    if started:
                        done.append((current, *repair.finish()))
                    current, repair, started = conv_id, Repair(), True
                if real:
                    repair.add(None if turn is None else int(turn), role, text, seen)
            yield pd.DataFrame(done, columns=columns)
        if started:
            yield pd.DataFrame([(current, *repair.finish())], columns=columns)
    columns = ["conv_id", *(field.split()[0] for field in RESULT.split(", "))]
    return ordered.mapInPandas(read, f"conv_id string, {RESULT}").withColumn("conv_id", F.col("conv_id").cast(kind))
