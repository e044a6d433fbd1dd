"""Repair of chat conversations whose turns were lost, repeated or mislabelled.

A usable conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits that lead there are found by
dynamic programming over the turns in order: after each turn only four
partial repairs matter, one for each role that may have come last.

Conversations stream through the tasks, sorted by turn, so a task holds the
four partial repairs and one number per turn, whatever the length of the texts.
The numbers of very long conversations go to a temporary file.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mizan.llm.words import column

KEEP, DELETE, REROLE, INSERT, TRUNCATED = 0, 2, 1, 5, 5
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
HELD_TURNS = 1 << 20

# What came last in a partial repair, and what may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
TO_FINISH = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
# Two inserted turns lead from any partial repair to where any other could go
# on, so one that costs more than that above the cheapest can't win.
HOPELESS = 2 * INSERT

# Letters of an edit string: K keeps a turn, D deletes it, U and A give it the
# role user or assistant, u and a insert an empty turn of that role.
TO_AUDIT = str.maketrans("UAua", "RRII")
RESULT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "edits string, repaired_sha256 string")


def _insert(last: int) -> tuple[str, int]:
    role = WANTED[last]
    return role[0], FOLLOWS[last, role[0]]


def _best_moves(costs: tuple, ranks: tuple, initial: str, fault: int) -> tuple[tuple, tuple, tuple]:
    """One turn's step: new costs, new ranks, and for each kind of partial
    repair the one it continues and the edit letters it adds.

    Among equal costs the repair whose audit string comes first wins. Two
    partial repairs never are the beginning of one another, as both end with
    the turn just read; so their ranks decide, however they go on."""
    found = {}
    for source, cost in enumerate(costs):
        last, inserted = source, ""
        while cost is not None and len(inserted) < 3:
            options = [("D", last, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED if fault == CUT_OFF else 0
                letter, after = _insert(last)
                options.append((letter.upper(), after, REROLE + extra))
                if (last, initial) in FOLLOWS:
                    options.append(("K", FOLLOWS[last, initial], KEEP + extra))
            for letter, after, price in options:
                edits = inserted + letter
                key = (cost + price, ranks[source], edits.translate(TO_AUDIT), source, edits)
                found[after] = min(found.get(after, key), key)
            letter, last = _insert(last)
            inserted, cost = inserted + letter, cost + INSERT
    cheapest = min(key[0] for key in found.values())
    kept = {last: key for last, key in found.items() if key[0] - cheapest <= HOPELESS}
    order = sorted(kept, key=lambda last: kept[last][1:3])
    return (tuple(kept[last][0] if last in kept else None for last in range(4)),
            tuple(order.index(last) if last in kept else 0 for last in range(4)),
            tuple(kept[last][3:] if last in kept else None for last in range(4)))


class _Steps:
    """Steps by number, each worked out once per task: they depend only on the
    cost differences, the ranks and the turn's kind, which are few."""

    def __init__(self):
        self.numbers, self.steps = {}, []

    def number(self, costs: tuple, ranks: tuple, initial: str, fault: int) -> int:
        key = costs, ranks, initial, fault
        if key not in self.numbers:
            self.numbers[key] = len(self.steps)
            new, ranks, moves = _best_moves(*key)
            least = min(c for c in new if c is not None)
            self.steps.append((tuple(None if c is None else c - least for c in new), least, ranks, moves))
        return self.numbers[key]


@dataclass
class _Trail:
    """Step numbers in order; all but the latest million lie in a temporary file."""

    latest: array = field(default_factory=lambda: array("I"))
    file: object = None

    def add(self, number: int) -> None:
        self.latest.append(number)
        if len(self.latest) == HELD_TURNS:
            self.file = self.file or tempfile.TemporaryFile()
            self.latest.tofile(self.file)
            self.latest = array("I")

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.latest)
        size = HELD_TURNS * self.latest.itemsize
        for end in range(self.file.tell() if self.file else 0, 0, -size):
            self.file.seek(end - size)
            block = array("I")
            block.fromfile(self.file, HELD_TURNS)
            yield from reversed(block)
        if self.file:
            self.file.close()


class _Repair:
    """The state of one conversation while its turns pass by."""

    def __init__(self, conv_id: int, steps: _Steps):
        self.conv_id, self.steps, self.trail = conv_id, steps, _Trail()
        self.base, self.costs, self.ranks = 0, (0, None, None, None), (0, 0, 0, 0)
        self.digests = [hashlib.sha256(), None, None, None]
        self.faults, self.illegal, self.before = [0, 0, 0, 0], 0, None
        self.first = self.latest = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.faults[fault] += 1
        initial = role[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.turns += 1
        number = self.steps.number(self.costs, self.ranks, initial if initial in ("s", "u", "a") else "", fault)
        self.trail.add(number)
        self.costs, least, self.ranks, moves = self.steps.steps[number]
        self.base += least
        self.digests = [move and self._digest(*move, role, text) for move in moves]

    def _digest(self, last: int, edits: str, role: str = "", text: str = ""):
        """The digest of partial repair ``last`` with further edits."""
        digest = self.digests[last].copy()
        for letter in edits:
            if letter == "D":
                continue
            name = role if letter == "K" else WANTED[last]
            line = f"{name}:{text if letter in 'KUA' else ''}"
            digest.update((line if last == START else "\n" + line).encode())
            last = FOLLOWS[last, name[0]]
        return digest

    def result(self) -> tuple:
        ends = []
        for last, cost in enumerate(self.costs):
            if cost is not None:
                edits, then = "", last
                for _ in range(TO_FINISH[last]):
                    letter, then = _insert(then)
                    edits += letter
                ends.append((cost + INSERT * len(edits), self.ranks[last], last, edits))
        cost, _, last, edits = min(ends)
        digest = self._digest(last, edits).hexdigest()
        parts = [edits]
        for number in self.trail.backwards():
            last, edits = self.steps.steps[number][3][last]
            parts.append(edits)
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.base + cost, "".join(reversed(parts)), digest)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RESULT.split(", ")]
    kinds = [pa.string() if part.endswith("string") else pa.int64() for part in RESULT.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    steps, current, done, letters = _Steps(), None, [], 0
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(column(batch, c) for c in ("conv_id", "turn", "role", "text", "fault"))):
            conv_id, fault = conv_id.as_py(), fault.as_py()
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.result())
                    letters += len(done[-1][7])
                current = _Repair(conv_id, steps)
            if fault is not None:
                current.add(turn.as_py(), role.as_py(), text.as_py(), fault)
        if len(done) > 1000 or letters > 1 << 20:
            yield batch_of(done)
            done, letters = [], 0
    if current is not None:
        yield batch_of([*done, current.result()])


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, which count as one space."""
    filled = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)


TURN_ORDER = ("turn", "role", "text")  # ascending, nulls first


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation, one row each.

    ``turns`` has ``conv_id`` (a bigint), ``turn``, ``role`` and ``text``.
    Turns are taken by number, those without one first and equal numbers by
    role and text. Keeping a turn is free, a new role costs 1, deleting 2 and
    inserting an empty turn 5. Blank turns and repeats of an earlier turn must
    go; keeping one whose text doesn't end with ``.``, ``!`` or ``?`` costs 5
    more. Of equally cheap repairs the first in alphabetical order of the audit
    letters (delete, insert, keep, rerole) is taken.

    Returns missing turn numbers as ``gaps``; ``blank``, ``duplicate`` and
    ``truncated`` turns, each counted under its first fault; ``illegal`` role
    sequences before the repair; ``cost``; ``edits`` (see
    :func:`repaired_turns`), ``audit`` and the SHA-256 of the repaired
    ``role:text`` lines. Conversations named only in ``conversations`` come out
    empty. An empty table gives no rows.

    All turns of a conversation pass through one task, because a digest can only
    be taken in order; the task's memory doesn't grow with their number, but
    for the edit string itself.
    """
    rows = _ordered(turns).withColumn("present", F.lit(True))
    if conversations is not None:
        absent = conversations.select("conv_id").distinct()
        rows = rows.unionByName(absent.withColumn("present", F.lit(False)), allowMissingColumns=True)
    seen = F.row_number().over(Window.partitionBy("conv_id", "present", "role", "text").orderBy(F.asc_nulls_first("turn")))
    tail = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (F.when(~F.col("present"), F.lit(None)).when(tail == "", BLANK).when(F.col("seen") > 1, DUPLICATE)
             .when(~tail.isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
    # One shuffle serves both orders: by text to find repeats, then by turn.
    sorted_turns = (rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault)
                    .select("conv_id", "turn", "role", "text", "fault").sortWithinPartitions("conv_id", *TURN_ORDER))
    return sorted_turns.mapInArrow(_repairs, RESULT).withColumn("audit", F.translate("edits", "UAua", "RRII"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (order within the
    conversation), ``role`` and ``text``.

    ``repairs`` is what :func:`repair_conversations` returned for ``turns``.
    In its edit strings K keeps a turn, D deletes it, U and A make it a user's
    or assistant's, u and a insert an empty turn.
    """
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(*TURN_ORDER)) - 1
    edits = repairs.select("conv_id", F.posexplode(F.regexp_extract_all("edits", F.lit("([ua]*[KDUA]|[ua]+$)"), 1)).alias("position", "step"))
    joined = edits.join(_ordered(turns).withColumn("position", position), ["conv_id", "position"], "left")
    exploded = joined.select("conv_id", "position", "role", "text", F.posexplode(F.split("step", "")).alias("part", "letter"))
    role = F.when(F.col("letter") == "K", F.col("role")).when(F.lower("letter") == "u", "user").otherwise("assistant")
    return exploded.where("letter not in ('D', '')").select(
        "conv_id", F.struct("position", "part").alias("place"), role.alias("role"),
        F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
