"""Repair of conversations whose turns are out of order, repeated, empty or cut off.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. The cheapest edits that give one are found by dynamic
programming over runs of equal turns: a turn's role and fault make one min-plus
matrix over four states, a run of n such turns is crossed by powers of two of
that matrix, and walking back through the runs then names every single edit.

Turns are read as a sorted stream. Each one comes twice: first without its text,
to choose the edits, then with it, to carry them out. So a task holds some bytes
per turn of one conversation and never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# What the turns so far end with. A conversation may end in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role starts with this letter.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that an inserted or changed turn takes in each state, and the state after it.
NEEDED = ("user", "user", "assistant", "user")
AFTER = (USER, USER, ASSISTANT, USER)

INSERT_COST, CHANGE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
NEVER = 1 << 60
#: Cost of the turns to insert behind the last one, by state.
ENDING = (0, 2 * INSERT_COST, INSERT_COST, 0)

Symbol = tuple[str, str]  # first letter of the role, fault
Costs = tuple[int, ...]  # by state


# ---------------------------------------------------------------- cheapest edits of one conversation


def actions(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn in a state: letter, cost, next state."""
    letter, fault = symbol
    found = [("D", DELETE_COST, state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if (state, letter) in FOLLOWS:
            found.append(("K", extra, FOLLOWS[state, letter]))
        found.append(("R", CHANGE_COST + extra, AFTER[state]))
    return found


class Planner:
    """Finds the cheapest edits of conversations; remembers matrices and runs, which recur in very many of them."""

    REMEMBERED = 1 << 14

    def __init__(self) -> None:
        self.crossings: dict[tuple[Symbol, int], tuple[Costs, ...]] = {}
        self.runs: dict[tuple[Symbol, int, Costs, int], tuple[str, int]] = {}

    def crossing(self, symbol: Symbol, power: int) -> tuple[Costs, ...]:
        """Least cost from state to state over ``2 ** power`` equal turns, with turns inserted before any of them."""
        if (symbol, power) not in self.crossings:
            if power:
                half = self.crossing(symbol, power - 1)
                rows = [[min(row[k] + half[k][j] for k in range(4)) for j in range(4)] for row in half]
            else:
                rows = [[NEVER] * 4 for _ in range(4)]
                for start, row in enumerate(rows):
                    state = start
                    for inserted in range(3):  # further ones only come back to the same states
                        for _, cost, end in actions(symbol, state):
                            row[end] = min(row[end], cost + inserted * INSERT_COST)
                        state = AFTER[state]
            self.crossings[symbol, power] = tuple(tuple(row) for row in rows)
        return self.crossings[symbol, power]

    def before_run(self, symbol: Symbol, length: int, costs: Costs) -> Costs:
        """Least costs to the end before a run of equal turns, from those behind it."""
        for power in range(length.bit_length()):
            if length >> power & 1:
                costs = tuple(min(row[j] + costs[j] for j in range(4)) for row in self.crossing(symbol, power))
        return costs

    def run_edits(self, symbol: Symbol, length: int, costs: Costs, state: int) -> tuple[str, int]:
        """Letters of the cheapest edits of a run, the least in letter order, and the state behind it."""
        least = min(costs)  # only differences of costs matter
        key = symbol, length, tuple(cost - least for cost in costs), state
        if key not in self.runs:
            if len(self.runs) >= self.REMEMBERED:
                self.runs.clear()
            self.runs[key] = self._unrolled(*key)
        return self.runs[key]

    def _unrolled(self, symbol: Symbol, length: int, costs: Costs, state: int) -> tuple[str, int]:
        letters = []
        here = self.before_run(symbol, length, costs)
        for left in range(length - 1, -1, -1):
            behind = self.before_run(symbol, left, costs)
            letter = "I"
            while letter == "I":
                choices = [(name, end) for name, cost, end in actions(symbol, state) if cost + behind[end] == here[state]]
                if INSERT_COST + here[AFTER[state]] == here[state]:
                    choices.append(("I", AFTER[state]))
                letter, state = min(choices)
                letters.append(letter)
            here = behind
        return "".join(letters), state

    def cheapest_edits(self, runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
        """Cost and letters of the edits that repair a conversation given as runs of equal turns.

        K keeps a turn, R gives it another role, D deletes it and I inserts an
        empty one. Of equally cheap edits, the least string of letters is taken.
        """
        costs = [ENDING]
        for symbol, length in reversed(runs):
            costs.append(self.before_run(symbol, length, costs[-1]))
        total, letters, state = costs.pop()[START], [], START
        for symbol, length in runs:
            done, state = self.run_edits(symbol, length, costs.pop(), state)
            letters.append(done)
        return total, "".join(letters) + "I" * (ENDING[state] // INSERT_COST)


# ---------------------------------------------------------------- the stream of turns


class _Report:
    """What the first reading of a conversation finds."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.turns = 0
        self.first = self.last = None
        self.runs: list[tuple[Symbol, int]] = []
        self.seen: set[bytes] = set()

    def add(self, turn: int | None, letter: str, fault: str, digest: bytes) -> None:
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = (turn if self.first is None else self.first), turn
        if fault != "blank":
            fault = "duplicate" if digest in self.seen else fault
            self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        if self.runs:
            (before, _), length = self.runs[-1]
            self.illegal += before + letter not in ("su", "ua", "au")
            if self.runs[-1][0] == (letter, fault):
                self.runs[-1] = (letter, fault), length + 1
                return
        self.runs.append(((letter, fault), 1))

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.turns


def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Report, int, str, Iterator[tuple[str, str, str]]]]:
    """Per conversation of the sorted stream: findings, cost, edits, and every edit with its role and text.

    The edits have to be read before the next conversation.
    """
    planner = Planner()
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, conversation in groupby(rows, key=lambda row: row[0]):
        readings = groupby(conversation, key=lambda row: row[1])
        report = _Report(conv_id)
        texts: Iterator = iter(())
        for reading, turns in readings:
            if reading == 1:
                for _, _, turn, role, digest, fault, _ in turns:
                    report.add(turn, role[:1], fault, digest)
            elif reading == 2:
                texts = turns
                break
        report.seen.clear()
        cost, letters = planner.cheapest_edits(report.runs)
        yield report, cost, letters, carried_out(letters, texts)


def carried_out(letters: str, turns: Iterator) -> Iterator[tuple[str, str, str]]:
    """Letter, role and text of every edit; a deleted turn comes with what it was."""
    state = START
    for letter in letters:
        role, text = NEEDED[state], ""
        if letter != "I":
            _, _, _, old_role, _, _, text = next(turns)
            role = role if letter == "R" else old_role
        if letter == "K":
            state = FOLLOWS[state, role[:1]]
        elif letter != "D":
            state = AFTER[state]
        yield letter, role, text


def turn_stream(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every turn twice, sorted by conversation, reading and turn; conversations alone come as reading 0."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    fault = F.when(trimmed == "", "blank").when(F.right(trimmed, F.lit(1)).isin(*SENTENCE_ENDS), "").otherwise("truncated")
    digest = F.unhex(F.sha2(F.concat_ws("\n", F.length(role).cast("string"), role, text), 256))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.select("conv_id", "turn", "role", digest.alias("digest"), fault.alias("fault"), "text")
    twice = rows.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("reading"))
    stream = twice.select("conv_id", "reading", "turn", "role", "digest", "fault", F.when(F.col("reading") == 2, F.col("text")).alias("text"))
    if conversations is not None:
        nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema.fields[2:]]
        stream = stream.union(conversations.select("conv_id").distinct().select("conv_id", F.lit(0), *nothing))
    return stream.repartition("conv_id").sortWithinPartitions("conv_id", "reading", F.col("turn").asc_nulls_first(), "role", "digest")


# ---------------------------------------------------------------- tables

EDITS = StructType().add("position", "long").add("edit", "string").add("role", "string").add("text", "string")
REPORT = StructType()
for _name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
    REPORT.add(_name, "long")
REPORT.add("audit", "string").add("repaired_sha256", "string")
ROWS_AT_ONCE = 4096
CHARACTERS_AT_ONCE = 1 << 24


def written(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; the last two columns of a row are strings."""
    waiting, characters = [], 0
    for row in rows:
        waiting.append(row)
        characters += len(row[-1]) + len(row[-2])
        if len(waiting) == ROWS_AT_ONCE or characters > CHARACTERS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*waiting), types)], names)
            waiting, characters = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*waiting), types)], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations; returns one row per edit: ``conv_id``, ``position``, ``edit``, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Rows count by turn, null turns first; equal turns by role, then
    in an order that stays the same. The repaired conversation is what the edits
    K (kept), R (role changed) and I (inserted, without text) hold, by position;
    rows with D were deleted. Blank and repeated turns always go. A null role or
    text counts as one space, and rows without ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    schema = StructType([turns.schema["conv_id"], *EDITS.fields])
    types = [to_arrow_type(field.dataType) for field in schema.fields]

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (report.conv_id, position, *edit)
            for report, _, _, carried in repairs(batches)
            for position, edit in enumerate(carried)
        )
        return written(rows, schema.names, types)

    return turn_stream(turns).mapInArrow(edits, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, what the repair costs, its edits, and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbouring roles that may not follow each other, ``blank``,
    ``duplicate`` and ``truncated`` the turns with that fault. ``audit`` holds a
    letter per edit, ``repaired_sha256`` stands for the repaired ``role:text``
    lines. Conversations named by ``conversations`` have a row even if no turn of
    theirs is left: zeros and an empty audit. For null and odd rows see
    :func:`repair_conversations`.
    """
    schema = StructType([turns.schema["conv_id"], *REPORT.fields])
    types = [to_arrow_type(field.dataType) for field in schema.fields]

    def digest(carried: Iterator[tuple[str, str, str]]) -> str:
        lines, between = hashlib.sha256(), ""
        for letter, role, text in carried:
            if letter != "D":
                lines.update(f"{between}{role}:{text}".encode())
                between = "\n"
        return lines.hexdigest()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (report.conv_id, report.gaps, *report.faults.values(), report.illegal, cost, letters, digest(carried))
            for report, cost, letters, carried in repairs(batches)
        )
        return written(rows, schema.names, types)

    return turn_stream(turns, conversations).mapInArrow(reports, schema)
