"""Repair conversations so that a user and an assistant take turns.

A repaired conversation has an optional system message and then pairs of a user's and an
assistant's message.  Each row is kept, given to the other speaker or deleted, and empty
messages can be inserted.  The cheapest such list of edits is found by iterative
deepening: a depth-first search tries the edits in alphabetical order under a bound of
cost that grows until a path fits, and remembers what failed.  So the first path found
is the cheapest, and the first in the alphabet among equals.

A long conversation is searched in runs of ``RUN`` rows, once for each way in which a
run can begin and end.  Edits on which all ways that can still win agree are final, and
their rows leave the task's memory.  So a conversation may have any number of rows.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
# After each of them: who comes next when a message is inserted or given to another, and which may be kept.
NEXT = (USER, USER, ASSISTANT, USER)
FITS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)

DELETE, INSERT, REASSIGN = 3, 2, 2  # costs; a truncated row that stays costs 1 more
MOST_BEHIND = 7  # no ending of a conversation differs by more between two of the states

RUN = 32
BATCH_ROWS = 2048
WHITE_SPACE = " \t\n\v\f\r"

# What the search needs of a row: first letter of its role, whether it must go, what it costs to keep.
Step = tuple[str, bool, int]


def cheapest_edits(rows: list[Step], start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and edits (D, I, K or R each) that lead from ``start`` to one of ``ends``; None if none do."""
    least = [0]  # of the rows from each one on
    for _, goes, extra in reversed(rows):
        least.append(least[-1] + (DELETE if goes else extra))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}  # budgets that were not enough

    def search(i: int, last: int, left: int) -> str | None:
        if left < least[i] or failed.get((i, last), -1) >= left:
            return None
        if i == len(rows) and last in ends:
            return ""
        if i < len(rows) and (path := search(i + 1, last, left - DELETE)) is not None:
            return "D" + path
        if (path := search(i, NEXT[last], left - INSERT)) is not None:
            return "I" + path
        if i < len(rows) and not rows[i][1]:
            role, _, extra = rows[i]
            if role in FITS[last] and (path := search(i + 1, FITS[last][role], left - extra)) is not None:
                return "K" + path
            if (path := search(i + 1, NEXT[last], left - REASSIGN - extra)) is not None:
                return "R" + path
        failed[i, last] = left
        return None

    if max(ends) < min(start, USER) or max(ends) == SYSTEM and start == START and all(r[0] != "s" or r[1] for r in rows):
        return None  # nobody is before the system message, and none can be inserted
    for bound in range(least[0], DELETE * len(rows) + 2 * INSERT + 1):
        if (path := search(0, start, bound)) is not None:
            return bound, path
    return None


def edits(rows: Iterable[tuple]) -> Iterator[tuple[str, str | None, tuple | None]]:
    """Each edit of one conversation, the speaker it gives a message to, and the row it concerns.

    ``rows`` have (fault, role, text) as their last three values.
    """
    rows, waiting, last = iter(rows), deque(), START
    paths = {START: (0, "")}
    run = list(islice(rows, RUN))
    while run:
        following = list(islice(rows, RUN))
        waiting.extend(run)
        steps = [(r[-2][:1], r[-3] in ("blank", "duplicate"), int(r[-3] == "truncated")) for r in run]
        found = {}
        for ends in [(START,), (SYSTEM,), (USER,), (ASSISTANT,)] if following else [COMPLETE]:
            ways = [(c + way[0], e + way[1]) for s, (c, e) in paths.items() if (way := cheapest_edits(steps, s, ends))]
            if ways:
                found[ends[0]] = min(ways)
        cost = min(c for c, _ in found.values())
        paths = {s: (c, e) for s, (c, e) in found.items() if c <= cost + MOST_BEHIND}
        final = commonprefix([e for _, e in paths.values()])
        paths = {s: (c, e[len(final) :]) for s, (c, e) in paths.items()}
        for edit in final:
            row = None if edit == "I" else waiting.popleft()
            if edit != "D":
                last = FITS[last][row[-2][:1]] if edit == "K" else NEXT[last]
            yield edit, SPEAKER[last] if edit in "IR" else None, row
        run = following


def _faults(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Replace each row's ``repeated`` flag by its first fault."""
    for conv, turn, repeated, role, text in rows:
        seen = text.rstrip(WHITE_SPACE)
        fault = "blank" if not seen else "duplicate" if repeated else "truncated" if seen[-1] not in ".!?" else None
        yield conv, turn, fault, role, text


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


_EDITS = pa.schema([
    ("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
    ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string()),
])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation well formed, one row each, in order.

    Takes conv_id, turn, role and text; other columns are ignored.  A conversation's rows
    are taken by turn, those without one first; rows of the same turn by role and text.
    A null role or text counts as one space.  A row's fault is the first that holds:
    blank (no visible character), duplicate (role and text came before) or truncated
    (doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate rows are deleted.

    Returns conv_id, edit (Keep, Rerole, Delete or Insert by its first letter), turn,
    fault, old_role, and the repaired message's role and text, null where it is deleted.
    The rows of a conversation stand together and in order in one partition.
    """
    rows = rows.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.select("conv_id", "turn", (place > 1).alias("repeated"), "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv, own in groupby(_faults(_tuples(batches)), key=lambda r: r[0]):
                for edit, speaker, row in edits(own):
                    _, turn, fault, old, text = row or (conv, None, None, None, "")
                    gone = edit == "D"
                    yield conv, edit, turn, fault, old, None if gone else speaker or old, None if gone else text

        yield from _batches(repaired(), _EDITS)

    return rows.mapInArrow(repair, "conv_id long, edit string, turn long, fault string, old_role string, role string, text string")


_REPORTS = pa.schema(
    [("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _report(conv: int | None, rows: Iterable[tuple]) -> tuple:
    """One conversation's report from its edits."""
    turns, least, most = 0, None, None
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal, cost, audit, digest, before, first = 0, 0, [], hashlib.sha256(), None, True
    for _, edit, turn, fault, old, role, text in rows:
        audit.append(edit)
        cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REASSIGN}[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if turn is not None and turn != most:
                turns, least, most = turns + 1, turn if least is None else least, turn
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
            before = old[:1]
        if edit != "D":
            digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
            first = False
    gaps = most - least + 1 - turns if turns else 0
    return conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def conversation_reports(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and how it is repaired; see :func:`repair_conversations`.

    Returns conv_id, gaps (turns missing between the first and the last), the number of
    blank, duplicate and truncated rows, illegal (neighbours that may not follow each
    other), cost, audit (the edits' letters) and the SHA-256 of the repaired messages,
    written as ``role:text`` lines.  Ids in ``conversations`` (column conv_id) without
    any row are reported as empty.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_report(conv, own) for conv, own in groupby(_tuples(batches), key=lambda r: r[0])), _REPORTS)

    schema = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _REPORTS)
    reports = repair_conversations(rows).mapInArrow(report, schema)
    if conversations is None:
        return reports
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    filled = [F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in _REPORTS.names[1:]]
    return ids.join(reports, F.expr("id <=> conv_id"), "left").select(F.col("id").alias("conv_id"), *filled)
