r"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn followed by pairs of a user and an
assistant turn. Every turn is kept, given another role, or deleted, and empty turns may be inserted
anywhere. Blank and repeated turns have to go. The cheapest such edits are found; of equally cheap
ones, those whose audit (their initials in order) comes first in ASCII order.

Cost and audit share one whole number. Its high digits are the cost; below them, every letter of
the audit has a fixed place, from the first letter down, and zeros fill the places behind the last
one. The smaller number is then the cheaper edit list, or the earlier audit at the same cost, and
a plain shortest path over (turn, what the last kept turn was), from the last turn to the first,
settles both with ``min`` alone. Prepending an edit moves the letters one place down.

Rows are dealt by conversation and read as a stream, each conversation twice: first its turns
without their texts, which give the edits, then with them. A task holds a few bytes a turn and one
batch of texts, however long a conversation is; its time grows with the square of the number of turns.

Nulls in role and text count as empty. Turns are ordered by number, nulls first, then by role and
text. Only conv_id, turn, role and text are read.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# After nothing, a system, a user or an assistant turn: which turns may follow. Inserted and
# renamed turns are never system turns.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
LETTER_BITS = 3
_DIGITS = {letter: i for i, letter in enumerate(sorted(COSTS), 1)}

TURNS = "conv_id long, position long, edit string, turn long, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _inserted(after: str) -> str:
    return FOLLOWS[after][-1]


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """(cost, audit) for turns given as the first letter of the role and the fault, if any."""
    places = LETTER_BITS * (3 * len(turns) + 4)  # between two turns at most two are inserted
    letters = (1 << places) - 1

    def prepend(edit: str, rest: int, more: int = 0) -> int:
        high, low = rest >> places, rest & letters
        return (high + COSTS[edit] + more << places) + (_DIGITS[edit] << places - LETTER_BITS) + (low >> LETTER_BITS)

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            insert = {q: prepend(INSERT, best[_inserted(q)]) for q in FOLLOWS if _inserted(q) in best}
            best = {q: min(x[q] for x in (best, insert) if q in x) for q in FOLLOWS if q in best or q in insert}
        return best

    best = with_inserts({q: 0 for q in ENDS})
    for initial, fault in reversed(turns):
        here = {q: prepend(DELETE, best[q]) for q in FOLLOWS}
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED_COST if fault == "truncated" else 0
            for q, allowed in FOLLOWS.items():
                here[q] = min(here[q], prepend(REROLE, best[_inserted(q)], more))
                if initial and initial in allowed:
                    here[q] = min(here[q], prepend(KEEP, best[initial], more))
        best = with_inserts(here)
    names = {digit: letter for letter, digit in _DIGITS.items()}
    audit, left = [], best[""] & letters
    for place in range(places - LETTER_BITS, -1, -LETTER_BITS):
        digit = left >> place & (1 << LETTER_BITS) - 1
        if not digit:
            break
        audit.append(names[digit])
    return best[""] >> places, "".join(audit)


@dataclasses.dataclass
class _Conversation:
    """What the first reading of a conversation tells, then its edits as the texts pass by."""

    conv_id: int
    turns: list[tuple[str, str]] = dataclasses.field(default_factory=list)
    seen: set = dataclasses.field(default_factory=set)
    numbers: list[int] = dataclasses.field(default_factory=list)  # smallest, largest, how many
    audit: str | None = None
    cost: int = 0
    at: int = 0
    after: str = ""

    def look(self, turn: int | None, role: str, digest: bytes, last: str) -> None:
        if not last:
            fault = "blank"
        elif (role, digest) in self.seen:
            fault = "duplicate"
        else:
            fault = "" if last in ".!?" else "truncated"
        self.seen.add((role, digest))
        self.turns.append((role[:1], fault))
        if turn is not None:
            if not self.numbers:
                self.numbers = [turn, turn, 1]
            elif turn != self.numbers[1]:
                self.numbers[1:] = [turn, self.numbers[2] + 1]

    def settle(self) -> None:
        if self.audit is None:
            self.seen.clear()
            self.cost, self.audit = cheapest_edits(self.turns)

    def inserts(self) -> Iterator[tuple]:
        """The empty turns that come before the next given one, or at the end."""
        self.settle()
        while self.audit[self.at : self.at + 1] == INSERT:
            self.after = _inserted(self.after)
            self.at += 1
            yield INSERT, None, ROLES[self.after], ""

    def edit(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserts()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            self.after = role[:1] if edit == KEEP else _inserted(self.after)
            role = role if edit == KEEP else ROLES[self.after]
        yield edit, turn, role, text

    def report(self) -> dict:
        faults = [fault for _, fault in self.turns]
        pairs = zip(self.turns, self.turns[1:])
        low, high, distinct = self.numbers or (0, -1, 0)
        return {
            "conv_id": self.conv_id, "gaps": high - low + 1 - distinct,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairs), "cost": self.cost, "audit": self.audit,
        }


def _edits(rows: Iterator[tuple]) -> Iterator[tuple[_Conversation, tuple | None]]:
    """Every edit of every conversation in order, and None once a conversation is complete."""
    now = None
    for conv_id, reading, turn, role, digest, last, text in rows:
        if now is None or conv_id != now.conv_id:
            if now:
                yield from ((now, edit) for edit in now.inserts())
                yield now, None
            now = _Conversation(conv_id)
        if reading == 0:
            now.look(turn, role, digest, last)
        else:
            yield from ((now, edit) for edit in now.edit(turn, role, text))
    if now:
        yield from ((now, edit) for edit in now.inserts())
        yield now, None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _written(rows: Iterator[dict], schema: pa.Schema, most: int = 1000, most_chars: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "")
        if len(held) == most or chars > most_chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        position = 0
        for now, edit in _edits(_rows(batches)):
            position = position + 1 if edit else 0
            if edit:
                yield dict(zip(("conv_id", "position", "edit", "turn", "role", "text"), (now.conv_id, position, *edit)))

    return _written(rows(), _schema(TURNS))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        digest, gap = hashlib.sha256(), ""
        for now, edit in _edits(_rows(batches)):
            if edit is None:
                yield now.report() | {"repaired_sha256": digest.hexdigest()}
                digest, gap = hashlib.sha256(), ""
            elif edit[0] != DELETE:
                digest.update(f"{gap}{edit[2]}:{edit[3]}".encode())
                gap = "\n"

    return _written(rows(), _schema(REPORT))


def _dealt(turns: DataFrame) -> DataFrame:
    """Each conversation's turns without texts, then with them, in order and in one partition."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    told = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    readings = F.array(
        F.struct(F.lit(0).alias("reading"), last.alias("last"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(1).alias("reading"), F.lit(None).cast("string").alias("last"), F.col("text").alias("text")),
    )
    both = told.select("conv_id", "turn", "role", "digest", F.explode(readings).alias("r"))
    both = both.select("conv_id", "r.reading", "turn", "role", "digest", "r.last", "r.text")
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "reading", F.asc_nulls_first("turn"), "role", "digest")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, in the order of ``position``; deleted ones are listed too.

    ``role`` is the role after the edit. The repaired conversation is all rows but the deleted.
    """
    return _dealt(turns).mapInArrow(_edited_turns, TURNS)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row a conversation: its faults, the cost and audit of its repair, and a digest.

    ``gaps`` counts missing turn numbers; a turn's first fault of blank, duplicate and truncated
    counts; ``illegal`` counts neighbours that no sound conversation has. ``repaired_sha256`` is
    that of the repaired turns as ``role:text`` lines.
    """
    return _dealt(turns).mapInArrow(_reports, REPORT)
