r"""Chat messages of typed parts written as training text, with a loss mask.

A message has ``parts``: texts, images, sounds and documents in the order they were sent. A
visitor writes each part: text as it is, anything else as a placeholder, together with a record
of the attachment, where its placeholder stands, and how many tokens it expands to.

Every turn is written as ``<|im_start|>role``, a line break, the parts and ``<|im_end|>``. So that
no text can pass for a control string, ``<|`` inside roles and texts becomes ``<\|``, and ``<\|``
becomes ``<\\|``, and so on: one backslash is added, and reading takes it off again.

There is one row of output a turn, so a conversation of any length stays spread over the cluster;
its text is that of its turns in order. Nulls count as empty text. Turns are ordered by number,
nulls first, then by what is written. Only the columns named below are read.
"""

from __future__ import annotations

import dataclasses
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document|attachment)\|>")
_ESCAPED = re.compile(r"<(\\*)\\\|")
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@dataclasses.dataclass(frozen=True)
class PartVisitor:
    """How each kind of part is written, and the tokens that a model reads for it.

    An image takes one token a patch, a sound so many a second, a document so many a page; every
    attachment takes at least one. A part of an unknown kind is an attachment of one token.
    """

    patch: int = 28
    tokens_per_second: float = 12.5
    tokens_per_page: int = 1024

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return part["pages"] * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """struct(kind, ref, written, tokens) of one part; a text has no kind."""
        text = F.struct(
            F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("ref"),
            escaped(part["text"]).alias("written"), F.lit(0).cast("long").alias("tokens"),
        )
        kind, tokens = F.lit("attachment"), F.lit(1)
        for name, cost in (("image", self.image), ("audio", self.audio), ("document", self.document)):
            kind = F.when(part["kind"] == name, name).otherwise(kind)
            tokens = F.when(part["kind"] == name, cost(part)).otherwise(tokens)
        attachment = F.struct(
            kind.alias("kind"), part["ref"].alias("ref"), F.concat(F.lit("<|"), kind, F.lit("|>")).alias("written"),
            F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens"),
        )
        return F.when(F.coalesce(part["kind"], F.lit("text")) == "text", text).otherwise(attachment)


def with_parts(turns: DataFrame) -> DataFrame:
    """Messages with conv_id, turn, role and ``parts`` made of their plain ``text``."""
    text, none = F.col("text").cast("string"), F.lit(None)
    part = F.struct(F.lit("text"), text, none, none, none, none, none)  # in the order of PARTS
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def format_chats(messages: DataFrame, visitor: PartVisitor = PartVisitor(), learned_role: str = "assistant") -> DataFrame:
    """Every message as text: conv_id, turn, text, loss, attachments and attachment_tokens.

    ``loss`` lists start and length, in characters of ``text``, of what ``learned_role`` wrote.
    ``attachments`` lists kind, ref, start and tokens of the placeholders in their order.
    """
    head = F.concat(F.lit(START), F.regexp_replace(escaped(F.col("role")), "\n", "<|line|>"), F.lit("\n"))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    visited = messages.select("conv_id", "turn", "role", head.alias("head"), F.transform(parts, visitor.visit).alias("parts"))
    lengths = F.transform("parts", lambda p: F.length(p["written"]))

    def placed(part: Column, i: Column) -> Column:
        start = F.aggregate(F.slice("lengths", F.lit(1), i), F.length("head"), lambda total, n: total + n)
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), start.alias("start"),
                        F.length(part["written"]).alias("length"), part["tokens"].alias("tokens"))

    placed_parts = visited.withColumn("lengths", lengths).withColumn("placed", F.transform("parts", placed))
    learned = F.filter("placed", lambda p: p["kind"].isNull() & (p["length"] > 0) & F.col("role").eqNullSafe(learned_role))
    others = F.filter("placed", lambda p: p["kind"].isNotNull())
    return placed_parts.select(
        "conv_id",
        "turn",
        F.concat("head", F.array_join(F.transform("parts", lambda p: p["written"]), ""), F.lit(END)).alias("text"),
        F.transform(learned, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss"),
        F.transform(others, lambda p: F.struct(*[p[c].alias(c) for c in ("kind", "ref", "start", "tokens")])).alias("attachments"),
        F.aggregate("placed", F.lit(0).cast("long"), lambda total, p: total + p["tokens"]).alias("attachment_tokens"),
    )


def turns_in(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in written text, without placeholders."""
    for role, body in _TURN.findall(text):
        yield unescaped(role.replace("<|line|>", "\n")), unescaped(_PLACEHOLDER.sub("", body))


class _Reading:
    """Running digests of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, loss: list[dict]) -> None:
        self.chars += len(text)
        for role, body in turns_in(text):
            self.n_turns += 1
            self.turns.update(f"{role}\n{body}\n".encode())
        for span in loss:
            learned = unescaped(text[span["start"] : span["start"] + span["length"]])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self, conv_id: int) -> dict:
        return {
            "conv_id": conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


_READ = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in READ.split(", ")])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, reading = None, None
    for batch in batches:
        done = []
        for conv_id, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss"))):
            if reading is None or conv_id != current:
                if reading:
                    done.append(reading.row(current))
                current, reading = conv_id, _Reading()
            reading.add(text, loss)
        yield pa.RecordBatch.from_pylist(done, _READ)
    if reading:
        yield pa.RecordBatch.from_pylist([reading.row(current)], _READ)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their written turns, one row each.

    Turns, texts under the loss mask and their digests come from the written text alone. Each
    conversation streams through one task, which holds a turn at a time.
    """
    turns = formatted.select(F.col("conv_id").cast("long"), "turn", "text", "loss").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "text").mapInArrow(_read, READ)
