"""Pack token sequences into training windows by non-negative least squares.

Documents are cut at multiples of the window. How many pieces of each length are left decides
the packing: length combinations that fill a window are enumerated, least squares finds how
often to use each, and what rounding leaves over is packed greedily. Only this histogram, at
most one count per length, reaches the Spark driver; pieces are numbered within their length
and look up their place in the plan.

A null text counts as empty and holds one separator, like every other text. Rows that share
an id are packed one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import small_or_shuffled, stored, text_bytes
from dwell.llm.text import blocks, flat
from dwell.llm.tokens import byte_level_tokenizer

WINDOW_TOKENS = 1024
SEPARATOR = b"\0\0\0\0"
ROWS_PER_GROUP = 100_000
ITERATIONS = 300


@dataclasses.dataclass
class Plan:
    """Combinations of lengths and how many windows each fills."""

    patterns: list[tuple[tuple[int, ...], int]]

    def places(self) -> dict[int, np.ndarray]:
        """For each length, rows of first rank, first sequence and offset of its slots."""
        out: dict[int, list[tuple[int, int, int]]] = {}
        used: dict[int, int] = {}
        sequence = 0
        for lengths, times in self.patterns:
            offset = 0
            for length in lengths:
                out.setdefault(length, []).append((used.get(length, 0), sequence, offset))
                used[length] = used.get(length, 0) + times
                offset += length
            sequence += times
        return {length: np.array(rows, np.int64) for length, rows in out.items()}


def combinations(window: int, present: np.ndarray) -> np.ndarray:
    """Every pair and triple of present lengths that fills the window; pairs end in a zero."""
    a, b = np.meshgrid(present, present, indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = window - a - b
    fits = (c == 0) | ((c >= b) & np.isin(c, present))
    return np.stack([a, b, c], axis=1)[fits]


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often to use each pattern."""
    size = len(histogram)

    def usage(x: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(patterns[:, k], x, minlength=size) for k in range(patterns.shape[1]))
        used[0] = 0
        return used

    wanted = histogram.astype(float)
    wanted[0] = 0
    target = wanted[patterns].sum(axis=1)
    x = target / max(1, len(patterns))
    for _ in range(ITERATIONS):
        x = x * target / np.maximum(usage(x)[patterns].sum(axis=1), 1e-12)
    return x


def plan_windows(histogram: np.ndarray, window: int = WINDOW_TOKENS) -> Plan:
    """Windows for ``histogram[length]`` pieces of each length up to the window."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    out = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    patterns = combinations(window, np.flatnonzero(left))
    if len(patterns):
        counts = repeat_counts(patterns, left)
        for k in np.argsort(-counts, kind="stable"):
            lengths = tuple(int(n) for n in patterns[k] if n)
            times = min(int(np.floor(counts[k] + 0.5)), *(int(left[n] // lengths.count(n)) for n in lengths))
            if times:
                out.append((lengths, times))
                np.subtract.at(left, list(lengths), times)
    while left.any():
        lengths, space, free = [], window, left.copy()
        while len(fitting := np.flatnonzero(free[: space + 1])):
            lengths.append(int(fitting[-1]))
            free[fitting[-1]] -= 1
            space -= lengths[-1]
        times = min(int(left[n] // lengths.count(n)) for n in set(lengths))
        out.append((tuple(lengths), times))
        np.subtract.at(left, lengths, times)
    return Plan(out)


def _cut(path: str, window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(path)
        for batch in batches:
            _, offsets = flat(batch["text"])
            for a, b in blocks(offsets):
                rows = []
                texts = [t.as_py().decode("utf-8", "replace") for t in batch["text"].slice(a, b - a)]
                for doc_id, ids in zip(batch["doc_id"].slice(a, b - a).to_pylist(), tokenizer.encode(texts)):
                    ids += SEPARATOR
                    tokens = len(ids) // 4
                    for start in range(0, tokens, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), tokens))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return cut


def _place(plan: Plan):
    places = plan.places()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                slots = places[int(length)]
                slot = slots[np.searchsorted(slots[:, 0], ranks[rows], side="right") - 1]
                sequence[rows] = slot[:, 1] + ranks[rows] - slot[:, 0]
                offset[rows] = slot[:, 2]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch([*(batch[c] for c in names), pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset. Every
    document is followed by the separator id 0, and sequences hold at most ``window`` tokens.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(_cut(tokenizer_path, window), schema)
    pieces = stored(pieces.select("*", F.monotonically_increasing_id().alias("row")), "token-pieces")
    histogram = np.zeros(window + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        histogram[r.length] = r["count"]
    # Ranks within a length, counted in groups of bounded size however common the length is.
    groups = max(1, int(histogram.sum()) // ROWS_PER_GROUP)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    starts = starts.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "group").orderBy("row"))
    ranked = pieces.withColumn("inside", inside).join(small_or_shuffled(starts, groups * window * 24), ["length", "group"])
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("inside") - 1).alias("rank"))
    return ranked.mapInArrow(_place(plan_windows(histogram, window)), f"{schema}, sequence_id long, offset long")
