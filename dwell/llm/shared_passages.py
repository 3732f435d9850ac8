"""Remove byte strings that an earlier document already holds, at any scale of repetition.

Every 50-byte string is assigned to the smallest hash among the short strings inside it, its
trigger, so equal strings share their trigger. Consecutive strings with one trigger form a
phrase. A first exchange settles whole phrases: those that a smaller document id also has are
repeats, and a phrase whose trigger occurs in no other phrase is complete. Only strings of the
remaining phrases, mostly at the ends of copied passages, take part in a second exchange.
Texts stay where they were read; only compressed keys and bitmaps move.

A null text counts as empty. Null ids are smaller than all others; rows with equal ids never
remove each other's text. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.exchange import bits_of, exchange, messages, owners_for
from dwell.llm.tables import stored_for_now, text_bytes
from dwell.llm.text import byte_grams, byte_ranges, mix, sliding_minimum

LENGTH = 50
TRIGGER_BYTES = 24
TRIGGER_BITS = 44
STRING_BITS = 60
CHUNK_BYTES = 512 * 1024
LEAST_ID = np.iinfo(np.int64).min


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about half a megabyte of text: ids, byte offsets and the texts one after another."""
    ids, texts, size = [], [], 0

    def row() -> pa.RecordBatch:
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([b"".join(texts)], pa.binary())]
        return pa.record_batch(columns, names=["doc_id", "n_bytes", "text"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py()
            if texts and size + len(text) > CHUNK_BYTES:
                yield row()
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
    if texts:
        yield row()


class _Chunk:
    """The strings of one chunk row: where they start, and the trigger of each."""

    def __init__(self, row: dict) -> None:
        self.number = row["chunk"]
        self.ids = np.array([LEAST_ID if i is None else i for i in row["doc_id"]], np.int64)
        self.data = np.frombuffer(row["text"], np.uint8)
        self.sizes = np.array(row["n_bytes"], np.int64)
        self.offsets = np.append(0, np.cumsum(self.sizes))
        least = sliding_minimum(byte_grams(self.data, TRIGGER_BYTES), LENGTH - TRIGGER_BYTES + 1)
        # Minima crowd at small values; mixed again, they spread evenly over the owners.
        least = mix(least) >> np.uint64(64 - TRIGGER_BITS)
        whole = np.zeros(len(least) + 1, np.int32)  # strings that lie in one text
        long = self.sizes >= LENGTH
        np.add.at(whole, self.offsets[:-1][long], 1)
        np.add.at(whole, self.offsets[1:][long] - LENGTH + 1, -1)
        self.starts = np.flatnonzero(np.cumsum(whole[:-1]))
        least = least[self.starts]
        new = np.append(True, (least[1:] != least[:-1]) | (np.diff(self.starts) != 1)) if len(least) else np.zeros(0, bool)
        self.phrases = np.flatnonzero(new)
        self.widths = np.diff(np.append(self.phrases, len(least)))
        self.triggers = least[self.phrases]

        first = self.starts[self.phrases]
        ends = self.starts[self.phrases + self.widths - 1] + LENGTH
        self.contents = byte_ranges(self.data, first, ends) >> np.uint64(16)
        self.by_id = np.argsort(self.ids, kind="stable")
        self.rank = np.empty(len(self.ids), np.int64)
        self.rank[self.by_id] = np.arange(len(self.ids))

    def _documents(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def _earliest(self, starts: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The document with the smallest id for each key, and which rows have a larger id."""
        documents = self._documents(starts)
        first = np.full(n, len(self.ids))
        np.minimum.at(first, place, self.rank[documents])
        first = self.by_id[first] if n else first
        return first, self.ids[documents] > self.ids[first[place]]

    def distinct_phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of trigger and content, their documents, and each phrase's pair."""
        order = np.lexsort((self.contents, self.triggers))
        keys, contents = self.triggers[order], self.contents[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (contents[1:] != contents[:-1]))[: len(keys)]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        first, later = self._earliest(self.starts[self.phrases], place, int(new.sum()))
        return keys[new], contents[new], first, place, later

    def settled(self, answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Start of every string that whole phrases show to be repeated, and of the open ones."""
        _, _, _, place, later = self.distinct_phrases()
        repeated = bits_of(answers)[place] | later
        undecided = bits_of(answers, "mixed")[place] & ~repeated
        return self.starts[np.repeat(repeated, self.widths)], self.starts[np.repeat(undecided, self.widths)]

    def distinct_strings(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of the strings at ``starts``, their documents, and each string's key."""
        hashes = byte_ranges(self.data, starts, starts + LENGTH) >> np.uint64(64 - STRING_BITS)
        keys, place = np.unique(hashes, return_inverse=True)
        first, later = self._earliest(starts, place, len(keys))
        return keys, first, place, later


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, "_Chunk"]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_py() for name in batch.schema.names}
            yield row, _Chunk(row)
        pa.default_memory_pool().release_unused()


def _phrase_sender(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in _rows(batches):
            keys, contents, first, _, _ = chunk.distinct_phrases()
            yield messages(chunk.number, keys, owners, TRIGGER_BITS, first, chunk.ids, contents)

    return send


def _string_sender(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _rows(batches):
            keys, first, _, _ = chunk.distinct_strings(chunk.settled(row["phrases"])[1])
            yield messages(chunk.number, keys, owners, STRING_BITS, first, chunk.ids)

    return send


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, chunk in _rows(batches):
        repeated, undecided = chunk.settled(row["phrases"])
        _, _, place, later = chunk.distinct_strings(undecided)
        repeated = np.concatenate([repeated, undecided[bits_of(row["seen"])[place] | later]])
        edges = np.zeros(len(chunk.data) + 1, np.int32)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + LENGTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        removed, spans, kept, digests = [], [], [], []
        for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:]):
            own = gone[a:b]
            text = chunk.data[a:b][~own].tobytes()
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(text)
            digests.append(hashlib.sha256(text).hexdigest())
        yield pa.record_batch(
            [
                pa.array(row["doc_id"], pa.int64()),
                pa.array(chunk.sizes),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(digests, pa.string()),
                pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
        )


def pack_texts(docs: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """The documents as stored chunks of about half a megabyte, each with a number.

    The function returned with them removes their files.
    """
    chunks = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(_pack, "doc_id array<long>, n_bytes array<long>, text binary")
    return stored_for_now(chunks.select(F.monotonically_increasing_id().alias("chunk"), "*"), "packed-texts", group_bytes=16 * CHUNK_BYTES)


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a smaller ``doc_id`` already has in strings of 50.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text (bytes, which can
    end inside a character). Strings are judged on the input, and overlapping ones all count.
    """
    chunks, _ = pack_texts(docs)
    size = chunks.agg(F.sum(F.length("text"))).first()[0] or 0
    phrases = exchange(chunks, _phrase_sender(owners_for(size // 16))).withColumnRenamed("seen", "phrases")
    strings = exchange(phrases, _string_sender(owners_for(size // 16)))
    return strings.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
