"""Find keys that occur in more than one place, by exchanging compressed key lists.

Every chunk of documents sends its distinct 64-bit keys, sorted and Golomb-coded, to the
owners of their ranges. An owner decodes the lists of all chunks and answers each with a
bitmap. A key that a third of all documents share is sent once per chunk, so no owner
receives more than one copy of it from thousands of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import small_or_shuffled, stored

MESSAGE = pa.schema(
    [
        ("owner", pa.int32()),
        ("chunk", pa.int64()),
        ("n", pa.int32()),
        ("rest", pa.int32()),
        ("coded", pa.binary()),
        ("detail", pa.binary()),
        ("first", pa.binary()),
        ("ids", pa.binary()),
    ]
)
MESSAGE_DDL = "owner int, chunk long, n int, rest int, coded binary, detail binary, first binary, ids binary"
KEYS_PER_OWNER = 500_000


def encode(keys: np.ndarray, bits: int) -> tuple[int, bytes]:
    """Golomb code (parameter a power of two) of sorted keys below 2**bits."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    rest = max(0, bits - int(len(keys)).bit_length())
    high = (gaps >> np.uint64(rest)).astype(np.int64)
    ends = np.cumsum(high + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    low = np.zeros((len(keys), 8), np.uint8)
    low[:] = (gaps & np.uint64((1 << rest) - 1)).astype(">u8").view(np.uint8).reshape(-1, 8)
    tail = np.unpackbits(low, axis=1)[:, 64 - rest :]
    return rest, np.packbits(np.concatenate([unary, tail.ravel()])).tobytes()


def decode(n: int, rest: int, coded: bytes) -> np.ndarray:
    """The keys that ``encode`` was given."""
    stream = np.unpackbits(np.frombuffer(coded, np.uint8))
    ends = np.flatnonzero(stream[: len(stream)])[:n] if n else np.zeros(0, np.int64)
    high = np.diff(ends, prepend=-1) - 1
    start = int(ends[-1]) + 1 if n else 0
    low = np.zeros((n, 64), np.uint8)
    low[:, 64 - rest :] = stream[start : start + n * rest].reshape(n, rest)
    low = np.packbits(low, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((high.astype(np.uint64) << np.uint64(rest)) + low, dtype=np.uint64)


def messages(
    chunk: int,
    keys: np.ndarray,
    owners: int,
    bits: int,
    first: np.ndarray | None = None,
    ids: np.ndarray | None = None,
    detail: np.ndarray | None = None,
) -> pa.RecordBatch:
    """One message for each owner with keys. ``keys`` are sorted and below 2**bits.

    ``first`` gives for each key the position in ``ids`` of the smallest document id that has
    it. ``detail`` (48 bits) tells apart variants of one key; key and detail are distinct pairs.
    """
    share = bits - (owners.bit_length() - 1)
    cuts = np.searchsorted(keys, np.arange(owners, dtype=np.uint64) << np.uint64(share))
    cuts = np.append(cuts, len(keys))
    rows = {name: [] for name in MESSAGE.names}
    for owner in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[owner], cuts[owner + 1]
        rest, coded = encode(keys[a:b] - (np.uint64(owner) << np.uint64(share)), share)
        row = {"owner": int(owner), "chunk": chunk, "n": int(b - a), "rest": rest, "coded": coded, "detail": None, "first": None, "ids": None}
        if detail is not None:
            row["detail"] = np.ascontiguousarray(detail[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()
        if first is not None:
            used, place = np.unique(first[a:b], return_inverse=True)
            row["first"] = place.astype(_position_type(len(used))).tobytes()
            row["ids"] = ids[used].tobytes()
        for name, value in row.items():
            rows[name].append(value)
    return pa.record_batch([pa.array(rows[f.name], f.type) for f in MESSAGE], schema=MESSAGE)


def _position_type(n: int) -> type:
    return np.uint16 if n <= 65536 else np.uint32


def _first_ids(row: dict) -> np.ndarray:
    own = np.frombuffer(row["ids"], np.int64)
    return own[np.frombuffer(row["first"], _position_type(len(own)))]


def _details(row: dict) -> np.ndarray:
    wide = np.zeros((row["n"], 8), np.uint8)
    wide[:, :6] = np.frombuffer(row["detail"], np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _answer(table: pa.Table) -> pa.Table:
    """One bit for each key a chunk sent, and a second one if keys have variants.

    ``seen``: another chunk has the key; with ids, a smaller id has this key and variant.
    ``mixed``: the key also occurs in another variant.
    """
    rows = table.select(["chunk", "n", "rest", "coded", "detail", "first", "ids"]).to_pylist()
    rows = [r for r in rows if r["n"]]
    keys = np.concatenate([decode(r["n"], r["rest"], r["coded"]) for r in rows])
    detailed = rows[0]["detail"] is not None
    if detailed:
        details = np.concatenate([_details(r) for r in rows])
        order = np.lexsort((details, keys))
        details = details[order]
    else:
        order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new_key = np.append(True, keys[1:] != keys[:-1])
    new = new_key | np.append(True, details[1:] != details[:-1]) if detailed else new_key
    seen, mixed = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if rows[0]["first"] is None:
        seen[order] = ~(new & np.append(new[1:], True))
    else:
        ids = np.concatenate([_first_ids(r) for r in rows])[order]
        starts = np.flatnonzero(new)
        seen[order] = ids > np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))
    if detailed:
        starts = np.flatnonzero(new_key)
        mixed[order] = np.repeat(np.add.reduceat(new.astype(np.int64), starts) > 1, np.diff(np.append(starts, len(keys))))
    ends = np.cumsum([r["n"] for r in rows])
    parts = [(e - r["n"], e) for r, e in zip(rows, ends)]
    return pa.table(
        {
            "chunk": pa.array([r["chunk"] for r in rows], pa.int64()),
            "owner": pa.array([table["owner"][0].as_py()] * len(rows), pa.int32()),
            "n": pa.array([r["n"] for r in rows], pa.int32()),
            "seen": pa.array([np.packbits(seen[a:b]).tobytes() for a, b in parts], pa.binary()),
            "mixed": pa.array([np.packbits(mixed[a:b]).tobytes() if detailed else None for a, b in parts], pa.binary()),
        }
    )


def owners_for(keys: int) -> int:
    """A power of two, so that an owner holds about half a million keys at any input size."""
    return 1 << max(3, (int(keys) // KEYS_PER_OWNER).bit_length())


def exchange(chunks: DataFrame, send: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``chunks`` with a column ``seen``: the owners' bitmaps for the keys that ``send`` sent.

    The bitmaps, one bit a key, are broadcast while small; beyond that, chunks are shuffled.
    """
    sent = chunks.mapInArrow(send, MESSAGE_DDL)
    answers = sent.groupBy("owner").applyInArrow(_answer, "chunk long, owner int, n int, seen binary, mixed binary")
    answers = stored(answers, "key-answers")
    size = answers.agg(F.sum(F.length("seen") * 2 + 60)).first()[0] or 0
    by_chunk = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("owner", "n", "seen", "mixed"))).alias("seen"))
    return chunks.join(small_or_shuffled(by_chunk, size), "chunk", "left")


def bits_of(answers: list[dict] | None, which: str = "seen") -> np.ndarray:
    """The answers for a chunk's keys, in the order of the keys."""
    parts = [np.unpackbits(np.frombuffer(r[which], np.uint8), count=r["n"]) for r in answers or []]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
