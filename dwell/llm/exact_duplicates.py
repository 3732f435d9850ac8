"""Exact duplicates: Golomb-coded fingerprints find suspects, digests of every byte settle them.

Texts are equal when they are identical after A-Z was lower-cased. A null text counts as
empty, so null and empty texts are copies of each other. Of equal texts the row with the
largest ``doc_id`` stays; null ids are smaller than all others, and of repeated rows with one
id exactly one stays. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.exchange import bits_of, exchange, messages, owners_for
from dwell.llm.tables import chunk_number, join_groups, small_or_shuffled, stored, text_bytes

# Wide enough that, among 10**10 texts, one in a thousand is suspected wrongly; the digests clear it.
FINGERPRINT_BITS = 44
DOCUMENTS_PER_CHUNK = 50_000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``DOCUMENTS_PER_CHUNK`` documents: ids and SHA-256 of the folded texts."""
    ids, digests, sizes = [], [], []

    def row() -> pa.RecordBatch:
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([digests], pa.list_(pa.binary())), pa.array([sizes], pa.list_(pa.int64()))]
        return pa.record_batch(columns, names=["doc_id", "digest", "n_bytes"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            data = text.as_py().lower()
            ids.append(doc_id)
            digests.append(hashlib.sha256(data).digest())
            sizes.append(len(data))
            if len(ids) == DOCUMENTS_PER_CHUNK:
                yield row()
                ids, digests, sizes = [], [], []
    if ids:
        yield row()


def _fingerprints(digests: pa.Array) -> np.ndarray:
    heads = np.frombuffer(b"".join(d.as_py()[:8] for d in digests), ">u8").astype(np.uint64)
    return heads >> np.uint64(64 - FINGERPRINT_BITS)


def _sender(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, digests in zip(batch["chunk"], batch["digest"]):
                yield messages(chunk.as_py(), np.unique(_fingerprints(digests.values)), owners, FINGERPRINT_BITS)

    return send


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; suspect if its fingerprint is repeated here or in another chunk."""
    for batch in batches:
        for row in range(batch.num_rows):
            digests = batch["digest"][row].values
            keys, place, counts = np.unique(_fingerprints(digests), return_inverse=True, return_counts=True)
            suspect = (bits_of(batch["seen"][row].as_py()) | (counts > 1))[place]
            yield pa.record_batch(
                [
                    batch["doc_id"][row].values,
                    pa.array(np.arange(len(digests)) + batch["chunk"][row].as_py() * DOCUMENTS_PER_CHUNK),
                    batch["n_bytes"][row].values,
                    pa.array([d.as_py().hex() for d in digests], pa.string()),
                    pa.array(suspect),
                ],
                names=["doc_id", "row", "n_bytes", "text_sha256", "suspect"],
            )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document: the id that stays of its equal texts, their number, and if it stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256, n_bytes. Partitions exchange
    compressed fingerprints; only documents whose fingerprint is repeated are shuffled, as the
    SHA-256 digest and length of their whole text rather than the text itself.
    """
    chunks = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        _digests, "doc_id array<long>, digest array<binary>, n_bytes array<long>"
    )
    chunks = stored(chunks.select(chunk_number().alias("chunk"), "*"), "digests")
    total = chunks.agg(F.sum(F.size("doc_id"))).first()[0] or 0
    rows = exchange(chunks, _sender(owners_for(total))).mapInArrow(
        _suspects, "doc_id long, row long, n_bytes long, text_sha256 string, suspect boolean"
    )
    rows = stored(rows, "suspects")
    groups = (
        rows.where("suspect")
        .groupBy("text_sha256", "n_bytes")
        .agg(F.max(F.struct(F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))).alias("keep"), F.count("*").alias("group_size"))
        .select("text_sha256", "keep.*", "group_size")
    )
    single = rows.where("NOT suspect").select("*", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("group_size"))
    return (
        join_groups(rows.where("suspect"), groups, "text_sha256", "group_size", total)
        .unionByName(single)
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "n_bytes")
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each set of equal texts; columns are unchanged, whatever their names."""
    found = stored(exact_duplicates(docs).where("group_size > 1").select("doc_id", "text_sha256", "kept"), "copies")
    # An id may stand for several texts, so a row is known by its id and text together.
    by_text = found.groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("copy")).agg(F.max("kept").alias("stays"), F.count("*").alias("n"))
    by_text = by_text.where("NOT stays OR n > 1")
    folded = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.sha2(folded.cast("binary"), 256).alias("digest"))
    marked = rows.join(
        small_or_shuffled(by_text, by_text.count() * 120), F.col("own_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("copy")), "left"
    )
    # Rows with the same id and text are told apart by nothing else, so any one stays.
    repeated = marked.where("stays").dropDuplicates(["own_id", "digest"])
    return marked.where("n IS NULL").select("row.*").unionByName(repeated.select("row.*"))
