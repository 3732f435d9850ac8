"""Near duplicates: an n-gram Jaccard join through MinHash banding.

Documents are similar when the sets of their five-word sequences have a Jaccard index of at
least 0.8. Documents with equal sets form one class and take part once. MinHash bands bring
candidates together, and every candidate pair is verified on the full sets. Pairs are counted
where they are compared and never written out, so a group of thousands of near copies stays
as small as its members.

Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased. A document of
one to four words has one sequence, all its words. Null and empty texts have none, are similar
to nothing and form a group each. Of rows that repeat an id and text, each is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.components import components
from dwell.llm.tables import join_groups, small_or_shuffled, stored, text_bytes
from dwell.llm.text import blocks, flat, mix, word_grams, words

WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999
ROWS_PER_BAND = 4
MEMBERS_PER_BLOCK = 256


def bands_for(similarity: float = SIMILARITY, recall: float = TARGET_RECALL, rows: int = ROWS_PER_BAND) -> int:
    """Bands so that a pair at the threshold meets in one of them with the target recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def gram_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word sequences."""
    hashes, starts = words(data, offsets)
    grams = word_grams(hashes, WORDS)
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= WORDS:
            out.append(np.unique(grams[a : b - WORDS + 1]))
        else:
            out.append(word_grams(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def set_digest(grams: np.ndarray) -> str | None:
    """Equal for equal sets; two different sums make a chance agreement implausible."""
    return f"{int(grams.sum(dtype=np.uint64)):016x}{int(mix(grams).sum(dtype=np.uint64)):016x}" if len(grams) else None


def _signatures(bands: int):
    seeds = mix(np.arange(1, bands * ROWS_PER_BAND + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"])
            for a, b in blocks(offsets):
                digests, sizes, signatures = [], [], []
                for grams in gram_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
                    sizes.append(len(grams))
                    digests.append(set_digest(grams))
                    if not len(grams):
                        signatures.append(None)
                        continue
                    least = np.array([((grams ^ s) * np.uint64(0xD6E8FEB86659FD93)).min() for s in seeds]).reshape(bands, ROWS_PER_BAND)
                    band = np.arange(bands, dtype=np.uint64)
                    for k in range(ROWS_PER_BAND):
                        band = mix(band + least[:, k])
                    signatures.append(band.view(np.int64))
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(a, b - a),
                        batch["text_key"].slice(a, b - a),
                        pa.array(digests, pa.string()),
                        pa.array(sizes, pa.int64()),
                        pa.array(signatures, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "digest", "n_grams", "bands"],
                )

    return sign


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of the wanted documents; another text under the same id is passed over."""
    for batch in batches:
        data, offsets = flat(batch["text"])
        for a, b in blocks(offsets):
            sets = gram_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            part = batch.slice(a, b - a)
            same = pa.array([set_digest(s) == d for s, d in zip(sets, part["digest"].to_pylist())], pa.bool_())
            columns = [*(part[c] for c in ("member", "family", "n_blocks", "bands")), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.record_batch(columns, names=["member", "family", "n_blocks", "bands", "grams"]).filter(same)


def _verified(rows: list[tuple], diagonal: bool) -> Iterator[tuple[int, int, int]]:
    """Links between the members of two blocks, as rows of member, links and a linked member.

    Every pair that shares a band is compared on its full sets. The linked members returned
    connect all linked members of the block pair, at most one row each.
    """
    ids = np.array([r[0] for r in rows])
    side = np.array([r[1] for r in rows])
    bands = np.array([r[2] for r in rows], np.int64)
    sets = [np.frombuffer(r[3], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    links, root = np.zeros(len(ids), np.int64), list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    values = np.concatenate(sets)
    _, codes = np.unique(values, return_inverse=True)
    owners = np.repeat(np.arange(len(ids)), sizes)
    starts = np.append(0, np.cumsum(sizes))
    order = np.argsort(codes, kind="stable")
    holders = owners[order]
    first = np.searchsorted(codes[order], np.arange(codes.max() + 2))
    for i in range(len(ids)):
        partners = np.flatnonzero((bands == bands[i]).any(axis=1))
        partners = partners[partners > i] if diagonal else partners[side[partners] > side[i]]
        if not len(partners):
            continue
        own = codes[starts[i] : starts[i + 1]]
        counts = first[own + 1] - first[own]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        common = np.bincount(holders[np.repeat(first[own], counts) + within], minlength=len(ids))[partners]
        linked = partners[common >= SIMILARITY * (sizes[i] + sizes[partners] - common) - 1e-9]
        links[i] += len(linked)
        links[linked] += 1
        for j in linked:
            root[find(j)] = find(i)
    for i in np.flatnonzero(links):
        yield int(ids[i]), int(links[i]), int(ids[find(i)])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare block pair after block pair; their rows arrive one after another."""
    key, rows, found = None, [], []

    def result() -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["member", "links", "other"])

    for batch in batches:
        for family, low, high, side, member, bands, grams in zip(*(batch[c].to_pylist() for c in ("family", "low", "high", "side", "member", "bands", "grams"))):
            if key != (family, low, high):
                if rows:
                    found.extend(_verified(rows, key[1] == key[2]))
                key, rows = (family, low, high), []
            if not rows or rows[-1][0] != member:  # a row may repeat an id and text
                rows.append((member, side, bands, grams))
        if len(found) > 10_000:
            yield result()
            found = []
    if rows:
        found.extend(_verified(rows, key[1] == key[2]))
    yield result()


def _families(classes: DataFrame) -> DataFrame:
    """Groups of classes that meet in any band, directly or through others."""
    banded = classes.select("member", F.posexplode("bands").alias("band", "value"))
    met = banded.groupBy("band", "value").agg(F.min("member").alias("least"), F.count("*").alias("n")).where("n > 1")
    # Each bucket is a star around its smallest member, so it adds no more links than members.
    return components(banded.join(met, ["band", "value"]).select(F.col("member").alias("a"), F.col("least").alias("b")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every document its group and how many different texts it is similar to.

    Returns doc_id, group_id (smallest doc_id of the group), n_links (other classes of equal
    n-gram sets with a similarity of at least 0.8), n_equal (documents of its class, itself
    included), n_grams, representative (whether it is the document of the group to keep) and
    text_key, a hash of the text that tells apart the texts of one id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"), F.xxhash64(text_bytes()).alias("text_key"))
    signed = texts.mapInArrow(_signatures(bands_for()), "doc_id long, text_key long, digest string, n_grams long, bands array<long>")
    signed = stored(signed.select("*", F.monotonically_increasing_id().alias("row")), "signatures")
    total = signed.count()
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order"), "row", "doc_id", "text_key", "bands")).alias("least"), F.count("*").alias("n_equal")
    )
    classes = stored(classes.select("digest", F.col("least.row").alias("member"), "least.doc_id", "least.text_key", "least.bands", "n_equal"), "classes")
    families = _families(classes).withColumnRenamed("node", "member").withColumnRenamed("root", "family")
    families = families.unionByName(families.select(F.col("family").alias("member"), "family").distinct())
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / MEMBERS_PER_BLOCK).cast("int").alias("n_blocks"))
    wanted = stored(families.join(sizes, "family").join(classes, "member").select("member", "family", "n_blocks", "bands", F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "digest"), "families")
    size = wanted.count() * (70 + 8 * bands_for())
    grams = texts.join(small_or_shuffled(wanted, size), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select("text", "member", "family", "n_blocks", "bands", "digest")
    grams = grams.mapInArrow(_grams, "member long, family long, n_blocks int, bands array<long>, grams binary")
    block = F.pmod(F.xxhash64("member"), F.col("n_blocks")).cast("int")
    pairs = (
        grams.withColumn("side", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("family", F.least("side", "with").alias("low"), F.greatest("side", "with").alias("high"), "side", "member", "bands", "grams")
    )
    keys = ["family", "low", "high"]
    links = pairs.repartition(*keys).sortWithinPartitions(*keys, "member").mapInArrow(_compare, "member long, links long, other long")
    links = stored(links, "verified-links")
    groups = components(links.select(F.col("member").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "member")
    counts = links.groupBy("member").agg(F.sum("links").alias("n_links"))
    summary = (
        classes.select("digest", "member", "n_equal", "doc_id")
        .join(counts, "member", "left")
        .join(groups, "member", "left")
        .withColumn("root", F.coalesce("root", "member"))
    )
    heads = summary.groupBy("root").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order"), "member", "doc_id")).alias("head"))
    summary = summary.join(heads, "root").select(
        "digest", "n_equal", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("head.doc_id").alias("group_id"), F.col("head.member").alias("keep_row")
    )
    found = join_groups(signed.where("digest IS NOT NULL").drop("bands"), stored(summary, "groups"), "digest", "n_equal", total)
    alone = signed.where("digest IS NULL").drop("bands").select(
        "*", F.lit(1).cast("long").alias("n_equal"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("group_id"), F.col("row").alias("keep_row")
    )
    return found.unionByName(alone).select("doc_id", "group_id", "n_links", "n_equal", "n_grams", (F.col("row") == F.col("keep_row")).alias("representative"), "text_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group; columns are unchanged, whatever their names.

    Rows are judged by their id and text together, so texts that share an id, or have none, go or
    stay by themselves. Of a representative that stands there several times, one row stays.
    """
    judged = near_duplicate_groups(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    judged = judged.agg(F.count("*").alias("n"), F.count_if("representative").alias("n_kept")).where("n_kept < n")
    judged = stored(judged, "near-copies")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64(text_bytes()).alias("own_key"))
    marked = rows.join(
        small_or_shuffled(judged, judged.count() * 32), F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left"
    )
    repeated = marked.where("n_kept > 0").dropDuplicates(["own_id", "own_key"])
    return marked.where("n IS NULL").select("row.*").unionByName(repeated.select("row.*"))
