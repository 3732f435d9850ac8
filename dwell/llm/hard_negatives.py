"""Hard negatives of anchor vectors: close rows of another label, by exact integer scores.

A component x counts as floor(scale * x), and a score is the inner product of these integers.
Scores come from table lookups instead of multiplications (the Four-Russians method). Each
anchor gets, for every group of eight dimensions, the sums of all 256 subsets of its
components. A candidate's components are cut into bit planes, eight dimensions to a byte; each
byte picks a subset sum, and shifting and adding the planes gives the full score.

Anchors are dealt into tiles of bounded size and candidates into stripes. A task meets one tile,
holds it, and streams the rows of one stripe past it, so its memory does not depend on the
number of rows, and a label with many rows is spread like any other. Per anchor only the best
rows so far are kept.

Rows with a null id, label or vector, or with a null or non-finite component, take no part. Of
rows that share an id, the first by label and vector takes part. Shorter vectors count as padded
with zeros. Scores are exact while they fit a long. Only the columns named below are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANCHORS_PER_TILE = 16_384
SLICE = 256  # anchors scored together; their tables fit a core's cache
BLOCK = 2_048  # candidates scored together
LOWEST = np.iinfo(np.int64).min
FOUND = "anchor_id long, key long, high long, vec_id long, score long"
_BOUNDS = "array<struct<key:long,low:long,high:long>>"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """[group, byte, anchor]: sums of the components that each byte selects from eight dimensions."""
    n, dims = anchors.shape
    parts = anchors.T.reshape(dims // 8, 8, n)
    sums = np.zeros((dims // 8, 256, n), anchors.dtype)
    for bit in range(8):
        half = 1 << bit
        sums[:, half : 2 * half] = sums[:, :half] + parts[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """[plane, group, row]: two's-complement bits of the components, the sign plane last."""
    n, dims = rows.shape
    planes = int(max(rows.max(initial=0), ~rows.min(initial=0))).bit_length() + 1
    bits = [np.packbits(((rows >> p) & 1).astype(np.uint8).reshape(n, dims // 8, 8), axis=2, bitorder="little") for p in range(planes)]
    return np.stack(bits)[..., 0].transpose(0, 2, 1)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """[row, anchor]: exact inner products, from the highest plane down."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    picked = np.empty_like(total)
    for i, plane in enumerate(planes[::-1]):
        total += total
        for table, byte in zip(sums, plane):
            np.take(table, byte, axis=0, out=picked, mode="clip")
            total += picked
        if i == 0:
            np.negative(total, out=total)  # the sign plane counts against the others
    return total


def _matrix(vectors: pa.Array, scale: int, dims: int | None = None) -> np.ndarray:
    """Whole-number components, one row a vector, in a multiple of eight dimensions."""
    lengths = np.diff(vectors.offsets.to_numpy())
    dims = dims or max(8, -(-int(lengths.max(initial=0)) // 8) * 8)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(vectors), dims), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = column < dims
    out[row[kept], column[kept]] = np.clip(values[kept], -(2.0**62), 2.0**62).astype(np.int64)
    return out


class _Tile:
    """The anchors of one cell, with the best rows found for each of their score ranges."""

    def __init__(self, rows: pa.Table, scale: int, keep: int, same_label: bool) -> None:
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.values = _matrix(rows["embedding"].combine_chunks(), scale)
        self.keep, self.same_label = keep, same_label
        bounds = rows["bounds"].combine_chunks()
        counts = np.diff(bounds.offsets.to_numpy())
        self.width = int(counts.max(initial=0))
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.arange(len(counts)), counts), place
        self.bounds = {}
        for name, empty in (("key", 0), ("low", 1), ("high", 0)):  # an unused place holds an empty range
            self.bounds[name] = np.full((len(counts), self.width), empty, np.int64)
            self.bounds[name][at] = bounds.flatten().field(name).to_numpy(zero_copy_only=False)
        shape = (len(counts), self.width, keep)
        self.best, self.best_id = np.full(shape, LOWEST), np.zeros(shape, np.int64)

    def meet(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Score a block of rows, whose ids follow those of all blocks before."""
        planes = bit_planes(rows)
        largest = (int(np.abs(rows).max(initial=0)) + 1) * (int(np.abs(self.values).max(initial=0)) + 1) * rows.shape[1]
        kind = np.int32 if largest < 2**30 else np.int64
        for start in range(0, len(self.ids), SLICE):
            part = slice(start, start + SLICE)
            found = scores(subset_sums(self.values[part].astype(kind)), planes)
            allowed = (labels[:, None] == self.labels[part]) == self.same_label
            allowed &= ids[:, None] != self.ids[part]
            for w in range(self.width):
                # Of equal scores the smaller id comes first, so a later row must beat the last one kept.
                low = np.maximum(self.bounds["low"][part, w], self.best[part, w, -1] + 1)
                row, anchor = np.nonzero(allowed & (found >= low) & (found <= self.bounds["high"][part, w]))
                if len(row):
                    self._keep(start, w, anchor, found[row, anchor].astype(np.int64), ids[row])

    def _keep(self, start: int, w: int, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        touched = np.unique(anchor)
        old, old_id = self.best[start + touched, w], self.best_id[start + touched, w]
        anchor = np.concatenate([np.repeat(touched, self.keep), anchor])
        score, row_id = np.concatenate([old.ravel(), score]), np.concatenate([old_id.ravel(), row_id])
        order = np.lexsort((row_id, ~score, anchor))
        anchor, score, row_id = anchor[order], score[order], row_id[order]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        first = place < self.keep
        self.best[start + anchor[first], w, place[first]] = score[first]
        self.best_id[start + anchor[first], w, place[first]] = row_id[first]

    def found(self) -> pa.RecordBatch:
        anchor, w, place = np.nonzero(self.best > LOWEST)
        columns = [self.ids[anchor], self.bounds["key"][anchor, w], self.bounds["high"][anchor, w]]
        columns += [self.best_id[anchor, w, place], self.best[anchor, w, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "key", "high", "vec_id", "score"])


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(values)) + 1
    yield from zip([0, *edges], [*edges, len(values)])


def _search(scale: int, keep: int, same_label: bool) -> Callable:
    """Stream rows sorted by cell, anchors before candidates, ids ascending."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchors, tile, last = None, [], None, None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            group = table["cell"].to_numpy() * 2 + table["is_row"].to_numpy()
            for start, end in _runs(group):
                part = table.slice(start, end - start)
                if group[start] // 2 != cell:
                    if tile:
                        yield tile.found()
                    cell, anchors, tile, last = group[start] // 2, [], None, None
                if group[start] % 2 == 0:
                    anchors.append(part)
                    continue
                if not anchors:
                    continue
                ids = part["vec_id"].to_numpy()
                if tile is None:
                    met = pa.concat_tables(anchors)
                    first = np.diff(met["vec_id"].to_numpy(), prepend=met["vec_id"][0].as_py() - 1) != 0
                    tile = _Tile(met.filter(pa.array(first)), scale, keep, same_label)
                new = np.diff(ids, prepend=ids[0] if last == ids[0] else ids[0] - 1) != 0
                last = ids[-1]
                part, ids = part.filter(pa.array(new)), ids[new]
                labels = part["label"].to_numpy()
                rows = _matrix(part["embedding"].combine_chunks(), scale, tile.values.shape[1]) if len(ids) else None
                for i in range(0, len(ids), BLOCK):
                    tile.meet(ids[i : i + BLOCK], labels[i : i + BLOCK], rows[i : i + BLOCK])
        if tile:
            yield tile.found()

    return search


def best_rows(
    anchors: DataFrame, rows: DataFrame, n_anchors: int, keep: int, same_label: bool, scale: int, tile: int = ANCHORS_PER_TILE
) -> DataFrame:
    """For every anchor and each of its ``bounds``, the ``keep`` best rows scoring within them."""
    tiles = max(1, -(-n_anchors // tile))
    stripes = max(1, -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // tiles))
    own_tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles))
    own_stripe = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(stripes))
    columns = ["vec_id", "label", "embedding"]
    held = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), own_tile.alias("tile"), F.lit(0).alias("is_row"), *columns, "bounds"
    )
    passed = rows.select(
        own_stripe.alias("stripe"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), F.lit(1).alias("is_row"), *columns,
        F.lit(None).cast(_BOUNDS).alias("bounds"),
    )
    cells = held.unionByName(passed).select((F.col("stripe") * tiles + F.col("tile")).cast("long").alias("cell"), "is_row", *columns, "bounds")
    dealt = cells.repartition("cell").sortWithinPartitions("cell", "is_row", *columns)
    found = dealt.mapInArrow(_search(scale, keep, same_label), FOUND)
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    tile: int = ANCHORS_PER_TILE,
) -> DataFrame:
    """The best negatives for every anchor and each of its best rows of the same label.

    A negative has another label and scores at most as high as the positive, but at least
    ``least_percent`` of it. ``vectors`` has vec_id, embedding and label; ``is_anchor`` selects
    the anchors among them. An anchor without a positive, or a positive without a negative in
    its range, gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    )
    anchors = rows.where(is_anchor)
    n_anchors = anchors.count()
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    close = best_rows(anchors.withColumn("bounds", anywhere), rows, n_anchors, positives, True, scale, tile)
    least = F.expr(f"({least_percent} * score + 99) div 100")
    bounds = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("key"), least.alias("low"), F.col("score").alias("high"))).alias("bounds")
    )
    found = best_rows(anchors.join(bounds, "vec_id"), rows, n_anchors, negatives, False, scale, tile)
    return found.select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
