"""Find benchmark passages in training documents through suffix arrays of document shards.

Each shard sorts its suffixes, as sequences of word codes, to the depth of a window. Every
suffix of every benchmark item is then looked up by binary search. A match is extended word by
word through the suffix array of the items, which narrows all their places at once, to the longest
passage that stands verbatim in any item. Only words that some item uses have a code; a suffix
that begins with another word cannot match and is left out of the array.

Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased. Null or empty
texts have no words. Items without words never match; items without an id mark words but are
not listed; repeated items count once. Rows with equal ids are judged one by one. An empty
benchmark marks nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import stored, text_bytes
from dwell.llm.text import blocks, flat, words

WINDOW = 10
# The benchmark is searched in blocks of this many bytes, one after another; a longer item is a block.
ITEM_BYTES = 16 * 1024 * 1024
MATCH = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.string()), ("item_word", pa.int64())])
FOUND = (
    "doc_id long, text binary, hit binary, items array<string>, "
    "matches array<struct<first_word: long, n_words: long, item_id: string, item_word: long>>, n_words long, n_hit long"
)


class Benchmark:
    """The distinct windows of a block of items, by length, and the items that hold each.

    ``codes`` has the words of all items, each item closed by a zero, and ``order`` their suffix
    array. The places of a window are one range of it.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW) -> None:
        self.ids = [i for i, _ in items]
        offsets = np.append(0, np.cumsum([len(t) for _, t in items]))
        hashes, starts = words(np.frombuffer(b"".join(t for _, t in items), np.uint8), offsets)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        self.codes = np.insert(codes.astype(np.int32) + 1, starts[1:], 0)
        starts = starts + np.arange(len(starts))
        self.starts = starts[:-1]
        self.order = suffix_array(self.codes, int(np.diff(starts).max(initial=1)))
        by_length: dict[int, list[tuple[int, int]]] = {}
        for item, (a, b) in enumerate(zip(starts[:-1], starts[1:] - 1)):
            length = min(window, int(b - a))
            for p in range(a, b - length + 1) if length else ():
                by_length.setdefault(length, []).append((p, item))
        self.window, self.windows = window, []
        for length, found in by_length.items():
            places = np.array([p for p, _ in found])
            keys, first, which = np.unique(suffix_keys(self.codes, places, length), return_index=True, return_inverse=True)
            holders: list[set[int]] = [set() for _ in keys]
            for k, (_, item) in zip(which, found):
                holders[k].add(item)
            self.windows.append((length, keys, places[first], [sorted(h) for h in holders]))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of what follows them, to ``depth`` codes at least."""
    rank, known = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while known < depth:
        behind = np.append(rank[known:] + 1, np.zeros(min(known, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 2) + behind, return_inverse=True)[1].astype(np.int64)
        known *= 2
    return np.argsort(rank, kind="stable")


def suffix_keys(codes: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` codes of each suffix as byte strings that sort like the sequences."""
    grid = codes[places[:, None] + np.arange(depth)].astype(">i4")
    return np.ascontiguousarray(grid).view(f"S{4 * depth}").ravel()


class Shard:
    """Word codes of some documents, with the suffix array over runs of benchmark words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, benchmark: Benchmark) -> None:
        hashes, self.starts = words(data, offsets)
        self.codes = np.zeros(len(hashes) + 1, np.int32)
        if len(benchmark.vocabulary):
            place = np.minimum(np.searchsorted(benchmark.vocabulary, hashes), len(benchmark.vocabulary) - 1)
            self.codes[:-1] = np.where(benchmark.vocabulary[place] == hashes, place + 1, 0)
        # Known words from each position to the end of its run or document.
        stops = np.union1d(np.flatnonzero(self.codes == 0), self.starts)
        self.known = stops[np.searchsorted(stops, np.arange(len(hashes)), side="right")] - np.arange(len(hashes))
        self.known[self.codes[:-1] == 0] = 0
        self.benchmark = benchmark

    def matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[list[int]]]]:
        """For each window length: matching positions, their window, and the windows' items."""
        for length, keys, places, holders in self.benchmark.windows:
            suffixes = np.flatnonzero(self.known >= length)
            if not len(suffixes):
                continue
            sorted_keys = suffix_keys(self.codes, suffixes, length)
            order = np.argsort(sorted_keys, kind="stable")
            suffixes, sorted_keys = suffixes[order], sorted_keys[order]
            low, high = np.searchsorted(sorted_keys, keys, "left"), np.searchsorted(sorted_keys, keys, "right")
            counts = high - low
            if counts.sum():
                window = np.repeat(np.arange(len(keys)), counts)
                within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield length, suffixes[low[window] + within], window, holders

    def _narrow(self, low: np.ndarray, high: np.ndarray, size: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The first suffix of each range whose code after ``size`` others is not below ``code``."""
        low, high, bench = low.copy(), high.copy(), self.benchmark
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            below = bench.codes[bench.order[middle] + size[open_]] < code[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    def longest(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the longest match with any item from each position on, and a place of it there."""
        low, high = np.zeros(len(positions), np.int64), np.full(len(positions), len(self.benchmark.order))
        size, going = np.zeros(len(positions), np.int64), np.arange(len(positions))
        while len(going := going[size[going] < self.known[positions[going]]]):
            code = self.codes[positions[going] + size[going]]
            first = self._narrow(low[going], high[going], size[going], code)
            behind = self._narrow(first, high[going], size[going], code + 1)
            some = first < behind
            going = going[some]
            low[going], high[going] = first[some], behind[some]
            size[going] += 1
        return size, self.benchmark.order[low]

    def summary(self) -> tuple[np.ndarray, list[np.ndarray], list[set[int]], list[list[dict]]]:
        """Per document: number of words, which words are hit, items found, longest matches."""
        edges = np.zeros(len(self.codes), np.int32)
        items: list[set[int]] = [set() for _ in self.starts[1:]]
        matches: list[list[dict]] = [[] for _ in self.starts[1:]]
        bench = self.benchmark
        for length, positions, window, holders in self.matches():
            np.add.at(edges, positions, 1)
            np.add.at(edges, positions + length, -1)
            documents = np.searchsorted(self.starts, positions, side="right") - 1
            for pair in np.unique(documents * len(holders) + window):
                items[pair // len(holders)].update(holders[pair % len(holders)])
            if length == bench.window:
                sizes, places = self.longest(positions)
            else:  # a whole item
                sizes, places = np.full(len(positions), length), next(p for n, _, p, _ in bench.windows if n == length)[window]
            order = np.argsort(positions)
            ends = (positions + sizes)[order]
            order = order[np.append(True, ends[1:] > np.maximum.accumulate(ends)[:-1])]
            owner = np.searchsorted(bench.starts, places, side="right") - 1
            for i in order:
                first, item = positions[i] - self.starts[documents[i]], owner[i]
                matches[documents[i]].append(
                    {"first_word": int(first), "n_words": int(sizes[i]), "item_id": bench.ids[item], "item_word": int(places[i] - bench.starts[item])}
                )
        hit = np.cumsum(edges[:-1]) > 0
        return np.diff(self.starts), [hit[a:b] for a, b in zip(self.starts[:-1], self.starts[1:])], items, [widest(m) for m in matches]


def widest(matches: list[dict]) -> list[dict]:
    """The matches that lie in no other one, by their place in the document."""
    out, end = [], 0
    for match in sorted(matches, key=lambda m: (m["first_word"], -m["n_words"])):
        if match["first_word"] + match["n_words"] > end:
            out.append(match)
            end = match["first_word"] + match["n_words"]
    return out


def _blocks(benchmark: DataFrame) -> Iterator[tuple[Benchmark, bool]]:
    """The benchmark block by block, and whether a block is the last; at least one, maybe empty."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_bytes().alias("text")).distinct()
    block, size = [], 0
    for row in rows.toLocalIterator():
        if block and size + len(row.text) > ITEM_BYTES:
            yield Benchmark(block), False
            block, size = [], 0
        block.append((row.item_id, bytes(row.text)))
        size += len(row.text)
    yield Benchmark(block), True


def _search(benchmark: Benchmark, last: bool):
    """Add the hits of one block to those of earlier blocks; the text is passed on until the last."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"])
            for a, b in blocks(offsets):
                part = batch.slice(a, b - a)
                counts, hits, items, matches = Shard(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], benchmark).summary()
                before = part["hit"].to_pylist()
                hits = [h if old is None else h | np.unpackbits(np.frombuffer(old, np.uint8), count=len(h)).astype(bool) for h, old in zip(hits, before)]
                listed = [[*(old or []), *(benchmark.ids[i] for i in new if benchmark.ids[i] is not None)] for old, new in zip(part["items"].to_pylist(), items)]
                matches = [widest([*old, *new]) if old else new for old, new in zip(part["matches"].to_pylist(), matches)]
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        pa.nulls(len(part), pa.binary()) if last else part["text"],
                        pa.array([np.packbits(h).tobytes() for h in hits], pa.binary()),
                        pa.array(listed, pa.list_(pa.string())),
                        pa.array(matches, pa.list_(MATCH)),
                        pa.array(counts.astype(np.int64)),
                        pa.array([int(h.sum()) for h in hits], pa.int64()),
                    ],
                    names=["doc_id", "text", "hit", "items", "matches", "n_words", "n_hit"],
                )

    return search


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document, the words that lie in a benchmark window, and the items concerned.

    Returns doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest_match (words),
    items (ids as strings, sorted) and matches: the longest verbatim passages, each with its first
    word and length, an item that has it, and its first word there. Documents are not shuffled;
    with several blocks of items, results are stored after each, so one block is held at a time.
    """
    found = docs.select(
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
        F.lit(None).cast("binary").alias("hit"),
        F.lit(None).cast("array<string>").alias("items"),
        F.lit(None).cast("array<struct<first_word: long, n_words: long, item_id: string, item_word: long>>").alias("matches"),
    )
    for part, last in _blocks(benchmark):
        found = found.mapInArrow(_search(part, last), FOUND)
        found = found if last else stored(found, "benchmark-hits")
    items = F.array_sort(F.array_distinct("items"))
    return found.withColumn("items", items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.col("matches.n_words")), F.lit(0)).cast("long").alias("longest_match"),
        "items",
        "matches",
    )


def _clean(benchmark: Benchmark):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"].cast(pa.binary()))
            for a, b in blocks(offsets):
                shard = Shard(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], benchmark)
                clean = np.ones(b - a, bool)
                for _, positions, _, _ in shard.matches():
                    clean[np.searchsorted(shard.starts, positions, side="right") - 1] = False
                yield batch.slice(a, b - a).filter(pa.array(clean))

    return keep


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns are unchanged."""
    for part, last in _blocks(benchmark):
        docs = docs.mapInArrow(_clean(part), docs.schema)
        docs = docs if last else stored(docs, "clean-documents")
    return docs
