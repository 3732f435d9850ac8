"""Token counts from a finite-state transducer compiled out of a BPE vocabulary.

The transducer reads characters and emits, on every transition, by how much the number of
tokens changes. Its states hold what can still matter of the characters read: the last token
at each position where a longer piece may yet begin. States are built when first reached.

No piece crosses from a character to a following space, so the state there is always the
same. That turns a chunk of text into a short map: what precedes its first such place, the
tokens between, and what follows its last. Maps are joined in any grouping, so long texts are
counted chunk by chunk.

A null text counts as empty and has no tokens. Rows that repeat an id are counted one by one.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import text_bytes

SPACE = "▁"
UNITS = re.compile(" +[^ ]*")
CHUNK_CHARACTERS = 65_536
MAX_STATES = 300_000
MAX_WORDS = 300_000
TOKEN_LIMIT = 4096

State = tuple[str, tuple[str, ...], tuple[int, ...]]
START: State = ("", ("",), (0,))


class TokenTransducer:
    """Counts the tokens of a BPE model with byte fallback, merging by the pieces' scores."""

    def __init__(self, scores: dict[str, float]) -> None:
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece of this vocabulary crosses a word gap")
        self.scores = scores
        self.beginnings = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self.merged = functools.lru_cache(maxsize=500_000)(self._merged)
        self.steps: dict[State, dict[str, tuple[State, int]]] = {}
        self.words: dict[str, int] = {}

    def _merged(self, text: str) -> tuple[str, ...]:
        """The pieces of a short text: the best-scored neighbours are merged first."""
        parts = list(text)
        while True:
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in self.scores]
            if not pairs:
                return tuple(parts)
            i = -max(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _step(self, state: State, character: str) -> tuple[State, int]:
        """The last token after one more character, which is unique, and the state it leads to.

        A token may follow another if merging the two together keeps them apart.
        """
        tail, last, counts = state
        tail += character
        for start in range(len(tail)):
            token, before = tail[start:], last[start]
            if (len(token) == 1 or token in self.scores) and self.merged(before + token) == ((before, token) if before else (token,)):
                break
        emitted = counts[start] + (1 if token in self.scores else len(token.encode("utf-8", "surrogatepass")))
        depth = next((n for n in range(len(tail), 0, -1) if tail[-n:] in self.beginnings), 0)
        last, counts = (*last, token)[-depth - 1 :], tuple(c - emitted for c in (*counts, emitted)[-depth - 1 :])
        return (tail[len(tail) - depth :], last, counts), emitted

    def count(self, unit: str) -> int:
        """Tokens of one word with the spaces before it."""
        state, total = START, 0
        for character in unit.replace(" ", SPACE):
            known = self.steps.get(state)
            if known is None:
                if len(self.steps) >= MAX_STATES:
                    self.steps.clear()
                known = self.steps[state] = {}
            following = known.get(character)
            if following is None:
                following = known[character] = self._step(state, character)
            state, emitted = following
            total += emitted
        return total

    def _remembered(self, unit: str) -> int:
        if unit not in self.words:
            if len(self.words) >= MAX_WORDS:
                self.words.clear()
            self.words[unit] = self.count(unit)
        return self.words[unit]

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """Text before the first word gap, tokens up to the last one, and the text after it."""
        first, last = UNITS.search(chunk, 1), chunk.rfind(" ")
        while last > 0 and chunk[last - 1] == " ":
            last -= 1
        gap = first.start() if first else 0
        while first and chunk[gap - 1] == " ":  # the chunk begins inside a run of spaces
            first = UNITS.search(chunk, first.end())
            gap = first.start() if first else 0
        if not first:
            return chunk, None, ""
        middle = chunk[gap:last]
        words = middle[1:].split(" ") if middle else []
        if "" in words:
            return chunk[:gap], sum(map(self._remembered, UNITS.findall(middle))), chunk[last:]
        known, remembered = self.words, self._remembered
        return chunk[:gap], sum(known[w] if w in known else remembered(w) for w in (" " + w for w in words)), chunk[last:]

    def joined(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks together."""
        if a[1] is None or b[1] is None:
            if a[1] is None and b[1] is None:
                return self.chunk_map(a[0] + b[0])
            if a[1] is None:
                head = self.chunk_map(a[0] + b[0])
                return (head[0], b[1], b[2]) if head[1] is None else (head[0], head[1] + self.count(head[2]) + b[1], b[2])
            tail = self.chunk_map(a[2] + b[0])
            return (a[0], a[1], tail[0]) if tail[1] is None else (a[0], a[1] + self.count(tail[0]) + tail[1], tail[2])
        between = self.chunk_map(a[2] + b[0])
        inner = self.count(between[0]) + (0 if between[1] is None else between[1] + self.count(between[2]))
        return a[0], a[1] + inner + b[1], b[2]

    def tokens(self, text: str, size: int = CHUNK_CHARACTERS) -> int:
        """Tokens of a whole text: the maps of its chunks, joined pair by pair."""
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        maps = [self.chunk_map(text[i : i + size]) for i in range(0, len(text), size)]
        while len(maps) > 1:
            maps = [self.joined(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, middle, tail = maps[0]
        return self.count(head) + (0 if middle is None else middle + self.count(tail))


@functools.lru_cache(maxsize=2)
def load_transducer(path: str) -> TokenTransducer:
    """Compile the ordinary pieces of a sentencepiece BPE model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return TokenTransducer({model.id_to_piece(i): model.get_score(i) for i in ordinary})


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(path)
        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            rows = [(len(t), transducer.tokens(t.decode("utf-8", "replace"))) for t in texts]
            sizes, tokens = zip(*rows) if rows else ((), ())
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text exceeds the limit, for every document."""
    counted = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(_count(model_path), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
