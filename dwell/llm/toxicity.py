"""Toxicity scores from a learned lexicon, matched through Levenshtein automata.

The lexicon is learned from labelled documents: words and word stems that mark toxic texts.
Its trie is intersected with a Levenshtein automaton, so a word within one edit of a term is
found while the trie is walked once. Each hit is scored in its context window: hits beside
each other count more, and a term between quotation marks or after a verb of speech counts
as quotation, not abuse.

Null and empty texts have no words and get the score of a text without hits. Labels that are
null are ignored; a document with several labels counts once for each. Without any labelled
toxic document the lexicon is empty and every score is the prior.
"""

from __future__ import annotations

import dataclasses
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import stored, text_bytes

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
QUOTES = re.compile(rb"[\"`]|'(?=\s)|(?<=\s)'|\xc2[\xab\xbb]|\xe2\x80[\x98-\x9f]")
SPEECH = frozenset(b"said says say called calls calling quote quoted quotes wrote writes word term".split())
WINDOW = 6
# The model is fitted on at most this many labelled documents; everything else reads all rows.
MAX_TRAINING_DOCUMENTS = 20_000
MIN_SUPPORT = 4
MIN_LOG_ODDS = 3.0
# A stem with this many endings is a term of its own even where another term is always near.
MIN_ENDINGS = 10
MAX_CANDIDATES = 200_000
SHORTEST_STEM = 4
SHORTEST_FUZZY = 5
THRESHOLD = 0.3


class LexiconAutomaton:
    """A lexicon trie intersected with Levenshtein automata, made deterministic as it is used.

    A state is a set of (trie node, edits so far). Terms that end in ``*`` are stems: they
    match every word that begins with them, exactly.
    """

    def __init__(self, terms: list[bytes], max_states: int = 20_000) -> None:
        self.terms, self.max_states = terms, max_states
        self.children: list[dict[int, int]] = [{}]
        self.word_at: dict[int, int] = {}
        self.stem_at: dict[int, int] = {}
        self.fuzzy: set[int] = set()
        for number, term in enumerate(terms):
            stem = term.endswith(b"*")
            node = 0
            for byte in term.rstrip(b"*"):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = self.children[node][byte]
                if not stem and len(term) >= SHORTEST_FUZZY:
                    self.fuzzy.add(node)
            (self.stem_at if stem else self.word_at)[node] = number
        self._reset()

    def _reset(self) -> None:
        self.steps: dict[frozenset, dict[int, frozenset]] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what one missing letter allows."""
        return frozenset(state | {(c, 1) for node, edits in state if not edits for c in self.children[node].values() if c in self.fuzzy})

    def _step(self, state: frozenset, byte: int) -> frozenset:
        after = set()
        for node, edits in state:
            nexts = self.children[node]
            if byte in nexts:
                after.add((nexts[byte], edits))
            if not edits:
                after.update((c, 1) for c in nexts.values() if c in self.fuzzy)
                if node in self.fuzzy or not node:
                    after.add((node, 1))
        return self._closed(after)

    def match(self, word: bytes) -> tuple[int, int] | None:
        """The term that matches best and its edits, or nothing."""
        state, stem = self.start, None
        for byte in word:
            known = self.steps.get(state)
            if known is None:
                if len(self.steps) > self.max_states:
                    self._reset()
                known = self.steps.setdefault(state, {})
            following = known.get(byte)
            if following is None:
                following = known[byte] = self._step(state, byte)
            state = following
            if not state:
                break
            if self.stem_at:
                stem = next((self.stem_at[n] for n, e in state if not e and n in self.stem_at), stem)
        ends = ((e, self.word_at[n]) for n, e in state if n in self.word_at)
        found = min((x for x in ends if not x[0] or len(self.terms[x[1]]) >= SHORTEST_FUZZY), default=None)
        if found and (not found[0] or stem is None):
            return found[1], found[0]
        return None if stem is None else (stem, 0)


@dataclasses.dataclass
class Lexicon:
    """Terms with their weights for exact, misspelled and quoted use, and the prior log-odds."""

    terms: list[bytes]
    weights: np.ndarray
    prior: float

    def __post_init__(self) -> None:
        self.automaton = LexiconAutomaton(self.terms)
        self.cache: dict[bytes, tuple[int, int] | None] = {}

    def __reduce__(self):
        return Lexicon, (self.terms, self.weights, self.prior)

    def look_up(self, word: bytes) -> tuple[int, int] | None:
        if word not in self.cache:
            if len(self.cache) > 100_000:
                self.cache.clear()
            self.cache[word] = self.automaton.match(word)
        return self.cache[word]

    def hits(self, text: bytes) -> list[tuple[int, int, int]]:
        """Term, kind (0 exact, 1 misspelled, 2 quoted) and word position of every hit."""
        text = text.lower()
        words = WORD.findall(text)
        cache, look_up = self.cache, self.look_up
        found = [(i, hit) for i, w in enumerate(words) if (hit := cache[w] if w in cache else look_up(w))]
        if not found:
            return []
        wanted, out = dict(found), []
        quotes = [m.start() for m in QUOTES.finditer(text)]
        for i, match in enumerate(WORD.finditer(text)):
            if i in wanted:
                term, edits = wanted[i]
                out.append((term, 2 if self._quoted(words, i, match, quotes) else edits, i))
        return out

    @staticmethod
    def _quoted(words: list[bytes], i: int, match: re.Match, quotes: list[int]) -> bool:
        """Whether marks enclose the word within the window, or a verb of speech precedes it."""
        if SPEECH.intersection(words[max(0, i - 3) : i]):
            return True
        before = np.searchsorted(quotes, match.start())
        near = 12 * WINDOW
        return before % 2 == 1 and before < len(quotes) and match.start() - quotes[before - 1] <= near and quotes[before] - match.end() <= near

    def score(self, text: bytes) -> float:
        """Probability of toxicity: the prior, and for each term its strongest use in context."""
        hits = self.hits(text)
        best: dict[int, float] = {}
        for k, (term, kind, i) in enumerate(hits):
            company = sum(abs(hits[j][2] - i) <= WINDOW for j in (k - 1, k + 1) if 0 <= j < len(hits))
            weight = self.weights[term, kind] * (1 + 0.25 * company)
            best[term] = max(best.get(term, -9.0), weight)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + sum(best.values())))))


def _stems(text: bytes) -> set[bytes]:
    """Every word of the text, closed by a zero byte, and each of its longer prefixes."""
    return {(w + b"\0")[:n] for w in set(WORD.findall(text.lower())) if len(w) <= 40 for n in range(min(SHORTEST_STEM, len(w) + 1), len(w) + 2)}


def _count_stems(toxic_only: bool, wanted: frozenset[bytes] | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                if bool(toxic) == toxic_only:
                    stems = _stems(text.as_py())
                    counts.update(stems if wanted is None else stems & wanted)
            yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["stem", "n"])

    return count


def _choose_terms(toxic: dict[bytes, int], clean: dict[bytes, int], n_toxic: int, n_clean: int) -> list[bytes]:
    """Telling prefixes, each followed down the trie while nearly all its texts stay."""

    def log_odds(stem: bytes) -> float:
        return math.log((toxic[stem] + 0.5) / (n_toxic + 1)) - math.log((clean.get(stem, 0) + 0.5) / (n_clean + 1))

    below: dict[bytes, list[bytes]] = {}
    for stem in toxic:
        below.setdefault(stem[:-1], []).append(stem)
    terms, covered = [], set()
    for stem in sorted(toxic, key=lambda s: (len(s), s)):
        if stem[:-1] in covered:
            covered.add(stem)
        elif log_odds(stem) >= MIN_LOG_ODDS:
            covered.add(stem)
            end = stem
            while nexts := [s for s in below.get(end, ()) if toxic[s] >= 0.8 * toxic[stem]]:
                end = max(nexts, key=toxic.get)
            terms.append(end[:-1] if end.endswith(b"\0") else end + b"*")
    return sorted(set(terms))


def _term_uses(lexicon: Lexicon):
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                counts.update({(term, kind, int(toxic)) for term, kind, _ in lexicon.hits(text.as_py())})
            columns = list(zip(*counts)) or [(), (), ()]
            yield pa.record_batch([*(pa.array(c, pa.int32()) for c in columns), pa.array(list(counts.values()), pa.int64())], names=["term", "kind", "toxic", "n"])

    return uses


def _terms_of_texts(lexicon: Lexicon):
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({term for term, _, _ in lexicon.hits(t.as_py())}) for t in batch["text"]]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32()))], names=["terms"])

    return terms


def _explaining(terms: list[bytes], texts: list[set[int]]) -> list[bytes]:
    """Terms that each explain toxic texts no better term does; others only keep them company."""
    chosen, open_texts = [], texts
    while counts := Counter(t for found in open_texts for t in found):
        best, n = min(counts.items(), key=lambda c: (-c[1], len(terms[c[0]]), terms[c[0]]))
        if n < MIN_SUPPORT:
            break
        chosen.append(terms[best])
        open_texts = [found for found in open_texts if best not in found]
    return sorted(chosen)


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit terms and weights on at most ``MAX_TRAINING_DOCUMENTS`` labelled documents."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(MAX_TRAINING_DOCUMENTS)
    )
    sample = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    sample = stored(sample.select("text", "toxic"), "labelled-texts")
    sizes = {r.toxic: r.n for r in sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    def counts(toxic: bool, wanted: frozenset[bytes] | None, least: int) -> dict[bytes, int]:
        found = sample.mapInArrow(_count_stems(toxic, wanted), "stem binary, n long").groupBy("stem").agg(F.sum("n").alias("n"))
        return {bytes(r.stem): r.n for r in found.where(F.col("n") >= least).orderBy(F.desc("n"), "stem").limit(MAX_CANDIDATES).collect()}

    toxic = counts(True, None, MIN_SUPPORT)
    clean = counts(False, frozenset(toxic), 1)
    terms = _choose_terms(toxic, clean, n_toxic, n_clean)
    candidates = Lexicon(terms, np.zeros((len(terms), 3)), 0.0)
    texts = sample.where("toxic > 0").mapInArrow(_terms_of_texts(candidates), "terms array<int>").collect()
    endings = Counter(w[:n] for w in toxic if w.endswith(b"\0") for n in range(SHORTEST_STEM, len(w)))
    productive = {t for t in terms if t.endswith(b"*") and endings[t[:-1]] >= MIN_ENDINGS}
    terms = sorted({*productive, *_explaining(terms, [set(r.terms) for r in texts])})
    prior = math.log((n_toxic + 1) / (n_clean + 1)) - 1
    lexicon = Lexicon(terms, np.zeros((len(terms), 3)), prior)
    used = np.zeros((len(terms), 3, 2))
    for r in sample.mapInArrow(_term_uses(lexicon), "term int, kind int, toxic int, n long").groupBy("term", "kind", "toxic").agg(F.sum("n").alias("n")).collect():
        used[r.term, r.kind, r.toxic] = r.n
    # Unseen misspellings count as weak evidence, unseen quotation as nearly none.
    assumed = np.array([[0.5, 0.5], [0.5, 2.0], [max(1, n_clean) / max(1, n_toxic), 1.5]])
    weights = np.log((used[:, :, 1] + assumed[:, 1]) / (n_toxic + 1)) - np.log((used[:, :, 0] + assumed[:, 0]) / (n_clean + 1))
    return Lexicon(terms, weights, prior)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _scores(lexicon: Lexicon):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([lexicon.score(t.as_py()) for t in batch["text"]], pa.float64())], names=["doc_id", "score"])

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document, learned from the other labels."""
    lexicon = learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(_scores(lexicon), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def _accepted(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            yield batch.filter(pa.array([lexicon.score(t.as_py() or b"") < THRESHOLD for t in texts], pa.bool_()))

    return keep


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without documents predicted to be toxic; columns are unchanged."""
    lexicon = learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.mapInArrow(_accepted(lexicon), docs.schema)
