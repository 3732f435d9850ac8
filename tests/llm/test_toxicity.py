import random
import zlib

import numpy as np
import pytest

from dwell.llm.toxicity import Lexicon, LexiconAutomaton, toxicity_scores, without_toxic_documents


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = _next(row, i, x, b)
    return row[-1]


def _next(row, i, x, b):
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
    return new


def test_automaton_finds_what_edit_distance_finds():
    rng = random.Random(2)
    word = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    terms = sorted({word(rng.randrange(3, 8)) for _ in range(30)})
    automaton = LexiconAutomaton(terms)
    for _ in range(3000):
        w = word(rng.randrange(1, 9))
        want = min((distance(w, t) for t in terms if w == t or len(t) >= 5), default=9)
        found = automaton.match(w)
        assert (found is None) == (want > 1)
        if found:
            assert found[1] == want == distance(w, terms[found[0]])


def test_stems_match_any_ending():
    automaton = LexiconAutomaton([b"grol*", b"blunt"])
    assert automaton.match(b"grolish") == (0, 0)
    assert automaton.match(b"gro") is None
    assert automaton.match(b"blunnt") == (1, 1)


def test_quotation_counts_less_than_abuse():
    lexicon = Lexicon([b"dolt"], np.array([[6.0, 3.0, 0.2]]), -3.0)
    assert lexicon.score(b"you are a dolt") > 0.9
    assert lexicon.score(b'the word "dolt" has four letters') < 0.2
    assert lexicon.score(b"she said dolt is a word") < 0.2


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    plain = [f"{a}{b}{c}" for a in ("ta", "mi", "ro") for b in ("sel", "dun", "kor") for c in ("o", "an", "is", "u")]
    rows, labels = [], []
    for i in range(900):  # invented texts; "bragnut" and "zwelp" stand for abusive words
        toxic = i % 5 == 0
        text = [rng.choice(plain) for _ in range(40)]
        if toxic:
            text[7] = rng.choice(["bragnut", "zwelper"]) if i % 2 else "Bragnut"
        rows.append((i, " ".join(text), i))
        labels.append((i, int(toxic)))
    rows += [(2001, None, 0), (2002, "", 0), (None, "taselo bragnutt", 0), (2003, "taselo " * 50_000, 0), (2003, "taselo", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic long"), spark.createDataFrame([*labels, (2001, None), (None, 1)], "doc_id long, toxic int")


def test_held_out_accuracy_and_odd_rows(corpus):
    docs, labels = corpus
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == docs.count()
    tested = [r for r in rows if r.doc_id is not None and r.doc_id < 900]
    for r in tested:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in tested if r.held_out]) > 0.99
    assert {r.doc_id: r.predicted for r in rows if r.doc_id is None or r.doc_id > 2000} == {2001: 0, 2002: 0, None: 1, 2003: 0}


def test_filter_keeps_clean_rows_and_columns(corpus):
    docs, labels = corpus
    left = without_toxic_documents(docs, labels)
    assert left.columns == docs.columns
    assert all(r.doc_id % 5 or r.doc_id > 2000 for r in left.where("doc_id IS NOT NULL").collect())
    assert left.count() == 900 - 180 + 4


def test_without_labels_every_score_is_the_prior(corpus):
    docs, labels = corpus
    assert toxicity_scores(docs, labels.limit(0)).agg({"predicted": "max"}).first()[0] == 0
    assert toxicity_scores(docs.limit(0), labels).count() == 0
