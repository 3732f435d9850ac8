import hashlib
import random

import numpy as np
import pytest

from dwell.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from dwell.llm.exchange import decode, encode
from dwell.llm.shared_passages import without_shared_passages

# Invented rows: ties, repeated ids, nulls, case variants and a text that fills many rows.
ROWS = [(5, "Same Text"), (9, "same text"), (9, "same text"), (None, None), (3, ""), (4, "Ä"), (6, "ä"), (7, "x" * 300_000)]
ROWS += [(100 + i, "hot copy") for i in range(2000)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_golomb_code_round_trip(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**40, n, dtype=np.uint64))
    rest, coded = encode(keys, 40)
    assert decode(len(keys), rest, coded).tolist() == keys.tolist()


def test_exact_duplicates_match_grouping_in_memory(spark):
    got = exact_duplicates(documents(spark, ROWS)).collect()
    fold = lambda t: (t or "").encode().lower()
    groups = {}
    for i, t in ROWS:
        groups.setdefault(fold(t), []).append(-1 if i is None else i)
    assert len(got) == len(ROWS)
    by_text = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    kept = {}
    for r in got:
        ids = by_text[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(ids), len(ids))
        kept[r.text_sha256] = kept.get(r.text_sha256, 0) + r.kept
    assert set(kept.values()) == {1}


def test_documents_keep_one_row_per_text(spark):
    docs = documents(spark, ROWS).selectExpr("*", "1 AS keep_id", "2 AS _rows", "3 AS _id", "4 AS _digest", "5 AS n", "6 AS stays", "7 AS row")
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {tuple(r)[-7:] for r in left.collect()} == {(1, 2, 3, 4, 5, 6, 7)}
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in left.collect()) == [(3, 0), (4, 1), (6, 1), (7, 300_000), (9, 9), (2099, 8)]


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    # Invented rows: ids and null ids that stand for several texts, some of them copies.
    rows = [(5, "x"), (5, "unique"), (9, "X"), (None, "y"), (None, "only here"), (None, None), (12, "y")]
    rows += [(20, "a"), (21, "a"), (20, "b"), (3, "b"), (20, "b")]
    left = without_exact_duplicates(documents(spark, rows)).collect()
    want = [(5, "unique"), (9, "X"), (None, "only here"), (None, None), (12, "y"), (21, "a"), (20, "b")]
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, want))


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_duplicates(none).count() == 0
    assert without_exact_duplicates(none).count() == 0
    assert without_shared_passages(none).count() == 0


def removed_by_search(rows):
    first = {}
    for i, t in rows:
        for p in range(len(t) - 49):
            first[t[p : p + 50]] = min(i, first.get(t[p : p + 50], i))
    out = []
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_shared_passages_match_search_of_all_strings(spark):
    rng = random.Random(4)
    # Made-up texts over few letters, so that strings of near 50 characters repeat by chance and by copying.
    text = lambda n: "".join(rng.choice("ab é") for _ in range(n))
    passages = [text(n) for n in (49, 50, 51, 60, 200)]
    rows = [(i, text(rng.randrange(0, 150)) + rng.choice(passages) + text(rng.randrange(0, 80)) + rng.choice(passages)) for i in range(300)]
    rows += [(i, "zz" * 400) for i in range(300, 340)] + [(7, passages[4]), (7, passages[4]), (900, ""), (901, "short")]
    got = without_shared_passages(documents(spark, rows)).drop("kept_text").collect()
    assert sorted(map(tuple, got)) == removed_by_search([(i, t.encode()) for i, t in rows])


def test_null_rows_keep_their_passages_apart(spark):
    text = "p" * 80
    got = without_shared_passages(documents(spark, [(None, text), (None, text), (1, text), (2, None)]))
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (0, 0), (1, 80), (2, 0)]
