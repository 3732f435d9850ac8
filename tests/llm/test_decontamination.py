import hashlib
import random
import re

from dwell.llm import decontamination
from dwell.llm.decontamination import benchmark_overlap, without_benchmark_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_search(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            for q in range(len(v) - n + 1) if n else ():
                for p in range(len(w) - n + 1):
                    if w[p : p + n] == v[q : q + n]:
                        hit.update(range(p, p + n))
                        found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out)


def test_overlap_matches_comparison_of_all_windows(spark):
    rng = random.Random(8)
    # Invented sentences over a small vocabulary, so that windows repeat inside and across texts.
    text = lambda n: " ".join(rng.choice(["The", "a", "ärger", "b2", "C"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 9, 10, 11, 25, 40, 40])] + [(99, None), (10, "une phrase, très courte")]
    items = [x for x in items if len(words(x[1])) != 1]
    docs = [(i, text(rng.randrange(0, 30)) + ". " + (rng.choice(items)[1] or "").upper() if i % 3 and rng.random() < 0.5 else text(30)) for i in range(60)]
    docs = docs + [(500, None), (501, ""), (502, "x " * 5_000 + items[4][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "7 AS n_hit", "'q' AS item_id")
    bench = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = benchmark_overlap(frame, bench)
    want = by_search(docs, items)
    assert sorted(tuple(r)[:6] for r in got.collect()) == want
    left = without_benchmark_passages(frame, bench)
    assert left.columns == frame.columns
    assert sorted(r.doc_id for r in left.collect()) == [r[0] for r in want if not r[5]]


def test_longest_match_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "x " + " ".join(f"w{i}" for i in range(5, 22)) + " y")], "doc_id long, text string")
    bench = spark.createDataFrame([(3, item)], "item_id long, text string")
    row = benchmark_overlap(docs, bench).first()
    assert (row.longest_match, row.n_hit, row["items"]) == (17, 17, ["3"])
    assert benchmark_overlap(docs, bench.limit(0)).first().n_hit == 0
    assert benchmark_overlap(docs.limit(0), bench).count() == 0


def longest_by_search(text, items):
    """Longest verbatim passages of ten words and more, or of a whole shorter item."""
    w, found = words(text), set()
    for _, item in items:
        v = words(item)
        for p in range(len(w)):
            for q in range(len(v)):
                n = 0
                while p + n < len(w) and q + n < len(v) and w[p + n] == v[q + n]:
                    n += 1
                if n >= min(10, len(v)):
                    found.add((p, n))
    return sorted((p, n) for p, n in found if not any((a, b) != (p, n) and a <= p and p + n <= a + b for a, b in found))


def test_longest_matches_and_their_places_equal_a_search(spark, monkeypatch):
    rng = random.Random(17)
    # Invented sentences; items share their beginnings, so that a window stands in several of them.
    text = lambda n: " ".join(rng.choice(["one", "Two", "three", "four"]) for _ in range(n))
    opening = text(14)
    items = [(i, f"{text(i)} {opening} {text(20)}") for i in range(12)] + [(50, text(6)), (51, opening), (52, "")]
    docs = [(i, f"{text(8)} {' '.join(rng.choice(items)[1].split()[rng.randrange(9):])} {text(5)}") for i in range(40)] + [(90, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.ITEM_BYTES, 700):  # in one block and in several
        monkeypatch.setattr(decontamination, "ITEM_BYTES", size)
        for row in benchmark_overlap(frame, bench).collect():
            own = words(dict(docs)[row.doc_id])
            want = longest_by_search(dict(docs)[row.doc_id], items)
            assert [(m.first_word, m.n_words) for m in row.matches] == want
            assert row.longest_match == max((n for _, n in want), default=0)
            for m in row.matches:
                there = words(dict(items)[int(m.item_id)])
                assert there[m.item_word : m.item_word + m.n_words] == own[m.first_word : m.first_word + m.n_words]
