import random
import re

from dwell.llm.components import components
from dwell.llm.near_duplicates import near_duplicate_groups, without_near_duplicates

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    w = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    n = min(5, len(w))
    return frozenset(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) if n else frozenset()


def by_comparison(docs):
    sets = {i: grams(t) for i, t in docs}
    distinct = {s for s in sets.values() if s}
    linked = {s: {t for t in distinct if t != s and len(s & t) >= 0.8 * len(s | t)} for s in distinct}
    group = {}
    for i in sorted(sets):
        if sets[i] and sets[i] not in group:
            queue = [sets[i]]
            while queue:
                s = queue.pop()
                if s not in group:
                    group[s] = i
                    queue.extend(linked[s])
    return {i: (group.get(s, i), len(linked.get(s, ()))) for i, s in sets.items()}


def corpus():
    rng = random.Random(12)
    # Invented texts: originals, chains of ever more edited copies, equal word sets and short rows.
    words = lambda n: [f"{rng.choice('bcdfgl')}{rng.choice('aeiouü')}{rng.choice('mnprst')}{rng.randrange(30)}" for _ in range(n)]
    docs = []
    for _ in range(25):
        text = words(rng.choice([4, 8, 60, 200]))
        for _ in range(rng.choice([1, 1, 2, 12])):
            docs.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = "edit" + str(rng.randrange(10**6))
    base = words(150)
    for _ in range(600):
        copy = list(base)
        for _ in range(rng.randrange(0, 5)):
            copy[rng.randrange(150)] = "x" + str(rng.randrange(10**6))
        docs.append("  ".join(copy).title())
    docs += ["", "", "one", "One.", "..."]
    rng.shuffle(docs)
    return list(enumerate(docs)) + [(9000, None)]


def test_groups_and_links_match_comparison_of_all_pairs(spark):
    docs = corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(6).selectExpr("*", "1 AS member", "'x' AS digest")
    rows = near_duplicate_groups(frame).collect()
    want = by_comparison(docs)
    assert len(rows) == len(docs)
    links = sum(n for _, n in want.values())
    assert sum(r.n_links for r in rows) >= 0.999 * links
    assert all(r.n_links <= want[r.doc_id][1] for r in rows)
    assert {r.doc_id: r.group_id for r in rows} == {i: g for i, (g, _) in want.items()}
    left = without_near_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({g for g, _ in want.values()})


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (3, text), (3, text), (3, "other words entirely here now"), (5, text + " end"), (None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.n_links, r.n_equal) for r in got) == [
        (0, 0, 0, 1), (0, 3, 1, 3), (3, 3, 0, 1), (3, 3, 1, 3), (3, 3, 1, 3), (5, 3, 1, 1),
    ]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    # Invented texts: near copies and other texts under one id and without an id.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text + " end"), (None, "only here without an id"), (3, text + " stop"), (3, text + " stop"), (3, "another text here"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS _id", "2 AS id", "3 AS n", "4 AS row")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    want = [(3, text + " stop"), (3, "another text here"), (None, "only here without an id"), (None, None), (None, None)]
    assert sorted(repr(tuple(r)[:2]) for r in left.collect()) == sorted(map(repr, want))


def test_components_of_paths_and_cycles(spark):
    path = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 55), (55, 60), (70, 70)]
    got = {r.node: r.root for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 55: 50, 60: 50}
