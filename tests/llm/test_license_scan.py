import os
import re

from dwell.llm.license_scan import NOTICES, license_labels

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def by_search(text):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_base_phrases_match_word_search(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path).select("doc_id", "text")
    odd = ["", None, "MIT\nLicense mit-license, CC BY cc cc by by", "gnu general public", "License", "general public license gnu general public license", "Über MIT License é"]
    docs = docs.unionByName(spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate([*odd, odd[2], odd[2]])], docs.schema))
    got = license_labels(docs.withColumn("label", docs.doc_id)).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((key(tuple(r)[1:6]) for r in got), key=str) == sorted((key(by_search(r.text)) for r in docs.collect()), key=str)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)


def test_notices_with_changed_words_are_found(spark):
    rows = []
    for i, (text, label) in enumerate(NOTICES.items()):
        words = text.split()
        if len(words) > 5:
            words[len(words) // 2 : len(words) // 2 + 1] = ["some", "inserted"]
        rows.append((i, "unrelated words of the text " + " ".join(words) + " and others", label))
    rows.append((99, "in the software of the license to any person and the terms", ""))
    docs = spark.createDataFrame(rows, "doc_id long, text string, want string")
    want = {r[0]: r[2] for r in rows}
    for r in license_labels(docs).collect():
        assert want[r.doc_id] in r.labels.split(","), r
    assert license_labels(docs.limit(0)).count() == 0
