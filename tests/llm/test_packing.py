import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dwell.llm.packing import pack_documents, plan_windows
from dwell.llm.tokens import ByteLevelTokenizer, tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


def texts():
    rng = random.Random(3)
    # Made-up strings with every kind of white space, marks, scripts and special-token text.
    parts = ["the", "word's", "WORD", "über", "naïve", "12", "3.5", "!!", "漢字", "\n", "\t", "  ", "   ", "\x1c", " ", "　", "<|endoftext|>", "'re", "é", "\r\n", "🙂", "_", "²"]
    out = ["", " ", "  ", " a", "a ", "a  b", "\n", "x" * 3000]
    for _ in range(400):
        out.append("".join(rng.choice(parts) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randrange(1, 40))))
    return out


def test_ids_equal_those_of_whole_texts():
    own, library = ByteLevelTokenizer(PATH), Tokenizer.from_file(PATH)
    sample = texts()
    for text, ids in zip(sample, own.encode(sample)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("low,high", [(1, 1023), (1, 80), (600, 700), (512, 512)])
def test_plan_uses_every_piece_once_and_pads_little(low, high):
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(low, high + 1, 20_000), minlength=1025)
    plan = plan_windows(histogram)
    used = np.zeros(1025, np.int64)
    for lengths, times in plan.patterns:
        assert sum(lengths) <= 1024 and times > 0
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()
    if low == 1:
        windows = sum(times for _, times in plan.patterns)
        assert (histogram * np.arange(1025)).sum() / (windows * 1024) > 0.99


def test_packing_round_trip(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["alpha", "Beta", "gamma,", "δ"]) for _ in range(rng.choice([0, 3, 200, 900, 3000])))) for i in range(300)]
    rows += [(None, None), (7, "again"), (7, "again")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), PATH).collect()
    library = Tokenizer.from_file(PATH)
    pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got)
    want = []
    for _, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(s, len(ids[s : s + 1024]), zlib.crc32(ids[s : s + 1024].tobytes()), len(ids)) for s in range(0, len(ids), 1024)]
    assert pieces == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and sum(ends.values()) / (1024 * len(ends)) > 0.95
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
