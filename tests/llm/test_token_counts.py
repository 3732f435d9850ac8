import os
import random

import pytest
import sentencepiece

from dwell.llm.token_counts import load_transducer, token_counts
from dwell.llm.tokens import tokenizer_file

PATH = tokenizer_file("piece_bpe_32k.model")


def texts():
    rng = random.Random(9)
    # Made-up strings: runs of spaces, the space mark itself, unknown characters and long words.
    parts = ["the", "tion", "ing", "un", "Über", "ß", "12", "...", "\n", "\t", "   ", "▁", "漢", "🙂", "<s>", "　", "é", "=", "----", "\x00"]
    out = ["", " ", "   ", " a", "a ", "a  b", "▁", "x" * 500, "a" * 999 + " " * 40, "\n\n"]
    return out + ["".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.randrange(1, 60))) for _ in range(1500)]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 65_536])
def test_counts_equal_the_library_for_any_chunk_size(size):
    library, own = sentencepiece.SentencePieceProcessor(model_file=PATH), load_transducer(PATH)
    for text in texts()[: 300 if size < 9 else None]:
        assert own.tokens(text, size) == len(library.encode(text)), (size, text)


def test_counts_of_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(None, None), (None, "▁ ok")], docs.schema))
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    want = sorted((len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect())
    got = token_counts(docs, PATH).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 4096) for r in got)
    assert token_counts(docs.limit(0), PATH).count() == 0
