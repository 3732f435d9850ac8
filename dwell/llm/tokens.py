"""Token ids of whole texts under byte-level BPE vocabularies."""

from __future__ import annotations

import functools
import json
import os
import struct

import numpy as np
import tiktoken

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file; texts without its special strings take a faster way."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        # Texts are merged by tiktoken, several times as fast over the same vocabulary.
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encoded(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return struct.pack(f"<{len(ids := self.words.encode_ordinary(text))}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without added tokens."""
        return [self._encoded(text) for text in texts]


@functools.lru_cache(maxsize=2)
def byte_level_tokenizer(path: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
