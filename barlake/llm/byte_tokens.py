"""Byte-level BPE token ids of whole texts, with the ids of recurring words remembered."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's pre-tokeniser splits a text; words carry the space before them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that no word follows; where one occurs, cutting at spaces could change how a text splits.
_TIED = re.compile(r" (?!\S)")
#: Words whose ids a process remembers; the memory is cleared when it is full.
REMEMBERED = 500_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, others from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Maps a word to its ids, as bytes; the word stands after a space."""

    def __init__(self, bpe: tiktoken.Encoding, dtype: np.dtype) -> None:
        self.bpe, self.dtype = bpe, dtype

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = np.array(self.bpe.encode(" " + word, allowed_special="all"), self.dtype).tobytes()
        return ids


class ByteTokenizer:
    """Gives the same ids as the tokenizer file it is made from, special tokens in a text included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.size = self.bpe.max_token_value + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.words = _Words(self.bpe, self.dtype)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        if _TIED.search(text) or any(t in text for t in self.special):
            return np.array(self.bpe.encode(text, allowed_special="all"), self.dtype)
        first, *words = text.split(" ")
        start = np.array(self.bpe.encode(first, allowed_special="all"), self.dtype).tobytes()
        return np.frombuffer(start + b"".join(map(self.words.__getitem__, words)), self.dtype)


class PlainByteTokenizer:
    """Token ids of texts in which the strings of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        own = ByteTokenizer(path)
        #: The bytes of each token, by id.
        self.texts = [own.bytes_of.get(i, b"") for i in range(own.size)]
        self.encode = own.bpe.encode_ordinary


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return ByteTokenizer(path)
