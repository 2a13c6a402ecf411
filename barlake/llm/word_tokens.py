"""BPE encoding of whole texts by a walk over the trie of their distinct words, and decoding."""

from __future__ import annotations

import gc
import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.remembered import Remembered

#: How the vocabulary's pre-tokeniser finds words; all else is dropped.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: White space in the sense of Unicode, which leaves out four control characters that ``str.split`` takes for it.
_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
_CONTROLS = re.compile("[\x1c-\x1f]")
#: Words and blank-separated chunks whose ids a process remembers; a full memory forgets the later half.
REMEMBERED = 600_000
END = "</w>"


class WordTokenizer:
    """Gives the same ids as the tokenizer file it is made from, special tokens in a text included.

    The state of a trie node is the last token of its prefix's encoding. A token ends the encoding of a
    prefix if the prefix ends in it and the pair of it and the token before stays unmerged; exactly one
    token does. So each node takes its state from the nodes above, and shared prefixes are encoded once.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.vocab: dict[str, int] = stored["model"]["vocab"]
        names = {i: t for t, i in (self.vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.decimals = [str(i) for i in range(len(self.names))]
        self.length = [len(t.removesuffix(END)) for t in self.names]
        #: All beginnings of tokens, and a node for each one met: the node after every next letter, its own text (under
        #: None), and the tokens that its text ends in, longest first (under "").
        self.beginnings = {token[:k] for token in self.vocab for k in range(self.length[self.vocab[token]] + 1)} | self.vocab.keys()
        self.root: dict = {None: "", "": ()}
        self.nodes = {"": self.root}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.vocab[left], self.vocab[right]
            self.rank[pair] = rank
            self.parts.setdefault(self.vocab[left + right], (*pair, rank))
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[tuple[int, int], bool] = {}
        self.words = Remembered(lambda words: map(self.encode_words(words).__getitem__, words), REMEMBERED)
        self.chunks = Remembered(self._encode_chunks, REMEMBERED)
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one end of a token while it is merged, each with the rank of the merge that ends it."""
        if (known := self.edges[side].get(token)) is None:
            known = [(token, float("inf"))]
            while (made := self.parts.get(known[-1][0])) is not None:
                known.append((made[side], made[2]))
            known = self.edges[side][token] = known[::-1]
        return known

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens next to each other are never merged across their border."""
        if (known := self.apart.get((left, right))) is not None:
            return known
        a, b, i, j, apart = self._edge(left, 1), self._edge(right, 0), 0, 0, True
        while True:
            (x, until_x), (y, until_y) = a[i], b[j]
            merged = self.rank.get((x, y))
            # Merges happen by rank; of equal ones the leftmost comes first.
            if merged is not None and merged < until_x and merged <= until_y:
                apart = False
                break
            if until_x == until_y == float("inf"):
                break
            if until_x <= until_y:
                i += 1
            if until_y <= until_x:
                j += 1
        if len(self.apart) >= 4 * REMEMBERED:
            self.apart.clear()
        self.apart[left, right] = apart
        return apart

    def _follow(self, node: dict, letter: str) -> dict:
        """The node of the longest ending of a node's text and a letter that begins a token."""
        text = node[None] + letter
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.nodes:
            self.nodes[text] = {None: text, "": tuple(self.vocab[text[i:]] for i in range(len(text)) if text[i:] in self.vocab)}
        node[letter] = self.nodes[text]
        return node[letter]

    def _last(self, ending: tuple[int, ...], size: int, states: list[int]) -> int:
        """The last token of the encoding of a prefix that ends in the tokens ``ending``, from the states of the shorter ones; only one fits."""
        for token in ending:  # most often it is the first
            start = size - self.length[token]
            if start:
                apart = self.apart.get((states[start], token))
                if self.stays_apart(states[start], token) if apart is None else apart:
                    return token
            elif size == 1 or self._whole(token):
                return token
        raise ValueError("no token ends a prefix")

    def _whole(self, token: int) -> bool:
        """Whether a token's own text encodes to it, which holds if its two parts would not stay apart."""
        made = self.parts.get(token)
        return made is None or not self.stays_apart(made[0], made[1])

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, as bytes. Sorted words are the trie in depth-first order; the list of states is its path."""
        out, path, states, nodes = {}, "", [-1], [self.root]
        # Printable letters of one byte stand for themselves.
        spelt = ((w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters), w) for w in words)
        for symbols, word in sorted(spelt):
            size = len(symbols)
            shared = min(size, len(states)) - 1
            while path[:shared] != symbols[:shared]:
                shared -= 1
            del states[shared + 1 :], nodes[shared + 1 :]
            node = nodes[-1]
            for k in range(shared + 1, size):
                node = node.get(symbols[k - 1]) or self._follow(node, symbols[k - 1])
                nodes.append(node)
                states.append(self._last(node[""], k, states))
            node = node.get(symbols[-1]) or self._follow(node, symbols[-1])
            node = node.get(END) or self._follow(node, END)
            path = symbols
            ids, at, token = [], size, self._last(node[""], size, states)
            while True:
                ids.append(token)
                at -= self.length[token]
                if not at:
                    break
                token = states[at]
            out[word] = array("I", ids[::-1]).tobytes()
        return out

    def _pieces(self, chunk: str) -> list[str | int]:
        if chunk.isascii():
            # Most chunks are one word, or one and a mark.
            if chunk.isalpha():
                return [chunk.lower()]
            if chunk[:-1].isalpha() and not chunk[-1].isalnum() and chunk[-1].isprintable():
                return [chunk[:-1].lower(), chunk[-1]]
        parts = self.split.split(chunk) if self.split and "<" in chunk else [chunk]
        out: list[str | int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += _WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = list(map(self._pieces, chunks))
        self.words.learn({p for found in pieces for p in found if isinstance(p, str)})
        known = self.words
        return [
            known[found[0]] if len(found) == 1 and isinstance(found[0], str) else b"".join([known[p] if isinstance(p, str) else np.uint32(p).tobytes() for p in found])
            for found in pieces
        ]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts."""
        split = [_SPACE.split(t) if _CONTROLS.search(t) else t.split() for t in texts]
        known = [list(map(self.chunks.get, words)) for words in split]
        self.chunks.learn({w for words, found in zip(split, known, strict=True) for w, ids in zip(words, found, strict=True) if ids is None})
        return [
            np.frombuffer(b"".join([self.chunks[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]), np.uint32)
            for words, found in zip(split, known, strict=True)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids: the file names no decoder, so tokens are joined by spaces as they are."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per process."""
    tokens = WordTokenizer(path)
    gc.freeze()  # its tables live as long as the process, so the collector need not walk them again and again
    return tokens


#: Characters of text encoded together.
_TOGETHER = 4_000_000


def _coded(texts: pa.Array, tokens: WordTokenizer) -> Iterator[tuple[str, np.ndarray]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= _TOGETHER:
            yield from zip(held, tokens.encode_batch(held), strict=True)
            held, size = [], 0
    yield from zip(held, tokens.encode_batch(held), strict=True)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text; NULL counts as empty and has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.astype(np.int32) for _, x in _coded(batch.column("text"), word_tokenizer(tokenizer))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def digest_round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text, decode its ids, and return digests of both: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    ``ids_sha256`` covers the decimal ids joined by spaces. NULL text counts as empty, which has no ids
    and decodes to the empty text. Ids and texts stay in the task that makes them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for _, ids in _coded(batch.column("text"), tokens):
                listed = " ".join(map(tokens.decimals.__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(tokens.decode(ids).encode()).hexdigest()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 3, (pa.int64(), pa.string(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(digest, schema)
