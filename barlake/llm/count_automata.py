"""Weighted acyclic automata that map phrases of up to three words to counts."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import zstandard

_ARRAYS = 9


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _narrow(values: np.ndarray) -> np.ndarray:
    top = int(values.max()) if len(values) else 0
    return values.astype(np.uint8 if top < 1 << 8 else np.uint16 if top < 1 << 16 else np.uint32 if top < 1 << 32 else np.uint64)


class CountAutomaton:
    """Reads a phrase word by word; the arc of its last word carries the phrase's count.

    Arcs are held by level, each sorted by the arc before it and the number of its word: ``one`` (word, count),
    ``two`` and ``three`` (arc before, word, count). An arc of count 0 only leads on to longer phrases.
    """

    def __init__(self, words: list[bytes], one: Sequence[np.ndarray], two: Sequence[np.ndarray], three: Sequence[np.ndarray]) -> None:
        self.words, self.one, self.two, self.three = words, one, two, three

    @classmethod
    def build(cls, words: list[bytes], singles: tuple, pairs: tuple, triples: tuple) -> CountAutomaton:
        """From phrases in any order, repeats included, as arrays: ``singles`` (word, count), ``pairs`` (word, word, count) and
        ``triples`` (position in ``pairs`` of the first two words, word, count)."""
        (a, b, n), (at, c, times) = pairs, triples
        key, n_two = _summed(a << 32 | b, n)
        starts = np.concatenate([singles[0], key >> 32])
        one = _summed(starts, np.concatenate([singles[1], np.zeros(len(key), np.int64)]))
        two = np.searchsorted(one[0], key >> 32), key & 0xFFFFFFFF, n_two
        three, n_three = _summed(np.searchsorted(key, (a << 32 | b)[at]) << 32 | c, times)
        return cls(words, one, two, (three >> 32, three & 0xFFFFFFFF, n_three))

    @classmethod
    def union(cls, automata: Iterable[CountAutomaton]) -> CountAutomaton:
        """One automaton for all phrases, with their counts summed."""
        numbers: dict[bytes, int] = {}
        singles, pairs, triples, before = [], [], [], 0
        for own in automata:
            new = np.fromiter((numbers.setdefault(w, len(numbers)) for w in own.words), np.int64, len(own.words))
            singles.append((new[own.one[0]], own.one[1]))
            pairs.append((new[own.one[0][own.two[0]]], new[own.two[1]], own.two[2]))
            triples.append((own.three[0] + before, new[own.three[1]], own.three[2]))
            before += len(own.two[0])
        together = [tuple(np.concatenate(x) for x in zip(*level, strict=True)) for level in (singles, pairs, triples)]
        return cls.build(list(numbers), *together)

    def prune(self, least: int) -> CountAutomaton:
        """Without phrases that occur less often than ``least``."""
        one, two, three = (level[-1] >= least for level in (self.one, self.two, self.three))
        pairs = self.one[0][self.two[0][two]], self.two[1][two], self.two[2][two]
        three &= two[self.three[0]]  # a phrase occurs no more often than its beginning
        place = np.cumsum(two) - 1
        triples = place[self.three[0][three]], self.three[1][three], self.three[2][three]
        singles = self.one[0][one], self.one[1][one]
        used = np.unique(np.concatenate([singles[0], *pairs[:2], triples[1]]))
        new = np.searchsorted(used, np.arange(len(self.words)))
        words = [self.words[i] for i in used.tolist()]
        return CountAutomaton.build(words, (new[singles[0]], singles[1]), (new[pairs[0]], new[pairs[1]], pairs[2]), (triples[0], new[triples[1]], triples[2]))

    def compose(self, phrases: list[list[bytes]]) -> np.ndarray:
        """The counts of phrases, read side by side one word further at a time; 0 where the automaton has no such path."""
        number = {w: i for i, w in enumerate(self.words)}
        state, count = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        for depth, level in enumerate(((np.zeros(len(self.one[0]), np.int64), *self.one), self.two, self.three)):
            going = np.array([i for i, p in enumerate(phrases) if len(p) > depth and state[i] >= 0], np.int64)
            word = np.array([number.get(phrases[i][depth], -1) for i in going.tolist()], np.int64)
            arcs = level[0] << 32 | level[1]
            wanted = np.where(word < 0, -1, state[going] << 32 | word)
            at = np.minimum(np.searchsorted(arcs, wanted), max(len(arcs) - 1, 0))
            found = arcs[at] == wanted if len(arcs) else np.zeros(len(going), bool)
            state[going] = np.where(found, at, -1)
            count[going] = np.where(found, level[2][at], 0) if len(arcs) else 0
        return count

    def phrases(self) -> tuple[list[tuple[bytes, ...]], list[int]]:
        """All phrases of two or three words, with their counts."""
        words, first = self.words, self.one[0][self.two[0]].tolist()
        pairs = [(words[a], words[b]) for a, b in zip(first, self.two[1].tolist(), strict=True)]
        triples = [(*pairs[p], words[c]) for p, c in zip(self.three[0].tolist(), self.three[1].tolist(), strict=True)]
        return pairs + triples, self.two[2].tolist() + self.three[2].tolist()

    def to_bytes(self) -> bytes:
        """Compact form, in which all pairs that one word alone follows, equally often, lead to one shared state."""
        arcs = np.bincount(self.three[0], minlength=len(self.two[0]))
        alone = arcs[self.three[0]] == 1
        shared, state = np.unique(self.three[1][alone] << 32 | self.three[2][alone], return_inverse=True)
        many = np.flatnonzero(arcs > 1)
        target = np.zeros(len(arcs), np.int64)  # state 0 has no arcs
        target[self.three[0][alone]] = state + 1
        target[many] = np.arange(len(many)) + len(shared) + 1
        sizes = np.concatenate([[0], np.ones(len(shared), np.int64), arcs[many]])
        label = np.concatenate([shared >> 32, self.three[1][~alone]])
        count = np.concatenate([shared & 0xFFFFFFFF, self.three[2][~alone]])
        children = np.bincount(self.two[0], minlength=len(self.one[0]))
        arrays = [_narrow(x) for x in (*self.one, children, *self.two[1:], target, sizes, label, count)]
        head = struct.pack("<q" + "qc" * _ARRAYS, len(self.words), *(x for a in arrays for x in (len(a), a.dtype.char.encode())))
        return zstandard.compress(b"".join([head, *(a.tobytes() for a in arrays), b" ".join(self.words)]), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        """The automaton that :meth:`to_bytes` wrote."""
        data = zstandard.decompress(data)
        form = "<q" + "qc" * _ARRAYS
        number, *head = struct.unpack_from(form, data)
        at, arrays = struct.calcsize(form), []
        for length, kind in zip(head[::2], head[1::2], strict=True):
            arrays.append(np.frombuffer(data, np.dtype(kind.decode()), length, at).astype(np.int64))
            at += arrays[-1].size * np.dtype(kind.decode()).itemsize
        first, n_first, children, second, n_second, target, sizes, label, count = arrays
        arcs = sizes[target]
        before = np.repeat(np.arange(len(target)), arcs)
        nth = np.arange(len(before)) - np.repeat(np.cumsum(arcs) - arcs, arcs)
        place = np.repeat((np.cumsum(sizes) - sizes)[target], arcs) + nth
        two = np.repeat(np.arange(len(first)), children), second, n_second
        return cls(data[at:].split(b" ") if number else [], (first, n_first), two, (before, label[place], count[place]))
