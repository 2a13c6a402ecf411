"""A bounded memory of what was worked out for recurring words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice
from typing import Any


class Remembered(dict):
    """Maps words to results; ``work`` gives those of new words, many at once.

    Once more than ``limit`` words are held, the half met last is forgotten: words that occur everywhere are met early.
    """

    def __init__(self, work: Callable[[list[str]], Iterable[Any]], limit: int) -> None:
        self.work, self.limit = work, limit

    def learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known."""
        if len(self) + len(words) > self.limit:
            kept = list(islice(self.items(), self.limit // 2))
            self.clear()
            self.update(kept)
        new = list(words - self.keys())
        self.update(zip(new, self.work(new), strict=True))
