"""Pack whole documents into as few token sequences as possible, by matching large ones and filling the gaps.

How well documents pack depends only on how many there are of each length, and a sequence allows few lengths. So
the packing is planned on those counts alone, which takes the same small time for any corpus:

1. Items above a third of a sequence fit at most twice. Each is matched, longest first, with the longest that
   fits beside it.
2. Shorter items fill, longest first, the tightest gap that holds them; new sequences open when no gap does.

The plan says which numbers of each length go where. Tasks number their own items of each length, and a table of
counts turns those into numbers over the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.byte_tokens import byte_tokenizer
from barlake.llm.rows import materialise

SEQUENCE_TOKENS = 1_024
#: The id that ends every document.
END_ID = 2


class Plan:
    """Where the items of each length go: runs of items, each spread evenly over a run of sequences."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.left = {size: n for size, n in sorted(counts.items()) if n}
        self.placed: dict[int, int] = dict.fromkeys(self.left, 0)
        self.gaps: list[tuple[int, int, int]] = []  # free tokens, first sequence, number of sequences alike
        #: Length, number of the run's first item, items for each sequence, first sequence, and offset of the first item there.
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._match_large()
        self._fill_gaps()

    def _open(self, number: int) -> int:
        first, self.sequences = self.sequences, self.sequences + number
        return first

    def _place(self, size: int, each: int, first: int, number: int, offset: int) -> None:
        """Put ``each`` items into every one of ``number`` sequences."""
        self.runs.append((size, self.placed[size], each, first, offset))
        self.placed[size] += each * number
        self.left[size] -= each * number

    def _match_large(self) -> None:
        large = [s for s in self.left if 3 * s > self.capacity]
        for size in reversed(large):
            while n := self.left[size]:
                partner = next((s for s in reversed(large) if s + size <= self.capacity and self.left[s] > (s == size)), None)
                number = n if partner is None else n // 2 if partner == size else min(n, self.left[partner])
                first = self._open(number)
                if partner == size:
                    self._place(size, 2, first, number, 0)
                else:
                    self._place(size, 1, first, number, 0)
                    if partner is not None:
                        self._place(partner, 1, first, number, size)
                self.gaps.append((self.capacity - size - (partner or 0), first, number))

    def _fill_gaps(self) -> None:
        """Best fit: as gaps only shrink, one that is too small for a length can wait for shorter ones."""
        for size in [s for s in reversed(self.left) if 3 * s <= self.capacity]:
            fitting = [g for g in self.gaps if g[0] >= size]
            waiting = [g for g in self.gaps if g[0] < size]
            fitting.sort(reverse=True)
            while n := self.left[size]:
                if not fitting:
                    each = self.capacity // size
                    number = max(1, n // each)
                    fitting.append((self.capacity, self._open(number), number))
                free, first, number = fitting.pop()
                each = min(free // size, n)
                filled = min(number, n // each)
                self._place(size, each, first, filled, self.capacity - free)
                waiting.append((free - each * size, first, filled))
                if filled < number:
                    fitting.append((free, first + filled, number - filled))
            self.gaps = [g for g in fitting + waiting if g[0]]

    def find(self, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of items, given by length and number within the length."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        # Runs of a length follow one another, so one sorted key finds an item's run.
        start = dict(zip(*np.unique(runs[:, 0], return_index=True), strict=True))
        at = np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            own = sizes == size
            begin = start[size]
            end = np.searchsorted(runs[:, 0], size, "right")
            at[own] = begin + np.searchsorted(runs[begin:end, 1], numbers[own], "right") - 1
        _, first_item, each, first, offset = runs[at].T
        nth = numbers - first_item
        return first + nth // each, offset + nth % each * sizes


_PIECE = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "part": pa.int64(), "nth": pa.int64()}


def _cutter(tokenizer: str, capacity: int, end_id: int):
    """Encodes documents, cuts those that are too long, and numbers the pieces of each length within the task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = byte_tokenizer(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, source = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(tokens.encode(text.as_py() or ""), tokens.dtype.type(end_id)).astype("<u4")
                start, stop = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()), part, seen[stop - start]))
                    seen[stop - start] += 1
                    source.append(row)
                    start, stop = stop, stop + capacity
            columns = zip(*rows, strict=True) if rows else [[]] * len(_PIECE)
            doc_ids = batch.column("doc_id").take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([doc_ids, *[pa.array(c, k) for c, k in zip(columns, _PIECE.values(), strict=True)]], ["doc_id", *_PIECE])

    return cut


def pack_whole_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens, cutting only those that are longer.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read. A document is its token
    ids and ``end_id``; NULL text counts as empty. A longer one is cut into full pieces after a first piece that
    takes the rest. Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in the document,
    ``ids_crc32`` of the ids as little-endian 32-bit numbers, ``sequence_id`` and ``offset`` in the sequence. Repeated rows
    are packed as documents of their own, and an empty table gives an empty result. The driver sees one count per
    length, ``capacity`` of them at most.
    """
    kind = dict(docs.dtypes)["doc_id"]
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part long, nth long"
    pieces = materialise(source.mapInArrow(_cutter(tokenizer, capacity, end_id), schema), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialise(parts.select("length", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-counts")
    plan = Plan({r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = plan.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(parts.drop("n"), ["length", "part"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
