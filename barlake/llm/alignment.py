"""Align the tokens of two tokenizers and count which of their ids cover the same text.

Both tokenizers cut the same bytes, so aligning them is merging two sorted lists of token ends. The merge path
divides that work: the first ``d`` ends of the merged list take some number from each side, which a binary search
along diagonal ``d`` finds without merging. Pieces of equal work are then merged on their own; each gives the
overlaps of its tokens and the ends that both sides share, and groups that span pieces are stitched from those ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.byte_tokens import PlainByteTokenizer
from barlake.llm.remembered import Remembered
from barlake.llm.rows import materialise

#: Token ends merged as one piece.
WORK = 1 << 16
#: Chunks of text whose alignment a process remembers, and characters of text aligned together.
REMEMBERED, TOGETHER = 400_000, 4_000_000
#: Id pairs whose counts are sent to every executor (some 100 MB); more of them are joined by shuffling.
SENT_PAIRS = 3_000_000
#: Tokens of both kinds end before a space that follows a word, so texts are aligned chunk by chunk.
_CHUNK = re.compile(r"(?<=\S) (?!\Z)")
#: Spaces that are no such place; where one occurs, splitting at all spaces would be wrong.
_TIED = re.compile(r"\s | \Z")


def split_points(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` lie before each cut of their merged list into pieces of ``work`` ends.

    Of equal ends, that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)
        first[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonal - low


def merge_piece(a: np.ndarray, b: np.ndarray, start: tuple[int, int], stop: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of one piece of the merge (one array for each side), and its ends of ``b`` that ``a`` has too.

    Every end closes one overlap. An end on both sides closes only one, counted for ``a``; where a cut falls between
    the two, the piece looks at the last end before it.
    """
    own_a, own_b = a[start[0] : stop[0]], b[start[1] : stop[1]]
    under = start[1] + np.searchsorted(own_b, own_a, "left")
    passed = start[0] + np.searchsorted(own_a, own_b, "right")
    shared = (passed > 0) & (a[np.maximum(passed, 1) - 1] == own_b) if len(a) else np.zeros(len(own_b), bool)
    at = np.arange(start[1], stop[1])
    return np.concatenate([np.arange(start[0], stop[0]), passed[~shared]]), np.concatenate([under, at[~shared]]), at[shared]


def align(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps between the tokens that end at ``a`` and ``b`` (token numbers), and the last token of each group on both sides.

    Both lists rise strictly and have the same last end.
    """
    i, j = split_points(a, b, work)
    points = list(zip(i.tolist(), j.tolist(), strict=True))
    pieces = [merge_piece(a, b, start, stop) for start, stop in zip(points[:-1], points[1:], strict=True)] or [(np.zeros(0, np.int64),) * 3]
    left, right, last_b = (np.concatenate(x) for x in zip(*pieces, strict=True))
    return left, right, np.searchsorted(a, b[last_b]), last_b


class Aligner:
    """Aligns texts between a byte-level tokenizer file and a piece model, with the alignment of chunks remembered."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a = PlainByteTokenizer(byte_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces of the model span words")
        self.text_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_b = len(pieces)
        self.length_a = np.array([len(t) for t in self.a.texts])
        self.length_b = np.array([len(t) for t in self.text_b])
        #: How an id is written within a group and at the end of its side.
        self.names = [f"{i}{c}" for i in range(len(self.a.texts)) for c in ",|"] + [f"{i}{c}" for i in range(self.size_b) for c in ",;"]
        self.name_lengths = np.array([len(n) for n in self.names])
        self.chunks = Remembered(self._align_chunks, REMEMBERED)

    def _align_chunks(self, chunks: list[str]) -> list[tuple[int, int, bytes, str] | None]:
        """For each chunk, which stands after a space: tokens of each side, id pairs of its overlaps, and its groups as text.

        None where the tokens do not spell the chunk. Chunks that end in a word are merged as one text.
        """
        whole = [k for k, c in enumerate(chunks) if c and not c[-1].isspace()]
        found = dict(zip(whole, self._align_together([chunks[k] for k in whole]), strict=True))
        return [found[k] if k in found else self._align_together([c])[0] for k, c in enumerate(chunks)]

    def _align_together(self, chunks: list[str]) -> list[tuple[int, int, bytes, str] | None]:
        if not chunks:
            return []
        lines = [" ".join(chunks[k : k + 256]) for k in range(0, len(chunks), 256)]  # the piece model is slow on long texts
        ids_b = np.fromiter(chain.from_iterable(self.b.encode(lines, num_threads=1)), np.int64)
        text = f" {' '.join(lines)}"
        ids_a, spelt = np.array(self.a.encode(text), np.int64), text.encode()
        if b"".join(map(self.a.texts.__getitem__, ids_a.tolist())) != spelt or b"".join(map(self.text_b.__getitem__, ids_b.tolist())) != spelt:
            half = len(chunks) // 2
            return self._align_together(chunks[:half]) + self._align_together(chunks[half:]) if half else [None]
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        left, right, last_a, last_b = align(ends_a, ends_b)
        # Every chunk ends where a token of each side does.
        stops = np.cumsum([len(c.encode()) + 1 for c in chunks])
        stop_a, stop_b = np.searchsorted(ends_a, stops) + 1, np.searchsorted(ends_b, stops) + 1
        order = np.argsort(left, kind="stable")
        pairs = (ids_a[left] * self.size_b + ids_b[right])[order].tobytes()
        written, length = self._write_groups(ids_a, ids_b, last_a, last_b)
        bounds = [np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0), np.searchsorted(left[order], stop_a) * 8, length[np.searchsorted(last_a, stop_a - 1)]]
        out, pair, place = [], 0, 0
        for n_a, n_b, next_pair, next_place in zip(*(x.tolist() for x in bounds), strict=True):
            out.append((n_a, n_b, pairs[pair:next_pair], written[place : next_place - 1]))
            pair, place = next_pair, next_place
        return out

    def _write_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as text, each followed by a semicolon, and where in the text each one ends."""
        closes_a, closes_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        closes_a[last_a], closes_b[last_b] = 1, 1
        names = np.concatenate([2 * ids_a + closes_a, 2 * (ids_b + len(self.a.texts)) + closes_b])
        group = np.concatenate([2 * np.cumsum(closes_a) - 2 * closes_a, 2 * np.cumsum(closes_b) - 2 * closes_b + 1])
        names = names[np.argsort(group, kind="stable")]
        ends = np.cumsum(self.name_lengths[names])
        return "".join(map(self.names.__getitem__, names.tolist())), ends[last_a + last_b + 1]

    def align_texts(self, texts: list[str]) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray, str]]:
        """For each text: tokens of each side, groups, distinct id pairs that overlap, how often each does, and a digest of the groups."""
        split = [_CHUNK.split(t) if t[:1] == " " or _TIED.search(t) else t.split(" ") for t in texts]
        self.chunks.learn(set().union(*split))
        for text, chunks in zip(texts, split, strict=True):
            found = list(map(self.chunks.__getitem__, chunks)) if text else [None]
            if None in found:
                yield 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64), ""
                continue
            n_a, n_b, pairs, groups = zip(*found, strict=True)
            links = np.sort(np.frombuffer(b"".join(pairs), np.int64))
            first = np.flatnonzero(np.diff(links, prepend=-1))
            distinct, times = links[first], np.diff(first, append=len(links))
            # Every end closes one overlap, and one that both sides share closes a group.
            n_a, n_b = sum(n_a), sum(n_b)
            yield n_a, n_b, n_a + n_b - len(links), distinct, times, hashlib.sha256(";".join(groups).encode()).hexdigest()


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two tokenizer files, loaded once per process."""
    return Aligner(byte_file, piece_file)


_ALIGNED = {"row": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align every text: ``doc_id``, a number for the ``row``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, ``pairs`` and ``times``.

    ``pairs`` holds each pair of ids whose tokens overlap, as A id times the size of B's vocabulary plus B id, and
    ``times`` how often it does. A text that is NULL, empty or not spelt by its tokens has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = aligner(byte_file, piece_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            first = 0
            while first < len(texts):
                size, stop = 0, first
                while stop < len(texts) and size < TOGETHER:
                    size += len(texts[stop])
                    stop += 1
                rows = [(row + k, n_a, n_b, n, sha, pairs, times) for k, (n_a, n_b, n, pairs, times, sha) in enumerate(own.align_texts(texts[first:stop]))]
                row += len(rows)
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _ALIGNED.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(rows)), *columns], ["doc_id", *_ALIGNED])
                first = stop

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, row long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many documents hold each id pair: ``pair``, ``count``, and whether that is the highest count of its A id (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = materialise(counts, "pair-counts").withColumn("a", F.expr(f"pair div {size_b}"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_alignments(docs: DataFrame, byte_file: str, piece_file: str, sent: int = SENT_PAIRS) -> DataFrame:
    """How each document's tokens align between two tokenizers, and how usual its id pairs are in the whole corpus.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between ends that both share), ``n_links``
    (overlapping token pairs), ``n_best`` (links whose id pair is, or ties with, the most usual one of its A id),
    ``count_sum`` (over links, the documents that hold their id pair) and ``groups_sha256``. Texts that are NULL, empty
    or not spelt by their tokens give zeros and an empty digest. Repeated rows count as documents of their own.
    The vocabularies bound the number of id pairs; up to ``sent`` of them are broadcast, more are joined by shuffling.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    aligned = materialise(align_documents(docs, byte_file, piece_file), "alignments")
    counts = materialise(pair_counts(aligned, size_b), "pair-scores")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    known = F.broadcast(counts) if counts.count() <= sent else counts
    scored = links.join(known, F.col("pairs") == F.col("pair")).groupBy("row")
    scored = scored.agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    whole = aligned.drop("pairs", "times").join(scored, "row", "left")
    counted = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return whole.select("doc_id", "n_a", "n_b", "n_groups", *counted, "groups_sha256")
