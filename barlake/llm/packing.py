"""Pack documents into fixed-length token sequences along a space-filling curve.

A document's hashed token counts are projected to a few dimensions, and its place on the Hilbert curve
through them is its sort key. Documents next to each other on the curve are alike, so sequences cut from
the sorted stream hold related documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.byte_tokens import byte_tokenizer
from barlake.llm.rows import materialise

SEQUENCE_TOKENS = 2_048
#: The id that ends every document.
END_ID = 1
#: Buckets that token counts are hashed to, dimensions they are projected to, and bits kept of each.
HASHED, DIMENSIONS, BITS = 1_024, 3, 12

_PIECE = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows), each coordinate below ``2 ** bits``.

    Works from the highest bit down: each step undoes the turn and flip of the cell just entered, which
    leaves the Gray code of the place; the last loop decodes it.
    """
    x = [c.astype(np.int64) for c in points.T]
    bit = 1 << (bits - 1)
    while bit > 1:
        mask = bit - 1
        for i in range(len(x)):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & mask)
            x[0] = np.where(inside, x[0] ^ mask, x[0]) ^ swap
            if i:
                x[i] = x[i] ^ swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            key = (key << 1) | (((c ^ flip) >> b) & 1)
    return key


def _encoder(tokenizer: str):
    """Encodes texts and places them on the curve."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokenizer(tokenizer)
        draw = np.random.default_rng(0)
        bucket = draw.integers(0, HASHED, tokens.size)
        directions = draw.standard_normal((HASHED, DIMENSIONS))
        for batch in batches:
            ids, points = [], np.zeros((batch.num_rows, DIMENSIONS))
            for row, text in enumerate(batch.column("text")):
                own = np.append(tokens.encode(text.as_py() or ""), tokens.dtype.type(END_ID))
                counts = np.bincount(bucket[own], minlength=HASHED)
                points[row] = counts @ directions / np.linalg.norm(counts)
                ids.append(own.tobytes())
            cells = ((1 << BITS) / (1 + np.exp(-1.7 * points))).astype(np.int64).clip(0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(hilbert_keys(cells, BITS)), pa.array(ids, pa.binary())], ["doc_id", "place", "ids"])

    return encode


def _packer(tokenizer: str, capacity: int):
    """Cuts a task's stream of documents into sequences; the last one into full powers of two, so none is padded."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = byte_tokenizer(tokenizer).dtype
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # pieces of the open sequence: document, start, ids, tokens of the document
        held, rows = 0, []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, n in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), n, sequence, offset))
                offset += len(ids)
            sequence += 1

        def ready() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(_PIECE)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _PIECE.values(), strict=True)], list(_PIECE))

        for batch in batches:
            for doc_id, stored in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids, start = np.frombuffer(stored.as_buffer(), dtype), 0
                while start < len(ids):
                    part = ids[start : start + capacity - held]
                    waiting.append((doc_id, start, part, len(ids)))
                    held += len(part)
                    start += len(part)
                    if held == capacity:
                        close(waiting)
                        waiting, held = [], 0
            yield ready()
            rows = []
        while held:
            room, pieces = 1 << (held.bit_length() - 1), []
            held -= room
            while room:
                doc_id, start, ids, n = waiting.pop(0)
                pieces.append((doc_id, start, ids[:room], n))
                if len(ids) > room:
                    waiting.insert(0, (doc_id, start + room, ids[room:], n))
                room -= len(pieces[-1][2])
            close(pieces)
        yield ready()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, without padding.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read. A document is
    its token ids and a closing id; NULL text counts as empty. Returns one row per piece of a document:
    ``doc_id``, ``start`` and ``length`` in the document, ``ids_crc32`` of the ids as little-endian 32-bit
    numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Documents that share a place on the
    curve are spread by a hash of their id, so many copies of one text do not meet in one task. An empty
    table gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    placed = materialise(source.mapInArrow(_encoder(tokenizer), "doc_id long, place long, ids binary"), "token-ids")
    order = ["place", F.xxhash64("doc_id"), "doc_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_packer(tokenizer, capacity), PIECES)
