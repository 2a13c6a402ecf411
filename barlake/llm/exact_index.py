"""Exact deduplication over an extendible-hash index kept in shared files.

The hash of a text names its bucket through a directory. A bucket that would hold more texts than its
capacity is split by the next bit of the hash, and the directory doubles when a split needs one more bit.
Each bucket has one owner task, which chains texts of equal hash, compares their bytes, and writes one
index entry per distinct text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.rows import keep_rows, materialise, text_hash

#: Distinct texts that a bucket holds before it is split.
BUCKET_CAPACITY = 2_048
#: Bits of the largest directory: 65,536 entries. Buckets beyond it grow, and their owners still stream them.
MAX_DEPTH = 16
#: Texts whose bytes a task remembers to have sent; the memory is cleared when it is full.
REMEMBERED = 200_000


def normalised(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text with A-Z lower-cased; NULL counts as empty."""
    return pc.ascii_lower(texts.cast(pa.large_string())).fill_null("").cast(pa.large_binary()).to_pylist()


def larger(a: int | None, b: int | None) -> int | None:
    """The larger id; NULL ranks lowest."""
    return b if a is None else a if b is None else max(a, b)


def directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket number for each hash prefix, from the number of texts under each of the longest prefixes.

    Starts with one bucket and splits every overfull one; the result has a power of two of entries.
    """
    deepest = len(counts).bit_length() - 1
    sums = np.concatenate([[0], np.cumsum(counts)])
    leaves, todo, depth = [], [(0, 0)], 0
    while todo:
        prefix, bits = todo.pop()
        width = deepest - bits
        held = sums[(prefix + 1) << width] - sums[prefix << width]
        if held > capacity and bits < deepest:
            todo += [(2 * prefix + 1, bits + 1), (2 * prefix, bits + 1)]
            continue
        depth = max(depth, bits)
        leaves.append((prefix, bits))
    out = np.empty(1 << depth, np.int32)
    for number, (prefix, bits) in enumerate(leaves):
        out[prefix << (depth - bits) : (prefix + 1) << (depth - bits)] = number
    return out


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = normalised(batch.column("text"))
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64).view(np.int64)
        shas = [hashlib.sha256(t).digest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(hashes), pa.array(shas, pa.binary())], ["doc_id", "text_hash", "hash", "sha"])


def _sender(buckets: np.ndarray):
    """Sends each distinct text of a batch to its bucket, with its bytes where the task has not sent them yet."""
    shift = np.uint64(64 - (len(buckets).bit_length() - 1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for batch in batches:
            found: dict[bytes, list] = {}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), normalised(batch.column("text")), strict=True):
                sha = hashlib.sha256(text).digest()
                if (entry := found.get(sha)) is None:
                    found[sha] = [text, doc_id, 1]
                else:
                    entry[1] = larger(entry[1], doc_id)
                    entry[2] += 1
            rows = []
            for sha, (text, doc_id, copies) in found.items():
                h = xxhash.xxh3_64_intdigest(text)
                bucket = int(buckets[h >> int(shift)]) if len(buckets) > 1 else 0
                rows.append((bucket, h - (1 << 64) if h >> 63 else h, sha, None if sha in sent else text, doc_id, copies))
                sent.add(sha)
            if len(sent) > REMEMBERED:
                sent.clear()
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "hash", "sha", "body", "keep_id", "group_size"])

    return send


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of an owner's buckets, whose rows come sorted by hash, those with bytes first."""
    kinds = {"bucket": pa.int32(), "hash": pa.int64(), "sha": pa.binary(), "position": pa.int32(), "keep_id": pa.int64(), "group_size": pa.int64()}
    last, chain, done = None, [], []

    def close() -> None:
        done.extend((*last, sha, i, keep, n) for i, (_, sha, keep, n) in enumerate(chain))

    def ready() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    for batch in batches:
        for bucket, h, sha, body, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if last != (bucket, h):
                close() if chain else None
                last, chain = (bucket, h), []
            same = next((x for x in chain if (x[0] == body if body is not None else x[1] == sha)), None)
            if same is None:
                chain.append([body, sha, doc_id, copies])
            else:
                same[2] = larger(same[2], doc_id)
                same[3] += copies
        yield ready()
        done = []
    close() if chain else None
    yield ready()


def exact_groups(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept``, ``text_sha256`` and ``text_hash`` (of the text as it is). A NULL text counts as empty. Rows that repeat both id and text are all
    marked alike. Ids that are NULL rank below all others. An empty table gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    digests = materialise(source.withColumn("text_hash", text_hash()).mapInArrow(_digests, "doc_id long, text_hash long, hash long, sha binary"), "text-digests")
    prefix = F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int").alias("prefix")
    counts = np.zeros(1 << MAX_DEPTH, np.int64)
    for p, n in digests.select("hash").distinct().groupBy(prefix).count().collect():  # 65,536 rows at most
        counts[p] = n
    buckets = directory(counts, capacity)
    sent = source.mapInArrow(_sender(buckets), "bucket int, hash long, sha binary, body binary, keep_id long, group_size long")
    owned = sent.repartition("bucket").sortWithinPartitions("bucket", "hash", F.col("body").isNull())
    index = materialise(owned.mapInArrow(_own, "bucket int, hash long, sha binary, position int, keep_id long, group_size long"), "text-index")
    return digests.join(index.drop("bucket", "position"), ["hash", "sha"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the largest id."""
    return keep_rows(docs, exact_groups(docs, capacity).where("kept"))
