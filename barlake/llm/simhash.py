"""SimHash near-duplicates: 64-bit fingerprints of word shingles, compared exactly tile by tile.

Distinct fingerprints are cut into tiles by how many bits are set in each third of the fingerprint. Two
fingerprints within a radius differ by no more than it in those counts, so tile pairs further apart are
skipped; the rest are compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import components
from barlake.llm.rows import keep_rows, materialise, text_hash

#: Fingerprints in one tile; a tile pair is compared in one step and takes a few MB.
TILE = 2_048
#: Shingle hashes turned into bits at once.
_BLOCK = 1 << 16

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; zero where it has no word."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles, n = iter([b" ".join(tokens)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)), len(tokens) - words + 1
    ones = np.zeros(64, np.int64)
    while len(hashes := np.fromiter(map(_hash, itertools.islice(shingles, _BLOCK)), np.uint64)):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (64 bits in a long) of every document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(of_batches, "doc_id long, text_hash long, fingerprint long")


def forest(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which lie within the radius, at most one per fingerprint.

    Each fingerprint takes the lowest label among its partners until no label changes; a link to the label's
    owner then stands for all of its links.
    """
    rows, columns = [], []
    for start in range(0, len(a), 256):
        near = np.bitwise_count(a[start : start + 256, None] ^ b[None, :]) <= radius
        i, j = np.nonzero(near)
        rows.append(i + start)
        columns.append(j)
    left, right = np.concatenate(rows), np.concatenate(columns)
    values, ends = np.unique(np.concatenate([a[left], b[right]]), return_inverse=True)
    left, right = ends[: len(left)], ends[len(left) :]
    label = np.arange(len(values))
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` differing bits.

    A tile travels as one row of at most ``TILE`` fingerprints, so no key gathers more than that. Each
    tile is sent towards the neighbouring bit counts on one side only, so that a pair meets once.
    """
    third = [F.bit_count(F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << bits) - 1)) for at, bits in ((0, 21), (21, 21), (42, 22))]
    code = sum((count * 32**i for i, count in enumerate(third)), F.lit(0)).cast("int")
    distinct = materialise(prints.select("fingerprint").distinct().withColumn("cell", code), "fingerprints")
    sizes = distinct.groupBy("cell").agg(F.ceil(F.count("*") / TILE * 1.5).cast("int").alias("tiles"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiles = distinct.join(sizes, "cell").groupBy("cell", part.alias("part")).agg(F.collect_list("fingerprint").alias("prints"))
    tiles = materialise(tiles, "fingerprint-tiles")
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=3) if sum(map(abs, s)) <= radius]
    offsets = [sum(x * 32**i for i, x in enumerate(s)) for s in steps]
    ahead = F.explode(F.array(*[F.lit(x) for x in sorted(offsets) if x >= 0]))
    left = tiles.select("cell", "part", "prints", ahead.alias("step")).select(F.expr("cell + step").alias("other"), "step", F.col("part").alias("p"), F.col("prints").alias("a"))
    right = tiles.select(F.col("cell").alias("other"), F.col("part").alias("q"), F.col("prints").alias("b"))
    pairs = left.join(right, "other").where("step > 0 or p <= q").select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                low, high = forest(*(np.asarray(x.values).view(np.uint64) for x in (a, b)), radius)
                if len(low):
                    yield pa.RecordBatch.from_arrays([pa.array(low.view(np.int64)), pa.array(high.view(np.int64))], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by ``radius`` bits or fewer.

    Returns one row per document: ``doc_id``, ``text_hash``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group. Texts with fewer than ``words`` words count as one
    shingle. A NULL or blank text has fingerprint zero and is linked like any other. NULL ids are passed
    over in choosing the smallest. An empty table gives an empty result.
    """
    prints = materialise(fingerprints(docs, words), "simhash")
    named = components(links(prints, radius))
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    lowest = lowest.join(named, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "lowest")
    lowest = materialise(lowest, "simhash-groups")
    group = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    group = materialise(lowest.join(group, "component").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(group, "fingerprint").select("doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id."""
    groups = near_groups(docs, words, radius)
    return keep_rows(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
