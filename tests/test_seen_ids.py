"""Ids kept as ranges: replays in any order, gaps, and the borders of blocks."""

import random

from barlake.sources.tables import read_version
from barlake.streaming import seen_ids

EDGE = 1 << seen_ids.BLOCK_BITS


def send(spark, path, ids):
    """Send one batch and return the ids that count as new."""
    rows = spark.createDataFrame([(i, (i,)) for i in ids], "id bigint, row struct<tick: bigint>")
    marked = seen_ids.mark(rows, path).checkpoint()
    new = sorted(r["tick"] for r in seen_ids.unseen(marked).collect())
    seen_ids.remember(marked, path)
    return new


def ranges(spark, path):
    blocks = read_version(spark, path, seen_ids.SEEN_SCHEMA, ["block"]).collect()
    return sorted((r["first"], r["last"]) for b in blocks for r in b["ranges"])


def test_gaps_close_and_blocks_end_ranges(spark, scratch):
    path = f"{scratch}/seen"
    assert send(spark, path, [5, 6, 8, EDGE - 1, EDGE, -1]) == [-1, 5, 6, 8, EDGE - 1, EDGE]
    assert ranges(spark, path) == [(-1, -1), (5, 6), (8, 8), (EDGE - 1, EDGE - 1), (EDGE, EDGE)]
    assert send(spark, path, [6, 7, 9, 5, EDGE]) == [7, 9]
    assert ranges(spark, path) == [(-1, -1), (5, 9), (EDGE - 1, EDGE - 1), (EDGE, EDGE)]


def test_every_id_counts_once_in_random_order(spark, scratch):
    path, seen, rng = f"{scratch}/seen", set(), random.Random(7)
    for _ in range(4):
        ids = rng.sample(range(EDGE - 300, EDGE + 300), 250)
        assert send(spark, path, ids) == sorted(set(ids) - seen)
        seen |= set(ids)
    held = [i for first, last in ranges(spark, path) for i in range(first, last + 1)]
    assert held == sorted(seen)
