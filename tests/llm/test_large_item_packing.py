"""Packing of whole documents: every token once, no overfull sequence, and close to the fewest sequences possible."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from barlake.llm.large_item_packing import Plan, pack_whole_documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences(counts, capacity):
    """The plan's sequences as lists of (offset, length), checked to be free of gaps and overlaps."""
    plan, held = Plan(counts, capacity), defaultdict(list)
    for size, n in counts.items():
        for sequence, offset in zip(*plan.find(np.full(n, size), np.arange(n)), strict=True):
            held[int(sequence)].append((int(offset), size))
    for items in held.values():
        at = 0
        for offset, size in sorted(items):
            assert offset == at
            at += size
        assert at <= capacity
    assert len(held) == plan.sequences
    return held


def test_plans_are_sound():
    draw = random.Random(2)
    for _ in range(200):
        capacity = draw.choice([3, 10, 31, 100])
        sizes = draw.sample(range(1, capacity + 1), draw.randint(1, capacity))
        sequences({s: draw.choice([1, 2, 3, 40]) for s in sizes}, capacity)
    assert Plan({}, 10).sequences == 0


def test_large_items_are_matched_and_gaps_filled():
    assert len(sequences({60: 10, 40: 10}, 100)) == 10
    assert len(sequences({70: 10, 50: 4, 30: 10}, 100)) == 12
    assert len(sequences({40: 5}, 100)) == 3
    many = {s: 100_000 // s for s in range(1, 1025)}
    assert Plan(many, 1024).sequences <= 1.001 * sum(s * n for s, n in many.items()) / 1024


def test_documents_are_packed_whole(spark):
    draw = random.Random(7)
    say = lambda n: " ".join(draw.choice(["pack", "these", "Straße", "tokens", "1234"]) for _ in range(n))
    texts = [None, "", " ", "a <|endoftext|> b", "x" * 500] + [say(draw.randint(1, 60)) for _ in range(80)] + ["same text"] * 30 + [say(300)]
    docs = spark.createDataFrame([(i, t, 0, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int, part int, nth int").repartition(5)
    tokens, pieces, held = Tokenizer.from_file(BYTES), defaultdict(list), defaultdict(list)
    for r in pack_whole_documents(docs, BYTES, capacity=64).collect():
        pieces[r.doc_id].append(r)
        held[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = sorted(pieces.pop(i), key=lambda r: r.piece), 0
        for k, r in enumerate(own):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at : at + r.length].tobytes())) and (k == 0 or r.length == 64)
            at += r.length
        assert at == len(ids) and len(own) == -(-len(ids) // 64)
        total += at
    assert not pieces
    for items in held.values():
        items.sort()
        assert [o for o, _ in items] == [0, *np.cumsum([n for _, n in items])[:-1]] and sum(n for _, n in items) <= 64
    assert len(held) <= 1.05 * total / 64 + 1
    assert pack_whole_documents(docs.limit(0), BYTES).count() == 0
