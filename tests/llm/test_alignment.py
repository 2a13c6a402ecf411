"""Alignment of two tokenizers against a token-by-token comparison of byte ranges."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barlake.llm.alignment import Aligner, align, score_alignments

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
EDGES = [None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "x \ny", "x\n y", "x▁y", "<|endoftext|> <s> <0x41>", "é é 日本語 🎉🎉", "x" * 3000, " " * 90]


@pytest.fixture(scope="module")
def compare():
    a, b, own = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES), Aligner(BYTES, PIECES)
    a.encode_special_tokens = True

    def ranges(ids, texts):
        ends = np.cumsum([len(texts[i]) for i in ids]).tolist()
        return list(zip([0, *ends], ends, strict=False))

    def slow(text):
        """Tokens of each side, links by id pair, and the groups as text."""
        whole, ids_a, ids_b = f" {text}".encode(), a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        spelt = b"".join(own.a.texts[i] for i in ids_a) == whole == b"".join(own.text_b[i] for i in ids_b)
        if not text or not spelt:
            return 0, 0, Counter(), ""
        at_a, at_b = ranges(ids_a, own.a.texts), ranges(ids_b, own.text_b)
        links = Counter((ids_a[i], ids_b[j]) for i, x in enumerate(at_a) for j, y in enumerate(at_b) if x[0] < y[1] and y[0] < x[1])
        ends, groups, last = sorted({e for _, e in at_a} & {e for _, e in at_b}), [], 0
        for end in ends:
            sides = [",".join(str(i) for i, (_, e) in zip(ids, at, strict=True) if last < e <= end) for ids, at in ((ids_a, at_a), (ids_b, at_b))]
            groups.append("|".join(sides))
            last = end
        return len(ids_a), len(ids_b), links, ";".join(groups)

    return slow


def test_pieces_of_any_size_give_the_same_overlaps():
    draw = np.random.default_rng(1)
    for _ in range(200):
        last = int(draw.integers(1, 60))
        a, b = (np.unique(np.append(draw.integers(1, last + 1, draw.integers(0, 40)), last)) for _ in range(2))
        start = lambda ends: [0, *ends[:-1]]
        want = {(i, j) for i, x in enumerate(zip(start(a), a, strict=True)) for j, y in enumerate(zip(start(b), b, strict=True)) if x[0] < y[1] and y[0] < x[1]}
        for work in (1, 2, 7, 1000):
            left, right, last_a, last_b = align(a, b, work)
            assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == sorted(want)
            assert a[last_a].tolist() == b[last_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@pytest.mark.parametrize("sent", [0, 10**6])
def test_scores(spark, compare, sent):
    draw = random.Random(4)
    texts = EDGES + ["".join(draw.choice("ab \n\t.é▁1 ") for _ in range(draw.randint(0, 30))) for _ in range(200)]
    texts += [" ".join(draw.choice(["token", "Straße,", "naïve", "alignment", "1234"]) for _ in range(draw.randint(1, 20))) for _ in range(50)]
    slow = {i: compare(t) for i, t in enumerate(texts)}
    count = Counter(pair for _, _, links, _ in slow.values() for pair in links)
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, row int, pairs int")
    for r in score_alignments(docs, BYTES, PIECES, sent).collect():
        n_a, n_b, links, groups = slow.pop(r.doc_id)
        best = sum(n for pair, n in links.items() if count[pair] == highest[pair[0]])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == (n_a, n_b, groups.count("|") and len(groups.split(";")), digest)
        assert (r.n_links, r.n_best, r.count_sum) == (links.total(), best, sum(n * count[pair] for pair, n in links.items()))
    assert not slow
    assert score_alignments(docs.limit(0), BYTES, PIECES).count() == 0


def test_repeated_rows_count_as_documents(spark):
    docs = spark.createDataFrame([(1, "one two")] * 3, "doc_id long, text string")
    rows = score_alignments(docs, BYTES, PIECES).collect()
    assert len(rows) == 3 and all(r.count_sum == 3 * r.n_links for r in rows)
