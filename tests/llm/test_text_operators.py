"""The text operators against brute force, round trips and held-out rows, on small made-up documents."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from barlake.llm import exact_index, language, packing, repeats, simhash, term_fingerprints, token_files, toxicity, url_verdicts
from barlake.llm.byte_tokens import ByteTokenizer
from barlake.llm.components import components
from barlake.llm.suffixes import sort_suffixes
from barlake.llm.word_tokens import WordTokenizer, digest_round_trips

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
COLUMNS = "doc_id long, text string, lang string, score double, bucket string, hash long"
ODD = [None, "", "   ", "a", "A", "é È", "x" * 3000, "na " * 900, "tied  spaces \n end  ", "say <|endoftext|> twice", "\x1c controls\x1d\x1e"]


def made_up(seed=5, n=60):
    """Random word salad with copies, near copies and shared passages."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    say = lambda k: " ".join(draw.choice(vocabulary) for _ in range(k))
    shared = [say(60) for _ in range(3)]
    texts = [say(draw.randint(1, 80)) for _ in range(n)]
    texts += [draw.choice(texts) for _ in range(n // 3)] + [t.upper() for t in texts[:3]]
    texts += [f"{say(5)} {draw.choice(shared)} {say(5)}" for _ in range(n // 3)] + [shared[0] * 2]
    return ODD + texts


@pytest.fixture(scope="module")
def texts():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", 0.5, "b", 7) for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_groups(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_index.exact_groups(docs, capacity=4).collect()}
    assert got == want
    kept = exact_index.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_index.exact_groups(empty).count() == 0


def test_directory_splits_only_overfull_buckets():
    counts = np.zeros(8, np.int64)
    counts[0], counts[1], counts[6] = 5, 5, 1
    assert exact_index.directory(counts, 6).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


def test_texts_of_equal_hash_are_chained():
    import pyarrow as pa

    rows = [(0, 9, b"s1", b"one", 4, 1), (0, 9, b"s2", b"two", 8, 2), (0, 9, b"s1", None, 6, 3)]
    names = ["bucket", "hash", "sha", "body", "keep_id", "group_size"]
    out = pa.Table.from_batches(exact_index._own(iter([pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])]))).to_pylist()
    assert [(r["sha"], r["position"], r["keep_id"], r["group_size"]) for r in out] == [(b"s1", 0, 6, 4), (b"s2", 1, 8, 2)]


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(docs, texts, empty):
    prints = [brute_fingerprint(t) for t in texts]
    lowest = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            best = min(lowest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
            changed |= best != lowest[i]
            lowest[i] = best
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_groups(docs).collect()}
    assert got == {i: (p, c) for i, (p, c) in enumerate(zip(prints, lowest, strict=True))}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(lowest))
    assert simhash.near_groups(empty).count() == 0


def test_tile_links_connect_what_is_near():
    base = np.uint64(0x0123456789ABCDEF)
    chain = np.array([base, base ^ np.uint64(7), base ^ np.uint64(63), ~base], np.uint64)
    low, high = simhash.forest(chain, chain, 3)
    assert len(low) == 2 and set(low.tolist() + high.tolist()) == set(chain[:3].tolist())


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, None), (300, 299), (299, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}


def test_suffix_order():
    draw = random.Random(1)
    for _ in range(500):
        symbols = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 40))] + [0]
        assert sort_suffixes(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("together", [256, 2])
def test_repeated_passages(docs, texts, empty, together, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    length, data = 64, [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    want = {}
    for doc_id, t in enumerate(data):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, x in zip(t, gone, strict=True) if not x)
        want[doc_id] = len(t), sum(gone), sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone)), hashlib.sha256(kept).hexdigest()
    got = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(docs, length).collect()}
    assert got == want
    assert repeats.remove_repeats(empty, length).count() == 0


def test_tokenizers_agree_with_their_files(texts):
    byte, word = Tokenizer.from_file(BYTES), Tokenizer.from_file(WORDS)
    own, words = ByteTokenizer(BYTES), WordTokenizer(WORDS)
    for text, ids in zip(texts, words.encode_batch([t or "" for t in texts]), strict=True):
        assert own.encode(text or "").tolist() == byte.encode(text or "", add_special_tokens=False).ids
        want = word.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want and words.decode(ids) == word.decode(want, skip_special_tokens=False)


def test_round_trip_digests(docs, empty):
    first = next(r for r in digest_round_trips(docs, WORDS).collect() if r.doc_id == 0)
    assert (first.n_tokens, first.ids_sha256, first.decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert digest_round_trips(empty, WORDS).count() == 0


def test_packing_places_every_token_once(docs, texts, empty):
    pieces = packing.pack_documents(docs, BYTES, 64).collect()
    tokens, by_doc, by_sequence = Tokenizer.from_file(BYTES), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in enumerate(texts):
        ids, at = tokens.encode(text or "", add_special_tokens=False).ids + [1], 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        total = sum(p.length for p in held)
        assert total <= 64 and total & (total - 1) == 0
    assert packing.pack_documents(empty, BYTES).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_language_models_tell_held_out_rows_apart(spark, empty):
    draw = random.Random(2)
    speak = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, speak("abcdef" if i % 2 else "cdefgh"), "xx" if i % 2 else "yy") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 300"), rows=100)
    asked = spark.createDataFrame([*rows[300:], (900, None, "xx"), (901, "12 !", "xx"), (902, speak("uvwxyz"), None)], frame.schema)
    got = {r.doc.doc_id: r.language for r in language.identify(asked, model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows[300:])
    assert [got[i].lang_pred for i in (900, 901)] == ["und", "und"] and got[900].rejected and got[901].rejected and got[902].rejected
    untaught = language.train(empty)
    assert {r.language.lang_pred for r in language.identify(asked, untaught).collect()} == {"und"}


def test_toxicity_learns_terms_and_pairs():
    draw = np.random.default_rng(0)
    # Terms 1 and 2 are harmless alone and toxic together; the others carry nothing.
    rows = [np.unique(np.concatenate([draw.integers(10, 60, 8), [t for t in (1, 2) if draw.random() < 0.5]])).astype(np.int32) for _ in range(3000)]
    labels = np.array([float({1, 2} <= set(r.tolist())) for r in rows])
    model = toxicity.fit(rows[:2000], labels[:2000])

    def score(row):
        own = [model.weights[t] for t in row.tolist() if t in model.weights]
        vectors = np.array([v for _, v in own]).reshape(-1, toxicity.FACTORS)
        return model.bias + sum(w for w, _ in own) + 0.5 * ((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum())

    assert np.mean([(score(r) > 0) == (y == 1) for r, y in zip(rows[2000:], labels[2000:], strict=True)]) > 0.98


def test_toxicity_of_odd_texts(docs, empty, spark):
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(20)] + [(None, 1), (21, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0


def test_blocks_reach_aliases_and_allows_win(spark):
    canonical = '<link rel="canonical" href="https://bad.org/a">'
    refresh = "<meta http-equiv='refresh' content='0; url=/a'>"
    pages = [
        (1, "https://bad.org/a", ""),
        (2, "http://mirror.example/x", canonical),
        (3, "https://bad.org/moved?q=1#top", refresh),
        (4, "http://other.example/x", ""),
        (5, "HTTP://Sub.GOOD.org/a/b?c", canonical),
        (6, None, None),
        (7, "no host", ""),
        (8, "http://www.fine.example/p.html", '<a href="x">'),
        (8, "http://www.fine.example/p.html", '<a href="x">'),
    ]
    rules = spark.createDataFrame([("bad.org/a", "block"), ("org/", "allow"), ("good.org/a/", "block")], "rule string, verdict string")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts.judge(frame, rules).collect()}
    assert got[1] == ("bad.org", "/a", "bad.org/a", "block")
    assert got[5][:3] == ("sub.good.org", "/a/b", "good.org/a/") and got[5][3] == "block"
    assert got[6] == ("", "", None, "allow") and got[7] == ("", "", None, "allow")
    only = spark.createDataFrame([("bad.org/", "block")], "rule string, verdict string")
    got = {r.page_id: r.verdict for r in url_verdicts.judge(frame.where("page_id <> 5"), only).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 6: "allow", 7: "allow", 8: "allow"}
    allowed = only.union(spark.createDataFrame([("mirror.example/", "allow")], only.schema))
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts.judge(frame.where("page_id <> 5"), allowed).collect()}
    assert got[2] == ("mirror.example/", "allow") and got[1] == ("bad.org/", "block")
    assert url_verdicts.judge(frame.limit(0), rules).count() == 0


def test_term_fingerprints(docs, texts, empty):
    got = {r.doc_id: r for r in term_fingerprints.compare_with_edits(docs, band=(0.0, 0.5)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    prints = defaultdict(set)
    for i, text in enumerate(texts):
        prints[text or ""].add(got[i].fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    long = [r for i, r in got.items() if len((texts[i] or "").split()) > 40]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2
    assert term_fingerprints.compare_with_edits(empty).count() == 0


def test_tokens_of_documents_across_blocks(spark, scratch):
    draw = np.random.default_rng(3)
    want = {}
    for name, size in (("a.bin", 1000), ("b.bin", 37), ("c.bin", 0)):
        ids = draw.integers(0, 30, size).astype("<u2")
        ids[100:400] = 5  # a document longer than several blocks
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(ids.tobytes())
        ends = [*(np.flatnonzero(ids == 9) + 1).tolist()]
        ends += [size] if size and (not ends or ends[-1] < size) else []
        want |= {(name, k): (start, stop - start) for k, (start, stop) in enumerate(zip([0, *ends], ends, strict=False))}
    got = {(os.path.basename(r.file), r.document): (r.start, r.n_tokens) for r in token_files.document_tokens(spark, scratch, 9, block=64).collect()}
    assert got == want


@pytest.mark.parametrize("length", [250, 400])
def test_long_passages_are_cut_at_their_exact_ends(spark, length):
    draw = random.Random(length)
    say = lambda words: " ".join("".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 8))) for _ in range(words))
    passages = [say(draw.randint(51, 75)) for _ in range(12)]
    texts = [f"{say(draw.randint(0, 30))} {draw.choice(passages)} {say(draw.randint(0, 30))}" for _ in range(60)] + [say(300) for _ in range(10)]
    texts += [passages[0] * 3, say(20) + passages[1][: length - 1], say(20) + passages[1][:length]]
    data, seen = [t.encode() for t in texts], Counter()
    for t in data:
        seen.update(t[i : i + length] for i in range(len(t) - length + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeats.remove_repeats(docs, length).collect():
        text = data[r.doc.doc_id]
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = True
        kept = bytes(b for b, c in zip(text, covered, strict=True) if not c)
        assert (r.n_removed, r.kept) == (int(covered.sum()), kept.decode())


def test_term_fingerprints_of_repeated_rows(spark):
    rows = [(i, f"common words and number{i} of many") for i in (1, 2, 3, 9_000)]
    schema = "doc_id bigint, text string"
    once = term_fingerprints.compare_with_edits(spark.createDataFrame(rows, schema), band=(0.0, 1.0)).collect()
    thrice = term_fingerprints.compare_with_edits(spark.createDataFrame(rows * 3, schema), band=(0.0, 1.0)).collect()
    assert len(once) == 4 and len(thrice) == 12
    assert {tuple(r)[:3] for r in thrice} == {tuple(r)[:3] for r in once}
    alone = term_fingerprints.compare_with_edits(spark.createDataFrame(rows[:1] * 2, schema)).collect()
    assert [r.near_next for r in alone] == [1.0, 1.0]
