"""Find phrases whose words occur together far more often than their parts would by chance.

Each task counts the phrases of its documents in automata, one for every range of phrase beginnings. The automata of
a range are united and their counts summed, so every phrase of the corpus is counted, however rare it is in one task.
Phrases frequent enough are then cut into parts, and composing the parts with the automata gives their counts.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.count_automata import CountAutomaton
from barlake.llm.rows import materialise

#: Least occurrences of a phrase, percentage of them that a longer phrase must reach to replace it, and phrases kept per language.
LEAST, REPLACED, TOP = 10, 50, 2_000
#: Words that a task counts at once, and bytes of text for every range of beginnings; both bound a task's memory.
TOGETHER, RANGE_BYTES = 2_000_000, 16_000_000
#: Bytes of text that are split into words at once.
_BLOCK = 4_000_000
#: Phrases end at line breaks and at these marks; all of them become a newline, and a tab a space.
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")

_SHARD = {"range": pa.int32(), "lang": pa.string(), "n": pa.int64(), "automaton": pa.binary()}
_SHARDS = "range int, lang string, n long, automaton binary"


class _Numbers(dict):
    """Numbers words in order of appearance; 0 is the end of a piece and 1 the nothing between two spaces."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0, b"": 1})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def range_of(first: np.ndarray, second: np.ndarray | int, ranges: int) -> np.ndarray:
    """The range of a phrase by its first two words, given by their hashes; a single word has a second hash of 0.

    With two words deciding, the phrases that begin with a very common word are dealt over all ranges.
    """
    mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B1) + np.uint64(1)) ^ (np.asarray(second, np.uint64) * np.uint64(0x85EBCA77))
    return ((mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)


def count_phrases(ids: np.ndarray, words: list[bytes], ranges: int) -> Iterator[tuple[int, int, bytes]]:
    """Range, occurrences of single words, and automaton of all phrases of up to three words in a list of word numbers."""
    ids = ids[ids != 1]
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    times = np.bincount(ids, minlength=len(words))
    times[:2] = 0
    single = np.flatnonzero(times)
    begins = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    pairs, pair = np.unique(ids[begins] << 32 | ids[begins + 1], return_inverse=True)
    follows = np.append(ids, [0, 0])[begins + 2]
    triples, n_triples = np.unique(pair[follows > 0] << 32 | follows[follows > 0], return_counts=True)
    n_pairs = np.bincount(pair, minlength=len(pairs))
    single_range = range_of(hashes[single], 0, ranges)
    pair_range = range_of(hashes[pairs >> 32], hashes[pairs & 0xFFFFFFFF], ranges)
    triple_range = pair_range[triples >> 32]
    orders = [np.argsort(r, kind="stable") for r in (single_range, pair_range, triple_range)]
    bounds = [np.searchsorted(r[o], np.arange(ranges + 1)) for r, o in zip((single_range, pair_range, triple_range), orders, strict=True)]
    place = np.empty(len(pairs), np.int64)
    for k in range(ranges):
        s, p, t = (o[b[k] : b[k + 1]] for o, b in zip(orders, bounds, strict=True))
        if not len(s) and not len(p):
            continue
        place[p] = np.arange(len(p))
        a, b, c = pairs[p] >> 32, pairs[p] & 0xFFFFFFFF, triples[t] & 0xFFFFFFFF
        used = np.unique(np.concatenate([single[s], a, b, c]))
        new = lambda x, used=used: np.searchsorted(used, x)
        own = CountAutomaton.build(
            [words[i] for i in used.tolist()],
            (new(single[s]), times[single[s]]),
            (new(a), new(b), n_pairs[p]),
            (place[triples[t] >> 32], new(c), n_triples[t]),
        )
        yield k, int(times[single[s]].sum()), own.to_bytes()


def _rows(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def _counter(ranges: int):
    """Counts the phrases of a task's documents, some millions of words at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers(), defaultdict(list), 0

        def ready() -> Iterator[pa.RecordBatch]:
            nonlocal numbers, size
            words = list(numbers)
            for lang, parts in held.items():
                for k, n, automaton in count_phrases(np.concatenate(parts), words, ranges):
                    yield _rows([(k, lang, n, automaton)], _SHARD)
            numbers, size = _Numbers(), 0
            held.clear()

        for batch in batches:
            texts, waiting = defaultdict(list), 0
            langs = batch.column("lang").to_pylist()
            for row, (lang, text) in enumerate(zip(langs, batch.column("text"), strict=True)):
                texts[lang].append((text.as_py() or "").encode())
                waiting += len(texts[lang][-1])
                if waiting < _BLOCK and row < len(langs) - 1:
                    continue
                for own, found in texts.items():
                    data = b"\n".join([*found, b""]).lower().translate(_ENDS).replace(b"\n", b" \n ")
                    tokens = data.split(b" ")
                    held[own].append(np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)))
                    size += len(tokens)
                texts, waiting = defaultdict(list), 0
                if size >= TOGETHER:
                    yield from ready()
        yield from ready()

    return count


def _uniter(least: int):
    """Unites the automata of each range and language, which come one after another, and keeps frequent phrases."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, n = None, [], 0
        for batch in batches:
            for own, lang, words, automaton in zip(*batch.columns, strict=True):
                if key != (own.as_py(), lang.as_py()):
                    if held:
                        yield _rows([(*key, n, CountAutomaton.union(held).prune(least).to_bytes())], _SHARD)
                    key, held, n = (own.as_py(), lang.as_py()), [], 0
                held.append(CountAutomaton.from_bytes(automaton.as_py()))
                n += words.as_py()
        if held:
            yield _rows([(*key, n, CountAutomaton.union(held).prune(least).to_bytes())], _SHARD)

    return unite


_CUT = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "a": pa.int64(), "k": pa.int32(), "first": pa.string(), "rest": pa.string()}
_CUTS = "lang string, phrase string, words int, a long, k int, first string, rest string"


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every way to cut each phrase in two."""
    for batch in batches:
        for lang, automaton in zip(*batch.columns, strict=True):
            rows = []
            for phrase, a in zip(*CountAutomaton.from_bytes(automaton.as_py()).phrases(), strict=True):
                words = [w.decode() for w in phrase]
                rows += [(lang.as_py(), " ".join(words), len(words), a, k, " ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            yield _rows(rows, _CUT)


def _part_ranges(ranges: int):
    """Adds the range that counts each part."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.encode().split(b" ") for p in batch.column("part").to_pylist()]
            first = np.array([zlib.crc32(w[0]) for w in words], np.int64)
            second = np.array([zlib.crc32(w[1]) if len(w) > 1 else 0 for w in words], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(range_of(first, second, ranges), pa.int32())], ["lang", "part", "range"])

    return add


def _composed(parts: pa.Table, automata: pa.Table) -> pa.Table:
    """Counts of the parts that one range and language holds."""
    names = parts.column("part").to_pylist()
    counts = np.zeros(len(names), np.int64)
    for automaton in automata.column("automaton"):
        counts += CountAutomaton.from_bytes(automaton.as_py()).compose([p.encode().split(b" ") for p in names])
    return pa.table({"lang": parts.column("lang"), "part": parts.column("part"), "f": counts})


def collocations(docs: DataFrame, least: int = LEAST, replaced: int = REPLACED, top: int = TOP, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The strongest phrases of two or three words in each language.

    Texts are lower-cased (A-Z only) and split into pieces at line breaks and at ``. , ; : ! ?``, and pieces into words at
    spaces and tabs. A phrase that occurs ``a`` times, at least ``least``, is cut in two parts that occur ``l`` and ``r``
    times; its ``score`` is a million times ``a * a / (l * r)``, rounded down, for the cut that gives the least (the earliest of
    equal ones). Phrases inside a longer one that occurs at least ``replaced`` percent as often are left out.
    Returns for each ``lang`` (NULL: ``und``) the first ``top`` by score, ``a`` and phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``. Scores are exact while counts stay below 10^15. NULL text counts as
    empty, repeated rows count each time, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(size // range_bytes) + 1
    shards = texts.select("lang", "text").mapInArrow(_counter(ranges), _SHARDS)
    united = shards.repartition("range", "lang").sortWithinPartitions("range", "lang").mapInArrow(_uniter(least), _SHARDS)
    united = materialise(united, "phrase-automata")

    cuts = materialise(united.select("lang", "automaton").mapInArrow(_cuts, _CUTS), "phrase-cuts")
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct().mapInArrow(_part_ranges(ranges), "lang string, part string, range int")
    counts = parts.groupBy("range", "lang").cogroup(united.select("range", "lang", "automaton").groupBy("range", "lang")).applyInArrow(_composed, "lang string, part string, f long")
    counts = materialise(counts, "part-counts")

    scored = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    scored = scored.join(counts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    wide = {c: f"cast({c} as decimal(16))" for c in "alr"}
    scored = scored.withColumn("score", F.expr(f"(cast(1000000 as decimal(7)) * ({wide['a']} * {wide['a']})) div ({wide['l']} * {wide['r']})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = cuts.where("words = 3").select("lang", F.when(F.col("k") == 1, F.col("rest")).otherwise(F.col("first")).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < replaced * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = united.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
