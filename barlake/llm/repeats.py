"""Remove every passage of a given length that occurs more than once in a corpus, in bytes.

All windows of ``length`` bytes are judged, but few travel. A window's anchor is its ``GRAM``-byte string of
lowest hash, so equal windows have equal anchors at equal places, and windows with the same anchor form a run.

1. Runs that are equal as a whole are repeats; they are counted by digest. A run whose anchor occurs nowhere
   else holds no repeat.
2. What remains are runs that share an anchor but not all their bytes. They are cut into windows whose common
   core is equal, so only the few bytes around the core still decide. With one symbol for the core, a suffix
   array over these short strings finds the windows that occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.rows import materialise, text_hash
from barlake.llm.suffixes import sort_suffixes

#: Bytes of the repeated passages looked for.
LENGTH = 400
#: Bytes of an anchor, and windows judged around one core at first; both are powers of two.
GRAM, WIDTH = 32, 32
#: Different surroundings of one core that are sorted together; where there are more, the core is widened.
TOGETHER = 256
#: Symbols of one suffix array, which take some 20 MB.
SORTED = 50_000
_BLOCK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)

_RUN = "anchor long, digest binary, doc_id long, text_hash long, start long, windows int, place long"
_SPAN = "doc_id long, text_hash long, start long, stop long"
_PIECE = "core binary, width int, before binary, after binary, doc_id long, text_hash long, start long"


def runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: anchor hash, first window, number of windows, place of the anchor."""
    found = []
    whole = np.frombuffer(data, np.uint8)
    for base in range(0, len(whole) - length + 1, _BLOCK):
        h = whole[base : base + _BLOCK + length - 1].astype(np.uint64)
        step, factor = 1, 0x9E3779B97F4A7C15
        while step < GRAM:
            h = h[:-step] * np.uint64(factor) + h[step:]
            factor = factor * factor % (1 << 64)
            step *= 2
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        low = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
        span, step = length - GRAM + 1, 1
        while 2 * step <= span:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if span > step:
            low = np.minimum(low[: step - span], low[span - step :])
        place = (low & _PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        found.append((h[place[first]].view(np.int64), first + base, np.diff(np.append(first, len(place))), place[first] + base))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _runs_of(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for doc_id, key, text in zip(*(batch.column(c) for c in ("doc_id", "text_hash", "text")), strict=True):
                data = (text.as_py() or "").encode()
                if len(data) < length:
                    continue
                anchors, starts, windows, places = runs(data, length)
                view, n = memoryview(data), len(anchors)
                digests = [xxhash.xxh3_128_digest(view[a : a + w + length - 1]) for a, w in zip(starts.tolist(), windows.tolist(), strict=True)]
                for column, values in zip(columns, (anchors, digests, [doc_id.as_py()] * n, [key.as_py()] * n, starts, windows, places), strict=True):
                    column.extend(values)
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "digest", "doc_id", "text_hash", "start", "windows", "place"])

    return find


def _pieces_of(length: int):
    """Cuts runs at fixed distances from their anchors, and each piece into its core and what surrounds it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text, found in zip(*(batch.column(c) for c in ("doc_id", "text_hash", "text", "runs")), strict=True):
                data, doc_id, key = text.as_py().encode(), doc_id.as_py(), key.as_py()
                for run in found.as_py():
                    first, last, place = run["start"], run["start"] + run["windows"] - 1, run["place"]
                    for part in range((place - last) // WIDTH, (place - first) // WIDTH + 1):
                        begin = place - WIDTH * part - WIDTH + 1  # where the first window of this part would start
                        a, b = max(first, begin), min(last, begin + WIDTH - 1)
                        core = xxhash.xxh3_128_digest(data[begin + WIDTH - 1 : begin + length])
                        rows.append((core, WIDTH, data[a : begin + WIDTH - 1], data[begin + length : b + length], doc_id, key, begin))
            kinds = (pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["core", "width", "before", "after", "doc_id", "text_hash", "start"])

    return cut


def repeated_windows(pieces: list[tuple[bytes, int, bytes, bytes]]) -> list[tuple[int, int]]:
    """Windows that occur twice among pieces of equal core: piece number and window number within the piece's part."""
    cores: dict[bytes, int] = {}
    text: list[int] = []
    owner, window, width = [], [], []
    for number, (core, wide, before, after) in enumerate(pieces):
        text += [b + 2 for b in before]
        text.append(258 + cores.setdefault(core, len(cores)))
        text += [b + 2 for b in after]
        text.append(1)
        size = len(before) + len(after) + 2
        starts = len(before) + len(after) + 2 - wide
        owner += [number] * size
        window += range(wide - 1 - len(before), wide - 1 - len(before) + size)
        width += [wide] * starts + [0] * (size - starts)
    text.append(0)
    order = np.array(sort_suffixes(text)[1:])
    symbols, widths = np.array(text), np.array(width)
    twice: set[int] = set()
    for wide in set(width) - {0}:
        at = order[widths[order] == wide]
        views = np.lib.stride_tricks.sliding_window_view(symbols, wide)
        same = np.flatnonzero((views[at[1:]] == views[at[:-1]]).all(axis=1)) if len(at) > 1 else []
        twice.update(at[same].tolist(), at[np.asarray(same, np.int64) + 1].tolist())
    return [(owner[p], window[p]) for p in sorted(twice)]


def _sorted_spans(length: int):
    """Spans of repeated windows; pieces come sorted by core, and a core's pieces stay in one suffix array."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(held: list[tuple]) -> pa.RecordBatch:
            out = [(*held[i][4:6], held[i][6] + w, held[i][6] + w + length) for i, w in repeated_windows([x[:4] for x in held])] if held else []
            columns = zip(*out, strict=True) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_hash", "start", "stop"])

        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SORTED and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) + len(row[3]) + 2
        yield spans(held)

    return find


def _halves(pieces: DataFrame) -> DataFrame:
    """Each piece as two of half the width, whose cores take in the bytes between them."""
    half = F.expr("width div 2")
    left, right = F.length("before"), F.length("after")
    ref = ["doc_id", "text_hash"]
    # Lower half: the core takes the last bytes before it. Upper half: it takes the first bytes after it.
    lower = pieces.where(left >= half).select(
        F.unhex(F.md5(F.concat("core", F.lit(b"<"), F.expr("substring(before, length(before) - width div 2 + 1)")))).alias("core"),
        half.cast("int").alias("width"),
        F.expr("substring(before, 1, length(before) - width div 2)").alias("before"),
        F.expr("substring(after, 1, width div 2 - 1)").alias("after"),
        *ref,
        "start",
    )
    upper = pieces.where(right >= half).select(
        F.unhex(F.md5(F.concat("core", F.lit(b">"), F.expr("substring(after, 1, width div 2)")))).alias("core"),
        half.cast("int").alias("width"),
        F.expr("substring(before, greatest(length(before) - width div 2 + 1, 0) + 1)").alias("before"),
        F.expr("substring(after, width div 2 + 1)").alias("after"),
        *ref,
        (F.col("start") + half).alias("start"),
    )
    return lower.union(upper)


def _window_span(length: int) -> list:
    """The bytes covered by all windows of a piece."""
    first = F.col("start") + F.col("width") - 1 - F.length("before")
    return ["doc_id", "text_hash", first.alias("start"), (F.col("start") + F.length("after") + length).alias("stop")]


def _judge_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated windows in pieces that share an anchor with others."""
    same = ["core", "width", "before", "after"]
    found = []
    while True:
        kinds = materialise(pieces.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "start")).alias("one")), "kinds")
        found.append(pieces.join(kinds.where("n > 1").select(*same), same).select(*_window_span(length)))
        cores = materialise(kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1"), "cores")
        open_kinds = kinds.join(cores, "core").select(*same, "one.*", "kinds")
        sortable = open_kinds.where(F.col("kinds") <= TOGETHER).drop("kinds")
        found.append(sortable.repartition("core").sortWithinPartitions("core").mapInArrow(_sorted_spans(length), _SPAN))
        if cores.where(F.col("kinds") > TOGETHER).isEmpty():
            break
        pieces = materialise(_halves(open_kinds.where(F.col("kinds") > TOGETHER).drop("kinds")), "pieces")
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    return spans


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``stop`` of byte spans covered by strings of ``length`` bytes that occur elsewhere.

    Spans of a document may overlap. ``docs`` has ``doc_id``, ``text_hash`` and ``text``.
    """
    found = materialise(docs.mapInArrow(_runs_of(length), _RUN), "runs")
    run = F.struct("doc_id", "text_hash", "start", "windows", "place")
    kinds = found.groupBy("digest").agg(F.min("anchor").alias("anchor"), F.count("*").alias("n"), F.min(run).alias("one"))
    kinds = materialise(kinds, "run-kinds")
    equal = found.join(kinds.where("n > 1").select("digest"), "digest")
    equal = equal.select("doc_id", "text_hash", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))
    shared = materialise(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor"), "anchors")
    unequal = kinds.join(shared, "anchor").select("one.*")
    by_doc = unequal.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "windows", "place")).alias("runs"))
    by_doc = by_doc.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("key"), "runs")
    texts = docs.join(by_doc, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("key"))).select("doc_id", "text_hash", "text", "runs")
    pieces = materialise(texts.mapInArrow(_pieces_of(length), _PIECE).distinct(), "pieces")
    return equal.union(_judge_pieces(pieces, length))


def _cut(data: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """What is left of ``data``, the bytes removed, and the number of maximal runs removed."""
    kept, at, removed, count = [], 0, 0, 0
    for span in sorted((s["start"], s["stop"]) for s in spans):
        if span[0] > at or not count:
            kept.append(data[at : span[0]])
            count += 1
            at = span[0]
        if span[1] > at:
            removed += span[1] - at
            at = span[1]
    kept.append(data[at:])
    return b"".join(kept), removed, count


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()
        cut = [_cut(t, s or []) for t, s in zip(texts, batch.column("spans").to_pylist(), strict=True)]
        rows = [(len(t), removed, count, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest()) for t, (kept, removed, count) in zip(texts, cut, strict=True)]
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.string(), "kept_sha256": pa.string()}
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds.values(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", *kinds])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from every text the bytes covered by any ``length``-byte string that also starts elsewhere.

    Matches never cross documents, may lie in one document, and are judged on the input, so every copy is
    cut. Returns the row as ``doc``, with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal cuts), ``kept`` (the
    remaining text, without characters that a cut has split) and ``kept_sha256`` (of the remaining bytes).
    The row comes without its text. NULL text counts as empty; a row that repeats another's id and text is a copy of it; an empty table gives an empty result.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(keyed, length).groupBy("doc_id", "text_hash", "start").agg(F.max("stop").alias("stop"))
    spans = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("key")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    spans = materialise(spans, "spans")
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]) if len(docs.columns) > 1 else F.struct(F.lit(0).alias("none"))
    whole = docs.select(rest.alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), F.col("text").cast("string").alias("text"))
    joined = whole.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("key")), "left").select("doc", "text", "spans")
    kind = joined.schema["doc"].dataType.simpleString()
    return joined.mapInArrow(_cleaned, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string")
