"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight per term, each term has a short vector, and the product of two terms' vectors is the
weight of their meeting in one text. So the model learns pairs, such as an insult and the group it is aimed at,
that matter more together than the sum of both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots that terms are hashed to.
SLOTS = 1 << 20
#: Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 12_000
#: Length of a term's vector, passes over the training rows, and rows in a step.
FACTORS, PASSES, STEP = 4, 50, 64
#: Step size, and the pull of weights towards zero.
RATE, PULL = 0.3, 0.0001
#: A term is kept if it is in so many training rows, and more often in toxic ones by so much likelihood ratio.
SUPPORT, EVIDENCE = 3, 12.0
#: Letters of the word beginnings that count as terms beside the words, so that inflected forms share evidence.
BEGINNINGS = (4, 5)
#: Words whose terms a process remembers; the memory is cleared when it is full.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[int]:
    """Slots of a lower-case word and of its beginnings."""
    parts = [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]
    return [xxhash.xxh3_64_intdigest(p) % SLOTS for p in parts]


def slots(text: str) -> np.ndarray:
    """Distinct slots of all terms of a text."""
    found: set[int] = set()
    for word in set(_WORD.findall(text.lower())):
        found.update(terms(word))
    return np.fromiter(found, np.int32, len(found))


class _Memory(dict):
    """The slots of a word that carry evidence; most words have none."""

    def __init__(self, weights: dict[int, tuple[float, np.ndarray]]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        known = self[word] = tuple(t for t in terms(word) if t in self.weights)
        return known

    def __reduce__(self) -> tuple:
        return _Memory, (self.weights,)


def telling(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms whose share among toxic rows exceeds that among the others by more than chance."""
    toxic = [r for r, y in zip(rows, labels, strict=True) if y]
    used, counts = np.unique(np.concatenate(rows), return_counts=True)
    seen, times = np.unique(np.concatenate(toxic), return_counts=True)
    a = np.zeros(len(used))
    a[np.searchsorted(used, seen)] = times
    b = counts - a
    share = counts / len(rows)
    expected = share * len(toxic), share * (len(rows) - len(toxic))
    ratio = 2 * (a * np.log(np.maximum(a, 1) / expected[0]) + b * np.log(np.maximum(b, 1) / np.maximum(expected[1], 1e-9)))
    return used[(counts >= SUPPORT) & (a > expected[0]) & (ratio >= EVIDENCE)]


@dataclass
class Model:
    """``bias``, and for the terms that carry evidence a weight and a vector."""

    bias: float
    weights: dict[int, tuple[float, np.ndarray]]

    def __post_init__(self) -> None:
        self.memory = _Memory(self.weights)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; NULL and empty texts get that of a text without evidence."""
        words = set(_WORD.findall((text or "").lower()))
        found = set().union(*set(map(self.memory.__getitem__, words)))
        total = self.bias
        if found:
            own = [self.weights[t] for t in sorted(found)]
            vectors = np.array([v for _, v in own])
            total += sum(w for w, _ in own) + 0.5 * float((vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> Model:
    """Fit by adaptive gradient steps; after each, weights and vectors shrink by a fixed pull."""
    draw = np.random.default_rng(seed)
    used = telling(rows, labels) if len(labels) and labels.min() < labels.max() else np.zeros(0, np.int32)
    if not len(used):
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.0
        return Model(float(np.log(share / (1 - share))) if share else -30.0, {})
    rows = [np.searchsorted(used, r[np.isin(r, used, assume_unique=True)]) for r in rows]
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    table = np.concatenate([np.zeros((len(used), 1)), draw.normal(0, 0.01, (len(used), FACTORS))], axis=1)
    squares, bias_squares = np.full(table.shape, 1e-6), 1e-6
    for _ in range(PASSES):
        order = draw.permutation(len(rows))
        for start in range(0, len(order), STEP):
            chosen = order[start : start + STEP]
            ids = np.concatenate([rows[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            own = table[ids]
            sums = np.stack([np.bincount(owner, own[:, k], len(chosen)) for k in range(FACTORS + 1)], axis=1)
            alone = np.bincount(owner, (own[:, 1:] ** 2).sum(axis=1), len(chosen))
            total = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - alone)
            wrong = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[chosen]
            slope = np.concatenate([np.ones((len(ids), 1)), sums[owner, 1:] - own[:, 1:]], axis=1) * wrong[owner, None]
            touched, at = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(at, slope[:, k], len(touched)) for k in range(FACTORS + 1)], axis=1) / len(chosen)
            squares[touched] += step**2
            rate = RATE / np.sqrt(squares[touched])
            new = table[touched] - rate * step
            table[touched] = np.sign(new) * np.maximum(np.abs(new) - rate * PULL, 0)
            bias_squares += wrong.mean() ** 2
            bias -= RATE * wrong.mean() / np.sqrt(bias_squares)
    live = np.flatnonzero(np.abs(table).max(axis=1) > 0)
    return Model(float(bias), {int(used[i]): (float(table[i, 0]), table[i, 1:].copy()) for i in live})


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows without a label are passed over. Without any, or with
    labels of one kind only, every text gets the same score.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = marked.count()
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / max(n, 1))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [slots(t.as_py() or "").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.binary())], ["doc_id", "toxic", "slots"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text")
    read_rows = source.mapInArrow(read, "doc_id long, toxic int, slots binary").toArrow().sort_by("doc_id")
    found = [np.frombuffer(x.as_buffer(), np.int32) for x in read_rows.column("slots")]
    return fit(found, read_rows.column("toxic").to_numpy().astype(np.float64))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The whole row as ``doc`` and its ``score``, from 0 to 1; only the text is read."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic(texts):
        return texts.map(sent.value.score, na_action=None)

    return docs.select(F.struct("*").alias("doc"), toxic(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("score"))
