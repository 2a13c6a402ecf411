"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next letter after up to three letters. All models share sorted arrays of
n-gram hashes, one per order, with a column of log-probabilities per language. A text goes to the language
with the lowest cross-entropy per character, or is rejected where even that is above what the language's
own texts show.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters in the longest n-gram; an n-gram packs into one 64-bit number.
ORDER = 4
#: Labelled rows per language that the counts are taken from, and as many again that calibrate rejection.
TRAINING_ROWS = 2_000
#: Share of a language's own texts that calibration lets the model reject, before the headroom below.
REJECTED_SHARE = 0.001
#: Factor on the calibrated limit, which keeps unusual but clean texts.
HEADROOM = 1.5
#: Characters beyond which a longer text is not expected to lie closer to the average.
SETTLED = 1_000
#: Characters scored at once.
_BLOCK = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself (folded to 16 bits) if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    surrogate = (points >= 0xD800) & (points < 0xE000)
    is_letter = np.fromiter((not s and chr(p).isalpha() for p, s in zip(points.tolist(), surrogate.tolist(), strict=True)), bool, len(points))
    return np.where(is_letter, np.maximum(points & 0xFFFF, 33), 32).astype(np.uint64)


def grams(text: str) -> np.ndarray:
    """The packed n-gram that ends at each character; runs of other characters count as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[np.uint64(32)], _letters()[points]])
    codes = codes[1:][(codes[1:] != 32) | (codes[:-1] != 32)]
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint64), codes])
    packed = padded[: len(codes)].copy()
    for i in range(1, ORDER):
        packed = (packed << np.uint64(16)) | padded[i : i + len(codes)]
    return packed


def _suffix(packed: np.ndarray, n: int) -> np.ndarray:
    return packed & np.uint64((1 << 16 * n) - 1) if n < ORDER else packed


def _hashed(packed: np.ndarray) -> np.ndarray:
    return (packed ^ (packed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """``scores[n]`` and ``backoffs[n]``: sorted hashes of n-grams (of contexts), and a column per language."""

    languages: list[str]
    scores: dict[int, tuple[np.ndarray, np.ndarray]]
    backoffs: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: float
    limits: np.ndarray | None = None
    expected: np.ndarray | None = None

    def _total(self, packed: np.ndarray, n: int) -> np.ndarray:
        """Summed log-probability of the last letter of each n-gram, per language."""
        if not len(packed):
            return np.zeros(len(self.languages))
        if n == 0:
            return np.full(len(self.languages), self.unseen * len(packed))
        keys, values = self.scores[n]
        wanted = _hashed(_suffix(packed, n))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        total = values[at[hit]].sum(axis=0)
        missed = packed[~hit]
        if len(missed):
            contexts, weights = self.backoffs[n]
            wanted = _hashed(_suffix(missed >> np.uint64(16), n - 1))
            at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
            total = total + weights[at[contexts[at] == wanted]].sum(axis=0) + self._total(missed, n - 1)
        return total

    def cross_entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Per language, nats per character; and the number of characters, zero where none is a letter."""
        total, count, lettered = np.zeros(len(self.languages)), 0, False
        for start in range(0, len(text), _BLOCK):
            packed = grams(text[start : start + _BLOCK])
            lettered |= bool((_suffix(packed, 1) != 32).any())
            total += self._total(packed, ORDER)
            count += len(packed)
        return (-total / max(count, 1), count) if lettered else (-total, 0)

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the confidence in it, and whether the text is rejected."""
        entropies, count = self.cross_entropies(text or "") if self.languages else (np.zeros(0), 0)
        if not count:
            return UNKNOWN, 0.0, True
        best = int(entropies.argmin())
        confidence = 1 / np.exp((entropies[best] - entropies) * min(count, 50)).sum()
        excess = (entropies[best] - self.expected[best]) * math.sqrt(min(count, SETTLED)) if self.limits is not None else 0.0
        return self.languages[best], float(confidence), bool(self.limits is not None and excess > self.limits[best])


def estimate(counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Interpolated Kneser-Ney models from each language's packed n-grams and their counts."""
    languages = sorted(counted)
    alphabet = np.unique(np.concatenate([_suffix(g, 1) for g, _ in counted.values()]))
    uniform = 1 / (len(alphabet) + 1)
    tables: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {ORDER: [counted[x] for x in languages]}
    for n in range(ORDER - 1, 0, -1):  # below the longest, an n-gram counts once per letter that precedes it
        tables[n] = [np.unique(_suffix(g, n), return_counts=True) for g, _ in tables[n + 1]]
    model = Model(languages, {}, {}, math.log(uniform))
    lower: tuple[np.ndarray, np.ndarray] | None = None
    for n in range(1, ORDER + 1):
        every = np.unique(np.concatenate([g for g, _ in tables[n]]))
        contexts = np.unique(every >> np.uint64(16)) if n > 1 else np.zeros(1, np.uint64)
        chance = np.empty((len(every), len(languages)))
        weights = np.ones((len(contexts), len(languages)))
        shorter = np.full((len(every), len(languages)), uniform) if lower is None else lower[1][np.searchsorted(lower[0], _suffix(every, n - 1))]
        before = np.searchsorted(contexts, every >> np.uint64(16)) if n > 1 else np.zeros(len(every), np.int64)
        for k, (g, c) in enumerate(tables[n]):
            order = np.argsort(g)
            g, c = g[order], c[order].astype(np.float64)
            once, twice = (c == 1).sum(), (c == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            where = np.searchsorted(every, g)
            own = np.bincount(before[where], c, len(contexts))
            kinds = np.bincount(before[where], minlength=len(contexts))
            seen = own > 0
            weights[seen, k] = discount * kinds[seen] / own[seen]
            chance[:, k] = weights[before, k] * shorter[:, k]
            chance[where, k] += (c - discount) / own[before[where]]
        lower = every, chance
        for store, keys, values in ((model.scores, every, chance), (model.backoffs, contexts, weights)):
            order = np.argsort(_hashed(keys))
            store[n] = _hashed(keys)[order], np.log(values[order])
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found.setdefault(lang, []).append(grams(text or ""))
        for lang, parts in found.items():
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the models to about ``rows`` documents of each language and calibrate rejection on as many others.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. Rows are chosen by a hash of their id and text. Rows
    without a language or with a blank one are passed over; without any others the model rejects every text.
    """
    docs = labelled.select("doc_id", "text", "lang").where("trim(lang) <> '' and text is not null")
    held = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row per language
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for lang, n in held.items():
        share = F.when(F.col("lang") == lang, max(min(rows / n, 0.5), 0.0)).otherwise(share)
    drawn = docs.withColumn("draw", draw).withColumn("share", share)
    counts = drawn.where("draw < share").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counted = {lang: (part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy()) for lang, part in counts.groupby("lang")}
    if not counted:
        return Model([], {}, {}, 0.0)
    model = estimate(counted)
    sent = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                entropies, n = sent.value.cross_entropies(text)
                if n and lang in sent.value.languages:
                    out.append((sent.value.languages.index(lang), float(entropies[sent.value.languages.index(lang)]), n))
            columns = zip(*out, strict=True) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.float64(), pa.int64()), strict=True)], ["k", "entropy", "n"])

    checked = drawn.where("draw >= share and draw < 2 * share").select("lang", "text").mapInArrow(measure, "k int, entropy double, n long").toPandas()
    model.limits, model.expected = np.full(len(model.languages), np.inf), np.zeros(len(model.languages))
    for k, part in checked.groupby("k"):
        model.expected[k] = np.average(part["entropy"], weights=part["n"])
        excess = (part["entropy"] - model.expected[k]) * np.sqrt(part["n"].clip(upper=SETTLED))
        model.limits[k] = HEADROOM * max(excess.quantile(1 - REJECTED_SHARE), excess.std(), 1.0)
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a struct ``language`` of ``lang_pred``, ``score`` (0 to 1) and ``rejected``, nothing else changed.

    The columns come as ``doc`` (the whole row) and ``language``, so no name can clash. A text that is NULL
    or has no letter is ``und`` with score 0, and rejected.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def language(texts):
        import pandas as pd

        return pd.DataFrame([sent.value.judge(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return docs.select(F.struct("*").alias("doc"), language(F.col("text").cast("string")).alias("language"))


def fold(doc_id: str = "doc_id") -> Column:
    """The quarter of documents, 0 to 3, that an id falls in; NULL ids fall in none."""
    return F.crc32(F.col(doc_id).cast("string")) % 4
