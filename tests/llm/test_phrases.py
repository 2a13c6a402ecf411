"""Phrase mining against counting every phrase in a dictionary."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from barlake.llm.count_automata import CountAutomaton
from barlake.llm.phrases import collocations, count_phrases


def counted(rows):
    """Occurrences of every phrase of up to three words, by language."""
    found = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return found


def strongest(rows, least, replaced, top):
    out = {}
    for lang, f in counted(rows).items():
        long = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        kept = []
        for p, a in long.items():
            if any(p in (q[:2], q[1:]) and 100 * n >= replaced * a for q, n in long.items() if len(q) == 3 > len(p)):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(v for p, v in f.items() if len(p) == 1)
        out |= {(lang, i): (p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)}
    return out


def made_up(seed=3):
    draw = random.Random(seed)
    words = ["The", "a", "É", "é", "x\x00y", "of\x1c", "new", "york", "city", "ß", "<s>", "..", "a,b"]
    rows = [(draw.choice(["en", "de", None, "und"]), draw.choice([" ", "  ", "\t", " \t "]).join(draw.choices(words, k=draw.randint(0, 30)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("fr", "!?\r\n"), ("en", "new york city\n" * 200), ("xx", "a a a a a a")]


def test_collocations(spark):
    rows = made_up()
    docs = spark.createDataFrame([(lang, text, 1, "f") for lang, text in rows], "lang string, text string, n int, first string")
    for least, top, size in ((2, 2000, 10**7), (4, 7, 500)):
        found = collocations(docs, least=least, top=top, range_bytes=size).collect()
        assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == strongest(rows, least, 50, top)
    assert collocations(docs.limit(0)).count() == 0


def test_automata_keep_and_sum_counts():
    rows = [(None, text) for _, text in made_up(8)]
    want = counted(rows)["und"]
    words, shards = [b"\n", b""], []
    for part in (rows[::2], rows[1::2]):
        ids = []
        for _, text in part:
            for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                for word in re.findall("[^ \t]+", piece):
                    words += [word.encode()] if word.encode() not in words else []
                    ids.append(words.index(word.encode()))
                ids.append(0)
        shards.append((np.array(ids), list(words)))
    united = CountAutomaton.union(CountAutomaton.from_bytes(data) for ids, known in shards for _, _, data in count_phrases(ids, known, 5))
    asked = [[w.encode() for w in p] for p in want] + [[b"nowhere"], [b"new", b"nowhere"], [b"a", b"nowhere", b"a"]]
    assert united.compose(asked).tolist() == [*want.values(), 0, 0, 0]
    frequent = united.prune(5)
    assert frequent.compose(asked).tolist() == [n if n >= 5 else 0 for n in want.values()] + [0, 0, 0]
    phrases, counts = frequent.phrases()
    assert dict(zip(phrases, counts, strict=True)) == {tuple(w.encode() for w in p): n for p, n in want.items() if n >= 5 and len(p) > 1}
