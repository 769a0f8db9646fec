"""Distances between sources against the formula, written out with Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from changeflow.llm import divergence
from changeflow.llm.divergence import audit_sources, pair_distances, shares


def slow(rows, least, top):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        texts[lang].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in texts[lang].items() if n >= least]
        own = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        everyone = {t: sum(c[t] for c in own.values()) for t in kept}
        share = lambda c, t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))
        apart = lambda a, b, t: (share(a, t) - share(b, t)) ** 2 // (share(a, t) + share(b, t))
        for s, c in own.items():
            pairs = [(-sum(apart(c, d, t) for t in kept), o) for o, d in own.items() if o != s]
            terms = [(-apart(c, everyone, t), t) for t in kept if c[t] and share(c, t) > share(everyone, t)]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                items.sort(key=lambda x: (x[0], x[1].encode()))
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def test_equals_the_formula(spark, monkeypatch):
    rng = random.Random(8)
    words = ["The", "the", "a1b", "É", "é", "～", "\U0001f600", "x-y", "__", "zz", "İ"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choice(words[:rng.randint(1, len(words))]) for _ in range(rng.randint(0, 30))),
             rng.choice(["en", "de", "fr"]), f"s{min(rng.randrange(12), rng.randrange(12))}") for _ in range(400)]
    rows += [(None, "en", "s1"), ("the", None, None), ("", "xx", "only"), ("rare", "yy", "a"), (None, "yy", "b"), rows[0]]
    df = spark.createDataFrame([(*r, "mine", 1) for r in rows], "text string, lang string, source string, term string, n int")
    for least, held in ((10, 500_000), (3, 20)):
        monkeypatch.setattr(divergence, "HELD_COUNTS", held)
        got = {tuple(r) for r in audit_sources(df.repartition(3), least_texts=least, top=4, shards=3).collect()}
        assert got == slow(rows, least, 4)
    assert audit_sources(df.limit(0)).count() == 0


def test_tree_equals_all_cells():
    rng = np.random.default_rng(5)
    for rows, columns in ((1, 1), (5, 3), (17, 70), (70, 9), (20, 400)):
        counts = rng.integers(0, 10 ** 6, (rows, columns)) * (rng.random((rows, columns)) < 0.03)
        totals = counts.sum(axis=1) + rng.integers(2 * columns, 10 ** 7, rows)
        p = [[1 + 10 ** 9 * (int(c) + 2) // int(t) for c in row] for row, t in zip(counts, totals)]
        expected = [[sum((x - y) ** 2 // (x + y) for x, y in zip(a, b)) for b in p] for a in p]
        assert pair_distances(counts, totals).tolist() == expected


def test_shares_of_a_very_large_corpus_stay_exact():
    counts, total = np.array([0, 10 ** 14, 3 * 10 ** 14 + 7]), np.array([7 * 10 ** 14 + 1])
    assert shares(counts, total).tolist() == [1 + 10 ** 9 * (int(c) + 2) // int(total[0]) for c in counts]
