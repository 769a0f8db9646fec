"""Benchmark passages found by suffix arrays against a search of every window."""

from __future__ import annotations

import random
import re

from changeflow.llm import contamination
from changeflow.llm.contamination import benchmark_overlap, drop_contaminated


def slow(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, own in items:
        own = split(own)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if own else []:
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def tables(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["Aa", "b,", "ÉÉ", "d9", "e", "'f'", "x-y"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 13, 14, 40])) ) + " q%d" % i) for i in range(12)]
    items += [(12, None), (13, ""), (14, "..."), (15, "zz"), (2, items[2][1])]
    docs = [(0, None), (1, ""), (2, "zz"), (3, "ZZ " * 300), (4, items[3][1])]
    for i in range(5, 40):
        text = " ".join(word() for _ in range(rng.choice([0, 20, 300])))
        text += " " + " ".join(rng.choice(items)[1] or "" for _ in range(rng.choice([0, 1, 2])))
        docs.append((i, text + " " + " ".join(word() for _ in range(rng.choice([0, 30])))))
    rows = [(i, t, "mine") for i, t in docs]
    return (docs, items, spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


def test_overlap_equals_brute_force(spark, monkeypatch):
    docs, items, df, benchmark = tables(spark)
    expected = {i: slow(t, items) for i, t in docs}
    for limit in (contamination.ITEM_BYTES, 300):  # in one pass and in several
        monkeypatch.setattr(contamination, "ITEM_BYTES", limit)
        got = {r.doc_id: (r.n_words, sorted(r.hit_words), r["items"], r.contaminated)
               for r in benchmark_overlap(df, benchmark).collect()}
        assert got == expected
    kept = drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in expected.items() if not x[3]}


def test_empty_tables(spark):
    _, _, df, benchmark = tables(spark)
    assert benchmark_overlap(df.limit(0), benchmark).count() == 0
    assert drop_contaminated(df, benchmark.limit(0)).count() == df.count()


def test_text_that_ends_with_a_short_item():
    long, other = (" ".join(f"{c}{i}" for i in range(13)).encode() for c in "ab")
    passages = contamination.Passages([("long", long), ("short", b"c d"), ("other", other)], 13)
    # The search for "long" ends next to the short item's place while that for "other" goes on.
    sizes, hit, items = passages.search([long, *[other] * 6, b"c d"])
    assert sizes == [len(h) for h in hit] == [13] * 7 + [2]
    assert items == [["long"], *[["other"]] * 6, ["short"]]
