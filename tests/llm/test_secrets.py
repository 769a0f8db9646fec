"""Known forms against plain searches, and random strings told from long words.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from changeflow.llm.secrets import cutoffs, find_secrets

BASE = [("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?"""
         r"""\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]


def test_spans(spark):
    rng = random.Random(9)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    prose = "the ordering of things and stones on the internationalisation of antidisestablishmentarianism "
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    planted = pick(alphabet, 64)
    texts = [None, "", "é Token = 'abc12' PASSWORD:abcdef", "é password=" + "x" * 50, "AKIA" + "Z" * 15, "AKIA" + "Z7" * 9,
             "ñ " + pick("0123456789abcdef", 40) + " api_key: 'a.b-c_d='", prose * 30, prose + planted + " é",
             "abcdefghijklmnopqrstuvwxyz0123456789 " + "ab" * 40, "token token=token=secret", "x " * 200_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(df).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), rank, kind, m.end()) for rank, (kind, form, least) in enumerate(BASE)
                    for m in re.finditer(form, text or "") if len(m[1]) >= least]
        known = [s for s in got[i] if s[0] != "random"]
        assert known == [(kind, start, end) for start, _, kind, end in sorted(expected)], text
        extra = [text[a:b] for kind, a, b in got[i] if kind == "random"]
        assert extra == ([planted] if planted in (text or "") else [])


def test_single_keys_among_long_words(spark):
    rng = random.Random(5)
    words = [w.strip(",.") for w in "the ordering of things under international law and the history of some smaller towns near "
             "rivers where people used to build their houses from stone".split()]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts, planted = [], {}
    for i in range(1500):
        parts = [rng.choice(words) for _ in range(60)]
        for _ in range(4):
            parts.insert(rng.randrange(60), rng.choice("-_/").join(rng.choice(words) for _ in range(rng.randint(5, 9))))
        parts.append("Order-" + "".join(rng.choice("0123456789") for _ in range(20)))
        if i % 300 == 7:
            planted[i] = "".join(rng.choice(letters) for _ in range((20, 24, 32, 40, 20)[i // 300]))
            parts.insert(30, planted[i])
        texts.append(" ".join(parts))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in find_secrets(df).where("size(spans) > 0").collect()}
    assert found == {i: [key] for i, key in planted.items()}


def test_cutoffs_follow_the_rule():
    # 98 strings without evidence and two with p = 1e-4: 1e-4 <= 0.01 * 2 / 100.
    assert cutoffs([(5, 0, 98), (5, 40, 2), (6, 10, 50)], 0.01) == {5: 40}


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
