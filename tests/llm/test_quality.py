"""Text counts against a plain count, and the promise on good texts lost."""

from __future__ import annotations

import math
import random
import re

from changeflow.llm.quality import binomial_tail, judge_quality, text_counts


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    inside = set()
    for i in range(len(words) - 4):
        if any(words[i:i + 5] == words[j:j + 5] for j in range(len(words) - 4) if i != j):
            inside.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_counts():
    rng = random.Random(2)
    texts = [None, "", " \n\n", "é", "a b c d e a b c d e", "a " * 30]
    texts += ["".join(rng.choice(["a ", "b ", "é ", "#", "\n", "\x0b", "cc "]) for _ in range(rng.choice([9, 90])))
              for _ in range(60)]
    for text in texts:
        assert text_counts(None if text is None else text.encode())[:6] == slow_counts(text), repr(text)


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 50, 0.1), (3, 90, 0.05), (9, 400, 0.04)]:
        exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(binomial_tail(k, n, p), exact, rel_tol=1e-9)


def test_rules_spare_good_texts(spark):
    rng = random.Random(4)
    rows, marks = [], []
    for i in range(4000):
        bad = i % 5 == 0
        words = ["".join(rng.choice("abcdefghij") for _ in range(5)) + "#" * (bad * 3) for _ in range(40)]
        rows.append((i, " ".join(words), "en" if i % 2 else None, "clash"))
        marks.append((i, int(not bad) if i % 3 else None))
    rows += [(9001, None, "en", ""), (9002, "", "xx", ""), (9003, "too few words", "en", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, stratum string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(df, labels).collect()}
    assert len(got) == len(rows)
    assert not any(got[i].kept for i in range(0, 4000, 5))
    assert sum(not got[i].kept for i in range(4000) if i % 5) <= 0.02 * 3200
    assert [(got[i].base_failed, got[i].kept) for i in (9001, 9002, 9003)] == [(True, False)] * 3


def test_a_few_hundred_labels_per_language_are_enough(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1800):
        bad = i % 20 == 0
        words = ["".join(rng.choice("abcdefghij") for _ in range(5)) + " |" * (bad and j % 3 == 0) for j in range(60)]
        rows.append((i, " ".join(words), ("de", "fr", "es", "en")[i % 4 if i % 20 else i // 20 % 4], int(not bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = {r.doc_id: r.kept for r in judge_quality(df.drop("quality"), df.select("doc_id", "quality")).collect()}
    assert got == {i: bool(good) for i, _, _, good in rows}


def test_too_few_labels_prove_nothing(spark):
    rows = [(i, "symbols ### everywhere ### " * 2 + " ".join(f"w{i}{j}" for j in range(30)), "en") for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")
    assert all(r.kept for r in judge_quality(df, labels).collect())


def test_no_labels_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "one two three four five six seven eight nine ten", None)],
                               "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in judge_quality(df, labels).collect()] == [True]
    assert judge_quality(df.limit(0), labels).count() == 0
