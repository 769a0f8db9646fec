"""Pseudonyms keep formats, stay linked and distinct.  All personal data are made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from changeflow.llm.pii import permuted_text, pseudonym, pseudonymise


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


CARD = "4556737586899855"
VALUES = ["ann.b7@mail.example.com", CARD, "-".join(CARD[i:i + 4] for i in range(0, 16, 4)), "+1 (524) 555-5024",
          "(366) 555-9807", "123-45-6789", "2024-02-29", "29.02.2024", "02/29/2024", "10.20.30.40"]
CLEAN = ["1234567890123456", "999.1.2.3", "2023-02-30", "version 2.0 of 2024", "a@b", "3.14", "1,000,000", "@@@", "1" * 50]


def test_every_kind(spark):
    assert luhn(CARD)
    df = spark.createDataFrame([(i, f"é {v}, {v} ñ") for i, v in enumerate(VALUES)], "id int, text string")
    got = [r.text for r in pseudonymise(df, "k").orderBy("id").collect()]
    new = []
    for value, text in zip(VALUES, got):
        parts = re.fullmatch("é (.*), (.*) ñ", text)
        assert parts[1] == parts[2] != value
        assert value == "10.20.30.40" or shape(parts[1]) == shape(value)
        new.append(parts[1])
    assert luhn(new[1]) and new[2].replace("-", "") == new[1]
    a, b, c = new[6], new[7].split("."), new[8].split("/")
    assert a == f"{b[2]}-{b[1]}-{b[0]}" == f"{c[2]}-{c[0]}-{c[1]}"
    assert all(int(x) < 256 for x in new[9].split("."))
    again = [r.text for r in pseudonymise(df, "another").orderBy("id").collect()]
    assert all(x != y for x, y in zip(got, again))


def test_other_texts_stay(spark):
    rows = [(t, 5) for t in [None, "", *CLEAN, "word " * 100_000, "x" * 1_000_000]]
    df = spark.createDataFrame(rows, "text string, _other int")
    assert [tuple(r) for r in pseudonymise(df, "k").collect()] == rows
    assert pseudonymise(df.limit(0), "k").count() == 0


def test_different_values_stay_different(spark):
    codes = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("c"))
    assert codes.select(permuted_text(F.col("c"), "k", "x").alias("p")).where("p rlike '^[0-9]{4}$'").distinct().count() == 10_000
    days = [(str(date(1900, 1, 1) + timedelta(i)),) for i in random.Random(1).sample(range(72_900), 5000)]
    found = spark.createDataFrame(days, "c string").select(pseudonym(F.col("c"), "k").alias("p"))
    assert found.distinct().count() == 5000


def test_values_end_where_the_next_number_begins(spark):
    phones = ["+1 (524) 555-5024", "(366) 555-9807", "+33 1 23 45 67 89", "+49 30 1234 5678", "+44 20 7946 0958", "030 1234 5678"]
    values = [*VALUES, " ".join(CARD[i:i + 4] for i in range(0, 16, 4)), *phones]
    alone = [r.p for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
             .orderBy("i").select(pseudonym(F.col("text"), "k").alias("p")).collect()]
    assert all(a != v for a, v in zip(alone, values))
    after = [("2024", "2024"), ("7", "7"), ("123", "123"), *((values[i], alone[i]) for i in (3, 5, 6, 7, 8, 9))]
    rows = [(f"{v} {a}", f"{p} {b}") for v, p in zip(values, alone) for a, b in after]
    got = pseudonymise(spark.createDataFrame(rows, "text string, expected string"), "k").collect()
    wrong = [(row, r.text, r.expected) for row, r in zip(rows, got) if r.text != r.expected]
    assert not wrong


def test_a_phone_number_is_linked_however_it_is_written(spark):
    spellings = [["+1 524 555 5024", "+15245555024", "+1 (524) 555-5024", "+1-524-555-5024", "1-524-555-5024", "(524) 555-5024",
                  "524.555.5024"],
                 ["+49 30 12345678", "+493012345678", "+49 (0)30 1234 5678", "030 12345678", "(030) 1234 5678"]]
    for code, forms in zip(("1", "49"), spellings):
        rows = spark.createDataFrame([(i, f"call {v}, now") for i, v in enumerate(forms)], "i int, text string")
        got = [r.text.removeprefix("call ").removesuffix(", now") for r in pseudonymise(rows, "k").orderBy("i").collect()]
        assert [shape(g) for g in got] == [shape(v) for v in forms]
        assert all(g.startswith(f"+{code}") for g, v in zip(got, forms) if v.startswith("+"))
        last = {re.sub(r"\D", "", g)[-10:] for g in got}
        assert len(last) == 1 and not last & {re.sub(r"\D", "", v)[-10:] for v in forms}, got


def test_social_security_numbers_stay_valid_and_different(spark):
    rng = random.Random(4)
    numbers = {f"{rng.choice([1, 665, 667, 899, rng.randint(1, 665)]):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
               for _ in range(3000)}
    found = spark.createDataFrame([(n,) for n in numbers], "n string").select(pseudonym(F.col("n"), "k").alias("p")).collect()
    assert len({r.p for r in found}) == len(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", r.p) for r in found)
