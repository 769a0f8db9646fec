"""Payload rules on hand-made records, and trims that stay fast on long lines."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from changeflow.functions.text import words
from changeflow.functions.txns import parse_payload, payload_fields
from changeflow.functions.votes import bad_reason
from changeflow.plans import balances
from changeflow.sources.logs import log_schema
from logs_fixture import at

TIME = '"time": "2024-03-01 10:00:00.000"'


@pytest.mark.parametrize("balance, amount", [
    ('"NaN"', 0.0), ('"Infinity"', 0.0), ('"12d"', 0.0), ('"12.5"', 12.5), ('"-3"', -3.0), ("1e2", 100.0),
    ("true", 1.0), ("false", 0.0), ('"n/a"', 0.0)])
def test_amounts(spark, balance, amount):
    df = spark.createDataFrame([(f'{{"balance": {balance}, {TIME}}}',)], "payload string")
    row = parse_payload(df).select(payload_fields(F.col("_v"))["amount"].alias("a")).first()
    assert row.a == amount


def test_text_after_the_object_is_not_json(spark):
    good = f'{{"balance": 1, {TIME}}}'
    odd = [good + end for end in (" garbage", good, "}", "}} garbage", ',"x":1', ',"p":{"balance": 9}', "," + good, "]")]
    df = spark.createDataFrame([(text,) for text in (good, *odd, "", None)], "payload string")
    rows = parse_payload(df).select(payload_fields(F.col("_v"))["reason"].alias("r")).collect()
    assert [r.r for r in rows] == [None] + ["not_json"] * 10


def test_balances_of_odd_payloads(spark, tmp_path):
    """Made-up records: a repeated field counts with its last value, and huge amounts keep an account overdrawn."""
    amounts = ['-5', '-1e17', '"NaN"']
    rows = [(0, i, at(i), "a", f'{{"balance": {x}, {TIME}}}') for i, x in enumerate(amounts)]
    rows += [(0, 8, at(8), "b", f'{{"balance": 1, "balance": 2, {TIME}}}'), (0, 9, at(9), "b", "{} x")]
    spark.createDataFrame(rows, log_schema("account_txns")).write.parquet(f"{tmp_path}/account_txns.parquet")
    folder = str(tmp_path)
    assert {r.account: (r["count"], r.balance) for r in balances.bank_balance(spark, folder).collect()} \
        == {"a": (3, -1e17 - 5), "b": (1, 2.0)}
    assert [r.log_offset for r in balances.transaction_quarantine(spark, folder).collect()] == [9]
    assert [(r.log_offset, r.balance) for r in balances.overdraft_events(spark, folder).collect()] == [(0, -5.0)]


def test_long_inner_runs_take_no_time(spark):
    df = spark.createDataFrame([("a" + " " * 100_000 + "b" + "," * 100_000 + "c",)], "line string").coalesce(1)
    df.select(F.size(words("line"))).collect()
    start = time.perf_counter()
    assert df.select(F.size(words("line")), bad_reason("line")).collect() == [(100_001, None)]
    assert time.perf_counter() - start < 5
