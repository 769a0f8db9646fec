"""The bucketed running aggregate against a brute-force prefix computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from changeflow.operators.running import running


def test_running_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(12)}"
        rows.append((key, rnd.randrange(50), i, rnd.choice([None, rnd.randrange(-5, 9)])))
    df = spark.createDataFrame(rows, "k string, b long, seq long, v long")
    measures = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "mx": ("max", F.col("v")),
                "mn": ("min", F.col("seq"))}
    cases = [dict(bucket=F.floor(F.col("b") / 7)), dict(ranges=7), dict()]
    for inclusive, how in [(inc, how) for inc in (True, False) for how in cases]:
        got = running(df, ["k"], ["b", "seq"], measures, inclusive=inclusive, **how).collect()
        by_key = {}
        for r in sorted(rows, key=lambda r: (r[1], r[2])):
            by_key.setdefault(r[0], []).append(r)
        expect = {}
        for key, seq in by_key.items():
            for j, r in enumerate(seq):
                part = seq[: j + 1] if inclusive else seq[:j]
                vals = [x[3] for x in part if x[3] is not None]
                expect[r[2]] = (len(part), sum(vals), max(vals) if vals else None,
                                min((x[2] for x in part), default=None))
        assert {r.seq: (r.n, r.s, r.mx, r.mn) for r in got} == expect


def test_reverse_order_with_range_buckets(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, seq long")
    got = running(df, ["k"], [F.col("seq").desc()], {"after": ("min", F.col("seq"))},
                  inclusive=False, ranges=9).collect()
    expect = {(k, s): (s + 1 if s + 1 < (300 if k == "hot" else 5) else None) for k, s in rows}
    assert {(r.k, r.seq): r.after for r in got} == expect


def test_adaptive_ranges_match_brute_force(spark):
    rows = [("hot", i % 37, i, i % 5) for i in range(2000)] + [(f"k{i % 9}", i % 11, 5000 + i, 1) for i in range(90)]
    df = spark.createDataFrame(rows, "k string, b long, seq long, v long")
    conf = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = running(df, ["k"], ["b", "seq"], {"s": ("sum", F.col("v"))}).collect()
        ranged = df.repartitionByRange("k", "b", "seq").select(F.spark_partition_id().alias("r"), "k")
        buckets = {r.k: r.n for r in ranged.groupBy("k").agg(F.countDistinct("r").alias("n")).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert buckets["hot"] > 1  # the hot key is split over several ranges
    expect, total = {}, {}
    for k, b, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        total[k] = total.get(k, 0) + v
        expect[seq] = total[k]
    assert {r.seq: r.s for r in got} == expect


def test_running_goes_on_from_earlier_values(spark):
    rows = [("hot", i, i % 7) for i in range(200)] + [("new", i, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    start = spark.createDataFrame([("hot", 10, 1000, 5), ("absent", 3, 3, 3)], "k string, n long, s long, mx long")
    got = running(df, ["k"], ["seq"], {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "mx": ("max", F.col("v"))},
                  ranges=5, start=start).collect()
    before = {"hot": (10, 1000, 5), "new": (0, 0, 0)}
    expect = {}
    for k, seq, _ in rows:
        vals = [v for key, at, v in rows if key == k and at <= seq]
        n, s, mx = before[k]
        expect[k, seq] = (n + len(vals), s + sum(vals), max(mx, *vals))
    assert {(r.k, r.seq): (r.n, r.s, r.mx) for r in got} == expect
