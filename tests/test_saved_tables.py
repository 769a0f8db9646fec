"""Tables carried from batch to batch: few rows written, re-runs, pruned lookups, and the ledger of offsets."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from changeflow.session import temporary_tables
from changeflow.sources.logs import log_schema
from changeflow.streaming.ledger import Ledger
from changeflow.streaming.saved import SavedTable
from logs_fixture import at


def rows_on_disk(spark, path):
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/parts").count()


def test_many_batches_equal_a_dictionary_and_stay_small(spark, tmp_path):
    rng, expected, path = random.Random(2), {}, f"{tmp_path}/table"
    table = SavedTable(spark, path, "name string, n int", ["name"], buckets=4)
    frame = lambda rows: spark.createDataFrame(rows, "name string, n int")
    start = {f"k{i}": i for i in range(3000)}
    table.put(0, frame(list(start.items())))
    expected |= start
    for batch in range(1, 16):
        changed = {f"k{rng.randrange(3100)}": rng.randrange(10 ** 6) for _ in range(10)}
        gone = set(rng.sample(sorted(expected), 2)) - set(changed)
        for again in range(1 + (batch % 10 == 0)):   # a batch that is run again changes nothing
            table.put(batch, frame(list(changed.items())), frame([(name, None) for name in gone]))
        expected = {k: v for k, v in (expected | changed).items() if k not in gone}
        if batch == 7:   # another process goes on from here
            table = SavedTable(spark, path, "name string, n int", ["name"], buckets=4)
    assert {r.name: r.n for r in table.read().collect()} == expected
    # The first process leaves its copy of the table; the second one keeps one of its own.
    assert rows_on_disk(spark, path) < 2 * 3100 + 4 * 15 * 12
    assert len(os.listdir(f"{path}/parts")) < 20


def test_lookup_reads_the_folders_of_its_keys(spark, tmp_path):
    table = SavedTable(spark, f"{tmp_path}/table", "name string, day int, n int", ["name", "day"], ["name"], buckets=8)
    rows = spark.createDataFrame([(f"k{i % 50}", i, i) for i in range(200)], "name string, day int, n int")
    table.put(0, rows)
    found = table.read(rows=rows.where("name = 'k7'"))
    assert sorted(r.day for r in found.collect()) == [7, 57, 107, 157]
    scanned = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*_bucket#\d+ (=|IN)", scanned)


def test_ledger_takes_each_record_once(spark, tmp_path):
    """Offsets with gaps in two partitions, across a block's end, come in any order and again at any time."""
    rng = random.Random(5)
    ids = [(p, o) for p in (0, 3) for o in range(65_500, 65_580) if rng.random() < 0.85]
    deliveries = ids + [rng.choice(ids) for _ in range(60)]
    rng.shuffle(deliveries)
    ledger, taken = Ledger(spark, f"{tmp_path}/ledger"), []
    for batch in range(5):
        part = deliveries[batch::5]
        df = spark.createDataFrame([(p, o, at(o % 60), f"u{o}", "i") for p, o in part], log_schema("user_purchases"))
        for again in range(1 + (batch == 3)):
            with temporary_tables(spark):
                new = [(r.log_partition, r.log_offset) for r in ledger.take(df, batch).collect()]
        assert len(new) == len(set(new)) and set(new) == set(part) - set(taken)
        taken += new
        ledger = Ledger(spark, f"{tmp_path}/ledger") if batch == 2 else ledger
    copies, expected = Counter(deliveries), []
    for p, o in sorted(ids):
        if expected and expected[-1][0] == p and expected[-1][2] == o - 1:
            expected[-1][2] = o
            expected[-1][3] += copies[p, o] - 1
        else:
            expected.append([p, o, o, copies[p, o] - 1])
    assert sorted(map(list, ledger.ranges().collect())) == expected
    assert ledger.table.read().agg(F.count("*")).first()[0] == len(expected)


def test_only_copies_that_came_together_are_shuffled(spark, tmp_path):
    """Records that came once are passed on where they were read; their texts are most of a log."""
    ids = [*range(400), 7, 7, 350]
    df = spark.createDataFrame([(0, o, at(o % 60), f"u{o}", "i") for o in ids], log_schema("user_purchases"))
    df.write.parquet(f"{tmp_path}/log")
    with temporary_tables(spark):
        new = Ledger(spark, f"{tmp_path}/ledger").take(spark.read.parquet(f"{tmp_path}/log"), 0)
        assert sorted(r.log_offset for r in new.collect()) == list(range(400))
        plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and re.search(r"Aggregate .*\n\W*Join LeftSemi", plan)
