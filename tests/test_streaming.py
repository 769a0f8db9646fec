"""Streaming jobs on small hand-made mirrors: restarts, replays across batches, a crash mid-batch.

All records below are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from changeflow.sources.logs import log_schema
from changeflow.streaming import jobs
from changeflow.streaming.io import read_batches, read_log_stream, run_stream, write_batch
from logs_fixture import at


def _append(spark, folder: str, log: str, n: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, log_schema(log)).coalesce(1).write.parquet(f"{folder}/slice-{n:03d}")


def test_word_count_stream_survives_restart_and_late_replay(spark):
    base = tempfile.mkdtemp(prefix="wc-stream-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    _append(spark, src, "text_lines", 0, [(0, 1, at(1), None, "a b"), (0, 2, at(2), None, None)])
    _append(spark, src, "text_lines", 1, [(0, 3, at(3), None, "b  ")])
    jobs.run_word_count_stream(spark, f"{src}/*", out, ckpt)
    # replayed copy of offset 1 arrives after the restart, with a new line
    _append(spark, src, "text_lines", 2, [(0, 1, at(1), None, "a b"), (1, 9, at(4), None, "")])
    jobs.run_word_count_stream(spark, f"{src}/*", out, ckpt)
    got = {r.word: r["count"] for r in jobs.read_word_counts(spark, out).collect()}
    assert got == {"a": 1, "b": 2, "": 1}


def test_own_stream_that_keeps_running(spark, tmp_path):
    _append(spark, f"{tmp_path}/src", "text_lines", 0, [(0, 1, at(1), None, "a b"), (0, 2, at(2), None, "a")])
    _append(spark, f"{tmp_path}/src", "text_lines", 1, [(0, 1, at(1), None, "a b"), (0, 3, at(3), None, "b")])
    lines = read_log_stream(spark, f"{tmp_path}/src/*", "text_lines", 1)
    query = jobs.run_word_count_stream(spark, lines, f"{tmp_path}/out", f"{tmp_path}/ckpt", every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = {r.word: r["count"] for r in jobs.read_word_counts(spark, f"{tmp_path}/out").collect()}
    assert got == {"a": 2, "b": 2}


def test_late_vote_is_in_the_history(spark, tmp_path):
    run = (f"{tmp_path}/src/*", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    _append(spark, f"{tmp_path}/src", "colour_votes", 0, [(0, 5, at(5), None, "ann,blue")])
    jobs.run_colour_count_history_stream(spark, *run)
    _append(spark, f"{tmp_path}/src", "colour_votes", 1, [(0, 1, at(1), None, "ann,red")])
    jobs.run_colour_count_history_stream(spark, *run)
    history = jobs.read_colour_history(spark, f"{tmp_path}/out")
    assert sorted((r.log_offset, r.step, r.colour, r["count"]) for r in history.collect()) \
        == [(1, 0, "blue", 0), (1, 1, "red", 1), (5, 1, "blue", 1)]


def test_purchases_get_the_surname_of_their_time(spark, tmp_path):
    """The logs have different numbers of files, and one purchase comes a batch late."""
    changes, buys, out = f"{tmp_path}/changes", f"{tmp_path}/buys", f"{tmp_path}/out"
    for n, row in enumerate([(0, 1, at(1), "u", "A"), (0, 2, at(50), "u", "B")]):
        _append(spark, changes, "user_changes", n, [row])
    for n, minute in enumerate([2, 3, 4]):
        _append(spark, buys, "user_purchases", n, [(0, n, at(minute), "u", "i")])
    for late in (False, True):
        if late:
            _append(spark, buys, "user_purchases", 3, [(0, 3, at(5), "u", "i"), (0, 4, at(51), "u", "i")])
        jobs.run_purchase_enrichment_stream(spark, f"{changes}/*", f"{buys}/*", out, f"{tmp_path}/ckpt")
    got = {r.log_offset: r.last_name for r in jobs.read_enriched(spark, out).collect()}
    assert got == {0: "A", 1: "A", 2: "A", 3: "A", 4: "B"}


def test_colour_stream_retracts_across_batches(spark):
    base = tempfile.mkdtemp(prefix="colour-stream-")
    src, out = f"{base}/src", f"{base}/out"
    _append(spark, src, "colour_votes", 0, [(0, 1, at(1), None, "Ann,Blue"), (0, 2, at(2), None, "bob,green")])
    _append(spark, src, "colour_votes", 1, [(0, 3, at(3), None, "ANN,RED"), (0, 4, at(4), None, "bob,yellow")])
    jobs.run_favourite_colour_stream(spark, f"{src}/*", out, f"{base}/c1")
    jobs.run_colour_count_history_stream(spark, f"{src}/*", out, f"{base}/c2")
    _append(spark, src, "colour_votes", 2, [(0, 5, at(5), None, "bob,red"), (0, 6, at(6), None, "u,")])
    jobs.run_favourite_colour_stream(spark, f"{src}/*", out, f"{base}/c1")
    jobs.run_colour_count_history_stream(spark, f"{src}/*", out, f"{base}/c2")
    got = {r.colour: r["count"] for r in jobs.read_colour_counts(spark, out).collect()}
    assert got == {"blue": 0, "green": 0, "red": 2}
    hist = [(r.log_offset, r.step, r.colour, r["count"])
            for r in jobs.read_colour_history(spark, out).orderBy("log_time", "step").collect()]
    assert hist == [(1, 1, "blue", 1), (2, 1, "green", 1), (3, 0, "blue", 0), (3, 1, "red", 1),
                    (5, 0, "green", 0), (5, 1, "red", 2)]


def test_live_enrichment_stream_keeps_deletes_as_state(spark):
    base = tempfile.mkdtemp(prefix="enrich-stream-")
    changes, buys, out = f"{base}/changes", f"{base}/buys", f"{base}/out"
    _append(spark, changes, "user_changes", 0, [(0, 1, at(1), "u1", "A"), (0, 2, at(2), "u3", "A")])
    _append(spark, buys, "user_purchases", 0, [(0, 1, at(1), "u1", "i1"), (0, 2, at(3), "u2", "i2")])
    jobs.run_purchase_enrichment_stream(spark, f"{changes}/*", f"{buys}/*", out, f"{base}/ckpt")
    _append(spark, changes, "user_changes", 1, [(0, 3, at(4), "u3", None), (0, 4, at(4), "u1", "B")])
    _append(spark, buys, "user_purchases", 1, [(0, 3, at(4), "u3", "i3"), (0, 4, at(5), "u1", "i4")])
    jobs.run_purchase_enrichment_stream(spark, f"{changes}/*", f"{buys}/*", out, f"{base}/ckpt")
    left = {r.log_offset: r.enriched for r in jobs.read_enriched(spark, out, "left").collect()}
    assert left == {1: "Item: i1, Lname: A", 2: "Item: i2, Lname: null", 3: "Item: i3, Lname: null",
                    4: "Item: i4, Lname: B"}
    inner = sorted(r.log_offset for r in jobs.read_enriched(spark, out, "inner").collect())
    assert inner == [1, 4]


def test_crash_between_two_writes_leaves_no_loss_or_repeat(spark):
    base = tempfile.mkdtemp(prefix="crash-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    for n in range(3):
        _append(spark, src, "user_purchases", n, [(0, 10 * n + i, at(n), f"u{i}", f"item{n}") for i in range(3)])
    crashed = []

    def fan_out(batch, batch_id):
        write_batch(batch, f"{out}/left", batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated failure after the first write")
        write_batch(batch.where(F.col("first_name") != "u0"), f"{out}/inner", batch_id)

    stream = read_log_stream(spark, f"{src}/*", "user_purchases", 1)
    with pytest.raises(StreamingQueryException):
        run_stream(stream.writeStream.foreachBatch(fan_out), ckpt)
    run_stream(stream.writeStream.foreachBatch(fan_out), ckpt)
    left = read_batches(spark, f"{out}/left")
    inner = read_batches(spark, f"{out}/inner")
    assert left.count() == 9 and left.select("log_offset").distinct().count() == 9
    assert inner.count() == 6 and inner.select("log_offset").distinct().count() == 6


def test_balances_survive_a_crash_right_after_a_write(spark, tmp_path, monkeypatch):
    src, run = f"{tmp_path}/src", (f"{tmp_path}/out", f"{tmp_path}/ckpt")
    paid = '{"balance": 2, "time": "2024-03-01 10:00:00.000"}'
    _append(spark, src, "account_txns", 0, [(0, 1, at(1), "a", paid), (0, 2, at(2), "b", paid)])
    jobs.run_bank_balance_stream(spark, f"{src}/*", *run)
    _append(spark, src, "account_txns", 1, [(0, 1, at(1), "a", paid), (0, 3, at(3), "a", paid)])

    def write_and_fail(*args):
        write_batch(*args)
        raise RuntimeError("simulated failure after the write")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_batch", write_and_fail)
        with pytest.raises(StreamingQueryException):
            jobs.run_bank_balance_stream(spark, f"{src}/*", *run)
    jobs.run_bank_balance_stream(spark, f"{src}/*", *run)
    got = {r.account: (r["count"], r.balance) for r in jobs.read_balances(spark, run[0]).collect()}
    assert got == {"a": (2, 4.0), "b": (1, 2.0)}


def test_quarantine_parses_each_payload_once(spark, tmp_path, monkeypatch):
    """Made-up payloads, two of them unreadable."""
    plans = []

    def seen(then):
        def write(df, *args):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return then(df, *args)
        return write

    monkeypatch.setattr(jobs, "materialize", seen(jobs.materialize))
    monkeypatch.setattr(jobs, "write_batch", seen(jobs.write_batch))
    paid = '{"balance": 2, "time": "2024-03-01 10:00:00.000"}'
    _append(spark, f"{tmp_path}/src", "account_txns", 0, [(0, 1, at(1), "a", paid), (0, 2, at(2), None, "{}"),
                                                          (0, 3, at(3), "b", "?"), (0, 4, at(4), "b", None)])
    jobs.run_transaction_quarantine_stream(spark, f"{tmp_path}/src/*", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    found = read_batches(spark, f"{tmp_path}/out/quarantine").drop("batch_id")
    assert sorted(tuple(r) for r in found.collect()) == [(0, 2, None, "{}", "missing_field"), (0, 3, "b", "?", "not_json")]
    assert sum(plan.lower().replace("_", "").count("parsejson(") for plan in plans) == 1


def test_every_transaction_publishes_the_balance_after_it(spark, tmp_path):
    run = (f"{tmp_path}/src/*", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    paid = '{"balance": %s, "time": "2024-03-0%d 10:00:00.000"}'
    _append(spark, f"{tmp_path}/src", "account_txns", 0, [(0, 2, at(2), "a", paid % (3, 1)), (0, 1, at(1), "a", paid % (2, 4))])
    jobs.run_running_balance_stream(spark, *run)
    _append(spark, f"{tmp_path}/src", "account_txns", 1, [(0, 2, at(2), "a", paid % (3, 1)), (0, 3, at(3), "a", paid % (-1, 2)),
                                                          (0, 4, at(3), "b", paid % (0, 2))])
    jobs.run_running_balance_stream(spark, *run)
    got = {r.log_offset: (r.key, r["count"], r.balance, r.time.day) for r in
           jobs.read_balance_changelog(spark, f"{tmp_path}/out").collect()}
    assert got == {1: ("a", 1, 2.0, 4), 2: ("a", 2, 5.0, 4), 3: ("a", 3, 4.0, 4), 4: ("b", 1, 0.0, 2)}


def test_target_table_has_one_row_per_live_user(spark, tmp_path):
    run = (f"{tmp_path}/src/*", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    for n, rows in enumerate([[(0, 1, at(1), "u", "A"), (0, 2, at(1), "v", "A")], [(0, 3, at(5), "u", "B")],
                              [(0, 4, at(6), "v", None), (0, 5, at(2), "u", "late")], [(0, 6, at(7), "u", None)]]):
        _append(spark, f"{tmp_path}/src", "user_changes", n, rows)
        jobs.run_user_table_stream(spark, *run)
        table = jobs.read_user_table(spark, f"{tmp_path}/out").select("first_name", "last_name")
        assert sorted((r.first_name, r.last_name) for r in table.collect()) \
            == [[("u", "A"), ("v", "A")], [("u", "B"), ("v", "A")], [("u", "B")], []][n]
    assert jobs.read_user_table(spark, f"{tmp_path}/out").count() == 0


def test_surnames_count_each_buyer_once(spark, tmp_path):
    """A buyer comes back after a restart, buys under a second surname, and a purchase is delivered again."""
    changes, buys, out = f"{tmp_path}/changes", f"{tmp_path}/buys", f"{tmp_path}/out"
    slices = [([(0, 1, at(1), "u", "A"), (0, 2, at(1), "v", "A")],
               [(0, 1, at(2), "u", "i"), (0, 2, at(2), "w", "i"), (0, 3, at(3), "v", "i")]),
              ([(0, 3, at(5), "u", ""), (0, 4, at(8), "v", None)],
               [(0, 1, at(2), "u", "i"), (0, 4, at(4), "u", "i"), (0, 5, at(6), "u", "i"), (0, 6, at(9), "v", "i")])]
    for n, (changed, bought) in enumerate(slices):
        _append(spark, changes, "user_changes", n, changed)
        _append(spark, buys, "user_purchases", n, bought)
        jobs.run_surname_purchase_stream(spark, f"{changes}/*", f"{buys}/*", out, f"{tmp_path}/ckpt")
    assert {tuple(r) for r in jobs.read_surname_purchases(spark, out).collect()} == {("A", 3, 2), ("", 1, 1), (None, 2, 2)}


def test_alerts_compare_with_all_earlier_transactions(spark, tmp_path):
    """Made-up amounts: exactly ten times the mean is no alert, one cent more is."""
    pay = lambda n, amount: (0, n, at(n), "a", f'{{"balance": {amount}, "time": "2024-03-01 10:00:00.000"}}')
    run = (f"{tmp_path}/src/*", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    _append(spark, f"{tmp_path}/src", "account_txns", 0, [pay(n, (-1) ** n) for n in range(6)] + [pay(6, 500)])
    jobs.run_transaction_alerts_stream(spark, *run, least=7)
    _append(spark, f"{tmp_path}/src", "account_txns", 1, [pay(6, 500), pay(7, 722.86), pay(8, -10000)])
    jobs.run_transaction_alerts_stream(spark, *run, least=7)
    found = jobs.read_alerts(spark, f"{tmp_path}/out").collect()
    assert [(r.log_offset, r.amount, round(r.usual, 4)) for r in sorted(found, key=lambda r: r.log_offset)] \
        == [(7, 722.86, 72.2857), (8, -10000.0, 153.6075)]


def test_saved_state_and_clean_copies(spark, tmp_path):
    source, out = f"{tmp_path}/src", f"{tmp_path}/out"
    for n, rows in enumerate([[(0, 1, at(1), None, "a b"), (0, 2, at(2), None, "a")], [(0, 2, at(2), None, "a"), (0, 4, at(3), None, "")]]):
        _append(spark, source, "text_lines", n, rows)
        jobs.run_word_count_stream(spark, f"{source}/*", out, f"{tmp_path}/words")
        jobs.run_log_copy_stream(spark, f"{source}/*", "text_lines", out, f"{tmp_path}/copy")
    assert {(r.store, r.key, r["count"]) for r in jobs.application_state(spark, out).collect()} \
        == {("word-count", "a", 2), ("word-count", "b", 1), ("word-count", "", 1)}
    assert sorted(tuple(r) for r in jobs.read_ledgers(spark, out, ["text_lines"]).collect()) \
        == [("text_lines", 0, 1, 2, 1), ("text_lines", 0, 4, 4, 0)]
    assert sorted(r.log_offset for r in read_batches(spark, f"{out}/text_lines").collect()) == [1, 2, 4]
