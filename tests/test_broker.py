"""The applications on broker records: bytes in, bytes out, a restart, and queries that keep running."""

from __future__ import annotations

import struct
import threading

from changeflow.streaming import jobs
from changeflow.streaming.broker import latest_results, published, run_applications
from logs_fixture import at

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def test_applications_publish_bytes_and_take_up_new_records(spark, tmp_path):
    paid = b'{"balance": 2.5, "time": "2024-03-01 10:00:00.000"}'
    first = [("text_lines", 0, 1, at(1), None, b"Red red"), ("colour_votes", 0, 1, at(1), None, b"ann,red"),
             ("account_txns", 0, 1, at(1), b"a", paid), ("user_changes", 0, 1, at(1), b"u", b"A"),
             ("user_purchases", 0, 1, at(2), b"u", b"tea"), ("user_purchases", 0, 2, at(2), b"v", b"tea")]
    second = [*first[2:3], ("text_lines", 0, 2, at(3), None, "é red".encode()), ("colour_votes", 0, 2, at(3), None, b"ANN,blue"),
              ("account_txns", 0, 2, at(3), b"a", paid), ("user_changes", 0, 2, at(3), b"u", None),
              ("user_purchases", 0, 3, at(4), b"u", b"cup")]
    append = lambda n, rows: spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/records/{n}")
    out, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    append(0, first)
    records = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/records/*")
    run_applications(spark, records, out, checkpoint)
    running = run_applications(spark, records, out, checkpoint, every="1 second")
    try:
        append(1, second)
        for query in running:
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in running:
            query.stop()
    sent = published(spark, out)
    words = sent.where("topic = 'word-count-output'").orderBy("position").collect()
    assert [struct.unpack(">q", bytes(r.value))[0] for r in words if bytes(r.key) == b"red"] == [2, 3]
    assert sent.where("topic = 'bank-balance'").count() == 2
    got = {(r.topic, r.key): (r["count"], r.balance, r.enriched) for r in latest_results(sent).collect()}
    assert got == {
        ("word-count-output", "red"): (3, None, None), ("word-count-output", "é"): (1, None, None),
        ("favourite-color-output", "red"): (0, None, None), ("favourite-color-output", "blue"): (1, None, None),
        ("bank-balance", "a"): (2, 5.0, None),
        ("user-purchase-enriched-inner-join", "u"): (None, None, "Item: tea, Lname: A"),
        ("user-purchase-enriched-left-join", "u"): (None, None, "Item: cup, Lname: null"),
        ("user-purchase-enriched-left-join", "v"): (None, None, "Item: tea, Lname: null")}


def test_applications_run_side_by_side(spark, tmp_path, monkeypatch):
    """Each one waits until all four are at work."""
    together = threading.Barrier(4)
    for name in ("word_count", "favourite_colour", "running_balance", "purchase_enrichment"):
        monkeypatch.setattr(jobs, f"run_{name}_stream", lambda *_: together.wait(timeout=20))
    records = spark.createDataFrame([], SCHEMA)
    assert sorted(run_applications(spark, records, f"{tmp_path}/out", f"{tmp_path}/checkpoint")) == [0, 1, 2, 3]
