"""Hand-made logs with odd rows, checked against expected results worked out by hand.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt


from changeflow.functions.text import words
from changeflow.plans import balances, colours, enrichment, words as W
from logs_fixture import at, write_logs


def test_tokens_split_on_single_spaces(spark):
    cases = {
        "A b": ["a", "b"], "a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"],
        "": [""], "   ": [], "a\tb": ["a\tb"], "a \n": ["a", "\n"], "Ünï CODE": ["ünï", "code"],
        "x y z": ["x y", "z"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.toks for r in df.select("line", words("line").alias("toks")).collect()}
    assert got == cases
    assert spark.createDataFrame([(None,)], "line string").select(words("line")).first()[0] is None


def test_word_count_counts_records_once(spark):
    lines = [(0, 1, at(1), None, "a  b"), (0, 1, at(1), None, "a  b"),  # replayed copy
             (0, 2, at(2), "src", " a"), (1, 5, at(3), None, "A"), (1, 6, at(4), None, None),
             (1, 7, at(5), None, "   "), (1, 8, at(6), None, "")]
    d = write_logs(spark, {"text_lines": lines})
    got = {r.word: r["count"] for r in W.word_count(spark, d).collect()}
    assert got == {"a": 3, "": 3, "b": 1}
    assert W.run_word_count(spark, d, d + "/out") == {"records": 6, "null_line": 1}
    back = spark.read.parquet(d + "/out/word_counts").collect()
    assert {r.key: int.from_bytes(r.value, "big", signed=True) for r in back} == got
    assert all(len(r.value) == 8 for r in back)


VOTES = [  # (offset, minutes, line)
    (1, 1, "Ann,Blue"), (2, 2, "bob,green"), (3, 3, "ANN,RED"), (4, 4, "cy,red,extra"),
    (5, 5, "bob,yellow"), (6, 6, "no comma"), (7, 7, "dee, red"), (8, 8, "cy,red"),
    (9, 9, "u,"), (10, 10, ","), (11, 11, "u,,red"), (12, 12, None), (13, 13, ",red"),
]


def _votes(spark):
    rows = [(0, o, at(m), None, line) for o, m, line in VOTES] + [(0, 8, at(8), None, "cy,red")]
    return write_logs(spark, {"colour_votes": rows})


def test_favourite_colour_keeps_zero_and_ignores_invalid(spark):
    d = _votes(spark)
    got = {r.colour: r["count"] for r in colours.favourite_colour(spark, d).collect()}
    assert got == {"blue": 0, "green": 1, "red": 3}  # ann, cy and the empty user
    bad = {r.log_offset: r.reason for r in colours.vote_quarantine(spark, d).collect()}
    assert bad == {9: "missing_field", 10: "missing_field", 12: "null_line"}
    cur = {r.user: r.colour for r in colours.vote_current(spark, d).collect()}
    assert cur == {"ann": "red", "bob": "green", "cy": "red", "": "red"}


def test_colour_history_retracts_then_adds(spark):
    d = _votes(spark)
    got = [(r.log_offset, r.step, r.colour, r["count"])
           for r in colours.colour_count_history(spark, d).orderBy("log_time", "step").collect()]
    assert got == [(1, 1, "blue", 1), (2, 1, "green", 1), (3, 0, "blue", 0), (3, 1, "red", 1),
                   (4, 1, "red", 2), (8, 0, "red", 1), (8, 1, "red", 2), (13, 1, "red", 3)]
    flow = {(r.from_colour, r.to_colour): r.votes for r in colours.colour_flow(spark, d).collect()}
    assert flow == {(None, "blue"): 1, (None, "green"): 1, ("blue", "red"): 1, (None, "red"): 2}


def _txn(user, balance, time, extra=""):
    return '{"user":"%s","balance":%s,"time":"%s"%s}' % (user, balance, time, extra)


TXNS = [  # (offset, minutes, account, payload)
    (1, 1, "a", _txn("a", "100.0", "2021-01-02 10:00:00.000")),
    (2, 2, "b", _txn("b", "50.0", "2020-06-01 00:00:00.000")),
    (3, 3, "a", _txn("a", "25.5", "2021-01-01 09:00:00.000")),
    (4, 4, "a", _txn("a", "-200.0", "2021-01-03 08:00:00.123")),
    (5, 5, None, _txn("x", "7.0", "2021-01-04 00:00:00.000")),
    (6, 6, "c", _txn("c", '"12.5"', "2024-02-30 10:00:00.000")),
    (7, 7, "c", _txn("c", "true", "2024-03-01 10:00:00.000")),
    (8, 8, "c", _txn("c", "null", "2024-03-01 10:00:00.000")),
    (9, 9, "c", _txn("c", '"n/a"', "2024-03-01 10:00:00.000", ',"channel":"atm"')),
    (10, 10, "c", _txn("c", "1.0", "2024-03-01 25:00:00.000")),
    (11, 11, "c", _txn("c", "1.0", "2024-03-01 10:00:00.5")),
    (12, 12, "c", _txn("c", "1.0", "2024-03-01T10:00:00.000Z")),
    (13, 13, "c", '{"user":"c","time":"2024-03-01 10:00:00.000"}'),
    (14, 14, "c", '{"user":"c","balance":1.0,"time":"2024-03'),
    (15, 15, "c", "[1, 2]"),
    (16, 16, "c", None),
    (17, 17, "A", _txn("A", "1.0", "2024-03-02 00:00:00.000")),
    (18, 18, "c", _txn("c", "1.0", "0000-01-01 00:00:00.000")),
]


def test_bank_balance_fold_and_bad_records(spark):
    rows = [(0, o, at(m), acc, p) for o, m, acc, p in TXNS] + [(0, 1, at(1), "a", TXNS[0][3])]
    d = write_logs(spark, {"account_txns": rows})
    got = {r.account: (r["count"], r.balance, r.time) for r in balances.bank_balance(spark, d).collect()}
    assert got == {
        "a": (3, -74.5, dt.datetime(2021, 1, 3, 8, 0, 0, 123000)),
        "b": (1, 50.0, dt.datetime(2020, 12, 1)),
        "c": (4, 13.5, dt.datetime(2024, 3, 1, 10)),
        "A": (1, 1.0, dt.datetime(2024, 3, 2)),
    }
    bad = {r.log_offset: r.reason for r in balances.transaction_quarantine(spark, d).collect()}
    assert bad == {10: "bad_time", 11: "bad_time", 12: "bad_time", 13: "missing_field",
                   14: "not_json", 15: "not_json", 18: "bad_time"}
    ingest = {r.log_offset: (r.holder, r.amount, r.time) for r in balances.transaction_ingest(spark, d).collect()}
    assert ingest[6] == ("c", 12.5, dt.datetime(2024, 2, 29, 10))
    assert ingest[5][1] == 7.0 and sorted(ingest) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 17]
    running = {r.log_offset: (r["count"], r.balance) for r in balances.transaction_running_balance(spark, d).collect()}
    assert running[3] == (2, 125.5) and running[4] == (3, -74.5)
    over = [r.log_offset for r in balances.overdraft_events(spark, d).collect()]
    assert over == [4]
    late = {r.log_offset: r.account_time for r in balances.late_transactions(spark, d).collect()}
    assert late == {2: dt.datetime(2020, 12, 1), 3: dt.datetime(2021, 1, 2, 10)}
    pub = {r.key: r.value for r in balances.balance_publish(spark, d).collect()}
    assert pub["a"] == '{"count":3,"balance":-74.5,"time":"2021-01-03 08:00:00.123"}'


def test_enrichment_final_and_as_of_arrival(spark):
    # user changes and purchases interleaved; None as last_name deletes the user
    events = [(1, "user", "u1", "A"), (2, "buy", "u1", "i1"), (3, "buy", "u2", "i2"), (4, "user", "u1", "B"),
              (5, "buy", "u1", "i3"), (6, "buy", "u3", "i4"), (7, "user", "u3", "A"), (8, "user", "u3", None),
              (9, "buy", "u3", "i5"), (10, "user", "u4", "C"), (11, "user", "u4", None), (12, "buy", "u4", "i6")]
    users = [(0, s, at(s), k, v) for s, log, k, v in events if log == "user"]
    buys = [(0, s, at(s), k, v) for s, log, k, v in events if log == "buy"]
    d = write_logs(spark, {"user_changes": users, "user_purchases": buys})
    final = {r.log_offset: (r.last_name, r.enriched) for r in enrichment.purchase_enrichment(spark, d).collect()}
    live = {r.log_offset: r.last_name for r in enrichment.purchase_enrichment_live(spark, d).collect()}
    assert final[2] == ("B", "Item: i1, Lname: B") and final[3] == (None, "Item: i2, Lname: null")
    assert live == {2: "A", 3: None, 5: "B", 6: None, 9: None, 12: None}
    why = {r.log_offset: r.reason for r in enrichment.unmatched_purchases(spark, d).collect()}
    assert why == {3: "unknown", 6: "unknown", 9: "deleted", 12: "deleted"}
    table = {r.first_name: r.last_name for r in enrichment.user_table_current(spark, d).collect()}
    assert table == {"u1": "B"}
    compacted = sorted(r.log_offset for r in enrichment.user_changes_compact(spark, d).collect())
    assert compacted == [4, 8, 11]
    hist = [(r.first_name, r.last_name, r.from_offset, r.valid_to)
            for r in enrichment.user_table_history(spark, d).orderBy("from_offset").collect()]
    assert hist == [("u1", "A", 1, at(4).replace(tzinfo=None)), ("u1", "B", 4, None),
                    ("u3", "A", 7, at(8).replace(tzinfo=None)), ("u4", "C", 10, at(11).replace(tzinfo=None))]
    drift = [r.log_offset for r in enrichment.enrichment_drift(spark, d).collect()]
    assert drift == [2]


def test_purchase_enrichment_job_writes_both_logs(spark):
    users = [(0, 1, at(1), "alex", "rivera")]
    buys = [(0, 2, at(2), "alex", "stream course"), (0, 3, at(3), "other", "x")]
    d = write_logs(spark, {"user_changes": users, "user_purchases": buys})
    enrichment.run_enrichment(spark, d, d + "/out")
    inner = spark.read.parquet(d + "/out/enriched_inner").collect()
    left = spark.read.parquet(d + "/out/enriched_left").collect()
    assert [(r.key, r.value) for r in inner] == [("alex", "Item: stream course, Lname: rivera")]
    assert len(left) == 2


def test_utc_days_ignore_session_zone(spark):
    d = _votes(spark)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = {r.day for r in colours.colour_counts_daily(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == {dt.date(2024, 3, 1)}


def test_merge_jobs_equal_full_recompute(spark, sf001):
    a = W.word_count_merge(spark, sf001).exceptAll(W.word_count(spark, sf001)).count()
    b = balances.balance_merge(spark, sf001).select("account", "count", "time") \
        .exceptAll(balances.bank_balance(spark, sf001).select("account", "count", "time")).count()
    assert a == 0 and b == 0
    got = {r.colour: r["count"] for r in colours.favourite_colour_merge(spark, sf001).collect()}
    assert got == {r.colour: r["count"] for r in colours.favourite_colour(spark, sf001).collect()}
