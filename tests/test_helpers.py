"""Small helpers: the 8-byte long codec, UTC days and instants."""

from __future__ import annotations

import datetime as dt
import struct

from pyspark.sql import functions as F

from changeflow.sources.logs import bytes_to_long, long_to_bytes, utc_day, utc_instant


def test_long_codec_is_big_endian_twos_complement(spark):
    values = [0, 1, 255, 256, -1, -5, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    rows = df.select("n", long_to_bytes("n").alias("b")).select("n", "b", bytes_to_long("b").alias("back")).collect()
    for r in rows:
        assert bytes(r.b) == struct.pack(">q", r.n)
        assert r.back == r.n


def test_utc_day_and_instant_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.range(1).select(utc_instant("2024-03-15 23:30:00").alias("t")) \
            .select(utc_day("t").alias("d"), F.unix_micros("t").alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2024, 3, 15)
    assert row.us == int(dt.datetime(2024, 3, 15, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
