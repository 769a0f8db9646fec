"""Record logs mirrored into Parquet: declared schemas, reading and writing.

A topic mirror holds one row per delivered record with the envelope
``log_partition INT, log_offset BIGINT, log_time TIMESTAMP`` plus the record's
key and value columns.  ``(log_partition, log_offset)`` identifies a record; a
replayed delivery is an exact copy of every column, so de-duplicating whole
rows that include the envelope removes replays and nothing else.

Arrival order across partitions is only known through
``(log_time, log_partition, log_offset)``; every order-sensitive job uses that
triple, exposed here as :data:`ARRIVAL`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = [
    T.StructField("log_partition", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("log_time", T.TimestampType(), False),
]

# Key and value columns of each log, after the envelope.
LOG_FIELDS = {
    "text_lines": ("line_key", "line"),
    "colour_votes": ("vote_key", "line"),
    "account_txns": ("account", "payload"),
    "user_changes": ("first_name", "last_name"),
    "user_purchases": ("first_name", "item"),
}

ARRIVAL = ["log_time", "log_partition", "log_offset"]
RECORD_ID = ["log_partition", "log_offset"]


def log_schema(log: str) -> T.StructType:
    """The declared schema of a log mirror; nothing is inferred from files."""
    key, value = LOG_FIELDS[log]
    return T.StructType(ENVELOPE + [
        T.StructField(key, T.StringType(), True),
        T.StructField(value, T.StringType(), True),
    ])


def log_path(logs_dir: str, log: str) -> str:
    return f"{logs_dir.rstrip('/')}/{log}.parquet"


def read_log(spark: SparkSession, logs_dir: str, log: str) -> DataFrame:
    """Read a log mirror under its declared schema (stored rows, copies included)."""
    return spark.read.schema(log_schema(log)).parquet(log_path(logs_dir, log))


def distinct_records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per record: drop replayed deliveries.

    Only the envelope id and the requested columns are kept, and whole rows are
    de-duplicated.  Because copies agree in every column this equals
    de-duplicating on ``(log_partition, log_offset)``, but it plans as a hash
    aggregate on the row (string columns become hash keys instead of sort-based
    ``first()`` buffers) and shuffles only the projected columns, spread evenly
    by record id.
    """
    keep = list(dict.fromkeys(RECORD_ID + list(columns)))
    return df.select(*keep).distinct()


def read_records(spark: SparkSession, logs_dir: str, log: str, *columns: str) -> DataFrame:
    """Read a log and keep each record once: the record id plus ``columns``.

    Without ``columns`` every column of the log is kept.  Pruning happens before
    the de-duplicating shuffle, and Parquet reads only the columns asked for.
    """
    cols = columns or ("log_time",) + LOG_FIELDS[log]
    return distinct_records(read_log(spark, logs_dir, log), *cols)


def arrival_order(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c) for c in ARRIVAL]


def arrival_struct(*values: str | Column) -> Column:
    """A struct that sorts by arrival order and carries ``values`` along.

    ``max`` over this struct picks the last record of a group, keeping null
    values (tombstones) intact; it aggregates partially on the map side, so a
    hot key never gathers its rows in one task.
    """
    fields = [F.col(c) for c in ARRIVAL]
    fields += [F.col(v) if isinstance(v, str) else v for v in values]
    return F.struct(*fields)


# --------------------------------------------------------------------------
# Sinks: keyed logs and changelogs written as Parquet folders.
# --------------------------------------------------------------------------

def write_log(df: DataFrame, path: str, key: str | Column, value: str | Column,
              extra: list[str] | None = None, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """Write a keyed log folder readable as ``key STRING`` and ``value``.

    Null values are kept: in a changelog they are deletes.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    out = df.select(*(extra or []), k.alias("key"), v.alias("value"))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_keyed_log(spark: SparkSession, path: str, value_type: str = "string") -> DataFrame:
    """Read a folder written by :func:`write_log` back as key and value."""
    return spark.read.schema(f"key string, value {value_type}").parquet(path)


def long_to_bytes(col: str | Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def bytes_to_long(col: str | Column) -> Column:
    """Inverse of :func:`long_to_bytes`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.hex(c), 16, -10).cast("bigint")


def write_long_changelog(df: DataFrame, path: str, key: str, value: str, **kw) -> None:
    """Publish a table of counts keyed by ``key`` with 8-byte long values."""
    write_log(df, path, key, long_to_bytes(value), **kw)


def compact(df: DataFrame, key: str, keep_tombstones: bool = True,
            value: str | None = None) -> DataFrame:
    """Log compaction: only each key's last record, by arrival order.

    Records with a null key are dropped (a compacted topic cannot hold them).
    Tombstones are kept by default, with their original offsets.
    """
    cols = [c for c in df.columns if c not in ARRIVAL and c != key]
    last = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(arrival_struct(*cols)).alias("_last")))
    out = last.select(*[F.col("_last." + c).alias(c) for c in ARRIVAL], F.col(key),
                      *[F.col("_last." + c).alias(c) for c in cols])
    if not keep_tombstones and value is not None:
        out = out.where(F.col(value).isNotNull())
    return out


def utc_day(col: str | Column = "log_time") -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` wall time in UTC as a timestamp literal."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def write_kafka(df: DataFrame, servers: str, topic: str, key: str | Column, value: str | Column,
                options: dict[str, str] | None = None) -> None:
    """Append keyed records to a Kafka topic (null values are sent as tombstones).

    Needs the Spark Kafka connector on the classpath.  Producer settings such
    as ``kafka.acks`` or ``kafka.linger.ms`` pass through ``options``.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    writer = (df.select(k.cast("string").alias("key"), v.cast("string").alias("value"))
                .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    for name, setting in (options or {}).items():
        writer = writer.option(name, setting)
    writer.save()
