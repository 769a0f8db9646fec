"""Health reports over the record logs: replays, offset gaps, bad records, hot keys.

These read all five logs and report per log and partition.  Log partitions
are few and large, so nothing here windows over a whole partition in one
task: per-offset work is shuffled by ``(log_partition, log_offset)`` and
"time runs backwards" uses a running max split into offset ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import votes as V
from changeflow.operators.running import running
from changeflow.plans import balances, colours
from changeflow.plans.balances import parsed_log, records_where
from changeflow.session import materialize, work_dir
from changeflow.sources.logs import LOG_FIELDS, RECORD_ID, log_schema, read_log, read_records, utc_day

# Logs whose key column is a real key (the other two carry producer tags).
KEYED_LOGS = {"account_txns": "account", "user_changes": "first_name", "user_purchases": "first_name"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def delivery_duplicates(spark: SparkSession, logs_dir: str, log: str) -> DataFrame:
    """Stored rows, distinct records and replayed copies per partition of one log."""
    per_record = (read_log(spark, logs_dir, log)
                  .groupBy("log_partition", "log_offset").agg(F.count(F.lit(1)).alias("copies")))
    return per_record.groupBy("log_partition").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("records")) \
        .select(F.lit(log).alias("log"), "log_partition", "rows", "records",
                (F.col("rows") - F.col("records")).alias("replayed"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Offset range, missing offsets and late records per ``(log, log_partition)``.

    ``records`` holds distinct ``log, log_partition, log_offset, log_time``.  A
    record is late when some smaller offset of its partition has a later
    time: a running max of ``log_time`` in offset order, split into balanced
    offset ranges so a large partition is not one task.
    """
    scanned = running(records, ["log", "log_partition"], ["log_offset"],
                      {"_before": ("max", F.col("log_time"))}, inclusive=False)
    return scanned.groupBy("log", "log_partition").agg(
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("log_time") < F.col("_before"), 1)).alias("late")) \
        .select("log", "log_partition", "first_offset", "last_offset", "records",
                (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                "late")


# ---------------------------------------------------------------- queries

def log_scan(spark: SparkSession, logs_dir: str, out_dir: str | None = None,
             log: str = "user_purchases") -> DataFrame:
    """A log's records, once each, copied to a clean folder partitioned by log partition.

    The copy is written with ``overwrite`` (a rerun after a failure replaces
    any partial output) and read back under the declared schema.
    """
    out_dir = out_dir or work_dir(spark, f"{log}-clean")
    run_log_copy(spark, logs_dir, out_dir, log)
    return read_clean_copy(spark, out_dir, log)


def run_log_copy(spark: SparkSession, logs_dir: str, out_dir: str, log: str) -> None:
    """Write the distinct records of ``log`` to ``out_dir/<log>``, partitioned by log partition."""
    recs = read_records(spark, logs_dir, log).sortWithinPartitions("log_partition", "log_offset")
    recs.write.mode("overwrite").partitionBy("log_partition").parquet(f"{out_dir}/{log}")


def read_clean_copy(spark: SparkSession, out_dir: str, log: str) -> DataFrame:
    cols = [f.name for f in log_schema(log).fields]
    return spark.read.schema(log_schema(log)).parquet(f"{out_dir}/{log}").select(*cols)


def delivery_duplicates_report(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per log and partition: stored rows, records and replayed copies."""
    return _union([delivery_duplicates(spark, logs_dir, log) for log in LOG_FIELDS])


def replayed_records(spark: SparkSession, logs_dir: str) -> DataFrame:
    """The records of all logs that were delivered more than once, with their number of further copies."""
    return _union([read_log(spark, logs_dir, log).groupBy("log_partition", "log_offset")
                   .agg((F.count(F.lit(1)) - 1).alias("copies")).where(F.col("copies") > 0)
                   .select(F.lit(log).alias("log"), "log_partition", "log_offset", "copies") for log in LOG_FIELDS])


def read_archive(spark: SparkSession, archive: str, log: str) -> DataFrame | None:
    """An archived log with its ``day``, or None before the first run."""
    try:
        return spark.read.schema(log_schema(log).add("day", "date")).parquet(f"{archive}/{log}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run_archive(spark: SparkSession, logs_dir: str, archive: str) -> None:
    """Add the records that ``archive`` lacks, each once, in a folder per log and UTC day.

    Running it again, after a failure or as the logs grow, completes the archive.
    """
    for log in LOG_FIELDS:
        records = read_records(spark, logs_dir, log).withColumn("day", utc_day("log_time"))
        known = read_archive(spark, archive, log)
        if known is not None:
            records = records.join(known.select(*RECORD_ID), RECORD_ID, "left_anti")
        # Balanced ranges: few files a day, and a busy day is written by several tasks.
        records.repartitionByRange("day", *RECORD_ID).write.mode("append").partitionBy("day").parquet(f"{archive}/{log}")


def log_archive(spark: SparkSession, logs_dir: str, archive: str | None = None) -> DataFrame:
    """Archive all logs by day and list the records and offsets held per log, day and partition."""
    archive = archive or work_dir(spark, "archive")
    run_archive(spark, logs_dir, archive)
    return _union([read_archive(spark, archive, log).groupBy(F.lit(log).alias("log"), "day", "log_partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset")) for log in LOG_FIELDS])


def offset_gap_report(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per log and partition: offset range, missing offsets and records whose time runs backwards."""
    records = _union([read_records(spark, logs_dir, log, "log_time").withColumn("log", F.lit(log))
                      for log in LOG_FIELDS])
    return offset_gaps(records)


def bad_record_summary(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Bad records per log and reason (text, vote and transaction logs)."""
    text = (read_records(spark, logs_dir, "text_lines", "line")
            .where(F.col("line").isNull()).select(F.lit("null_line").alias("reason")))
    votes = (read_records(spark, logs_dir, "colour_votes", "line")
             .select(V.bad_reason("line").alias("reason")).where(F.col("reason").isNotNull()))
    txns = records_where(parsed_log(spark, logs_dir).where(F.col("payload").isNotNull()),
                         F.col("reason").isNotNull(), "reason")
    parts = [text.select(F.lit("text_lines").alias("log"), "reason"),
             votes.select(F.lit("colour_votes").alias("log"), "reason"),
             txns.select(F.lit("account_txns").alias("log"), "reason")]
    return _union(parts).groupBy("log", "reason").agg(F.count(F.lit(1)).alias("records"))


def hot_keys(spark: SparkSession, logs_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent keys of each keyed log with their share of records.

    Keys are counted with partial aggregation; ``row_number() <= n`` per log
    plans a per-task group limit, so only ``n`` rows per log and task reach
    the final ranking.  Totals (null keys included) are one row per log.  The
    per-key counts (one row per key, far fewer than records) are written once
    and feed both the ranking and the totals.
    """
    per_key = materialize(_union([
        read_records(spark, logs_dir, log, key)
        .groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit(log).alias("log"), "key", "records")
        for log, key in KEYED_LOGS.items()]))
    totals = per_key.groupBy("log").agg(F.sum("records").alias("total"))
    rank = F.row_number().over(Window.partitionBy("log").orderBy(F.desc("records"), F.asc("key")))
    top = per_key.where(F.col("key").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= n)
    return (top.join(totals, "log")
               .select("log", F.col("rank").cast("int").alias("rank"), "key", "records",
                       (F.col("records") / F.col("total")).alias("share")))


# Queries of this module: functions of (spark, logs_dir) returning a DataFrame.
QUERIES = (
    "replayed_records", "log_archive", "log_scan", "delivery_duplicates_report", "offset_gap_report", "bad_record_summary", "hot_keys",
)


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over the five raw logs (views under their own names).

LOG_SCAN_SQL = "SELECT DISTINCT log_partition, log_offset, log_time, first_name, item FROM user_purchases"

DELIVERY_DUPLICATES_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{log}' AS log, log_partition, count(*)::BIGINT AS rows, count(DISTINCT log_offset)::BIGINT AS records, "
    f"(count(*) - count(DISTINCT log_offset))::BIGINT AS replayed FROM {log} GROUP BY log_partition"
    for log in LOG_FIELDS)

OFFSET_GAP_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{log}' AS log, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset, "
    f"count(*)::BIGINT AS records, (max(log_offset) - min(log_offset) + 1 - count(*))::BIGINT AS missing, "
    f"(count(*) FILTER (WHERE log_time < mx))::BIGINT AS late FROM ("
    f"SELECT *, max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx "
    f"FROM (SELECT DISTINCT log_partition, log_offset, log_time FROM {log})) GROUP BY log_partition"
    for log in LOG_FIELDS)

HOT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{log}' AS log, (row_number() OVER (ORDER BY records DESC, key ASC))::INT AS rank, key, "
    f"records, records / total AS share FROM (SELECT {key} AS key, count(*)::BIGINT AS records, "
    f"sum(count(*)) OVER () AS total FROM (SELECT DISTINCT log_partition, log_offset, {key} FROM {log}) GROUP BY {key}) "
    f"WHERE key IS NOT NULL) WHERE rank <= 10"
    for log, key in KEYED_LOGS.items())

BAD_RECORD_SUMMARY_SQL = (
    "SELECT 'text_lines' AS log, 'null_line' AS reason, count(*)::BIGINT AS records "
    "FROM (SELECT DISTINCT log_partition, log_offset FROM text_lines WHERE line IS NULL) HAVING count(*) > 0"
    "\nUNION ALL\nSELECT 'colour_votes', reason, count(*)::BIGINT FROM ("
    + colours.VOTE_QUARANTINE_SQL + ") GROUP BY reason"
    "\nUNION ALL\nSELECT 'account_txns', reason, count(*)::BIGINT FROM ("
    + balances.TRANSACTION_QUARANTINE_SQL + ") GROUP BY reason")

_ALL_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS log, log_partition, log_offset, log_time FROM {log}" for log in LOG_FIELDS)

REPLAYED_RECORDS_SQL = f"""
SELECT log, log_partition, log_offset, (count(*) - 1)::BIGINT AS copies FROM ({_ALL_RECORDS_SQL})
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LOG_ARCHIVE_SQL = f"""
SELECT log, CAST(timezone('UTC', log_time) AS DATE) AS day, log_partition, count(*)::BIGINT AS records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM (SELECT DISTINCT * FROM ({_ALL_RECORDS_SQL})) GROUP BY 1, 2, 3
"""
