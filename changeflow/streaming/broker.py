"""The word, colour, balance and purchase applications on the records of a message broker.

A broker's records have ``topic, partition, offset, timestamp`` and, as bytes,
``key`` and ``value``; this is what Spark's Kafka source gives and what its sink
takes.  Any stream of such rows will do.  Input topics have the names of the logs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.sources.logs import LOG_FIELDS, bytes_to_long
from changeflow.streaming import jobs
from changeflow.streaming.io import read_batches

WORDS, COLOURS, BALANCES = "word-count-output", "favourite-color-output", "bank-balance"
PURCHASES = {"inner": "user-purchase-enriched-inner-join", "left": "user-purchase-enriched-left-join"}


def log_records(records: DataFrame, log: str) -> DataFrame:
    """The broker records of one topic, with the columns of its log."""
    key, value = LOG_FIELDS[log]
    return records.where(F.col("topic") == log).select(
        F.col("partition").cast("int").alias("log_partition"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"), F.col("key").cast("string").alias(key),
        F.col("value").cast("string").alias(value))


def run_applications(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                     every: str | None = None) -> list[StreamingQuery]:
    """Run the four applications side by side on a stream of broker records.

    They take what is available and stop; with ``every`` they keep running
    until they are stopped.
    """
    log = {name: log_records(records, name) for name in LOG_FIELDS}
    applications = [
        (jobs.run_running_balance_stream, [log["account_txns"]], "balances"),
        (jobs.run_purchase_enrichment_stream, [log["user_changes"], log["user_purchases"]], "purchases"),
        (jobs.run_word_count_stream, [log["text_lines"]], "words"),
        (jobs.run_favourite_colour_stream, [log["colour_votes"]], "colours"),
    ]
    with ThreadPoolExecutor(len(applications)) as threads:
        started = [threads.submit(run, spark, *sources, out, f"{checkpoint}/{name}", every)
                   for run, sources, name in applications]
    return [query.result() for query in started]


def published(spark: SparkSession, out: str) -> DataFrame:
    """All results as broker records: ``topic, key, value``, and ``position``, which orders the records of a key.

    Counts are 8-byte big-endian integers, balances are JSON text, one for each
    transaction, and purchases are text.
    """
    def records(topic: str, updates: DataFrame, key: str, value: str, *position: Column) -> DataFrame:
        order = [c.cast("bigint").alias(name) for c, name in zip(position, ("first", "second", "third"))]
        order += [F.lit(0).cast("bigint").alias(name) for name in ("first", "second", "third")[len(position):]]
        return updates.select(F.lit(topic).alias("topic"), F.col(key).cast("binary").alias("key"),
                              F.col(value).cast("binary").alias("value"), F.struct(*order).alias("position"))

    counts = "key string, value binary"
    balance = F.get_json_object("value", "$.count")
    found = records(WORDS, read_batches(spark, f"{out}/word_counts", counts), "key", "value", F.col("batch_id"))
    found = found.union(records(COLOURS, read_batches(spark, f"{out}/colour_counts", counts), "key", "value",
                                F.col("batch_id")))
    found = found.union(records(BALANCES, read_batches(spark, f"{out}/balance_changelog"), "key", "value", balance))
    for how, topic in PURCHASES.items():
        found = found.union(records(topic, read_batches(spark, f"{out}/enriched_{how}"), "first_name", "enriched",
                                    F.unix_micros("log_time"), F.col("log_partition"), F.col("log_offset")))
    return found


def latest_results(records: DataFrame) -> DataFrame:
    """The last published record of each topic and key, decoded: ``topic, key, count, balance, time, enriched``."""
    last = records.groupBy("topic", "key").agg(F.max(F.struct("position", "value")).alias("_last"))
    text = F.col("_last.value").cast("string")
    state = F.from_json(F.when(F.col("topic") == BALANCES, text), "count bigint, balance double, time string")
    count = F.when(F.col("topic").isin(WORDS, COLOURS), bytes_to_long("_last.value")).otherwise(F.col("_state.count"))
    return last.withColumn("_state", state).select(
        "topic", F.col("key").cast("string").alias("key"), count.alias("count"), "_state.balance",
        F.to_timestamp_ntz("_state.time", F.lit("yyyy-MM-dd HH:mm:ss.SSS")).alias("time"),
        F.when(F.col("topic").isin(*PURCHASES.values()), text).alias("enriched"))
