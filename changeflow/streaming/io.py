"""Streaming sources and restart-safe sinks.

Sources read a topic mirror folder (Parquet files appended over time) or a
Kafka topic, under the log's declared schema.

Sinks are exactly-once on files: every micro-batch writes its own folder
``batch_id=N`` with ``overwrite``.  When a batch is re-run after a failure it
rewrites the same folder, so nothing is lost or repeated.  A keyed changelog
written this way is read back as a table by taking each key's last update
("merge on read"), which never rewrites the whole table per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeflow.sources.logs import LOG_FIELDS, log_schema


def read_log_stream(spark: SparkSession, source: str, log: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic mirror folder under the log's declared schema."""
    reader = spark.readStream.schema(log_schema(log))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, log: str,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Stream a Kafka topic into the same columns as a mirror folder.

    Needs the Spark Kafka connector on the classpath.
    """
    key, value = LOG_FIELDS[log]
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias(key), F.col("value").cast("string").alias(value))


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch to ``path/batch_id=N`` and return it as written; a re-run overwrites it."""
    folder = f"{path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batch folders under ``path`` with their ``batch_id`` column."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(path)


def latest_updates(updates: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str]) -> DataFrame:
    """Each key's last update in a changelog: the table it describes."""
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    last = updates.groupBy(*keys).agg(F.max(F.struct(*fields, *[F.col(v) for v in values])).alias("_l"))
    return last.select(*keys, *[F.col("_l." + v).alias(v) for v in values])


def run_stream(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query on ``checkpoint``: process what is available, wait for the end and return it.

    With ``every``, an interval such as ``"1 minute"``, the query keeps running
    and is returned at once.  Starting again with the same checkpoint continues
    where the last run stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
