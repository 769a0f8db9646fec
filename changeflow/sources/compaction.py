"""Compaction of a keyed log that goes on growing.

A compacted log holds only the last record of each key, deletes included, with
its original offset.  It is stored by segment: a log partition and a UTC day.
The place of every key's last record is kept in a table, so new records show at
once which old ones they replace.  Only segments that lose a record are written
again; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.tables import latest_by_key
from changeflow.session import materialize, names_in, temporary_tables
from changeflow.sources.logs import ARRIVAL, LOG_FIELDS, RECORD_ID, utc_day
from changeflow.streaming.saved import SavedTable

SEGMENT = ["log_partition", "day"]


class CompactedLog:
    """The last record of each key of ``log``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, log: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.value = LOG_FIELDS[log]
        self.last = SavedTable(spark, f"{path}/last", f"{self.key} string, log_time timestamp, log_partition int, "
                               "log_offset bigint", [self.key])
        #: The first run whose files count, for segments that were written again.
        self.valid = SavedTable(spark, f"{path}/valid", "log_partition int, day date, since int", SEGMENT)

    def read(self, before: int | None = None, segments: DataFrame | None = None) -> DataFrame:
        """The records left (by the runs before ``before``), of all segments or of the given ones, with their day."""
        schema = f"log_offset bigint, log_time timestamp, {self.key} string, {self.value} string, run int, " \
                 "log_partition int, day date"
        if not names_in(self.spark, f"{self.path}/records"):
            return self.spark.createDataFrame([], schema).drop("run")
        found = self.spark.read.schema(schema).parquet(f"{self.path}/records")
        if before is not None:
            found = found.where(F.col("run") < before)
        if segments is not None:
            found = found.join(segments.select(*SEGMENT), SEGMENT, "left_semi")
        found = found.join(self.valid.read(before), SEGMENT, "left")
        return found.where("since IS NULL OR run >= since").drop("since", "run")

    def add(self, records: DataFrame, run: int) -> DataFrame:
        """Append records and compact the log; ``run`` counts up from 0.

        Returns ``log_partition, day, records, removed`` for each segment that
        got or lost records.  The same run can be made again after a failure.
        """
        with temporary_tables(self.spark):
            new = materialize(records.distinct().withColumn("day", utc_day("log_time")))
            last = latest_by_key(new.where(F.col(self.key).isNotNull()), self.key, [])
            known = self.last.read(run, last).select(self.key, F.struct(*ARRIVAL).alias("_old"))
            later = F.col("_old").isNull() | (F.struct(*ARRIVAL) > F.col("_old"))
            winners = materialize(last.join(known, self.key, "left").where(later))
            replaced = materialize(winners.where("_old IS NOT NULL").select("_old.*").withColumn("day", utc_day("log_time")))
            rewritten = replaced.select(*SEGMENT).distinct()

            kept = new.join(winners.select(*RECORD_ID), RECORD_ID, "left_semi")
            left = self.read(run, rewritten).join(replaced.select(*RECORD_ID), RECORD_ID, "left_anti")
            (kept.unionByName(left).hint("rebalance", *SEGMENT).write.partitionBy(*SEGMENT).mode("overwrite")
             .parquet(f"{self.path}/records/run={run}"))
            self.valid.put(run, rewritten.withColumn("since", F.lit(run)))
            self.last.put(run, winners)

            changes = [(new, 1, 1), (kept, 0, -1), (replaced, 0, 1)]
            counted = [df.select(*SEGMENT, F.lit(came).alias("records"), F.lit(gone).alias("removed"))
                       for df, came, gone in changes]
            report = counted[0].union(counted[1]).union(counted[2]).groupBy(*SEGMENT).agg(
                F.sum("records").alias("records"), F.sum("removed").alias("removed"))
            rows = report.collect()     # one for each partition and day
        return self.spark.createDataFrame(rows, report.schema)
