"""Which records of a log have been taken in, kept as ranges of offsets.

A replayed record is recognised however late it comes.  Offsets that follow on
each other make one range, so the ledger grows with the gaps in a log, not with
its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.session import materialize
from changeflow.sources.logs import RECORD_ID
from changeflow.streaming.saved import SavedTable

#: Offsets are first joined to ranges in blocks of this size, so that no task gets a whole log partition.
BLOCK = 1 << 16

#: Records are compared with the repeated offsets of their own stretch of this many offsets only.
STRETCH = 64

KINDS = ("known", "new", "again")


def _ranges(deliveries: DataFrame) -> DataFrame:
    """Unbroken ranges inside each block, with their rows; further copies of an offset are rows of their own (``again``)."""
    along = Window.partitionBy("log_partition", "block").orderBy("log_offset")
    return (deliveries.select("log_partition", "log_offset", F.floor(F.col("log_offset") / BLOCK).alias("block"))
            .withColumns({"run": F.col("log_offset") - F.dense_rank().over(along),
                          "again": F.when(F.lag("log_offset").over(along) == F.col("log_offset"), F.col("log_offset"))})
            .groupBy("log_partition", "block", "run", "again")
            .agg(F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"),
                 F.count("*").alias("rows")))


def _edges(ranges: DataFrame, kind: Column) -> DataFrame:
    """Where ranges begin and end: how many of each kind (known, new, again) an offset opens or closes."""
    edge = lambda at, step, rows: F.struct(at.alias("at"), *[
        F.when(kind == name, step).otherwise(0).alias(name) for name in KINDS], rows.alias("rows"))
    return ranges.select("log_partition", F.inline(F.array(
        edge(F.col("first_offset"), 1, F.col("rows")), edge(F.col("last_offset") + 1, -1, F.lit(0).cast("bigint")))))


class Ledger:
    """The offsets taken in from one log, saved with every batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SavedTable(spark, path, "log_partition int, first_offset bigint, last_offset bigint, rows bigint",
                                ["log_partition", "first_offset"], bucket_by=["log_partition"])

    def take(self, deliveries: DataFrame, batch: int) -> DataFrame:
        """The records among ``deliveries`` that no earlier batch had, each once; they are added to the ledger.

        Only copies that came together are shuffled to keep one of them.  The
        records are worked out anew whenever the result is used.
        """
        ranges = materialize(_ranges(deliveries))
        saved = self.table.read(batch, ranges)
        new = F.when(F.col("again").isNull(), "new").otherwise("again")
        edges = (_edges(saved, F.lit("known")).union(_edges(ranges, new)).groupBy("log_partition", "at")
                 .agg(*[F.sum(c).alias(c) for c in (*KINDS, "rows")]))
        along = Window.partitionBy("log_partition").orderBy("at")
        held = F.col("known") + F.col("new") > 0
        begins = held & ~F.coalesce(F.lag(held).over(along), F.lit(False))
        pieces = materialize(
            edges.withColumns({"last_offset": F.lead("at").over(along) - 1, **{c: F.sum(c).over(along) for c in KINDS}})
            .withColumn("begins", begins.cast("int")).withColumn("range", F.sum("begins").over(along)).where(held)
            .withColumnRenamed("at", "first_offset"))

        joined = pieces.groupBy("log_partition", "range").agg(
            F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
            F.sum("rows").alias("rows")).drop("range")
        self.table.put(batch, joined.join(saved, self.table.columns, "left_anti"),
                       saved.join(joined, ["log_partition", "first_offset"], "left_anti"))

        # New ranges end with their block, so these pieces are short.  Stored, their size tells Spark how to join them.
        stretch = lambda offset: F.floor(F.col(offset) / STRETCH)
        repeated = materialize(pieces.where("new > 0 AND known + again > 0").select(
            F.col("log_partition").alias("_partition"), F.col("first_offset").alias("_first"),
            F.col("last_offset").alias("_last"), (F.col("known") > 0).alias("_known"),
            F.explode(F.sequence(stretch("first_offset"), stretch("last_offset"))).alias("_stretch")))
        same = ((F.col("log_partition") == F.col("_partition")) & (stretch("log_offset") == F.col("_stretch"))
                & F.col("log_offset").between(F.col("_first"), F.col("_last")))
        return deliveries.join(repeated, same, "left_anti").union(
            deliveries.join(repeated.where("NOT _known"), same, "left_semi").distinct())

    def ranges(self) -> DataFrame:
        """``log_partition, first_offset, last_offset, replayed``: unbroken ranges and the copies that came in them."""
        length = F.col("last_offset") - F.col("first_offset") + 1
        return self.table.read().select("log_partition", "first_offset", "last_offset",
                                        (F.col("rows") - length).alias("replayed"))
