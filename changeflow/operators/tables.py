"""Tables derived from keyed record streams.

* :func:`latest_by_key` - a stream read as upserts: the last record per key
  wins.  Implemented as ``max`` over an arrival-ordered struct, which
  aggregates partially before the shuffle (a hot key is reduced map-side) and
  keeps null values, so a tombstone that comes last still wins.
* :func:`current_table` - a changelog reduced to its current table: latest per
  key, then deleted keys (null value) removed.  Filtering nulls *before*
  choosing the latest row would bring deleted keys back.
* :func:`regroup_count` - a changelog regrouped and counted (how many keys hold
  each value now), keeping every value ever chosen with count 0 when it has
  been left: one row per (key, value) with its last arrival, the latest row
  of each key marked, marked rows counted per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import materialize
from changeflow.sources.logs import ARRIVAL, arrival_struct


def latest_by_key(df: DataFrame, keys: str | Sequence[str], values: Sequence[str],
                  keep_order: bool = True) -> DataFrame:
    """One row per key: ``values`` (and the arrival columns) of its last record."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    last = df.groupBy(*keys).agg(F.max(arrival_struct(*values)).alias("_last"))
    order = [F.col("_last." + c).alias(c) for c in ARRIVAL] if keep_order else []
    return last.select(*keys, *[F.col("_last." + v).alias(v) for v in values], *order)


def current_table(changes: DataFrame, key: str, value: str) -> DataFrame:
    """The current table of a changelog: last change per non-null key, deletes removed."""
    latest = latest_by_key(changes.where(F.col(key).isNotNull()), key, [value])
    return latest.where(F.col(value).isNotNull())


def regroup_count(changes: DataFrame, key: str, group: str, count_name: str = "count") -> DataFrame:
    """Keys per ``group`` value by each key's last record; values left by all keys get 0.

    ``changes`` carries the arrival columns, ``key`` and ``group`` (a null
    group is a delete: the key then counts nowhere).  One row per (key,
    value) with its last arrival is built with partial aggregation (a hot key
    is reduced map-side) and written once; each key's latest arrival is
    joined back to mark its current value.  Every value ever chosen survives
    to the final count, so abandoned values come out as 0.  No step gathers
    all rows of one key in one task: the join is an equi-join whose skewed
    partitions adaptive execution splits.
    """
    per_value = materialize(changes.groupBy(key, group).agg(F.max(F.struct(*ARRIVAL)).alias("_last")))
    latest = per_value.groupBy(key).agg(F.max("_last").alias("_latest"))
    marked = per_value.join(latest, key).withColumn("_current", F.col("_last") == F.col("_latest"))
    return (marked.where(F.col(group).isNotNull())
                  .groupBy(group)
                  .agg(F.count(F.when(F.col("_current"), 1)).alias(count_name)))
