"""Enriching a stream of facts from a keyed table.

Two timings, both deterministic:

* :func:`lookup_join` - against the table's *final* state, as a replay of
  stored logs sees it.  An equi-join; Spark chooses broadcast only when the
  table's measured size is under the broadcast threshold (adaptive
  execution checks the real size at run time) and otherwise a sort-merge
  join whose skewed partitions are split by the skew-join rule.
* :func:`asof_join` - against the table *as it stood when each fact arrived*.
  Facts and changes are unioned and, per key in arrival order, each fact takes
  the latest change at or before it.  That "latest so far" is a running ``max``
  over an arrival-ordered struct, computed with :func:`running` so a hot key is
  split over time buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.running import running


def lookup_join(facts: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join facts to a table unique on ``key`` (``inner`` or ``left``)."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    return facts.join(table, key, how)


def asof_join(facts: DataFrame, changes: DataFrame, key: str, value: str,
              out: str = "_change") -> DataFrame:
    """Attach to each fact the latest change of its key visible at its arrival.

    Both inputs carry ``log_time, log_partition, log_offset`` and ``key``;
    ``changes`` also carries ``value`` (null = delete).  A change is visible
    to a fact when its ``log_time`` is at or before the fact's; among visible
    changes the last by ``(log_time, log_partition, log_offset)`` wins.

    Adds struct column ``out`` = ``(log_time, log_partition, log_offset,
    value)`` of the winning change, null when no change was visible.  A
    non-null struct with a null ``value`` means the key was deleted.
    """
    fact_cols = facts.columns
    change_struct = F.struct(F.col("log_time"), F.col("log_partition"), F.col("log_offset"),
                             F.col(value).alias("value"))
    tagged_changes = changes.where(F.col(key).isNotNull()).select(
        F.col(key), F.col("log_time"), F.col("log_partition"), F.col("log_offset"),
        F.lit(0).alias("_side"), change_struct.alias("_chg"),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c)
          for c in fact_cols if c not in (key, "log_time", "log_partition", "log_offset")])
    tagged_facts = facts.where(F.col(key).isNotNull()).select(
        F.col(key), F.col("log_time"), F.col("log_partition"), F.col("log_offset"),
        F.lit(1).alias("_side"), F.lit(None).cast(change_struct_type(changes, value)).alias("_chg"),
        *[F.col(c) for c in fact_cols if c not in (key, "log_time", "log_partition", "log_offset")])
    both = tagged_changes.unionByName(tagged_facts)
    scanned = running(both, [key], ["log_time", "_side", "log_partition", "log_offset"],
                      {out: ("max", F.col("_chg"))})
    return scanned.where(F.col("_side") == 1).select(*fact_cols, out)


def change_struct_type(changes: DataFrame, value: str) -> T.StructType:
    return T.StructType([
        T.StructField("log_time", changes.schema["log_time"].dataType, True),
        T.StructField("log_partition", changes.schema["log_partition"].dataType, True),
        T.StructField("log_offset", changes.schema["log_offset"].dataType, True),
        T.StructField("value", changes.schema[value].dataType, True),
    ])
