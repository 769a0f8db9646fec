"""Running (prefix) aggregates per key that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key in
one task.  When one account, user or colour holds a large share of all
records, that task holds the same share of the data.  :func:`running` splits
each key's rows into ordered *buckets* and computes the prefix in two levels:

1. per (key, bucket) totals, aggregated partially on the map side;
2. the carried-in value of every bucket that continues a key: a window over
   the bucket rows of each key (at most one row per bucket).  A range of rows
   continues at most one key, so there are fewer such values than ranges;
3. the rows joined to their bucket's carried value, and a window partitioned
   by (key, bucket) adds the running value inside the bucket.  The join and
   this window share one hash partitioning, so the rows are shuffled once.

By default the buckets adapt to the data: rows are range-partitioned by
``(key, order)`` - Spark samples the input to cut balanced ranges - and the
range number is the bucket.  It rises with ``order`` inside a key, a small key
sits in one range, and a key holding a third of all rows spans about a third
of the ranges, whether its records are spread over a month or packed into a
burst.  A fixed bucket column (for example :func:`time_bucket`) can be given
instead.

Only associative aggregates are allowed: ``count``, ``sum``, ``max``, ``min``.
``max`` over a struct that starts with the order columns gives "the latest
value so far", which is how as-of lookups and "previous value" use this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import materialize

# Width of time buckets built by :func:`time_bucket`.
DEFAULT_BUCKET_SECONDS = 10

_AGG = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
_CARRY = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def time_bucket(col: str | Column = "log_time", seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Fixed slices of a timestamp column, monotone in time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(seconds * 1_000_000))


def _combine(kind: str, carried: Column, within: Column) -> Column:
    if kind in ("count", "sum"):
        return F.coalesce(carried, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(carried, within)
    return F.least(carried, within)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            measures: dict[str, tuple[str, Column]], bucket: Column | None = None,
            inclusive: bool = True, reuse_input: bool = True,
            ranges: int | None = None, start: DataFrame | None = None) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``measures`` maps an output column name to ``(kind, expression)``.  With
    ``inclusive`` the value includes the row itself, otherwise it covers only
    the rows strictly before it (counts and sums then start at 0, max/min at
    null).  ``bucket``, when given, must be non-decreasing along ``order``
    within a key; by default buckets are balanced ranges of ``(key, order)``:
    ``ranges`` of them, or by default as many as the shuffle partitions, with
    adaptive execution merging adjacent small ranges up to its advisory
    partition size (merged ranges stay contiguous, so the bucket still rises
    with ``order``).  Keys must not be null.

    ``start`` holds values from before these rows, one row for each key that
    has any, with the keys and a column for each measure.  They are carried in
    like those of an earlier bucket, so they need no join of their own.

    The input feeds both the bucket totals and the rows.  With
    ``reuse_input`` it is written once to the checkpoint folder and both
    branches read it, instead of computing it twice; range buckets are always
    written once, so that every branch sees the same ranges.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    carry = {name: f"_c_{i}" for i, name in enumerate(measures)}

    if bucket is None:
        sort_keys = [F.col(k) for k in keys] + order_cols
        ranged = (df.repartitionByRange(ranges, *sort_keys) if ranges
                  else df.repartitionByRange(*sort_keys))
        base = ranged.withColumn("_bucket", F.spark_partition_id())
        reuse_input = True
    else:
        base = df.withColumn("_bucket", bucket)
    if reuse_input:
        base = materialize(base)

    totals = base.groupBy(*keys, "_bucket").agg(
        *[_AGG[kind](expr).alias(carry[n]) for n, (kind, expr) in measures.items()])
    if start is not None:
        totals = start.select(*keys, F.lit(None).alias("_bucket"), *[F.col(n).alias(carry[n]) for n in measures]) \
            .union(totals)
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select(
        *keys, "_bucket", F.count("*").over(before).alias("_earlier"),
        *[_CARRY[kind](F.col(carry[n])).over(before).alias(carry[n]) for n, (kind, _) in measures.items()]) \
        .where(F.col("_earlier") > 0).drop("_earlier")

    end = 0 if inclusive else -1
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, end))
    joined = base.join(carried, keys + ["_bucket"], "left")
    # All at once, as a measure may have the name of a column that another one reads.
    found = {name: _combine(kind, F.col(carry[name]), _AGG[kind](expr).over(inside))
             for name, (kind, expr) in measures.items()}
    return joined.withColumns(found).drop("_bucket", *carry.values())
