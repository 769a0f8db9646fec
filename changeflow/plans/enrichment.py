"""The user table (``user_changes``) and purchase enrichment (``user_purchases``).

``user_changes`` is a changelog keyed by first name: a value upserts the
surname, a null value deletes the user.  Purchases are enriched with the
buyer's surname in two deterministic timings:

* *replay* - against the final table, as a job replaying stored logs sees it
  (a lookup join);
* *live* - against the table as it stood when the purchase arrived (an as-of
  join, :func:`changeflow.operators.joins.asof_join`).

The enriched text is ``Item: <item>, Lname: <surname>``, with the text
``null`` when there is no surname.  Keys match exactly: case and trailing
spaces make different users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.joins import asof_join, lookup_join
from changeflow.operators.running import running
from changeflow.operators.tables import current_table, latest_by_key, regroup_count
from changeflow.session import materialize, work_dir
from changeflow.sources.logs import (ARRIVAL, RECORD_ID, compact, log_path, read_log, read_records, utc_instant,
                                      write_log)

CHANGES = "user_changes"
PURCHASES = "user_purchases"
AS_OF = "2024-03-15 00:00:00"
MERGE_CUT = "2024-03-20 00:00:00"
# Template of an enriched purchase; a missing surname renders as the text null.
ENRICHED_TEMPLATE = "Item: %s, Lname: %s"


def change_records(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Distinct user changes with a non-null key."""
    return (read_records(spark, logs_dir, CHANGES, "log_time", "first_name", "last_name")
            .where(F.col("first_name").isNotNull()))


def purchase_records(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Distinct purchases with non-null key and item (others are skipped)."""
    return (read_records(spark, logs_dir, PURCHASES, "log_time", "first_name", "item")
            .where(F.col("first_name").isNotNull() & F.col("item").isNotNull()))


def enriched_text(item: Column, last_name: Column) -> Column:
    return F.format_string(ENRICHED_TEMPLATE, item, F.coalesce(last_name, F.lit("null")))


def user_table(changes: DataFrame) -> DataFrame:
    """Current table: ``first_name, last_name, log_time`` of each live user."""
    return current_table(changes, "first_name", "last_name").select("first_name", "last_name", "log_time")


def enrich_final(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases left-joined to the final user table."""
    table = user_table(changes).select("first_name", "last_name")
    j = lookup_join(purchases, table, "first_name", "left")
    return j.select("log_partition", "log_offset", "first_name", "item", "last_name",
                    enriched_text(F.col("item"), F.col("last_name")).alias("enriched"))


def enrich_live(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases with the surname as of arrival; keeps ``_change`` (the deciding change)."""
    j = asof_join(purchases, changes.select(*ARRIVAL, "first_name", "last_name"),
                  "first_name", "last_name", out="_change")
    return j.select("log_partition", "log_offset", "log_time", "first_name", "item", "_change",
                    F.col("_change.value").alias("last_name"))


def live_output(live: DataFrame, *more: str) -> DataFrame:
    """The log of purchases enriched as of arrival, with the columns ``more``."""
    return live.select("log_partition", "log_offset", "first_name", "item", "last_name",
                       enriched_text(F.col("item"), F.col("last_name")).alias("enriched"), *more)


def merge_user_table(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of changes (all after ``saved``) as upserts and deletes."""
    last = latest_by_key(batch, "first_name", ["last_name"])
    kept = saved.join(last.select("first_name"), "first_name", "left_anti")
    upserts = last.where(F.col("last_name").isNotNull()).select(*saved.columns)
    return kept.unionByName(upserts)


# ---------------------------------------------------------------- queries

def user_table_current(spark: SparkSession, logs_dir: str) -> DataFrame:
    """The latest surname per user, deleted users absent."""
    return user_table(change_records(spark, logs_dir))


def deleted_users(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Users whose last change is a delete: ``first_name`` and the delete's ``log_time``.

    The complement of the current table among all keys ever seen; a user who
    was deleted and came back is not here.
    """
    latest = latest_by_key(change_records(spark, logs_dir), "first_name", ["last_name"])
    return latest.where(F.col("last_name").isNull()).select("first_name", F.col("log_time").alias("deleted_at"))


def user_changes_compact(spark: SparkSession, logs_dir: str) -> DataFrame:
    """The changelog rewritten with only each key's last change, tombstones and original offsets kept."""
    c = compact(change_records(spark, logs_dir), "first_name")
    return materialize(c.select("log_partition", "log_offset", "log_time", "first_name", "last_name"))


def run_user_erasure(spark: SparkSession, logs_dir: str, out_dir: str) -> dict[str, int]:
    """Write both logs to ``out_dir`` without the data of users whose last change is a delete.

    Their purchases go, and all of their changes but that delete, so tables
    built from the log still drop the user.  The result can be read like the
    original folder.  Returns the removed records per log.
    """
    changes, purchases = (read_records(spark, logs_dir, log) for log in (CHANGES, PURCHASES))
    latest = latest_by_key(changes.where(F.col("first_name").isNotNull()), "first_name", ["last_name"])
    erased = materialize(latest.where(F.col("last_name").isNull())
                         .select("first_name", F.struct(*RECORD_ID).alias("_delete")))
    kept = {
        CHANGES: changes.join(erased, "first_name", "left").where(
            F.col("_delete").isNull() | (F.col("_delete") == F.struct(*RECORD_ID))).select(*changes.columns),
        PURCHASES: purchases.join(erased, "first_name", "left_anti").select(*purchases.columns),
    }
    removed = {}
    for log, records in kept.items():
        records.write.mode("overwrite").parquet(log_path(out_dir, log))
        removed[log] = read_records(spark, logs_dir, log, *RECORD_ID).count() - read_log(spark, out_dir, log).count()
    return removed


def user_erasure(spark: SparkSession, logs_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both logs after :func:`run_user_erasure`, as one list of the remaining records."""
    out_dir = out_dir or work_dir(spark, "erased")
    run_user_erasure(spark, logs_dir, out_dir)
    changes, purchases = (
        read_log(spark, out_dir, log).select(F.lit(log).alias("log"), *RECORD_ID, "log_time", "first_name",
                                             F.col(value).alias("value"))
        for log, value in ((CHANGES, "last_name"), (PURCHASES, "item")))
    return changes.unionByName(purchases)


def user_table_as_of(spark: SparkSession, logs_dir: str, cut: str = AS_OF) -> DataFrame:
    """The user table from the changes with ``log_time`` at or before ``cut``."""
    changes = change_records(spark, logs_dir).where(F.col("log_time") <= utc_instant(cut))
    return user_table(changes)


def user_table_history(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Validity periods of each user's surnames.

    The surname in effect before a change is the previous change's value, so a
    change *marks* a boundary exactly when its value differs (null-safe) from
    the previous one; repeats are not marks.  A mark with a surname opens a
    period, and the next mark of the same user closes it.  Both the previous
    change (forward scan) and the next mark (reversed scan) come from
    :func:`running` over time buckets, so hot users are not gathered in one task.
    """
    changes = change_records(spark, logs_dir)
    prev = running(changes, ["first_name"], ARRIVAL,
                   {"_prev": ("max", F.struct(*[F.col(c) for c in ARRIVAL], F.col("last_name")))},
                   inclusive=False)
    marks = prev.where(~F.col("last_name").eqNullSafe(F.col("_prev.last_name"))).drop("_prev")
    reverse = [F.col(c).desc() for c in ARRIVAL]
    nxt = running(marks, ["first_name"], reverse,
                  {"_next": ("min", F.struct(*[F.col(c) for c in ARRIVAL]))},
                  inclusive=False)
    return nxt.where(F.col("last_name").isNotNull()).select(
        "first_name", "last_name",
        F.col("log_partition").alias("from_partition"), F.col("log_offset").alias("from_offset"),
        F.col("log_time").alias("valid_from"), F.col("_next.log_time").alias("valid_to"))


def users_per_surname(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Users currently holding each surname ever set; surnames nobody holds now are 0."""
    return regroup_count(change_records(spark, logs_dir), "first_name", "last_name", "users")


def user_table_merge(spark: SparkSession, logs_dir: str, out_dir: str | None = None,
                     cut: str = MERGE_CUT) -> DataFrame:
    """A saved user table (changes before ``cut``) updated with the later changes."""
    out_dir = out_dir or work_dir(spark, "user-table-merge")
    changes = change_records(spark, logs_dir)
    before = F.col("log_time") < utc_instant(cut)
    user_table(changes.where(before)).write.mode("overwrite").parquet(f"{out_dir}/saved")
    saved = spark.read.parquet(f"{out_dir}/saved")
    merge_user_table(saved, changes.where(~before)).write.mode("overwrite").parquet(f"{out_dir}/merged")
    return spark.read.parquet(f"{out_dir}/merged")


def user_change_stats(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per user: changes, deletes, distinct surnames, first and last seen."""
    changes = change_records(spark, logs_dir)
    per_name = changes.groupBy("first_name", "last_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("log_time").alias("f"), F.max("log_time").alias("l"))
    return per_name.groupBy("first_name").agg(
        F.sum("n").cast("bigint").alias("changes"),
        F.coalesce(F.sum(F.when(F.col("last_name").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("deletes"),
        F.count("last_name").alias("surnames"),
        F.min("f").alias("first_seen"), F.max("l").alias("last_seen"))


def purchase_enrichment(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Every purchase with the surname from the final user table (left join)."""
    return enrich_final(purchase_records(spark, logs_dir), change_records(spark, logs_dir))


def purchase_enrichment_live(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Every purchase with the surname as the table stood when it arrived."""
    return live_output(enrich_live(purchase_records(spark, logs_dir), change_records(spark, logs_dir)))


def purchase_enrichment_inner(spark: SparkSession, logs_dir: str) -> DataFrame:
    """The inner-join log of the replay: purchases whose buyer is in the final table."""
    return purchase_enrichment(spark, logs_dir).where(F.col("last_name").isNotNull())


def purchase_enrichment_live_inner(spark: SparkSession, logs_dir: str) -> DataFrame:
    """The inner-join log of the live enrichment: purchases with a surname at arrival."""
    return purchase_enrichment_live(spark, logs_dir).where(F.col("last_name").isNotNull())


def unmatched_purchases(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Purchases without a surname at arrival: buyer ``unknown`` or ``deleted``."""
    live = enrich_live(purchase_records(spark, logs_dir), change_records(spark, logs_dir))
    reason = F.when(F.col("_change").isNull(), F.lit("unknown")).otherwise(F.lit("deleted"))
    return (live.where(F.col("last_name").isNull())
                .select("log_partition", "log_offset", "first_name", "item", reason.alias("reason")))


def _both_timings(spark: SparkSession, logs_dir: str) -> DataFrame:
    purchases = purchase_records(spark, logs_dir)
    changes = change_records(spark, logs_dir)
    live = enrich_live(purchases, changes).select(
        "log_partition", "log_offset", "first_name", F.col("last_name").alias("live_last_name"))
    final = user_table(changes).select("first_name", F.col("last_name").alias("final_last_name"))
    return lookup_join(live, final, "first_name", "left")


def enrichment_drift(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Purchases whose surname at arrival differs from the replay's surname."""
    both = _both_timings(spark, logs_dir)
    return (both.where(~F.col("live_last_name").eqNullSafe(F.col("final_last_name")))
                .select("log_partition", "log_offset", "first_name", "live_last_name", "final_last_name"))


def purchase_buyer_summary(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per buyer: purchases, and how many got a surname live and on replay."""
    both = _both_timings(spark, logs_dir)
    return both.groupBy("first_name").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("live_last_name").alias("matched_live"),
        F.count("final_last_name").alias("matched_final"))


# ---------------------------------------------------------------- jobs

def run_enrichment(spark: SparkSession, logs_dir: str, out_dir: str, live: bool = False) -> None:
    """Write the left-join and inner-join logs keyed by the purchase's first name.

    The left output is computed once and persisted; the inner output is its
    rows with a surname (chosen by the joined column, not by the text).
    """
    purchases = purchase_records(spark, logs_dir)
    changes = change_records(spark, logs_dir)
    if live:
        out = live_output(enrich_live(purchases, changes))
    else:
        out = enrich_final(purchases, changes)
    out = out.persist()
    try:
        extra = ["log_partition", "log_offset"]
        write_log(out, f"{out_dir}/enriched_left", "first_name", "enriched", extra=extra)
        write_log(out.where(F.col("last_name").isNotNull()), f"{out_dir}/enriched_inner",
                  "first_name", "enriched", extra=extra)
    finally:
        out.unpersist()


def run_compaction(spark: SparkSession, logs_dir: str, out_dir: str) -> None:
    """Write the compacted user changelog (last record per key, tombstones kept)."""
    compact(change_records(spark, logs_dir), "first_name").write.mode("overwrite") \
        .parquet(f"{out_dir}/user_changes_compacted")


# Queries of this module: functions of (spark, logs_dir) returning a DataFrame.
QUERIES = (
    "user_table_current", "deleted_users", "user_erasure", "user_changes_compact", "user_table_as_of", "user_table_history",
    "users_per_surname", "user_table_merge", "user_change_stats", "purchase_enrichment",
    "purchase_enrichment_live", "purchase_enrichment_inner",
    "purchase_enrichment_live_inner", "unmatched_purchases", "enrichment_drift", "purchase_buyer_summary",
)


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over the raw logs (views user_changes, user_purchases).
# The as-of lookup is an independent formulation: last_value over the union of
# both logs, changes ordered before purchases at equal log_time.

CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM user_changes WHERE first_name IS NOT NULL),
p AS (SELECT DISTINCT * FROM user_purchases WHERE first_name IS NOT NULL AND item IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY first_name ORDER BY log_time DESC, log_partition DESC, log_offset DESC) AS rn FROM c),
cur AS (SELECT first_name, last_name, log_time FROM l WHERE rn = 1 AND last_name IS NOT NULL),
u AS (SELECT log_time, log_partition, log_offset, first_name, NULL AS item, 0 AS side, {'v': last_name} AS chg FROM c
      UNION ALL SELECT log_time, log_partition, log_offset, first_name, item, 1, NULL FROM p),
s AS (SELECT *, last_value(chg IGNORE NULLS) OVER (PARTITION BY first_name ORDER BY log_time, side, log_partition, log_offset
                                                  ROWS UNBOUNDED PRECEDING) AS w FROM u),
live AS (SELECT log_partition, log_offset, first_name, item, w.v AS last_name,
                CASE WHEN w IS NULL THEN 'unknown' WHEN w.v IS NULL THEN 'deleted' END AS reason
         FROM s WHERE side = 1)
"""

USER_TABLE_CURRENT_SQL = CHANGES_SQL + "SELECT first_name, last_name, log_time FROM cur"

USER_TABLE_AS_OF_SQL = USER_TABLE_CURRENT_SQL.replace(
    "WITH c AS (SELECT DISTINCT * FROM user_changes WHERE first_name IS NOT NULL)",
    "WITH c AS (SELECT DISTINCT * FROM user_changes WHERE first_name IS NOT NULL "
    "AND log_time <= TIMESTAMPTZ '2024-03-15 00:00:00+00')")

USER_CHANGES_COMPACT_SQL = CHANGES_SQL + """
SELECT log_partition, log_offset, log_time, first_name, last_name FROM l WHERE rn = 1
"""

USER_TABLE_HISTORY_SQL = CHANGES_SQL + """,
h AS (SELECT *, lag(last_name) OVER w AS prev, row_number() OVER w AS k FROM c
      WINDOW w AS (PARTITION BY first_name ORDER BY log_time, log_partition, log_offset)),
m AS (SELECT * FROM h WHERE (k = 1 AND last_name IS NOT NULL) OR (k > 1 AND last_name IS DISTINCT FROM prev)),
n AS (SELECT *, lead(log_time) OVER (PARTITION BY first_name ORDER BY log_time, log_partition, log_offset) AS valid_to FROM m)
SELECT first_name, last_name, log_partition AS from_partition, log_offset AS from_offset,
       log_time AS valid_from, valid_to FROM n WHERE last_name IS NOT NULL
"""

USERS_PER_SURNAME_SQL = CHANGES_SQL + """
SELECT s.last_name, count(cur.first_name)::BIGINT AS users
FROM (SELECT DISTINCT last_name FROM c WHERE last_name IS NOT NULL) s LEFT JOIN cur USING (last_name)
GROUP BY s.last_name
"""

USER_CHANGE_STATS_SQL = CHANGES_SQL + """
SELECT first_name, count(*)::BIGINT AS changes, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS deletes,
       count(DISTINCT last_name)::BIGINT AS surnames, min(log_time) AS first_seen, max(log_time) AS last_seen
FROM c GROUP BY first_name
"""

PURCHASE_ENRICHMENT_SQL = CHANGES_SQL + """
SELECT p.log_partition, p.log_offset, p.first_name, p.item, cur.last_name,
       'Item: ' || p.item || ', Lname: ' || coalesce(cur.last_name, 'null') AS enriched
FROM p LEFT JOIN cur USING (first_name)
"""

PURCHASE_ENRICHMENT_LIVE_SQL = CHANGES_SQL + """
SELECT log_partition, log_offset, first_name, item, last_name,
       'Item: ' || item || ', Lname: ' || coalesce(last_name, 'null') AS enriched
FROM live
"""

UNMATCHED_PURCHASES_SQL = CHANGES_SQL + """
SELECT log_partition, log_offset, first_name, item, reason FROM live WHERE reason IS NOT NULL
"""

ENRICHMENT_DRIFT_SQL = CHANGES_SQL + """
SELECT live.log_partition, live.log_offset, live.first_name, live.last_name AS live_last_name,
       cur.last_name AS final_last_name
FROM live LEFT JOIN cur USING (first_name) WHERE live.last_name IS DISTINCT FROM cur.last_name
"""

PURCHASE_BUYER_SUMMARY_SQL = CHANGES_SQL + """
SELECT live.first_name, count(*)::BIGINT AS purchases, count(live.last_name)::BIGINT AS matched_live,
       count(cur.last_name)::BIGINT AS matched_final
FROM live LEFT JOIN cur USING (first_name) GROUP BY live.first_name
"""

PURCHASE_ENRICHMENT_INNER_SQL = PURCHASE_ENRICHMENT_SQL.replace(
    "FROM p LEFT JOIN cur USING (first_name)", "FROM p JOIN cur USING (first_name)")

PURCHASE_ENRICHMENT_LIVE_INNER_SQL = PURCHASE_ENRICHMENT_LIVE_SQL.replace("FROM live", "FROM live WHERE last_name IS NOT NULL")

DELETED_USERS_SQL = CHANGES_SQL + """
SELECT first_name, log_time AS deleted_at FROM l WHERE rn = 1 AND last_name IS NULL
"""

USER_ERASURE_SQL = """
WITH c AS (SELECT DISTINCT * FROM user_changes), p AS (SELECT DISTINCT * FROM user_purchases),
l AS (SELECT *, row_number() OVER (PARTITION BY first_name ORDER BY log_time DESC, log_partition DESC, log_offset DESC) AS rn
      FROM c WHERE first_name IS NOT NULL),
gone AS (SELECT first_name FROM l WHERE rn = 1 AND last_name IS NULL)
SELECT 'user_changes' AS log, log_partition, log_offset, log_time, first_name, last_name AS value FROM l
WHERE rn = 1 OR first_name NOT IN (SELECT first_name FROM gone)
UNION ALL SELECT 'user_changes', log_partition, log_offset, log_time, first_name, last_name FROM c WHERE first_name IS NULL
UNION ALL SELECT 'user_purchases', log_partition, log_offset, log_time, first_name, item FROM p
WHERE first_name IS NULL OR first_name NOT IN (SELECT first_name FROM gone)
"""
