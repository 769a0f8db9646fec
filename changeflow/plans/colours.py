"""Favourite colours from the ``colour_votes`` log.

A vote line ``user,colour`` is parsed by :mod:`changeflow.functions.votes`.
Only valid votes (colour on the allow-list) ever reach the per-user table, so
an invalid vote never changes a user's colour.  A user's current colour is
that of their last valid vote in arrival order; the colour counts are the
per-user table regrouped by colour, where a colour that everybody left keeps
a row with count 0.

The history forms (count after every departure and arrival, flows between
colours) are running aggregates per user and per colour, computed with
:func:`changeflow.operators.running.running`, so the three heavy voters and
the three colours are spread over time buckets instead of single tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.votes import ALLOWED_COLOURS, bad_reason, vote_fields
from changeflow.operators.running import running
from changeflow.operators.tables import latest_by_key, regroup_count
from changeflow.session import materialize, work_dir
from changeflow.sources.logs import (ARRIVAL, arrival_struct, bytes_to_long, read_keyed_log, read_records, utc_day,
                                      utc_instant, write_long_changelog)

LOG = "colour_votes"
AS_OF = "2024-03-15 00:00:00"
MERGE_CUT = "2024-03-20 00:00:00"


def vote_records(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Distinct vote records: ``log_partition, log_offset, log_time, line``."""
    return read_records(spark, logs_dir, LOG, "log_time", "line")


def parse_votes(records: DataFrame, allowed: list[str] = ALLOWED_COLOURS) -> DataFrame:
    """Valid votes: ``log_partition, log_offset, log_time, user, colour``."""
    user, colour = vote_fields("line")
    return (records.where(F.col("line").contains(","))
                   .select("log_partition", "log_offset", "log_time",
                           user.alias("user"), colour.alias("colour"))
                   .where(F.col("colour").isin(*allowed)))


def quarantine_votes(records: DataFrame) -> DataFrame:
    """Bad vote records with their reason (``null_line`` or ``missing_field``)."""
    return (records.select("log_partition", "log_offset", "line", bad_reason("line").alias("reason"))
                   .where(F.col("reason").isNotNull()))


def current_votes(votes: DataFrame) -> DataFrame:
    """Per user, the colour and time of the last valid vote."""
    return latest_by_key(votes, "user", ["colour"]).select("user", "colour", "log_time")


def colour_counts(votes: DataFrame) -> DataFrame:
    """Users per colour by their current vote; colours that were left stay at 0."""
    return regroup_count(votes, "user", "colour")


def valid_votes(spark: SparkSession, logs_dir: str) -> DataFrame:
    return parse_votes(vote_records(spark, logs_dir))


def previous_colour(votes: DataFrame) -> DataFrame:
    """Add ``prev_colour``: the user's colour just before each valid vote (null at first)."""
    scanned = running(votes, ["user"], ARRIVAL,
                      {"_prev": ("max", arrival_struct("colour"))}, inclusive=False)
    return scanned.withColumn("prev_colour", F.col("_prev.colour")).drop("_prev")


def count_history(votes: DataFrame) -> DataFrame:
    """The colour-count changelog: a departure (step 0) and an arrival (step 1) per vote."""
    v = previous_colour(votes)
    keys = ["log_partition", "log_offset", "log_time"]
    leave = v.where(F.col("prev_colour").isNotNull()).select(
        *keys, F.lit(0).alias("step"), F.col("prev_colour").alias("colour"), F.lit(-1).alias("delta"))
    arrive = v.select(*keys, F.lit(1).alias("step"), "colour", F.lit(1).alias("delta"))
    events = leave.unionByName(arrive)
    counted = running(events, ["colour"], ["log_time", "log_partition", "log_offset", "step"],
                      {"count": ("sum", F.col("delta"))})
    return counted.select(*keys, F.col("step").cast("int").alias("step"), "colour",
                          F.col("count").cast("bigint").alias("count"))


# ---------------------------------------------------------------- queries

def favourite_colour(spark: SparkSession, logs_dir: str) -> DataFrame:
    """How many users currently favour each colour."""
    return colour_counts(valid_votes(spark, logs_dir))


def colour_counts_changelog(spark: SparkSession, logs_dir: str) -> DataFrame:
    """The colour counts as published, 8 bytes each by colour, with the number read back from them."""
    out = work_dir(spark, "colour-counts")
    write_long_changelog(favourite_colour(spark, logs_dir), out, "colour", "count")
    return read_keyed_log(spark, out, "binary").withColumn("count", bytes_to_long("value"))


def vote_parse(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Raw vote lines parsed into valid lower-case (user, colour) votes, written to a folder."""
    return materialize(valid_votes(spark, logs_dir))


def vote_quarantine(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Vote records that are bad input, with the reason."""
    return quarantine_votes(vote_records(spark, logs_dir))


def vote_current(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per-user table of current favourite colours."""
    return current_votes(valid_votes(spark, logs_dir))


def colour_count_history(spark: SparkSession, logs_dir: str) -> DataFrame:
    """The colour count after every departure and arrival."""
    return count_history(valid_votes(spark, logs_dir))


def colour_counts_as_of(spark: SparkSession, logs_dir: str, cut: str = AS_OF) -> DataFrame:
    """Colour counts from the records with ``log_time`` at or before ``cut``."""
    votes = valid_votes(spark, logs_dir).where(F.col("log_time") <= utc_instant(cut))
    return colour_counts(votes)


def colour_counts_daily(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Colour counts at the end of each UTC day.

    Votes are first reduced to one row per (user, day, colour) with its last
    arrival; that table (far smaller than the votes) is written once and feeds
    everything else.  The day's last colour of each user is the row with the
    latest arrival among at most three; a change from the user's previous
    active day becomes -1/+1 deltas, and a running sum over days per colour
    gives the counts.  Each colour has a row from the day it was first chosen
    to the last day with a valid vote.
    """
    votes = valid_votes(spark, logs_dir).withColumn("day", utc_day("log_time"))
    per_colour = materialize(votes.groupBy("user", "day", "colour")
                             .agg(F.max(F.struct(*ARRIVAL)).alias("_last")))
    latest = F.max("_last").over(Window.partitionBy("user", "day"))
    daily = (per_colour.withColumn("_current", F.col("_last") == latest)
                       .where(F.col("_current")).select("user", "day", "colour"))
    prev = F.lag("colour").over(Window.partitionBy("user").orderBy("day"))
    moves = daily.withColumn("prev", prev).where(F.col("prev").isNull() | (F.col("prev") != F.col("colour")))
    deltas = (moves.select("day", "colour", F.lit(1).alias("delta"))
                   .unionByName(moves.where(F.col("prev").isNotNull())
                                     .select("day", F.col("prev").alias("colour"), F.lit(-1).alias("delta")))
                   .groupBy("colour", "day").agg(F.sum("delta").alias("delta")))
    last_day = per_colour.select(F.max("day")).scalar()
    grid = (per_colour.groupBy("colour").agg(F.min("day").alias("first_day"))
                      .select("colour", F.explode(F.sequence("first_day", last_day)).alias("day")))
    by_day = Window.partitionBy("colour").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(deltas, ["colour", "day"], "left")
                .select("day", "colour",
                        F.sum(F.coalesce("delta", F.lit(0))).over(by_day).cast("bigint").alias("count")))


def colour_flow(spark: SparkSession, logs_dir: str) -> DataFrame:
    """How users moved between colours: first choices (from null) and switches."""
    v = previous_colour(valid_votes(spark, logs_dir))
    return (v.where(F.col("prev_colour").isNull() | (F.col("prev_colour") != F.col("colour")))
             .groupBy(F.col("prev_colour").alias("from_colour"), F.col("colour").alias("to_colour"))
             .agg(F.count(F.lit(1)).alias("votes")))


def approx_voters_per_colour(spark: SparkSession, logs_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users who ever voted validly for each colour."""
    return (valid_votes(spark, logs_dir).groupBy("colour")
            .agg(F.approx_count_distinct("user", rsd).cast("double").alias("voters")))


def merge_votes(saved_users: DataFrame, saved_counts: DataFrame,
                batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold a batch of valid votes into saved per-user colours and colour counts.

    ``saved_users``: ``user, colour, log_time`` (plus arrival columns); the
    batch must arrive after everything saved.  Returns the updated user table
    and counts.  Each user in the batch moves from their saved colour to the
    colour of their last vote in the batch: -1 and +1 on the counts.
    """
    latest = latest_by_key(batch, "user", ["colour"])
    moved = (latest.alias("n").join(saved_users.alias("s"), "user", "left")
                   .select("user", F.col("n.colour").alias("new"), F.col("s.colour").alias("old")))
    deltas = (moved.select(F.col("new").alias("colour"), F.lit(1).alias("delta"))
                   .unionByName(moved.where(F.col("old").isNotNull())
                                     .select(F.col("old").alias("colour"), F.lit(-1).alias("delta")))
                   .unionByName(batch.select("colour", F.lit(0).alias("delta")))
                   .unionByName(saved_counts.select("colour", F.col("count").alias("delta"))))
    counts = deltas.groupBy("colour").agg(F.sum("delta").cast("bigint").alias("count"))
    users = (saved_users.join(latest.select("user"), "user", "left_anti")
                        .unionByName(latest.select(*saved_users.columns)))
    return users, counts


def favourite_colour_merge(spark: SparkSession, logs_dir: str, out_dir: str | None = None,
                           cut: str = MERGE_CUT) -> DataFrame:
    """Saved per-user colours and counts (votes before ``cut``) updated with the later votes."""
    out_dir = out_dir or work_dir(spark, "favourite-colour-merge")
    votes = valid_votes(spark, logs_dir)
    before = F.col("log_time") < utc_instant(cut)
    earlier = votes.where(before)
    latest_by_key(earlier, "user", ["colour"]).write.mode("overwrite").parquet(f"{out_dir}/users")
    colour_counts(earlier).write.mode("overwrite").parquet(f"{out_dir}/counts")
    saved_users = spark.read.parquet(f"{out_dir}/users")
    saved_counts = spark.read.parquet(f"{out_dir}/counts")
    users, counts = merge_votes(saved_users, saved_counts, votes.where(~before))
    users.write.mode("overwrite").parquet(f"{out_dir}/users_next")
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts_next")
    return spark.read.parquet(f"{out_dir}/counts_next")



# ---------------------------------------------------------------- jobs

def run_vote_parse(spark: SparkSession, logs_dir: str, out_dir: str) -> dict[str, int]:
    """Write valid votes to ``out_dir/votes`` and bad records to ``out_dir/quarantine``.

    Returns the number of bad records per reason.
    """
    records = vote_records(spark, logs_dir)
    parse_votes(records).write.mode("overwrite").parquet(f"{out_dir}/votes")
    quarantine_votes(records).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    bad = spark.read.parquet(f"{out_dir}/quarantine").groupBy("reason").count().collect()
    return {r["reason"]: int(r["count"]) for r in bad}


def run_favourite_colour(spark: SparkSession, logs_dir: str, out_dir: str) -> dict[str, int]:
    """Publish colour counts as a changelog keyed by colour with 8-byte long values.

    Bad vote records go to ``out_dir/quarantine``; returns their count per reason.
    """
    records = vote_records(spark, logs_dir)
    write_long_changelog(colour_counts(parse_votes(records)), f"{out_dir}/colour_counts", "colour", "count")
    quarantine_votes(records).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    bad = spark.read.parquet(f"{out_dir}/quarantine").groupBy("reason").count().collect()
    return {r["reason"]: int(r["count"]) for r in bad}

# Queries of this module: functions of (spark, logs_dir) returning a DataFrame.
QUERIES = (
    "favourite_colour", "colour_counts_changelog", "vote_parse", "vote_quarantine", "vote_current", "colour_count_history",
    "colour_counts_as_of", "colour_counts_daily", "colour_flow", "approx_voters_per_colour",
    "favourite_colour_merge",
)


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over the raw log (a view named colour_votes).

VALID_VOTES_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, log_time, line FROM colour_votes),
p AS (SELECT log_partition, log_offset, log_time, lower(string_split(line, ',')[1]) AS "user",
             lower(string_split(line, ',')[2]) AS colour
      FROM r WHERE line LIKE '%,%'),
ok AS (SELECT * FROM p WHERE colour IN ('red', 'green', 'blue'))
"""

VOTE_PARSE_SQL = VALID_VOTES_SQL + "SELECT log_partition, log_offset, log_time, \"user\", colour FROM ok"

VOTE_QUARANTINE_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, line FROM colour_votes)
SELECT log_partition, log_offset, line,
       CASE WHEN line IS NULL THEN 'null_line' ELSE 'missing_field' END AS reason
FROM r WHERE line IS NULL OR (line LIKE '%,%' AND regexp_replace(line, ',+$', '') NOT LIKE '%,%')
"""

VOTE_CURRENT_SQL = VALID_VOTES_SQL + """
SELECT "user", colour, log_time FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY log_time DESC, log_partition DESC, log_offset DESC) AS rn
  FROM ok) WHERE rn = 1
"""

FAVOURITE_COLOUR_SQL = VALID_VOTES_SQL + """,
cur AS (SELECT "user", colour FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY log_time DESC, log_partition DESC, log_offset DESC) AS rn
  FROM ok) WHERE rn = 1)
SELECT c.colour, count(cur."user")::BIGINT AS count
FROM (SELECT DISTINCT colour FROM ok) c LEFT JOIN cur USING (colour) GROUP BY c.colour
"""

COLOUR_COUNTS_AS_OF_SQL = FAVOURITE_COLOUR_SQL.replace(
    "FROM r WHERE line LIKE '%,%'",
    "FROM r WHERE line LIKE '%,%' AND log_time <= TIMESTAMPTZ '2024-03-15 00:00:00+00'")

COLOUR_COUNT_HISTORY_SQL = VALID_VOTES_SQL + """,
p2 AS (SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY log_time, log_partition, log_offset) AS prev FROM ok),
e AS (SELECT log_partition, log_offset, log_time, 0 AS step, prev AS colour, -1 AS d FROM p2 WHERE prev IS NOT NULL
      UNION ALL SELECT log_partition, log_offset, log_time, 1, colour, 1 FROM p2)
SELECT log_partition, log_offset, log_time, step::INT AS step, colour,
       (sum(d) OVER (PARTITION BY colour ORDER BY log_time, log_partition, log_offset, step ROWS UNBOUNDED PRECEDING))::BIGINT AS count
FROM e
"""

COLOUR_FLOW_SQL = VALID_VOTES_SQL + """,
p2 AS (SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY log_time, log_partition, log_offset) AS prev FROM ok)
SELECT prev AS from_colour, colour AS to_colour, count(*)::BIGINT AS votes
FROM p2 WHERE prev IS NULL OR prev <> colour GROUP BY 1, 2
"""

COLOUR_COUNTS_DAILY_SQL = VALID_VOTES_SQL + """,
v AS (SELECT *, CAST(timezone('UTC', log_time) AS DATE) AS day FROM ok),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT min(day) AS lo, max(day) AS hi FROM v)),
state AS (SELECT d.day, v."user", v.colour,
                 row_number() OVER (PARTITION BY d.day, v."user"
                                    ORDER BY v.log_time DESC, v.log_partition DESC, v.log_offset DESC) AS rn
          FROM days d JOIN v ON v.day <= d.day),
seen AS (SELECT d.day, c.colour FROM days d
         JOIN (SELECT colour, min(day) AS first_day FROM v GROUP BY colour) c ON c.first_day <= d.day)
SELECT seen.day, seen.colour, count(state."user")::BIGINT AS count
FROM seen LEFT JOIN state ON state.day = seen.day AND state.colour = seen.colour AND state.rn = 1
GROUP BY seen.day, seen.colour
"""

COLOUR_COUNTS_CHANGELOG_SQL = """
SELECT colour AS key, unhex(lpad(hex(count), 16, '0')) AS value, count FROM (""" + FAVOURITE_COLOUR_SQL + """)
"""
