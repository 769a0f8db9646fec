"""Word counting over the ``text_lines`` log.

Each record is counted once (replayed deliveries are dropped), lines are
tokenized by :func:`changeflow.functions.text.words`, and words are counted
with a partial (map-side) aggregate, so a very frequent word is summed inside
each task before one small row per word and task is shuffled.

Null lines are bad records: they give no words and are counted through
``DataFrame.observe`` when a job writes its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.text import words
from changeflow.session import work_dir
from changeflow.sources.logs import (distinct_records, read_keyed_log, read_log, read_records, utc_day,
                                      utc_instant, write_long_changelog)

LOG = "text_lines"
MERGE_CUT = "2024-03-20 00:00:00"


def line_records(spark: SparkSession, logs_dir: str, with_time: bool = False) -> DataFrame:
    """Distinct text records: ``log_partition, log_offset[, log_time], line``."""
    cols = ("log_time", "line") if with_time else ("line",)
    return read_records(spark, logs_dir, LOG, *cols)


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: ``log_partition, log_offset, pos, word``; null lines give none."""
    return lines.where(F.col("line").isNotNull()).select(
        "log_partition", "log_offset",
        F.posexplode(words("line")).alias("pos", "word"))


def count_words(lines: DataFrame) -> DataFrame:
    """``word, count`` over distinct line records."""
    return (lines.where(F.col("line").isNotNull())
                 .select(F.explode(words("line")).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def merge_counts(saved: DataFrame, delta: DataFrame) -> DataFrame:
    """Add new counts to saved ``word, count`` rows (upsert by word)."""
    return (saved.unionByName(delta)
                 .groupBy("word").agg(F.sum("count").cast("bigint").alias("count")))


# ---------------------------------------------------------------- queries

def word_count(spark: SparkSession, logs_dir: str) -> DataFrame:
    """How often each word occurs across all text lines."""
    return count_words(line_records(spark, logs_dir))


def token_stream(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    t = tokenize(line_records(spark, logs_dir))
    return t.select("log_partition", "log_offset", F.col("pos").cast("int").alias("pos"), "word")


def top_words(spark: SparkSession, logs_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words; ties broken by word in code-point order.

    ``orderBy(...).limit(n)`` plans a per-partition top-n and a merge of at
    most ``n`` rows per partition; only those rows are ranked.
    """
    top = word_count(spark, logs_dir).orderBy(F.desc("count"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def word_line_frequency(spark: SparkSession, logs_dir: str) -> DataFrame:
    """For each word, the number of distinct records whose tokens include it.

    Tokens are made distinct inside each line (no shuffle), then counted.
    """
    lines = line_records(spark, logs_dir).where(F.col("line").isNotNull())
    return (lines.select(F.explode(F.array_distinct(words("line"))).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("lines")))


def approx_distinct_words(spark: SparkSession, logs_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    lines = line_records(spark, logs_dir).where(F.col("line").isNotNull())
    return (lines.select(F.explode(F.array_distinct(words("line"))).alias("word"))
                 .agg(F.approx_count_distinct("word", rsd).cast("double").alias("words")))


def approx_heavy_hitter_words(spark: SparkSession, logs_dir: str, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts come from the partially aggregated word count (exact, so within
    any error bound); the token total is a scalar subquery over the same
    counts, evaluated once, with no join.
    """
    counts = word_count(spark, logs_dir)
    total = counts.select(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(share) * total)
                  .select("word", F.col("count").cast("double").alias("count_estimate")))


def word_count_merge(spark: SparkSession, logs_dir: str, out_dir: str | None = None,
                     cut: str = MERGE_CUT) -> DataFrame:
    """Saved counts (records before ``cut``) updated with the records after it.

    The saved table is written to and read back from ``out_dir`` (a work
    folder by default), as an incremental job would find it; the new lines are
    then counted and upserted into it.
    """
    out_dir = out_dir or work_dir(spark, "word-count-merge")
    lines = line_records(spark, logs_dir, with_time=True)
    before = F.col("log_time") < utc_instant(cut)
    count_words(lines.where(before)).write.mode("overwrite").parquet(f"{out_dir}/saved")
    saved = spark.read.schema("word string, count bigint").parquet(f"{out_dir}/saved")
    merged = merge_counts(saved, count_words(lines.where(~before)))
    merged.write.mode("overwrite").parquet(f"{out_dir}/merged")
    return spark.read.schema("word string, count bigint").parquet(f"{out_dir}/merged")


def word_count_changelog(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Word counts published as a keyed changelog: key = word, value = 8-byte big-endian count."""
    out = work_dir(spark, "word-counts")
    write_long_changelog(word_count(spark, logs_dir), out, "word", "count")
    return read_keyed_log(spark, out, "binary")


def trending_words(spark: SparkSession, logs_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words per UTC day whose use rose most since the day before.

    Each daily count also counts as the next day's earlier one, so one further
    aggregate compares the days without a join.
    """
    lines = line_records(spark, logs_dir, with_time=True).where(F.col("line").isNotNull())
    daily = (lines.select(utc_day("log_time").alias("day"), F.explode(words("line")).alias("word"))
                  .groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(0).cast("bigint")
    both = F.array(F.struct("day", F.col("n").alias("count"), none.alias("previous")),
                   F.struct(F.date_add("day", 1).alias("day"), none.alias("count"), F.col("n").alias("previous")))
    compared = (daily.select("word", F.inline(both)).groupBy("day", "word")
                     .agg(F.sum("count").alias("count"), F.sum("previous").alias("previous")))
    rising = compared.where((F.col("count") > F.col("previous")) & (F.col("day") > daily.select(F.min("day")).scalar()))
    order = Window.partitionBy("day").orderBy(F.desc(F.col("count") - F.col("previous")), F.asc("word"))
    return (rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
                  .select("day", "rank", "word", "count", "previous"))


# ---------------------------------------------------------------- job

def run_word_count(spark: SparkSession, logs_dir: str, out_dir: str) -> dict[str, int]:
    """Read ``text_lines`` from ``logs_dir`` and publish counts to ``out_dir/word_counts``.

    The output is a changelog folder keyed by word with 8-byte big-endian long
    values.  Returns the records read and the bad (null) lines among them.
    """
    obs = Observation("text_lines")
    lines = distinct_records(read_log(spark, logs_dir, LOG), "line").observe(
        obs, F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("null_line"))
    write_long_changelog(count_words(lines), f"{out_dir}/word_counts", "word", "count")
    return {k: int(v) for k, v in obs.get.items()}


# Queries of this module: functions of (spark, logs_dir) returning a DataFrame.
QUERIES = (
    "word_count", "token_stream", "top_words", "word_line_frequency", "approx_distinct_words",
    "approx_heavy_hitter_words", "word_count_merge", "word_count_changelog", "trending_words",
)


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over the raw log (a view named text_lines), used to test
# the jobs above.  Trailing spaces are trimmed before splitting; an empty line
# is one empty word and a line of spaces none.

LINE_TOKENS_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, line FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT log_partition, log_offset,
             CASE WHEN line = '' THEN ['']
                  WHEN rtrim(lower(line), ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(lower(line), ' '), ' ') END AS toks
      FROM r)
"""

WORD_COUNT_SQL = LINE_TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

WORD_COUNT_CHANGELOG_SQL = """
SELECT word AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM (""" + WORD_COUNT_SQL + """)
"""

TOKEN_STREAM_SQL = LINE_TOKENS_SQL + """
SELECT log_partition, log_offset, (generate_subscripts(toks, 1) - 1)::INT AS pos, unnest(toks) AS word FROM t
"""

TOP_WORDS_SQL = """
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INT AS rank, word, count
FROM (""" + WORD_COUNT_SQL + """) ORDER BY count DESC, word ASC LIMIT 100
"""

WORD_LINE_FREQUENCY_SQL = LINE_TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS lines FROM (SELECT DISTINCT log_partition, log_offset, unnest(toks) AS word FROM t)
GROUP BY word
"""

TRENDING_WORDS_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, log_time, line FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT CAST(timezone('UTC', log_time) AS DATE) AS day,
             unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(lower(line), ' '), ' ') END) AS word FROM r),
d AS (SELECT day, word, count(*)::BIGINT AS count FROM t GROUP BY 1, 2),
c AS (SELECT d.day, d.word, d.count, coalesce(e.count, 0)::BIGINT AS previous
      FROM d LEFT JOIN d e ON e.word = d.word AND e.day = d.day - 1 WHERE d.day > (SELECT min(day) FROM d))
SELECT day, rank, word, count, previous FROM (
  SELECT *, (row_number() OVER (PARTITION BY day ORDER BY count - previous DESC, word ASC))::INT AS rank
  FROM c WHERE count > previous) WHERE rank <= 10
"""
