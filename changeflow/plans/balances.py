"""Account balances from the ``account_txns`` JSON log.

Each account's transactions are folded from the seed ``(count 0, balance 0,
time 2020-12-01 00:00:00.000)``: count the good records, add their amounts
(overdrafts allowed), keep the latest record time.  The JSON ``user`` field is
never used for grouping; accounts compare exactly (case matters).

Deliveries are shuffled once, by record id, and parsed after it, so that one
large file doesn't leave all parsing to a single task.  The fold is a plain
aggregate with partial aggregation, so the hot account (a tenth of all records
in the sample logs) is summed inside each task first.  Statements that need
the state after every record use :func:`changeflow.operators.running.running`,
which splits each account over time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.txns import LAST_FIELD_WINS, parse_payload, payload_fields, seed_time
from changeflow.operators.running import running
from changeflow.operators.tables import latest_by_key
from changeflow.session import materialize, work_dir
from changeflow.sources.logs import (ARRIVAL, RECORD_ID, distinct_records, read_keyed_log, read_log, utc_day,
                                      utc_instant, write_log)

LOG = "account_txns"
AS_OF = "2024-03-15 00:00:00"
MERGE_CUT = "2024-03-20 00:00:00"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def parsed_log(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Stored transaction rows (copies included) with ``reason, amount, time, holder``.

    The one shuffle, by record id, comes first: parsing is then spread evenly,
    and records are de-duplicated where they are.
    """
    spark.conf.set(*LAST_FIELD_WINS)
    raw = parse_payload(read_log(spark, logs_dir, LOG).repartition(*RECORD_ID))
    fields = payload_fields(F.col("_v"))
    return raw.select("log_partition", "log_offset", "log_time", "account", "payload",
                      *[c.alias(n) for n, c in fields.items()])


def records_where(parsed: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """Distinct records (record id plus ``columns``) for which ``condition`` holds.

    The condition is carried as an aggregate flag of the de-duplication and
    tested after it.  A plain filter on the parsed fields would be pushed
    below the parsing projection into the scan, re-parsing the payload once
    per reference; as a flag each payload is parsed exactly once.  Copies
    agree in every derived column, so grouping typed rows drops exactly the
    replays, and only typed columns are shuffled.
    """
    keys = list(dict.fromkeys(RECORD_ID + list(columns)))
    return (parsed.groupBy(*keys).agg(F.max(condition).alias("_keep"))
                  .where(F.col("_keep")).drop("_keep"))


def good_records(parsed: DataFrame, *extra: str) -> DataFrame:
    """Distinct good records: non-null account and payload, readable payload.

    Columns: ``log_partition, log_offset, log_time, account, amount, time`` and ``extra``.
    """
    present = parsed.where(F.col("account").isNotNull() & F.col("payload").isNotNull())
    return records_where(present, F.col("reason").isNull(),
                         "log_time", "account", "amount", "time", *extra)


def good_transactions(spark: SparkSession, logs_dir: str) -> DataFrame:
    return good_records(parsed_log(spark, logs_dir))


def fold_balances(good: DataFrame) -> DataFrame:
    """The seeded fold per account: ``account, count, balance, time``."""
    return good.groupBy("account").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").alias("balance"),
        F.greatest(F.max("time"), seed_time()).alias("time"))


def running_state(good: DataFrame, inclusive: bool = True, start: DataFrame | None = None) -> DataFrame:
    """Add each account's ``count, balance, max_time`` after (or before) every record.

    ``start`` has the values that accounts go on from.
    """
    return running(good, ["account"], ARRIVAL, {
        "count": ("count", F.lit(1)),
        "balance": ("sum", F.col("amount")),
        "max_time": ("max", F.col("time")),
    }, inclusive=inclusive, start=start)


def merge_balances(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """Continue saved ``account, count, balance, time`` rows with a batch of good records."""
    delta = fold_balances(batch).select(
        "account", F.col("count").alias("d_count"), F.col("balance").alias("d_balance"),
        F.col("time").alias("d_time"))
    j = saved.join(delta, "account", "full")
    return j.select(
        "account",
        (F.coalesce("count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).cast("bigint").alias("count"),
        (F.coalesce("balance", F.lit(0.0)) + F.coalesce("d_balance", F.lit(0.0))).alias("balance"),
        F.greatest("time", "d_time", seed_time()).alias("time"))


def balance_json(count: Column, balance: Column, time: Column) -> Column:
    """JSON text ``{"count":..,"balance":..,"time":"yyyy-MM-dd HH:mm:ss.SSS"}``."""
    return F.to_json(F.struct(count.cast("bigint").alias("count"),
                              balance.cast("double").alias("balance"),
                              F.date_format(time, TIME_FORMAT).alias("time")))


# ---------------------------------------------------------------- queries

def bank_balance(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Each account's count, balance and latest time."""
    return fold_balances(good_transactions(spark, logs_dir))


def transaction_ingest(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Typed rows of the readable payloads (null payloads skipped, null accounts kept)."""
    parsed = parsed_log(spark, logs_dir).where(F.col("payload").isNotNull())
    return records_where(parsed, F.col("reason").isNull(),
                         "log_time", "account", "holder", "amount", "time")


def transaction_quarantine(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Transaction records whose payload cannot be read, with the reason, set aside in a folder."""
    parsed = parsed_log(spark, logs_dir).where(F.col("payload").isNotNull())
    return materialize(records_where(parsed, F.col("reason").isNotNull(), "account", "payload", "reason"))


def transaction_running_balance(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Each account's count, balance and time right after every good record."""
    s = running_state(good_transactions(spark, logs_dir))
    return s.select("log_partition", "log_offset", "account", F.col("count").cast("bigint").alias("count"),
                    "balance", F.greatest("max_time", seed_time()).alias("time"))


def account_latest_transaction(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Each account's last good record in arrival order."""
    last = latest_by_key(good_transactions(spark, logs_dir), "account", ["amount", "time"])
    return last.select("account", "log_partition", "log_offset", "log_time", "amount", "time")


def balance_as_of(spark: SparkSession, logs_dir: str, cut: str = AS_OF) -> DataFrame:
    """Balances from the records with ``log_time`` at or before ``cut``."""
    good = good_transactions(spark, logs_dir).where(F.col("log_time") <= utc_instant(cut))
    return fold_balances(good)


def daily_closing_balance(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Each account's state at the end of every UTC day it was active.

    Daily totals per account first (partial aggregation), then a running total
    over each account's days: at most one row per day and account reaches the
    window, however hot the account.
    """
    good = good_transactions(spark, logs_dir).withColumn("day", utc_day("log_time"))
    daily = good.groupBy("account", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("time").alias("t"))
    w = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("account", "day",
                        F.sum("n").over(w).cast("bigint").alias("count"),
                        F.sum("s").over(w).alias("balance"),
                        F.greatest(F.max("t").over(w), seed_time()).alias("time"))


def overdraft_events(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Records that take an account from a balance of 0 or more to below 0 (in cents)."""
    s = running_state(good_transactions(spark, logs_dir), inclusive=False)
    after = F.col("balance") + F.col("amount")
    return (s.where((F.round("balance", 2) >= 0) & (F.round(after, 2) < 0))
             .select("account", "log_partition", "log_offset", "log_time", after.alias("balance")))


def late_transactions(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Records whose time is before the account's latest time so far."""
    s = running(good_transactions(spark, logs_dir), ["account"], ARRIVAL,
                {"_prev": ("max", F.col("time"))}, inclusive=False)
    account_time = F.greatest(F.col("_prev"), seed_time())
    return (s.where(F.col("time") < account_time)
             .select("account", "log_partition", "log_offset", "time", account_time.alias("account_time")))


def balance_merge(spark: SparkSession, logs_dir: str, out_dir: str | None = None,
                  cut: str = MERGE_CUT) -> DataFrame:
    """A saved balance table (records before ``cut``) continued with the later records."""
    out_dir = out_dir or work_dir(spark, "balance-merge")
    good = good_transactions(spark, logs_dir)
    before = F.col("log_time") < utc_instant(cut)
    fold_balances(good.where(before)).write.mode("overwrite").parquet(f"{out_dir}/saved")
    saved = spark.read.parquet(f"{out_dir}/saved")
    merge_balances(saved, good.where(~before)).write.mode("overwrite").parquet(f"{out_dir}/merged")
    return spark.read.parquet(f"{out_dir}/merged")


def top_balances(spark: SparkSession, logs_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the highest balances."""
    order = [F.desc("balance"), F.asc("account")]
    top = bank_balance(spark, logs_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "account", "balance")


def content_duplicate_transactions(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Same account and identical payload at two or more distinct good records."""
    good = good_records(parsed_log(spark, logs_dir), "payload")
    return (good.groupBy("account", "payload").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") >= 2))


def balance_publish(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Balances published as keyed JSON records: key = account, value = {count, balance, time}."""
    out = work_dir(spark, "balances")
    write_log(bank_balance(spark, logs_dir), out, "account",
              balance_json(F.col("count"), F.col("balance"), F.col("time")))
    return read_keyed_log(spark, out)


def account_activity_summary(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per account: good and bad records, deposits, withdrawals, first and last arrival."""
    parsed = parsed_log(spark, logs_dir).where(F.col("account").isNotNull() & F.col("payload").isNotNull())
    recs = distinct_records(parsed, "log_time", "account", "amount", "reason")
    good = F.col("reason").isNull()
    return recs.groupBy("account").agg(
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(~good, 1)).alias("bad"),
        F.coalesce(F.sum(F.when(good & (F.col("amount") > 0), F.col("amount"))), F.lit(0.0)).alias("deposits"),
        F.coalesce(F.sum(F.when(good & (F.col("amount") < 0), F.col("amount"))), F.lit(0.0)).alias("withdrawals"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"))


def daily_transaction_volume(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Per UTC day: good records, distinct accounts and net amount."""
    good = good_transactions(spark, logs_dir).withColumn("day", utc_day("log_time"))
    per_account = good.groupBy("day", "account").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    return per_account.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("s").alias("amount_sum"))


def account_monthly_statement(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Each account's opening balance, deposits, withdrawals and closing balance per month.

    A record belongs to the month of its own time, however late it arrived.
    Only one row per account and month reaches the window.
    """
    month = F.trunc(F.col("time").cast("date"), "month").alias("month")
    monthly = good_transactions(spark, logs_dir).groupBy("account", month).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.greatest("amount", F.lit(0.0))).alias("deposits"),
        F.sum(F.least("amount", F.lit(0.0))).alias("withdrawals"))
    earlier = Window.partitionBy("account").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("deposits") + F.col("withdrawals")).over(earlier), F.lit(0.0))
    return (monthly.withColumn("opening", opening)
            .select("account", "month", "records", "opening", "deposits", "withdrawals",
                    (F.col("opening") + F.col("deposits") + F.col("withdrawals")).alias("closing")))


def approx_daily_active_accounts(spark: SparkSession, logs_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts with a good record per UTC day."""
    good = good_transactions(spark, logs_dir).withColumn("day", utc_day("log_time"))
    return good.groupBy("day").agg(F.approx_count_distinct("account", rsd).cast("double").alias("accounts"))


def approx_balance_quantiles(spark: SparkSession, logs_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles of current balances; rank error at most ``1/accuracy`` of the accounts."""
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    q = bank_balance(spark, logs_dir).agg(
        F.percentile_approx("balance", ps, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                                          F.col("q").alias("balance"))))


# ---------------------------------------------------------------- job

def run_transaction_ingest(spark: SparkSession, logs_dir: str, out_dir: str) -> dict[str, int]:
    """Write typed transactions to ``out_dir/transactions`` and bad ones to ``out_dir/quarantine``.

    Payloads are read with the declared fields ``user`` (text), ``balance``
    (amount) and ``time`` (local date-time text).  Returns bad records per reason.
    """
    parsed = parsed_log(spark, logs_dir).where(F.col("payload").isNotNull())
    records_where(parsed, F.col("reason").isNull(), "log_time", "account", "holder", "amount", "time") \
        .write.mode("overwrite").parquet(f"{out_dir}/transactions")
    records_where(parsed, F.col("reason").isNotNull(), "account", "payload", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    bad = spark.read.parquet(f"{out_dir}/quarantine").groupBy("reason").count().collect()
    return {r["reason"]: int(r["count"]) for r in bad}


def run_bank_balance(spark: SparkSession, logs_dir: str, out_dir: str) -> None:
    """Fold ``account_txns`` into balances; publish JSON values and a quarantine.

    Writes ``out_dir/balances`` (key = account, value = JSON) and
    ``out_dir/quarantine`` (bad records with their reason).
    """
    parsed = parsed_log(spark, logs_dir)
    balances = fold_balances(good_records(parsed))
    write_log(balances, f"{out_dir}/balances", "account",
              balance_json(F.col("count"), F.col("balance"), F.col("time")))
    records_where(parsed.where(F.col("payload").isNotNull()), F.col("reason").isNotNull(),
                  "log_time", "account", "payload", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")


# Queries of this module: functions of (spark, logs_dir) returning a DataFrame.
QUERIES = (
    "bank_balance", "transaction_ingest", "transaction_quarantine", "transaction_running_balance",
    "account_latest_transaction", "balance_as_of", "daily_closing_balance", "overdraft_events",
    "late_transactions", "balance_merge", "top_balances", "content_duplicate_transactions",
    "balance_publish", "account_activity_summary", "daily_transaction_volume",
    "account_monthly_statement", "approx_daily_active_accounts", "approx_balance_quantiles",
)


# ---------------------------------------------------------------- reference SQL
# DuckDB formulations over the raw log (a view named account_txns).  JSON
# functions only see payloads already known to be valid objects.

PARSED_TXNS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM account_txns),
v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM r WHERE payload IS NOT NULL),
j AS (SELECT *, CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS po FROM v),
k AS (SELECT *, json_extract_string(po, '$.time') AS ttext, json_type(po, '$.balance') AS btype FROM j),
c AS (SELECT *,
  CASE WHEN po IS NULL THEN 'not_json'
       WHEN NOT json_exists(po, '$.balance') OR NOT json_exists(po, '$.time') THEN 'missing_field'
       WHEN json_type(po, '$.time') <> 'VARCHAR'
            OR NOT regexp_matches(ttext, '^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$')
            OR substr(ttext, 1, 4) = '0000'
            THEN 'bad_time' END AS reason
  FROM k),
g AS (SELECT log_partition, log_offset, log_time, account, payload,
  CASE WHEN json_type(po, '$.user') = 'VARCHAR' THEN json_extract_string(po, '$.user') END AS holder,
  CASE WHEN btype IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(po, '$.balance')::DOUBLE
       WHEN btype = 'VARCHAR' THEN coalesce(try_cast(json_extract_string(po, '$.balance') AS DOUBLE), 0.0)
       WHEN btype = 'BOOLEAN' THEN CASE WHEN json_extract(po, '$.balance')::BOOLEAN THEN 1.0 ELSE 0.0 END
       ELSE 0.0 END AS amount,
  make_timestamp(substr(ttext, 1, 4)::INT, substr(ttext, 6, 2)::INT,
      least(substr(ttext, 9, 2)::INT, day(last_day(make_date(substr(ttext, 1, 4)::INT, substr(ttext, 6, 2)::INT, 1)))),
      substr(ttext, 12, 2)::INT, substr(ttext, 15, 2)::INT, substr(ttext, 18, 6)::DOUBLE) AS time
  FROM c WHERE reason IS NULL),
good AS (SELECT * FROM g WHERE account IS NOT NULL)
"""

BANK_BALANCE_SQL = PARSED_TXNS_SQL + """
SELECT account, count(*)::BIGINT AS count, sum(amount) AS balance,
       greatest(max(time), TIMESTAMP '2020-12-01 00:00:00') AS time
FROM good GROUP BY account
"""

BALANCE_AS_OF_SQL = BANK_BALANCE_SQL.replace(
    "FROM good GROUP BY account", "FROM good WHERE log_time <= TIMESTAMPTZ '2024-03-15 00:00:00+00' GROUP BY account")

TRANSACTION_INGEST_SQL = PARSED_TXNS_SQL + """
SELECT log_partition, log_offset, log_time, account, holder, amount, time FROM g
"""

TRANSACTION_QUARANTINE_SQL = PARSED_TXNS_SQL + """
SELECT log_partition, log_offset, account, payload, reason FROM c WHERE reason IS NOT NULL
"""

TRANSACTION_RUNNING_BALANCE_SQL = PARSED_TXNS_SQL + """
SELECT log_partition, log_offset, account, (count(*) OVER w)::BIGINT AS count, sum(amount) OVER w AS balance,
       greatest(max(time) OVER w, TIMESTAMP '2020-12-01 00:00:00') AS time
FROM good WINDOW w AS (PARTITION BY account ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING)
"""

ACCOUNT_LATEST_TRANSACTION_SQL = PARSED_TXNS_SQL + """
SELECT account, log_partition, log_offset, log_time, amount, time FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY log_time DESC, log_partition DESC, log_offset DESC) AS rn
  FROM good) WHERE rn = 1
"""

DAILY_CLOSING_BALANCE_SQL = PARSED_TXNS_SQL + """,
s AS (SELECT *, CAST(timezone('UTC', log_time) AS DATE) AS day,
        (count(*) OVER w)::BIGINT AS count, sum(amount) OVER w AS balance,
        greatest(max(time) OVER w, TIMESTAMP '2020-12-01 00:00:00') AS ctime,
        row_number() OVER (PARTITION BY account, CAST(timezone('UTC', log_time) AS DATE)
                           ORDER BY log_time DESC, log_partition DESC, log_offset DESC) AS rn
      FROM good WINDOW w AS (PARTITION BY account ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING))
SELECT account, day, count, balance, ctime AS time FROM s WHERE rn = 1
"""

OVERDRAFT_EVENTS_SQL = PARSED_TXNS_SQL + """,
s AS (SELECT *, sum(amount) OVER (PARTITION BY account ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING) AS balance
      FROM good)
SELECT account, log_partition, log_offset, log_time, balance FROM s
WHERE round(balance - amount, 2) >= 0 AND round(balance, 2) < 0
"""

LATE_TRANSACTIONS_SQL = PARSED_TXNS_SQL + """,
s AS (SELECT *, greatest(coalesce(max(time) OVER (PARTITION BY account ORDER BY log_time, log_partition, log_offset
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                  TIMESTAMP '2020-12-01 00:00:00'), TIMESTAMP '2020-12-01 00:00:00') AS account_time
      FROM good)
SELECT account, log_partition, log_offset, time, account_time FROM s WHERE time < account_time
"""

TOP_BALANCES_SQL = """
SELECT (row_number() OVER (ORDER BY balance DESC, account ASC))::INT AS rank, account, balance
FROM (""" + BANK_BALANCE_SQL + """) ORDER BY balance DESC, account ASC LIMIT 100
"""

CONTENT_DUPLICATE_TRANSACTIONS_SQL = PARSED_TXNS_SQL + """
SELECT account, payload, count(*)::BIGINT AS copies FROM good GROUP BY account, payload HAVING count(*) >= 2
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = PARSED_TXNS_SQL + """,
a AS (SELECT c.log_partition, c.log_offset, c.log_time, c.account, c.reason, g.amount
      FROM c LEFT JOIN g USING (log_partition, log_offset) WHERE c.account IS NOT NULL)
SELECT account, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS good,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS bad,
       coalesce(sum(amount) FILTER (WHERE reason IS NULL AND amount > 0), 0.0) AS deposits,
       coalesce(sum(amount) FILTER (WHERE reason IS NULL AND amount < 0), 0.0) AS withdrawals,
       min(log_time) AS first_seen, max(log_time) AS last_seen
FROM a GROUP BY account
"""

DAILY_TRANSACTION_VOLUME_SQL = PARSED_TXNS_SQL + """
SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, count(*)::BIGINT AS records,
       count(DISTINCT account)::BIGINT AS accounts, sum(amount) AS amount_sum
FROM good GROUP BY 1
"""

ACCOUNT_MONTHLY_STATEMENT_SQL = PARSED_TXNS_SQL + """,
m AS (SELECT account, CAST(date_trunc('month', time) AS DATE) AS month, count(*)::BIGINT AS records,
        coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) AS deposits,
        coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS withdrawals
      FROM good GROUP BY 1, 2),
o AS (SELECT m.account, m.month, coalesce(sum(g.amount), 0.0) AS opening
      FROM m LEFT JOIN good g ON g.account = m.account AND g.time < m.month GROUP BY 1, 2)
SELECT account, month, records, opening, deposits, withdrawals, opening + deposits + withdrawals AS closing
FROM m JOIN o USING (account, month)
"""
