"""Streaming forms of the jobs, restart-safe through checkpoints and saved tables.

Every ``run_*`` function starts one Structured Streaming query.  Its source is a
topic mirror folder, or any streaming DataFrame with the log's columns, such as
:func:`changeflow.streaming.io.read_kafka_stream` gives.  It processes
everything available and stops; with ``every`` (such as ``"1 minute"``) it
returns the running query, which takes a batch at that interval until stopped.
Calling it again with the same ``out`` and ``checkpoint`` continues where the
last run stopped: nothing is lost or counted twice.

What a job knows is kept in tables next to its output
(:class:`changeflow.streaming.saved.SavedTable`), replayed records are known by
a ledger of offsets (:class:`changeflow.streaming.ledger.Ledger`), and a batch
reads and writes only the rows of its own keys.  Published changelogs are
folders for each batch (see :mod:`changeflow.streaming.io`); ``read_*``
functions turn them back into the table a consumer sees.

Order-sensitive jobs assume the stream delivers each log in arrival order
across batches (within a batch rows may come in any order and are sorted per
key).  That is the precondition for a repeatable result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.txns import LAST_FIELD_WINS, parse_payload, payload_fields, seed_time
from changeflow.operators.running import running
from changeflow.operators.tables import latest_by_key
from changeflow.plans.balances import balance_json, running_state
from changeflow.plans.colours import parse_votes, previous_colour
from changeflow.plans.enrichment import enrich_final, enrich_live, live_output
from changeflow.plans.words import count_words
from changeflow.session import materialize, temporary_tables
from changeflow.sources.logs import ARRIVAL, LOG_FIELDS, RECORD_ID, bytes_to_long, log_schema, long_to_bytes
from changeflow.streaming.io import latest_updates, read_batches, read_log_stream, run_stream, write_batch
from changeflow.streaming.ledger import Ledger
from changeflow.streaming.saved import SavedTable

Source = str | DataFrame


def _deliveries(spark: SparkSession, source: Source, log: str) -> DataFrame:
    """The log's deliveries as a stream."""
    return read_log_stream(spark, source, log) if isinstance(source, str) else source


def _run(spark: SparkSession, source: Source, log: str, ledger: str, checkpoint: str, every: str | None,
         take: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Give ``take`` the new records of every batch, each once, with the batch's number.

    They are read and compared with the ledger anew for every use of them.
    """
    taken = Ledger(spark, ledger)

    def batch(deliveries: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            take(taken.take(deliveries, batch_id), batch_id)

    return run_stream(_deliveries(spark, source, log).writeStream.foreachBatch(batch), checkpoint, every)


def _add(table: SavedTable, more: DataFrame, batch_id: int) -> DataFrame:
    """Add ``more`` to the sums that ``table`` keeps by key; returns the changed rows."""
    sums = [c for c in table.columns if c not in table.keys]
    more = materialize(more)
    saved = table.read(batch_id, more).toDF(*[c if c in table.keys else f"_{c}" for c in table.columns])
    return table.put(batch_id, more.join(saved, table.keys, "left").select(
        *table.keys, *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]))


# ---------------------------------------------------------------- words

def word_table(spark: SparkSession, out: str) -> SavedTable:
    """The count of each word so far."""
    return SavedTable(spark, f"{out}/words", "word string, count bigint", ["word"])


def run_word_count_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                          every: str | None = None) -> StreamingQuery:
    """Maintain word counts; publish each batch's changed words as a long-valued changelog."""
    words = word_table(spark, out)

    def take(lines: DataFrame, batch_id: int) -> None:
        changed = _add(words, count_words(lines), batch_id)
        write_batch(changed.select(F.col("word").alias("key"), long_to_bytes("count").alias("value")),
                    f"{out}/word_counts", batch_id)

    return _run(spark, source, "text_lines", f"{out}/words_ledger", checkpoint, every, take)


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, f"{out}/word_counts", "key string, value binary")
    last = latest_updates(updates, ["key"], ["batch_id"], ["value"])
    return last.select(F.col("key").alias("word"), bytes_to_long("value").alias("count"))


# ---------------------------------------------------------------- colours

def voter_table(spark: SparkSession, out: str) -> SavedTable:
    """The colour of each user."""
    return SavedTable(spark, f"{out}/voters", "user string, colour string", ["user"])


def colour_table(spark: SparkSession, out: str) -> SavedTable:
    """The number of users of each colour."""
    return SavedTable(spark, f"{out}/colours", "colour string, count bigint", ["colour"], buckets=1)


def _colour_moves(voters: SavedTable, votes: DataFrame, batch_id: int) -> DataFrame:
    """What each vote of a batch takes from the user's old colour (step 0) and adds to the new one (step 1).

    Votes take effect in arrival order within a batch, and batch after batch:
    one that comes late counts from when it is read.
    """
    votes = materialize(previous_colour(materialize(votes)))
    saved = voters.read(batch_id, votes).withColumnRenamed("colour", "_saved")
    moves = materialize(votes.join(saved, "user", "left").select(
        *ARRIVAL, F.inline(F.array(F.struct(F.lit(0).alias("step"), F.coalesce("prev_colour", "_saved").alias("colour"),
                                            F.lit(-1).alias("delta")),
                                   F.struct(F.lit(1).alias("step"), "colour", F.lit(1).alias("delta")))))
        .where("colour IS NOT NULL"))
    voters.put(batch_id, latest_by_key(votes, "user", ["colour"], keep_order=False))
    return moves


def run_favourite_colour_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                                every: str | None = None) -> StreamingQuery:
    """Maintain colour counts with retractions; publish changed colours per batch."""
    voters, colours = voter_table(spark, out), colour_table(spark, out)

    def take(records: DataFrame, batch_id: int) -> None:
        moves = _colour_moves(voters, parse_votes(records), batch_id)
        changed = _add(colours, moves.groupBy("colour").agg(F.sum("delta").alias("count")), batch_id)
        write_batch(changed.select(F.col("colour").alias("key"), long_to_bytes("count").alias("value")),
                    f"{out}/colour_counts", batch_id)

    return _run(spark, source, "colour_votes", f"{out}/voters_ledger", checkpoint, every, take)


def read_colour_counts(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, f"{out}/colour_counts", "key string, value binary")
    last = latest_updates(updates, ["key"], ["batch_id"], ["value"])
    return last.select(F.col("key").alias("colour"), bytes_to_long("value").alias("count"))


def _put_latest(table: SavedTable, records: DataFrame, value: str, batch_id: int) -> None:
    """Keep each key's last record by arrival order; one that comes late never replaces a newer one."""
    rows = materialize(latest_by_key(records, table.keys, [value]).select(*table.columns))
    newest = latest_by_key(rows.unionByName(table.read(batch_id, rows)), table.keys, [value])
    table.put(batch_id, newest)


def vote_table(spark: SparkSession, out: str) -> SavedTable:
    """Each user's latest valid vote."""
    return SavedTable(spark, f"{out}/vote_current", "user string, colour string, log_time timestamp, "
                      "log_partition int, log_offset bigint", ["user"])


def run_vote_current_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                            every: str | None = None) -> StreamingQuery:
    """Upsert each user's latest valid vote into the target table, batch by batch."""
    table = vote_table(spark, out)
    return _run(spark, source, "colour_votes", f"{out}/vote_current_ledger", checkpoint, every,
                lambda records, batch_id: _put_latest(table, parse_votes(records), "colour", batch_id))


def read_vote_current(spark: SparkSession, out: str) -> DataFrame:
    return vote_table(spark, out).read().select("user", "colour", "log_time")


def run_colour_count_history_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                                    every: str | None = None) -> StreamingQuery:
    """Emit every colour count change (departure, then arrival) while votes stream in."""
    voters, colours = voter_table(spark, f"{out}/history"), colour_table(spark, f"{out}/history")

    def take(records: DataFrame, batch_id: int) -> None:
        moves = _colour_moves(voters, parse_votes(records), batch_id)
        # One row per allowed colour: small by construction.
        before = F.broadcast(colours.read(batch_id).withColumnRenamed("count", "_before"))
        within = running(moves, ["colour"], [*ARRIVAL, "step"], {"_within": ("sum", F.col("delta"))})
        count = (F.coalesce("_before", F.lit(0)) + F.col("_within")).cast("bigint").alias("count")
        write_batch(within.join(before, "colour", "left").select(*RECORD_ID, "log_time", "step", "colour", count),
                    f"{out}/colour_history", batch_id)
        _add(colours, moves.groupBy("colour").agg(F.sum("delta").alias("count")), batch_id)

    return _run(spark, source, "colour_votes", f"{out}/history_ledger", checkpoint, every, take)


def read_colour_history(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/colour_history").drop("batch_id")


# ---------------------------------------------------------------- balances

def _parsed(records: DataFrame) -> DataFrame:
    """Transactions with the fields of their payloads; null payloads are left out."""
    records.sparkSession.conf.set(*LAST_FIELD_WINS)
    parsed = parse_payload(records.where(F.col("payload").isNotNull()))
    fields = [c.alias(n) for n, c in payload_fields(F.col("_v")).items()]
    return parsed.select(*RECORD_ID, "log_time", "account", "payload", *fields)


def _good(records: DataFrame) -> DataFrame:
    """Readable transactions of an account, parsed once."""
    return materialize(_parsed(records).select(*RECORD_ID, "log_time", "account", "amount", "time", "reason")) \
        .where("account IS NOT NULL AND reason IS NULL").drop("reason")


def _bad(records: DataFrame) -> DataFrame:
    """Unreadable transactions with the reason, parsed once: a filter on parsed fields would parse for each of them."""
    bad = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("account", "payload")]
    return materialize(_parsed(records).select(*RECORD_ID, *bad, "reason")).where(F.col("reason").isNotNull())


def account_table(spark: SparkSession, out: str) -> SavedTable:
    """Count, balance and latest time of each account."""
    return SavedTable(spark, f"{out}/accounts", "account string, count bigint, balance double, time timestamp_ntz",
                      ["account"])


def run_transaction_quarantine_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                                      every: str | None = None) -> StreamingQuery:
    """Write unreadable transaction payloads, with the reason, per batch."""
    return _run(spark, source, "account_txns", f"{out}/quarantine_ledger", checkpoint, every,
                lambda records, batch_id: write_batch(_bad(materialize(records)), f"{out}/quarantine", batch_id))


def _with_saved(rows: DataFrame, accounts: SavedTable, batch_id: int) -> DataFrame:
    """Rows with ``count, balance, time`` inside a batch, continued from the accounts' saved state."""
    saved = accounts.read(batch_id, rows).toDF("account", "_count", "_balance", "_time")
    return rows.join(saved, "account", "left").withColumns({
        "count": (F.col("count") + F.coalesce("_count", F.lit(0))).cast("bigint"),
        "balance": F.col("balance") + F.coalesce("_balance", F.lit(0.0)),
        "time": F.greatest("time", "_time", seed_time())}).drop("_count", "_balance", "_time")


def run_bank_balance_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                            every: str | None = None) -> StreamingQuery:
    """Keep balances; publish a JSON update for each changed account of a batch."""
    accounts = account_table(spark, out)

    def take(records: DataFrame, batch_id: int) -> None:
        more = materialize(_good(records).groupBy("account").agg(
            F.count("*").alias("count"), F.sum("amount").alias("balance"), F.max("time").alias("time")))
        changed = accounts.put(batch_id, _with_saved(more, accounts, batch_id))
        value = balance_json(F.col("count"), F.col("balance"), F.col("time"))
        write_batch(changed.select(F.col("account").alias("key"), value.alias("value")), f"{out}/balances", batch_id)

    return _run(spark, source, "account_txns", f"{out}/accounts_ledger", checkpoint, every, take)


def read_balances(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, f"{out}/balances", "key string, value string")
    last = latest_updates(updates, ["key"], ["batch_id"], ["value"])
    return _with_balance(last).drop("value").withColumnRenamed("key", "account")


def run_running_balance_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                               every: str | None = None) -> StreamingQuery:
    """Emit each account's count, balance and time after every good record.

    They are written as typed rows and published as a changelog of JSON values
    by account, each account's records in order.
    """
    accounts = account_table(spark, f"{out}/running")

    def take(records: DataFrame, batch_id: int) -> None:
        good = _good(records)
        saved = accounts.read(batch_id, good).withColumnRenamed("time", "max_time")
        rows = write_batch(running_state(good, start=saved).select(
            *RECORD_ID, "account", "count", "balance", F.greatest("max_time", seed_time()).alias("time")),
            f"{out}/running_balance", batch_id)
        last = rows.groupBy("account").agg(F.max(F.struct("count", "balance", "time")).alias("_l"))
        accounts.put(batch_id, last.select("account", "_l.*"))
        value = balance_json(F.col("count"), F.col("balance"), F.col("time"))
        ordered = rows.repartitionByRange("account", "count").sortWithinPartitions("account", "count")
        write_batch(ordered.select(*RECORD_ID, F.col("account").alias("key"), value.alias("value")),
                    f"{out}/balance_changelog", batch_id)

    return _run(spark, source, "account_txns", f"{out}/running_ledger", checkpoint, every, take)


def read_running_balance(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/running_balance").drop("batch_id")


def read_balance_changelog(spark: SparkSession, out: str) -> DataFrame:
    """The published balances, one per transaction, with the fields of their JSON values."""
    return _with_balance(read_batches(spark, f"{out}/balance_changelog")).drop("batch_id")


def _with_balance(published: DataFrame) -> DataFrame:
    v = F.from_json("value", "count bigint, balance double, time string")
    return published.withColumn("_v", v).select(
        *published.columns, "_v.count", "_v.balance",
        F.to_timestamp_ntz("_v.time", F.lit("yyyy-MM-dd HH:mm:ss.SSS")).alias("time"))


def run_transaction_ingest_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                                  every: str | None = None) -> StreamingQuery:
    """Typed rows and quarantine from one read of each batch."""
    def take(records: DataFrame, batch_id: int) -> None:
        parsed = materialize(_parsed(records))
        write_batch(parsed.where(F.col("reason").isNull())
                    .select(*RECORD_ID, "log_time", "account", "holder", "amount", "time"), f"{out}/typed", batch_id)
        write_batch(parsed.where(F.col("reason").isNotNull()).select(*RECORD_ID, "account", "payload", "reason"),
                    f"{out}/quarantine", batch_id)

    return _run(spark, source, "account_txns", f"{out}/typed_ledger", checkpoint, every, take)


def read_typed_transactions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/typed").drop("batch_id")


def run_transaction_alerts_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                                  every: str | None = None, times: int = 10, least: int = 10) -> StreamingQuery:
    """Raise an alert for a transaction over ``times`` the mean size of its account's earlier ones.

    The account needs at least ``least`` of those.  Sizes are amounts without
    sign in whole cents, and are compared exactly.
    """
    sizes = SavedTable(spark, f"{out}/sizes", "account string, count bigint, cents decimal(38,0)", ["account"])

    def take(records: DataFrame, batch_id: int) -> None:
        good = _good(records).withColumn("size", F.round(F.abs("amount") * 100).cast("decimal(38,0)"))
        before = running(good, ["account"], ARRIVAL, {"count": ("count", F.lit(1)), "cents": ("sum", F.col("size"))},
                         inclusive=False)
        saved = sizes.read(batch_id, good).toDF("account", "_count", "_cents")
        count = F.col("count") + F.coalesce("_count", F.lit(0))
        cents = (F.col("cents") + F.coalesce("_cents", F.lit(0))).cast("decimal(38,0)")
        alerts = before.join(saved, "account", "left").withColumns({"count": count, "cents": cents}) \
            .where((F.col("count") >= least) & (F.col("size") * F.col("count") > times * F.col("cents")))
        usual = (F.col("cents").cast("double") / F.col("count") / 100).alias("usual")
        write_batch(alerts.select(*RECORD_ID, "account", "log_time", "amount", usual), f"{out}/alerts", batch_id)
        _add(sizes, good.groupBy("account").agg(F.count("*").alias("count"),
                                                F.sum("size").cast("decimal(38,0)").alias("cents")), batch_id)

    return _run(spark, source, "account_txns", f"{out}/sizes_ledger", checkpoint, every, take)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/alerts").drop("batch_id")


# ---------------------------------------------------------------- user table and enrichment

def user_table(spark: SparkSession, out: str) -> SavedTable:
    """Each user's last change; a null surname is a delete and stays, so that an older change can't undo it."""
    return SavedTable(spark, f"{out}/user_table", "first_name string, last_name string, log_time timestamp, "
                      "log_partition int, log_offset bigint", ["first_name"])


def run_user_table_stream(spark: SparkSession, source: Source, out: str, checkpoint: str,
                          every: str | None = None) -> StreamingQuery:
    """Merge each batch of user changes into the target table as upserts and deletes."""
    table = user_table(spark, out)
    return _run(spark, source, "user_changes", f"{out}/user_table_ledger", checkpoint, every,
                lambda records, batch_id: _put_latest(table, records.where(F.col("first_name").isNotNull()),
                                                      "last_name", batch_id))


def read_user_table(spark: SparkSession, out: str) -> DataFrame:
    return user_table(spark, out).read().where(F.col("last_name").isNotNull()).select("first_name", "last_name", "log_time")


def _run_enriched(spark: SparkSession, changes_source: Source, purchases_source: Source, out: str, checkpoint: str,
                  every: str | None, take: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Give ``take`` the new purchases of every batch with the surname their buyer had at that time.

    Both logs are read in the same batches.  All user changes are kept by user,
    so a purchase that comes late still gets the surname of its own time; a
    batch reads only the folders that hold its buyers.
    """
    history = SavedTable(spark, f"{out}/user_changes", "first_name string, log_time timestamp, log_partition int, "
                         "log_offset bigint, last_name string", ["first_name", *ARRIVAL], bucket_by=["first_name"])
    logs = {log: Ledger(spark, f"{out}/{log}_ledger") for log in ("user_changes", "user_purchases")}
    stream = None
    for log, source in zip(logs, (changes_source, purchases_source)):
        key, value = LOG_FIELDS[log]
        part = _deliveries(spark, source, log).select(F.lit(log).alias("log"), *RECORD_ID, "log_time", key,
                                                      F.col(value).alias("value"))
        stream = part if stream is None else stream.unionByName(part)

    def batch(deliveries: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            both = materialize(deliveries)
            changes, purchases = (ledger.take(both.where(F.col("log") == log).drop("log"), batch_id)
                                  .where(F.col("first_name").isNotNull()) for log, ledger in logs.items())
            history.put(batch_id, changes.withColumnRenamed("value", "last_name"))
            bought = materialize(purchases.where(F.col("value").isNotNull()).withColumnRenamed("value", "item"))
            live = enrich_live(bought, history.read(batch_id + 1, bought))
            take(materialize(live_output(live, "log_time")), batch_id)

    return run_stream(stream.writeStream.foreachBatch(batch), checkpoint, every)


def run_purchase_enrichment_stream(spark: SparkSession, changes_source: Source, purchases_source: Source,
                                   out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Enrich purchases with the surname their buyer had at that time, as a left and an inner log."""
    return _run_enriched(spark, changes_source, purchases_source, out, checkpoint, every,
                         lambda enriched, batch_id: _write_enriched(enriched, out, batch_id))


def _write_enriched(enriched: DataFrame, out: str, batch_id: int) -> None:
    write_batch(enriched, f"{out}/enriched_left", batch_id)
    write_batch(enriched.where(F.col("last_name").isNotNull()), f"{out}/enriched_inner", batch_id)


def read_enriched(spark: SparkSession, out: str, how: str = "left") -> DataFrame:
    return read_batches(spark, f"{out}/enriched_{how}").drop("batch_id", "log_time")


def surname_table(spark: SparkSession, out: str) -> SavedTable:
    """Purchases and buyers of each surname; ``known`` is false for purchases without one."""
    return SavedTable(spark, f"{out}/surnames", "known boolean, last_name string, purchases bigint, buyers bigint",
                      ["known", "last_name"])


def run_surname_purchase_stream(spark: SparkSession, changes_source: Source, purchases_source: Source,
                                out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the number of purchases, and of different buyers, of every surname.

    A purchase counts for the surname its buyer had at that time.  Who has
    bought under which surname is kept as well, so each buyer counts once.
    """
    surnames = surname_table(spark, out)
    buyers = SavedTable(spark, f"{out}/buyers", "known boolean, last_name string, first_name string",
                        ["known", "last_name", "first_name"])

    def take(enriched: DataFrame, batch_id: int) -> None:
        bought = materialize(enriched.groupBy(
            F.col("last_name").isNotNull().alias("known"), F.coalesce("last_name", F.lit("")).alias("last_name"),
            "first_name").agg(F.count("*").alias("purchases")))
        new = materialize(bought.join(buyers.read(batch_id, bought), buyers.keys, "left_anti").select(*buyers.keys))
        more = bought.join(new.withColumn("new", F.lit(1)), buyers.keys, "left").groupBy(*surnames.keys).agg(
            F.sum("purchases").alias("purchases"), F.count("new").alias("buyers"))
        _add(surnames, more, batch_id)
        buyers.put(batch_id, new)

    return _run_enriched(spark, changes_source, purchases_source, out, checkpoint, every, take)


def read_surname_purchases(spark: SparkSession, out: str) -> DataFrame:
    return surname_table(spark, out).read().select(F.when(F.col("known"), F.col("last_name")).alias("last_name"),
                                                   "purchases", "buyers")


def run_purchase_enrichment_snapshot_stream(spark: SparkSession, changes_source: str,
                                            purchases_source: Source, out: str, checkpoint: str,
                                            every: str | None = None) -> StreamingQuery:
    """Enrich each purchase batch against the user table re-read at that batch.

    The user changelog folder is read again inside every batch, so changes
    appended since the query started are seen.  This costs a table scan per
    batch; compact the changelog when it grows.
    """
    def take(records: DataFrame, batch_id: int) -> None:
        purchases = records.where(F.col("first_name").isNotNull() & F.col("item").isNotNull())
        changes = (spark.read.schema(log_schema("user_changes")).parquet(changes_source)
                   .select(*RECORD_ID, "log_time", "first_name", "last_name").distinct()
                   .where(F.col("first_name").isNotNull()))
        _write_enriched(materialize(enrich_final(purchases, changes)), out, batch_id)

    return _run(spark, purchases_source, "user_purchases", f"{out}/snapshot_ledger", checkpoint, every, take)


# ---------------------------------------------------------------- logs and saved state

def run_log_copy_stream(spark: SparkSession, source: Source, log: str, out: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Pass every record of a log on once, to the folder ``<log>`` under ``out``."""
    return _run(spark, source, log, f"{out}/{log}_ledger", checkpoint, every,
                lambda records, batch_id: write_batch(records, f"{out}/{log}", batch_id))


def read_ledgers(spark: SparkSession, out: str, logs: list[str]) -> DataFrame:
    """The unbroken ranges of offsets taken in from each of the copied logs."""
    parts = [Ledger(spark, f"{out}/{log}_ledger").ranges().select(F.lit(log).alias("log"), "*") for log in logs]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def application_state(spark: SparkSession, out: str) -> DataFrame:
    """Every current value in the tables that the word, colour and balance jobs under ``out`` go on from."""
    stores = {"word-count": word_table, "favourite-color-by-user": voter_table, "color-count": colour_table,
              "bank-balance": account_table}
    types = {"colour": "string", "count": "bigint", "balance": "double", "time": "timestamp_ntz"}
    found = None
    for store, table in stores.items():
        saved = table(spark, out)
        value: dict[str, Column] = {c: F.col(c) if c in saved.columns and c not in saved.keys else F.lit(None)
                                    for c in types}
        part = saved.read().select(F.lit(store).alias("store"), F.col(saved.keys[0]).alias("key"),
                                   *[c.cast(types[name]).alias(name) for name, c in value.items()])
        found = part if found is None else found.unionByName(part)
    return found
