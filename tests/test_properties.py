"""Laws that relate jobs to each other, and sink round trips, on sf0.01."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changeflow.plans import audit, balances, colours, enrichment, words
from changeflow.sources.logs import bytes_to_long, read_keyed_log, read_log, write_log


def test_compacted_changelog_reads_as_the_same_table(spark, sf001):
    compacted = enrichment.user_changes_compact(spark, sf001)
    as_table = enrichment.user_table(compacted)
    assert as_table.exceptAll(enrichment.user_table_current(spark, sf001)).count() == 0
    assert enrichment.user_table_current(spark, sf001).exceptAll(as_table).count() == 0
    assert compacted.where(F.col("last_name").isNull()).count() > 0  # tombstones kept


def test_inner_is_the_matched_part_of_left(spark, sf001):
    for left, inner in [(enrichment.purchase_enrichment, enrichment.purchase_enrichment_inner),
                        (enrichment.purchase_enrichment_live, enrichment.purchase_enrichment_live_inner)]:
        matched = left(spark, sf001).where(F.col("last_name").isNotNull())
        assert matched.exceptAll(inner(spark, sf001)).count() == 0
        assert inner(spark, sf001).exceptAll(matched).count() == 0


def test_last_running_row_equals_the_fold(spark, sf001):
    run = balances.transaction_running_balance(spark, sf001)
    last = run.groupBy("account").agg(F.max("count").alias("count"))
    final = run.join(last, ["account", "count"]).select("account", "count", "time")
    fold = balances.bank_balance(spark, sf001).select("account", "count", "time")
    assert final.exceptAll(fold).count() == 0 and fold.exceptAll(final).count() == 0


def test_colour_counts_are_never_negative_and_sum_to_voters(spark, sf001):
    hist = colours.colour_count_history(spark, sf001)
    assert hist.where(F.col("count") < 0).count() == 0
    total = colours.favourite_colour(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == colours.vote_current(spark, sf001).count()


def test_input_partitioning_changes_nothing(spark, sf001, tmp_path):
    # the same records, shuffled into many small files in another order
    for log in ["colour_votes", "account_txns"]:
        (read_log(spark, sf001, log).repartition(13).write.parquet(str(tmp_path / f"{log}.parquet")))
    other = str(tmp_path)
    for job in [colours.favourite_colour, colours.colour_count_history]:
        assert job(spark, other).exceptAll(job(spark, sf001)).count() == 0
    a = balances.transaction_running_balance(spark, other).select("log_partition", "log_offset", "count")
    b = balances.transaction_running_balance(spark, sf001).select("log_partition", "log_offset", "count")
    assert a.exceptAll(b).count() == 0


def test_changelogs_round_trip(spark, sf001, tmp_path):
    counts = words.word_count(spark, sf001)
    changelog = words.word_count_changelog(spark, sf001)
    assert changelog.where(F.length("value") != 8).count() == 0
    decoded = changelog.select(F.col("key").alias("word"), bytes_to_long("value").alias("count"))
    assert decoded.exceptAll(counts).count() == 0
    write_log(balances.balance_publish(spark, sf001), str(tmp_path / "balances"), "key", "value")
    back = read_keyed_log(spark, str(tmp_path / "balances")).collect()
    fold = {r.account: r for r in balances.bank_balance(spark, sf001).collect()}
    for r in back:
        value = json.loads(r.value)
        assert list(value) == ["count", "balance", "time"]
        assert value["count"] == fold[r.key]["count"]
        assert abs(value["balance"] - fold[r.key].balance) <= 1e-6
        assert value["time"] == fold[r.key].time.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def test_log_copy_keeps_each_record_once(spark, sf001, tmp_path):
    copy = audit.log_scan(spark, sf001, str(tmp_path))
    stored = read_log(spark, sf001, "user_purchases")
    assert copy.count() == stored.select("log_partition", "log_offset").distinct().count()
    assert copy.exceptAll(stored.distinct()).count() == 0
