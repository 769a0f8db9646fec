"""The command-line jobs write the folders they promise, readable as key and value."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.__main__ import main
from changeflow.plans import balances, colours, enrichment, words
from changeflow.sources.logs import bytes_to_long, read_keyed_log


def test_word_count_and_balance_jobs(spark, data_root, tmp_path, capsys):
    logs = f"{data_root}/sf0.001"
    main(["word-count", "--logs", logs, "--out", str(tmp_path / "wc")])
    assert '"null_line"' in capsys.readouterr().out
    counts = read_keyed_log(spark, str(tmp_path / "wc" / "word_counts"), "binary") \
        .select(F.col("key").alias("word"), bytes_to_long("value").alias("count"))
    assert counts.exceptAll(words.word_count(spark, logs)).count() == 0

    main(["bank-balance", "--logs", logs, "--out", str(tmp_path / "bb")])
    published = read_keyed_log(spark, str(tmp_path / "bb" / "balances"))
    assert published.count() == balances.bank_balance(spark, logs).count()
    quarantine = spark.read.parquet(str(tmp_path / "bb" / "quarantine"))
    assert quarantine.count() == balances.transaction_quarantine(spark, logs).count()


def test_colour_and_query_jobs(spark, data_root, tmp_path):
    logs = f"{data_root}/sf0.001"
    main(["favourite-colour", "--logs", logs, "--out", str(tmp_path / "fc")])
    counts = read_keyed_log(spark, str(tmp_path / "fc" / "colour_counts"), "binary") \
        .select(F.col("key").alias("colour"), bytes_to_long("value").alias("count"))
    assert counts.exceptAll(colours.favourite_colour(spark, logs)).count() == 0
    main(["query", "top_balances", "--logs", logs, "--out", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == balances.top_balances(spark, logs).count()


def test_parsing_and_compaction_jobs(spark, data_root, tmp_path):
    logs = f"{data_root}/sf0.001"
    for job in ("parse-votes", "ingest-transactions", "compact-users"):
        main([job, "--logs", logs, "--out", str(tmp_path / job)])
    written = {folder: spark.read.parquet(str(tmp_path / folder)).count() for folder in (
        "parse-votes/votes", "parse-votes/quarantine", "ingest-transactions/transactions",
        "ingest-transactions/quarantine", "compact-users/user_changes_compacted")}
    assert list(written.values()) == [query(spark, logs).count() for query in (
        colours.vote_parse, colours.vote_quarantine, balances.transaction_ingest,
        balances.transaction_quarantine, enrichment.user_changes_compact)]
