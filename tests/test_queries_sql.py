"""Every batch job against its DuckDB reference query, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from changeflow.plans import audit, balances, colours, enrichment, words
from compare import assert_same, duckdb_result

P_O = ["log_partition", "log_offset"]

CASES = [
    (words.word_count, words.WORD_COUNT_SQL, ["word"]),
    (words.token_stream, words.TOKEN_STREAM_SQL, P_O + ["pos"]),
    (words.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL, ["key"]),
    (words.top_words, words.TOP_WORDS_SQL, ["rank"]),
    (words.word_line_frequency, words.WORD_LINE_FREQUENCY_SQL, ["word"]),
    (words.word_count_merge, words.WORD_COUNT_SQL, ["word"]),
    (colours.favourite_colour, colours.FAVOURITE_COLOUR_SQL, ["colour"]),
    (colours.favourite_colour_merge, colours.FAVOURITE_COLOUR_SQL, ["colour"]),
    (colours.vote_parse, colours.VOTE_PARSE_SQL, P_O),
    (colours.vote_quarantine, colours.VOTE_QUARANTINE_SQL, P_O),
    (colours.vote_current, colours.VOTE_CURRENT_SQL, ["user"]),
    (colours.colour_count_history, colours.COLOUR_COUNT_HISTORY_SQL, P_O + ["step"]),
    (colours.colour_counts_as_of, colours.COLOUR_COUNTS_AS_OF_SQL, ["colour"]),
    (colours.colour_flow, colours.COLOUR_FLOW_SQL, ["from_colour", "to_colour"]),
    (colours.colour_counts_daily, colours.COLOUR_COUNTS_DAILY_SQL, ["day", "colour"]),
    (balances.bank_balance, balances.BANK_BALANCE_SQL, ["account"]),
    (balances.balance_merge, balances.BANK_BALANCE_SQL, ["account"]),
    (balances.balance_as_of, balances.BALANCE_AS_OF_SQL, ["account"]),
    (balances.transaction_ingest, balances.TRANSACTION_INGEST_SQL, P_O),
    (balances.transaction_quarantine, balances.TRANSACTION_QUARANTINE_SQL, P_O),
    (balances.transaction_running_balance, balances.TRANSACTION_RUNNING_BALANCE_SQL, P_O),
    (balances.account_latest_transaction, balances.ACCOUNT_LATEST_TRANSACTION_SQL, ["account"]),
    (balances.daily_closing_balance, balances.DAILY_CLOSING_BALANCE_SQL, ["account", "day"]),
    (balances.overdraft_events, balances.OVERDRAFT_EVENTS_SQL, P_O),
    (balances.late_transactions, balances.LATE_TRANSACTIONS_SQL, P_O),
    (balances.top_balances, balances.TOP_BALANCES_SQL, ["rank"]),
    (balances.content_duplicate_transactions, balances.CONTENT_DUPLICATE_TRANSACTIONS_SQL, ["account", "payload"]),
    (balances.account_activity_summary, balances.ACCOUNT_ACTIVITY_SUMMARY_SQL, ["account"]),
    (balances.daily_transaction_volume, balances.DAILY_TRANSACTION_VOLUME_SQL, ["day"]),
    (enrichment.user_table_current, enrichment.USER_TABLE_CURRENT_SQL, ["first_name"]),
    (enrichment.user_table_merge, enrichment.USER_TABLE_CURRENT_SQL, ["first_name"]),
    (enrichment.user_table_as_of, enrichment.USER_TABLE_AS_OF_SQL, ["first_name"]),
    (enrichment.deleted_users, enrichment.DELETED_USERS_SQL, ["first_name"]),
    (enrichment.user_changes_compact, enrichment.USER_CHANGES_COMPACT_SQL, ["first_name"]),
    (enrichment.user_table_history, enrichment.USER_TABLE_HISTORY_SQL, ["from_partition", "from_offset"]),
    (enrichment.users_per_surname, enrichment.USERS_PER_SURNAME_SQL, ["last_name"]),
    (enrichment.user_change_stats, enrichment.USER_CHANGE_STATS_SQL, ["first_name"]),
    (enrichment.purchase_enrichment, enrichment.PURCHASE_ENRICHMENT_SQL, P_O),
    (enrichment.purchase_enrichment_live, enrichment.PURCHASE_ENRICHMENT_LIVE_SQL, P_O),
    (enrichment.purchase_enrichment_inner, enrichment.PURCHASE_ENRICHMENT_INNER_SQL, P_O),
    (enrichment.purchase_enrichment_live_inner, enrichment.PURCHASE_ENRICHMENT_LIVE_INNER_SQL, P_O),
    (enrichment.unmatched_purchases, enrichment.UNMATCHED_PURCHASES_SQL, P_O),
    (enrichment.enrichment_drift, enrichment.ENRICHMENT_DRIFT_SQL, P_O),
    (enrichment.purchase_buyer_summary, enrichment.PURCHASE_BUYER_SUMMARY_SQL, ["first_name"]),
    (words.trending_words, words.TRENDING_WORDS_SQL, ["day", "rank"]),
    (colours.colour_counts_changelog, colours.COLOUR_COUNTS_CHANGELOG_SQL, ["key"]),
    (balances.account_monthly_statement, balances.ACCOUNT_MONTHLY_STATEMENT_SQL, ["account", "month"]),
    (enrichment.user_erasure, enrichment.USER_ERASURE_SQL, ["log"] + P_O),
    (audit.replayed_records, audit.REPLAYED_RECORDS_SQL, ["log"] + P_O),
    (audit.log_archive, audit.LOG_ARCHIVE_SQL, ["log", "day", "log_partition"]),
    (audit.log_scan, audit.LOG_SCAN_SQL, P_O),
    (audit.delivery_duplicates_report, audit.DELIVERY_DUPLICATES_REPORT_SQL, ["log", "log_partition"]),
    (audit.offset_gap_report, audit.OFFSET_GAP_REPORT_SQL, ["log", "log_partition"]),
    (audit.hot_keys, audit.HOT_KEYS_SQL, ["log", "rank"]),
    (audit.bad_record_summary, audit.BAD_RECORD_SUMMARY_SQL, ["log", "reason"]),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, key):
    logs_dir = f"{data_root}/{folder}"
    if not os.path.isdir(logs_dir):
        pytest.skip(f"{logs_dir} missing")
    got = job(spark, logs_dir).toPandas()
    assert_same(got, duckdb_result(logs_dir, sql), key)
