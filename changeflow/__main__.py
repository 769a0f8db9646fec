"""Run a job from the command line.

    python -m changeflow word-count --logs IN --out OUT
    python -m changeflow favourite-colour --logs IN --out OUT
    python -m changeflow parse-votes --logs IN --out OUT
    python -m changeflow bank-balance --logs IN --out OUT
    python -m changeflow ingest-transactions --logs IN --out OUT
    python -m changeflow enrich --logs IN --out OUT [--live]
    python -m changeflow compact-users --logs IN --out OUT
    python -m changeflow copy-log --logs IN --out OUT --log user_purchases
    python -m changeflow query NAME --logs IN --out OUT      (any batch query, written as Parquet)
    python -m changeflow stream JOB --source DIR --out OUT --checkpoint DIR

``--logs`` is a folder holding ``<log>.parquet`` topic mirrors.  Streaming
jobs process what is available and stop, or keep running with ``--every``; run
them again with the same checkpoint to continue.
"""

from __future__ import annotations

import argparse
import json

from changeflow.plans import audit, balances, colours, enrichment, words
from changeflow.session import get_session
from changeflow.streaming import jobs

BATCH_QUERIES = {
    name: getattr(module, name)
    for module in (words, colours, balances, enrichment, audit)
    for name in module.QUERIES
}

STREAMS = {
    "word-count": jobs.run_word_count_stream,
    "favourite-colour": jobs.run_favourite_colour_stream,
    "vote-current": jobs.run_vote_current_stream,
    "colour-history": jobs.run_colour_count_history_stream,
    "bank-balance": jobs.run_bank_balance_stream,
    "running-balance": jobs.run_running_balance_stream,
    "transaction-ingest": jobs.run_transaction_ingest_stream,
    "transaction-quarantine": jobs.run_transaction_quarantine_stream,
    "transaction-alerts": jobs.run_transaction_alerts_stream,
    "user-table": jobs.run_user_table_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changeflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    for cmd in ("word-count", "favourite-colour", "parse-votes", "bank-balance",
                "ingest-transactions", "enrich", "compact-users", "copy-log"):
        p = sub.add_parser(cmd)
        p.add_argument("--logs", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--live", action="store_true")
        p.add_argument("--log", default="user_purchases")
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(BATCH_QUERIES))
    q.add_argument("--logs", required=True)
    q.add_argument("--out", required=True)
    s = sub.add_parser("stream")
    s.add_argument("job", choices=sorted(STREAMS) + ["enrich", "enrich-snapshot", "surname-purchases"])
    s.add_argument("--source", help="mirror folder of the job's log")
    s.add_argument("--changes", help="user_changes mirror folder (enrich and surname jobs)")
    s.add_argument("--purchases", help="user_purchases mirror folder (enrich and surname jobs)")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--every", help="keep running and take a batch at this interval, e.g. '1 minute'")
    args = parser.parse_args(argv)

    spark = get_session()
    result: object = None
    if args.cmd == "word-count":
        result = words.run_word_count(spark, args.logs, args.out)
    elif args.cmd == "favourite-colour":
        result = colours.run_favourite_colour(spark, args.logs, args.out)
    elif args.cmd == "parse-votes":
        result = colours.run_vote_parse(spark, args.logs, args.out)
    elif args.cmd == "bank-balance":
        balances.run_bank_balance(spark, args.logs, args.out)
    elif args.cmd == "ingest-transactions":
        result = balances.run_transaction_ingest(spark, args.logs, args.out)
    elif args.cmd == "enrich":
        enrichment.run_enrichment(spark, args.logs, args.out, live=args.live)
    elif args.cmd == "compact-users":
        enrichment.run_compaction(spark, args.logs, args.out)
    elif args.cmd == "copy-log":
        audit.run_log_copy(spark, args.logs, args.out, args.log)
    elif args.cmd == "query":
        BATCH_QUERIES[args.name](spark, args.logs).write.mode("overwrite").parquet(args.out)
    else:
        run = (args.checkpoint, args.every)
        if args.job == "enrich":
            query = jobs.run_purchase_enrichment_stream(spark, args.changes, args.purchases, args.out, *run)
        elif args.job == "surname-purchases":
            query = jobs.run_surname_purchase_stream(spark, args.changes, args.purchases, args.out, *run)
        elif args.job == "enrich-snapshot":
            query = jobs.run_purchase_enrichment_snapshot_stream(spark, args.changes, args.purchases, args.out, *run)
        else:
            query = STREAMS[args.job](spark, args.source, args.out, *run)
        query.awaitTermination()
    if result is not None:
        print(json.dumps(result))


if __name__ == "__main__":
    main()
