"""Archiving and erasing users may be repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.plans import audit, enrichment
from changeflow.session import work_dir
from changeflow.sources.logs import LOG_FIELDS, read_log


def test_archive_grows_with_the_logs(spark, sf001):
    base = work_dir(spark, "growing")
    for log in LOG_FIELDS:
        early = read_log(spark, sf001, log).where(F.col("log_time") < "2024-03-10 12:00:00")
        early.write.parquet(f"{base}/early/{log}.parquet")
    columns = ["log", "day", "log_partition"]
    audit.log_archive(spark, f"{base}/early", f"{base}/archive")
    grown = audit.log_archive(spark, sf001, f"{base}/archive").orderBy(columns).collect()
    assert grown == audit.log_archive(spark, sf001, f"{base}/archive").orderBy(columns).collect()
    assert grown == audit.log_archive(spark, sf001).orderBy(columns).collect()


def test_erasure_keeps_the_user_table_and_is_complete(spark, sf001):
    base = work_dir(spark, "erasure")
    assert min(enrichment.run_user_erasure(spark, sf001, f"{base}/once").values()) > 0
    assert set(enrichment.run_user_erasure(spark, f"{base}/once", f"{base}/twice").values()) == {0}
    before, after = (sorted(enrichment.user_table_current(spark, f).collect()) for f in (sf001, f"{base}/once"))
    assert before == after
