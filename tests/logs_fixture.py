"""Writing small hand-made logs to a folder the jobs can read."""

from __future__ import annotations

import datetime as dt
import tempfile

from changeflow.sources.logs import LOG_FIELDS, log_schema

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def write_logs(spark, logs: dict[str, list[tuple]]) -> str:
    """Write ``{log: [(partition, offset, time, key, value), ...]}``; missing logs are empty."""
    folder = tempfile.mkdtemp(prefix="changeflow-logs-")
    for log in LOG_FIELDS:
        rows = logs.get(log, [])
        spark.createDataFrame(rows, log_schema(log)).coalesce(1).write.parquet(f"{folder}/{log}.parquet")
    return folder
