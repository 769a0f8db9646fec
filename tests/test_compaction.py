"""A log compacted in several runs against compaction of the whole log at once."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import timedelta

from changeflow.sources.compaction import CompactedLog
from changeflow.sources.logs import log_schema
from logs_fixture import at


def test_runs_equal_one_compaction_and_leave_other_segments_alone(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i % 3, i, at(i % 60) + timedelta(days=i // 40), rng.choice([None, *"abcdefghijkl"]) if i % 7 else f"once{i}",
             rng.choice([None, "x", "y"])) for i in range(240)]
    log, removed = CompactedLog(spark, f"{tmp_path}/log", "user_changes"), Counter()
    for run, part in enumerate([rows[:150] + rows[:5], rows[150:] + rows[200:210]]):
        for again in range(1 + run):
            report = log.add(spark.createDataFrame(part, log_schema("user_changes")), run).collect()
        removed.update({(r.log_partition, r.day): r.removed for r in report})
        written = {(r.log_partition, r.day) for r in log.valid.read().collect()}
        log = CompactedLog(spark, f"{tmp_path}/log", "user_changes")
    last = {}
    for row in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if row[3] is not None:
            last[row[3]] = row
    columns = ["log_partition", "log_offset", "first_name", "last_name"]
    assert sorted(map(str, map(tuple, log.read().select(*columns).collect()))) \
        == sorted(str((*r[:2], *r[3:])) for r in last.values())
    segments = Counter((r[0], r[2].date()) for r in rows)
    kept = Counter((r[0], r[2].date()) for r in last.values())
    assert +removed == +Counter({s: n - kept[s] for s, n in segments.items()})
    # Segments of the first run that only hold keys without later changes keep their files.
    first = {(r[0], r[2].date()) for r in rows[:150]}
    assert written < first and os.path.isdir(f"{tmp_path}/log/records/run=0")
