"""Physical plans of every batch query: no Python in the data path, no unbounded global window."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from changeflow.plans import audit, balances, colours, enrichment, words

QUERIES = [(m, name) for m in (words, colours, balances, enrichment, audit) for name in m.QUERIES]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SPEC = re.compile(r"windowspecdefinition\((.*?), specifiedwindowframe")


def _partitioned(window_line: str) -> bool:
    """Every window spec of the node names partition keys (items without a sort direction)."""
    specs = SPEC.findall(window_line)
    return bool(specs) and all(
        any(" ASC" not in item and " DESC" not in item for item in spec.split(", ")) for spec in specs)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]
    windows = [line for line in plan.splitlines() if re.match(r"^[\s:|+-]*Window \[", line)]
    global_windows = [w for w in windows if not _partitioned(w)]
    if global_windows:
        assert "TakeOrderedAndProject(limit=" in plan, global_windows[0][:200]
