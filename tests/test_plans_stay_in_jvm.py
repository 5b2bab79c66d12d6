"""Every read-only ledger task plans without Python evaluation: no UDF, no pandas map."""

from __future__ import annotations

import importlib
import inspect

import pytest

PYTHON_NODES = ("PythonUDF", "EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow", "PythonMapInArrow")
READ_ONLY = ("backfill", "retention", "queue", "monitoring", "runs", "shared_tables")


def _tasks():
    out = []
    for name in READ_ONLY:
        module = importlib.import_module(f"bulkops.ledger.{name}")
        for attr, fn in sorted(vars(module).items()):
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out.append(pytest.param(fn, id=f"{name}.{attr}"))
    return out


@pytest.mark.parametrize("task", _tasks())
def test_no_python_in_plan(spark, small_dir, task):
    plan = task(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
