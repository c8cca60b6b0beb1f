"""Plan shapes: built-in operators only, no cartesian products, no
single-partition sorts, filters and column pruning at the scan."""

from __future__ import annotations

import importlib

import pytest
from pyspark.sql import functions as F

from linetally.operators.ordering import with_positions

BATCH_MODULES = ["weblog", "lines", "graph", "workbooks", "sessions", "quality", "sketches"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for mod_name in BATCH_MODULES:
        mod = importlib.import_module(f"linetally.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and callable(getattr(mod, attr[:-4].lower(), None)):
                yield pytest.param(mod_name, attr[:-4].lower(), id=f"{mod_name}.{attr[:-4].lower()}")


@pytest.mark.parametrize("module,name", list(_jobs()))
def test_plans_use_built_in_operators(spark, sf001, module, name):
    mod = importlib.import_module(f"linetally.plans.{module}")
    plan = _plan(getattr(mod, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in BAD_JOINS), plan


def test_positions_sort_in_parallel(spark):
    df = spark.range(1000).select((F.col("id") % 17).alias("k"), F.col("id").alias("v")).repartition(4)
    ordered = df.orderBy("k", "v")
    plan = _plan(ordered)
    assert "rangepartitioning" in plan and "SinglePartition" not in plan
    assert "SinglePartition" not in _plan(with_positions(df, [F.col("k"), F.col("v")]))


def test_scan_reads_only_needed_columns(spark, sf001):
    from linetally.plans import weblog
    plan = _plan(weblog.user_agent_hits(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<file:string,offset:bigint,line:string>" in scan


def test_side_table_is_broadcast_after_its_size_check(spark, sf001):
    from linetally.plans import weblog
    assert "BroadcastHashJoin" in _plan(weblog.tracked_page_views(spark, sf001))
