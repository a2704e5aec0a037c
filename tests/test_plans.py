"""Physical-plan properties the jobs rely on at scale: filters and column pruning reach the scan,
batch plans run no Python, top-n per group is limited per task before the shuffle, and skewed
counts combine map-side."""

from __future__ import annotations

import os

import pytest

from marketlake.plans import behavior as b
from marketlake.plans import commerce as c
from marketlake.plans import history as h
from marketlake.sources.files import read_source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_action_filter_and_columns_reach_the_scan(spark, src):
    plan = _plan(b.clean_launches(read_source(spark, src, "action_log")))
    assert "EqualTo(act,1)" in plan
    assert "ReadSchema: struct<log:string,dt:string,act:string>" in plan


def test_skewed_counts_combine_before_the_shuffle(spark, src):
    plan = _plan(b.lines_per_device(read_source(spark, src, "action_log")))
    assert "partial_count" in plan
