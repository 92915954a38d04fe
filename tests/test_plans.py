"""Plan checks: relational queries stay in the JVM and no window runs over one partition."""

import re

import pytest

from tidemark.plans import indicators, regimes
PYTHON_NODES = re.compile(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas|MapInPandas|PythonUDF)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_python_is_grouped_per_timeline(spark, sf0001):
    plan = _plan(indicators.liquidity_features(spark, sf0001))
    assert "SinglePartition" not in plan
    assert len(re.findall(r"FlatMapGroupsInPandas", plan)) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(indicators.net_liquidity_raw(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(series_id", plan)


def test_fixed_mixture_assignment_is_expressions(spark, sf0001):
    from tidemark.operators import gmm

    rows = regimes.gmm_rows_from(indicators.liquidity_features(spark, sf0001))
    plan = _plan(gmm.assign_fixed(rows))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
