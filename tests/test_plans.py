"""Physical plans: filters reach the scan, lookups are broadcast, no Python runs per row."""

from __future__ import annotations

import re

from parcela.plans import features as FE
from parcela.plans import geography as GEO


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_pushes_filters_and_stays_in_the_jvm(spark, small):
    plan = _plan(FE.build_feature_table(spark, small))
    assert "EqualTo(municipality,Barcelona)" in plan
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dedup_shuffle_carries_only_needed_columns(spark, small):
    plan = _plan(FE.build_feature_table(spark, small))
    lines = plan.split("\n")
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(__row_digest" in line]
    assert below
    # each dedup shuffle feeds later steps only; the long description text is pruned before it
    assert all("partial_first" in b and "description" not in b for b in below)


def test_polygon_join_is_a_broadcast_equi_join(spark, small):
    plan = _plan(GEO.nearest_polygon_join(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython", plan)
