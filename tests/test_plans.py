"""Physical-plan checks: pushdown and pruning at the scan, partial aggregation before
shuffles, bounded top-k per group, and no cartesian products or Python in the pipeline."""

from __future__ import annotations

import os
import re

import pytest

from jobscope.operators import storage
from jobscope.plans import queries as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_context_matrix_scan_and_partial_aggregation(spark, sf001):
    plan = plan_of(q.work_context_matrix(spark, sf001))
    assert "EqualTo(scale_id,CX)" in plan and "IsNotNull(data_value)" in plan
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "element_name" not in read and "standard_error" not in read and "survey_date" not in read
    partial = plan.index("partial_avg")
    exchange = plan.index("Exchange hashpartitioning(soc")
    assert exchange < partial  # printed top-down: the partial aggregate sits below the shuffle


def test_exemplars_limit_each_task_before_the_shuffle(spark, sf001):
    plan = plan_of(q.quadrant_exemplars(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture(scope="module")
def stage_plans(spark, data_root):
    """Plans of every intermediate table the scored-table job writes."""
    captured = []
    original = storage.materialize

    def recording(df, name="stage"):
        captured.append((name, plan_of(df)))
        return original(df, name)

    import jobscope.operators.ranking as ranking
    import jobscope.plans.scores as scores_module

    scores_module.materialize, ranking.materialize = recording, recording
    try:
        tables = os.path.join(data_root, "sf0.01")
        q.scored_occupations(spark, tables).collect()
        q.cumulative_employment(spark, tables).collect()
    finally:
        scores_module.materialize, ranking.materialize = original, original
    return captured


def test_no_cartesian_product_or_python(stage_plans):
    assert {name for name, _ in stage_plans} >= {"context", "physical", "features", "scored", "ranged"}
    for name, plan in stage_plans:
        assert "CartesianProduct" not in plan, name
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (name, python_node)


def test_no_unpartitioned_window_over_rows(stage_plans):
    for name, plan in stage_plans:
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), (name, line)


def test_each_rating_table_is_scanned_once_per_build(spark, data_root, monkeypatch):
    """Table statistics read the written per-code tables, never the rating tables again."""
    import collections

    import jobscope.operators.ranking as ranking
    import jobscope.plans.prepare as prepare_module
    import jobscope.plans.scores as scores_module

    scans = collections.Counter()
    original = storage.materialize

    def recording(df, name="stage"):
        plan = plan_of(df)
        for table in ("work_context", "work_activities", "abilities"):
            scans[table] += len(re.findall(rf"/{table}\.parquet", plan))
        return original(df, name)

    for module in (scores_module, ranking, prepare_module):
        monkeypatch.setattr(module, "materialize", recording)
    q.scored_occupations(spark, os.path.join(data_root, "sf0.01")).collect()
    assert scans == {"work_context": 1, "work_activities": 1, "abilities": 1}
