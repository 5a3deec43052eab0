"""Plan shape: windows in one operator per unit, no Python in the feature plan, pruned scans."""

from __future__ import annotations

from eventcast.plans import panels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_one_partitioned_window_without_python(spark, sf0001):
    plan = _plan(panels.rolling_features_job(spark, sf0001))
    assert plan.count("Window [") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(BusinessUnit" in plan


def test_panel_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(panels.daily_counts(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "incidentDescription" not in scan and "latitude" not in scan
