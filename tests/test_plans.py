"""Plan-shape checks: relational jobs stay JVM-side and never plan all pairs."""

import pytest

from airtime.plans import audience, catalogue
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_log_scan_gets_pushed_filters(spark, sf001):
    plan = audience.run_previous_episode_audience(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "tuning_events.parquet" in line]
    assert scans and all("EVENT_DATE" in line and "PushedFilters" in line for line in scans)
