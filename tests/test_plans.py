"""Physical plans: no cartesian products, no row-at-a-time Python, partitioned windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from cohortcast.plans import baseball, basketball, customers, scoring
from tests.helpers import data_dir

JOBS = {
    "peer_mean_forecast": baseball.peer_mean_forecast,
    "cohort_forecast": baseball.cohort_forecast,
    "match_counts": baseball.match_counts,
    "distinct_peers": baseball.distinct_peers,
    "peer_trajectories": baseball.peer_trajectories,
    "trajectory_with_forecast": baseball.trajectory_with_forecast,
    "collect_careers": baseball.collect_careers,
    "cluster_view": baseball.cluster_view,
    "cluster_profile": baseball.cluster_profile,
    "grouped_ols": baseball.grouped_ols,
    "training_mse": baseball.training_mse,
    "listed_peer_history": baseball.listed_peer_history,
    "models_view": basketball.models_view,
    "dataset_view": basketball.dataset_view,
    "customer_panel": customers.customer_panel,
    "customer_peer_forecast": customers.customer_peer_forecast,
    "relative_error": scoring.relative_error,
    "join_actuals": scoring.join_actuals,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    # A window node prints [expressions], [partition keys], [order]; the keys must not be empty,
    # or the window would gather all rows into one task.
    for keys in re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan):
        assert keys.strip(), f"{name}: unpartitioned window"


def test_panel_scan_is_pruned_and_filtered(spark):
    plan = _plan(baseball.panel(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "batting" in line]
    assert scans, plan
    batting_scan = scans[0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", batting_scan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["g", "h", "player_id", "rbi", "year_id"]
    assert "GreaterThanOrEqual(year_id,1980)" in batting_scan
    assert re.search(r"\(g#\d+ > 121\)", batting_scan)
