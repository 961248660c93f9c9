"""Relative error, misses, error rates and the accuracy sweep on hand-checked lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import evaluate
from cohortcast.plans import baseball, scoring
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def scored(spark):
    forecasts = spark.createDataFrame(
        [("r", "p1", 11.0), ("r", "p2", 15.0), ("r", "p3", 3.0), ("r", "p4", 9.0), ("r", "p5", 20.0)],
        "run_id string, player_id string, predicted double")
    # p5 is listed twice; the later line wins.
    actual_lines = spark.createDataFrame(
        [("p1", 1, 10.0), ("p2", 2, 10.0), ("p3", 3, 0.0), ("p5", 4, 5.0), ("p5", 5, 20.0)],
        "player_id string, pos int, actual double")
    actuals = evaluate.latest_by(actual_lines, "player_id", ["pos"], ["actual"])
    j = forecasts.join(actuals, "player_id", "left")
    return j.withColumn("error", F.when(F.col("actual").isNotNull(),
                                        evaluate.relative_error(F.col("predicted"), F.col("actual"))))


def test_errors(scored):
    err = {r.player_id: r.error for r in scored.collect()}
    assert err["p1"] == pytest.approx(0.1)
    assert err["p2"] == pytest.approx(0.5)
    assert err["p3"] == 1.0
    assert err["p4"] is None
    assert err["p5"] == 0.0


def test_error_rates(scored):
    r = evaluate.score_summary(scored, ["run_id"], 0.1).collect()[0]
    assert (r.n_forecasts, r.n_matched, r.n_misses) == (5, 4, 2)
    assert r.error_rate == pytest.approx(2 / 4)
    assert r.error_rate_lines == pytest.approx(2 / 6)


def test_sweep_counts_and_monotone(scored):
    margins = [0.0, 0.1, 0.5, 1.0]
    rows = sorted(evaluate.accuracy_sweep(scored, ["run_id"], margins).collect(), key=lambda r: r.margin)
    assert [r.n_misses for r in rows] == [3, 2, 1, 0]
    acc = [r.accuracy for r in rows]
    assert acc == sorted(acc)


def test_sweep_margins_are_doubles():
    ms = evaluate.margins(41, 0.05)
    assert len(ms) == 41 and ms[0] == 0.0 and ms[-1] == 40 * 0.05


def test_own_forecasts_are_scored_at_every_margin(spark):
    d = data_dir("sf0.01")
    got = {(r.league, r.method, r.margin): r for r in scoring.own_forecast_score(spark, d).collect()}
    assert len(got) == 4 * 41
    forecast = {r.player_id: r.rbi for r in baseball.mlb_peer_forecast(spark, d).collect() if r.rbi is not None}
    actual = {r.player_id: r.rbi for r in scoring.mlb_winners(spark, d).collect() if r.rbi is not None}
    errors = [abs(f - actual[p]) / actual[p] if actual[p] > 0 else 1.0 for p, f in forecast.items() if p in actual]
    for i in range(41):
        row = got["mlb", "mean", i * 0.05]
        assert (row.n_forecasts, row.n_matched, row.n_misses) == (len(forecast), len(errors), sum(e > i * 0.05 for e in errors))
    for run in {k[:2] for k in got}:
        curve = [got[(*run, i * 0.05)].accuracy for i in range(41)]
        assert curve == sorted(curve) and got[(*run, 0.0)].n_matched > 0
