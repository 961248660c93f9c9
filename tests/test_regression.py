"""Gradient-descent and least-squares age curves on a known parabola."""

from __future__ import annotations

import numpy as np
import pytest

from cohortcast.operators import regression
from cohortcast.spec import CUBIC_CURVE, QUADRATIC_CURVE


@pytest.fixture(scope="module")
def parabola(spark):
    rows = [("p", a, 25 - 0.1 * (a - 28) ** 2) for a in range(22, 37)]
    return spark.createDataFrame(rows, "player_id string, age int, y double")


def test_gd_quadratic(parabola):
    m = regression.group_moments(parabola, ["player_id"], "age", "y", 2)
    r = regression.gd_fit(m, ["player_id"], QUADRATIC_CURVE).collect()[0]
    assert r.iterations == 221
    assert r.intercept == pytest.approx(1.1113201013, abs=1e-8)
    assert r.w1 == pytest.approx(0.8697098618, abs=1e-8)
    assert r.w2 == pytest.approx(-0.4493985840, abs=1e-8)
    value = r.intercept + r.w1 * 36 + r.w2 * 36**2 / 100
    assert value == pytest.approx(26.596669, abs=1e-5)


def test_gd_cubic(parabola):
    m = regression.group_moments(parabola, ["player_id"], "age", "y", 3)
    r = regression.gd_fit(m, ["player_id"], CUBIC_CURVE).collect()[0]
    assert r.iterations == 183
    assert r.intercept == pytest.approx(1.0455975460, abs=1e-8)
    assert (r.w1, r.w2, r.w3) == pytest.approx((0.8276033629, 0.0975262784, -0.1440163242), abs=1e-8)


def test_ols_quadratic(parabola):
    m = regression.group_moments(parabola, ["player_id"], "age", "y", 2, shift=regression.SHIFT)
    r = regression.ols_fit(m, ["player_id"], 2).collect()[0]
    assert (r.intercept, r.w1, r.w2) == pytest.approx((-53.4, 5.6, -10.0), abs=1e-8)
    assert r.n == 15 and r.n_ages == 15


def test_ols_matches_lstsq_on_noisy_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(5):
        for a in rng.integers(20, 38, size=12):
            rows.append((f"g{g}", int(a), float(rng.normal(50, 10))))
    df = spark.createDataFrame(rows, "player_id string, age int, y double")
    m = regression.group_moments(df, ["player_id"], "age", "y", 2, shift=regression.SHIFT)
    fits = {r.player_id: r for r in regression.ols_fit(m, ["player_id"], 2).collect()}
    for g in range(5):
        sub = [(a, y) for k, a, y in rows if k == f"g{g}"]
        X = np.array([[1.0, a, a * a / 100] for a, _ in sub])
        beta = np.linalg.lstsq(X, np.array([y for _, y in sub]), rcond=None)[0]
        r = fits[f"g{g}"]
        assert (r.intercept, r.w1, r.w2) == pytest.approx(tuple(beta), rel=1e-7, abs=1e-7)


def test_ols_null_below_three_ages(spark):
    df = spark.createDataFrame([("p", 25, 1.0), ("p", 25, 2.0), ("p", 26, 3.0)], "player_id string, age int, y double")
    m = regression.group_moments(df, ["player_id"], "age", "y", 2, shift=regression.SHIFT)
    r = regression.ols_fit(m, ["player_id"], 2).collect()[0]
    assert r.intercept is None and r.n_ages == 2


def test_poly_features_expression(spark):
    from cohortcast.functions.columns import poly_features

    r = spark.createDataFrame([(30,)], "age int").select(poly_features("age", 3).alias("f")).collect()[0]
    assert r.f == [30.0, 9.0, 27.0]


def test_a_diverging_group_takes_all_steps():
    moments = np.array([[[1e9, 0.0], [0.0, 1.0]]])
    assert regression.descend(moments, np.array([[1.0, 1.0]]), np.array([1.0]), 0.005, 3000, 0.001)[1].tolist() == [3000]


def _step_by_step(G, b, n, step, max_iter, tol):
    """One group's descent as the recurrence is written."""
    w = np.array([0.0] * (len(b) - 1) + [1.0])
    for t in range(1, max_iter + 1):
        new = w - step / np.sqrt(t) * (G @ w - b) / n
        settled = t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if settled:
            return w, t
    return w, max_iter


@pytest.mark.parametrize("settings", [QUADRATIC_CURVE, CUBIC_CURVE])
def test_descent_equals_the_recurrence(settings):
    rng = np.random.default_rng(3)
    designs = []
    for rows in [1, 2, 3, *rng.integers(4, 60, 60)]:
        age = rng.integers(18, 45, rows).astype(float)
        powers = [age] + [age**j / 10.0**j for j in range(2, settings.degree + 1)] + [np.ones(rows)]
        designs.append((np.stack(powers, axis=1), rng.integers(0, 150, rows).astype(float)))
    G, b = np.stack([x.T @ x for x, _ in designs]), np.stack([x.T @ y for x, y in designs])
    n = np.array([float(len(y)) for _, y in designs])
    limits = settings.step, settings.max_iter, settings.tol
    weights, steps = regression.descend(G, b, n, *limits)
    wanted = [_step_by_step(*group, *limits) for group in zip(G, b, n, strict=True)]
    assert steps.tolist() == [t for _, t in wanted]
    np.testing.assert_allclose(weights, [w for w, _ in wanted], rtol=1e-8, atol=1e-8)


def test_descent_of_groups_without_rows_or_with_infinite_sums():
    G = np.stack([np.zeros((2, 2)), np.full((2, 2), np.inf), np.eye(2)])
    weights, steps = regression.descend(G, np.zeros((3, 2)), np.array([0.0, 1.0, 1.0]), 0.005, 50, 0.001)
    assert np.isnan(weights[:2]).all() and np.isfinite(weights[2]).all()
    assert steps[:2].tolist() == [50, 50]
