"""Properties of matching and forecasting on random small panels, against a direct computation."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortcast.operators import peers
from cohortcast.spec import AgeBand

COLS = peers.PanelColumns(entity="entity_id", period="period", age="age", cluster="cluster")
BAND = AgeBand()

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", "e", "f"]),
        st.integers(2010, 2015),
        st.integers(21, 35),
        st.integers(0, 2),
        st.integers(0, 50).map(float),
    ),
    min_size=1,
    max_size=30,
)


def direct(rows, current, include_self=True):
    """Mean over explicit (match, outcome) pairs, as the matching rule states it."""
    sums, counts = defaultdict(float), defaultdict(int)
    for e, p, a, k, _ in rows:
        if p != current:
            continue
        for e2, _, a2, k2, _ in rows:
            young_or_old = a < BAND.young_below or a > BAND.old_above
            if k2 != k or not (a2 == a or (young_or_old and abs(a2 - a) <= BAND.width)):
                continue
            if not include_self and e2 == e:
                continue
            for e3, _, a3, _, v in rows:
                if e3 == e2 and a3 == a + 1:
                    sums[e] += v
                    counts[e] += 1
    return {e: (sums[e] / counts[e], counts[e]) for e in counts}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_cohort_forecast_equals_direct_pairs(spark, rows):
    df = spark.createDataFrame(rows, "entity_id string, period int, age int, cluster int, value double")
    got = {r.entity_id: (r.value, r.n_obs) for r in peers.peer_mean_forecast(df, COLS, 2015, BAND, ["value"]).collect()}
    want = direct(rows, 2015)
    assert set(got) == set(want)
    for e, (mean, n) in want.items():
        assert got[e][1] == n
        assert abs(got[e][0] - mean) <= 1e-9 * max(1.0, abs(mean))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_forecast_lies_within_outcomes(spark, rows):
    df = spark.createDataFrame(rows, "entity_id string, period int, age int, cluster int, value double")
    edges = peers.match_edges(df, COLS, 2015, BAND)
    outcomes = peers.peer_next_age(edges, df, COLS, ["value"]).collect()
    lo, hi = defaultdict(lambda: float("inf")), defaultdict(lambda: float("-inf"))
    for r in outcomes:
        lo[r.current_player_id] = min(lo[r.current_player_id], r.value)
        hi[r.current_player_id] = max(hi[r.current_player_id], r.value)
    for r in peers.peer_mean_forecast(df, COLS, 2015, BAND, ["value"]).collect():
        assert lo[r.entity_id] - 1e-9 <= r.value <= hi[r.entity_id] + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_forecast_without_self_equals_direct_pairs(spark, rows):
    df = spark.createDataFrame(rows, "entity_id string, period int, age int, cluster int, value double")
    got = {r.entity_id: (r.value, r.n_obs)
           for r in peers.peer_mean_forecast(df, COLS, 2015, BAND, ["value"], include_self=False).collect()}
    want = direct(rows, 2015, include_self=False)
    assert set(got) == set(want)
    for e, (mean, n) in want.items():
        assert got[e][1] == n
        assert abs(got[e][0] - mean) <= 1e-9 * max(1.0, abs(mean))


def test_holdout_rows_never_change_a_forecast(spark):
    import tempfile

    from pyspark.sql import functions as F

    from cohortcast.plans import customers
    from cohortcast.sources.tables import read_table
    from tests.helpers import bag, data_dir

    d = data_dir("sf0.01")
    copy = tempfile.mkdtemp(prefix="holdout-test-")
    orders = read_table(spark, d, "orders")
    orders.filter(F.year("o_orderdate") != customers.HOLDOUT_PERIOD).write.parquet(f"{copy}/orders.parquet")
    for name in ("lineitem", "customer"):
        read_table(spark, d, name).write.parquet(f"{copy}/{name}.parquet")
    full = customers.customer_peer_forecast(spark, d).collect()
    without = customers.customer_peer_forecast(spark, copy).collect()
    assert bag(full) == bag(without)
