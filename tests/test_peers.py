"""Matching and peer forecasts on a hand-checked panel with given clusters."""

from __future__ import annotations

import pytest

from cohortcast.operators import peers
from cohortcast.spec import AgeBand

COLS = peers.PanelColumns(entity="entity_id", period="period", age="age", cluster="cluster")
BAND = AgeBand()

# entity_id, period, age, cluster, value; the current period is 2015.
ROWS = [
    ("a", 2015, 23, 0, 10.0), ("b", 2010, 22, 0, 8.0), ("b", 2011, 23, 0, 12.0), ("b", 2012, 24, 1, 18.0),
    ("c", 2005, 24, 0, 9.0), ("d", 2015, 28, 1, 20.0), ("e", 2000, 28, 1, 22.0), ("e", 2001, 29, 0, 14.0),
    ("f", 2000, 27, 1, 21.0), ("f", 2002, 29, 1, 30.0), ("g", 2015, 33, 2, 5.0), ("h", 1990, 32, 2, 6.0),
    ("h", 1992, 34, 0, 7.0), ("i", 2015, 32, 2, 4.0),
]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(ROWS, "entity_id string, period int, age int, cluster int, value double")


def test_edges_follow_the_band(panel):
    edges = peers.match_edges(panel, COLS, 2015, BAND).collect()
    got = sorted((r.current_player_id, r.peer_id, r.peer_age) for r in edges)
    assert got == sorted([
        ("a", "a", 23), ("a", "b", 22), ("a", "b", 23), ("a", "c", 24),
        ("d", "d", 28), ("d", "e", 28),
        ("g", "g", 33), ("g", "h", 32), ("g", "i", 32),
        ("i", "h", 32), ("i", "i", 32),
    ])


def test_peer_history_row_counts(panel):
    edges = peers.match_edges(panel, COLS, 2015, BAND)
    hist = peers.peer_history(edges, panel, COLS, ["value"]).groupBy("current_player_id").count().collect()
    assert {r[0]: r[1] for r in hist} == {"a": 8, "d": 3, "g": 4, "i": 3}


def test_mean_forecast_counts_repeated_peers_and_uses_current_age(panel):
    fc = {r.entity_id: (r.value, r.n_obs) for r in peers.peer_mean_forecast(panel, COLS, 2015, BAND, ["value"]).collect()}
    # b is matched at two ages and counts twice; c contributes its matched season itself.
    assert fc["a"] == (15.0, 3)
    assert fc["d"] == (14.0, 1)
    assert fc["g"] == (7.0, 1)
    # g matches i, but i does not match g: no outcome, no row.
    assert "i" not in fc


def test_cohort_form_equals_direct_edges(panel):
    edges = peers.match_edges(panel, COLS, 2015, BAND)
    direct = peers.peer_next_age(edges, panel, COLS, ["value"]).groupBy("current_player_id").agg({"value": "avg"}).collect()
    cohort = peers.peer_mean_forecast(panel, COLS, 2015, BAND, ["value"]).collect()
    assert {r[0]: r[1] for r in direct} == {r[0]: r[1] for r in cohort}


def test_match_counts(panel):
    got = {r.player_id: (r.n_edges, r.n_peers, r.n_outcomes) for r in peers.match_counts(panel, COLS, 2015, BAND).collect()}
    assert got == {"a": (4, 3, 3), "d": (2, 2, 1), "g": (3, 3, 1), "i": (2, 2, 0)}


def test_every_current_row_matches_itself(panel):
    pairs = {(r.current_player_id, r.peer_id) for r in peers.entity_peer_sets(panel, COLS, 2015, BAND).collect()}
    for e in ("a", "d", "g", "i"):
        assert (e, e) in pairs


def test_repeated_current_rows_pool(spark):
    rows = ROWS + [("a", 2015, 23, 0, 10.0)]
    p = spark.createDataFrame(rows, "entity_id string, period int, age int, cluster int, value double")
    fc = {r.entity_id: (r.value, r.n_obs) for r in peers.peer_mean_forecast(p, COLS, 2015, BAND, ["value"]).collect()}
    assert fc["a"] == (15.0, 6)


def test_forecast_without_self(panel):
    fc = {r.entity_id: (r.value, r.n_obs)
          for r in peers.peer_mean_forecast(panel, COLS, 2015, BAND, ["value"], include_self=False).collect()}
    # a's own season at 24 does not exist, so nothing changes for a; d, g have no outcome of their own.
    assert fc["a"] == (15.0, 3)
    assert fc["d"] == (14.0, 1)
    assert fc["g"] == (7.0, 1)
    assert "i" not in fc


def test_forecast_without_self_drops_own_outcomes(spark):
    rows = [("a", 2015, 23, 0, 10.0), ("a", 2016, 24, 1, 50.0), ("b", 2011, 23, 0, 12.0), ("b", 2012, 24, 1, 18.0)]
    p = spark.createDataFrame(rows, "entity_id string, period int, age int, cluster int, value double")
    with_self = {r.entity_id: (r.value, r.n_obs) for r in peers.peer_mean_forecast(p, COLS, 2015, BAND, ["value"]).collect()}
    without = {r.entity_id: (r.value, r.n_obs)
               for r in peers.peer_mean_forecast(p, COLS, 2015, BAND, ["value"], include_self=False).collect()}
    assert with_self["a"] == (34.0, 2)
    assert without["a"] == (18.0, 1)


def test_late_pairing_equals_the_edge_list(panel):
    """Outcomes joined before peers are paired with current rows are those of the listed edges."""
    edges, factored = peers.match_edges(panel, COLS, 2015, BAND), peers.factored_matches(panel, COLS, 2015, BAND)
    for attach in (peers.peer_history, peers.peer_next_age):
        listed, late = (attach(e, panel, COLS, ["value"]) for e in (edges, factored))
        assert listed.columns == late.columns
        assert sorted(listed.collect()) == sorted(late.collect())
