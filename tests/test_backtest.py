"""Backtests, roll-over, ten-stat forecasts, the peer chart and the forecast gaps against direct computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.operators import clustering
from cohortcast.plans import baseball, basketball
from cohortcast.session import output_dir
from cohortcast.sources.tables import read_table
from tests.helpers import data_dir


def direct_forecasts(rows, current, stats):
    """Peer means from every (match, outcome) pair; rows are (player, season, age, cluster, values)."""
    by_cluster, by_player = defaultdict(list), defaultdict(list)
    for player, _, age, cluster, values in rows:
        by_cluster[cluster].append((player, age))
        by_player[player, age].append(values)
    pairs = defaultdict(list)
    for player, season, age, cluster, _ in rows:
        if season == current:
            width = 1 if age < 24 or age > 32 else 0
            for peer, peer_age in by_cluster[cluster]:
                if abs(peer_age - age) <= width:
                    pairs[player] += by_player[peer, age + 1]
    return {p: (*np.mean(v, axis=0), len(v)) for p, v in pairs.items() if v}


def as_rows(clustered, period, stats):
    return [(r.player_id, r[period], r.age, r.cluster, [r[s] for s in stats]) for r in clustered.collect()]


def test_runs_side_by_side_give_the_centres_of_each_alone(spark):
    rng = np.random.default_rng(3)
    points = [(run, float(x), float(y)) for run in (1, 2) for x, y in rng.integers(0, 30, (200 * run, 2))]
    points += [(1, None, 2.0), (3, 1.0, 1.0)]
    df = spark.createDataFrame(points, "run int, x double, y double")
    start = {1: [(0, (0.0, 0.0)), (4, (20.0, 20.0))], 2: [(i, (5.0 * i, 9.0)) for i in range(5)], 3: []}
    together = clustering.lloyd_kmeans_in_runs(df, ["x", "y"], start, 100)
    for run in (1, 2):
        assert together[run] == clustering.lloyd_kmeans(df.where(f"run = {run}"), ["x", "y"], start[run], 100).centres
    assert together[3] == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ten_stats_and_rollover(spark, folder):
    d = data_dir(folder)
    stats = list(basketball.ALL_STATS.stats)
    jobs = ((basketball.nba_all_stats_forecast, "nba_all_stats_forecast", stats, 2015),
            (basketball.nba_season_rollover, "nba_season_rollover", basketball.STATS, 2016))
    for job, name, columns, current in jobs:
        got = {r.player_id: tuple(r[s] for s in [*columns, "n_obs"]) for r in job(spark, d).collect()}
        clustered = spark.read.parquet(f"{output_dir(spark, name, d)}/clustered")
        want = direct_forecasts(as_rows(clustered, "season", columns), current, columns)
        assert got.keys() == want.keys()
        assert all(got[p] == pytest.approx(want[p]) for p in want)
        # Each centre with rows is the mean of its rows.
        centres = {r.cluster: r for r in spark.read.parquet(f"{output_dir(spark, name, d)}/centres").collect()}
        for r in clustered.groupBy("cluster").agg(*[F.avg(s).alias(s) for s in columns]).collect():
            assert [centres[r.cluster][s] for s in columns] == pytest.approx([r[s] for s in columns])
    history = spark.read.parquet(f"{output_dir(spark, 'nba_season_rollover', d)}/history")
    old = read_table(spark, d, "hoop_totals")
    assert history.columns == old.columns
    assert history.where("season <> 2016").count() == old.where("season <> 2016").count()
    again = basketball.add_seasons(history, history.where("season = 2016"))
    assert Counter(again.collect()) == Counter(history.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peer_chart_and_forecast_gaps(spark, folder):
    d = data_dir(folder)
    rows = as_rows(baseball.clustered_refined(spark, d), "year_id", ["rbi", "h"])
    forecasts = direct_forecasts(rows, 2014, ["rbi", "h"])
    current = [r for r in rows if r[1] == 2014]
    best = min(current, key=lambda r: (-r[4][0], r[0]))[0]
    for args, player, i in (((), best, 0), ((min(r[0] for r in current), "h"), min(r[0] for r in current), 1)):
        own = [r for r in current if r[0] == player]
        matched = {r[0] for r in rows for o in own
                   if r[3] == o[3] and abs(r[2] - o[2]) <= (1 if o[2] < 24 or o[2] > 32 else 0)}
        want = Counter(("peer", r[0], float(r[2]), r[4][i]) for r in rows if r[0] in matched)
        want += Counter(("own", player, float(r[2]), r[4][i]) for r in rows if r[0] == player)
        if player in forecasts:
            want[("forecast", player, own[0][2] + 1.0, round(forecasts[player][i], 6))] += 1
        got = Counter((r.line, r.player_id, r.x, round(r.y, 6) if r.line == "forecast" else r.y)
                      for r in baseball.player_peer_chart(spark, d, *args).collect())
        assert got == want
    assert baseball.player_peer_chart(spark, d, "nobody").count() == 0

    born = {r.player_id for r in baseball.player_birth_years(spark, d).where("birth_year IS NOT NULL").collect()}
    batting = defaultdict(list)
    for r in read_table(spark, d, "batting").where("year_id = 2014").collect():
        batting[r.player_id].append(r)
    want = {}
    for player, seasons in batting.items():
        many = [r for r in seasons if r.g is not None and r.g > 121]
        want[player] = ("no birth year" if player not in born else "too few games" if not many
                        else "missing stats" if not any(r.rbi is not None and r.h is not None for r in many)
                        else "forecast" if player in forecasts else "no outcomes")
    gaps = baseball.mlb_forecast_gaps(spark, d).collect()
    assert {r.player_id: r.status for r in gaps} == want and len(gaps) == len(want)
    counts = spark.read.parquet(f"{output_dir(spark, 'mlb_forecast_gaps', d)}/counts")
    assert {r.status: r.n_players for r in counts.collect()} == Counter(want.values())
