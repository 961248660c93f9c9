"""Ranges, outlooks, similar players, learned forecasts, skill and the rebuilt history against direct versions."""

from __future__ import annotations

from statistics import mean

import duckdb
import pytest
from cohortcast.operators.similar import CELL, nearest_careers, with_first_widths
from cohortcast.plans import baseball, history, outlook, outlook_sql, scoring
from cohortcast.session import output_dir
from tests.helpers import assert_same_bag, bag, data_dir, duckdb_rows


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, monkeypatch):
    """A data folder, with clusters from the start centres as they are, so that SQL can state the results."""
    monkeypatch.setattr(baseball, "clustered_refined", lambda spark, d: baseball.clustered_on_start(spark, d, materialize=True))
    return data_dir(request.param)


def test_ranges_are_percentiles_over_all_pairs(spark, folder):
    rows = outlook.mlb_forecast_ranges(spark, folder)
    assert_same_bag(rows.drop("actual", "inside"), folder, outlook_sql.FORECAST_RANGES_SQL)
    actual = {r.player_id: r for r in scoring.mlb_winners(spark, folder).collect()}
    for r in rows.collect():
        want = getattr(actual.get(r.player_id), r.stat, None)
        assert r.actual == want and r.inside == (None if want is None else r.low <= want <= r.high)


def test_outlook_counts_and_averages_all_pairs(spark, folder):
    rows = outlook.mlb_career_outlook(spark, folder)
    assert_same_bag(rows, folder, outlook_sql.CAREER_OUTLOOK_SQL)
    first = rows.where("years_ahead = 1 AND n_obs > 0").select("player_id", "rbi", "h", "n_obs")
    assert bag(first.collect()) == bag(baseball.peer_mean_forecast(spark, folder).select("player_id", "rbi", "h", "n_obs").collect())


def test_rows_among_dense_points_are_compared_in_small_cells(spark):
    dense = [(f"d{x}-{y}-{i}", 30, x, y) for x in range(12) for y in range(12) for i in range(4)]
    sparse = [(f"s{i}", 30, 1000 + 40 * i, 0) for i in range(6)]
    points = spark.createDataFrame(dense + sparse, "other string, age int, _x int, _y int")
    left = points.select(points.other.alias("id"), "age", points._x.alias("_wx"), points._y.alias("_wy"))
    widths = {r.id: r._width for r in with_first_widths(left, points, "id", "age", 3).collect()}
    assert len(widths) == len(dense) + len(sparse)
    assert {widths[p[0]] for p in dense} == {1} and {widths[p[0]] for p in sparse} == {CELL}


def test_similar_players_are_the_nearest_of_all(spark, folder):
    assert_same_bag(outlook.similar_player_lists(spark, folder), folder, outlook_sql.SIMILAR_PLAYER_LISTS_SQL)


def test_nearest_points_with_copies_ties_and_few_others(spark):
    points = [(f"p{i:03}", 20, i % 7 * 30, i % 5 * 400) for i in range(90)] + [(f"q{i:03}", 20, 5, 5) for i in range(60)]
    points += [("far", 20, 90_000, 0), ("a", 21, 0, 0), ("b", 21, 9, 9), ("alone", 22, 1, 1)]
    frame = spark.createDataFrame(points, "id string, age int, x long, y long")
    got = {(r.id, r["rank"]): r.other for r in nearest_careers(frame, frame, "id", "age", ["x", "y"], 4).collect()}
    want = {}
    for i, age, x, y in points:
        others = sorted(((x - u) ** 2 + (y - v) ** 2, o) for o, a, u, v in points if a == age and o != i)
        want |= {(i, rank): o for rank, (_, o) in enumerate(others[:4], 1)}
    assert got == want
    assert nearest_careers(frame.limit(0), frame.limit(0), "id", "age", ["x", "y"], 4).count() == 0


def test_nearest_points_with_missing_values_and_few_wanted(spark):
    points = [(f"p{i:02}", 30, i * i % 11 - 5, i % 4 * 3 - 6) for i in range(60)] + [(None, 30, 0, 0), ("u", 30, None, 0), ("v", None, 0, 0), ("w", 31, 5, 5)]
    frame = spark.createDataFrame(points, "id string, age int, x long, y long")
    got = nearest_careers(frame.where("id IS NULL OR id IN ('p00', 'p07', 'p59', 'u', 'v', 'w')"), frame, "id", "age", ["x", "y"], 5).collect()
    want = []
    for i in ("p00", "p07", "p59"):
        x, y = next(p[2:] for p in points if p[0] == i)
        others = sorted(((x - u) ** 2 + (y - v) ** 2, o) for o, age, u, v in points[:60] if o != i)
        want += [(i, rank, o) for rank, (_, o) in enumerate(others[:5], 1)]
    assert sorted(map(tuple, got)) == want


def test_widths_count_the_points_that_a_row_stands_for(spark):
    places = spark.createDataFrame([("a", 30, 0, 0, 4), ("b", 30, 1, 1, 2), ("c", 30, 3, 3, 2), ("d", 30, -50, 9, 3)], "id string, age int, _x int, _y int, n int")
    left = places.select("id", "age", places._x.alias("_wx"), places._y.alias("_wy"))
    widths = {r.id: r._width for r in with_first_widths(left, places, "id", "age", 3, "n").collect()}
    assert widths == {"a": 1, "b": 4, "c": 8, "d": CELL}


def test_learned_forecast_covers_every_batter_and_beats_repeating(spark):
    folder = data_dir("sf0.1")
    rows = outlook.mlb_learned_forecast(spark, folder).collect()
    _, batters = duckdb_rows(folder, "SELECT DISTINCT player_id FROM batting WHERE year_id = 2014")
    assert sorted(r.player_id for r in rows) == sorted(b[0] for b in batters) and all(r.rbi >= 0 for r in rows)
    actual = {r.player_id: r.rbi for r in scoring.mlb_winners(spark, folder).where("rbi IS NOT NULL").collect()}
    scored = [(r.rbi, r.last_rbi, actual[r.player_id]) for r in rows if r.last_rbi is not None and r.player_id in actual]
    usual = mean(last for _, last, _ in scored)
    ours, repeat, same = (mean(abs(x) for x in errors) for errors in zip(*[(f - a, last - a, usual - a) for f, last, a in scored], strict=True))
    assert len(scored) > 1000 and ours < 0.9 * repeat and ours < same


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_skill_compares_with_the_last_season(spark, name):
    folder = data_dir(name)
    seasons = scoring.last_season_values(spark, folder).toPandas()
    con = duckdb.connect()
    con.register("lines", scoring.relative_error(spark, folder).toPandas())
    con.register("seasons", seasons)
    want = con.sql(f"""
        SELECT l.run_id, l.stat, count(*), avg(abs(l.predicted - actual)), avg(abs(repeat - actual)),
               count_if(abs(l.predicted - actual) < abs(repeat - actual)), 1 - avg(abs(l.predicted - actual)) / avg(abs(repeat - actual))
        FROM lines l JOIN read_parquet('{folder}/forecast_runs.parquet') f USING (line_no, run_id, player_id, stat)
        JOIN seasons s ON s.league = f.league AND s.player_id = f.player_id AND s.stat = f.stat AND s.season = f.target_season - 1
        GROUP BY l.run_id, l.stat""").fetchall()
    assert bag(scoring.forecast_skill(spark, folder).collect()) == bag(want)
    _, totals = duckdb_rows(folder, """
        SELECT player_id, year_id, sum(rbi) FROM (
            SELECT *, row_number() OVER (PARTITION BY player_id, year_id, stint ORDER BY ingested_at DESC, team_id DESC, lg_id DESC NULLS LAST,
                g DESC NULLS LAST, ab DESC NULLS LAST, r DESC NULLS LAST, h DESC NULLS LAST, doubles DESC NULLS LAST, triples DESC NULLS LAST,
                hr DESC NULLS LAST, rbi DESC NULLS LAST) AS nth FROM batting)
        WHERE nth = 1 GROUP BY ALL HAVING sum(rbi) IS NOT NULL""")
    own = seasons[(seasons.league == "mlb") & (seasons.stat == "rbi")]
    assert bag(own[["player_id", "season", "repeat"]].itertuples(index=False)) == bag((p, y, float(v)) for p, y, v in totals)


def test_wanted_seasons_are_those_of_the_whole(spark):
    folder = data_dir("odd")
    whole = scoring.last_season_values(spark, folder).collect()
    wanted = [2014, 2015, 2015, 1700, None]
    some = scoring.last_season_values(spark, folder, spark.createDataFrame([(y,) for y in wanted], "season int")).collect()
    assert bag(some) == bag(r for r in whole if r.season in wanted) and 0 < len(some) < len(whole)


def page(*players):
    """A season page made up for the test: each player is an id and the texts of its 30 cells."""
    rows = "".join(f'<tr class="full_table"><td></td><td><a href="/players/x/{i}.html">{i} name</a></td>' + "".join(f"<td>{c}</td>" for c in cells[2:]) + "</tr>"
                   for i, cells in players)
    return f'<table id="totals"><thead><tr><th>Rk</th></tr></thead><tbody>{rows}</tbody></table>'


def test_history_differences_are_those_between_pages_and_rows(spark):
    cells = [str(i) for i in range(30)]
    changed = [*cells[:29], "77"]
    pages = spark.createDataFrame([
        (1, "u", 1990, 5, page(("a", changed))), (2, "u", 1990, 6, page(("a", cells), ("b", cells), ("a", changed), ("c", cells))), (3, "v", 1990, 1, page(("c", changed))),
    ], "page_id long, url string, season int, fetched_at int, html string")
    rebuilt = history.rebuilt_history(pages)
    stored = {name: cells[i] for name, i in scoring.NBA_LAYOUT}
    rows = [("a", stored | {"pts": "5"}), ("a", stored | {"pts": " 29", "ast": None}), ("b", stored), ("b", stored), ("d", stored)]
    names = rebuilt.columns
    table = spark.createDataFrame([tuple({"player_id": i, "name": "x", "season": 1990, **r}[n] for n in names) for i, r in rows], rebuilt.schema)
    found = history.history_differences(rebuilt, table).select("player_id", "field", "stored", "page").collect()
    assert sorted(map(tuple, found)) == [("a", "pts", "29", "77"), ("c", "row", None, "yes"), ("d", "row", "yes", None)]
    assert {r.player_id: r.pts for r in rebuilt.collect()} == {"a": "77", "b": "29", "c": "29"}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_rebuilt_history_is_complete(spark, name):
    folder = data_dir(name)
    found = history.nba_history_rebuild(spark, folder)
    counts = spark.read.parquet(f"{output_dir(spark, 'nba_history_rebuild', folder)}/counts").collect()
    assert sorted(r.season for r in counts) == list(range(1980, 2016)) and sum(r.n_differences for r in counts) == found.count() > 0
    assert found.select("season", "player_id", "field").distinct().count() == found.count()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_cohorts_and_their_peers_join_to_the_edges(spark, name):
    folder = data_dir(name)
    matched = baseball.match_cohorts(spark, folder)
    players = spark.read.parquet(f"{output_dir(spark, 'match_cohorts', folder)}/players")
    edges = players.join(matched, ["cluster", "current_age"]).select("current_player_id", "current_age", "peer_id", "peer_age", "cluster")
    assert bag(edges.collect()) == bag(baseball.match_peers(spark, folder).collect())
