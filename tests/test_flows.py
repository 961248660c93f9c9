"""End-to-end jobs against brute-force versions: NumPy k-means, direct edge SQL, a regex page reader."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.plans import baseball, baseball_sql, basketball, basketball_sql, scoring
from cohortcast.session import output_dir
from tests.helpers import TABLES, bag, data_dir, duckdb_rows


def brute_lloyd(X, start, max_rounds):
    """Plain NumPy Lloyd: ties to the lower id, empty clusters and unusable centres stay put."""
    ids = [c for c, _ in start]
    C = np.array([[np.nan if v is None else v for v in c] for _, c in start], dtype=float)
    prev = None
    for _ in range(max_rounds):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        d = np.where(np.isnan(d), np.inf, d)
        a = d.argmin(axis=1)
        newC = C.copy()
        for j in range(len(ids)):
            if (a == j).any():
                newC[j] = X[a == j].mean(axis=0)
        C = newC
        if prev is not None and (a == prev).all():
            break
        prev = a
    return np.array(ids)[a], C


def _connection(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


EDGE_FORECAST = """
WITH cur AS (SELECT player_id, age, cluster FROM clustered WHERE {period} = {current}),
pairs AS (
    SELECT c.player_id, {outcomes}
    FROM cur c
    JOIN clustered p ON p.cluster = c.cluster
     AND (p.age = c.age OR ((c.age < 24 OR c.age > 32) AND abs(p.age - c.age) <= 1))
    JOIN clustered o ON o.player_id = p.player_id AND o.age = c.age + 1
)
SELECT player_id, {means}, count(*) AS n_obs FROM pairs GROUP BY player_id"""


def _expected_forecast(folder, panel_sql, stats, period, current, league):
    con = _connection(folder)
    panel = con.execute(panel_sql).df()
    start = [(r[0], tuple(r[1:])) for r in con.execute(
        f"SELECT cluster, {', '.join(stats)} FROM start_centres WHERE league = '{league}' ORDER BY cluster").fetchall()]
    labels, _ = brute_lloyd(panel[stats].to_numpy(dtype=float), start, 10000)
    panel["cluster"] = labels
    con.register("clustered", panel)
    sql = EDGE_FORECAST.format(period=period, current=current,
                               outcomes=", ".join(f"o.{s}" for s in stats),
                               means=", ".join(f"avg({s}) AS {s}" for s in stats))
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_mlb_peer_forecast(spark, folder):
    d = data_dir(folder)
    panel_sql = "WITH" + baseball_sql._PANEL.split(",\ncentres AS")[0] + "\nSELECT player_id, year_id, age, rbi, h FROM panel"
    want = _expected_forecast(d, panel_sql, ["rbi", "h"], "year_id", 2014, "mlb")
    got = baseball.mlb_peer_forecast(spark, d).collect()
    assert bag(got) == bag(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_nba_peer_forecast(spark, folder):
    d = data_dir(folder)
    panel_sql = "WITH" + basketball_sql._PANEL.split(",\ncentres AS")[0] + "\nSELECT player_id, season, age, pts, ast, reb FROM panel"
    want = _expected_forecast(d, panel_sql, ["pts", "ast", "reb"], "season", 2015, "nba")
    got = basketball.nba_peer_forecast(spark, d).collect()
    assert bag(got) == bag(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_kmeans_lloyd_counts_and_centres(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    _, want_rows = duckdb_rows(d, baseball_sql.ASSEMBLE_FEATURES_SQL)
    X = np.array([r[3] for r in want_rows], dtype=float)
    start = [(r[0], tuple(r[1:])) for r in con.execute(
        "SELECT cluster, rbi, h FROM start_centres WHERE league = 'mlb' ORDER BY cluster").fetchall()]
    labels, C = brute_lloyd(X, start, 5000)
    got = {r.cluster: r for r in baseball.kmeans_lloyd(spark, d).collect()}
    counts = Counter(labels.tolist())
    for j, (cid, _) in enumerate(start):
        assert got[cid].n_rows == counts.get(cid, 0)
        assert (got[cid].rbi, got[cid].h) == pytest.approx(tuple(C[j]), rel=1e-12)


# ----------------------------------------------------------------------------- scoring

_ROW = re.compile(r"<tr([^>]*)>(.*?)</tr>", re.S)
_TD = re.compile(r"<td[^>]*>(.*?)</td>", re.S)
_HREF = re.compile(r'href="([^"]*)"')


def _regex_rows(html, table_id):
    """Rows of one table found with regular expressions (the test pages are well formed)."""
    html = re.sub(r"<!--.*?-->", "", html, flags=re.S)
    start = html.index(f'<table id="{table_id}"')
    body = html[start:html.index("</table>", start)]
    out = []
    for attrs, inner in _ROW.findall(body):
        cls = re.search(r'class="([^"]*)"', attrs)
        if not cls or "full_table" not in cls.group(1).split():
            continue
        cells = _TD.findall(inner)
        href = _HREF.search(cells[1]).group(1)
        import html as htmllib

        text = [htmllib.unescape(re.sub(r"<[^>]+>", "", c)) for c in cells]
        out.append((href.rsplit("/", 1)[-1].split(".", 1)[0], text))
    return out


def _latest_pages(con, league):
    return con.execute(f"""
        SELECT page_id, fetched_at, html FROM stat_pages WHERE league = '{league}'
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1""").fetchall()


def _expected_scores(folder, league, stat):
    con = _connection(folder)
    table = "players_standard_batting" if league == "mlb" else "totals"
    winners = {}
    for page_id, fetched_at, html in _latest_pages(con, league):
        header = re.findall(r"<th(?:\s[^>]*)?>(.*?)</th>", html[html.index(f'<table id="{table}"'):].split("</thead>")[0])
        for pos, (pid, cells) in enumerate(_regex_rows(html, table), start=1):
            key = (fetched_at, pos, page_id)
            if pid not in winners or key > winners[pid][0]:
                winners[pid] = (key, dict(zip(header, cells)), cells)

    def num(t):
        t = t.strip()
        return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None

    actual = {}
    for pid, (_, named, cells) in winners.items():
        if league == "mlb":
            actual[pid] = num(named.get("RBI", ""))
        else:
            g, v = num(cells[5]), num(cells[29])
            actual[pid] = v / g if g and v is not None else None
    lines = con.execute(f"""SELECT run_id, player_id, predicted FROM forecast_runs
        WHERE league = '{league}' AND stat = '{stat}' AND predicted IS NOT NULL""").fetchall()
    acc = defaultdict(lambda: [0, 0, 0])
    for run, pid, pred in lines:
        a = actual.get(pid)
        acc[run][0] += 1
        if a is not None:
            acc[run][1] += 1
            err = abs(pred - a) / a if a > 0 else 1.0
            acc[run][2] += err > 0.1
    return [(run, n, m, x, (x / m if m else None), x / (n + 1)) for run, (n, m, x) in acc.items()]


@pytest.mark.parametrize("league,stat,job", [("mlb", "rbi", scoring.mlb_forecast_score),
                                             ("nba", "pts", scoring.nba_forecast_score)])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_scores(spark, folder, league, stat, job):
    d = data_dir(folder)
    assert bag(job(spark, d).collect()) == bag(_expected_scores(d, league, stat))


# ----------------------------------------------------------------------------- curves

def _gd(rows, degree, step, max_iter, tol=0.001):
    """Gradient descent on explicit training rows (age, y), intercept last."""
    Z = np.array([[a] + [a**j / 10.0**j for j in range(2, degree + 1)] + [1.0] for a, _ in rows])
    y = np.array([v for _, v in rows])
    w = np.zeros(degree + 1)
    w[-1] = 1.0
    for t in range(1, max_iter + 1):
        new = w - (step / np.sqrt(t)) * (Z.T @ (Z @ w - y)) / len(rows)
        done = t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_mlb_curve_forecast(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    panel_sql = "WITH" + baseball_sql._PANEL.split(",\ncentres AS")[0] + "\nSELECT player_id, year_id, age, rbi, h FROM panel"
    panel = con.execute(panel_sql).df()
    start = [(r[0], tuple(r[1:])) for r in con.execute(
        "SELECT cluster, rbi, h FROM start_centres WHERE league = 'mlb' ORDER BY cluster").fetchall()]
    panel["cluster"], _ = brute_lloyd(panel[["rbi", "h"]].to_numpy(dtype=float), start, 5000)
    con.register("clustered", panel)
    training = con.execute("""
        WITH cur AS (SELECT player_id, age, cluster FROM clustered WHERE year_id = 2014)
        SELECT c.player_id, c.age AS cur_age, o.age, o.rbi, o.h
        FROM cur c
        JOIN clustered p ON p.cluster = c.cluster
         AND (p.age = c.age OR ((c.age < 24 OR c.age > 32) AND abs(p.age - c.age) <= 1))
        JOIN clustered o ON o.player_id = p.player_id""").fetchall()
    groups = defaultdict(list)
    for pid, cur_age, age, rbi, h in training:
        groups[pid].append((cur_age, age, rbi, h))
    got = {r.player_id: r for r in baseball.mlb_curve_forecast(spark, d).collect()}
    assert set(got) == set(groups)
    for pid in list(groups)[:40]:
        rows = groups[pid]
        target = float(max(r[0] for r in rows) + 1)
        for k, stat in ((2, "rbi"), (3, "h")):
            w = _gd([(r[1], r[k]) for r in rows], 2, 0.005, 3000)
            want = w[0] * target + w[1] * target**2 / 100 + w[2]
            assert got[pid].age == target
            assert getattr(got[pid], stat) == pytest.approx(want, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_peer_curve_fit(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    pairs = con.execute(baseball_sql.EXPLODE_PEER_LIST_SQL).fetchall()
    hist = defaultdict(list)
    for pid, age, hr in con.execute("WITH" + baseball_sql._BIRTH_YEARS + "\nSELECT player_id, age, hr FROM enriched WHERE hr IS NOT NULL").fetchall():
        hist[pid].append((age, float(hr)))
    rows = defaultdict(list)
    for player, peer in pairs:
        rows[player].extend(hist.get(peer, []))
    got = {r.player: r for r in baseball.peer_curve_fit(spark, d).collect()}
    assert set(got) == {p for p, r in rows.items() if r}
    for player in sorted(got)[:40]:
        w = _gd(rows[player], 3, 0.001, 500)
        r = got[player]
        assert (r.w1, r.w2, r.w3, r.intercept) == pytest.approx(tuple(w), rel=1e-8, abs=1e-9)


def _winners(con, league):
    """Per player id: (name, cells by header, cells) of its winning row on the latest fetches."""
    table = "players_standard_batting" if league == "mlb" else "totals"
    winners = {}
    for page_id, fetched_at, html in _latest_pages(con, league):
        header = re.findall(r"<th(?:\s[^>]*)?>(.*?)</th>", html[html.index(f'<table id="{table}"'):].split("</thead>")[0])
        for pos, (pid, cells) in enumerate(_regex_rows(html, table), start=1):
            key = (fetched_at, pos, page_id)
            if pid not in winners or key > winners[pid][0]:
                winners[pid] = (key, cells[1], dict(zip(header, cells)), cells)
    return {pid: v[1:] for pid, v in winners.items()}


def _num(t):
    t = (t or "").strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def _actuals(con):
    out = {}
    for pid, (name, named, _) in _winners(con, "mlb").items():
        for stat, col in (("rbi", "RBI"), ("h", "H")):
            out[("mlb", pid, stat)] = (name, _num(named.get(col)))
    for pid, (name, _, cells) in _winners(con, "nba").items():
        g = _num(cells[5])
        for stat, i in (("pts", 29), ("ast", 24), ("reb", 23)):
            v = _num(cells[i])
            out[("nba", pid, stat)] = (name, v / g if g and v is not None else None)
    return out


def _line_errors(folder):
    con = _connection(folder)
    act = _actuals(con)
    rows = []
    for line_no, run_id, league, pid, stat, pred in con.execute(
            "SELECT line_no, run_id, league, player_id, stat, predicted FROM forecast_runs WHERE predicted IS NOT NULL").fetchall():
        name, a = act.get((league, pid, stat), (None, None))
        if a is None:
            continue
        rows.append((line_no, run_id, pid, stat, name, pred, a, abs(pred - a) / a if a > 0 else 1.0))
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_relative_error_and_misses(spark, folder):
    d = data_dir(folder)
    rows = _line_errors(d)
    want = [(ln, run, pid, stat, pred, a, err) for ln, run, pid, stat, _, pred, a, err in rows]
    assert bag(scoring.relative_error(spark, d).collect()) == bag(want)
    misses = [(ln, run, stat, name, pid, a, pred, err) for ln, run, pid, stat, name, pred, a, err in rows if err > 0.1]
    assert bag(scoring.forecast_misses(spark, d).collect()) == bag(misses)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_join_actuals(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    win = _winners(con, "mlb")
    want = []
    for line_no, run_id, pid, pred in con.execute(
            "SELECT line_no, run_id, player_id, predicted FROM forecast_runs WHERE league = 'mlb' AND stat = 'rbi'").fetchall():
        if pid in win:
            name, named, _ = win[pid]
            want.append((line_no, run_id, pid, name, pred, _num(named.get("RBI"))))
    assert bag(scoring.join_actuals(spark, d).collect()) == bag(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_missing_actuals(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    on_pages = {"mlb": set(), "nba": set()}
    for league, table in (("mlb", "players_standard_batting"), ("nba", "totals")):
        for _, _, html in _latest_pages(con, league):
            on_pages[league] |= {pid for pid, _ in _regex_rows(html, table)}
    counts = Counter()
    for run_id, league, pid in con.execute("SELECT run_id, league, player_id FROM forecast_runs").fetchall():
        if pid not in on_pages[league]:
            counts[(run_id, pid)] += 1
    want = [(run, pid, n) for (run, pid), n in counts.items()]
    assert bag(scoring.missing_actuals(spark, d).collect()) == bag(want)


@pytest.mark.parametrize("league,stat,job", [("nba", "pts", scoring.nba_accuracy_sweep),
                                             ("mlb", "rbi", scoring.mlb_accuracy_sweep)])
def test_accuracy_sweep(spark, league, stat, job):
    d = data_dir("sf0.01")
    errs = [(run, err) for _, run, _, s, _, _, _, err in _line_errors(d) if s == stat and run.startswith(league)]
    runs = {run for run, _ in errs}
    want = []
    for run in runs:
        e = [x for r, x in errs if r == run]
        for i in range(41):
            m = i * 0.05
            miss = sum(1 for x in e if x > m)
            want.append((run, m, len(e), miss, (len(e) - miss) / len(e)))
    assert bag(job(spark, d).collect()) == bag(want)


def test_page_links(spark):
    d = data_dir("sf0.01")
    con = _connection(d)
    want = Counter()
    for page_id, html in con.execute("SELECT page_id, html FROM stat_pages").fetchall():
        html = re.sub(r"<!--.*?-->", "", html, flags=re.S)
        for href in re.findall(r'<a [^>]*href="(/players/[^"]*)"', html):
            want[(page_id, href)] += 1
    rows = [(p, h, n, h.rsplit("/", 1)[-1].split(".", 1)[0]) for (p, h), n in want.items()]
    assert bag(scoring.id_from_link_job(spark, d).collect()) == bag(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_scraped_tables(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    layout = [3, 2, 4, 5, 7, 10, 11, 13, 20, 23, 24, 25, 26, 27, 29]

    def fill(v):
        return "0" if v is None or v.strip() == "" else v

    nba = []
    for page_id, _, html in _latest_pages(con, "nba"):
        season = con.execute(f"SELECT season FROM stat_pages WHERE page_id = {page_id}").fetchone()[0]
        for pos, (pid, cells) in enumerate(_regex_rows(html, "totals"), start=1):
            nba.append((page_id, pos, fill(pid), fill(cells[1]), season, *[fill(cells[i]) for i in layout]))
    assert bag(scoring.nba_totals_scrape(spark, d).collect()) == bag(nba)

    mlb = []
    for page_id, fetched_at, html in _latest_pages(con, "mlb"):
        header = re.findall(r"<th(?:\s[^>]*)?>(.*?)</th>", html[html.index('<table id="players_standard_batting"'):].split("</thead>")[0])
        for pos, (pid, cells) in enumerate(_regex_rows(html, "players_standard_batting"), start=1):
            named = dict(zip(header, cells))
            ints = [None if _num(named.get(c)) is None else int(_num(named.get(c))) for c in ("Age", "G", "AB", "H", "HR", "RBI")]
            mlb.append((page_id, pos, pid, cells[1], *ints, tuple(sorted(named.items()))))
    got = [(r.page_id, r.row_pos, r.player_id, r.name, r.age, r.g, r.ab, r.h, r.hr, r.rbi, tuple(sorted(r.cells.items())))
           for r in scoring.mlb_actuals_scrape(spark, d).collect()]
    assert bag(got) == bag(mlb)


def _own_groups(folder):
    con = _connection(folder)
    panel_sql = "WITH" + baseball_sql._PANEL.split(",\ncentres AS")[0] + "\nSELECT player_id, year_id, age, rbi, h FROM panel"
    groups = defaultdict(list)
    current = {}
    for pid, year, age, rbi, h in con.execute(panel_sql).fetchall():
        groups[(pid, "rbi")].append((age, rbi))
        groups[(pid, "h")].append((age, h))
        if year == 2014:
            current[pid] = age
    return groups, current


def _lstsq(rows):
    ages = {a for a, _ in rows}
    if len(ages) < 3:
        return None
    X = np.array([[1.0, a, a * a / 100] for a, _ in rows])
    return np.linalg.lstsq(X, np.array([y for _, y in rows]), rcond=None)[0]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_own_season_curves(spark, folder):
    d = data_dir(folder)
    groups, current = _own_groups(d)
    gd = {(r.player_id, r.stat): r for r in baseball.grouped_regression(spark, d).collect()}
    ols = {(r.player_id, r.stat): r for r in baseball.grouped_ols(spark, d).collect()}
    assert set(gd) == set(groups) == set(ols)
    for key in sorted(groups)[:60]:
        rows = groups[key]
        w = _gd(rows, 2, 0.005, 3000)
        assert gd[key].n == len(rows)
        # Odd ages (the odd tables hold negative and very old ones) make the descent diverge;
        # a diverging recurrence has no float-exact value to compare.
        if np.all(np.isfinite(w)) and np.max(np.abs(w)) < 1e6:
            assert (gd[key].w1, gd[key].w2, gd[key].intercept) == pytest.approx(tuple(w), rel=1e-8, abs=1e-9)
        beta = _lstsq(rows)
        r = ols[key]
        assert r.n == len(rows) and r.n_ages == len({a for a, _ in rows})
        if beta is None:
            assert r.intercept is None
        else:
            assert (r.intercept, r.w1, r.w2) == pytest.approx(tuple(beta), rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_predict_mse_and_roundtrip(spark, folder):
    d = data_dir(folder)
    groups, current = _own_groups(d)
    pred = {(r.player_id, r.stat): r for r in baseball.regression_predict(spark, d).collect()}
    mse = {(r.player_id, r.stat): r for r in baseball.training_mse(spark, d).collect()}
    fitted = {k: _lstsq(v) for k, v in groups.items()}
    fitted = {k: b for k, b in fitted.items() if b is not None}
    assert set(mse) == set(fitted)
    assert set(pred) == {k for k in fitted if k[0] in current}
    for key, b in list(fitted.items())[:80]:
        resid = [(y - b[0] - b[1] * a - b[2] * a * a / 100) ** 2 for a, y in groups[key]]
        assert mse[key].mse == pytest.approx(sum(resid) / len(resid), rel=1e-6, abs=1e-9)
        if key in pred:
            age = current[key[0]] + 1.0
            assert pred[key].age == age
            assert pred[key].value == pytest.approx(b[0] + b[1] * age + b[2] * age * age / 100, rel=1e-6, abs=1e-6)
    back = baseball.model_roundtrip(spark, d).collect()
    assert bag(back) == bag(baseball.grouped_ols(spark, d).collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_basketball_centres(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    panel_sql = "WITH" + basketball_sql._PANEL.split(",\ncentres AS")[0] + "\nSELECT pts, ast, reb FROM panel"
    X = np.array(con.execute(panel_sql).fetchall(), dtype=float)
    start = [(r[0], tuple(r[1:])) for r in con.execute(
        "SELECT cluster, pts, ast, reb FROM start_centres WHERE league = 'nba' ORDER BY cluster").fetchall()]
    _, C = brute_lloyd(X, start, 10000)
    got = {r.cluster: (r.pts, r.ast, r.reb) for r in basketball.cluster_centers(spark, d).collect()}
    # Centres without a coordinate are left out.
    want = {cid: tuple(c) for (cid, own), c in zip(start, C.tolist(), strict=True) if None not in own}
    assert set(got) == set(want)
    for cid, centre in got.items():
        assert centre == pytest.approx(want[cid], rel=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_nba_curve_forecast(spark, folder):
    d = data_dir(folder)
    con = _connection(d)
    panel_sql = "WITH" + basketball_sql._PANEL.split(",\ncentres AS")[0] + "\nSELECT player_id, season, age, pts, ast, reb FROM panel"
    panel = con.execute(panel_sql).df()
    start = [(r[0], tuple(r[1:])) for r in con.execute(
        "SELECT cluster, pts, ast, reb FROM start_centres WHERE league = 'nba' ORDER BY cluster").fetchall()]
    panel["cluster"], _ = brute_lloyd(panel[["pts", "ast", "reb"]].to_numpy(dtype=float), start, 10000)
    con.register("clustered", panel)
    training = con.execute("""
        WITH cur AS (SELECT player_id, age, cluster FROM clustered WHERE season = 2015)
        SELECT c.player_id, c.age AS cur_age, o.age, o.pts, o.ast, o.reb
        FROM cur c
        JOIN clustered p ON p.cluster = c.cluster
         AND (p.age = c.age OR ((c.age < 24 OR c.age > 32) AND abs(p.age - c.age) <= 1))
        JOIN clustered o ON o.player_id = p.player_id""").fetchall()
    groups = defaultdict(list)
    for row in training:
        groups[row[0]].append(row[1:])
    got = {r.player_id: r for r in basketball.nba_curve_forecast(spark, d).collect()}
    assert set(got) == set(groups)
    for pid, rows in groups.items():
        target = float(max(r[0] for r in rows) + 1)
        assert got[pid].age == target
        for k, stat in ((2, "pts"), (3, "ast"), (4, "reb")):
            w = _gd([(r[1], r[k]) for r in rows], 2, 0.005, 3000)
            want = w[0] * target + w[1] * target**2 / 100 + w[2]
            assert getattr(got[pid], stat) == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_forecast_accuracy_by_cluster(spark):
    d = data_dir("sf0.01")
    con = _connection(d)
    clusters = defaultdict(set)
    for pid, _, cluster in con.execute(baseball_sql.CURRENT_SNAPSHOT_SQL).fetchall():
        clusters[pid].add(cluster)
    scored = {ln: err for ln, _, _, stat, _, _, _, err in _line_errors(d) if stat == "rbi"}
    acc = defaultdict(lambda: [0, 0, 0])
    for ln, run, pid in con.execute(
            "SELECT line_no, run_id, player_id FROM forecast_runs WHERE league = 'mlb' AND stat = 'rbi' AND predicted IS NOT NULL").fetchall():
        for c in clusters.get(pid, ()):
            a = acc[(run, c)]
            a[0] += 1
            if ln in scored:
                a[1] += 1
                a[2] += scored[ln] > 0.1
    want = [(run, c, n, m, x, (x / m if m else None), x / (n + 1)) for (run, c), (n, m, x) in acc.items()]
    assert bag(scoring.forecast_accuracy_by_cluster(spark, d).collect()) == bag(want)


def test_curve_forecast_least_squares(spark):
    from cohortcast.operators import clustering
    from cohortcast.plans.flow import curve_forecast
    from cohortcast.session import output_dir
    from cohortcast.spec import MLB

    d = data_dir("sf0.01")
    p = baseball.panel(spark, d)
    result = clustering.lloyd_kmeans(p, baseball.STATS, baseball.start_centres(spark, d), MLB.max_rounds)
    cl = clustering.assign_clusters(p, baseball.STATS, result.centres).select(*baseball.PANEL_COLUMNS)
    out = output_dir(spark, "test_curve_ols", d)
    got = {r.player_id: r for r in curve_forecast(cl, baseball.COLS, MLB, out, solver="ols").collect()}
    full = cl.collect()
    cur = [(r.player_id, r.age, r.cluster) for r in full if r.year_id == 2014]
    checked = 0
    for pid, age, k in cur[:25]:
        if sum(1 for c in cur if c[0] == pid) > 1:
            continue
        train = []
        for m in full:
            if m.cluster == k and (m.age == age or ((age < 24 or age > 32) and abs(m.age - age) <= 1)):
                train += [(o.age, o.rbi) for o in full if o.player_id == m.player_id]
        beta = _lstsq(train)
        if beta is None:
            continue
        t = age + 1.0
        assert got[pid].rbi == pytest.approx(beta[0] + beta[1] * t + beta[2] * t * t / 100, rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 10


def test_every_run_has_a_count_of_missing_ids(spark):
    d = data_dir("sf0.001")
    scoring.missing_actuals(spark, d)
    counts = spark.read.parquet(f"{output_dir(spark, 'missing_actuals', d)}/counts")
    assert {r.run_id for r in counts.collect()} == {r.run_id for r in spark.read.parquet(f"{d}/forecast_runs.parquet").select("run_id").distinct().collect()}


@pytest.mark.parametrize("age", ["99999999999", "25.0"])
def test_an_age_that_is_no_int_is_set_aside(spark, age):
    rows = spark.read.parquet(data_dir("sf0.001") + "/hoop_totals.parquet")
    rows = rows.withColumn("age", F.when(F.col("season") == 2015, age).otherwise(F.col("age")))
    panel, rejects = basketball.panel_with_rejects(rows)
    assert panel.count() > 0 and panel.where("season = 2015").count() == 0
    assert rejects.where("season = 2015").count() == rows.where("season = 2015").count()
