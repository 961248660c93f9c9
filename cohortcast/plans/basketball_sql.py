"""Reference SQL (DuckDB dialect) for the basketball jobs over the scraped text table."""

# A text field read as a number: trimmed, then a plain decimal number, else null.
_PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{_PLAIN}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _int(c: str) -> str:
    return f"(CASE WHEN {_num(c)} = floor({_num(c)}) THEN CAST({_num(c)} AS INTEGER) END)"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


_TEXT = ["age", "position", "team", "games", "mp", "fg_pct", "fg3m", "fg3_pct", "ft_pct",
         "reb", "ast", "stl", "blk", "tov", "pts"]
_STATS = ["pts", "ast", "reb"]

_PANEL = f"""
panel AS (
    SELECT player_id, name, season, CAST({_num('age')} AS INTEGER) AS age,
           CAST({_num('games')} AS INTEGER) AS games,
           {_num('pts')} / {_num('games')} AS pts, {_num('ast')} / {_num('games')} AS ast,
           {_num('reb')} / {_num('games')} AS reb
    FROM hoop_totals
    WHERE season BETWEEN 1980 AND 2015
      AND {' AND '.join(_num(c) + ' IS NOT NULL' for c in ('age', 'games', 'mp', 'pts', 'ast', 'reb'))}
      AND {_num('games')} > 61 AND {_num('mp')} > 15 * {_num('games')}
),
centres AS (SELECT cluster, pts AS c_pts, ast AS c_ast, reb AS c_reb FROM start_centres WHERE league = 'nba'),
clustered AS (
    SELECT p.*, (
        SELECT c.cluster FROM centres c
        ORDER BY (p.pts - c.c_pts) * (p.pts - c.c_pts) + (p.ast - c.c_ast) * (p.ast - c.c_ast)
                 + (p.reb - c.c_reb) * (p.reb - c.c_reb), c.cluster
        LIMIT 1) AS cluster
    FROM panel p
)"""

ASSIGN_CLUSTERS_SQL = "WITH" + _PANEL + "\nSELECT player_id, season, pts, ast, reb, cluster FROM clustered"

FILL_BLANKS_SQL = (
    "SELECT "
    + ", ".join(
        [f"CASE WHEN {_blank(c)} THEN '0' ELSE {c} END AS {c}" for c in ("player_id", "name")]
        + ["season"]
        + [f"CASE WHEN {_blank(c)} THEN '0' ELSE {c} END AS {c}" for c in _TEXT]
    )
    + " FROM hoop_totals"
)

_INTS = ["age", "games", "mp", "fg3m", "reb", "ast", "stl", "blk", "tov", "pts"]
_DOUBLES = ["fg_pct", "fg3_pct", "ft_pct"]

CAST_COLUMNS_SQL = (
    "SELECT player_id, name, season, "
    + ", ".join(
        (f"{_int(c)} AS {c}" if c in _INTS else f"{_num(c)} AS {c}") if c in _INTS + _DOUBLES else c
        for c in _TEXT
    )
    + ", CAST("
    + " + ".join(
        f"(CASE WHEN NOT {_blank(c)} AND {(_int(c) if c in _INTS else _num(c))} IS NULL THEN 1 ELSE 0 END)"
        for c in _INTS + _DOUBLES
    )
    + " AS INTEGER) AS bad_fields FROM hoop_totals"
)

MIN_USAGE_SQL = f"SELECT * FROM hoop_totals WHERE {_num('mp')} > 15 * {_num('games')}"

PER_EXPOSURE_RATES_SQL = (
    f"SELECT player_id, season, {_int('games')} AS games, "
    + ", ".join(f"CASE WHEN {_num('games')} <> 0 THEN {_num(s)} / {_num('games')} END AS {s}" for s in _STATS)
    + f", {_num('fg_pct')} AS fg_pct FROM hoop_totals"
)

RATES_OR_ZERO_SQL = (
    f"SELECT player_id, season, coalesce({_num('mp')}, 0.0) AS mp, "
    + ", ".join(
        f"coalesce(CASE WHEN {_num('games')} <> 0 THEN {_num(s)} / {_num('games')} END, 0.0) AS {s}"
        for s in ["fg3m", "reb", "ast", "stl", "blk", "tov", "pts"]
    )
    + " FROM hoop_totals"
)

MODELS_VIEW_SQL = "WITH" + _PANEL + """,
first_line AS (
    SELECT player_id, stat, arg_min(predicted, line_no) AS predicted
    FROM forecast_runs WHERE run_id = 'nba-2016-mean' GROUP BY player_id, stat
),
wide AS (
    SELECT player_id,
           max(CASE WHEN stat = 'pts' THEN predicted END) AS p_pts,
           max(CASE WHEN stat = 'ast' THEN predicted END) AS p_ast,
           max(CASE WHEN stat = 'reb' THEN predicted END) AS p_reb
    FROM first_line GROUP BY player_id
),
cur AS (
    SELECT c.*, w.p_pts, w.p_ast, w.p_reb FROM clustered c JOIN wide w USING (player_id)
    WHERE c.season = 2015 AND w.p_pts IS NOT NULL AND w.p_ast IS NOT NULL AND w.p_reb IS NOT NULL
)
SELECT player_id, name, cluster, 'Actual' AS type, age, pts, ast, reb FROM cur
UNION ALL
SELECT player_id, name, cluster, 'Predicted', age + 1, p_pts, p_ast, p_reb FROM cur"""

# Stat code -> display label of the career pivot, in output order.
_LABELS = [("fg3m", "3-point Field Goals"), ("reb", "Rebounds"), ("ast", "Assists"), ("stl", "Steals"),
           ("blk", "Blocks"), ("tov", "Turnovers"), ("pts", "Points")]

DATASET_VIEW_SQL = f"""
WITH rows AS (
    SELECT *, {_int('age')} AS a FROM hoop_totals WHERE {_int('age')} BETWEEN 20 AND 36
),
names AS (
    SELECT player_id, trim(name) AS name FROM (
        SELECT player_id, name,
               row_number() OVER (PARTITION BY player_id ORDER BY season DESC, trim(name)) AS rn
        FROM hoop_totals) WHERE rn = 1
),
long AS (
    {' UNION ALL '.join(f"SELECT player_id, season, a, '{lab}' AS stat, {_num(code)} AS v FROM rows" for code, lab in _LABELS)}
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id, stat, a ORDER BY season DESC, v DESC NULLS LAST) AS rn
        FROM long) WHERE rn = 1
)
SELECT b.player_id, b.stat, n.name,
       {', '.join(f'max(CASE WHEN b.a = {a} THEN b.v END) AS age{a}' for a in range(20, 37))}
FROM best b JOIN names n USING (player_id)
GROUP BY b.player_id, b.stat, n.name"""

NBA_CLUSTER_VIEW_SQL = "WITH" + _PANEL + """
SELECT cluster, true AS is_center, 'center ' || CAST(cluster AS VARCHAR) AS label, c_reb AS x, c_pts AS y FROM centres
UNION ALL
SELECT cluster, false, name, reb, pts FROM clustered"""
