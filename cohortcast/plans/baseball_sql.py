"""Reference SQL (DuckDB dialect) for the baseball jobs, written in the direct form.

Each statement reads the input tables as views named after them.  Matching uses the band
predicate itself and forecasts average over the explicit edge list, so these statements check
the cohort and equi-join rewrites of the Spark jobs independently.
"""

_BIRTH_YEARS = """
birth AS (
    SELECT player_id, arg_max(birth_year, line_no) AS birth_year
    FROM people WHERE birth_year IS NOT NULL GROUP BY player_id
),
enriched AS (
    SELECT b.*, CAST(b.year_id - birth.birth_year AS INTEGER) AS age
    FROM batting b JOIN birth USING (player_id)
)"""

_PANEL = _BIRTH_YEARS + """,
panel AS (
    SELECT player_id, year_id, age, g, CAST(rbi AS DOUBLE) AS rbi, CAST(h AS DOUBLE) AS h
    FROM enriched
    WHERE year_id BETWEEN 1980 AND 2014 AND g > 121 AND rbi IS NOT NULL AND h IS NOT NULL
),
centres AS (SELECT cluster, rbi AS c_rbi, h AS c_h FROM start_centres WHERE league = 'mlb'),
clustered AS (
    SELECT p.*, (
        SELECT c.cluster FROM centres c
        ORDER BY (p.rbi - c.c_rbi) * (p.rbi - c.c_rbi) + (p.h - c.c_h) * (p.h - c.c_h), c.cluster
        LIMIT 1) AS cluster
    FROM panel p
)"""

_EDGES = _PANEL + """,
cur AS (SELECT player_id, age, cluster FROM clustered WHERE year_id = 2014),
edges AS (
    SELECT c.player_id AS current_player_id, c.age AS current_age,
           p.player_id AS peer_id, p.age AS peer_age, p.cluster AS peer_cluster
    FROM cur c JOIN clustered p
      ON p.cluster = c.cluster
     AND (p.age = c.age OR ((c.age < 24 OR c.age > 32) AND abs(p.age - c.age) <= 1))
),
next_age AS (
    SELECT e.current_player_id, e.current_age, e.peer_id, e.peer_age, o.year_id, o.cluster, o.rbi, o.h
    FROM edges e JOIN clustered o ON o.player_id = e.peer_id AND o.age = e.current_age + 1
)"""

MLB_AGE_ENRICH_SQL = "WITH" + _BIRTH_YEARS + "\nSELECT * FROM enriched"

PLAYER_BIRTH_YEARS_SQL = """
SELECT player_id, count(*) AS n_lines,
       arg_max(birth_year, line_no) FILTER (WHERE birth_year IS NOT NULL) AS birth_year
FROM people GROUP BY player_id
"""

PERIOD_RANGE_SQL = "SELECT * FROM batting WHERE year_id BETWEEN 1980 AND 2014"

MIN_EXPOSURE_SQL = "SELECT * FROM batting WHERE g > 121"

DROP_INCOMPLETE_SQL = """
SELECT * FROM batting
WHERE player_id IS NOT NULL AND year_id IS NOT NULL AND g IS NOT NULL AND rbi IS NOT NULL AND h IS NOT NULL
"""

PROJECT_RENAME_SQL = "WITH" + _PANEL + """
SELECT cluster AS Cluster, player_id AS PlayerId, age AS Age, year_id AS Season, g AS Games, rbi AS RBI, h AS H
FROM clustered"""

CURRENT_SNAPSHOT_SQL = "WITH" + _PANEL + "\nSELECT player_id, age, cluster FROM clustered WHERE year_id = 2014"

CLUSTER_VIEW_SQL = "WITH" + _PANEL + """
SELECT cluster, true AS is_center, 'center ' || CAST(cluster AS VARCHAR) AS label, c_rbi AS x, c_h AS y FROM centres
UNION ALL
SELECT cluster, false, player_id, rbi, h FROM clustered"""

CLUSTER_PROFILE_SQL = "WITH" + _PANEL + """
SELECT c.cluster, c.c_rbi AS center_rbi, c.c_h AS center_h,
       count(p.player_id) AS n_rows, count(DISTINCT p.player_id) AS n_players,
       avg(p.rbi) AS mean_rbi, avg(p.h) AS mean_h, min(p.age) AS min_age, max(p.age) AS max_age
FROM centres c LEFT JOIN clustered p USING (cluster)
GROUP BY c.cluster, c.c_rbi, c.c_h"""

ASSEMBLE_FEATURES_SQL = "WITH" + _PANEL + "\nSELECT player_id, year_id, age, [rbi, h] AS features FROM panel"

POLYNOMIAL_FEATURES_SQL = "WITH" + _BIRTH_YEARS + """
SELECT player_id, year_id, stint, age,
       [CAST(age AS DOUBLE), pow(age, 2) / 100.0, pow(age, 3) / 1000.0] AS features
FROM enriched"""

MATCH_PEERS_SQL = "WITH" + _EDGES + "\nSELECT * FROM edges"

PEER_HISTORY_SQL = "WITH" + _EDGES + """
SELECT e.current_player_id, e.current_age, e.peer_id, e.peer_age, o.age, o.year_id, o.cluster, o.rbi, o.h
FROM edges e JOIN clustered o ON o.player_id = e.peer_id"""

QUADRATIC_AGE_FEATURES_SQL = "WITH" + _EDGES + """
SELECT e.current_player_id, e.peer_id, o.age, o.rbi, o.h,
       [CAST(o.age AS DOUBLE), pow(o.age, 2) / 100.0] AS features
FROM edges e JOIN clustered o ON o.player_id = e.peer_id"""

PEER_NEXT_AGE_SQL = "WITH" + _EDGES + "\nSELECT * FROM next_age"

PEER_MEAN_FORECAST_SQL = "WITH" + _EDGES + """
SELECT current_player_id AS player_id, avg(rbi) AS rbi, avg(h) AS h, count(*) AS n_obs
FROM next_age GROUP BY current_player_id"""

COHORT_FORECAST_SQL = "WITH" + _EDGES + """,
cohort AS (SELECT cluster, age, count(*) AS n_current, min(player_id) AS rep FROM cur GROUP BY cluster, age),
rep_edges AS (
    SELECT k.cluster, k.age, k.n_current, p.player_id AS peer_id
    FROM cohort k JOIN clustered p
      ON p.cluster = k.cluster
     AND (p.age = k.age OR ((k.age < 24 OR k.age > 32) AND abs(p.age - k.age) <= 1))
)
SELECT r.cluster, r.age, any_value(r.n_current) AS n_current, count(*) AS n_obs, avg(o.rbi) AS rbi, avg(o.h) AS h
FROM rep_edges r JOIN clustered o ON o.player_id = r.peer_id AND o.age = r.age + 1
GROUP BY r.cluster, r.age"""

MATCH_COUNTS_SQL = "WITH" + _EDGES + """,
e AS (SELECT current_player_id AS player_id, count(*) AS n_edges, count(DISTINCT peer_id) AS n_peers
      FROM edges GROUP BY current_player_id),
o AS (SELECT current_player_id AS player_id, count(*) AS n_outcomes FROM next_age GROUP BY current_player_id)
SELECT e.player_id, e.n_edges, e.n_peers, coalesce(o.n_outcomes, 0) AS n_outcomes
FROM e LEFT JOIN o USING (player_id)"""

DISTINCT_PEERS_SQL = "WITH" + _EDGES + "\nSELECT DISTINCT current_player_id, peer_id FROM edges"

PEER_TRAJECTORIES_SQL = "WITH" + _EDGES + """,
pairs AS (SELECT DISTINCT current_player_id, peer_id FROM edges)
SELECT p.current_player_id, p.peer_id, CAST(o.age AS DOUBLE) AS x, o.rbi AS y
FROM pairs p JOIN clustered o ON o.player_id = p.peer_id"""

TRAJECTORY_WITH_FORECAST_SQL = "WITH" + _EDGES + """,
fc AS (SELECT current_player_id AS player_id, avg(rbi) AS rbi FROM next_age GROUP BY current_player_id),
pt AS (SELECT f.player_id, c.age + 1 AS age, f.rbi AS value
       FROM fc f JOIN (SELECT player_id, max(age) AS age FROM cur GROUP BY player_id) c USING (player_id)),
career AS (
    SELECT o.player_id, o.age, o.rbi AS value,
           row_number() OVER (PARTITION BY o.player_id, o.age ORDER BY o.year_id, o.rbi) AS rn
    FROM clustered o WHERE o.player_id IN (SELECT player_id FROM pt)
)
SELECT c.player_id, CAST(c.age AS DOUBLE) AS x,
       CASE WHEN c.age = p.age AND c.rn = 1 THEN p.value ELSE c.value END AS y,
       (c.age = p.age AND c.rn = 1) AS is_forecast
FROM career c JOIN pt p USING (player_id)
UNION ALL
SELECT p.player_id, CAST(p.age AS DOUBLE), p.value, true
FROM pt p WHERE NOT EXISTS (SELECT 1 FROM career c WHERE c.player_id = p.player_id AND c.age = p.age)"""

ATTACH_FORECAST_SQL = "WITH" + _PANEL + """,
first_line AS (
    SELECT player_id, arg_min(predicted, line_no) AS predicted, count(*) AS n
    FROM forecast_runs WHERE run_id = 'mlb-2015-mean' AND stat = 'rbi' GROUP BY player_id
)
SELECT c.player_id, c.age, c.cluster, f.predicted
FROM clustered c JOIN first_line f USING (player_id)
WHERE c.year_id = 2014"""

EXPLODE_PEER_LIST_SQL = """
SELECT player, peer FROM (
    SELECT player, unnest(string_split(similar_players, ';')) AS peer FROM peer_lists
) WHERE peer <> '' AND peer <> player"""

LISTED_PEER_HISTORY_SQL = "WITH" + _BIRTH_YEARS + """,
pairs AS (""" + EXPLODE_PEER_LIST_SQL + """)
SELECT p.player, p.peer, e.year_id, e.stint, e.age, e.g, e.hr
FROM pairs p JOIN enriched e ON e.player_id = p.peer"""

TEXT_SEARCH_SQL = """
SELECT * FROM people
WHERE lower(player_id) LIKE '%ros%'
   OR lower(trim(coalesce(name_first, '')) || ' ' || trim(coalesce(name_last, ''))) LIKE '%ros%'"""

MLB_MODELS_VIEW_SQL = "WITH" + _PANEL + """,
first_line AS (
    SELECT player_id, stat, arg_min(predicted, line_no) AS predicted
    FROM forecast_runs WHERE run_id = 'mlb-2015-mean' GROUP BY player_id, stat
),
wide AS (
    SELECT player_id, max(CASE WHEN stat = 'rbi' THEN predicted END) AS p_rbi,
           max(CASE WHEN stat = 'h' THEN predicted END) AS p_h
    FROM first_line GROUP BY player_id
),
cur AS (
    SELECT c.*, w.p_rbi, w.p_h FROM clustered c JOIN wide w USING (player_id)
    WHERE c.year_id = 2014 AND w.p_rbi IS NOT NULL AND w.p_h IS NOT NULL
)
SELECT player_id, cluster, 'Actual' AS type, age, rbi, h FROM cur
UNION ALL
SELECT player_id, cluster, 'Predicted', age + 1, p_rbi, p_h FROM cur"""
