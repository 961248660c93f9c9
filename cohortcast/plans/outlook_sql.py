"""Reference SQL (DuckDB dialect) for the outlook jobs, written over explicit pairs.

The ranges and the outlook are stated for clusters taken from the start centres as they are.
"""

from cohortcast.plans.baseball_sql import _BIRTH_YEARS, _EDGES

FORECAST_RANGES_SQL = "WITH" + _EDGES + """,
outcomes AS (
    SELECT current_player_id, s.stat, CAST(CASE s.stat WHEN 'rbi' THEN rbi ELSE h END AS INTEGER) AS v
    FROM next_age, (VALUES ('rbi'), ('h')) s(stat)
)
SELECT current_player_id AS player_id, stat, quantile_disc(v, 0.1) AS low, quantile_disc(v, 0.5) AS median,
       quantile_disc(v, 0.9) AS high, count(*) AS n_obs
FROM outcomes GROUP BY current_player_id, stat"""

CAREER_OUTLOOK_SQL = "WITH" + _EDGES + """,
ahead AS (SELECT DISTINCT player_id, age, a AS years_ahead, age + a AS then_age FROM cur, range(1, 11) r(a)),
peers AS (SELECT DISTINCT current_player_id, peer_id FROM edges),
born AS (SELECT player_id, min(year_id - age) AS born FROM clustered GROUP BY player_id),
pairs AS (
    SELECT a.player_id, a.years_ahead, avg(o.rbi) AS rbi, avg(o.h) AS h, count(*) AS n_obs, count(DISTINCT e.peer_id) AS n_active
    FROM ahead a JOIN edges e ON e.current_player_id = a.player_id
    JOIN clustered o ON o.player_id = e.peer_id AND o.age = a.then_age
    GROUP BY a.player_id, a.years_ahead
),
reached AS (
    SELECT a.player_id, a.years_ahead, count_if(b.born + a.then_age <= 2014) AS n_peers
    FROM ahead a JOIN peers p ON p.current_player_id = a.player_id JOIN born b ON b.player_id = p.peer_id
    GROUP BY a.player_id, a.years_ahead
)
SELECT a.player_id, a.years_ahead, a.then_age AS age, rbi, h, coalesce(n_obs, 0) AS n_obs, n_peers, coalesce(n_active, 0) AS n_active,
       CASE WHEN n_peers > 0 THEN coalesce(n_active, 0) / n_peers END AS active_share
FROM ahead a JOIN reached USING (player_id, years_ahead) LEFT JOIN pairs USING (player_id, years_ahead)"""

SIMILAR_PLAYER_LISTS_SQL = "WITH" + _BIRTH_YEARS + """,
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY player_id, year_id, stint
            ORDER BY ingested_at DESC, team_id DESC, lg_id DESC NULLS LAST, g DESC NULLS LAST, ab DESC NULLS LAST, r DESC NULLS LAST,
                     h DESC NULLS LAST, doubles DESC NULLS LAST, triples DESC NULLS LAST, hr DESC NULLS LAST, rbi DESC NULLS LAST) AS nth
        FROM enriched) WHERE nth = 1
),
seasons AS (
    SELECT player_id, age, coalesce(sum(rbi), 0) AS rbi, coalesce(sum(h), 0) AS h, max(year_id = 2014) AS is_current
    FROM latest GROUP BY player_id, age
),
careers AS (
    SELECT player_id, age, is_current, sum(rbi) OVER w AS rbi, sum(h) OVER w AS h
    FROM seasons WINDOW w AS (PARTITION BY player_id ORDER BY age)
),
near AS (
    SELECT c.player_id, o.player_id AS other, row_number() OVER (
        PARTITION BY c.player_id ORDER BY (c.rbi - o.rbi) ** 2 + (c.h - o.h) ** 2, o.player_id) AS nth
    FROM careers c JOIN careers o ON o.age = c.age AND o.player_id <> c.player_id WHERE c.is_current
)
SELECT player_id AS player, string_agg(other, ';' ORDER BY nth) AS similar_players FROM near WHERE nth <= 10 GROUP BY player_id"""
