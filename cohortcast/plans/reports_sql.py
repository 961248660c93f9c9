"""Reference SQL (DuckDB dialect) for the ordered reports over submitted forecasts."""

_ORDERED = """
WITH r AS (
    SELECT row_number() OVER (ORDER BY predicted DESC NULLS LAST, player_id, line_no) AS pos,
           line_no, player_id, predicted
    FROM forecast_runs WHERE run_id = 'nba-2016-mean' AND stat = 'pts'
)"""

SORT_REPORT_SQL = _ORDERED + "\nSELECT * FROM r"

PAGE_ROWS_SQL = _ORDERED + "\nSELECT * FROM r WHERE pos BETWEEN 101 AND 150"

LAST_REPORT_PAGE_SQL = _ORDERED + "\nSELECT * FROM r WHERE (pos - 1) // 50 = (SELECT (max(pos) - 1) // 50 FROM r)"

PAGE_GROUPS_SQL = """
WITH g AS (
    SELECT player_id, row_number() OVER (ORDER BY player_id) AS group_pos
    FROM (SELECT DISTINCT player_id FROM forecast_runs WHERE run_id = 'nba-2016-mean')
)
SELECT g.group_pos, f.player_id, f.line_no, f.stat, f.predicted
FROM forecast_runs f JOIN g USING (player_id)
WHERE f.run_id = 'nba-2016-mean' AND g.group_pos BETWEEN 11 AND 20"""
