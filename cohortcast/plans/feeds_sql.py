"""Reference SQL (DuckDB dialect) for the batting feed jobs and the CSV round trips."""

_BATTING = ["player_id", "year_id", "stint", "team_id", "lg_id", "g", "ab", "r", "h", "doubles", "triples",
            "hr", "rbi", "sb", "cs", "bb", "so", "ibb", "hbp", "sh", "sf", "gidp", "ingested_at"]
_PEOPLE = ["player_id", "line_no", "name_first", "name_last", "name_given", "birth_year", "birth_month",
           "birth_country", "bats", "throws", "debut", "weight", "height"]
_REST = [c for c in _BATTING if c not in ("player_id", "year_id", "stint", "ingested_at")]

BATTING_UPSERT_SQL = f"""
SELECT {', '.join(_BATTING)} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY player_id, year_id, stint
        ORDER BY ingested_at DESC NULLS LAST, {', '.join(c + ' DESC NULLS LAST' for c in _REST)}) AS rn
    FROM batting
) WHERE rn = 1"""

UNION_PERIODS_SQL = f"SELECT {', '.join(_BATTING)} FROM batting"

PEOPLE_AS_TEXT_SQL = "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _PEOPLE) + " FROM people"
