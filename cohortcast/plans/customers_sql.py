"""Reference SQL (DuckDB dialect) for the customer stand-in panel, in the direct edge form."""

CUSTOMER_PANEL_SQL = """
SELECT o.o_custkey AS entity_id, any_value(c.c_name) AS name, CAST(year(o.o_orderdate) AS INTEGER) AS period,
       CAST(year(o.o_orderdate) - (1964 + o.o_custkey % 16) AS INTEGER) AS age,
       count(*) AS exposure, sum(l.l_quantity) AS qty,
       sum(round(l.l_discount * 100)) AS disc, sum(round(l.l_tax * 100)) AS tax
FROM orders o
JOIN lineitem l ON o.o_orderkey = l.l_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey
WHERE o.o_custkey IS NOT NULL AND o.o_orderdate IS NOT NULL
GROUP BY o.o_custkey, year(o.o_orderdate)"""

_FORECAST_CTES = """
WITH cp AS (""" + CUSTOMER_PANEL_SQL + """),
panel AS (
    SELECT entity_id, period, age, qty / exposure AS qty, disc / exposure AS disc, tax / exposure AS tax
    FROM cp
    WHERE period BETWEEN 1995 AND 1999 AND exposure > 3
      AND qty IS NOT NULL AND disc IS NOT NULL AND tax IS NOT NULL AND qty > 15 * exposure
),
clustered AS (SELECT *, CAST(floor(qty / 5) * 100 + floor(disc / 2) AS INTEGER) AS cluster FROM panel),
cur AS (SELECT entity_id, age, cluster FROM clustered WHERE period = 1999),
pairs AS (
    SELECT c.entity_id, o.qty, o.disc, o.tax
    FROM cur c
    JOIN clustered p ON p.cluster = c.cluster
     AND (p.age = c.age OR ((c.age < 24 OR c.age > 32) AND abs(p.age - c.age) <= 1))
    JOIN clustered o ON o.entity_id = p.entity_id AND o.age = c.age + 1
),
forecast AS (
    SELECT entity_id, avg(qty) AS qty, avg(disc) AS disc, avg(tax) AS tax, count(*) AS n_obs
    FROM pairs GROUP BY entity_id
)"""

CUSTOMER_PEER_FORECAST_SQL = _FORECAST_CTES + "\nSELECT * FROM forecast"

CUSTOMER_HOLDOUT_SCORE_SQL = _FORECAST_CTES + """,
actual AS (SELECT entity_id, qty / exposure AS actual FROM cp WHERE period = 2000 AND qty IS NOT NULL),
scored AS (
    SELECT f.entity_id, a.actual,
           CASE WHEN a.actual > 0 THEN abs(f.qty - a.actual) / a.actual ELSE 1.0 END AS error
    FROM forecast f LEFT JOIN actual a USING (entity_id)
),
margins AS (SELECT CAST(i AS DOUBLE) * CAST(0.05 AS DOUBLE) AS margin FROM range(0, 41) t(i))
SELECT m.margin, count(*) AS n_forecasts, count(s.actual) AS n_matched,
       count(*) FILTER (WHERE s.actual IS NOT NULL AND s.error > m.margin) AS n_misses,
       (count(s.actual) - count(*) FILTER (WHERE s.actual IS NOT NULL AND s.error > m.margin))
           / nullif(count(s.actual), 0)::DOUBLE AS accuracy
FROM margins m, scored s
GROUP BY m.margin"""
