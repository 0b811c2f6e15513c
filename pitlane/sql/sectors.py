"""DuckDB statements for the sector queries."""

from pitlane.sql.laps import RACE_ROSTER_SQL, STANDARDIZED_LAPS_SQL, STANDARDIZED_RESULTS_SQL
from pitlane.sql.pace import FASTEST_RACE_LAP_SQL, with_reissues

BEST_SECTORS_SQL = f"""
SELECT * FROM (
  SELECT season, circuit, race_no, number, min(s1) AS best_s1, min(s2) AS best_s2, min(s3) AS best_s3
  FROM ({STANDARDIZED_LAPS_SQL}) GROUP BY ALL
) WHERE best_s1 > 0 AND best_s2 > 0 AND best_s3 > 0
"""

WITH_ACTUAL = f"""
SELECT b.*, r.driver_name, r.time_sec AS actual_best, b.best_s1 + b.best_s2 + b.best_s3 AS theory
FROM ({BEST_SECTORS_SQL}) b
JOIN ({STANDARDIZED_RESULTS_SQL}) r ON r.session = 'Race' AND r.season = b.season AND r.circuit = b.circuit
     AND r.race_no = b.race_no AND r.number = b.number
"""

ULTIMATE_LAP_SQL = f"""
WITH a AS ({WITH_ACTUAL}),
s AS (SELECT *, CASE WHEN median(actual_best) OVER (PARTITION BY season, circuit, race_no)
                          / median(theory) OVER (PARTITION BY season, circuit, race_no) > 30 THEN 60.0 ELSE 1.0 END AS k
      FROM a)
SELECT season, circuit, race_no, number, driver_name, 'Sector 1' AS sector, best_s1 * k AS sec_time, theory * k AS total_theory, actual_best FROM s
UNION ALL SELECT season, circuit, race_no, number, driver_name, 'Sector 2', best_s2 * k, theory * k, actual_best FROM s
UNION ALL SELECT season, circuit, race_no, number, driver_name, 'Sector 3', best_s3 * k, theory * k, actual_best FROM s
"""

LAP_EXECUTION_SQL = f"""
WITH a AS ({WITH_ACTUAL}),
t AS (SELECT *, CASE WHEN actual_best / theory > 30 THEN theory * 60 ELSE theory END AS theoretical_best FROM a)
SELECT season, circuit, race_no, number, driver_name, theoretical_best, actual_best,
       actual_best - theoretical_best AS gap, round_even(100 * theoretical_best / actual_best, 1) AS execution_pct
FROM t
"""

SECTOR_LEADERS_SQL = f"""
WITH b AS (SELECT b.*, o.driver_name FROM ({BEST_SECTORS_SQL}) b JOIN ({RACE_ROSTER_SQL}) o USING (season, circuit, race_no, number)),
l AS (SELECT season, circuit, race_no, number, driver_name, 'Sector 1' AS sector, best_s1 AS sec_time FROM b
      UNION ALL SELECT season, circuit, race_no, number, driver_name, 'Sector 2', best_s2 FROM b
      UNION ALL SELECT season, circuit, race_no, number, driver_name, 'Sector 3', best_s3 FROM b),
r AS (SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no, sector ORDER BY sec_time, number) AS k FROM l)
SELECT season, circuit, race_no, number, driver_name, sector, sec_time FROM r WHERE k = 1
"""

FIELD_THEORETICAL_BEST_SQL = f"""
WITH b AS (SELECT b.* FROM ({BEST_SECTORS_SQL}) b JOIN ({RACE_ROSTER_SQL}) o USING (season, circuit, race_no, number)),
f AS (SELECT season, circuit, race_no, min(best_s1) AS field_s1, min(best_s2) AS field_s2, min(best_s3) AS field_s3
      FROM b GROUP BY ALL)
SELECT f.season, f.circuit, f.race_no, field_s1, field_s2, field_s3, field_s1 + field_s2 + field_s3 AS field_theory,
       l.lap_time AS fastest_lap, l.lap_time - (field_s1 + field_s2 + field_s3) AS gap
FROM f LEFT JOIN ({FASTEST_RACE_LAP_SQL}) l USING (season, circuit, race_no)
"""

REISSUED_FIELD_THEORETICAL_BEST_SQL = with_reissues(FIELD_THEORETICAL_BEST_SQL)
