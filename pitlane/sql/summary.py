"""DuckDB statements for the per-car summary and the chart value labels."""

from pitlane.sql.laps import CLEAN_LAPS_SQL, CONSISTENCY_REPORT_SQL, RACE_ROSTER_SQL, STANDARDIZED_LAPS_SQL
from pitlane.sql.pace import BIGGEST_MOVERS_SQL, PACE_DEGRADATION_SQL, PACE_EVOLUTION_SQL, WIDE
from pitlane.sql.positions import RACE_STORY_SQL
from pitlane.sql.sectors import LAP_EXECUTION_SQL, ULTIMATE_LAP_SQL

DRIVER_RACE_SUMMARY_SQL = f"""
SELECT o.season, o.circuit, o.race_no, o.number, o.driver_name, o.pos_num AS race_pos, m.quali_pos, m.positions_gained,
       d.delta, s.start_pos, s.end_pos, c.median_lap, c.iqr, c.pace_rank, e.theoretical_best, e.execution_pct
FROM ({RACE_ROSTER_SQL}) o
LEFT JOIN ({BIGGEST_MOVERS_SQL}) m USING (season, circuit, race_no, number)
LEFT JOIN ({PACE_DEGRADATION_SQL}) d USING (season, circuit, race_no, number)
LEFT JOIN ({RACE_STORY_SQL}) s USING (season, circuit, race_no, number)
LEFT JOIN ({CONSISTENCY_REPORT_SQL}) c USING (season, circuit, race_no, number)
LEFT JOIN ({LAP_EXECUTION_SQL}) e USING (season, circuit, race_no, number)
"""


def _fixed(x: str, places: int) -> str:
    return f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END || printf('%.{places}f', abs(round_even(round({x}, 6), {places}))))"


REPORT_VALUE_LABELS_SQL = f"""
WITH u AS (
  SELECT season, circuit, race_no, number,
         max(sec_time) FILTER (WHERE sector = 'Sector 1') AS s1, max(sec_time) FILTER (WHERE sector = 'Sector 2') AS s2,
         max(sec_time) FILTER (WHERE sector = 'Sector 3') AS s3, max(actual_best) AS actual
  FROM ({ULTIMATE_LAP_SQL}) GROUP BY ALL
)
SELECT o.season, o.circuit, o.race_no, o.number, o.driver_name,
       CASE WHEN d.delta IS NOT NULL THEN (CASE WHEN round_even(round(d.delta, 6), 2) < 0 THEN '-' ELSE '+' END)
            || printf('%.2f', abs(round_even(round(d.delta, 6), 2))) || 's' END AS delta_label,
       CASE WHEN m.quali_pos IS NOT NULL THEN 'Start P' || m.quali_pos || ' -> P' || m.race_pos END AS movers_label,
       CASE WHEN c.median_lap IS NOT NULL THEN {_fixed('c.median_lap', 2)} || 's' END AS median_label,
       CASE WHEN u.s1 > 15 THEN {_fixed('u.s1', 1)} END AS s1_label,
       CASE WHEN u.s2 > 15 THEN {_fixed('u.s2', 1)} END AS s2_label,
       CASE WHEN u.s3 > 15 THEN {_fixed('u.s3', 1)} END AS s3_label,
       CASE WHEN u.actual IS NOT NULL THEN {_fixed('u.actual', 1)} END AS actual_label
FROM ({RACE_ROSTER_SQL}) o
LEFT JOIN ({PACE_DEGRADATION_SQL}) d USING (season, circuit, race_no, number)
LEFT JOIN ({BIGGEST_MOVERS_SQL}) m USING (season, circuit, race_no, number)
LEFT JOIN ({CONSISTENCY_REPORT_SQL}) c USING (season, circuit, race_no, number)
LEFT JOIN u USING (season, circuit, race_no, number)
"""

SECTOR_CONSISTENCY_SQL = f"""
WITH c AS ({CLEAN_LAPS_SQL}), l AS ({STANDARDIZED_LAPS_SQL}),
j AS (SELECT c.season, c.circuit, c.race_no, c.number, c.driver_name, l.s1, l.s2, l.s3
      FROM c JOIN l USING (season, circuit, race_no, src_row)),
v AS (SELECT season, circuit, race_no, number, driver_name, 1 AS sector, s1 AS t FROM j
      UNION ALL SELECT season, circuit, race_no, number, driver_name, 2, s2 FROM j
      UNION ALL SELECT season, circuit, race_no, number, driver_name, 3, s3 FROM j)
SELECT season, circuit, race_no, number, driver_name, CAST(sector AS BIGINT) AS sector, count(*) AS laps, min(t) AS best,
       quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) - quantile_cont(t, 0.25) AS iqr
FROM v WHERE t IS NOT NULL GROUP BY ALL
"""

DRIVER_CIRCUIT_FORM_SQL = f"""
WITH e AS (SELECT o.*, m.positions_gained FROM ({RACE_ROSTER_SQL}) o
           LEFT JOIN ({BIGGEST_MOVERS_SQL}) m USING (season, circuit, race_no, number))
SELECT circuit, driver_name, count(DISTINCT season) AS seasons, count(*) AS races,
       count(*) FILTER (WHERE pos_num = 1) AS wins, count(*) FILTER (WHERE pos_num BETWEEN 1 AND 3) AS podiums,
       min(pos_num) AS best_finish, avg(pos_num) AS avg_finish, avg(positions_gained) AS avg_gained
FROM e GROUP BY circuit, driver_name
"""

REPORT_DISPLAY_ORDER_SQL = f"""
WITH v AS (
  SELECT season, circuit, race_no, 'pace' AS chart, number, driver_name, min(lap_time) AS sort_value FROM ({PACE_EVOLUTION_SQL}) GROUP BY ALL
  UNION ALL SELECT season, circuit, race_no, 'movers', number, driver_name, positions_gained FROM ({BIGGEST_MOVERS_SQL})
  UNION ALL SELECT season, circuit, race_no, 'consistency', number, driver_name, median_lap FROM ({CONSISTENCY_REPORT_SQL})
  UNION ALL SELECT DISTINCT season, circuit, race_no, 'sectors', number, driver_name, total_theory FROM ({ULTIMATE_LAP_SQL})
)
SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no, chart ORDER BY round(sort_value, 6), driver_name, number) AS display_order FROM v
"""

DRIVER_HEAD_TO_HEAD_SQL = f"""
WITH c AS (SELECT w.*, m.median_lap, coalesce(w.pos_num, 1e18) AS place
           FROM ({WIDE}) w LEFT JOIN ({CONSISTENCY_REPORT_SQL}) m USING (season, circuit, race_no, number))
SELECT a.season, a.number AS number_a, b.number AS number_b, count(*) AS races,
       count(*) FILTER (a.place < b.place) AS a_ahead, count(*) FILTER (b.place < a.place) AS b_ahead,
       count(*) FILTER (a.quali_pos < b.quali_pos) AS a_quali_ahead, count(*) FILTER (b.quali_pos < a.quali_pos) AS b_quali_ahead,
       avg(a.median_lap - b.median_lap) AS pace_gap
FROM c a JOIN c b ON a.season = b.season AND a.circuit = b.circuit AND a.race_no = b.race_no AND a.number < b.number
GROUP BY ALL
"""
