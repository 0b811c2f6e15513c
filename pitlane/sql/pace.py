"""DuckDB statements for the session pace and movers queries."""

from pitlane.sql.laps import RACE_ROSTER_SQL, STANDARDIZED_RESULTS_SQL

WIDE = f"""
WITH r AS ({STANDARDIZED_RESULTS_SQL}), o AS ({RACE_ROSTER_SQL})
SELECT o.season, o.circuit, o.race_no, o.number, o.driver_name, o.pos_num,
       p.time_sec AS practice_time, q.time_sec AS quali_time, x.time_sec AS race_time, q.pos_num AS quali_pos,
       q.number IS NOT NULL AS has_quali
FROM o
LEFT JOIN r p ON p.session = 'Practice' AND p.season = o.season AND p.circuit = o.circuit AND p.race_no = o.race_no AND p.number = o.number
LEFT JOIN r q ON q.session = 'Qualifying' AND q.season = o.season AND q.circuit = o.circuit AND q.race_no = o.race_no AND q.number = o.number
LEFT JOIN r x ON x.session = 'Race' AND x.season = o.season AND x.circuit = o.circuit AND x.race_no = o.race_no AND x.number = o.number
"""

SESSION_TIMES_WIDE_SQL = f"""
SELECT season, circuit, race_no, number, driver_name, pos_num, practice_time, quali_time, race_time FROM ({WIDE})
"""

PACE_EVOLUTION_SQL = f"""
WITH w AS ({WIDE}),
l AS (
  SELECT *, 'Practice' AS session, practice_time AS lap_time FROM w
  UNION ALL SELECT *, 'Qualifying', quali_time FROM w
  UNION ALL SELECT *, 'Race', race_time FROM w
)
SELECT season, circuit, race_no, number, driver_name, pos_num, session, lap_time, race_time - quali_time AS gap_race_quali
FROM l WHERE lap_time > 0
"""

PACE_DEGRADATION_SQL = f"""
WITH w AS (SELECT * FROM ({WIDE}) WHERE quali_time > 0 AND race_time > 0),
d AS (SELECT *, race_time - quali_time AS delta FROM w),
f AS (SELECT *, avg(delta) OVER (PARTITION BY season, circuit, race_no) AS field_avg_delta FROM d)
SELECT season, circuit, race_no, number, driver_name, quali_time, race_time, delta, field_avg_delta,
       CASE WHEN round(delta, 6) < round(field_avg_delta, 6) THEN 'Better than Average' ELSE 'High Degradation' END AS verdict
FROM f
"""

BIGGEST_MOVERS_SQL = f"""
SELECT season, circuit, race_no, number, driver_name, quali_pos, pos_num AS race_pos, quali_pos - pos_num AS positions_gained,
       CASE WHEN quali_pos - pos_num > 0 THEN 'Aggressive' WHEN quali_pos - pos_num = 0 THEN 'Stable' ELSE 'Defensive' END AS verdict
FROM ({WIDE}) WHERE has_quali AND quali_pos - pos_num IS NOT NULL
"""

FASTEST_RACE_LAP_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no ORDER BY round(lap_time, 6), number) AS k
           FROM ({PACE_EVOLUTION_SQL}) WHERE session = 'Race')
SELECT season, circuit, race_no, number, driver_name, lap_time FROM r WHERE k = 1
"""

TOP_MOVER_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no ORDER BY positions_gained DESC, number) AS k
           FROM ({BIGGEST_MOVERS_SQL}))
SELECT season, circuit, race_no, number, driver_name, positions_gained FROM r WHERE k = 1
"""

PACE_RANGE_SQL = f"""
SELECT season, circuit, race_no, number, driver_name, min(lap_time) AS fastest, max(lap_time) AS slowest, count(*) AS sessions
FROM ({PACE_EVOLUTION_SQL}) GROUP BY ALL
"""

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH q AS (SELECT *, min(time_sec) OVER (PARTITION BY season, circuit, race_no) AS pole_time,
                  row_number() OVER (PARTITION BY season, circuit, race_no ORDER BY time_sec, number) AS quali_rank
           FROM ({STANDARDIZED_RESULTS_SQL}) WHERE session = 'Qualifying' AND time_sec > 0)
SELECT season, circuit, race_no, number, driver_name, time_sec AS quali_time, pole_time, time_sec - pole_time AS gap,
       100.0 * (time_sec - pole_time) / pole_time AS gap_pct, quali_rank
FROM q
"""


def with_reissues(sql: str) -> str:
    """The statement over session results and reissued race results as one table."""
    return sql.replace("FROM session_results", "FROM (FROM session_results UNION ALL BY NAME FROM result_reissues)")


REISSUED_PACE_DEGRADATION_SQL = with_reissues(PACE_DEGRADATION_SQL)
REISSUED_FASTEST_RACE_LAP_SQL = with_reissues(FASTEST_RACE_LAP_SQL)
