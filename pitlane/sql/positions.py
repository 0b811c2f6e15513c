"""DuckDB statements for the running-order queries."""

from pitlane.sql.laps import CLEAN_LAPS_SQL, CONSISTENCY_REPORT_SQL, LAP_POSITIONS_SQL

CAR_ORDER = "PARTITION BY season, circuit, race_no, number ORDER BY lap_number, elapsed_seconds, src_row"

RACE_STORY_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
m AS (SELECT *, max(lap_number) OVER (PARTITION BY season, circuit, race_no) AS max_lap,
             row_number() OVER ({CAR_ORDER}) AS k_first,
             row_number() OVER (PARTITION BY season, circuit, race_no, number
                                ORDER BY lap_number DESC, elapsed_seconds DESC, src_row DESC) AS k_last
      FROM p)
SELECT season, circuit, race_no, number, driver_name,
       max(CASE WHEN k_first = 1 THEN position END) AS start_pos,
       max(CASE WHEN k_last = 1 THEN position END) AS end_pos,
       min(position) AS best_pos,
       bool_or(lap_number = max_lap AND position <= 3) AS is_podium
FROM m GROUP BY season, circuit, race_no, number, driver_name
"""

PODIUM_TRACES_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}), s AS ({RACE_STORY_SQL})
SELECT p.season, p.circuit, p.race_no, p.number, p.driver_name, p.lap_number, p.src_row, p.position,
       p.position = 1 AS in_lead
FROM p JOIN s USING (season, circuit, race_no, number) WHERE s.is_podium
"""

PIT_STOP_POSITIONS_SQL = f"""SELECT * FROM ({LAP_POSITIONS_SQL}) WHERE pit_time > 0"""

LAP_GAP_TO_LEADER_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL})
SELECT season, circuit, race_no, number, driver_name, lap_number, src_row, position,
       elapsed_seconds - min(elapsed_seconds) OVER (PARTITION BY season, circuit, race_no, lap_number) AS gap_to_leader,
       elapsed_seconds - lag(elapsed_seconds) OVER (PARTITION BY season, circuit, race_no, lap_number ORDER BY position) AS gap_ahead
FROM p
"""

POSITION_CHANGES_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
l AS (SELECT *, lag(position) OVER ({CAR_ORDER}) AS prev_position FROM p)
SELECT season, circuit, race_no, number, driver_name, lap_number, src_row, prev_position, position,
       prev_position - position AS change
FROM l WHERE prev_position IS NOT NULL
"""

LAPS_LED_SQL = f"""
SELECT season, circuit, race_no, number, driver_name, count(*) AS laps_led, min(lap_number) AS first_led,
       max(lap_number) AS last_led
FROM ({LAP_POSITIONS_SQL}) WHERE position = 1 GROUP BY ALL
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
l AS (SELECT *, lag(position) OVER ({CAR_ORDER}) AS prev_position FROM p)
SELECT season, circuit, race_no, number, driver_name,
       count(*) FILTER (WHERE pit_time > 0) AS pit_stops,
       coalesce(sum(pit_time) FILTER (WHERE pit_time > 0), 0.0) AS total_pit_time,
       min(lap_number) FILTER (WHERE pit_time > 0) AS first_pit_lap,
       coalesce(sum(coalesce(position - prev_position, 0)) FILTER (WHERE pit_time > 0), 0) AS places_lost
FROM l GROUP BY ALL
"""

STINT_PACE_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
s AS (
  SELECT p.*, 1 + (SELECT count(*) FROM p q WHERE q.season = p.season AND q.circuit = p.circuit
                   AND q.race_no = p.race_no AND q.number = p.number AND q.pit_time > 0
                   AND q.lap_number < p.lap_number) AS stint
  FROM p
),
c AS ({CLEAN_LAPS_SQL})
SELECT c.season, c.circuit, c.race_no, c.number, c.driver_name, s.stint,
       min(c.lap_number) AS first_lap, max(c.lap_number) AS last_lap, count(*) AS clean_laps,
       quantile_cont(c.lap_time, 0.5) AS median_lap
FROM c JOIN s USING (season, circuit, race_no, src_row)
GROUP BY c.season, c.circuit, c.race_no, c.number, c.driver_name, s.stint
"""

RANKED_CLEAN_LAPS_SQL = f"""
WITH c AS ({CLEAN_LAPS_SQL}), r AS ({CONSISTENCY_REPORT_SQL})
SELECT c.season, c.circuit, c.race_no, c.number, c.driver_name, c.lap_number, c.src_row, c.lap_time,
       r.median_lap, r.pace_rank, r.is_top10
FROM c LEFT JOIN r USING (season, circuit, race_no, number)
"""

LAP_BOX_STATS_SQL = f"""
WITH c AS ({CLEAN_LAPS_SQL}),
q AS (SELECT season, circuit, race_no, number, quantile_cont(lap_time, 0.25) AS q1,
             quantile_cont(lap_time, 0.5) AS median, quantile_cont(lap_time, 0.75) AS q3
      FROM c GROUP BY ALL)
SELECT c.season, c.circuit, c.race_no, c.number, c.driver_name, count(*) AS laps, q.q1, q.median, q.q3,
       min(c.lap_time) FILTER (WHERE c.lap_time >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(c.lap_time) FILTER (WHERE c.lap_time <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE c.lap_time < q.q1 - 1.5 * (q.q3 - q.q1) OR c.lap_time > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM c JOIN q USING (season, circuit, race_no, number)
GROUP BY c.season, c.circuit, c.race_no, c.number, c.driver_name, q.q1, q.median, q.q3
"""

TYRE_DEGRADATION_SLOPE_SQL = f"""
SELECT season, circuit, race_no, number, driver_name, count(*) AS laps,
       regr_slope(lap_time, lap_number) AS slope, regr_intercept(lap_time, lap_number) AS intercept
FROM ({CLEAN_LAPS_SQL}) GROUP BY ALL
HAVING count(*) >= 3 AND count(DISTINCT lap_number) >= 2
"""

LIVE_RACE_LEADERBOARD_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
last AS (SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no, number
                                      ORDER BY lap_number DESC, elapsed_seconds DESC, src_row DESC) AS k FROM p),
cars AS (SELECT season, circuit, race_no, number, driver_name, lap_number AS laps, elapsed_seconds AS last_elapsed
         FROM last WHERE k = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no ORDER BY laps DESC, last_elapsed, number) AS position
      FROM cars),
lead AS (SELECT season, circuit, race_no, laps AS lead_laps, last_elapsed AS lead_elapsed FROM r WHERE position = 1)
SELECT season, circuit, race_no, number, driver_name, laps, last_elapsed, position, lead_laps - laps AS laps_down,
       CASE WHEN laps = lead_laps THEN last_elapsed - lead_elapsed END AS gap_to_leader
FROM r JOIN lead USING (season, circuit, race_no)
"""

LIVE_FASTEST_LAPS_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
t AS (SELECT *, elapsed_seconds - coalesce(lag(elapsed_seconds) OVER ({CAR_ORDER}), 0) AS lap_time FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no, number ORDER BY lap_time, lap_number) AS k
      FROM t WHERE lap_number > 1 AND lap_time > 0)
SELECT season, circuit, race_no, number, driver_name, lap_time AS best_lap, lap_number AS best_lap_number
FROM r WHERE k = 1
"""

OVERTAKE_LOG_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no, number, lap_number ORDER BY position) AS k FROM ({LAP_POSITIONS_SQL})),
p AS (SELECT * FROM r WHERE k = 1),
m AS (SELECT n.*, b.position AS before FROM p n JOIN p b
      ON n.season = b.season AND n.circuit = b.circuit AND n.race_no = b.race_no AND n.number = b.number AND n.lap_number = b.lap_number + 1)
SELECT a.season, a.circuit, a.race_no, a.lap_number, a.number, a.driver_name, b.number AS passed_number, b.driver_name AS passed_driver,
       a.position, b.pit_time > 0 AS in_pits
FROM m a JOIN m b ON a.season = b.season AND a.circuit = b.circuit AND a.race_no = b.race_no AND a.lap_number = b.lap_number
WHERE a.before > b.before AND a.position < b.position
"""
