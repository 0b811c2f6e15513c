"""DuckDB statements for the lap chain: standardized laps and results, roster, running
order, clean laps and consistency."""

from pitlane.sql import clean, clock, sector, title, whole

STANDARDIZED_LAPS_SQL = f"""
WITH cur AS (
  SELECT DISTINCT season, circuit, race_no, source_file, src_row, number, lap_number, elapsed,
         pit_time, s1_seconds, s2_seconds, s3_seconds, driver_name
  FROM lap_rows l
  WHERE loaded_at = (SELECT max(loaded_at) FROM lap_rows m WHERE m.source_file = l.source_file)
),
p AS (
  SELECT season, circuit, race_no, source_file, src_row,
         {whole(clean('number'))} AS number,
         {whole(clean('lap_number'))} AS lap_number,
         {clock(clean('elapsed'))} AS elapsed_seconds,
         coalesce({clock(clean('pit_time'))}, 0.0) AS pit_time,
         {sector(clean('s1_seconds'))} AS r1,
         {sector(clean('s2_seconds'))} AS r2,
         {sector(clean('s3_seconds'))} AS r3,
         {clean('driver_name')} AS original_name
  FROM cur
),
m AS (
  SELECT *, quantile_cont(r1, 0.5) OVER f AS m1, quantile_cont(r2, 0.5) OVER f AS m2,
         quantile_cont(r3, 0.5) OVER f AS m3
  FROM p WINDOW f AS (PARTITION BY source_file)
)
SELECT season, circuit, race_no, number, lap_number, elapsed_seconds, pit_time,
       CASE WHEN m1 < 5 THEN r1 * 60 WHEN m1 > 1000 THEN r1 / 1000 ELSE r1 END AS s1,
       CASE WHEN m2 < 5 THEN r2 * 60 WHEN m2 > 1000 THEN r2 / 1000 ELSE r2 END AS s2,
       CASE WHEN m3 < 5 THEN r3 * 60 WHEN m3 > 1000 THEN r3 / 1000 ELSE r3 END AS s3,
       original_name, src_row
FROM m
WHERE number IS NOT NULL AND lap_number IS NOT NULL AND elapsed_seconds IS NOT NULL
"""

STANDARDIZED_RESULTS_SQL = f"""
WITH cur AS (
  SELECT DISTINCT season, circuit, race_no, session, source_file, src_row, position, number,
         driver_firstname, driver_secondname, driver_name, fl_time
  FROM session_results r
  WHERE loaded_at = (SELECT max(loaded_at) FROM session_results q WHERE q.source_file = r.source_file)
),
p AS (
  SELECT season, circuit, race_no, session, src_row,
         {whole(clean('number'))} AS number,
         {whole(clean('position'))} AS pos_num,
         {clock(clean('fl_time'))} AS time_sec,
         {clean('driver_firstname')} AS f, {clean('driver_secondname')} AS s, {clean('driver_name')} AS d
  FROM cur
),
n AS (
  SELECT *, regexp_replace(coalesce(CASE WHEN f IS NOT NULL OR s IS NOT NULL THEN concat_ws(' ', f, s) END,
                                   d, 'Car ' || CAST(number AS VARCHAR)), '^\\s+|\\s+$', '', 'g') AS raw_name
  FROM p WHERE number IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY season, circuit, race_no, session, number
                               ORDER BY pos_num ASC NULLS LAST, src_row) AS rk
  FROM n
)
SELECT season, circuit, race_no, session, number, {title('raw_name')} AS driver_name, time_sec, pos_num, src_row
FROM r WHERE rk = 1
"""

RACE_ROSTER_SQL = f"""
SELECT season, circuit, race_no, number, driver_name, pos_num
FROM ({STANDARDIZED_RESULTS_SQL}) WHERE session = 'Race'
"""

LAP_POSITIONS_SQL = f"""
WITH l AS ({STANDARDIZED_LAPS_SQL}), r AS ({RACE_ROSTER_SQL})
SELECT l.season, l.circuit, l.race_no, l.number, r.driver_name, l.lap_number, l.elapsed_seconds, l.pit_time,
       l.src_row,
       row_number() OVER (PARTITION BY l.season, l.circuit, l.race_no, l.lap_number
                          ORDER BY l.elapsed_seconds, l.src_row) AS position
FROM l JOIN r USING (season, circuit, race_no, number)
"""

CLEAN_LAPS_SQL = f"""
WITH p AS ({LAP_POSITIONS_SQL}),
t AS (
  SELECT *, elapsed_seconds - coalesce(lag(elapsed_seconds) OVER (
            PARTITION BY season, circuit, race_no, number ORDER BY lap_number, elapsed_seconds, src_row), 0) AS lap_time
  FROM p
),
a AS (
  SELECT *, quantile_cont(lap_time, 0.5) OVER (PARTITION BY season, circuit, race_no, number) AS median_pace
  FROM t WHERE lap_number > 1
)
SELECT season, circuit, race_no, number, driver_name, lap_number, src_row, lap_time, median_pace
FROM a WHERE lap_time > 0 AND lap_time < 1.2 * median_pace
"""

CONSISTENCY_REPORT_SQL = f"""
WITH c AS ({CLEAN_LAPS_SQL}),
g AS (
  SELECT season, circuit, race_no, number, driver_name, quantile_cont(lap_time, 0.5) AS median_lap,
         quantile_cont(lap_time, 0.75) - quantile_cont(lap_time, 0.25) AS iqr
  FROM c GROUP BY ALL
),
r AS (
  SELECT *, avg(iqr) OVER (PARTITION BY season, circuit, race_no) AS grid_avg_iqr,
         row_number() OVER (PARTITION BY season, circuit, race_no
                            ORDER BY round(median_lap, 6), driver_name, number) AS pace_rank
  FROM g
)
SELECT season, circuit, race_no, number, driver_name, median_lap, iqr, grid_avg_iqr,
       CASE WHEN round(iqr, 6) < round(grid_avg_iqr, 6) THEN 'High Precision' ELSE 'Erratic' END AS verdict,
       pace_rank, pace_rank <= 10 AS is_top10
FROM r
"""
