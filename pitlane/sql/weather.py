"""DuckDB statements for the weather queries."""

from pitlane.sql import clean, decimal
from pitlane.sql.laps import CLEAN_LAPS_SQL

_T = clean("time_utc_str")

STANDARDIZED_WEATHER_SQL = f"""
WITH once AS (SELECT DISTINCT season, circuit, race_no, source_file, src_row, time_utc_str, air_temp, track_temp
              FROM weather_readings)
SELECT season, circuit, race_no,
  CASE
    WHEN regexp_full_match({_T}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
      THEN try_strptime({_T}, '%m/%d/%Y %I:%M:%S %p')
    WHEN regexp_full_match({_T}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime({_T}, '%m/%d/%Y %H:%M:%S')
    WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
      THEN try_strptime({_T}, '%Y-%m-%dT%H:%M:%SZ')
  END AS time,
  {decimal(clean('air_temp'))} AS air_temp, {decimal(clean('track_temp'))} AS track_temp, src_row
FROM once
"""

WEATHER_SERIES_SQL = f"""
WITH w AS ({STANDARDIZED_WEATHER_SQL})
SELECT season, circuit, race_no, src_row, time, 'Track' AS series, track_temp AS temp_c FROM w WHERE time IS NOT NULL
UNION ALL
SELECT season, circuit, race_no, src_row, time, 'Air', air_temp FROM w WHERE time IS NOT NULL
"""

RACE_CONDITIONS_PACE_SQL = f"""
WITH c AS (SELECT season, circuit, race_no, count(DISTINCT number) AS cars, quantile_cont(lap_time, 0.5) AS field_median
           FROM ({CLEAN_LAPS_SQL}) GROUP BY ALL),
w AS (SELECT season, circuit, race_no, avg(air_temp) AS mean_air, avg(track_temp) AS mean_track, count(time) AS readings
      FROM ({STANDARDIZED_WEATHER_SQL}) GROUP BY ALL)
SELECT c.season, c.circuit, c.race_no, cars, field_median, mean_air, mean_track, coalesce(readings, 0) AS readings
FROM c LEFT JOIN w USING (season, circuit, race_no)
"""

CIRCUIT_SEASON_PACE_SQL = f"""
SELECT circuit, CAST(substr(season, 1, 4) AS BIGINT) AS year, count(*) AS races,
       quantile_cont(field_median, 0.5) AS median_of_races, min(field_median) AS best_race
FROM ({RACE_CONDITIONS_PACE_SQL}) GROUP BY ALL
"""

TRACK_TEMP_BAND_PACE_SQL = f"""
SELECT circuit, CAST(5 * floor(mean_track / 5) AS BIGINT) AS band_low, count(*) AS races,
       quantile_cont(field_median, 0.5) AS median_pace, avg(mean_track) AS mean_track
FROM ({RACE_CONDITIONS_PACE_SQL}) WHERE mean_track IS NOT NULL GROUP BY ALL
"""

WEATHER_PACE_CORRELATION_SQL = f"""
WITH r AS (SELECT * FROM ({RACE_CONDITIONS_PACE_SQL}) WHERE mean_track IS NOT NULL)
SELECT circuit, count(*) AS races,
       CASE WHEN var_pop(mean_track) > 0 AND var_pop(field_median) > 0 THEN corr(mean_track, field_median) END AS correlation,
       CASE WHEN var_pop(mean_track) > 0 THEN regr_slope(field_median, mean_track) END AS slope
FROM r GROUP BY circuit HAVING count(*) >= 3
"""

WEATHER_PACE_ANOVA_SQL = f"""
WITH r AS (SELECT circuit, CAST(5 * floor(mean_track / 5) AS BIGINT) AS band, field_median
           FROM ({RACE_CONDITIONS_PACE_SQL}) WHERE mean_track IS NOT NULL),
g AS (SELECT circuit, band, count(*) AS n, avg(field_median) AS m FROM r GROUP BY ALL),
a AS (SELECT circuit, sum(n * m) / sum(n) AS grand, count(*) AS groups, sum(n) AS races FROM g GROUP BY circuit),
ss AS (
  SELECT a.circuit, a.groups, a.races,
         (SELECT sum(g.n * (g.m - a.grand) * (g.m - a.grand)) FROM g WHERE g.circuit = a.circuit) AS ssb,
         (SELECT sum((r.field_median - g.m) * (r.field_median - g.m)) FROM r JOIN g USING (circuit, band)
          WHERE r.circuit = a.circuit) AS ssw
  FROM a
)
SELECT circuit, groups, races, groups - 1 AS df_between, races - groups AS df_within,
       CASE WHEN ssw > 0 THEN (ssb / (groups - 1)) / (ssw / (races - groups)) END AS f_stat
FROM ss WHERE groups >= 2 AND races > groups
"""

LIVE_WEATHER_WINDOWS_SQL = f"""
WITH w AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, time) AS window_start FROM ({STANDARDIZED_WEATHER_SQL}) WHERE time IS NOT NULL)
SELECT season, circuit, race_no, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS readings,
       avg(air_temp) AS mean_air, avg(track_temp) AS mean_track, max(track_temp) AS max_track
FROM w GROUP BY season, circuit, race_no, window_start
"""
