"""DuckDB statements for the archive-wide, quality and summary queries."""

from pitlane.sql import clean, clock, sector, whole
from pitlane.sql.laps import CLEAN_LAPS_SQL, CONSISTENCY_REPORT_SQL, RACE_ROSTER_SQL
from pitlane.sql.pace import BIGGEST_MOVERS_SQL
from pitlane.sql.standings import STANDARDIZED_STANDINGS_SQL
from pitlane.sql.weather import STANDARDIZED_WEATHER_SQL

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY circuit ORDER BY lap_time, season, race_no, number, lap_number) AS k
           FROM ({CLEAN_LAPS_SQL}))
SELECT circuit, season, race_no, number, driver_name, lap_number, lap_time FROM r WHERE k = 1
"""

APPROX_DISTINCT_DRIVERS_SQL = f"""
SELECT circuit, count(DISTINCT (season, circuit, race_no)) AS races, CAST(count(DISTINCT driver_name) AS DOUBLE) AS drivers_est
FROM ({RACE_ROSTER_SQL}) GROUP BY circuit
"""

CIRCUIT_COVERAGE_SQL = """
WITH races AS (SELECT DISTINCT season, circuit, race_no FROM lap_rows
               UNION SELECT DISTINCT season, circuit, race_no FROM session_results),
per AS (SELECT circuit, count(*) AS races, count(DISTINCT season) AS seasons,
               min(CAST(substr(season, 1, 4) AS BIGINT)) AS first_year, max(CAST(substr(season, 1, 4) AS BIGINT)) AS last_year
        FROM races GROUP BY circuit),
cat AS (SELECT slug AS circuit, name, length_km FROM circuits)
SELECT coalesce(cat.circuit, per.circuit) AS circuit, cat.circuit IS NOT NULL AS known, cat.name, cat.length_km,
       coalesce(per.races, 0) AS races, coalesce(per.seasons, 0) AS seasons, per.first_year, per.last_year
FROM cat FULL OUTER JOIN per ON cat.circuit = per.circuit
"""

ROSTER_STANDINGS_MATCH_SQL = f"""
WITH o AS ({RACE_ROSTER_SQL}),
s AS (SELECT season, lower(regexp_replace(participant, '\\s+', '', 'g')) AS k, points, src_row
      FROM ({STANDARDIZED_STANDINGS_SQL}) WHERE kind = 'driver' AND participant IS NOT NULL),
b AS (SELECT season, k, arg_min(points, src_row) AS points, true AS matched FROM s GROUP BY ALL)
SELECT o.season, o.circuit, o.race_no, o.number, o.driver_name, coalesce(b.matched, false) AS matched, b.points
FROM o LEFT JOIN b ON b.season = o.season AND b.k = lower(regexp_replace(o.driver_name, '\\s+', '', 'g'))
"""

RACE_DRIVER_LIST_SQL = f"""
SELECT season, circuit, race_no, list_sort(list(DISTINCT driver_name)) AS drivers, CAST(count(DISTINCT driver_name) AS BIGINT) AS n_drivers
FROM ({RACE_ROSTER_SQL}) GROUP BY ALL
"""

DRIVER_PHOTO_MATCH_SQL = f"""
WITH n AS (SELECT DISTINCT driver_name FROM ({RACE_ROSTER_SQL})),
f AS (SELECT regexp_replace(lower(regexp_replace(file_name, '\\.[^.]*$', '')), '[_\\s]+', '', 'g') AS k, min(path) AS photo_path
      FROM driver_photos GROUP BY 1)
SELECT n.driver_name, f.photo_path FROM n LEFT JOIN f ON f.k = lower(regexp_replace(n.driver_name, '\\s+', '', 'g'))
"""

SEASON_DRIVER_SUMMARY_SQL = f"""
WITH o AS ({RACE_ROSTER_SQL}),
b AS (SELECT season, number, count(*) AS races, count(*) FILTER (WHERE pos_num = 1) AS wins,
             count(*) FILTER (WHERE pos_num BETWEEN 1 AND 3) AS podiums, min(pos_num) AS best_finish FROM o GROUP BY ALL),
g AS (SELECT season, number, avg(positions_gained) AS avg_gained FROM ({BIGGEST_MOVERS_SQL}) GROUP BY ALL),
i AS (SELECT season, number, avg(iqr) AS avg_iqr FROM ({CONSISTENCY_REPORT_SQL}) GROUP BY ALL)
SELECT b.season, b.number, races, wins, podiums, best_finish, avg_gained, avg_iqr
FROM b LEFT JOIN g USING (season, number) LEFT JOIN i USING (season, number)
"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH e AS (SELECT season, circuit, race_no, max(time) AS race_end FROM ({STANDARDIZED_WEATHER_SQL}) WHERE time IS NOT NULL GROUP BY ALL),
f AS (SELECT season, circuit, race_no, source_file, max(loaded_at) AS delivered_at FROM (
        SELECT season, circuit, race_no, source_file, loaded_at FROM lap_rows
        UNION ALL SELECT season, circuit, race_no, source_file, loaded_at FROM session_results) GROUP BY ALL)
SELECT f.season, f.circuit, f.race_no, source_file, race_end, delivered_at,
       (epoch_us(delivered_at) - epoch_us(race_end)) / 3.6e9 AS delay_hours
FROM f JOIN e USING (season, circuit, race_no)
WHERE epoch_us(delivered_at) - epoch_us(race_end) > CAST(7 AS BIGINT) * 86400 * 1000000
"""

_QUALITY = """
SELECT '{t}' AS table_name, source_file, sum(c) AS rows, sum(c) - count(*) AS repeats,
       {superseded} AS superseded, {deliveries} AS deliveries
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY source_file) AS latest
      FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL))
GROUP BY source_file
"""

DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    _QUALITY.format(
        t=t,
        superseded="count(*) FILTER (WHERE loaded_at < latest)" if t != "weather_readings" else "0",
        deliveries="count(DISTINCT loaded_at)" if t != "weather_readings" else "1",
    )
    for t in ("lap_rows", "session_results", "weather_readings", "championship_points")
)

_CUR_LAPS = """
SELECT DISTINCT season, circuit, race_no, source_file, src_row, number, lap_number, elapsed, s1_seconds, s2_seconds, s3_seconds
FROM lap_rows l WHERE loaded_at = (SELECT max(loaded_at) FROM lap_rows m WHERE m.source_file = l.source_file)
"""

LAP_QUARANTINE_SQL = f"""
WITH c AS ({_CUR_LAPS}),
p AS (SELECT *, {whole(clean('number'))} AS n, {whole(clean('lap_number'))} AS l, {clock(clean('elapsed'))} AS e FROM c)
SELECT season, circuit, race_no, source_file, src_row,
       CASE WHEN n IS NULL THEN 'number' WHEN l IS NULL THEN 'lap_number' ELSE 'elapsed' END AS reason,
       CASE WHEN n IS NULL THEN {clean('number')} WHEN l IS NULL THEN {clean('lap_number')} ELSE {clean('elapsed')} END AS raw_value
FROM p WHERE n IS NULL OR l IS NULL OR e IS NULL
"""

SECTOR_UNIT_AUDIT_SQL = f"""
WITH c AS ({_CUR_LAPS}),
v AS (SELECT season, circuit, race_no, source_file, 1 AS sector, {sector(clean('s1_seconds'))} AS value FROM c
      UNION ALL SELECT season, circuit, race_no, source_file, 2, {sector(clean('s2_seconds'))} FROM c
      UNION ALL SELECT season, circuit, race_no, source_file, 3, {sector(clean('s3_seconds'))} FROM c)
SELECT season, circuit, race_no, source_file, CAST(sector AS BIGINT) AS sector, quantile_cont(value, 0.5) AS raw_median,
       CASE WHEN quantile_cont(value, 0.5) < 5 THEN 60.0 WHEN quantile_cont(value, 0.5) > 1000 THEN 0.001 ELSE 1.0 END AS factor,
       count(value) AS values, count(*) FILTER (WHERE value = 0) AS zeros
FROM v WHERE value IS NOT NULL GROUP BY ALL
"""

RESULTS_QUARANTINE_SQL = f"""
WITH c AS (
  SELECT DISTINCT season, circuit, race_no, session, source_file, src_row, position, number
  FROM session_results r WHERE loaded_at = (SELECT max(loaded_at) FROM session_results q WHERE q.source_file = r.source_file)
),
p AS (SELECT *, {whole(clean('number'))} AS n, {whole(clean('position'))} AS pos, {clean('number')} AS raw_number FROM c),
k AS (SELECT *, CASE WHEN n IS NOT NULL THEN row_number() OVER (PARTITION BY season, circuit, race_no, session, n
                                                                 ORDER BY pos ASC NULLS LAST, src_row) END AS rk FROM p)
SELECT season, circuit, race_no, session, source_file, src_row, raw_number,
       CASE WHEN n IS NULL THEN 'no_number' ELSE 'duplicate_car' END AS reason
FROM k WHERE n IS NULL OR rk > 1
"""
