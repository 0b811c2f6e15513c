"""DuckDB statement for the timing-file catalogue."""

TIMING_FILE_CATALOG_SQL = r"""
WITH cur AS (
  SELECT path, arg_max(file_id, (received_at, file_id)) AS file_id,
         max(received_at) AS received_at, count(*) AS deliveries
  FROM timing_files GROUP BY path
),
seg AS (SELECT *, string_split(path, '/') AS s, len(string_split(path, '/')) AS n FROM cur),
k AS (
  SELECT *, s[n] AS last,
    CASE
      WHEN n = 3 AND regexp_full_match(s[n], '03_Results Race ([0-9]+) Official\.csv') THEN 'race_results'
      WHEN n = 3 AND regexp_full_match(s[n], '03_Results_Practice ([0-9]+)\.csv') THEN 'practice'
      WHEN n = 3 AND regexp_full_match(s[n], '03_Results_Qualify ([0-9]+)\.csv') THEN 'qualifying'
      WHEN n = 3 AND regexp_full_match(s[n], '23_AnalysisEnduranceWithSections_Race ([0-9]+)\.csv') THEN 'laps'
      WHEN n = 3 AND regexp_full_match(s[n], '26_Weather_Race ([0-9]+)\.csv') THEN 'weather'
      WHEN n = 2 AND s[n] = 'Drivers Championship.csv' THEN 'driver_standings'
      WHEN n = 2 AND s[n] = 'Teams Championship.csv' THEN 'team_standings'
      ELSE 'unknown' END AS kind
  FROM seg
)
SELECT path, file_id, received_at, kind,
       CASE WHEN kind <> 'unknown' THEN s[1] END AS season,
       CASE WHEN n = 3 AND kind <> 'unknown' THEN s[2] END AS circuit,
       CASE WHEN n = 3 AND kind <> 'unknown' THEN CAST(regexp_extract(last, '([0-9]+)(\.csv| Official\.csv)$', 1) AS BIGINT) END AS race_no,
       deliveries
FROM k
"""
