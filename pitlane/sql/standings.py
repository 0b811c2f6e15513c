"""DuckDB statements for the standings queries."""

from pitlane.sql import clean, decimal

STANDARDIZED_STANDINGS_SQL = f"""
WITH cur AS (
  SELECT DISTINCT season, kind, source_file, src_row, participant, points
  FROM championship_points c
  WHERE loaded_at = (SELECT max(loaded_at) FROM championship_points d
                     WHERE d.source_file = c.source_file AND d.season = c.season AND d.kind = c.kind)
)
SELECT season, kind, {clean('participant')} AS participant, {decimal(clean('points'))} AS points, src_row
FROM cur
"""

DRIVER_STANDINGS_SQL = f"""
WITH s AS ({STANDARDIZED_STANDINGS_SQL}),
d AS (SELECT *, avg(points) OVER (PARTITION BY season) AS avg_points FROM s WHERE kind = 'driver' AND points > 0)
SELECT season, participant, src_row, points, avg_points, points - avg_points AS deviation,
       points - avg_points > 0 AS above_avg,
       CASE WHEN points - avg_points > 0 THEN 'ABOVE' ELSE 'BELOW' END AS verdict,
       row_number() OVER (PARTITION BY season ORDER BY points - avg_points, src_row) AS display_order
FROM d
"""

TEAM_STANDINGS_SQL = f"""
WITH s AS ({STANDARDIZED_STANDINGS_SQL})
SELECT season, participant, src_row, points,
       row_number() OVER (PARTITION BY season ORDER BY points, src_row) AS display_order,
       row_number() OVER (PARTITION BY season ORDER BY points DESC, src_row) = 1 AS is_leader
FROM s WHERE kind = 'team' AND points > 0
"""

CHAMPIONSHIP_LEADERS_SQL = f"""
WITH s AS ({STANDARDIZED_STANDINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY season, kind ORDER BY points DESC, src_row) AS rk
      FROM s WHERE points > 0)
SELECT season, kind, participant, points FROM r WHERE rk = 1
"""
