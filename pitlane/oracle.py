"""Query name to DuckDB SQL that states what the query returns (see ``pitlane.sql``)."""

from pitlane.sql import archive as A
from pitlane.sql import laps as L
from pitlane.sql import pace as P
from pitlane.sql import positions as POS
from pitlane.sql import sectors as S
from pitlane.sql import standings as ST
from pitlane.sql import summary as SUM
from pitlane.sql import weather as W
from pitlane.sql.timing_files import TIMING_FILE_CATALOG_SQL

ORACLE_SQL = {
    "standardize_lap_rows": L.STANDARDIZED_LAPS_SQL,
    "standardize_session_results": L.STANDARDIZED_RESULTS_SQL,
    "standardize_weather": W.STANDARDIZED_WEATHER_SQL,
    "standardize_standings": ST.STANDARDIZED_STANDINGS_SQL,
    "lap_quarantine": A.LAP_QUARANTINE_SQL,
    "results_quarantine": A.RESULTS_QUARANTINE_SQL,
    "sector_unit_audit": A.SECTOR_UNIT_AUDIT_SQL,
    "upsert_lap_deliveries": L.STANDARDIZED_LAPS_SQL,
    "upsert_result_deliveries": L.STANDARDIZED_RESULTS_SQL,
    "race_roster": L.RACE_ROSTER_SQL,
    "session_times_wide": P.SESSION_TIMES_WIDE_SQL,
    "pace_evolution": P.PACE_EVOLUTION_SQL,
    "pace_degradation": P.REISSUED_PACE_DEGRADATION_SQL,
    "biggest_movers": P.BIGGEST_MOVERS_SQL,
    "fastest_race_lap": P.REISSUED_FASTEST_RACE_LAP_SQL,
    "top_mover": P.TOP_MOVER_SQL,
    "pace_range": P.PACE_RANGE_SQL,
    "qualifying_gap_to_pole": P.QUALIFYING_GAP_TO_POLE_SQL,
    "lap_positions": L.LAP_POSITIONS_SQL,
    "race_story": POS.RACE_STORY_SQL,
    "podium_traces": POS.PODIUM_TRACES_SQL,
    "pit_stop_positions": POS.PIT_STOP_POSITIONS_SQL,
    "lap_gap_to_leader": POS.LAP_GAP_TO_LEADER_SQL,
    "position_changes": POS.POSITION_CHANGES_SQL,
    "laps_led": POS.LAPS_LED_SQL,
    "overtake_log": POS.OVERTAKE_LOG_SQL,
    "pit_stop_summary": POS.PIT_STOP_SUMMARY_SQL,
    "clean_laps": L.CLEAN_LAPS_SQL,
    "consistency_report": L.CONSISTENCY_REPORT_SQL,
    "ranked_clean_laps": POS.RANKED_CLEAN_LAPS_SQL,
    "lap_box_stats": POS.LAP_BOX_STATS_SQL,
    "stint_pace": POS.STINT_PACE_SQL,
    "tyre_degradation_slope": POS.TYRE_DEGRADATION_SLOPE_SQL,
    "best_sectors": S.BEST_SECTORS_SQL,
    "ultimate_lap": S.ULTIMATE_LAP_SQL,
    "lap_execution": S.LAP_EXECUTION_SQL,
    "sector_leaders": S.SECTOR_LEADERS_SQL,
    "field_theoretical_best": S.REISSUED_FIELD_THEORETICAL_BEST_SQL,
    "weather_series": W.WEATHER_SERIES_SQL,
    "race_conditions_pace": W.RACE_CONDITIONS_PACE_SQL,
    "circuit_season_pace": W.CIRCUIT_SEASON_PACE_SQL,
    "track_temp_band_pace": W.TRACK_TEMP_BAND_PACE_SQL,
    "weather_pace_correlation": W.WEATHER_PACE_CORRELATION_SQL,
    "weather_pace_anova": W.WEATHER_PACE_ANOVA_SQL,
    "driver_standings": ST.DRIVER_STANDINGS_SQL,
    "team_standings": ST.TEAM_STANDINGS_SQL,
    "championship_leaders": ST.CHAMPIONSHIP_LEADERS_SQL,
    "roster_standings_match": A.ROSTER_STANDINGS_MATCH_SQL,
    "season_driver_summary": A.SEASON_DRIVER_SUMMARY_SQL,
    "driver_race_summary": SUM.DRIVER_RACE_SUMMARY_SQL,
    "driver_career_view": SUM.DRIVER_RACE_SUMMARY_SQL,
    "report_value_labels": SUM.REPORT_VALUE_LABELS_SQL,
    "report_display_order": SUM.REPORT_DISPLAY_ORDER_SQL,
    "driver_head_to_head": SUM.DRIVER_HEAD_TO_HEAD_SQL,
    "sector_consistency": SUM.SECTOR_CONSISTENCY_SQL,
    "driver_circuit_form": SUM.DRIVER_CIRCUIT_FORM_SQL,
    "race_driver_list": A.RACE_DRIVER_LIST_SQL,
    "driver_photo_match": A.DRIVER_PHOTO_MATCH_SQL,
    "circuit_lap_records": A.CIRCUIT_LAP_RECORDS_SQL,
    "approx_distinct_drivers": A.APPROX_DISTINCT_DRIVERS_SQL,
    "circuit_coverage": A.CIRCUIT_COVERAGE_SQL,
    "duplicate_row_report": A.DUPLICATE_ROW_REPORT_SQL,
    "late_delivery_report": A.LATE_DELIVERY_REPORT_SQL,
    "live_lap_positions": L.LAP_POSITIONS_SQL,
    "live_race_leaderboard": POS.LIVE_RACE_LEADERBOARD_SQL,
    "live_weather_windows": W.LIVE_WEATHER_WINDOWS_SQL,
    "live_fastest_laps": POS.LIVE_FASTEST_LAPS_SQL,
}
