"""Race, season and circuit reports over a whole archive folder.

Each function takes ``(spark, root)``, where ``root`` holds the loaded tables, and
returns the report for every race (or season, or circuit) of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import archive as AR
from pitlane.operators import commentary as C
from pitlane.operators import laps as L
from pitlane.operators import pace as P
from pitlane.operators import positions as POS
from pitlane.operators import rating as R
from pitlane.operators import sectors as S
from pitlane.operators import standardize as STD
from pitlane.operators import standings as ST
from pitlane.operators import summary as SUM
from pitlane.operators import weather as W
from pitlane.plans.archive import open_archive


# ---------------------------------------------------------------- standardization


def standardize_lap_rows(spark: SparkSession, root: str) -> DataFrame:
    """Canonical laps: latest delivery per file, clocks and sectors parsed, sector units repaired per file, unusable rows dropped."""
    return open_archive(spark, root).laps


def standardize_session_results(spark: SparkSession, root: str) -> DataFrame:
    """Canonical results: latest delivery, numerals and times parsed, names title-cased, one best-placed row per race, session and car."""
    return open_archive(spark, root).results


def standardize_weather(spark: SparkSession, root: str) -> DataFrame:
    """Canonical weather: one row per reading with a UTC time and numeric temperatures."""
    return open_archive(spark, root).weather


def standardize_standings(spark: SparkSession, root: str) -> DataFrame:
    """Canonical championship rows of each season's current driver and team files."""
    return open_archive(spark, root).standings


def lap_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lap rows that standardization drops, with the first unreadable field."""
    return STD.lap_quarantine(open_archive(spark, root).raw("lap_rows"))


def results_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Result rows that standardization drops: no car number, or a duplicate car."""
    return STD.results_quarantine(open_archive(spark, root).raw("session_results"))


def sector_unit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per lap file and sector: the median that decided the unit repair and the factor applied."""
    return STD.sector_unit_audit(open_archive(spark, root).raw("lap_rows"))


def race_roster(spark: SparkSession, root: str) -> DataFrame:
    """Entered cars of each race: number, driver name and official finishing position."""
    return open_archive(spark, root).roster


# ---------------------------------------------------------------- pace and movers


def session_times_wide(spark: SparkSession, root: str) -> DataFrame:
    """Practice, qualifying and race best laps side by side per entered car."""
    return P.session_times_wide(open_archive(spark, root).results)


def pace_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Session best laps as rows per entered car, with the race-minus-qualifying gap."""
    return P.pace_evolution(open_archive(spark, root).results)


def pace_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Race against qualifying best lap per car, against the race's mean change, reissued results included."""
    return P.pace_degradation(open_archive(spark, root).reissued)


def biggest_movers(spark: SparkSession, root: str) -> DataFrame:
    """Places gained from qualifying to the official finish, with a verdict."""
    return open_archive(spark, root).movers


def fastest_race_lap(spark: SparkSession, root: str) -> DataFrame:
    """The car with the fastest official race lap of each race, reissued results included."""
    return P.fastest_race_lap(open_archive(spark, root).reissued)


def top_mover(spark: SparkSession, root: str) -> DataFrame:
    """The car that gained most places in each race."""
    return P.top_mover(open_archive(spark, root).movers)


def pace_range(spark: SparkSession, root: str) -> DataFrame:
    """Fastest and slowest session best lap per car."""
    return P.pace_range(P.pace_evolution(open_archive(spark, root).results))


def race_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each car's best-lap gap to the session best and to the car ahead in the classification, reissued results included."""
    return P.session_gaps(open_archive(spark, root).reissued)


def qualifying_gap_to_pole(spark: SparkSession, root: str) -> DataFrame:
    """Each qualifier's gap to pole in seconds and percent, with the qualifying order."""
    return P.qualifying_gap_to_pole(open_archive(spark, root).results)


# ---------------------------------------------------------------- running order


def lap_positions(spark: SparkSession, root: str) -> DataFrame:
    """Lap-by-lap running order of every classified car."""
    return open_archive(spark, root).positions


def race_story(spark: SparkSession, root: str) -> DataFrame:
    """Position after the first and last recorded laps, best position and road podium per car."""
    return open_archive(spark, root).story


def podium_traces(spark: SparkSession, root: str) -> DataFrame:
    """Full position traces of the road podium cars, flagging laps led."""
    return POS.podium_traces(open_archive(spark, root).positions)


def pit_stop_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every pit lap with the position held at its end."""
    return POS.pit_stop_positions(open_archive(spark, root).positions)


def lap_gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Gap to the leader and to the car ahead at the end of every lap."""
    return POS.lap_gap_to_leader(open_archive(spark, root).positions)


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places gained or lost on every lap against the car's previous lap."""
    return POS.position_changes(open_archive(spark, root).positions)


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Laps led per car with the first and last lap led."""
    return POS.laps_led(open_archive(spark, root).positions)


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops, pit time, first stop lap and places lost over stop laps per car."""
    return POS.pit_stop_summary(open_archive(spark, root).positions)


def overtake_log(spark: SparkSession, root: str) -> DataFrame:
    """Who passed whom on which lap, telling passes in the pits from those on track."""
    return POS.overtake_log(open_archive(spark, root).positions)


# ---------------------------------------------------------------- lap times and consistency


def clean_laps(spark: SparkSession, root: str) -> DataFrame:
    """Representative racing laps per car with its pre-filter median."""
    return open_archive(spark, root).clean


def consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Median clean lap, IQR against the grid, verdict, pace rank and top-ten flag per car."""
    return open_archive(spark, root).consistency


def ranked_clean_laps(spark: SparkSession, root: str) -> DataFrame:
    """Clean laps annotated with the driver's median, pace rank and top-ten flag."""
    a = open_archive(spark, root)
    return L.ranked_clean_laps(a.clean, a.consistency)


def lap_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of each car's clean laps."""
    return L.lap_box_stats(open_archive(spark, root).clean)


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """Clean-lap count and median clean lap per car and stint between pit stops."""
    return L.stint_pace(open_archive(spark, root).positions)


def tyre_degradation_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of clean lap time over the race per car."""
    return L.tyre_degradation_slope(open_archive(spark, root).clean)


def iterative_lap_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    """Racing laps left after repeated three-sigma trimming per car."""
    return L.iterative_lap_outlier_trim(open_archive(spark, root).positions)


# ---------------------------------------------------------------- sectors


def best_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Best time per sector per car, for cars with three valid sector bests."""
    return open_archive(spark, root).best_sectors


def ultimate_lap(spark: SparkSession, root: str) -> DataFrame:
    """Sector rows per car with the theoretical and official best laps."""
    return open_archive(spark, root).ultimate


def lap_execution(spark: SparkSession, root: str) -> DataFrame:
    """Gap and execution score of the official best lap against the theoretical best."""
    return open_archive(spark, root).execution


def sector_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The fastest entered car in each sector of each race."""
    a = open_archive(spark, root)
    return S.sector_leaders(a.best_sectors, a.roster)


def field_theoretical_best(spark: SparkSession, root: str) -> DataFrame:
    """The field's fastest sectors, their sum and the gap to the fastest race lap, reissued results included."""
    a = open_archive(spark, root)
    return S.field_theoretical_best(a.best_sectors, STD.race_roster(a.reissued), P.fastest_race_lap(a.reissued))


# ---------------------------------------------------------------- weather


def weather_series(spark: SparkSession, root: str) -> DataFrame:
    """Track and air temperature as one long series per race."""
    return W.weather_series(open_archive(spark, root).weather)


def race_conditions_pace(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperatures next to the pooled median clean lap per race."""
    return open_archive(spark, root).conditions


def circuit_season_pace(spark: SparkSession, root: str) -> DataFrame:
    """Median of race field medians per circuit and year."""
    return W.circuit_season_pace(open_archive(spark, root).conditions)


def track_temp_band_pace(spark: SparkSession, root: str) -> DataFrame:
    """Race pace per circuit in 5 degree bands of mean track temperature."""
    return W.track_temp_band_pace(open_archive(spark, root).conditions)


def weather_pace_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and slope of race pace on mean track temperature per circuit."""
    return W.weather_pace_correlation(open_archive(spark, root).conditions)


def weather_pace_anova(spark: SparkSession, root: str) -> DataFrame:
    """One-way analysis of variance of race pace across temperature bands per circuit."""
    return W.weather_pace_anova(open_archive(spark, root).conditions)


# ---------------------------------------------------------------- standings


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Scoring drivers against the season's scoring average, with display order."""
    return ST.driver_standings(open_archive(spark, root).standings)


def team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Scoring teams with display order and the season leader flag."""
    return ST.team_standings(open_archive(spark, root).standings)


def championship_commentary(spark: SparkSession, root: str) -> DataFrame:
    """Notes on both championships of every season: the leaders, the scoring average, and each driver against it."""
    archive = open_archive(spark, root)
    return C.championship_commentary(archive.roster, archive.standings)


def championship_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The leading driver and team of every season."""
    return ST.championship_leaders(open_archive(spark, root).standings)


def roster_standings_match(spark: SparkSession, root: str) -> DataFrame:
    """Race drivers matched to the season's driver championship by a loose name key."""
    a = open_archive(spark, root)
    return ST.roster_standings_match(a.roster, a.standings)


# ---------------------------------------------------------------- summaries and text


def driver_race_summary(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per entered car per race combining the race reports."""
    a = open_archive(spark, root).by_car()
    return SUM.driver_race_summary(a.roster, a.movers, a.degradation, a.story, a.consistency, a.execution)


def driver_career_view(spark: SparkSession, root: str, driver: str | None = None, flag: bool = False) -> DataFrame:
    """One driver's summary rows in every race entered (all rows without a driver); with
    ``flag``, the whole field with the driver's rows marked in ``is_focus``."""
    return SUM.driver_career_view(driver_race_summary(spark, root), driver, flag)


def season_driver_summary(spark: SparkSession, root: str) -> DataFrame:
    """Season totals per car number: races, wins, podiums, best finish, averages."""
    a = open_archive(spark, root)
    return SUM.season_driver_summary(a.roster, a.movers, a.consistency)


def race_driver_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted driver names entered in each race."""
    return SUM.race_driver_list(open_archive(spark, root).roster)


def driver_photo_match(spark: SparkSession, root: str) -> DataFrame:
    """Each race driver's photo file by a loose name key."""
    a = open_archive(spark, root)
    return SUM.driver_photo_match(a.roster, a.raw("driver_photos"))


def report_value_labels(spark: SparkSession, root: str) -> DataFrame:
    """The value labels printed beside the race report charts per car."""
    a = open_archive(spark, root).by_car()
    return C.report_value_labels(a.roster, a.degradation, a.movers, a.consistency, a.ultimate)


def report_display_order(spark: SparkSession, root: str) -> DataFrame:
    """The order in which each race chart lists its cars."""
    a = open_archive(spark, root).by_car()
    return SUM.report_display_order(P.pace_evolution(a.results), a.movers, a.consistency, a.ultimate)


def driver_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Season duels of every two cars that met: who finished and qualified ahead, and their difference in pace."""
    a = open_archive(spark, root)
    return SUM.driver_head_to_head(P.car_sessions(a.results), a.consistency)


def driver_pace_rating(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's race pace over all seasons and circuits, corrected for how fast each race was."""
    return R.driver_pace_rating(open_archive(spark, root).consistency)


def race_commentary(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based notes per race and per driver for pace, movers, story, consistency and sectors."""
    a = open_archive(spark, root).by_car()
    return C.race_commentary(
        a.degradation, a.fastest, a.movers, P.top_mover(a.movers), a.story, a.consistency, a.execution
    )


# ---------------------------------------------------------------- archive-wide


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """The fastest clean lap ever recorded at each circuit."""
    return AR.circuit_lap_records(open_archive(spark, root).clean)


def circuit_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile clean laps per circuit."""
    return AR.circuit_lap_time_quantiles(open_archive(spark, root).clean)


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drivers and races per circuit."""
    return AR.distinct_drivers_per_circuit(open_archive(spark, root).roster)


def circuit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Races and seasons per catalogued circuit, plus circuits missing from the catalogue."""
    a = open_archive(spark, root)
    return AR.circuit_coverage(a.raw("circuits"), a.raw("lap_rows"), a.raw("session_results"))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and superseded deliveries per table and source file."""
    a = open_archive(spark, root)
    return AR.duplicate_row_report(
        a.raw("lap_rows"), a.raw("session_results"), a.raw("weather_readings"), a.raw("championship_points")
    )


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Lap and result files delivered more than a week after the race's last weather reading."""
    a = open_archive(spark, root)
    return AR.late_delivery_report(a.raw("lap_rows"), a.raw("session_results"), a.weather)


# ---------------------------------------------------------------- further analyses


def sector_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Count, best, median and IQR of each sector time over a car's clean laps."""
    return L.sector_consistency(open_archive(spark, root).running)


def driver_circuit_form(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's record at each circuit over all seasons."""
    a = open_archive(spark, root)
    return SUM.driver_circuit_form(a.roster, a.movers)
