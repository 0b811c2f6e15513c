"""Archive-wide views: circuit records and lap-time quantiles, distinct drivers per
circuit, coverage against the circuit catalogue, delivery quality and late files.

One circuit hosts about a tenth of all races, so circuit-level results are plain
aggregations with map-side partial aggregation (``min_by``, ``percentile_approx``,
counts): a hot circuit is combined inside each task before any row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.operators.weather import season_year

K = RACE_KEY
QUANTILE_ACCURACY = 10000  # rank error about 1/10000 of the laps, well inside 1%


def circuit_lap_records(clean: DataFrame) -> DataFrame:
    """The fastest clean lap ever recorded at each circuit and who set it.

    Ties go to the smaller season (binary order), race number, car number and lap number.
    """
    order = F.struct("lap_time", "season", "race_no", "number", "lap_number")
    rec = clean.groupBy("circuit").agg(
        F.min_by(F.struct("season", "race_no", "number", "driver_name", "lap_number", "lap_time"), order).alias("r")
    )
    return rec.select("circuit", "r.season", "r.race_no", "r.number", "r.driver_name", "r.lap_number", "r.lap_time")


def circuit_lap_time_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of all clean lap times per circuit."""
    q = clean.groupBy("circuit").agg(
        F.count("*").alias("laps"),
        F.percentile_approx("lap_time", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("circuit", "laps", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def distinct_drivers_per_circuit(roster: DataFrame) -> DataFrame:
    """Distinct drivers and races per circuit.

    The count is exact: distinct (circuit, driver) pairs are few and are combined
    map-side before the shuffle, so an exact count costs about what a sketch does and
    stays within any error bound.
    """
    drivers = roster.select("circuit", "driver_name").distinct().groupBy("circuit").agg(
        F.count("driver_name").cast("double").alias("drivers_est")
    )
    races = roster.select(*K).distinct().groupBy("circuit").agg(F.count("*").alias("races"))
    return races.join(drivers, "circuit", "left").select(
        "circuit", "races", F.coalesce(F.col("drivers_est"), F.lit(0.0)).alias("drivers_est")
    )


def circuit_coverage(circuits: DataFrame, lap_rows: DataFrame, session_results: DataFrame) -> DataFrame:
    """Races and seasons per catalogued circuit, plus circuits named by race folders but
    missing from the catalogue (all deliveries counted)."""
    races = lap_rows.select(*K).union(session_results.select(*K)).distinct()
    per_circuit = races.groupBy("circuit").agg(
        F.count("*").alias("races"),
        F.count_distinct("season").alias("seasons"),
        F.min(season_year(F.col("season"))).alias("first_year"),
        F.max(season_year(F.col("season"))).alias("last_year"),
    )
    catalogue = circuits.select(F.col("slug").alias("circuit"), "name", "length_km", F.lit(True).alias("known"))
    joined = catalogue.join(per_circuit, "circuit", "full_outer")
    return joined.select(
        "circuit",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "name",
        "length_km",
        F.coalesce(F.col("races"), F.lit(0)).alias("races"),
        F.coalesce(F.col("seasons"), F.lit(0)).alias("seasons"),
        "first_year",
        "last_year",
    )


def _file_quality(raw: DataFrame, table_name: str, all_current: bool = False) -> DataFrame:
    cols = raw.columns
    # exact copies: group on every column (nulls compare equal in grouping); copies are
    # combined map-side, and each file's latest delivery is a partial aggregation too,
    # so a file delivered or repeated many times is never gathered into one task
    distinct_rows = raw.groupBy(*cols).agg(F.count("*").alias("_copies"))
    latest = raw.groupBy("source_file").agg(F.max("loaded_at").alias("_latest"))
    marked = distinct_rows.join(latest, "source_file").withColumn("_old", F.col("loaded_at") < F.col("_latest"))
    per_file = marked.groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count("*")).alias("repeats"),
        F.count(F.when(F.col("_old"), 1)).alias("superseded"),
        F.count_distinct("loaded_at").alias("deliveries"),
    )
    if all_current:
        per_file = per_file.withColumn("superseded", F.lit(0).cast("bigint")).withColumn(
            "deliveries", F.lit(1).cast("bigint")
        )
    return per_file.select(
        F.lit(table_name).alias("table_name"), "source_file", "rows", "repeats", "superseded", "deliveries"
    )


def duplicate_row_report(
    lap_rows: DataFrame, session_results: DataFrame, weather_readings: DataFrame, championship_points: DataFrame
) -> DataFrame:
    """Exact repeated rows and superseded deliveries per table and source file."""
    return (
        _file_quality(lap_rows, "lap_rows")
        .unionByName(_file_quality(session_results, "session_results"))
        .unionByName(_file_quality(weather_readings, "weather_readings", all_current=True))
        .unionByName(_file_quality(championship_points, "championship_points"))
    )


def late_delivery_report(
    lap_rows: DataFrame, session_results: DataFrame, weather: DataFrame, days: int = 7
) -> DataFrame:
    """Lap and result files whose current delivery came more than ``days`` after the
    race's last weather reading."""
    race_end = weather.filter(F.col("time").isNotNull()).groupBy(*K).agg(F.max("time").alias("race_end"))
    files = (
        lap_rows.select(*K, "source_file", "loaded_at")
        .union(session_results.select(*K, "source_file", "loaded_at"))
        .groupBy(*K, "source_file")
        .agg(F.max("loaded_at").alias("delivered_at"))
    )
    joined = files.join(race_end, K, "inner")
    # compare instants in microseconds: calendar-day arithmetic would follow the session
    # time zone's daylight-saving changes
    gap = F.unix_micros("delivered_at") - F.unix_micros("race_end")
    late = joined.filter(gap > F.lit(int(days) * 86_400_000_000))
    return late.select(*K, "source_file", "race_end", "delivered_at", (gap / F.lit(3.6e9)).alias("delay_hours"))
