"""Live race views computed from the current laps: leaderboard and fastest laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.operators.laps import racing_laps

K = RACE_KEY


def race_leaderboard(positions: DataFrame) -> DataFrame:
    """Per car: laps completed, last elapsed clock, classification, laps down and gap.

    Classification is by laps descending, then last elapsed clock, then car number. The
    gap to the leader is given only for cars on the leader's lap.
    """
    order = F.struct("lap_number", "elapsed_seconds", "src_row")
    last = positions.groupBy(*K, "number", "driver_name").agg(
        F.max_by(F.struct(F.col("lap_number").alias("laps"), F.col("elapsed_seconds").alias("last_elapsed")), order).alias(
            "l"
        )
    )
    cars = last.select(*K, "number", "driver_name", "l.laps", "l.last_elapsed")
    race = Window.partitionBy(*K).orderBy(F.col("laps").desc(), F.col("last_elapsed").asc(), F.col("number").asc())
    ranked = cars.withColumn("position", F.row_number().over(race).cast("bigint"))
    leader_laps = F.first("laps").over(race)
    leader_elapsed = F.first("last_elapsed").over(race)
    return ranked.select(
        *K,
        "number",
        "driver_name",
        "laps",
        "last_elapsed",
        "position",
        (leader_laps - F.col("laps")).alias("laps_down"),
        F.when(F.col("laps") == leader_laps, F.col("last_elapsed") - leader_elapsed).alias("gap_to_leader"),
    )


def fastest_laps(positions: DataFrame) -> DataFrame:
    """Each car's fastest racing lap (after lap 1, positive time); ties to the smaller lap."""
    laps = racing_laps(positions)
    best = laps.groupBy(*K, "number", "driver_name").agg(
        F.min_by(F.struct("lap_time", "lap_number"), F.struct("lap_time", "lap_number")).alias("b")
    )
    return best.select(*K, "number", "driver_name", F.col("b.lap_time").alias("best_lap"), F.col("b.lap_number").alias("best_lap_number"))


def weather_windows(weather: DataFrame, minutes: int = 5) -> DataFrame:
    """Weather summaries per race in fixed windows aligned to whole multiples of UTC time."""
    timed = weather.filter(F.col("time").isNotNull())
    w = timed.groupBy(*K, F.window("time", f"{minutes} minutes").alias("w")).agg(
        F.count("*").alias("readings"),
        F.avg("air_temp").alias("mean_air"),
        F.avg("track_temp").alias("mean_track"),
        F.max("track_temp").alias("max_track"),
    )
    return w.select(
        *K,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "mean_air",
        "mean_track",
        "max_track",
    )
