"""Session pace: practice, qualifying and race best laps side by side, degradation from
qualifying to the race, and positions gained from the grid to the finish.

All of it is computed from the canonical results with one aggregation per race and
car; the race roster is the set of cars with a race row, so no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY

K = RACE_KEY
SESSIONS = ("Practice", "Qualifying", "Race")


def _in(session: str, value: str) -> F.Column:
    return F.max(F.when(F.col("session") == session, F.col(value)))


def car_sessions(results: DataFrame) -> DataFrame:
    """One row per roster car with its race name and position, its three session
    times and its qualifying position (each null when the session row is absent)."""
    per_car = results.groupBy(*K, "number").agg(
        F.max(F.when(F.col("session") == "Race", F.lit(True))).alias("_entered"),
        _in("Race", "driver_name").alias("driver_name"),
        _in("Race", "pos_num").alias("pos_num"),
        _in("Practice", "time_sec").alias("practice_time"),
        _in("Qualifying", "time_sec").alias("quali_time"),
        _in("Race", "time_sec").alias("race_time"),
        _in("Qualifying", "pos_num").alias("quali_pos"),
        F.max(F.when(F.col("session") == "Qualifying", F.lit(True))).alias("has_quali"),
    )
    return per_car.filter(F.col("_entered")).drop("_entered")


def session_times_wide(results: DataFrame) -> DataFrame:
    """Each entered car's practice, qualifying and race best times side by side."""
    return car_sessions(results).select(
        *K, "number", "driver_name", "pos_num", "practice_time", "quali_time", "race_time"
    )


def pace_evolution(results: DataFrame) -> DataFrame:
    """Session rows (Practice, Qualifying, Race) of each entered car with a positive
    time, with the race-minus-qualifying gap repeated on every row of the car."""
    wide = car_sessions(results).withColumn("gap_race_quali", F.col("race_time") - F.col("quali_time"))
    sessions = F.array(
        *[
            F.struct(F.lit(s).alias("session"), F.col(c).alias("lap_time"))
            for s, c in zip(SESSIONS, ("practice_time", "quali_time", "race_time"))
        ]
    )
    long = wide.select(*K, "number", "driver_name", "pos_num", "gap_race_quali", F.inline(sessions))
    return long.filter(F.col("lap_time") > 0).select(
        *K, "number", "driver_name", "pos_num", "session", "lap_time", "gap_race_quali"
    )


def pace_degradation(results: DataFrame) -> DataFrame:
    """Race best lap against qualifying best lap per car, against the race's mean change.

    The field mean includes the car itself; values are compared at 6 decimal places so
    that equal differences of doubles do not flip a verdict.
    """
    both = car_sessions(results).filter((F.col("quali_time") > 0) & (F.col("race_time") > 0))
    delta = both.withColumn("delta", F.col("race_time") - F.col("quali_time"))
    field = delta.withColumn("field_avg_delta", F.avg("delta").over(Window.partitionBy(*K)))
    verdict = F.when(
        F.round("delta", 6) < F.round("field_avg_delta", 6), F.lit("Better than Average")
    ).otherwise(F.lit("High Degradation"))
    return field.select(
        *K, "number", "driver_name", "quali_time", "race_time", "delta", "field_avg_delta", verdict.alias("verdict")
    )


def movers_verdict(gained: F.Column) -> F.Column:
    return F.when(gained > 0, F.lit("Aggressive")).when(gained == 0, F.lit("Stable")).otherwise(F.lit("Defensive"))


def biggest_movers(results: DataFrame) -> DataFrame:
    """Positions gained from qualifying position to official race position per car."""
    cars = car_sessions(results).filter(F.col("has_quali"))
    moved = cars.select(
        *K,
        "number",
        "driver_name",
        "quali_pos",
        F.col("pos_num").alias("race_pos"),
        (F.col("quali_pos") - F.col("pos_num")).alias("positions_gained"),
    ).filter(F.col("positions_gained").isNotNull())
    return moved.withColumn("verdict", movers_verdict(F.col("positions_gained")))


def fastest_race_lap(results: DataFrame) -> DataFrame:
    """Per race, the car with the fastest official race lap; ties to the smaller number."""
    race = car_sessions(results).filter(F.col("race_time") > 0)
    best = race.groupBy(*K).agg(
        F.min_by(
            F.struct("number", "driver_name", F.col("race_time").alias("lap_time")),
            F.struct(F.round("race_time", 6), "number"),
        ).alias("b")
    )
    return best.select(*K, "b.number", "b.driver_name", "b.lap_time")


def top_mover(movers: DataFrame) -> DataFrame:
    """Per race, the car that gained most places (even if nobody gained); ties to the smaller number."""
    best = movers.groupBy(*K).agg(
        F.max_by(
            F.struct("number", "driver_name", "positions_gained"),
            F.struct("positions_gained", (-F.col("number")).alias("neg_number")),
        ).alias("b")
    )
    return best.select(*K, "b.number", "b.driver_name", "b.positions_gained")


def pace_range(pace: DataFrame) -> DataFrame:
    """Each car's fastest and slowest session best lap, from pace evolution rows."""
    return pace.groupBy(*K, "number", "driver_name").agg(
        F.min("lap_time").alias("fastest"),
        F.max("lap_time").alias("slowest"),
        F.count("*").alias("sessions"),
    )


def qualifying_gap_to_pole(results: DataFrame) -> DataFrame:
    """Each qualifier's gap to the pole time of its race, in seconds and percent."""
    quali = results.filter((F.col("session") == "Qualifying") & (F.col("time_sec") > 0))
    race = Window.partitionBy(*K)
    out = quali.select(
        *K,
        "number",
        "driver_name",
        F.col("time_sec").alias("quali_time"),
        F.min("time_sec").over(race).alias("pole_time"),
        F.row_number().over(race.orderBy("time_sec", "number")).cast("bigint").alias("quali_rank"),
    )
    out = out.withColumn("gap", F.col("quali_time") - F.col("pole_time"))
    return out.select(
        *K,
        "number",
        "driver_name",
        "quali_time",
        "pole_time",
        "gap",
        (F.lit(100.0) * F.col("gap") / F.col("pole_time")).alias("gap_pct"),
        "quali_rank",
    )


def session_gaps(results: DataFrame) -> DataFrame:
    """Per car and session, the gap of its best lap to the session's best and to that of the
    car just before it in the classification. Best laps of zero or less count as missing."""
    session = Window.partitionBy(*K, "session")
    ahead = Window.partitionBy(*K, "session", F.col("pos_num").isNotNull()).orderBy("pos_num", "number")
    classified = F.col("pos_num").isNotNull()
    timed = results.withColumn("best_lap", F.when(F.col("time_sec") > 0, F.col("time_sec")))
    timed = timed.withColumns({
        "session_best": F.min("best_lap").over(session),
        "car_ahead": F.when(classified, F.lag("number").over(ahead)),
        "_lap_ahead": F.when(classified, F.lag("best_lap").over(ahead)),
    })
    return timed.select(
        *K, "session", "number", "driver_name", "pos_num", "best_lap", "session_best",
        (F.col("best_lap") - F.col("session_best")).alias("gap_to_best"), "car_ahead", (F.col("best_lap") - F.col("_lap_ahead")).alias("gap_ahead"),
    )
