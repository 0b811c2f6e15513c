"""Sector analysis: best sector times, the theoretical best lap and how close the
official best lap came to it.

Best sectors run over all laps of a car (lap 1 and pit laps included, nulls ignored).
One zero or negative sector best removes the car, as does a missing sector. Two
independent "times 60" repairs exist for files whose sectors were still in minutes:
per race for the sector chart and per car for the execution score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY

K = RACE_KEY
MINUTES_RATIO = 30.0
SECTOR_NAMES = ("Sector 1", "Sector 2", "Sector 3")


def best_sectors(laps: DataFrame) -> DataFrame:
    """Each car's best time per sector, for cars whose three bests exist and are > 0."""
    return with_valid_sectors(laps.groupBy(*K, "number").agg(*sector_figures()))


def sector_figures() -> list[F.Column]:
    """A car's best sectors, as aggregates of its laps."""
    return [F.min(f"s{i}").alias(f"best_s{i}") for i in (1, 2, 3)]


def with_valid_sectors(cars: DataFrame) -> DataFrame:
    return cars.filter((F.col("best_s1") > 0) & (F.col("best_s2") > 0) & (F.col("best_s3") > 0))


def sectors_with_actual(best: DataFrame, results: DataFrame) -> DataFrame:
    """Best sectors of entered cars with the driver name and official race best lap."""
    race = results.filter(F.col("session") == "Race").select(
        *K, "number", "driver_name", F.col("time_sec").alias("actual_best")
    )
    return best.join(race, K + ["number"], "inner")


def ultimate_lap(best_with_actual: DataFrame) -> DataFrame:
    """Three sector rows per car with the theoretical total and the official best lap.

    If the race's median official lap is more than 30 times its median theoretical lap,
    the sectors were in minutes: every sector and total of that race is multiplied by 60.
    """
    theory = best_with_actual.withColumn("total_theory", F.col("best_s1") + F.col("best_s2") + F.col("best_s3"))
    race = Window.partitionBy(*K)
    ratio = F.try_divide(F.median("actual_best").over(race), F.median("total_theory").over(race))
    scale = F.when(ratio > MINUTES_RATIO, F.lit(60.0)).otherwise(F.lit(1.0))
    scaled = theory.withColumn("_scale", scale)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("sector"), (F.col(f"best_s{i}") * F.col("_scale")).alias("sec_time"))
            for i, name in zip((1, 2, 3), SECTOR_NAMES)
        ]
    )
    return scaled.select(
        *K,
        "number",
        "driver_name",
        F.inline(rows),
        (F.col("total_theory") * F.col("_scale")).alias("total_theory"),
        "actual_best",
    )


def lap_execution(best_with_actual: DataFrame) -> DataFrame:
    """Theoretical best against official best per car: gap and execution score (%).

    The minutes repair is decided per car here. A null official lap gives null gap and
    score; the score is not capped at 100.
    """
    theory = F.col("best_s1") + F.col("best_s2") + F.col("best_s3")
    actual = F.col("actual_best")
    repaired = F.when(F.try_divide(actual, theory) > MINUTES_RATIO, theory * 60).otherwise(theory)
    out = best_with_actual.select(*K, "number", "driver_name", repaired.alias("theoretical_best"), "actual_best")
    return out.select(
        "*",
        (F.col("actual_best") - F.col("theoretical_best")).alias("gap"),
        F.bround(F.try_divide(100 * F.col("theoretical_best"), F.col("actual_best")), 1).alias("execution_pct"),
    )


def sector_leaders(best: DataFrame, roster: DataFrame) -> DataFrame:
    """Per race and sector, the entered car with the fastest best sector; ties to the smaller number."""
    entered = best.join(roster.select(*K, "number", "driver_name"), K + ["number"], "inner")
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("sector"), F.col(f"best_s{i}").alias("sec_time"))
            for i, name in zip((1, 2, 3), SECTOR_NAMES)
        ]
    )
    long = entered.select(*K, "number", "driver_name", F.inline(rows))
    lead = long.groupBy(*K, "sector").agg(
        F.min_by(F.struct("number", "driver_name", "sec_time"), F.struct("sec_time", "number")).alias("b")
    )
    return lead.select(*K, "b.number", "b.driver_name", "sector", "b.sec_time")


def field_theoretical_best(best: DataFrame, roster: DataFrame, fastest: DataFrame) -> DataFrame:
    """Per race: the field's fastest sectors, their sum and the gap to the fastest race lap."""
    entered = best.join(roster.select(*K, "number"), K + ["number"], "left_semi")
    field = entered.groupBy(*K).agg(
        F.min("best_s1").alias("field_s1"), F.min("best_s2").alias("field_s2"), F.min("best_s3").alias("field_s3")
    )
    field = field.withColumn("field_theory", F.col("field_s1") + F.col("field_s2") + F.col("field_s3"))
    fl = fastest.select(*K, F.col("lap_time").alias("fastest_lap"))
    return field.join(fl, K, "left").select(
        *K,
        "field_s1",
        "field_s2",
        "field_s3",
        "field_theory",
        "fastest_lap",
        (F.col("fastest_lap") - F.col("field_theory")).alias("gap"),
    )
