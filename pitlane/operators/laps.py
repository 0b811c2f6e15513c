"""Lap times from the race clock, clean racing laps, and the pace and consistency
measures built on them.

Lap time is the difference of a car's elapsed clock to its previous recorded row, so a
missing lap makes the next difference span two laps. Clean laps drop the opening lap,
non-positive times and laps at or above 1.2 times the car's median; the median is taken
before those filters, so it includes pit laps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane import RACE_KEY
from pitlane.operators.positions import car_order

K = RACE_KEY
SLOW_LAP_FACTOR = 1.2
TOP_PACE = 10


def timed_laps(positions: DataFrame) -> DataFrame:
    """Lap-position rows with ``lap_time`` (whole clock on a car's first row) and
    ``stint`` (1 plus the car's pit laps on smaller lap numbers)."""
    prev = F.lag("elapsed_seconds", 1).over(car_order())
    pits_before = F.sum(F.when(F.col("pit_time") > 0, 1).otherwise(0)).over(
        Window.partitionBy(*K, "number").orderBy("lap_number").rangeBetween(Window.unboundedPreceding, -1)
    )
    return positions.withColumn("lap_time", F.col("elapsed_seconds") - F.coalesce(prev, F.lit(0.0))).withColumn(
        "stint", (F.coalesce(pits_before, F.lit(0)) + 1).cast("bigint")
    )


def racing_laps(positions: DataFrame) -> DataFrame:
    """Timed laps after the opening lap with a positive lap time (no median filter)."""
    return timed_laps(positions).filter((F.col("lap_number") > 1) & (F.col("lap_time") > 0))


def judged_laps(positions: DataFrame, factor: float = SLOW_LAP_FACTOR) -> DataFrame:
    """All timed laps, with ``is_clean`` true for the representative ones."""
    racing = F.when(F.col("lap_number") > 1, F.col("lap_time"))
    with_median = timed_laps(positions).withColumn("median_pace", F.median(racing).over(Window.partitionBy(*K, "number")))
    return with_median.withColumn("is_clean", (racing > 0) & (racing < factor * F.col("median_pace")))


def clean_laps_with_stint(positions: DataFrame, factor: float = SLOW_LAP_FACTOR) -> DataFrame:
    return judged_laps(positions, factor).filter("is_clean").drop("is_clean")


def clean_laps(positions: DataFrame, factor: float = SLOW_LAP_FACTOR) -> DataFrame:
    """Representative racing laps of every car with the car's pre-filter median."""
    return clean_laps_with_stint(positions, factor).select(
        *K, "number", "driver_name", "lap_number", "src_row", "lap_time", "median_pace"
    )


def consistency_report(clean: DataFrame, top: int = TOP_PACE) -> DataFrame:
    """Median clean lap and interquartile range per car, judged against the race's mean
    IQR and ranked by median pace (ties by name, then number)."""
    return ranked_consistency(clean.groupBy(*K, "number", "driver_name").agg(*pace_figures(F.col("lap_time"))), top)


def pace_figures(lap_time: F.Column) -> list[F.Column]:
    """A car's median clean lap and its quartiles, as aggregates of its clean lap times."""
    quartiles = F.percentile(lap_time, [0.25, 0.5, 0.75])
    return [quartiles[1].alias("median_lap"), (quartiles[2] - quartiles[0]).alias("iqr")]


def ranked_consistency(per_car: DataFrame, top: int = TOP_PACE) -> DataFrame:
    """Judge and rank the cars of each race by their ``pace_figures``."""
    race = Window.partitionBy(*K)
    ranked = per_car.withColumn("grid_avg_iqr", F.avg("iqr").over(race)).withColumn(
        "pace_rank",
        F.row_number().over(race.orderBy(F.round("median_lap", 6), "driver_name", "number")).cast("bigint"),
    )
    verdict = F.when(F.round("iqr", 6) < F.round("grid_avg_iqr", 6), F.lit("High Precision")).otherwise(
        F.lit("Erratic")
    )
    return ranked.select(
        *K,
        "number",
        "driver_name",
        "median_lap",
        "iqr",
        "grid_avg_iqr",
        verdict.alias("verdict"),
        "pace_rank",
        (F.col("pace_rank") <= top).alias("is_top10"),
    )


def ranked_clean_laps(clean: DataFrame, consistency: DataFrame) -> DataFrame:
    """Clean laps annotated with the driver's median clean lap, pace rank and top-ten flag."""
    ranks = consistency.select(*K, "number", "median_lap", "pace_rank", "is_top10")
    return clean.join(ranks, K + ["number"], "left").select(
        *K, "number", "driver_name", "lap_number", "src_row", "lap_time", "median_lap", "pace_rank", "is_top10"
    )


def lap_box_stats(clean: DataFrame) -> DataFrame:
    """Box-plot numbers per car: quartiles, whiskers within 1.5 IQR, outlier count."""
    car = Window.partitionBy(*K, "number")
    q = F.percentile("lap_time", [0.25, 0.5, 0.75]).over(car)
    with_q = clean.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    t = F.col("lap_time")
    return with_q.groupBy(*K, "number", "driver_name").agg(
        F.count("*").alias("laps"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(t >= low, t)).alias("lower_whisker"),
        F.max(F.when(t <= high, t)).alias("upper_whisker"),
        F.count(F.when((t < low) | (t > high), 1)).alias("outliers"),
    )


def stint_pace(positions: DataFrame) -> DataFrame:
    """Clean-lap count and median clean lap per car and stint between pit stops."""
    clean = clean_laps_with_stint(positions)
    return clean.groupBy(*K, "number", "driver_name", "stint").agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count("*").alias("clean_laps"),
        F.median("lap_time").alias("median_lap"),
    )


def tyre_degradation_slope(clean: DataFrame, min_laps: int = 3) -> DataFrame:
    """Least-squares trend of clean lap time on lap number per car (seconds per lap)."""
    fit = clean.groupBy(*K, "number", "driver_name").agg(
        F.count("*").alias("laps"),
        F.min("lap_number").alias("_lo"),
        F.max("lap_number").alias("_hi"),
        F.regr_slope("lap_time", "lap_number").alias("slope"),
        F.regr_intercept("lap_time", "lap_number").alias("intercept"),
    )
    return fit.filter((F.col("laps") >= min_laps) & (F.col("_lo") < F.col("_hi"))).select(
        *K, "number", "driver_name", "laps", "slope", "intercept"
    )


_TRIM_SCHEMA = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("circuit", T.StringType()),
        T.StructField("race_no", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("lap_number", T.LongType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("lap_time", T.DoubleType()),
        T.StructField("iterations", T.LongType()),
    ]
)


def iterative_lap_outlier_trim(positions: DataFrame, z: float = 3.0) -> DataFrame:
    """Repeated z-score trimming per car until a pass drops nothing or fewer than three
    laps remain, starting from racing laps (lap > 1, positive time).

    The repetition is a loop, which column expressions cannot state, so it runs in
    ``applyInPandas``. Groups are whole races (bounded: the cars and laps of one race)
    and every pass trims all cars of the race at once with a few numpy sums by car.
    """
    laps = racing_laps(positions).select(*K, "number", "driver_name", "lap_number", "src_row", "lap_time")
    columns = [f.name for f in _TRIM_SCHEMA.fields if f.name != "iterations"]

    def trim_race(pdf: pd.DataFrame) -> pd.DataFrame:
        # self-contained so that it is shipped to executors by value
        numbers, car = np.unique(pdf["number"].to_numpy(), return_inverse=True)
        times = pdf["lap_time"].to_numpy(dtype=float)
        keep = np.ones(len(pdf), dtype=bool)
        passes = np.zeros(len(numbers), dtype="int64")
        active = np.ones(len(numbers), dtype=bool)

        def per_car(values: np.ndarray) -> np.ndarray:
            return np.bincount(car, np.where(keep, values, 0.0), len(numbers))

        while active.any():
            left = per_car(np.ones(len(times)))
            off = times - (per_car(times) / np.maximum(left, 1))[car]
            sd = np.sqrt(per_car(off**2) / np.maximum(left - 1, 1))
            out = keep & (active & (left >= 3))[car] & (np.abs(off) > z * sd[car]) & (sd[car] > 0)
            active = np.bincount(car[out], minlength=len(numbers)) > 0
            passes += active
            keep &= ~out
        return pdf.loc[keep, columns].assign(iterations=passes[car[keep]])

    return laps.groupBy(*K).applyInPandas(trim_race, schema=_TRIM_SCHEMA)


def sector_consistency(running: DataFrame) -> DataFrame:
    """Per car and sector over its clean laps: lap count, best, median and interquartile
    range of the sector time, showing where a driver loses time lap to lap.

    ``running`` is the running order with the sector times of each lap; laps without a time
    in a sector do not count for it.
    """
    long = clean_laps_with_stint(running).filter(F.col("src_row").isNotNull()).select(
        *K,
        "number",
        "driver_name",
        F.inline(
            F.array(*[F.struct(F.lit(i).cast("bigint").alias("sector"), F.col(f"s{i}").alias("sec_time")) for i in (1, 2, 3)])
        ),
    ).filter(F.col("sec_time").isNotNull())
    per = long.groupBy(*K, "number", "driver_name", "sector").agg(
        F.count("*").alias("laps"),
        F.min("sec_time").alias("best"),
        F.percentile("sec_time", [0.25, 0.5, 0.75]).alias("_q"),
    )
    return per.select(
        *K, "number", "driver_name", "sector", "laps", "best", F.col("_q")[1].alias("median"), (F.col("_q")[2] - F.col("_q")[0]).alias("iqr")
    )
