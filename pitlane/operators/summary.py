"""Per-car and per-season summaries that combine the race reports, the driver list
used for selection, and the match of driver names to photo files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.functions.text import file_name_key, name_key
from pitlane.operators.laps import judged_laps, pace_figures
from pitlane.operators.positions import story_figures, with_podium_flag
from pitlane.operators.sectors import sector_figures

K = RACE_KEY
CAR = K + ["number"]

SUMMARY_COLUMNS = CAR + [
    "driver_name",
    "race_pos",
    "quali_pos",
    "positions_gained",
    "delta",
    "start_pos",
    "end_pos",
    "median_lap",
    "iqr",
    "pace_rank",
    "theoretical_best",
    "execution_pct",
]


def car_figures(running: DataFrame) -> DataFrame:
    """One row per car and race with all that the reports tell of its laps: running positions,
    median and spread of the clean laps, and best sectors.

    ``running`` is the running order with the sector times of each lap, which is gone through
    once for all of them.
    """
    laps = with_podium_flag(judged_laps(running))
    clean_time = F.when(F.col("is_clean"), F.col("lap_time"))
    return laps.groupBy(*CAR, "driver_name").agg(*story_figures(), *pace_figures(clean_time), *sector_figures())


def driver_race_summary(
    roster: DataFrame,
    movers: DataFrame,
    degradation: DataFrame,
    story: DataFrame,
    consistency: DataFrame,
    execution: DataFrame,
) -> DataFrame:
    """One wide row per entered car per race: grid, result, pace change, road
    positions, consistency and lap execution (null where a report has no row)."""
    out = roster.select(*CAR, "driver_name", F.col("pos_num").alias("race_pos"))
    parts = [
        movers.select(*CAR, "quali_pos", "positions_gained"),
        degradation.select(*CAR, "delta"),
        story.select(*CAR, "start_pos", "end_pos"),
        consistency.select(*CAR, "median_lap", "iqr", "pace_rank"),
        execution.select(*CAR, "theoretical_best", "execution_pct"),
    ]
    for part in parts:
        out = out.join(part, CAR, "left")
    return out.select(*SUMMARY_COLUMNS)


def driver_career_view(summary: DataFrame, driver: str | None = None, flag: bool = False) -> DataFrame:
    """One driver's summary rows in every race entered; ``None`` keeps the whole field.

    With ``flag`` every row is kept and ``is_focus`` marks the driver's rows instead, for
    views that highlight one driver within the field. The filter or flag is applied after
    the summary, so field averages include every car.
    """
    if flag:
        focus = F.lit(False) if driver is None else F.col("driver_name") == F.lit(driver)
        return summary.withColumn("is_focus", F.coalesce(focus, F.lit(False)))
    return summary if driver is None else summary.filter(F.col("driver_name") == F.lit(driver))


def season_driver_summary(roster: DataFrame, movers: DataFrame, consistency: DataFrame) -> DataFrame:
    """Season totals per car number over all circuits and races of the season."""
    base = roster.groupBy("season", "number").agg(
        F.count("*").alias("races"),
        F.count(F.when(F.col("pos_num") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("pos_num").between(1, 3), 1)).alias("podiums"),
        F.min("pos_num").alias("best_finish"),
    )
    gained = movers.groupBy("season", "number").agg(F.avg("positions_gained").alias("avg_gained"))
    spread = consistency.groupBy("season", "number").agg(F.avg("iqr").alias("avg_iqr"))
    return (
        base.join(gained, ["season", "number"], "left")
        .join(spread, ["season", "number"], "left")
        .select("season", "number", "races", "wins", "podiums", "best_finish", "avg_gained", "avg_iqr")
    )


def race_driver_list(roster: DataFrame) -> DataFrame:
    """Per race, the distinct driver names in binary order, as offered for selection."""
    names = roster.groupBy(*K).agg(F.array_sort(F.collect_set("driver_name")).alias("drivers"))
    return names.select(*K, "drivers", F.size("drivers").cast("bigint").alias("n_drivers"))


def driver_photo_match(roster: DataFrame, photos: DataFrame) -> DataFrame:
    """Each distinct race driver name with the first photo (by path) whose loose file
    key equals the loose name key, or null."""
    names = roster.select("driver_name").distinct().withColumn("_key", name_key("driver_name"))
    files = photos.groupBy(file_name_key("file_name").alias("_key")).agg(F.min("path").alias("photo_path"))
    return names.join(files, "_key", "left").select("driver_name", "photo_path")


def driver_circuit_form(roster: DataFrame, movers: DataFrame) -> DataFrame:
    """Each driver's record at each circuit over all seasons: seasons and races entered,
    wins, podiums, best and average classified finish, and average places gained."""
    entries = roster.join(movers.select(*CAR, "positions_gained"), CAR, "left")
    pos = F.col("pos_num")
    return entries.groupBy("circuit", "driver_name").agg(
        F.count_distinct("season").alias("seasons"),
        F.count("*").alias("races"),
        F.count(F.when(pos == 1, 1)).alias("wins"),
        F.count(F.when(pos.between(1, 3), 1)).alias("podiums"),
        F.min(pos).alias("best_finish"),
        F.avg(pos).alias("avg_finish"),
        F.avg("positions_gained").alias("avg_gained"),
    )


def report_display_order(pace: DataFrame, movers: DataFrame, consistency: DataFrame, ultimate: DataFrame) -> DataFrame:
    """The place of every car in each race chart, by the value that the chart sorts by.

    Values are compared at 6 decimal places, ties go by driver name and then by number, so
    the places of a chart are exactly 1 to n.
    """
    car = [*K, "number", "driver_name"]
    values = {
        "pace": pace.groupBy(*car).agg(F.min("lap_time").alias("sort_value")),
        "movers": movers.select(*car, F.col("positions_gained").cast("double").alias("sort_value")),
        "consistency": consistency.select(*car, F.col("median_lap").alias("sort_value")),
        "sectors": ultimate.groupBy(*car).agg(F.min("total_theory").alias("sort_value")),
    }
    order = Window.partitionBy(*K).orderBy(F.round("sort_value", 6), "driver_name", "number")
    charts = [
        rows.select(*K, F.lit(chart).alias("chart"), "number", "driver_name", "sort_value", F.row_number().over(order).cast("bigint").alias("display_order"))
        for chart, rows in values.items()
    ]
    return reduce(DataFrame.unionByName, charts)


def driver_head_to_head(cars: DataFrame, consistency: DataFrame) -> DataFrame:
    """Season totals of every two car numbers that met in a race.

    ``cars`` has a row for each entered car with its finishing and qualifying positions. A
    race is one row that holds its field, so its pairs are formed in place; what leaves a task
    is already summed up by season and pair.
    """
    timed = cars.join(consistency.select(*K, "number", "median_lap"), [*K, "number"], "left")
    car = F.struct("number", "pos_num", "quali_pos", "median_lap")
    races = timed.groupBy(*K).agg(F.collect_list(car).alias("cars"))

    def duels(a: F.Column) -> F.Column:
        return F.transform(F.filter("cars", lambda b: b["number"] > a["number"]), lambda b: F.struct(a.alias("a"), b.alias("b")))

    pairs = races.select("season", F.inline(F.flatten(F.transform("cars", duels))))
    last = F.lit(2**62)
    finish = {side: F.coalesce(f"{side}.pos_num", last) for side in "ab"}
    return pairs.groupBy("season", F.col("a.number").alias("number_a"), F.col("b.number").alias("number_b")).agg(
        F.count("*").alias("races"),
        F.count_if(finish["a"] < finish["b"]).alias("a_ahead"),
        F.count_if(finish["b"] < finish["a"]).alias("b_ahead"),
        F.count_if(F.col("a.quali_pos") < F.col("b.quali_pos")).alias("a_quali_ahead"),
        F.count_if(F.col("b.quali_pos") < F.col("a.quali_pos")).alias("b_quali_ahead"),
        F.avg(F.col("a.median_lap") - F.col("b.median_lap")).alias("pace_gap"),
    )
