"""Driver pace across races that differ in length, weather and field.

A driver's median lap says little by itself: it depends on the race. So every race gets a
level and every driver an effect, fitted together by least squares. Drivers who never met
are compared through the drivers that both met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.session import work_dir

K = RACE_KEY

#: The fit ends when what is left to explain has shrunk by this factor.
TOLERANCE = 1e-9


def linked_groups(entries: DataFrame) -> DataFrame:
    """``driver_name`` and ``group_name``, the smallest name among all drivers linked to it by races.

    Every round hands each driver the smallest name known in its races, then the name known
    to the driver of that name, so long chains of races halve instead of shrinking by one.
    """
    groups = entries.select("driver_name").distinct().withColumn("group_name", F.col("driver_name")).checkpoint()
    while True:
        field = entries.join(groups, "driver_name").groupBy(*K).agg(F.min("group_name").alias("near"))
        near = entries.join(field, K).groupBy("driver_name").agg(F.min("near").alias("near"))
        further = groups.select(F.col("driver_name").alias("near"), F.col("group_name").alias("far"))
        found = groups.join(near, "driver_name").join(further, "near").select(
            "driver_name", F.least("near", "far").alias("group_name"), (F.least("near", "far") != F.col("group_name")).alias("changed")
        ).checkpoint()
        groups = found.drop("changed")
        if not found.filter("changed").limit(1).count():
            return groups


def _less_race_mean(entries: DataFrame, value: Column) -> DataFrame:
    """Per driver, the sum over its entries of a value less the value's mean in the race."""
    means = entries.groupBy(*K).agg(F.avg(value).alias("mean"))
    return entries.join(means, K).groupBy("driver_name").agg(F.sum(value - F.col("mean")).alias("sum"))


def driver_effects(entries: DataFrame, tolerance: float = TOLERANCE, most_rounds: int = 1000) -> DataFrame:
    """``driver_name`` and ``effect`` of the least-squares fit ``pace = level of the race + effect``.

    The levels drop out when a race's mean is taken off, which leaves one equation for each
    driver. Conjugate gradients solve them: every round passes once over the entries, and
    only three sums come to the driver process. Within a group of linked drivers the effects
    are fixed up to a constant.
    """
    start = _less_race_mean(entries, F.col("pace")).join(entries.groupBy("driver_name").agg(F.count("*").alias("n")), "driver_name")
    zero = F.lit(0.0)
    state = start.select("driver_name", "n", zero.alias("effect"), F.col("sum").alias("rest"), (F.col("sum") / F.col("n")).alias("step")).checkpoint()
    left = first = state.agg(F.sum(F.col("rest") ** 2 / F.col("n"))).first()[0] or 0.0
    for _ in range(most_rounds):
        if left <= first * tolerance**2 or left < 1e-28:
            break
        moved = _less_race_mean(entries.join(state.select("driver_name", "step"), "driver_name"), F.col("step"))
        state = state.join(moved, "driver_name").checkpoint()
        length = left / state.agg(F.sum(F.col("step") * F.col("sum"))).first()[0]
        rest = F.col("rest") - length * F.col("sum")
        now = state.agg(F.sum(rest**2 / F.col("n"))).first()[0]
        state = state.select(
            "driver_name", "n", (F.col("effect") + length * F.col("step")).alias("effect"), rest.alias("rest"), (rest / F.col("n") + now / left * F.col("step")).alias("step")
        )
        left = now
    return state.select("driver_name", "effect")


def driver_pace_rating(consistency: DataFrame) -> DataFrame:
    """Every driver's pace against the average driver of its group, corrected for the races it drove.

    ``consistency`` has the median clean lap of every car. A driver is a name over all
    seasons; cars known only by their number have no driver. ``pace_factor`` 0.99 is 1% faster
    than the average driver of those linked to it through shared races; a driver without such
    links has 1. Making all laps of a race slower by a constant factor changes nothing.
    """
    work_dir(consistency.sparkSession)
    named = F.col("driver_name") != F.concat(F.lit("Car "), F.col("number").cast("string"))
    entries = consistency.filter(named & (F.col("median_lap") > 0)).select(*K, "driver_name", F.log("median_lap").alias("pace")).checkpoint()
    races = entries.groupBy("driver_name").agg(F.count_distinct(*K).alias("races"))
    rated = driver_effects(entries).join(linked_groups(entries), "driver_name").join(races, "driver_name").checkpoint()
    groups = rated.groupBy("group_name").agg(F.count("*").alias("group_drivers"), F.avg("effect").alias("average"))
    return rated.join(groups, "group_name").select(
        "driver_name", "races", "group_name", "group_drivers", F.exp(F.col("effect") - F.col("average")).alias("pace_factor")
    )
