"""Running order on the road, lap by lap, and what follows from it: race story,
podium traces, pit-stop positions, gaps, position changes and laps led.

A race is one window partition (``season, circuit, race_no``), and per-lap and per-car
windows refine it, so a race never spans tasks and races never mix. Every ordering
ends in ``src_row``, the line number in the delivered file, which makes ties
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY

K = RACE_KEY
LAP_POSITION_COLUMNS = K + [
    "number",
    "driver_name",
    "lap_number",
    "elapsed_seconds",
    "pit_time",
    "src_row",
    "position",
]


def car_order() -> Window:
    """A car's laps in running order: lap number, then clock, then file line."""
    return Window.partitionBy(*K, "number").orderBy("lap_number", "elapsed_seconds", "src_row")


def running_order(laps: DataFrame, roster: DataFrame) -> DataFrame:
    """Every recorded lap of every classified car, as it is in ``laps``, with the driver and
    the position at the end of the lap.

    Cars absent from the race results are dropped by the inner join. Within a race and
    lap number, position is the order of the elapsed clock, ties by file line, so the
    positions on each lap are exactly 1..n.
    """
    # one row a race holds its field, so the laps are joined by race, as they are distributed already
    entry = F.struct("number", F.struct("driver_name").alias("car"))
    fields = roster.filter(F.col("number").isNotNull()).groupBy(*K).agg(F.map_from_entries(F.collect_list(entry)).alias("field"))
    car = F.try_element_at("field", F.col("number"))
    named = laps.join(fields, K, "inner").withColumn("car", car).filter(F.col("car").isNotNull()).withColumn("driver_name", F.col("car.driver_name"))
    on_lap = Window.partitionBy(*K, "lap_number").orderBy("elapsed_seconds", "src_row")
    return named.withColumn("position", F.row_number().over(on_lap).cast("bigint")).drop("field", "car")


def lap_positions(laps: DataFrame, roster: DataFrame) -> DataFrame:
    """Lap-by-lap running order: who was where at the end of each lap (see ``running_order``)."""
    return running_order(laps, roster).select(*LAP_POSITION_COLUMNS)


def _order_key() -> F.Column:
    return F.struct("lap_number", "elapsed_seconds", "src_row")


def with_podium_flag(positions: DataFrame) -> DataFrame:
    """Adds ``on_podium_row``: the row is on the race's highest lap number in the top three."""
    max_lap = F.max("lap_number").over(Window.partitionBy(*K))
    return positions.withColumn("on_podium_row", (F.col("lap_number") == max_lap) & (F.col("position") <= 3))


def story_figures() -> list[F.Column]:
    """What ``race_story`` tells of a car, as aggregates of its laps."""
    return [
        F.min_by("position", _order_key()).alias("start_pos"),
        F.max_by("position", _order_key()).alias("end_pos"),
        F.min("position").alias("best_pos"),
        F.max("on_podium_row").alias("is_podium"),
    ]


def race_story(positions: DataFrame) -> DataFrame:
    """Per car: position after its first and last recorded laps, best position, and
    whether it was on the road podium on the race's final lap."""
    return with_podium_flag(positions).groupBy(*K, "number", "driver_name").agg(*story_figures())


def podium_traces(positions: DataFrame) -> DataFrame:
    """All laps of the cars on the road podium at the end, flagging laps they led."""
    flagged = with_podium_flag(positions)
    podium_car = F.max("on_podium_row").over(Window.partitionBy(*K, "number"))
    return (
        flagged.withColumn("_podium_car", podium_car)
        .filter(F.col("_podium_car"))
        .select(*K, "number", "driver_name", "lap_number", "src_row", "position", (F.col("position") == 1).alias("in_lead"))
    )


def pit_stop_positions(positions: DataFrame) -> DataFrame:
    """Laps with a pit stop, with the running position held at the end of that lap."""
    return positions.filter(F.col("pit_time") > 0)


def lap_gap_to_leader(positions: DataFrame) -> DataFrame:
    """Time gap to the leader and to the car directly ahead at the end of each lap.

    Only laps of equal lap number are compared, so lapped cars are not adjusted.
    """
    on_lap = Window.partitionBy(*K, "lap_number").orderBy("position")
    leader = F.first("elapsed_seconds").over(on_lap)
    ahead = F.lag("elapsed_seconds", 1).over(on_lap)
    return positions.select(
        *K,
        "number",
        "driver_name",
        "lap_number",
        "src_row",
        "position",
        (F.col("elapsed_seconds") - leader).alias("gap_to_leader"),
        (F.col("elapsed_seconds") - ahead).alias("gap_ahead"),
    )


def position_changes(positions: DataFrame) -> DataFrame:
    """Places gained (positive) or lost on each lap relative to the car's previous row."""
    prev = F.lag("position", 1).over(car_order())
    return (
        positions.withColumn("prev_position", prev)
        .filter(F.col("prev_position").isNotNull())
        .select(
            *K,
            "number",
            "driver_name",
            "lap_number",
            "src_row",
            "prev_position",
            "position",
            (F.col("prev_position") - F.col("position")).alias("change"),
        )
    )


def laps_led(positions: DataFrame) -> DataFrame:
    """Laps each car led, with the first and last lap it led."""
    return (
        positions.filter(F.col("position") == 1)
        .groupBy(*K, "number", "driver_name")
        .agg(
            F.count("*").alias("laps_led"),
            F.min("lap_number").alias("first_led"),
            F.max("lap_number").alias("last_led"),
        )
    )


def pit_stop_summary(positions: DataFrame) -> DataFrame:
    """Per car: pit stops, total pit time, first stop lap and places lost over stop laps."""
    prev = F.lag("position", 1).over(car_order())
    is_pit = F.col("pit_time") > 0
    marked = positions.withColumn("_prev", prev)
    lost = F.when(is_pit, F.coalesce(F.col("position") - F.col("_prev"), F.lit(0)))
    return marked.groupBy(*K, "number", "driver_name").agg(
        F.count(F.when(is_pit, 1)).alias("pit_stops"),
        F.coalesce(F.sum(F.when(is_pit, F.col("pit_time"))), F.lit(0.0)).alias("total_pit_time"),
        F.min(F.when(is_pit, F.col("lap_number"))).alias("first_pit_lap"),
        F.coalesce(F.sum(lost), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def overtake_log(positions: DataFrame) -> DataFrame:
    """Every change of order between two cars from one lap to the next.

    A car passes another one on a lap if it was behind it at the end of the lap before and is
    ahead now; only laps that both recorded are compared. Each lap of a race is one row that
    holds its cars, and only the pairs that changed places leave it.
    """
    lap = positions.groupBy(*K, "number", "lap_number").agg(F.min(F.struct("position", "src_row", "driver_name", "pit_time")).alias("lap"))
    before = F.lag(F.struct("lap_number", "lap.position")).over(Window.partitionBy(*K, "number").orderBy("lap_number"))
    moved = lap.withColumn("before", before).filter(F.col("before.lap_number") == F.col("lap_number") - 1)
    car = F.struct("number", "lap.driver_name", "lap.position", F.col("before.position").alias("before"), (F.col("lap.pit_time") > 0).alias("in_pits"))
    field = moved.groupBy(*K, "lap_number").agg(F.collect_list(car).alias("cars"))

    def passes(by: F.Column) -> F.Column:
        passed = F.filter("cars", lambda other: (other["before"] < by["before"]) & (other["position"] > by["position"]))
        return F.transform(passed, lambda other: F.struct(
            by["number"].alias("number"), by["driver_name"].alias("driver_name"), other["number"].alias("passed_number"),
            other["driver_name"].alias("passed_driver"), by["position"].alias("position"), other["in_pits"].alias("in_pits"),
        ))

    return field.select(*K, "lap_number", F.inline(F.flatten(F.transform("cars", passes))))
