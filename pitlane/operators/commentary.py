"""Rule-based race engineer notes and the value labels printed beside the charts.

Commentary states fixed facts per topic with templates; numbers are rounded half to
even at the printed precision and carry a real sign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.functions.labels import fixed, signed_fixed
from pitlane.functions.text import name_key
from pitlane.operators.standings import championship_leaders, driver_standings

K = RACE_KEY
CAR = K + ["number"]
COMMENTARY_COLUMNS = K + ["number", "driver_name", "topic", "verdict", "text"]


def report_value_labels(
    roster: DataFrame, degradation: DataFrame, movers: DataFrame, consistency: DataFrame, ultimate: DataFrame
) -> DataFrame:
    """Chart value labels per entered car: pace delta, grid to finish, median lap,
    sector times (only those above 15 s) and the official best lap."""
    sectors = ultimate.groupBy(*CAR).agg(
        *[F.max(F.when(F.col("sector") == f"Sector {i}", F.col("sec_time"))).alias(f"_s{i}") for i in (1, 2, 3)],
        F.max("actual_best").alias("_actual"),
    )
    out = (
        roster.select(*CAR, "driver_name")
        .join(degradation.select(*CAR, "delta"), CAR, "left")
        .join(movers.select(*CAR, "quali_pos", "race_pos"), CAR, "left")
        .join(consistency.select(*CAR, "median_lap"), CAR, "left")
        .join(sectors, CAR, "left")
    )
    movers_label = F.when(
        F.col("quali_pos").isNotNull() & F.col("race_pos").isNotNull(),
        F.format_string("Start P%d -> P%d", F.col("quali_pos"), F.col("race_pos")),
    )
    def sector_label(i: int) -> F.Column:
        return F.when(F.col(f"_s{i}") > 15, fixed(F.col(f"_s{i}"), 1))

    return out.select(
        *CAR,
        "driver_name",
        signed_fixed("delta", 2, "s").alias("delta_label"),
        movers_label.alias("movers_label"),
        fixed("median_lap", 2, "s").alias("median_label"),
        sector_label(1).alias("s1_label"),
        sector_label(2).alias("s2_label"),
        sector_label(3).alias("s3_label"),
        fixed("_actual", 1).alias("actual_label"),
    )


def _rows(df: DataFrame, topic: str, text: F.Column, verdict: F.Column | None, per_car: bool = True) -> DataFrame:
    number = F.col("number") if per_car else F.lit(None).cast("bigint")
    name = F.col("driver_name") if per_car else F.lit(None).cast("string")
    return df.select(
        *K,
        number.alias("number"),
        name.alias("driver_name"),
        F.lit(topic).alias("topic"),
        (verdict if verdict is not None else F.lit(None).cast("string")).alias("verdict"),
        text.alias("text"),
    )


def race_commentary(
    degradation: DataFrame,
    fastest: DataFrame,
    movers: DataFrame,
    top: DataFrame,
    story: DataFrame,
    consistency: DataFrame,
    execution: DataFrame,
) -> DataFrame:
    """Field and per-driver notes for pace, movers, story, consistency and sectors."""
    field_pace_base = (
        degradation.groupBy(*K)
        .agg(F.first("field_avg_delta").alias("field_avg_delta"))
        .join(fastest.select(*K, F.col("driver_name").alias("fl_driver"), "lap_time"), K, "left")
    )
    fastest_text = F.when(
        F.col("lap_time").isNotNull(),
        F.concat(F.lit(" Fastest race lap: "), fixed("lap_time", 2, "s"), F.lit(" by "), F.col("fl_driver"), F.lit(".")),
    ).otherwise(F.lit(""))
    field_pace = _rows(
        field_pace_base,
        "pace",
        F.concat(
            F.lit("Field average change from qualifying to race: "),
            signed_fixed("field_avg_delta", 2, "s"),
            F.lit("."),
            fastest_text,
        ),
        None,
        per_car=False,
    )
    field_movers = _rows(
        top,
        "movers",
        F.format_string("Top mover: %s, %s places.", F.col("driver_name"), F.col("positions_gained").cast("string")),
        None,
        per_car=False,
    )
    pace = _rows(
        degradation,
        "pace",
        F.concat(
            F.col("driver_name"),
            F.lit(": race pace "),
            signed_fixed("delta", 2, "s"),
            F.lit(" against qualifying ("),
            F.col("verdict"),
            F.lit("); field average "),
            signed_fixed("field_avg_delta", 2, "s"),
            F.lit("."),
        ),
        F.col("verdict"),
    )
    moved = _rows(
        movers,
        "movers",
        F.format_string(
            "%s: %s places from qualifying to finish (%s).",
            F.col("driver_name"),
            F.when(F.col("positions_gained") > 0, F.concat(F.lit("+"), F.col("positions_gained").cast("string"))).otherwise(
                F.col("positions_gained").cast("string")
            ),
            F.col("verdict"),
        ),
        F.col("verdict"),
    )
    told = _rows(
        story,
        "story",
        F.format_string(
            "%s: P%d after the first lap, P%d at the end, best P%d.",
            F.col("driver_name"),
            F.col("start_pos"),
            F.col("end_pos"),
            F.col("best_pos"),
        ),
        None,
    )
    steady = _rows(
        consistency,
        "consistency",
        F.concat(
            F.col("driver_name"),
            F.lit(": lap-time IQR "),
            fixed("iqr", 3, "s"),
            F.lit(" ("),
            F.col("verdict"),
            F.lit("); grid average "),
            fixed("grid_avg_iqr", 3, "s"),
            F.lit("."),
        ),
        F.col("verdict"),
    )
    sector = _rows(
        execution,
        "sector",
        F.concat(
            F.col("driver_name"),
            F.lit(": theoretical best "),
            fixed("theoretical_best", 2, "s"),
            F.lit(", official best "),
            F.coalesce(fixed("actual_best", 2, "s"), F.lit("none")),
            F.lit(", gap "),
            F.coalesce(fixed("gap", 2, "s"), F.lit("n/a")),
            F.lit(", execution "),
            F.coalesce(fixed("execution_pct", 1, "%"), F.lit("n/a")),
            F.lit("."),
        ),
        None,
    )
    return (
        field_pace.unionByName(field_movers)
        .unionByName(pace)
        .unionByName(moved)
        .unionByName(told)
        .unionByName(steady)
        .unionByName(sector)
    )


def championship_commentary(roster: DataFrame, standings: DataFrame) -> DataFrame:
    """Notes on both championships of each season.

    ``drivers`` and ``teams`` rows name the leaders; a ``driver`` row sets one driver, from
    the races or the standings, against the average of the scoring drivers. Names match by
    their loose keys.
    """
    scoring = driver_standings(standings).withColumn("name_key", name_key("participant"))
    leaders = championship_leaders(standings)
    averages = scoring.groupBy("season").agg(F.max("avg_points").alias("avg_points"))
    first = F.min_by(F.struct("participant", "points", "avg_points", "deviation", "verdict"), "src_row").alias("own")
    own = scoring.filter(F.col("name_key").isNotNull()).groupBy("season", "name_key").agg(first)
    raced = roster.select("season", name_key("driver_name").alias("name_key")).join(averages.select("season"), "season")
    names = raced.union(own.select("season", "name_key")).filter(F.col("name_key").isNotNull()).distinct()
    whole = lambda c: fixed(c, 0)
    missing = lambda kind: F.lit(None).cast(kind)
    side = F.when(F.col("own.deviation") > 0, F.lit("above")).otherwise(F.lit("below"))
    note = F.concat(whole("own.points"), F.lit(" points, "), whole(F.abs("own.deviation")), F.lit(" "), side, F.lit(" the average."))
    drivers = names.join(own, ["season", "name_key"], "left").select(
        "season", F.lit("driver").alias("topic"), "name_key", "own.*",
        F.when(F.col("own").isNotNull(), note).otherwise(F.lit("No championship points are recorded.")).alias("text"),
    )
    driver_lead = leaders.filter("kind = 'driver'").join(averages, "season").select(
        "season", F.lit("drivers").alias("topic"), missing("string").alias("name_key"), "participant", "points", "avg_points",
        missing("double").alias("deviation"), missing("string").alias("verdict"),
        F.concat(F.coalesce("participant", F.lit("An unnamed driver")), F.lit(" leads with "), whole("points"), F.lit(" points; scorers average "), whole("avg_points"), F.lit(".")).alias("text"),
    )
    team_lead = leaders.filter("kind = 'team'").select(
        "season", F.lit("teams").alias("topic"), missing("string").alias("name_key"), "participant", "points", missing("double").alias("avg_points"),
        missing("double").alias("deviation"), missing("string").alias("verdict"),
        F.concat(F.coalesce("participant", F.lit("An unnamed team")), F.lit(" lead the teams with "), whole("points"), F.lit(" points.")).alias("text"),
    )
    return driver_lead.unionByName(team_lead).unionByName(drivers)
