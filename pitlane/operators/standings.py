"""Championship standings: scoring drivers against the season average, team order,
season leaders and the match of race drivers to the championship table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.functions.text import name_key

K = RACE_KEY


def _scoring(standings: DataFrame, kind: str) -> DataFrame:
    return standings.filter((F.col("kind") == kind) & (F.col("points") > 0))


def driver_standings(standings: DataFrame) -> DataFrame:
    """Scoring drivers' points against the season's scoring mean, with display order."""
    drivers = _scoring(standings, "driver")
    season = Window.partitionBy("season")
    out = drivers.withColumn("avg_points", F.avg("points").over(season)).withColumn(
        "deviation", F.col("points") - F.col("avg_points")
    )
    return out.select(
        "season",
        "participant",
        "src_row",
        "points",
        "avg_points",
        "deviation",
        (F.col("deviation") > 0).alias("above_avg"),
        F.when(F.col("deviation") > 0, F.lit("ABOVE")).otherwise(F.lit("BELOW")).alias("verdict"),
        F.row_number().over(season.orderBy("deviation", "src_row")).cast("bigint").alias("display_order"),
    )


def team_standings(standings: DataFrame) -> DataFrame:
    """Scoring teams with display order (points ascending) and the season leader flag."""
    teams = _scoring(standings, "team")
    season = Window.partitionBy("season")
    leader_rank = F.row_number().over(season.orderBy(F.col("points").desc(), "src_row"))
    return teams.select(
        "season",
        "participant",
        "src_row",
        "points",
        F.row_number().over(season.orderBy("points", "src_row")).cast("bigint").alias("display_order"),
        (leader_rank == 1).alias("is_leader"),
    )


def championship_leaders(standings: DataFrame) -> DataFrame:
    """The leading driver and team of every season; ties to the earlier file line."""
    scoring = standings.filter(F.col("points") > 0)
    lead = scoring.groupBy("season", "kind").agg(
        F.max_by(
            F.struct("participant", "points"), F.struct("points", (-F.col("src_row")).alias("neg_row"))
        ).alias("b")
    )
    return lead.select("season", "kind", "b.participant", "b.points")


def roster_standings_match(roster: DataFrame, standings: DataFrame) -> DataFrame:
    """Each race driver matched to the season's driver championship by a loose name key
    (lower case, no white space); among equal keys the earliest file line wins."""
    drivers = standings.filter(F.col("kind") == "driver").withColumn("_key", name_key("participant"))
    by_key = drivers.filter(F.col("_key").isNotNull()).groupBy("season", "_key").agg(
        F.min_by("points", "src_row").alias("points"), F.lit(True).alias("matched")
    )
    cars = roster.withColumn("_key", name_key("driver_name"))
    joined = cars.join(by_key, ["season", "_key"], "left")
    return joined.select(
        *K, "number", "driver_name", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"), "points"
    )
