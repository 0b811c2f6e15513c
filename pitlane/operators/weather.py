"""Weather over the race and its relation to race pace.

Weather is read per race and never joined lap by lap: the race-level means sit next
to the race's pooled median clean lap, and circuit-level studies (by year, by track
temperature band, correlation and one-way analysis of variance) use those race rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY

K = RACE_KEY
BAND_WIDTH_C = 5


def weather_series(weather: DataFrame) -> DataFrame:
    """Track and air temperature as one long series per race (two rows per reading)."""
    timed = weather.filter(F.col("time").isNotNull())
    rows = F.array(
        F.struct(F.lit("Track").alias("series"), F.col("track_temp").alias("temp_c")),
        F.struct(F.lit("Air").alias("series"), F.col("air_temp").alias("temp_c")),
    )
    return timed.select(*K, "src_row", "time", F.inline(rows))


def race_conditions_pace(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Per race with clean laps: pooled median clean lap and the mean temperatures."""
    pace = clean.groupBy(*K).agg(
        F.count_distinct("number").alias("cars"),
        F.median("lap_time").alias("field_median"),
    )
    conditions = weather.groupBy(*K).agg(
        F.avg("air_temp").alias("mean_air"),
        F.avg("track_temp").alias("mean_track"),
        F.count("time").alias("readings"),
    )
    joined = pace.join(conditions, K, "left")
    return joined.select(
        *K, "cars", "field_median", "mean_air", "mean_track", F.coalesce(F.col("readings"), F.lit(0)).alias("readings")
    )


def season_year(season: F.Column) -> F.Column:
    """The leading four digits of a season folder name as a number."""
    return F.regexp_extract(season, r"^([0-9]{4})", 1).try_cast("bigint")


def circuit_season_pace(conditions: DataFrame) -> DataFrame:
    """Median of race field medians per circuit and year, with the best race."""
    return (
        conditions.withColumn("year", season_year(F.col("season")))
        .groupBy("circuit", "year")
        .agg(
            F.count("*").alias("races"),
            F.median("field_median").alias("median_of_races"),
            F.min("field_median").alias("best_race"),
        )
    )


def _banded(conditions: DataFrame) -> DataFrame:
    return conditions.filter(F.col("mean_track").isNotNull()).withColumn(
        "band_low", (F.floor(F.col("mean_track") / BAND_WIDTH_C) * BAND_WIDTH_C).cast("bigint")
    )


def track_temp_band_pace(conditions: DataFrame) -> DataFrame:
    """Race pace per circuit in 5 degree bands of race mean track temperature."""
    return _banded(conditions).groupBy("circuit", "band_low").agg(
        F.count("*").alias("races"),
        F.median("field_median").alias("median_pace"),
        F.avg("mean_track").alias("mean_track"),
    )


def weather_pace_correlation(conditions: DataFrame, min_races: int = 3) -> DataFrame:
    """Per circuit: Pearson correlation of race mean track temperature with the field
    median clean lap, and the least-squares slope in seconds per degree."""
    x, y = F.col("mean_track"), F.col("field_median")
    stats = (
        conditions.filter(x.isNotNull())
        .groupBy("circuit")
        .agg(
            F.count("*").alias("races"),
            F.var_pop(x).alias("_vx"),
            F.var_pop(y).alias("_vy"),
            F.corr(x, y).alias("_corr"),
            F.regr_slope(y, x).alias("_slope"),
        )
    )
    return stats.filter(F.col("races") >= min_races).select(
        "circuit",
        "races",
        F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_corr")).alias("correlation"),
        F.when(F.col("_vx") > 0, F.col("_slope")).alias("slope"),
    )


def weather_pace_anova(conditions: DataFrame) -> DataFrame:
    """One-way analysis of variance of race pace across track temperature bands per circuit."""
    banded = _banded(conditions)
    groups = banded.groupBy("circuit", "band_low").agg(
        F.count("*").alias("n"),
        F.avg("field_median").alias("mean"),
        (F.coalesce(F.var_pop("field_median"), F.lit(0.0)) * F.count("*")).alias("ss_within"),
    )
    circuit = Window.partitionBy("circuit")
    grand = F.sum(F.col("n") * F.col("mean")).over(circuit) / F.sum("n").over(circuit)
    spread = groups.withColumn("_between", F.col("n") * F.pow(F.col("mean") - grand, 2))
    per_circuit = spread.groupBy("circuit").agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("races"),
        F.sum("_between").alias("_ssb"),
        F.sum("ss_within").alias("_ssw"),
    )
    out = per_circuit.filter((F.col("groups") >= 2) & (F.col("races") > F.col("groups")))
    df_between = F.col("groups") - 1
    df_within = F.col("races") - F.col("groups")
    f_stat = F.when(F.col("_ssw") > 0, (F.col("_ssb") / df_between) / (F.col("_ssw") / df_within))
    return out.select(
        "circuit",
        "groups",
        "races",
        df_between.alias("df_between"),
        df_within.alias("df_within"),
        f_stat.alias("f_stat"),
    )
