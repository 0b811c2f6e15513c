"""Standardization of the loaded raw rows into canonical tables.

Raw rows arrive one per line of a delivered file. A file may be delivered more than
once (an early partial copy, then the full file) and a few rows repeat exactly. The
canonical tables keep only each file's latest delivery, parse the raw text, repair
sector units per file and drop unusable rows; the quarantine tables keep what is
dropped and why.

All steps are partitioned by the race key: the raw rows are hash-distributed once by
race and every later window and aggregation reuses that distribution.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.functions.text import clean_cell, decimal_numeral, title_case, whole_numeral
from pitlane.functions.times import clock_seconds, point_decimal, sector_seconds, weather_timestamp

K = RACE_KEY

LAP_COLUMNS = K + [
    "number",
    "lap_number",
    "elapsed_seconds",
    "pit_time",
    "s1",
    "s2",
    "s3",
    "original_name",
    "src_row",
]
RESULT_COLUMNS = K + ["session", "number", "driver_name", "time_sec", "pos_num", "src_row"]
WEATHER_COLUMNS = K + ["time", "air_temp", "track_temp", "src_row"]
STANDINGS_COLUMNS = ["season", "kind", "participant", "points", "src_row"]

# Unit repair bounds: a sector column whose median is below 5 is in minutes, above 1000 in milliseconds.
LAP_RAW_COLUMNS = ["number", "lap_number", "elapsed", "pit_time", "s1_seconds", "s2_seconds", "s3_seconds", "driver_name"]
RESULT_RAW_COLUMNS = ["session", "position", "number", "driver_firstname", "driver_secondname", "driver_name", "fl_time"]

MINUTES_BELOW = 5.0
MILLIS_ABOVE = 1000.0

LAPS_PER_PART = 250_000


def current_delivery(raw: DataFrame, file_keys: list[str], columns: list[str]) -> DataFrame:
    """Rows of each file's latest delivery, each line once, projected to ``columns``.

    ``file_keys`` identify a file (they end in ``source_file``). The latest delivery time
    per file is a partial aggregation (one small row per file); a semi-join keeps the
    rows of that delivery, and ``distinct`` removes repeated copies, combining them
    map-side before any shuffle. A file delivered many times, or repeated many times,
    therefore never lands whole in one task.
    """
    keep = list(dict.fromkeys(file_keys + ["src_row"] + columns))
    return latest_delivery(raw, file_keys).select(*keep).distinct()


def latest_delivery(raw: DataFrame, file_keys: list[str]) -> DataFrame:
    """Rows of each file's latest delivery, copies included.

    The latest delivery time per file is a partial aggregation (one small row per file), so
    a file delivered many times never lands whole in one task.
    """
    latest = raw.groupBy(*file_keys).agg(F.max("loaded_at").alias("loaded_at"))
    return raw.join(latest, file_keys + ["loaded_at"], "left_semi")


def by_race(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Hash-distribute rows by race key into ``parts`` parts (see ``race_parts``), at least
    ``spark.sql.shuffle.partitions``.

    The explicit count keeps the partitioning intact through adaptive execution and
    through checkpoints, so every later per-race, per-lap or per-car window (all keyed
    by a superset of the race key) runs without another shuffle. Tables that are joined by
    race need the same count.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, parts or 0), *K)


def race_parts(laps: DataFrame) -> int:
    """Into how many parts an archive with these laps is distributed by race, so that a part,
    which one task sorts several times, stays the same size however many races there are."""
    return -(-laps.count() // LAPS_PER_PART)


def current_by_race(raw: DataFrame, columns: list[str], parts: int | None = None) -> DataFrame:
    """Rows of each race file's latest delivery, distributed by race, each line once.

    This is the only time that the rows are distributed. All deliveries and copies of a file
    meet in its race's task, where one sort by file serves to drop copies, to find the latest
    delivery and, later, to take the medians of the file's sectors.
    """
    keep = list(dict.fromkeys([*K, "source_file", "src_row", *columns]))
    named = reduce(and_, (F.col(name).isNotNull() for name in [*K, "source_file"]))
    rows = by_race(raw.filter(named).select(*keep, "loaded_at"), parts)
    file = [*K, "source_file"]
    by_file = Window.partitionBy(*file)
    # equal lines share a rank, so only the first of them has its row number as its rank
    line = by_file.orderBy("src_row", "loaded_at", *(name for name in keep if name not in [*file, "src_row"]))
    latest = F.max("loaded_at").over(by_file)
    once = rows.withColumn("_first", F.row_number().over(line) == F.rank().over(line)).filter("_first")
    return once.withColumn("_latest", latest).filter(F.col("loaded_at") == F.col("_latest")).select(*keep)


# ---------------------------------------------------------------- laps


def parsed_lap_rows(lap_rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Current lap rows with every field parsed and sector units repaired, before any
    row is dropped. Keeps the cleaned raw text (``raw_*``) and ``source_file``."""
    return parse_lap_rows(current_by_race(lap_rows, LAP_RAW_COLUMNS, parts))


def parse_lap_rows(cur: DataFrame, sector_clock: list[F.Column] | None = None) -> DataFrame:
    """Parse current raw lap rows (columns as in the loaded ``lap_rows`` table) and repair
    their sector units. See ``lap_fields`` for ``sector_clock``."""
    return repair_sector_units(lap_fields(cur, sector_clock))


def lap_fields(cur: DataFrame, sector_clock: list[F.Column] | None = None) -> DataFrame:
    """Every field of raw lap rows as cleaned text (``raw_*``) and parsed.

    ``sector_clock`` holds one boolean column per sector: true where the file gave that
    sector in clock form (``S1``), which is read by the clock rule (zero is null); otherwise a
    sector is a plain number whose first comma is a decimal point (zero is kept).
    """
    cleaned = cur.select(
        *K,
        "source_file",
        "src_row",
        clean_cell("number").alias("raw_number"),
        clean_cell("lap_number").alias("raw_lap_number"),
        clean_cell("elapsed").alias("raw_elapsed"),
        clean_cell("pit_time").alias("raw_pit_time"),
        clean_cell("s1_seconds").alias("raw_s1"),
        clean_cell("s2_seconds").alias("raw_s2"),
        clean_cell("s3_seconds").alias("raw_s3"),
        clean_cell("driver_name").alias("original_name"),
        *[
            (sector_clock[i] if sector_clock is not None else F.lit(False)).alias(f"_s{i + 1}_clock")
            for i in range(3)
        ],
    )

    def sector(i: int) -> F.Column:
        raw = F.col(f"raw_s{i}")
        return F.when(F.col(f"_s{i}_clock"), clock_seconds(raw)).otherwise(sector_seconds(raw))

    # rows are dropped by these three: as a generator's output they are parsed once, where a
    # filter on plain columns would be pushed down and parse them again
    deciding = F.struct(
        whole_numeral("raw_number").alias("number"),
        whole_numeral("raw_lap_number").alias("lap_number"),
        clock_seconds("raw_elapsed").alias("elapsed_seconds"),
    )
    return cleaned.select(
        "*",
        F.inline(F.array(deciding)),
        F.coalesce(clock_seconds("raw_pit_time"), F.lit(0.0)).alias("pit_time"),
        *[sector(i).alias(f"raw_s{i}_value") for i in (1, 2, 3)],
    )


def repair_sector_units(parsed: DataFrame) -> DataFrame:
    """Bring sectors to seconds, per file and sector by the median of the parsed values."""
    per_file = Window.partitionBy(*K, "source_file")
    for i in (1, 2, 3):
        raw_value = F.col(f"raw_s{i}_value")
        med = F.median(raw_value).over(per_file)
        parsed = parsed.withColumn(f"s{i}_median", med).withColumn(
            f"s{i}",
            F.when(F.col(f"s{i}_median") < MINUTES_BELOW, raw_value * 60)
            .when(F.col(f"s{i}_median") > MILLIS_ABOVE, raw_value / 1000)
            .otherwise(raw_value),
        )
    return parsed


def usable_laps(parsed: DataFrame) -> DataFrame:
    """Drop rows lacking a car number, lap number or readable elapsed clock."""
    usable = parsed.filter(
        F.col("number").isNotNull() & F.col("lap_number").isNotNull() & F.col("elapsed_seconds").isNotNull()
    )
    return usable.select(*LAP_COLUMNS)


def standardize_laps(lap_rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Canonical laps: latest delivery, parsed, units repaired, rows lacking a car
    number, lap number or readable elapsed clock dropped. Car and lap pairs may repeat."""
    return usable_laps(parsed_lap_rows(lap_rows, parts))


def lap_quarantine(lap_rows: DataFrame) -> DataFrame:
    """Lap rows that standardization drops, with the first failing field and its text."""
    return quarantined_laps(judged_laps(parsed_lap_rows(lap_rows)))


def judged_laps(parsed: DataFrame) -> DataFrame:
    """Parsed lap rows with what usable laps and quarantined ones need: the canonical columns
    and, for a row to be dropped, the first failing field and its text."""
    reason = (
        F.when(F.col("number").isNull(), F.lit("number"))
        .when(F.col("lap_number").isNull(), F.lit("lap_number"))
        .when(F.col("elapsed_seconds").isNull(), F.lit("elapsed"))
    )
    raw_value = (
        F.when(F.col("number").isNull(), F.col("raw_number"))
        .when(F.col("lap_number").isNull(), F.col("raw_lap_number"))
        .when(F.col("elapsed_seconds").isNull(), F.col("raw_elapsed"))
    )
    return parsed.select(*LAP_COLUMNS, "source_file", reason.alias("reason"), raw_value.alias("raw_value"))


def quarantined_laps(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select(*K, "source_file", "src_row", "reason", "raw_value")


def sector_unit_audit(lap_rows: DataFrame) -> DataFrame:
    """Per lap file and sector: the median that decided the unit repair and the factor."""
    parsed = parsed_lap_rows(lap_rows)
    long = parsed.select(
        *K,
        "source_file",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).cast("bigint").alias("sector"), F.col(f"raw_s{i}_value").alias("value"))
                    for i in (1, 2, 3)
                ]
            )
        ),
    ).filter(F.col("value").isNotNull())
    audit = long.groupBy(*K, "source_file", "sector").agg(
        F.median("value").alias("raw_median"),
        F.count("value").alias("values"),
        F.count(F.when(F.col("value") == 0, 1)).alias("zeros"),
    )
    factor = (
        F.when(F.col("raw_median") < MINUTES_BELOW, F.lit(60.0))
        .when(F.col("raw_median") > MILLIS_ABOVE, F.lit(0.001))
        .otherwise(F.lit(1.0))
    )
    return audit.select(*K, "source_file", "sector", "raw_median", factor.alias("factor"), "values", "zeros")


# ---------------------------------------------------------------- results


def _result_name(number: str = "number") -> F.Column:
    first, second = F.col("first_name"), F.col("second_name")
    parts = F.when(first.isNotNull() | second.isNotNull(), F.concat_ws(" ", first, second))
    built = F.coalesce(parts, F.col("single_name"), F.concat(F.lit("Car "), F.col(number).cast("string")))
    return title_case(F.regexp_replace(built, r"(?U)^\s+|\s+$", ""))


def parsed_result_rows(session_results: DataFrame, parts: int | None = None) -> DataFrame:
    """Current result rows parsed, with ``keep`` marking the one best-placed row per
    race, session and car; rows without a car number have a null ``keep``."""
    return parse_result_rows(current_by_race(session_results, RESULT_RAW_COLUMNS, parts))


def parse_result_rows(cur: DataFrame) -> DataFrame:
    """Parse current raw result rows (columns as in the loaded ``session_results``)."""
    cleaned = cur.select(
        *K,
        "session",
        "source_file",
        "src_row",
        clean_cell("number").alias("raw_number"),
        clean_cell("position").alias("raw_position"),
        clean_cell("driver_firstname").alias("first_name"),
        clean_cell("driver_secondname").alias("second_name"),
        clean_cell("driver_name").alias("single_name"),
        clean_cell("fl_time").alias("raw_time"),
    )
    parsed = cleaned.select(
        "*",
        whole_numeral("raw_number").alias("number"),
        whole_numeral("raw_position").alias("pos_num"),
        clock_seconds("raw_time").alias("time_sec"),
    ).withColumn("driver_name", _result_name())
    best_placed = Window.partitionBy(*K, "session", "number").orderBy(
        F.col("pos_num").asc_nulls_last(), F.col("src_row").asc()
    )
    rank = F.row_number().over(best_placed)
    return parsed.withColumn("keep", F.when(F.col("number").isNotNull(), rank == 1))


def standardize_results(session_results: DataFrame, parts: int | None = None) -> DataFrame:
    """Canonical results: one best-placed row per race, session and car."""
    return kept_results(parsed_result_rows(session_results, parts))


def kept_results(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("keep")).select(*RESULT_COLUMNS)


def results_quarantine(session_results: DataFrame) -> DataFrame:
    """Result rows that standardization drops: no usable number, or a duplicate car."""
    return quarantined_results(parsed_result_rows(session_results))


def quarantined_results(parsed: DataFrame) -> DataFrame:
    reason = F.when(F.col("number").isNull(), F.lit("no_number")).when(~F.col("keep"), F.lit("duplicate_car"))
    return (
        parsed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*K, "session", "source_file", "src_row", "raw_number", "reason")
    )


def race_roster(results: DataFrame) -> DataFrame:
    """Entered cars of each race from the race results: number, name, finishing position."""
    return results.filter(F.col("session") == "Race").select(*K, "number", "driver_name", "pos_num")


# ---------------------------------------------------------------- weather and standings


def standardize_weather(weather_readings: DataFrame) -> DataFrame:
    """Canonical weather: one row per reading with a UTC time and numeric temperatures.

    Weather rows are never superseded; a reading repeated in the raw table counts once.
    """
    # a reading repeated in the raw table is an exact copy: distinct combines copies map-side
    once = weather_readings.select(*K, "source_file", "src_row", "time_utc_str", "air_temp", "track_temp").distinct()
    return parse_weather_rows(once)


def parse_weather_rows(once: DataFrame) -> DataFrame:
    """Parse raw weather rows (columns as in the loaded ``weather_readings``)."""
    return once.select(
        *K,
        weather_timestamp(clean_cell("time_utc_str")).alias("time"),
        point_decimal(clean_cell("air_temp")).alias("air_temp"),
        point_decimal(clean_cell("track_temp")).alias("track_temp"),
        "src_row",
    )


def standardize_standings(championship_points: DataFrame) -> DataFrame:
    """Canonical standings from each season's current driver and team files; no row filtered."""
    cur = current_delivery(championship_points, ["season", "kind", "source_file"], ["participant", "points"])
    return parse_standings_rows(cur)


def parse_standings_rows(cur: DataFrame) -> DataFrame:
    """Parse raw championship rows (columns as in the loaded ``championship_points``)."""
    return cur.select(
        "season",
        "kind",
        clean_cell("participant").alias("participant"),
        decimal_numeral(clean_cell("points")).alias("points"),
        "src_row",
    )
