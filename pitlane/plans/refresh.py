"""Written race reports that follow new deliveries.

A refresh rebuilds only the races that new rows touch, in a run of its own (see
``pitlane.plans.runs``).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.plans.archive import ArchivePortion
from pitlane.plans.jobs import report_tables
from pitlane.plans.runs import current_report, finish_run, finished_runs, new_folder, write_table
from pitlane.session import new_run_dir
from pitlane.sources.archive import read_table

K = RACE_KEY
INPUTS = ("lap_rows", "session_results", "weather_readings")

_CHANGES = "season string, circuit string, race_no bigint, table_name string, rows_before bigint, rows_after bigint, changed boolean"


def touched_races(inputs: list[DataFrame], since: datetime | None) -> DataFrame:
    """Races of which any file, in any input, has a row that came after ``since`` (all races without one)."""
    races = []
    for rows in inputs:
        files = rows.groupBy(*K, "source_file").agg(F.max("loaded_at").alias("latest"))
        if since is not None:
            new = files.filter(F.col("latest") > F.lit(since)).select("source_file").distinct()
            files = files.join(new, "source_file", "left_semi")
        races.append(files.select(*K))
    return reduce(DataFrame.union, races).distinct()


def _content(rows: DataFrame) -> DataFrame:
    """Per race, the number of rows and a digest of them in any order, with doubles at 6 decimal places."""

    def plain(name: str) -> Column:
        return F.round(name, 6) + F.lit(0.0) if rows.schema[name].dataType.simpleString() == "double" else F.col(name)

    columns = sorted(set(rows.columns) - set(K))
    digest = F.xxhash64(*[part for name in columns for part in (F.col(name).isNull(), plain(name))])
    return rows.groupBy(*K).agg(F.count("*").alias("rows"), F.struct(F.sum(digest.cast("decimal(20,0)")), F.bit_xor(digest)).alias("digest"))


def refresh_race_reports_to(spark: SparkSession, root: str, out: str, until: datetime | None = None) -> DataFrame:
    """Bring the six report tables under ``out`` up to the deliveries at ``root`` (up to ``until``).

    Returns a row for each touched race and table: its row counts before and after, and
    whether any row differs. The first run writes all races. A repeated run finds no touched
    race and changes nothing.
    """
    runs = finished_runs(spark, out)
    last = runs.agg(F.max("until").alias("until")).first() if runs is not None else None
    archive = ArchivePortion(spark, root, until)
    inputs = [archive.raw(name) for name in INPUTS]
    folder = new_folder()
    touched_races(inputs, last and last.until).write.parquet(f"{out}/races/folder={folder}")
    races = spark.read.parquet(f"{out}/races/folder={folder}")
    newest = reduce(DataFrame.union, [rows.agg(F.max("loaded_at").alias("at")) for rows in inputs]).agg(F.max("at")).first()[0]
    if races.isEmpty():
        return spark.createDataFrame([], _CHANGES)

    changes = []
    with ArchivePortion(spark, root, until, races, shared=True) as portion:
        for name, rows in report_tables(portion).items():
            write_table(rows, out, name, folder, portion.parts)
            after = _content(spark.read.schema(rows.schema).parquet(f"{out}/{name}/folder={folder}"))
            before = _content(current_report(spark, out, name).join(races, K, "left_semi")) if last else after.limit(0)
            both = races.join(before.toDF(*K, "rows_before", "was"), K, "left").join(after.toDF(*K, "rows_after", "is"), K, "left")
            counts = [F.coalesce(f"rows_{side}", F.lit(0)).cast("bigint").alias(f"rows_{side}") for side in ("before", "after")]
            changes.append(both.select(*K, F.lit(name).alias("table_name"), *counts, (~F.col("was").eqNullSafe(F.col("is"))).alias("changed")))
        reduce(DataFrame.union, changes).write.parquet(f"{out}/changes/folder={folder}")
    finish_run(spark, out, folder, newest)
    return spark.read.schema(_CHANGES).parquet(f"{out}/changes/folder={folder}")


def refresh_race_reports(spark: SparkSession, root: str, since: datetime | None = None) -> DataFrame:
    """Write the race reports as of ``since``, apply all later deliveries, and say what changed.

    Without ``since``, that is midway between the first and the last delivery of laps.
    """
    if since is None:
        micros = F.unix_micros("loaded_at")
        middle = F.timestamp_micros(F.floor((F.min(micros) + F.max(micros)) / 2))
        since = read_table(spark, root, "lap_rows").agg(middle).first()[0]
    out = new_run_dir(spark, "race-reports")
    refresh_race_reports_to(spark, root, out, since)
    return refresh_race_reports_to(spark, root, out)
