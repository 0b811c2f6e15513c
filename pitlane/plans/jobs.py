"""Write jobs: the standardization job and the race report job.

The first writes Parquet tables partitioned by season with dynamic partition overwrite, the
second tables partitioned by race (see ``pitlane.plans.runs``). A rerun, also after a stop
midway, replaces exactly the seasons or races it produces and leaves others alone; both
return a manifest of row counts read back from what they wrote.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.operators import pace as P
from pitlane.operators import standardize as STD
from pitlane.operators import weather as W
from pitlane.plans import ingest
from pitlane.plans.archive import CanonicalArchive, RaceArchive
from pitlane.plans.runs import finish_run, new_folder, write_table
from pitlane.session import new_run_dir
from pitlane.sources import timing_files as TF
from pitlane.sources.archive import read_table

K = RACE_KEY


def _write(df: DataFrame, path: str, by: list[str]) -> None:
    """Write partitioned by ``by``; rows are first gathered by those keys so that each
    partition folder is written by one task as one file instead of many small ones."""
    (
        df.repartition(*by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def _written_counts(spark: SparkSession, path: str, by: list[str]) -> DataFrame | None:
    """Row counts per ``by`` of a written table; None when the table got no rows (an
    empty write leaves no data files to read)."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None
    # partition values come back with inferred types; restore the declared ones
    typed = {"season": "string", "circuit": "string", "race_no": "bigint"}
    keys = [F.col(k).cast(typed.get(k, "string")).alias(k) for k in by]
    return table.groupBy(*keys).agg(F.count("*").alias("rows"))


def standardize_archive_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the canonical tables and quarantines from the loaded raw tables under ``out``.

    Returns one row per table and season with its row count (seasons without rows are
    omitted).
    """
    a = RaceArchive(spark, root)
    # usable and quarantined rows come from the same parsed rows
    laps = STD.judged_laps(STD.parsed_lap_rows(a.raw("lap_rows"), a.parts)).persist(StorageLevel.MEMORY_AND_DISK)
    results = STD.parsed_result_rows(a.raw("session_results"), a.parts).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = {
        "standardize_lap_rows": STD.usable_laps(laps),
        "standardize_session_results": STD.kept_results(results),
        "standardize_weather": a.weather,
        "standardize_standings": a.standings,
        "lap_quarantine": STD.quarantined_laps(laps),
        "results_quarantine": STD.quarantined_results(results),
    }
    manifest = None
    try:
        for name, df in outputs.items():
            path = os.path.join(out, name)
            _write(df, path, ["season"])
            counts = _written_counts(spark, path, ["season"])
            if counts is None:
                continue
            part = counts.select(F.lit(name).alias("table_name"), "season", "rows")
            manifest = part if manifest is None else manifest.unionByName(part)
    finally:
        laps.unpersist()
        results.unpersist()
    if manifest is None:
        return spark.createDataFrame([], "table_name string, season string, rows bigint")
    return manifest


def standardize_archive(spark: SparkSession, root: str) -> DataFrame:
    """The standardization job writing into a fresh folder under the shared work folder."""
    return standardize_archive_to(spark, root, new_run_dir(spark, "standardized"))


REPORT_TABLES = ("pace_evolution", "biggest_movers", "lap_positions", "clean_laps", "ultimate_lap", "weather_series")


def report_tables(a: RaceArchive) -> dict[str, DataFrame]:
    """The six race report tables of an archive."""
    return {
        "pace_evolution": P.pace_evolution(a.results),
        "biggest_movers": a.movers,
        "lap_positions": a.positions,
        "clean_laps": a.clean,
        "ultimate_lap": a.ultimate,
        "weather_series": W.weather_series(a.weather),
    }


def race_report_to(
    spark: SparkSession, root: str | RaceArchive, out: str, circuit: str | None = None, race_no: int | None = None
) -> DataFrame:
    """Write the six race report tables for the selected races under ``out``,
    partitioned by race, and return the per-race, per-table row counts.

    Other races under ``out`` stay as they are; ``current_report`` reads a table there. The
    standardized inputs are shared between the tables while the job runs, and the counts come
    from the tables as written.
    """
    kind, archive = (type(root), root.root) if isinstance(root, RaceArchive) else (RaceArchive, root)
    folder = new_folder()
    counts = []
    with kind(spark, archive, circuit, race_no, shared=True) as a:
        for name, df in report_tables(a).items():
            write_table(df, out, name, folder, a.parts)
            written = spark.read.schema(df.schema).parquet(f"{out}/{name}/folder={folder}")
            counts.append(written.groupBy(*K).agg(F.count("*").alias("rows")).select(*K, F.lit(name).alias("table_name"), "rows"))
    found = reduce(DataFrame.union, counts).groupBy(*K).agg(F.map_from_entries(F.collect_list(F.struct("table_name", "rows"))).alias("found"))
    found.write.parquet(f"{out}/races/folder={folder}")
    finish_run(spark, out, folder)
    names = F.explode(F.array(*(F.lit(name) for name in REPORT_TABLES))).alias("table_name")
    return spark.read.schema(found.schema).parquet(f"{out}/races/folder={folder}").select(*K, names, "found").select(
        *K, "table_name", F.coalesce(F.try_element_at("found", F.col("table_name")), F.lit(0)).cast("bigint").alias("rows")
    )


def race_report(spark: SparkSession, root: str, circuit: str | None = None, race_no: int | None = None) -> DataFrame:
    """Entry point for one run over the archive: every race, or one circuit / race number."""
    return race_report_to(spark, root, new_run_dir(spark, "race-report"), circuit, race_no)


def race_report_from_files_to(
    spark: SparkSession, files: DataFrame, out: str, circuit: str | None = None, race_no: int | None = None, patterns: dict[str, str] | None = None
) -> DataFrame:
    """From raw timing files to finished analyses: load the files, write the six report
    tables under ``out`` and return one row of results per classified car.

    ``patterns`` names files that are called otherwise (see ``with_standard_names``). Which
    expected files were missing or unusable is written to ``status``.
    """
    files = TF.with_standard_names(files, patterns or {})
    ingest.load_files_to(files, f"{out}/canonical")
    TF.ingest_status_report(files).write.mode("overwrite").parquet(f"{out}/status")
    race_report_to(spark, CanonicalArchive(spark, f"{out}/canonical"), f"{out}/reports", circuit, race_no)
    a = CanonicalArchive(spark, f"{out}/canonical", circuit, race_no).by_car()
    car = [*K, "number"]
    best = a.best_sectors.select(*car, (F.col("best_s1") + F.col("best_s2") + F.col("best_s3")).alias("theoretical_best"))
    return (
        a.roster.select(*car, "driver_name", F.col("pos_num").alias("race_pos"))
        .join(a.movers.select(*car, "positions_gained"), car, "left")
        .join(a.story.select(*car, "start_pos", "end_pos", "best_pos"), car, "left")
        .join(a.consistency.select(*car, "median_lap", "iqr", "pace_rank"), car, "left")
        .join(best, car, "left")
        .select(
            *car, "driver_name", F.col("race_pos").cast("bigint").alias("race_pos"),
            *(F.col(name).cast("bigint").alias(name) for name in ("positions_gained", "start_pos", "end_pos", "best_pos")),
            "median_lap", "iqr", F.col("pace_rank").cast("bigint").alias("pace_rank"), "theoretical_best",
        )
    )


def race_report_from_files(
    spark: SparkSession, root: str, circuit: str | None = None, race_no: int | None = None, patterns: dict[str, str] | None = None
) -> DataFrame:
    """Result sheet per car of the chosen races (all without a choice) in the archive's raw timing files."""
    files = read_table(spark, root, "timing_files")
    return race_report_from_files_to(spark, files, new_run_dir(spark, "race-files"), circuit, race_no, patterns)
