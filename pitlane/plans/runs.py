"""Written race reports, kept by the run that wrote them.

Every run writes its races' rows into folders of its own, and a race counts as its latest run
left it: a run never changes another race's rows, rows that a race no longer has are gone
without deleting a file, and a run that stops midway changes nothing, because its line in the
table ``runs`` is written last.

Within a run, a table is partitioned by race: all rows of a race lie together in one file, and
files hold many races each, so their number follows the size of the table and not the number
of races.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.operators.standardize import by_race

K = RACE_KEY
_RUN = "run bigint, folder string, until timestamp"


def finished_runs(spark: SparkSession, out: str) -> DataFrame | None:
    """Finished runs: their number, folder and the time up to which they applied deliveries; None before the first."""
    try:
        return spark.read.schema(_RUN).parquet(f"{out}/runs")
    except AnalysisException:
        return None


def new_folder() -> str:
    """A name for the folders of one run."""
    return f"run-{uuid.uuid4().hex[:12]}"


def write_table(rows: DataFrame, out: str, table: str, folder: str, parts: int | None = None) -> None:
    """Write a run's rows of one report table, partitioned by race."""
    by_race(rows, parts).sortWithinPartitions(*K).write.parquet(f"{out}/{table}/folder={folder}")


def finish_run(spark: SparkSession, out: str, folder: str, until: datetime | None = None) -> None:
    """Make a run count. Without ``until``, a later refresh takes all races as touched."""
    runs = finished_runs(spark, out)
    last = runs.agg(F.max("run")).first()[0] if runs is not None else None
    spark.createDataFrame([((last or 0) + 1, folder, until)], _RUN).coalesce(1).write.mode("append").parquet(f"{out}/runs")


def current_report(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the report tables under ``out``, with every race as its latest run left it."""
    races = spark.read.parquet(f"{out}/races").join(finished_runs(spark, out), "folder")
    latest = races.groupBy(*K).agg(F.max_by("folder", "run").alias("folder"))
    return spark.read.parquet(f"{out}/{table}").join(latest, [*K, "folder"], "left_semi").drop("folder")
