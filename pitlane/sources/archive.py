"""The loaded raw archive: one Parquet table per kind of raw row.

``lap_rows``, ``session_results``, ``result_reissues`` (race results issued again, in the
same columns), ``weather_readings`` and ``championship_points`` hold one row per line of a
delivered file (all cells as raw text, plus the loader's ``source_file``, ``src_row`` and
``loaded_at``); ``timing_files`` holds whole delivered files; ``circuits`` and
``driver_photos`` are catalogues.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "lap_rows",
    "session_results",
    "result_reissues",
    "weather_readings",
    "championship_points",
    "timing_files",
    "circuits",
    "driver_photos",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one archive table from ``root`` (a folder holding ``<name>.parquet``)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
