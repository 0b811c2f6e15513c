"""Batched merges of newly loaded raw rows into the canonical laps and results tables.

The final table equals standardization over all rows whatever the split into batches, and
re-applying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import standardize as STD
from pitlane.plans.deliveries import append_batch, delivered_rows, loaded_at_batches, open_log
from pitlane.session import new_run_dir
from pitlane.sources.archive import read_table


def _upsert(spark: SparkSession, state: str, batches: list[DataFrame], first_batch: int, standardize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    schema = batches[0].schema
    open_log(spark, state, schema)
    for i, batch in enumerate(batches):
        append_batch(state, batch, first_batch + i)
    return standardize(delivered_rows(spark, state, schema))


def upsert_lap_deliveries_to(spark: SparkSession, state: str, batches: list[DataFrame], first_batch: int = 0) -> DataFrame:
    """Apply raw lap batches (numbered from ``first_batch``) to the log under ``state``
    and return the merged canonical laps."""
    return _upsert(spark, state, batches, first_batch, STD.standardize_laps)


def upsert_result_deliveries_to(
    spark: SparkSession, state: str, batches: list[DataFrame], first_batch: int = 0
) -> DataFrame:
    """Apply raw result batches (numbered from ``first_batch``) to the log under ``state``
    and return the merged canonical results."""
    return _upsert(spark, state, batches, first_batch, STD.standardize_results)


def upsert_lap_deliveries(spark: SparkSession, root: str, parts: int = 3) -> DataFrame:
    """Apply the archive's lap rows in ``parts`` delivery-time batches and return the merged laps."""
    raw = read_table(spark, root, "lap_rows")
    return upsert_lap_deliveries_to(spark, new_run_dir(spark, "laps-upsert"), loaded_at_batches(raw, parts))


def upsert_result_deliveries(spark: SparkSession, root: str, parts: int = 3) -> DataFrame:
    """Apply the archive's result rows in ``parts`` delivery-time batches and return the merged results."""
    raw = read_table(spark, root, "session_results")
    return upsert_result_deliveries_to(spark, new_run_dir(spark, "results-upsert"), loaded_at_batches(raw, parts))
