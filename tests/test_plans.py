"""Plan checks: reports stay on the JVM and never funnel all rows into one task."""

import inspect
import re

import pytest

from pitlane.operators import standardize as STD
from pitlane.operators.summary import car_figures
from pitlane.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trim_groups_by_race(spark, small_root):
    """The pandas step runs once per race (a bounded group), not per car or globally."""
    plan = plan_text(reports.iterative_lap_outlier_trim(spark, small_root))
    assert re.search(r"FlatMapGroupsInPandas \[season#\d+, circuit#\d+, race_no#\d+L?\]", plan)


def test_lap_rows_are_distributed_once(spark, small_root):
    """Latest deliveries, sector medians, car names and the running order share one
    distribution by race, also when no table is small enough to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(reports.lap_positions(spark, small_root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2, "one for the laps and one for the results"


def test_parts_grow_with_the_laps(spark):
    assert STD.race_parts(spark.range(10)) == 1
    assert STD.race_parts(spark.range(4 * STD.LAPS_PER_PART + 1)) == 5


def test_copies_are_dropped_within_a_file(spark, small_root):
    """A window of its own for each line would cost more than sorting and parsing the lines."""
    plan = plan_text(reports.standardize_lap_rows(spark, small_root))
    assert not re.search(r"windowspecdefinition\([^()]*source_file#\d+, src_row#\d+L?,", plan)


def lap_scans(df) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*\blap_number#", plan_text(df)))


def test_sector_times_come_with_the_running_order(spark, small_root):
    """The laps are neither read nor distributed again to find their sector times."""
    assert lap_scans(reports.sector_consistency(spark, small_root)) == 1
