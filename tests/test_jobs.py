"""Write jobs: manifests match what was written, reruns are identical, a selection of
races equals the full reports restricted to those races."""

import os
import tempfile

from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.operators import standardize as STD
from pitlane.plans import reports
from pitlane.plans.archive import CanonicalArchive
from pitlane.plans.jobs import race_report_to, standardize_archive_to
from pitlane.plans.runs import current_report
from tests.compare import assert_same_rows


def test_standardize_archive_rerun_is_identical(spark, small_root):
    out = tempfile.mkdtemp(prefix="std-archive-")
    first = standardize_archive_to(spark, small_root, out).toPandas()
    laps_first = spark.read.parquet(os.path.join(out, "standardize_lap_rows")).toPandas()
    second = standardize_archive_to(spark, small_root, out).toPandas()
    laps_second = spark.read.parquet(os.path.join(out, "standardize_lap_rows")).toPandas()
    assert_same_rows(second, first)
    assert_same_rows(laps_second[sorted(laps_second.columns)], laps_first[sorted(laps_first.columns)])
    n = first[first.table_name == "standardize_lap_rows"]["rows"].sum()
    assert n == reports.standardize_lap_rows(spark, small_root).count()


def test_standardize_archive_parses_each_race_table_once(spark, small_root, monkeypatch):
    parsed, current = [], STD.current_by_race
    monkeypatch.setattr(STD, "current_by_race", lambda raw, *rest: parsed.append(raw) or current(raw, *rest))
    out = tempfile.mkdtemp(prefix="std-archive-")
    standardize_archive_to(spark, small_root, out)
    assert len(parsed) == 2
    written = spark.read.parquet(os.path.join(out, "lap_quarantine")).toPandas()
    expected = reports.lap_quarantine(spark, small_root).toPandas()
    assert_same_rows(written[expected.columns].astype({"season": str}), expected)


def test_race_report_for_one_race(spark, small_root):
    race = reports.lap_positions(spark, small_root).select("circuit", "race_no").first()
    out = tempfile.mkdtemp(prefix="race-report-")
    manifest = race_report_to(spark, small_root, out, circuit=race["circuit"], race_no=race["race_no"])
    rows = {r["table_name"]: r["rows"] for r in manifest.collect()}
    selected = (F.col("circuit") == race["circuit"]) & (F.col("race_no") == race["race_no"])
    expected = reports.lap_positions(spark, small_root).filter(selected).count()
    assert rows["lap_positions"] == expected
    assert rows["clean_laps"] == reports.clean_laps(spark, small_root).filter(selected).count()
    assert set(rows) == {"pace_evolution", "biggest_movers", "lap_positions", "clean_laps", "ultimate_lap", "weather_series"}


def test_race_report_files_hold_whole_races_and_other_races_stay(spark, small_root):
    """Files follow the size of the tables, not the number of races; a second run for one
    circuit replaces its races and no others."""
    out = tempfile.mkdtemp(prefix="race-report-")
    race_report_to(spark, small_root, out)
    expected = reports.lap_positions(spark, small_root).toPandas()
    written = spark.read.parquet(os.path.join(out, "lap_positions")).withColumn("file", F.input_file_name())
    assert written.groupBy(*RACE_KEY).agg(F.countDistinct("file").alias("files")).filter("files > 1").isEmpty()
    assert written.select("file").distinct().count() < len(expected[RACE_KEY].drop_duplicates())
    race_report_to(spark, small_root, out, circuit=expected["circuit"][0])
    assert_same_rows(current_report(spark, out, "lap_positions").select(*expected.columns).toPandas(), expected)


def test_reports_from_written_canonical_tables(spark, small_root):
    """Reports over the tables written by the standardization job equal reports over
    the raw archive."""
    out = tempfile.mkdtemp(prefix="canonical-")
    standardize_archive_to(spark, small_root, out)
    for name in ("consistency_report", "race_story", "ultimate_lap", "driver_standings", "weather_series"):
        fn = getattr(reports, name)
        assert_same_rows(fn(spark, CanonicalArchive(spark, out)).toPandas(), fn(spark, small_root).toPandas())
