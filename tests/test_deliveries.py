"""Batched upserts and streams give the same tables as one batch over everything,
whatever the split, after re-applying a batch, and after a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from pitlane.operators import standardize as STD
from pitlane.plans import reports
from pitlane.plans.deliveries import loaded_at_batches
from pitlane.plans.upserts import upsert_lap_deliveries_to, upsert_result_deliveries_to
from pitlane.sources.archive import read_table
from pitlane.streaming import live
from tests.compare import assert_same_rows


def test_lap_upsert_matches_batch_whatever_the_split(spark, small_root):
    raw = read_table(spark, small_root, "lap_rows")
    expected = STD.standardize_laps(raw).toPandas()
    for parts in (1, 4):
        state = tempfile.mkdtemp(prefix="laps-upsert-")
        got = upsert_lap_deliveries_to(spark, state, loaded_at_batches(raw, parts)).toPandas()
        assert_same_rows(got, expected)


def test_reapplying_batches_changes_nothing(spark, small_root):
    raw = read_table(spark, small_root, "session_results")
    expected = STD.standardize_results(raw).toPandas()
    state = tempfile.mkdtemp(prefix="results-upsert-")
    batches = loaded_at_batches(raw, 3)
    upsert_result_deliveries_to(spark, state, batches)
    # the same input again, as new batches, and the oldest batch once more
    again = upsert_result_deliveries_to(spark, state, batches + [batches[0]], first_batch=3).toPandas()
    assert_same_rows(again, expected)


def test_earlier_delivery_arriving_late_changes_nothing(spark, small_root):
    raw = read_table(spark, small_root, "lap_rows")
    latest = raw.groupBy("source_file").agg(F.max("loaded_at").alias("m"))
    newest = raw.join(latest, "source_file").filter(F.col("loaded_at") == F.col("m")).drop("m")
    older = raw.join(latest, "source_file").filter(F.col("loaded_at") < F.col("m")).drop("m")
    state = tempfile.mkdtemp(prefix="laps-late-")
    got = upsert_lap_deliveries_to(spark, state, [newest, older]).toPandas()
    assert_same_rows(got, STD.standardize_laps(raw).toPandas())


def test_stream_survives_restart(spark, small_root):
    state = tempfile.mkdtemp(prefix="stream-laps-")
    first = live.stream_lap_rows(spark, small_root, state).toPandas()
    # a second run on the same checkpoint finds nothing new and changes nothing
    second = live.stream_lap_rows(spark, small_root, state).toPandas()
    expected = reports.standardize_lap_rows(spark, small_root).toPandas()
    assert_same_rows(first, expected)
    assert_same_rows(second, expected)


def test_adding_a_race_changes_no_other_race(spark, small_root):
    """Reports of a race do not depend on other races: restricting the input to one
    circuit gives exactly that circuit's rows."""
    full = reports.consistency_report(spark, small_root)
    circuit = full.select("circuit").first()["circuit"]
    folder = tempfile.mkdtemp(prefix="one-circuit-")
    for name in ("lap_rows", "session_results"):
        read_table(spark, small_root, name).filter(F.col("circuit") == circuit).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    alone = reports.consistency_report(spark, folder).toPandas()
    assert_same_rows(alone, full.filter(F.col("circuit") == circuit).toPandas())


def test_deliveries_split_over_files_and_a_stop_midway(spark, small_root):
    """A table whose deliveries are spread over several files loses no lap, also when the
    stream reads the second half of the files later."""
    raw = read_table(spark, small_root, "lap_rows")
    root, state = tempfile.mkdtemp(prefix="split-laps-"), tempfile.mkdtemp(prefix="split-state-")
    path = os.path.join(root, "lap_rows.parquet")
    mixed = raw.withColumn("_part", F.pmod(F.xxhash64("src_row"), F.lit(2)))
    mixed.filter("_part = 0").drop("_part").repartition(3).write.parquet(path)
    live.stream_lap_rows(spark, root, state).count()
    mixed.filter("_part = 1").drop("_part").repartition(3).write.mode("append").parquet(path)
    assert_same_rows(live.stream_lap_rows(spark, root, state).toPandas(), STD.standardize_laps(raw).toPandas())


def test_a_backlog_of_small_files_is_one_micro_batch(spark, small_root):
    root, state = tempfile.mkdtemp(prefix="small-files-"), tempfile.mkdtemp(prefix="small-state-")
    raw = read_table(spark, small_root, "lap_rows")
    raw.repartition(9).write.parquet(os.path.join(root, "lap_rows.parquet"))
    assert_same_rows(live.stream_lap_rows(spark, root, state).toPandas(), STD.standardize_laps(raw).toPandas())
    assert len([name for name in os.listdir(os.path.join(state, "rows")) if name.startswith("batch_id=")]) == 1


def test_reports_see_rows_that_arrive_later(spark, small_root):
    raw = read_table(spark, small_root, "session_results")
    root = tempfile.mkdtemp(prefix="growing-")
    path = os.path.join(root, "session_results.parquet")
    raw.filter("session = 'Race'").write.parquet(path)
    before = reports.standardize_session_results(spark, root).count()
    raw.filter("session <> 'Race'").write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)
    assert reports.standardize_session_results(spark, root).count() == reports.standardize_session_results(spark, small_root).count() > before


def test_empty_batches(spark, small_root):
    raw = read_table(spark, small_root, "lap_rows").limit(0)
    assert upsert_lap_deliveries_to(spark, tempfile.mkdtemp(prefix="empty-"), loaded_at_batches(raw, 3)).count() == 0
