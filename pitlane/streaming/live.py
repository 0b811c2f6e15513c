"""Streaming ingestion and live views.

Raw rows (or whole timing files) are read as a file stream. ``foreachBatch`` keeps every
micro-batch in a log (see ``pitlane.plans.deliveries``): the batch id names the partition it
writes, so a micro-batch replayed after a restart rewrites the same partition, and the
checkpoint records which batches are done. Live views are computed from the log with the
batch operators, so they equal the batch reports over the same input, however the stream
was cut or restarted. Each job takes the folder that holds its log and checkpoint; called
again with the same one, it reads only what is new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import live as LIVE
from pitlane.operators import positions as POS
from pitlane.operators import standardize as STD
from pitlane.plans.deliveries import append_batch, delivered_rows, open_log
from pitlane.plans.ingest import laps_from_files
from pitlane.session import new_run_dir
from pitlane.sources.archive import read_table

BATCH_BYTES = 512 << 20


def stream_table(spark: SparkSession, root: str, name: str, state: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All rows of a raw table that have arrived, after reading the new ones as a stream.

    Progress is checkpointed under ``state``; a call with the same ``state`` resumes after
    the last committed micro-batch. A micro-batch takes files up to ``BATCH_BYTES``, so that a
    backlog of many small files isn't paid for file by file, or ``max_files_per_trigger`` files.
    """
    source = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(source).schema
    open_log(spark, state, schema)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if os.path.isfile(source):
        # a table stored as one file: watch its folder for files of that name
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    else:
        stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: append_batch(state, batch, batch_id))
        .option("checkpointLocation", os.path.join(state, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return delivered_rows(spark, state, schema)


def stream_lap_rows(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Canonical laps kept current by a stream over the loaded ``lap_rows``: a later
    delivery of a file replaces its earlier rows."""
    rows = stream_table(spark, root, "lap_rows", state)
    return STD.standardize_laps(rows, STD.race_parts(rows))


def live_lap_positions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Lap-by-lap running order over the streamed laps."""
    rows = stream_table(spark, root, "lap_rows", state or new_run_dir(spark, "live-laps"))
    parts = STD.race_parts(rows)
    results = STD.standardize_results(read_table(spark, root, "session_results"), parts)
    return POS.lap_positions(STD.standardize_laps(rows, parts), STD.race_roster(results))


def live_race_leaderboard(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Live classification per race over the streamed laps."""
    return LIVE.race_leaderboard(live_lap_positions(spark, root, state))


def live_fastest_laps(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Each car's fastest racing lap so far over the streamed laps."""
    return LIVE.fastest_laps(live_lap_positions(spark, root, state))


def live_weather_windows(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Five-minute weather summaries per race over the streamed weather feed.

    Readings are never superseded; one that arrives late is counted in its own window.
    """
    readings = stream_table(spark, root, "weather_readings", state or new_run_dir(spark, "live-weather"))
    return LIVE.weather_windows(STD.standardize_weather(readings))


def timing_file_stream_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Canonical laps kept current by a stream over raw timing-file deliveries.

    A later delivery of a path replaces everything the path gave before, and an older
    delivery arriving afterwards changes nothing.
    """
    return laps_from_files(stream_table(spark, root, "timing_files", state or new_run_dir(spark, "live-files")))
