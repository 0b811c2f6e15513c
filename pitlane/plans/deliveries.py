"""Applying deliveries in batches: a log of raw rows.

Raw rows arrive in batches (a scheduled load, or a micro-batch of a stream), and the rows
of one delivery may be spread over several of them. So the log keeps every batch as it came,
in a partition of its own, and which delivery of a file is current is decided over all of
them when the table is read. Applying a batch again rewrites its partition with the same
rows, so nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

ROWS = "rows"


def open_log(spark: SparkSession, state: str, schema: StructType) -> None:
    """Make sure that the log under ``state`` can be read before any batch has come."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{state}/{ROWS}")


def append_batch(state: str, batch: DataFrame, batch_id: int) -> None:
    """Keep the raw rows of one batch."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{state}/{ROWS}")
    )


def delivered_rows(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """All raw rows that came in any batch, copies included."""
    logged = StructType([*schema.fields]).add("batch_id", LongType())
    return spark.read.schema(logged).parquet(f"{state}/{ROWS}").select(*schema.names)


def loaded_at_batches(raw: DataFrame, parts: int = 3, time_col: str = "loaded_at") -> list[DataFrame]:
    """Split raw rows into ``parts`` batches by delivery time. Only the ``parts - 1`` cut
    points reach the driver, and each batch reads only its own range."""
    probs = [i / parts for i in range(1, parts)]
    cuts = raw.agg(F.percentile_approx(F.unix_micros(time_col), probs, 1000).alias("q")).first()["q"] or []
    bounds = [None, *sorted(set(cuts)), None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        rows = raw if lo is None else raw.filter(F.col(time_col) > F.timestamp_micros(F.lit(lo)))
        batches.append(rows if hi is None else rows.filter(F.col(time_col) <= F.timestamp_micros(F.lit(hi))))
    return batches
