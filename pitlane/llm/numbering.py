"""Gapless numbers within large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group's rows are numbered in so many portions at once.
PORTIONS = 1024


def numbered(rows: DataFrame, group: str, key: str, into: str) -> DataFrame:
    """Add ``into``: numbers from 0 without gaps within each value of ``group``.

    A row's number is its place in its portion of the group plus the rows of the group's
    earlier portions, so no group is gathered in one task, however many rows it has.
    ``key`` (a column that tells rows apart) deals out the portions and orders them. The
    counts read only ``group`` and ``key``; both must be computed from the input alone,
    as the rows are read twice.
    """
    part, earlier = "__portion", "__earlier"
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(F.col(key), F.lit("portion")), F.lit(PORTIONS)).cast("int"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, part).count().select(group, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(earlier))
    place = F.row_number().over(Window.partitionBy(group, part).orderBy(key)).cast("long") - 1
    return dealt.withColumn(into, place).join(counts, [group, part]).withColumn(into, F.col(into) + F.col(earlier)).drop(part, earlier)
