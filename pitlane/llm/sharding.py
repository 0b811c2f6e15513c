"""Shards that hardly move: weighted rendezvous hashing of stable record keys.

Every shard gets a score for every key, and the best score takes the record. A further
shard only adds one more score, so it takes records into itself and moves none between
the others; a shard of double weight gets double the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.numbering import numbered


def _score(key: Column, shard: int, weight: float) -> Column:
    """``-weight / ln(u)``, with u in (0, 1) drawn from the key and the shard."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, whose score for the key is best; a null key has one too."""
    scores = [_score(F.coalesce(key.cast("string"), F.lit("")), shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to records.

    ``slot`` numbers a shard's records from 0 without gaps. ``grown_shard`` is the shard
    under the weights ``grown``, null without them. Repeated keys share a shard and have
    slots of their own, records without a key share one shard, and columns of these three
    names are replaced.
    """
    placed = numbered(records.withColumn("shard", rendezvous_shard(F.col(key), weights)), "shard", key, "slot")
    return placed.withColumn("grown_shard", rendezvous_shard(F.col(key), grown) if grown is not None else F.lit(None).cast("int"))
