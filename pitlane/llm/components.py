"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that is reachable from it.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; self-links and
    repeated links do no harm, and links with a null end are left out. Every round takes
    the smallest root among a node's neighbours, then the root of that root, so long
    chains halve instead of shrinking by one link. A round is cut off by a checkpoint in
    the shared folder, and rounds end when no root has changed.
    """
    work_dir(edges.sparkSession)
    links = edges.select("a", "b").dropna()
    links = links.union(links.select("b", "a")).filter("a <> b").distinct().checkpoint()
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = roots.select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        lookup = roots.select(F.col("node").alias("b"), F.col("root").alias("next"))
        nearest = links.join(lookup, "b").groupBy(F.col("a").alias("node")).agg(F.min("next").alias("near"))
        reached = roots.join(nearest, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("b"))
        jumped = reached.join(lookup, "b").select("node", "old", F.least("b", "next").alias("root")).checkpoint()
        changed = jumped.filter("root <> old").limit(1).count()
        roots = jumped.select("node", "root")
        if not changed:
            return roots
