"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import written


def _points_to_least(links: DataFrame, keep_self: bool) -> DataFrame:
    """Link each of a node's neighbours to the least of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a")
    if keep_self:  # b < a on every link: hang the node itself on the least neighbour too
        pairs = joined.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                              F.col("least").alias("b"))
    else:
        pairs = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return pairs.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the least node it is linked with, for edges ``a``-``b``.

    Alternates two steps until every component is a star around its least node:
    first a node's larger neighbours, then its smaller ones are hung on its
    least neighbour.  Each step is a map-side combined minimum and an equi-join,
    and every round is written, so lost executors repeat one round at most.
    Nodes without an edge to another node are not returned.
    """
    links = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "component-links",
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = written(_points_to_least(_points_to_least(both, keep_self=False), keep_self=True), "component-links")
