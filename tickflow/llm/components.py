"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_step(edges: DataFrame, larger_side: bool) -> DataFrame:
    """Links each node's neighbours on one side of it, and itself, to the smallest of them.

    ``edges`` has each link once, as ``high`` > ``low``.
    """
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if larger_side:
        ends = ends.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = ends.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    linked = ends.join(least, "node")
    if larger_side:
        moved = linked.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = linked.select(F.col("near").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (``high``, ``low`` of one integer type).

    ``root`` is the smallest node reachable. Nodes keep only the link to a
    smaller neighbour, so no neighbourhood is ever gathered in one place; each
    round is written to the shared checkpoint folder, which also cuts the
    lineage. Links of a node to itself are ignored; no edges give no rows.
    """
    edges = edges.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        edges = star_step(star_step(edges, larger_side=True), larger_side=False).checkpoint()
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
