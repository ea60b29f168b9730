"""Connected components by alternating large-star and small-star steps.

Links stay a distributed table throughout. Each step takes minima with partial
aggregation, so a node with very many links is never gathered in one task, and
each round ends in a checkpoint in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sahmflow.sources.tables import shared_folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link, component being the smallest node reachable.

    Links are pairs of longs in columns ``left`` and ``right``. Repeated links,
    links to oneself and links with a null end add nothing. No links give no rows.
    """
    ends = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    current = checkpointed(ends.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low"))).distinct())
    state = _state(current)
    while state[0]:
        current = checkpointed(_small_star(_large_star(current)))
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("low").alias("node")).distinct()
    return current.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
