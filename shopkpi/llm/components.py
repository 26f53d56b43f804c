"""Connected components of a graph too large for one task."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.session import work_dir


def settled(frame: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder, so that later steps reread rows
    instead of computing them again and lost executors cost no earlier work."""
    work_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """The frame written as a new table in the shared checkpoint folder: for results too large
    for the plain rows of a checkpoint."""
    spark = frame.sparkSession
    path = f"{work_dir(spark)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node on an edge the smallest node it can reach: columns ``node, root``.

    ``edges`` has two columns ``u, v`` of one orderable type. Each round hangs all larger
    neighbours of a node on its smallest neighbour, then does the same among the smaller
    ones, so paths shorten geometrically. Only minima are grouped; no task gathers a node's
    neighbours. Nodes without edges to others are absent; an empty input gives no rows.
    """
    edges = settled(edges.where("u <> v").distinct())
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("u", "v")
        large = both.join(_lowest_neighbour(both), "u").where("v > u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        # After the first half-round u > v in every pair.
        small = large.join(_lowest_neighbour(large), "u")
        small = small.select("u", F.col("low").alias("v")).union(
            small.select(F.col("v").alias("u"), F.col("low").alias("v")))
        after = settled(small.where("u <> v").distinct())
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                after.select("v", "v").distinct())
        edges = after
