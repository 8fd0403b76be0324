"""The rail network as a graph: stations joined by consecutive stops of runs.

Edges come from one window pass over the events (partitioned by run, so
each task sorts only its runs' few dozen events).  Graph algorithms are
iterative joins on the station graph, whose size follows the number of
stations rather than the number of events; each round's result is
checkpointed so lineage stays short however many rounds run.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstar.functions import parse_timestamp
from railstar.session import new_work_dir, shared_dir

RUN_KEY = ["departureDate", "trainNumber"]


def event_order() -> list[Column]:
    """Order of events within a run: scheduled instant, ARRIVAL before
    DEPARTURE, then station code."""
    return [parse_timestamp("scheduledTime").asc_nulls_first(),
            F.when(F.col("type") == "ARRIVAL", 0).otherwise(1).asc_nulls_first(),
            F.col("stationShortCode").asc_nulls_first()]


def station_edges(events: DataFrame) -> DataFrame:
    """Undirected edges (a < b) between stations of consecutive events of a run."""
    ordered = events.select(*RUN_KEY, "scheduledTime", "type", "stationShortCode").distinct()
    w = Window.partitionBy(*RUN_KEY).orderBy(*event_order())
    pairs = ordered.select(F.col("stationShortCode").alias("cur"),
                           F.lag("stationShortCode").over(w).alias("prev"))
    return (pairs.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("cur")))
            .select(F.least("prev", "cur").alias("a"), F.greatest("prev", "cur").alias("b"))
            .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component) with component = the smallest vertex of its part.

    Min-label propagation with pointer jumping: each round a vertex takes
    the least label among itself and its neighbours, then the label of its
    label, which halves path lengths, so the rounds grow with the log of the
    diameter.  Runs until no label changes.
    """
    shared_dir(vertices.sparkSession)
    adj = _both_ways(edges).distinct().cache()
    # Stored as a table: a checkpoint would carry "label equals v" into later plans.
    first = new_work_dir(vertices.sparkSession, "labels")
    vertices.select("v", F.col("v").alias("label")).distinct().write.parquet(first)
    labels = vertices.sparkSession.read.parquet(first)
    changed = True
    while changed:
        via_edges = (adj.join(labels.withColumnRenamed("v", "src"), "src")
                     .select(F.col("dst").alias("v"), "label"))
        proposed = labels.unionByName(via_edges).groupBy("v").agg(F.min("label").alias("label"))
        new = (proposed.alias("x")
               .join(proposed.alias("y"), F.col("x.label") == F.col("y.v"), "left")
               .select(F.col("x.v").alias("v"),
                       F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label")))
                       .alias("label"))).checkpoint()
        changed = not (new.alias("n").join(labels.alias("o"), "v")
                       .where(F.col("n.label") != F.col("o.label")).isEmpty())
        labels = new
    adj.unpersist()
    return labels.select("v", F.col("label").alias("component"))


def bfs_hops(edges: DataFrame, source: Column) -> DataFrame:
    """(vertex, hops): fewest edges from ``source`` to every reachable vertex.

    Level-synchronous breadth-first search: each round expands only the
    current frontier and drops vertices already reached.  Runs until a
    round reaches nothing new.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    adj = _both_ways(edges).cache()
    visited = spark.range(1).select(source.alias("v"), F.lit(0).alias("hops")).checkpoint()
    frontier = visited
    for depth in count(1):
        reached = (adj.join(frontier.select(F.col("v").alias("src")), "src")
                   .select(F.col("dst").alias("v")).distinct()
                   .join(visited.select("v"), "v", "left_anti"))
        frontier = reached.select("v", F.lit(depth).alias("hops")).checkpoint()
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier).checkpoint()
    adj.unpersist()
    return visited
