"""Reachability in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.operators.joins import SideTable
from millrace.sources.folders import BatchFolder
from millrace.sources.scratch import scratch_path


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for each ``source`` and ``target`` linked by one or more edges.

    Runs a breadth-first search from all nodes at once. Each iteration expands only the previous
    frontier and writes out the new one, so the query plan stays small regardless of path length.
    """
    direct = edges.select("source", "target").distinct().withColumn("hops", lit(1))
    visited = BatchFolder(scratch_path(edges.sparkSession), direct.schema)
    frontier = visited.append(direct)
    adjacency = SideTable.of(
        frontier.select(col("source").alias("via"), "target"), ["via"]
    )
    while not frontier.isEmpty():
        paths = frontier.withColumnRenamed("target", "via")
        extended = adjacency.join(paths, spread_by=["source"], how="inner")
        candidates = extended.select(
            "source", "target", (col("hops") + 1).alias("hops")
        ).distinct()
        frontier = visited.append(
            candidates.join(visited.read(), ["source", "target"], "anti")
        )
    return visited.read()
