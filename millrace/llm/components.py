"""Connected components of a document graph, computed with DataFrame operations.

Each iteration hooks every component to its smallest neighbour and compresses the resulting paths
by pointer jumping. Every two iterations at least halve the number of unconverged components.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from millrace.llm.cluster import checkpoint
from millrace.operators.joins import SideTable


@dataclass(frozen=True)
class Components:
    """A mapping from each document to the smallest id in its component. Roots are omitted."""

    table: SideTable

    @classmethod
    def unlinked(cls, spark: SparkSession) -> "Components":
        """Create an empty mapping, in which every document is its own component."""
        df = spark.range(0).select(
            col("id").alias("doc_id"), col("id").alias("component_id")
        )
        return cls(SideTable(df.limit(0), ["doc_id"], is_small=True))

    def label(
        self, df: DataFrame, of: str = "doc_id", into: str = "component_id"
    ) -> DataFrame:
        """Add column ``into`` with the component id of the document id in column ``of``."""
        lookup = replace(self.table, rows=self.table.rows.toDF(of, into), keys=[of])
        return lookup.join(df, df.columns).withColumn(into, coalesce(into, of))

    def merged(self, edges: DataFrame) -> "Components":
        """Return the components after adding an edge from each ``left_id`` to its ``right_id``."""
        components = self
        while not (edges := checkpoint(components._between(edges))).isEmpty():
            new_parents = edges.groupBy("right_id").agg(F.min("left_id"))
            components = _compress_paths(components.table.rows.union(new_parents))
        return components

    def _between(self, edges: DataFrame) -> DataFrame:
        """Return cross-component edges as pairs of component ids, with the smaller on the left."""
        endpoints = self.label(self.label(edges, "left_id", "one"), "right_id", "other")
        return endpoints.filter(col("one") != col("other")).select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
        )


def _compress_paths(parents: DataFrame) -> Components:
    while True:
        forest = Components(SideTable.of(parents, ["doc_id"]))
        ancestors = forest.label(forest.table.rows, "component_id", "ancestor")
        if ancestors.filter(col("ancestor") != col("component_id")).isEmpty():
            return forest
        parents = ancestors.select("doc_id", col("ancestor").alias("component_id"))
