"""Connected components for graphs of any size, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import Lookup
from quotemill.sources.folders import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the smallest id in its ``component``.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent (pointer jumping), and every other edge to the parents of its endpoints. Path lengths halve
    and the edge count never grows, so the graph converges to one star per component. Each iteration is
    materialised to truncate lineage. Self-loops are ignored.
    """
    edges_df = _canonicalize_edges(raw_edges_df)
    while True:
        parent_lookup = Lookup(
            edges_df.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("parent")
            ),
            "parents",
        )
        joined_df = parent_lookup.join(
            edges_df, {"node": "high"}, spread_by="low"
        ).withColumnRenamed("parent", "high_parent")
        joined_df = parent_lookup.join(
            joined_df, {"node": "low"}, spread_by="high", how="left"
        )
        if joined_df.filter("low != high_parent OR parent IS NOT NULL").isEmpty():
            roots_df = edges_df.select("low", "low").distinct()
            return (
                edges_df.select("high", "low").union(roots_df).toDF("node", "component")
            )
        edges_df = _canonicalize_edges(
            joined_df.selectExpr(
                "if(low = high_parent, high, high_parent) AS a", "nvl(parent, low) AS b"
            )
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    return materialize(canonical_df.distinct(), "edges")
