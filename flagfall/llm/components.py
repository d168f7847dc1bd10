"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.sources.workspace import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, component`` for each non-root node, where ``component`` is the smallest reachable node ID.

    ``input_edges`` has two ID columns; self-loops, duplicates and null endpoints are ignored. Each iteration hooks a
    node to its smallest neighbour, relinks its other smaller neighbours to that one, and halves paths by pointer
    jumping. An iteration uses a min aggregate and two joins, so high-degree nodes are partially aggregated before the
    shuffle and split by AQE, never collected. Intermediate and final results are materialized in ``workspace``.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = workspace.store(
        edges.filter("node != parent").withColumn("moved", F.lit(True))
    )
    while edges.filter("moved").count():
        # Materialize first: Spark does not split a skewed join whose other side is still being aggregated.
        min_parents = workspace.store(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined = edges.join(min_parents, "node", "left").join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("least")
        updated_edges = joined.groupBy(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.when(is_min_parent, F.coalesce("grandparent", "least"))
            .otherwise(F.col("least"))
            .alias("parent"),
        ).agg(
            F.bool_or(~is_min_parent | F.col("grandparent").isNotNull()).alias("moved")
        )
        edges = workspace.store(updated_edges)
    return edges.select("node", F.col("parent").alias("component"))
