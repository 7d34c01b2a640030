"""Connected components using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice it takes
a logarithmic number of iterations, even on long chains, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.operators.joins import lookup_join
from troylake.runtime.scratch import Scratch


def find_connected_components(
    edges: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return ``node, root`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` has the columns ``node, neighbour`` and is treated as undirected. Intermediate and
    final results are materialized in ``scratch``, which defaults to a new instance.
    """
    scratch = scratch or Scratch(edges.sparkSession)
    oriented_edges = edges.select(
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("root"),
    )
    current_edges = scratch.materialize(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = scratch.materialize(
            _small_star(scratch.materialize(_large_star(current_edges)))
        )
    return current_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["node"])
        .select(node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "name")
    out_degree = F.count_if(F.col("role") == "node")
    not_converged = (out_degree > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("name")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
