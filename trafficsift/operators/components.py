"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.operators.joins import lookup
from trafficsift.sources.scratch import new_scratch_path
from trafficsift.sources.versions import VersionedFolder

# Up to this many edges (a few megabytes), running a step in one task is faster than shuffling.
ONE_TASK_EDGES = 200_000


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Compute ``node, root`` from node pairs, where the root is the component's minimum node.

    Roots have no row of their own. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain of n nodes
    takes about log n passes, and no pass adds edges. Only the latest step's edges stay on disk.
    """
    src_col, dst_col = node_pairs.columns
    edges = node_pairs.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    checkpoints = VersionedFolder(
        node_pairs.sparkSession, new_scratch_path(node_pairs.sparkSession, "edges")
    )
    edges = checkpoints.write(edges.distinct())
    is_small = edges.count() <= ONE_TASK_EDGES

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if is_small else df

    while not _is_star_forest(coalesce_if_small(edges)):
        for step in (_large_star, _small_star):
            edges = checkpoints.write(step(coalesce_if_small(edges)))
            checkpoints.drop_superseded()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = lookup(edges, min_neighbours, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
