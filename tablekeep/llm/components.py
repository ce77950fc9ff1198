"""Connected components using alternating large-star and small-star rounds.

See Kiveris et al., "Connected components in MapReduce and beyond". A round never increases the edge
count, and a path graph converges in a number of rounds logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.sources.scratch import CheckpointScope


def connected_components(
    input_edges: DataFrame, checkpoints: CheckpointScope
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node id in its component.

    `input_edges` has two columns of node ids. Edges are undirected and may be duplicated.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = checkpoints.write(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        for star_step in (_large_star, _small_star):
            min_neighbours = checkpoints.write(
                edges.groupBy("node").agg(F.min("root").alias("lowest"))
            )
            previous_edges = edges
            edges = checkpoints.write(star_step(edges, min_neighbours))
            checkpoints.release(previous_edges, min_neighbours)
    return edges


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(lowest.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(lowest, "node")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("n")
    )
    return node_stats.where("points_down = 1 AND n > 1").isEmpty()
