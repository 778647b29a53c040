"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from quotelake.scaling.keyed import join_lookup
from quotelake.workspace import broadcast_if_small


def connected_components(
    graph_df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star. Paths shrink geometrically, the
    edge count never grows, and no step collects a node's adjacency list.
    """
    edges_df = graph_df.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("other"),
    ).filter(col("node") != col("other"))

    while True:
        edges_df = broadcast_if_small(_small_star(_large_star(edges_df)))
        if _is_star_forest(edges_df):
            break

    roots_df = edges_df.select(col("other").alias("node"), "other").distinct()
    return edges_df.unionByName(roots_df).withColumnRenamed("other", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(struct("node", "other"), reversed_edge)))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) of each node that has a smaller neighbour."""
    return broadcast_if_small(
        edges_df.groupBy("node").agg(F.min("other").alias("least"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "other")
    return join_lookup(edges_df, min_neighbours_df, ["other"], "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    rewired_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        join_lookup(edges_df, _min_neighbours(edges_df), ["node"])
        .select(rewired_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("links"))
    )
    return nodes_df.filter((col("least") < col("node")) & (col("links") > 1)).isEmpty()
