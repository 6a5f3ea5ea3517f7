"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and the edge count never exceeds that of the
input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from shelfline.operators.hot_keys import with_group_aggregates
from shelfline.scratch import materialize


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "other"), ("other", "node")]
    edge_structs = [
        struct(col(a).alias("node"), col(b).alias("other")) for a, b in directions
    ]
    return edges.select(inline(array(*edge_structs)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbour = (F.min, least("node", "other"))
    return with_group_aggregates(edges, ["node"], col("other"), lowest=min_neighbour)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .where(col("other") > col("node"))
        .select(col("other").alias("node"), col("lowest").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return _with_min_neighbour(edges).select(
        source_node.alias("node"), col("lowest").alias("other")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return nodes.where((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node. Roots are omitted."""
    # Edges always point from the larger node to the smaller one.
    directed_edges = edges.where(col(left) != col(right)).select(
        greatest(left, right).alias("node"), least(left, right).alias("other")
    )
    directed_edges = materialize(directed_edges.distinct())
    converged = directed_edges.isEmpty()
    while not converged:
        # Run small-star first to sparsify dense clusters, as large-star processes each edge twice.
        directed_edges = _small_star(directed_edges).distinct()
        directed_edges = materialize(_large_star(directed_edges).distinct())
        converged = _has_converged(directed_edges)
    return directed_edges.withColumnRenamed("other", "component")
