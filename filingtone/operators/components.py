"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from filingtone.operators.joins import lookup_join
from filingtone.workspace import materialize_table


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return lookup_join(
        edges, edges.groupBy("node").agg(F.min("neighbour").alias("smallest")), ["node"]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return (
        larger_neighbours.select("neighbour", least("node", "smallest"))
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = _with_smallest_neighbour(edges).select(
        explode(array("node", "neighbour")), "smallest"
    )
    return (
        new_edges.toDF("node", "neighbour")
        .filter(col("node") != col("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("n"), F.min("neighbour").alias("low"))
    )
    return degrees.filter((col("low") < col("node")) & (col("n") > 1)).isEmpty()


def component_roots(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, root)`` for each linked non-root node, where the root is the smallest node in its component.

    The iteration count is logarithmic in the length of the longest path, and no step collects a node's
    neighbours in a single task.
    """
    edges = (
        links.filter(col(src) != col(dst))
        .select(greatest(src, dst), least(src, dst))
        .toDF("node", "neighbour")
    )
    edges = materialize_table(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_table(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
