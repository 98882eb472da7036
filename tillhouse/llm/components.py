"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from tillhouse.operators.groups import with_group_aggregates
from tillhouse.sources.scratch import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `other`, drop self-loops and duplicates, and materialize."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    )
    return materialize(oriented.where(col("node") != col("other")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", least=(F.min, least("node", "other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    not_converged = bool_or(col("other") < col("node")) & (count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have two integer columns. The edge count never grows, long chains converge in a
    logarithmic number of iterations, and the neighbours of high-degree nodes are spread across tasks.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        large_star_edges = _with_min_neighbour(_symmetrize_edges(edges)).where(
            col("other") > col("node")
        )
        edges = _canonicalize_edges(large_star_edges.select("other", "least"))
        small_star_src = when(col("other") == col("least"), col("node")).otherwise(
            col("other")
        )
        edges = _canonicalize_edges(
            _with_min_neighbour(edges).select(small_star_src.alias("moved"), "least")
        )
    return edges.withColumnRenamed("other", "root")
