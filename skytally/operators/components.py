"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from skytally.session import materialize


def find_connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node of its connected component.

    `edges` has the columns `node` and `other`, and each key identifies a separate graph. The number
    of iterations grows with the logarithm of a component's size, not with its diameter. A node's
    edges are sorted in a single task, so merge dense clusters before calling this.
    """
    edges = materialize(
        edges.selectExpr(
            *keys, "greatest(node, other) AS high", "least(node, other) AS low"
        )
        .where("high != low")
        .transform(_step, keys)
    )
    while not _is_star_forest(edges, keys):
        edges = materialize(_step(edges, keys))
    return edges.selectExpr(*keys, "high AS node", "low AS root")


def _step(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to its minimum neighbour."""
    min_neighbour = least(
        "node", F.min("other").over(Window.partitionBy(*keys, "node"))
    )
    large_stars = (
        _symmetrize_edges(edges, keys)
        .withColumn("low", min_neighbour)
        .where("other > node")
        .selectExpr(*keys, "other AS high", "low")
    )
    return (
        large_stars.withColumn(
            "lowest", F.min("low").over(Window.partitionBy(*keys, "high"))
        )
        .selectExpr(*keys, "if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_inner = expr("count(*) > 1 AND min(other) < node AS is_inner")
    return (
        _symmetrize_edges(edges, keys)
        .groupBy(*keys, "node")
        .agg(is_inner)
        .where("is_inner")
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.selectExpr(*keys, "stack(2, high, low, low, high) AS (node, other)")
