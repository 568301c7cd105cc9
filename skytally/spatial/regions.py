"""Cluster points into regions: the connected components of their neighbour graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from skytally.functions import geo
from skytally.operators.components import find_connected_components
from skytally.operators.joins import lookup, union_all
from skytally.session import materialize
from skytally.spatial.points import join_within_distance

_BLOCK = "struct(cell, sample, box)"
_REFINEMENT = 4


def with_region(
    points: DataFrame, keys: Sequence[str], id_col: str, radius_km: float
) -> DataFrame:
    """Add `region_id` and `region_size`: the minimum id and point count of each point's region.

    Points with the same key share a region if a path of hops within `radius_km` connects them.
    Grid cells are small enough that all points in a cell are connected, so the graph is built on
    cells and its size is bounded by the earth's surface area. When two cells' sample points do
    not determine whether they are connected, the cells are subdivided until the pair is resolved.
    """
    max_chord_km = geo.arc_to_chord(radius_km)
    indexed_points = points.withColumn(
        "cell", geo.cube("at", max_chord_km / geo.CUBE_DIAGONAL)
    )
    cells = materialize(
        indexed_points.groupBy(*keys, "cell").agg(
            F.min(id_col).alias("node"),
            count("*").alias("members"),
            F.min("at").alias("sample"),
            geo.bounding_box("at").alias("box"),
        )
    )
    edges = _find_cell_edges(
        cells, indexed_points.select(*keys, "cell", "at").distinct(), keys, max_chord_km
    )
    region_window = Window.partitionBy(*keys, "region_id")
    regions = (
        cells.join(find_connected_components(edges, keys), [*keys, "node"], "left")
        .withColumn("region_id", coalesce("root", "node"))
        .select(
            *keys,
            "cell",
            "region_id",
            F.sum("members").over(region_window).alias("region_size"),
        )
    )
    return lookup(indexed_points, regions, [*keys, "cell"]).drop("cell")


def _find_cell_edges(
    cells: DataFrame, positions: DataFrame, keys: Sequence[str], max_chord_km: float
) -> DataFrame:
    """Return an edge (`node`, `other`) for each cell pair with points at most `max_chord_km` apart."""
    # A sample is within max_chord_km of every point in its cell, so the samples of two cells
    # that share an edge are at most 3 * max_chord_km apart.
    pairs = join_within_distance(
        cells.selectExpr(*keys, "sample AS origin", "node", f"{_BLOCK} AS one"),
        cells.selectExpr(*keys, "sample AS at", "node AS other", f"{_BLOCK} AS two"),
        3 * max_chord_km,
        keys,
    ).where("node < other")
    edge_keys = [*keys, "node", "other"]
    edge_dfs = []
    cell_size = max_chord_km / geo.CUBE_DIAGONAL
    while True:
        is_candidate = (
            geo.min_chord_between_boxes_km("one.box", "two.box") <= max_chord_km
        )
        pairs = materialize(pairs.where(is_candidate).select(*edge_keys, "one", "two"))
        is_connected = geo.chord_km("one.sample", "two.sample") <= max_chord_km
        edge_dfs.append(pairs.where(is_connected).select(*edge_keys).distinct())
        unresolved_pairs = pairs.join(edge_dfs[-1], edge_keys, "anti")
        if unresolved_pairs.isEmpty():
            return union_all(edge_dfs)
        cell_size /= _REFINEMENT
        unresolved_cells = unresolved_pairs.selectExpr(
            *keys, "explode(array(one.cell, two.cell)) AS cell"
        )
        positions = lookup(
            positions, unresolved_cells.distinct(), [*keys, "cell"], "semi"
        )
        refined_cols = {"parent": col("cell"), "cell": geo.cube("at", cell_size)}
        positions = materialize(positions.withColumns(refined_cols))
        pairs = _refine_pairs(unresolved_pairs, positions, keys)


def _refine_pairs(
    pairs: DataFrame, positions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Expand each cell pair into all pairs of its child cells.

    A cell with a single position has zero extent, so a pair of such cells is always resolved.
    """
    cell_aggregates = (F.min("at").alias("sample"), geo.bounding_box("at").alias("box"))
    cells = positions.groupBy(*keys, "parent", "cell").agg(*cell_aggregates)
    for side in ("one", "two"):
        parents = pairs.withColumn("parent", col(f"{side}.cell")).drop(side)
        children = cells.selectExpr(*keys, "parent", f"{_BLOCK} AS {side}")
        pairs = lookup(parents, children, [*keys, "parent"])
    return pairs
