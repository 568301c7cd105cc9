"""Compute the median of a value over each point's neighbours.

Points are grouped into tiles. Neighbours within the radius of an entire tile form its core, which
is aggregated once for all of the tile's points. Only the boundary is re-evaluated as the tile is
halved level by level, until each position is its own tile and has no boundary. For n positions the
cost is O(n^1.5) in a uniformly dense area, and lower otherwise.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from skytally.functions import geo
from skytally.functions.numbers import exact_midpoint
from skytally.operators.joins import lookup, union_all
from skytally.operators.quantiles import values_at_ranks
from skytally.session import materialize
from skytally.spatial.points import join_within_distance

_FIRST_TILES_PER_RADIUS = 4
_FEW_POSITIONS = 8


def with_neighbour_median(
    points: DataFrame, id_col: str, value_col: str, radius_km: float
) -> DataFrame:
    """Add the count (`neighbours`) and `neighbour_median` of the other points within the radius."""
    max_chord = geo.arc_to_chord(radius_km)
    value_counts = points.groupBy("at", value_col).agg(count("*").alias("weight"))
    origins = points.groupBy(col("at").alias("origin")).agg(F.min(id_col).alias("spot"))
    values = union_all(
        _iter_neighbour_values(origins, value_counts, value_col, max_chord)
    )

    # Each point is in its own neighbourhood. Excluding it shifts ranks at or above its value by one.
    low, high = "(size - 2) div 2", "(size - 1) div 2"
    ranks = {
        "low": low,
        "after_low": f"{low} + 1",
        "high": high,
        "after_high": f"{high} + 1",
    }
    stats = values_at_ranks(values, ["spot"], value_col, ranks, weight="weight").join(
        origins, "spot"
    )
    middle_values = (
        f"if({value_col} > {rank}, {rank}, after_{rank})" for rank in ("low", "high")
    )
    return lookup(points, stats.withColumnRenamed("origin", "at"), ["at"]).select(
        *points.columns,
        (col("size") - 1).alias("neighbours"),
        exact_midpoint(*middle_values).alias("neighbour_median"),
    )


def _iter_neighbour_values(
    origins: DataFrame, value_counts: DataFrame, value_col: str, max_chord: float
) -> Iterator[DataFrame]:
    """Yield the weighted values within `max_chord` of the origins resolved at each level."""
    cell_size = max_chord / _FIRST_TILES_PER_RADIUS
    origins = origins.withColumn("tile", lit(0))
    origins, tiles = _split(origins, geo.cube("origin", cell_size))
    queries = tiles.withColumn("origin", col("box.low"))
    candidates = join_within_distance(
        queries, value_counts, max_chord + cell_size * geo.CUBE_DIAGONAL
    )
    while True:
        candidates = materialize(
            _split_core_and_boundary(candidates, value_col, max_chord)
        )
        is_leaf = col("positions") <= _FEW_POSITIONS
        in_radius = isnull("at") | (geo.chord_km("origin", "at") <= max_chord)
        resolved = lookup(candidates, origins.where(is_leaf), ["tile"]).where(in_radius)
        yield resolved.select("spot", value_col, "weight")

        extent = F.max(geo.chord_km("box.low", "box.high"))
        [max_extent] = tiles.where(~is_leaf).agg(extent).first()
        if max_extent is None:
            return
        cell_size = min(cell_size, max_extent) / 2
        origins, tiles = _split(origins.where(~is_leaf), geo.cube("origin", cell_size))
        candidates = lookup(
            candidates.withColumnRenamed("tile", "parent"), tiles, ["parent"]
        )


def _split(origins: DataFrame, cell: Column) -> tuple[DataFrame, DataFrame]:
    """Split tiles by grid cell and return (origins, tiles). A tile's id is its minimum `spot`."""
    binned = origins.select(
        "origin", "spot", col("tile").alias("parent"), cell.alias("cube")
    )
    tiles = materialize(
        binned.groupBy("parent", "cube").agg(
            F.min("spot").alias("tile"),
            count("*").alias("positions"),
            geo.bounding_box("origin").alias("box"),
        )
    )
    origins = lookup(binned, tiles, ["parent", "cube"]).select(
        "origin", "spot", "tile", "positions"
    )
    return materialize(origins), tiles.drop("cube")


def _split_core_and_boundary(
    candidates: DataFrame, value_col: str, max_chord: float
) -> DataFrame:
    """Classify candidates as core or boundary using the tile's `box`. Core rows get a null `at`."""
    is_core = isnull("at") | (geo.max_chord_to_box_km("at", "box") <= max_chord)
    flagged = candidates.withColumn("is_core", is_core)
    flagged = flagged.where(
        col("is_core") | (geo.min_chord_to_box_km("at", "box") <= max_chord)
    )
    boundary = flagged.where("NOT is_core").select("tile", "at", value_col, "weight")
    return union_all([_compress_core_values(flagged, value_col), boundary])


def _compress_core_values(candidates: DataFrame, value_col: str) -> DataFrame:
    """Aggregate each tile's core values, clamping those too low or too high to be a median.

    A core value can be a point's median only if it reaches the middle rank with all boundary values
    below it, and does not exceed that rank with all of them above it, within a two-rank margin.
    """
    core_value = when(col("is_core"), col(value_col)).alias(value_col)
    value_counts = candidates.groupBy("tile", core_value).agg(
        F.sum("weight").alias("weight")
    )
    running_window = Window.partitionBy("tile").orderBy(asc_nulls_last(value_col))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = value_counts.withColumns(
        {
            "below": F.sum("weight").over(running_window) - col("weight"),
            "rim": F.sum(expr(f"if(isnull({value_col}), weight, 0)")).over(full_window),
            "middle": F.sum("weight").over(full_window) / 2,
        }
    )
    can_be_median = expr("below + weight + rim >= middle - 2 AND below <= middle + 2")
    eligible = when(can_be_median, col(value_col))
    min_value = F.min(eligible).over(full_window)
    max_value = F.max(eligible).over(full_window)
    return (
        ranked.where(isnotnull(value_col))
        .withColumn(value_col, least(greatest(value_col, min_value), max_value))
        .groupBy("tile", value_col)
        .agg(F.sum("weight").alias("weight"))
    )
