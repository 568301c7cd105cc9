"""K-nearest-neighbour (kNN) search for every point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from skytally.functions import geo
from skytally.operators.joins import lookup, union_all
from skytally.operators.ordered import top_n_per_key
from skytally.session import materialize
from skytally.spatial.points import round_to_metres, join_within_distance

# Distances are ranked in whole metres, so pad the search radius to include all ties.
_TIE_MARGIN_KM = 0.002
_ROUNDING_SLACK_KM = 1e-12
_REFINEMENT = 4


def nearest(points: DataFrame, id_col: str, count: int, radius_m: int) -> DataFrame:
    """Return each point's `count` nearest neighbours within the radius.

    Neighbours are ranked by distance in whole metres, then by id. The result has the point's id,
    a one-based `position`, `distance_m`, and the neighbour's columns in the `other` struct.

    The radius is halved for as long as a point's own grid cell guarantees enough neighbours within
    it, so the cost of a search is roughly independent of point density. Where even the smallest
    radius is dense, whole blocks of points are resolved at once.
    """
    k = count + 1
    neighbour = struct(
        id_col, *(name for name in points.columns if name not in (id_col, "at"))
    )
    candidates = top_n_per_key(points, ["at"], [id_col], k).select(
        "at", neighbour.alias("other")
    )

    max_radius_km = radius_m / 1000 + _TIE_MARGIN_KM
    max_level = int(max_radius_km / (2 * _TIE_MARGIN_KM)).bit_length() - 1
    radius_expr = f"({max_radius_km}D / shiftleft(1L, level))"
    by_level = candidates.selectExpr(
        "*", f"explode(sequence(0, {max(max_level, 0)})) AS level"
    )
    cell = geo.cube("at", f"({radius_expr} - {_TIE_MARGIN_KM}) / {geo.CUBE_DIAGONAL}")
    binned = by_level.where("level > 0").select("at", "level", cell.alias("cube"))
    dense_cells = binned.groupBy("level", "cube").count().where(f"count >= {k}")
    queries = materialize(
        union_all(
            [
                lookup(binned, dense_cells, ["level", "cube"], "semi"),
                candidates.select("at"),
            ]
        )
        .groupBy(col("at").alias("origin"))
        .agg(expr("nvl(max(level), 0) AS level"))
    )

    is_dense = col("level") == max(max_level, 1)
    pairs = join_within_distance(
        queries.where(~is_dense), by_level, radius_expr, ["level"]
    ).select(*_neighbour_columns())
    if not (dense := queries.where(is_dense).select("origin")).isEmpty():
        pairs = pairs.union(
            _nearest_in_dense_areas(dense, candidates, k, max_radius_km / 2**max_level)
        )
    matches = pairs.where(f"distance_m <= {radius_m}")
    top_k = (
        top_n_per_key(matches, ["origin"], ["distance_m", f"other.{id_col}"], k)
        .groupBy(col("origin").alias("at"))
        .agg(expr("sort_array(collect_list(struct(distance_m, other))) AS shortlist"))
    )
    neighbours = f"slice(filter(shortlist, entry -> entry.other.{id_col} != {id_col}), 1, {count})"
    exploded = lookup(points, top_k, ["at"]).selectExpr(
        id_col, f"posexplode({neighbours})"
    )
    return exploded.selectExpr(id_col, "pos + 1 AS position", "col.*")


def _neighbour_columns() -> tuple[str, Column, str]:
    return "origin", round_to_metres(geo.distance_km("origin", "at")), "other"


def _nearest_in_dense_areas(
    origins: DataFrame, points: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Find the `k` nearest points for origins known to have that many within `radius_km`.

    Uses branch and bound: each block lists only its lowest-id points as candidates. It is
    subdivided only if a remaining point could still enter the top `k`, which never happens when
    the whole block lies at the same rounded distance.
    """
    cell_size = radius_km
    points = points.withColumns({"parent": lit(0), "block": geo.cube("at", cell_size)})
    blocks = _summarize_blocks(points, k).withColumn("at", col("box.low"))
    pairs = join_within_distance(
        origins, blocks, radius_km * (1 + geo.CUBE_DIAGONAL)
    ).drop("at")
    results = []
    min_distance = round_to_metres(
        geo.min_chord_to_box_km("origin", "box") - _ROUNDING_SLACK_KM
    )

    def can_enter_top_k(index: int) -> Column:
        return struct(min_distance, get("shown", index)["other"].alias("other")) < col(
            "bar"
        )

    while True:
        pairs = materialize(pairs)
        new_candidates = pairs.select("origin", inline("shown")).select(
            *_neighbour_columns()
        )
        candidates = union_all([*results, new_candidates]).distinct()
        ranked = materialize(
            top_n_per_key(candidates, ["origin"], ["distance_m", "other"], k)
        )
        results = [ranked.drop("position")]
        kth_nearest = ranked.where(f"position = {k}")
        upper_bounds = kth_nearest.selectExpr(
            "origin", "struct(distance_m, other) AS bar"
        )
        pending = lookup(pairs.where(size("shown") > k), upper_bounds, ["origin"])
        pending = pending.where(can_enter_top_k(k)).selectExpr(
            "origin", "bar", "block parent"
        )
        if pending.isEmpty():
            return results[0]
        cell_size /= _REFINEMENT
        points = points.withColumns(
            {"parent": col("block"), "block": geo.cube("at", cell_size)}
        )
        pairs = lookup(pending, _summarize_blocks(points, k), ["parent"])
        pairs = pairs.where(can_enter_top_k(0)).drop("bar")


def _summarize_blocks(points: DataFrame, k: int) -> DataFrame:
    """Return each block's bounding `box` and its `k + 1` lowest-id points (`shown`), sorted by id."""
    keys = ["parent", "block"]
    candidates = sort_array(collect_list(struct("other", "at"))).alias("shown")
    top_points = (
        top_n_per_key(points, keys, ["other"], k + 1).groupBy(*keys).agg(candidates)
    )
    return top_points.join(
        points.groupBy(*keys).agg(geo.bounding_box("at").alias("box")), keys
    )
