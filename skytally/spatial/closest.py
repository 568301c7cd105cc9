"""Nearest-neighbour search for a single target, within a radius or among targets sharing a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zip_with,
)

from skytally.functions import geo
from skytally.operators.joins import lookup, union_all
from skytally.operators.ordered import top_n_per_key
from skytally.session import materialize
from skytally.spatial.points import round_to_metres

_SHOWN = 16
_REFINEMENT = 4
_ROUNDING_SLACK_KM = 1e-11


def find_closest_target(
    queries: DataFrame,
    targets: DataFrame,
    id_col: str,
    keys: Sequence[str] = (),
    radius_m: int | None = None,
) -> DataFrame:
    """Return the closest target per key and `origin` as a `best` struct of `distance_m` and `id`.

    Target positions are in `at`. Targets are ranked by distance in whole metres, then by id.
    Queries with no position, or with no target for their key within the radius, produce no row.

    Uses branch and bound: queries are joined to blocks of targets, each listing only its few
    lowest ids as candidates. A block is subdivided only for queries where one of its remaining
    targets could rank first, so dense areas and skewed keys never cause a cross join.
    """
    query_keys = [*keys, "origin"]
    origins = queries.select(*query_keys).dropna().distinct()
    points = (
        targets.dropna(subset="at").groupBy(*keys, "at").agg(F.min(id_col).alias("id"))
    )
    if radius_m is None:
        cell_size = 2 * geo.EARTH_RADIUS_KM
        block = lit(0)
        pending = origins.withColumn("parent", block)
        in_radius = lit(True)
    else:
        cell_size = 2 * (radius_m + 1) / 1000
        block = geo.cube("at", cell_size)
        corners = origins.selectExpr("*", "explode(sequence(0, 7)) AS corner")
        pending = corners.withColumn(
            "parent", geo.neighbor_grid_cell("origin", cell_size, "corner")
        )
        in_radius = col("best.distance_m") <= radius_m
    points = points.withColumns({"parent": block, "block": block})
    results = []

    while cell_size > _ROUNDING_SLACK_KM:
        pairs = lookup(pending, _summarize_blocks(points, keys), [*keys, "parent"])
        pairs = materialize(
            pairs.select(
                *query_keys, "block", _best_candidate(), _remaining_lower_bound()
            )
        )
        candidates = union_all(
            [*results, pairs.select(*query_keys, "best").where(in_radius)]
        )
        results = [
            materialize(
                candidates.groupBy(*query_keys).agg(F.min("best").alias("best"))
            )
        ]
        lower_bounds = pairs.selectExpr(
            *query_keys, "block AS parent", "hidden AS best"
        ).dropna()
        if lower_bounds.isEmpty():
            break
        upper_bounds = results[0].withColumnRenamed("best", "bar")
        pending = lookup(
            lower_bounds.where(in_radius), upper_bounds, query_keys, "left"
        )
        pending = pending.where("bar IS NULL OR best < bar").select(
            *query_keys, "parent"
        )
        cell_size /= _REFINEMENT
        points = points.withColumns(
            {"parent": col("block"), "block": geo.cube("at", cell_size)}
        )
    return results[0]


def _summarize_blocks(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each block's bounding `box`, lowest-id points (`shown`) and `next_id`, if any."""
    block_keys = [*keys, "parent", "block"]
    top_points = top_n_per_key(points, block_keys, ["id"], _SHOWN + 1).groupBy(
        *block_keys
    )
    return top_points.agg(
        expr(f"collect_list(if(position <= {_SHOWN}, struct(id, at), NULL)) AS shown"),
        expr(f"max(if(position > {_SHOWN}, id, NULL)) AS next_id"),
    ).join(
        points.groupBy(*block_keys).agg(geo.bounding_box("at").alias("box")), block_keys
    )


def _best_candidate() -> Column:
    sort_keys = zip_with(
        geo.distances_km("origin", "shown.at"),
        "shown.id",
        lambda distance, target_id: struct(
            round_to_metres(distance), target_id.alias("id")
        ),
    )
    return array_min(sort_keys).alias("best")


def _remaining_lower_bound() -> Column:
    """Return a (distance, id) lower bound for a block's points not in `shown`, or null if none."""
    min_distance = geo.chord_to_arc(
        geo.min_chord_to_box_km("origin", "box") - _ROUNDING_SLACK_KM
    )
    lower_bound = struct(round_to_metres(min_distance), col("next_id").alias("id"))
    return when(isnotnull("next_id"), lower_bound).alias("hidden")
