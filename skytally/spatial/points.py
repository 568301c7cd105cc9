"""Point conversion and radius search helpers."""

from collections.abc import Sequence
from math import degrees

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor

from skytally.functions import geo
from skytally.operators.joins import lookup
from skytally.operators.tuning import optimizer_barrier, repartition_across_cores


def located(cities: DataFrame) -> DataFrame:
    """Keep rows with a valid `latitude` and `longitude`, and add their position as `at`."""
    coordinates = ("latitude", "longitude")
    return cities.where(geo.is_valid_coordinate(*coordinates)).withColumn(
        "at", geo.position(*coordinates)
    )


def round_to_metres(distance_km: Column) -> Column:
    return floor(distance_km * 1000 + 0.5).cast("int").alias("distance_m")


def join_within_distance(
    origins: DataFrame,
    targets: DataFrame,
    max_chord_km: str | float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each `origin` to the targets with matching keys within chord distance `max_chord_km`."""
    cell_size = f"2 * {max_chord_km}"
    corners = repartition_across_cores(origins).selectExpr(
        "*", "explode(sequence(0, 7)) AS corner"
    )
    probes = corners.withColumn(
        "cube", geo.neighbor_grid_cell("origin", cell_size, "corner")
    ).drop("corner")
    indexed_targets = repartition_across_cores(targets).withColumn(
        "cube", geo.cube("at", cell_size)
    )
    candidates = lookup(indexed_targets, probes, [*keys, "cube"])
    return candidates.where(
        geo.chord_km("origin", "at") <= expr(f"double({max_chord_km})")
    ).drop("cube")


def with_grid_points(
    sites: DataFrame, steps_per_degree: int, radius_km: float
) -> DataFrame:
    """Return one row per site and grid point within `radius_km`, with their `distance_km`.

    Sites must have `latitude` and `longitude`. Grid points are indexed by `grid_y` and `grid_x`,
    in steps of `1 / steps_per_degree` degrees. Candidates are generated per site, so the full
    grid is never materialized.
    """
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    max_row = 90 * steps_per_degree
    grid_width = 360 * steps_per_degree
    row_range = (
        f"sequence(greatest(floor((latitude - {degrees(angular_radius)}D) * {steps_per_degree}), {-max_row}), "
        f"least(ceil((latitude + {degrees(angular_radius)}D) * {steps_per_degree}), {max_row}))"
    )
    # The tangent meridians bound a circle's longitudes. A circle containing a pole spans them all.
    ratio = f"sin({angular_radius}D) / cos(radians(latitude))"
    half_width = f"if({ratio} < 1, degrees(asin({ratio})), 180)"
    west = f"floor((longitude - {half_width}) * {steps_per_degree})"
    east = f"least(ceil((longitude + {half_width}) * {steps_per_degree}), {west} + {grid_width - 1})"
    candidates = (
        repartition_across_cores(located(sites))
        .selectExpr("*", f"explode({row_range}) AS row")
        .selectExpr("*", f"explode(sequence({west}, {east})) AS step")
        .withColumn("grid_y", expr("int(row)"))
        .withColumn(
            "grid_x",
            expr(
                f"int(pmod(step + {grid_width // 2}, {grid_width}) - {grid_width // 2})"
            ),
        )
    )
    grid_position = geo.position(
        f"grid_y / {steps_per_degree}", f"grid_x / {steps_per_degree}"
    )
    return (
        optimizer_barrier(candidates.withColumn("grid_at", grid_position))
        .where(geo.chord_km("at", "grid_at") <= geo.arc_to_chord(radius_km))
        .withColumn("distance_km", geo.distance_km("at", "grid_at"))
        .select(*sites.columns, "grid_y", "grid_x", "distance_km")
    )
