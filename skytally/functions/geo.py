"""Geospatial positions, distances and a grid index for proximity searches.

A position is a struct of Earth-centred Cartesian x, y and z coordinates in kilometres. The grid
uses 3D cubic cells rather than latitude/longitude rectangles, so the poles and the antimeridian
need no special handling. Operands are column names or SQL expressions.
"""

from collections.abc import Iterable
from math import sin, sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, least, lit

from skytally.functions.limits import POSITION_LIMITS

EARTH_RADIUS_KM = 6371
CUBE_DIAGONAL = sqrt(3)
_AXES = ("x", "y", "z")


def is_valid_coordinate(lat: str, lon: str) -> Column:
    lat_limits, lon_limits = POSITION_LIMITS.values()
    return F.expr(lat).between(*lat_limits) & F.expr(lon).between(*lon_limits)


def position(lat: str, lon: str) -> Column:
    xy_radius = f"if(abs({lat}) = 90, 0, cos(radians({lat})) * {EARTH_RADIUS_KM})"
    components = (
        f"{xy_radius} * cos(radians({lon}))",
        f"{xy_radius} * sin(radians({lon}))",
        f"sin(radians({lat})) * {EARTH_RADIUS_KM}",
    )
    # Adding zero normalises -0.0 to 0.0, so that equal positions have the same hash.
    return F.expr(_vector_sql(f"{expr} + 0D" for expr in components))


def distance_km(left: str, right: str) -> Column:
    """Return the great-circle distance, accurate for both nearby and antipodal positions."""
    return F.expr(_distance_sql(left, right))


def distances_km(origin: str, targets: str) -> Column:
    """Return the great-circle distance from `origin` to each position in the `targets` array."""
    return F.expr(f"transform({targets}, other -> {_distance_sql(origin, 'other')})")


def max_pairwise_distance_km(positions: str) -> Column:
    """Return the maximum pairwise distance in a small array of positions."""
    max_distance = (
        f"array_max(transform({positions}, two -> {_distance_sql('one', 'two')}))"
    )
    return F.expr(f"array_max(transform({positions}, one -> {max_distance}))")


def chord_km(left: str, right: str) -> Column:
    """Return the chord (straight-line) distance, which ranks pairs the same as `distance_km`."""
    return F.expr(_chord_sql(left, right))


def arc_to_chord(distance: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    return 2 * EARTH_RADIUS_KM * sin(distance / (2 * EARTH_RADIUS_KM))


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord distance to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return asin(least(chord / diameter, lit(1.0))) * diameter


def bounding_box(pos: str) -> Column:
    """Aggregate positions into an axis-aligned bounding box with `low` and `high` corners."""
    low, high = (
        _vector_sql(f"{agg}({pos}.{axis})" for axis in _AXES) for agg in ("min", "max")
    )
    return F.expr(f"struct({low} AS low, {high} AS high)")


def min_chord_to_box_km(pos: str, box: str) -> Column:
    """Return a lower bound on the chord distance from `pos` to any position in the box."""
    gaps = (
        f"greatest({box}.low.{a} - {pos}.{a}, {pos}.{a} - {box}.high.{a}, 0D)"
        for a in _AXES
    )
    return F.expr(_norm_sql(gaps))


def max_chord_to_box_km(pos: str, box: str) -> Column:
    """Return an upper bound on the chord distance from `pos` to any position in the box."""
    spans = (
        f"greatest({pos}.{a} - {box}.low.{a}, {box}.high.{a} - {pos}.{a})"
        for a in _AXES
    )
    return F.expr(_norm_sql(spans))


def min_chord_between_boxes_km(left: str, right: str) -> Column:
    """Return a lower bound on the chord distance between positions in two bounding boxes."""
    gaps = (
        f"greatest({left}.low.{a} - {right}.high.{a}, {right}.low.{a} - {left}.high.{a}, 0D)"
        for a in _AXES
    )
    return F.expr(_norm_sql(gaps))


def cube(pos: str, cell_size_km: str | float) -> Column:
    """Return the grid cell that contains a position."""
    return F.expr(
        _vector_sql(f"floor({pos}.{axis} / double({cell_size_km}))" for axis in _AXES)
    )


def neighbor_grid_cell(
    pos: str, cell_size_km: str | float, neighbor_index: str
) -> Column:
    """Return one of the eight cells (0 to 7) covering all points within half a cell of `pos`."""
    return F.expr(
        _vector_sql(
            f"floor({pos}.{axis} / double({cell_size_km}) - 0.5D) + getbit({neighbor_index}, {bit})"
            for bit, axis in enumerate(_AXES)
        )
    )


def _chord_sql(left: str, right: str) -> str:
    return _norm_sql(f"{left}.{axis} - {right}.{axis}" for axis in _AXES)


def _distance_sql(left: str, right: str) -> str:
    antipodal_chord = _norm_sql(f"{left}.{axis} + {right}.{axis}" for axis in _AXES)
    return (
        f"atan2({_chord_sql(left, right)}, {antipodal_chord}) * {2 * EARTH_RADIUS_KM}"
    )


def _vector_sql(components: Iterable[str]) -> str:
    return f"struct({', '.join(f'{expr} AS {axis}' for expr, axis in zip(components, _AXES))})"


def _norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in components)})"
