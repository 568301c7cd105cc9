"""Maximum pairwise distance between points, per key."""

from collections.abc import Iterator
from math import floor, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from skytally.functions import geo
from skytally.operators.joins import lookup, union_all
from skytally.session import materialize

_MAX_BRUTE_FORCE_POSITIONS = 32
_INITIAL_CELL_SIZE_KM = 4096
_REFINEMENT_FACTOR = 4


def compute_max_span(points: DataFrame, key: str) -> DataFrame:
    """Return one row per key with `span_km`, the maximum distance between any two of its points.

    Keys with few distinct positions use brute force within a single row; the rest use branch and bound.
    """
    positions = points.select(key, "at").distinct()
    with_counts = materialize(lookup(positions, positions.groupBy(key).count(), [key]))
    brute_force_spans = (
        with_counts.where(f"count <= {_MAX_BRUTE_FORCE_POSITIONS}")
        .groupBy(key)
        .agg(geo.max_pairwise_distance_km("collect_list(at)").alias("span_km"))
    )
    candidates = _iter_candidate_spans(
        with_counts.where(f"count > {_MAX_BRUTE_FORCE_POSITIONS}").drop("count"), key
    )
    return (
        union_all([brute_force_spans, *candidates])
        .groupBy(key)
        .agg(F.max("span_km").alias("span_km"))
    )


def _iter_candidate_spans(positions: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield candidate spans per key, the largest of which is the true maximum.

    Cell pairs are subdivided while their upper bound exceeds the largest distance found so far
    between sample points. Positions outside the remaining pairs are pruned.
    """
    if positions.isEmpty():
        return
    cell_size = _INITIAL_CELL_SIZE_KM
    positions = positions.withColumn("cell", expr("struct(0L AS x, 0L AS y, 0L AS z)"))
    pairs = positions.selectExpr(
        key, "cell AS one", "cell AS two", "0D AS span_km"
    ).distinct()
    while True:
        positions = positions.withColumns(
            {"parent": col("cell"), "cell": geo.cube("at", cell_size)}
        )
        child_pairs = _split_pairs(pairs, positions, key)
        spans = materialize(
            child_pairs.groupBy(key).agg(F.max("span_km").alias("span_km"))
        )
        yield spans
        pairs = materialize(
            lookup(child_pairs.drop("span_km"), spans, [key]).where("bound > span_km")
        )
        max_slack = pairs.agg(F.max("slack")).first()[0]
        if max_slack is None:
            return
        candidate_cells = pairs.selectExpr(
            key, "explode(array(one, two)) AS cell"
        ).distinct()
        positions = materialize(
            lookup(positions, candidate_cells, [key, "cell"], "semi")
        )
        # Cell sizes are powers of two, so each cell nests within a single parent cell.
        cell_size = min(cell_size, 2 ** floor(log2(max_slack))) / _REFINEMENT_FACTOR


def _split_pairs(pairs: DataFrame, positions: DataFrame, key: str) -> DataFrame:
    """Expand each parent pair into child cell pairs, with an upper `bound` on their distance."""
    cells = (
        positions.groupBy(key, "parent", "cell")
        .agg(F.min("at").alias("sample"), geo.bounding_box("at").alias("box"))
        .withColumn("slack", geo.chord_to_arc(geo.max_chord_to_box_km("sample", "box")))
    )
    for side in ("one", "two"):
        children = cells.selectExpr(
            key, f"parent {side}", f"struct(cell, sample, slack) {side}_part"
        )
        pairs = lookup(pairs, children, [key, side])
    distance = geo.distance_km("one_part.sample", "two_part.sample")
    slack = expr("one_part.slack + two_part.slack")
    return pairs.where("one != two OR one_part.cell <= two_part.cell").select(
        key,
        col("one_part.cell").alias("one"),
        col("two_part.cell").alias("two"),
        greatest(distance, "span_km").alias("span_km"),
        slack.alias("slack"),
        (distance + slack).alias("bound"),
    )
