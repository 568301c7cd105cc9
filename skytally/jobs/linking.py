"""Link each row of the history tables to a city in the city list.

Place names in history are free text and may be missing, misspelt or shared by several cities. A row
links to the nearest city with exactly the same name and country, or to the one with the lowest id
if no distance can be computed. Without a name match, it links to the nearest city within a radius.
Distances are compared in whole metres, and ties are broken by the lowest id.

A position is valid if its coordinates are in range and are not the (0, 0) placeholder.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from skytally.functions import geo
from skytally.operators.joins import lookup, union_all, union_with_label
from skytally.schemas import FEEDS, PLACE_KEYS
from skytally.session import materialize
from skytally.sources.tables import read_table
from skytally.spatial.closest import find_closest_target
from skytally.workspace import Workspace

LINK_COLUMNS = ("matched_by", "city_id", "distance_m")

_SITE_KEY = (*PLACE_KEYS, "lat", "lon")


def link_to_cities(
    history: Mapping[str, DataFrame],
    cities: DataFrame,
    workspace: Workspace,
    radius_m: int = 1000,
) -> dict[str, DataFrame]:
    """Write and return a `<feed>_linked` copy of each table, preserving all rows and columns.

    Adds `city_id`, `matched_by` ('name' or 'position') and `distance_m`, which are all null for
    unmatched rows. Matching runs once per distinct combination of place names and position.
    """
    sites = union_all(df.select(*_SITE_KEY) for df in history.values()).distinct()
    # A struct join key makes the comparison null-safe for each field.
    site_key = struct(*_SITE_KEY).alias("site")
    links = materialize(
        _match_sites_to_cities(sites, cities, radius_m).select(site_key, *LINK_COLUMNS)
    )
    tables = {feed: workspace.snapshot_table(f"{feed}_linked") for feed in history}
    for feed, df in history.items():
        linked = lookup(df.select("*", site_key), links, ["site"], "left")
        tables[feed].write(linked.select(*df.columns, *LINK_COLUMNS))
    return {feed: table.read() for feed, table in tables.items()}


def history_city_linking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write copies of both history tables with each row's matched city, and return the links."""
    history = {feed: read_table(spark, data_dir, f"{feed}_history") for feed in FEEDS}
    cities = read_table(spark, data_dir, "cities")
    linked = link_to_cities(history, cities, Workspace.at(spark, out_dir))
    return union_with_label("source", linked).select(
        "source", "row_id", *PLACE_KEYS, *LINK_COLUMNS
    )


def _match_sites_to_cities(
    sites: DataFrame, cities: DataFrame, radius_m: int
) -> DataFrame:
    """Return the sites that match a city, with `LINK_COLUMNS` added."""
    candidates = cities.withColumnsRenamed({"country_name": "country", "name": "city"})
    candidates = candidates.withColumn(
        "at", _position_if_valid("latitude", "longitude")
    )
    min_id_by_place = candidates.groupBy(*PLACE_KEYS).agg(
        F.min("city_id").alias("lowest_id")
    )
    with_origin = sites.withColumn("origin", _position_if_valid("lat", "lon"))
    sites = materialize(lookup(with_origin, min_id_by_place, PLACE_KEYS, "left"))
    name_matched = sites.where("lowest_id IS NOT NULL")
    unmatched = sites.where("lowest_id IS NULL")
    nearest_same_name = find_closest_target(
        name_matched, candidates, "city_id", PLACE_KEYS
    )
    nearest_in_radius = find_closest_target(
        unmatched, candidates, "city_id", radius_m=radius_m
    )
    matches = {
        "name": lookup(
            name_matched, nearest_same_name, [*PLACE_KEYS, "origin"], "left"
        ),
        "position": lookup(unmatched, nearest_in_radius, ["origin"]),
    }
    return union_with_label("matched_by", matches).selectExpr(
        *_SITE_KEY,
        "matched_by",
        "nvl(best.id, lowest_id) AS city_id",
        "best.distance_m",
    )


def _position_if_valid(lat: str, lon: str) -> Column:
    is_valid = geo.is_valid_coordinate(lat, lon) & ((col(lat) != 0) | (col(lon) != 0))
    return when(is_valid, geo.position(lat, lon))
