"""Compare spatial searches with brute force on point layouts that stress their optimizations."""

from collections.abc import Callable
from math import cos, sin, tau
from random import Random

import pytest
from pyspark.sql.functions import lit

from skytally.operators.joins import lookup, union_all
from skytally.plans import feed_sql, maps, maps_sql
from skytally.plans.city_names import same_name_cities
from skytally.session import materialize
from skytally.spatial import closest, medians, nearest, points, regions
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    collect_rows,
    run_duckdb_query,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    random = Random(0)

    def sample_points(count, lat, lon, spread):
        return [
            (
                lat + random.uniform(-spread, spread),
                lon + random.uniform(-spread, spread),
            )
            for _ in range(count)
        ]

    layouts = {
        "One spot": [(48.1, 11.5)] * 150,
        "Within metres": sample_points(80, 48.1, 11.5, 0.00003),
        "Town": sample_points(250, 48.2, 11.6, 0.05),
        "Town at the limit": sample_points(250, 48.66, 11.6, 0.05),
        "Countryside": sample_points(350, -20, 60, 3),
        "Ring": [(30 + sin(tau * n / 90), 100 + cos(tau * n / 90)) for n in range(90)],
        "Date line": [(0, (n * 0.449 + 340) % 360 - 180) for n in range(100)],
        "Pole": [
            (random.uniform(89.3, 90), random.uniform(-180, 180)) for _ in range(40)
        ],
        "Everywhere": [
            (random.uniform(-85, 85), random.uniform(-180, 180)) for _ in range(150)
        ],
    }
    sites = [
        (name, *position)
        for name, positions in layouts.items()
        for position in positions
    ]
    random.shuffle(sites)
    cities = [
        (n, name, f"Land {n}", lat, lon) for n, (name, lat, lon) in enumerate(sites)
    ]
    air_rows = [
        {"row_id": n, "city": name, "country": country, "created_at": NOON}
        | {"pm2_5": random.randint(3300, 9000) / 100}
        for n, name, country, *_ in cities
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), cities=cities, air_history=air_rows
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(query, statement, id=query.__name__)
        for query, statement in [
            (maps.nearest_cities, maps_sql.NEAREST_CITIES),
            (maps.neighbour_outliers, maps_sql.NEIGHBOUR_OUTLIERS),
            (maps.pollution_surface, maps_sql.POLLUTION_SURFACE),
            (maps.pollution_regions, maps_sql.POLLUTION_REGIONS),
            (same_name_cities, feed_sql.SAME_NAME_CITIES),
        ]
    ],
)
def test_search_matches_brute_force_on_dense_clusters(
    spark, crowded_dir, query, statement
):
    assert_same_rows(
        collect_rows(query(spark, crowded_dir)),
        run_duckdb_query(statement, crowded_dir),
    )


def make_square_sampler(side_degrees: float) -> Callable[[Random], tuple]:
    return lambda random: (
        48 + random.uniform(0, side_degrees),
        11 + random.uniform(0, side_degrees),
    )


def two_coasts(random: Random) -> tuple:
    """Sample a point from one of two parallel diagonal lines just over 50 km apart."""
    along_offset = random.uniform(0, 0.2)
    across_offset = random.choice([0, 0.3195])
    return along_offset + across_offset, along_offset - across_offset


def find_nearest_filtered_sites(sites_df, radius_m: int | None):
    origins_df = sites_df.where("level < 0.5").selectExpr("at AS origin")
    return closest.find_closest_target(
        origins_df, sites_df.where("level >= 0.5"), "city_id", radius_m=radius_m
    )


@pytest.mark.parametrize(
    "search, layout",
    [
        (
            lambda df: nearest.nearest(df, "city_id", 3, 100_000),
            make_square_sampler(0.00003),
        ),
        (
            lambda df: medians.with_neighbour_median(df, "city_id", "level", 50),
            make_square_sampler(0.5),
        ),
        (lambda df: regions.with_region(df, [], "city_id", 50), two_coasts),
        (lambda df: find_nearest_filtered_sites(df, 1000), make_square_sampler(0.005)),
        (lambda df: find_nearest_filtered_sites(df, None), make_square_sampler(20)),
    ],
    ids=["nearest", "medians", "regions", "closest_in_radius", "closest_anywhere"],
)
def test_join_cardinality_scales_subquadratically(spark, monkeypatch, search, layout):
    joined_dfs = []

    def lookup_spy(*args):
        joined_dfs.append(lookup(*args))
        return joined_dfs[-1]

    def count_joined_rows(site_count: int) -> int:
        random = Random(0)
        sites = [(n, *layout(random), random.random()) for n in range(site_count)]
        schema = "city_id bigint, latitude double, longitude double, level double"
        joined_dfs.clear()
        search(materialize(points.located(make_df(spark, schema, sites))))
        return union_all(df.select(lit(1)) for df in joined_dfs).count()

    for module in (closest, medians, nearest, points, regions):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    assert count_joined_rows(4000) < 8 * count_joined_rows(1000)
