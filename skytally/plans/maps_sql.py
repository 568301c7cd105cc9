"""DuckDB queries for the map reports, using brute-force pairwise comparison of cities."""

from skytally import plain_sql as sql
from skytally.plain_sql import LOCATED_CITIES, distance_km


def _sites_sql(*select_exprs: str) -> str:
    return f"""
        SELECT city_id, latitude, longitude, {", ".join(select_exprs)}
        FROM {LOCATED_CITIES} JOIN air_history ON name = city AND country_name = country
        WHERE pm2_5 >= 0
        GROUP BY ALL
    """


MAP_GRID_CELLS = f"""
SELECT cell_size,
    {sql.expand_template("(floor(@ / cell_size) * cell_size)::INT AS cell_@", ("lat", "lon"))},
    created_at::DATE AS day,
    count(*) AS readings,
    count(DISTINCT (lat, lon)) AS positions,
    avg(pm2_5) AS mean_pm2_5,
    max(pm2_5) AS max_pm2_5
FROM (SELECT *, unnest([1, 5, 15]) AS cell_size FROM air_history)
WHERE created_at IS NOT NULL AND pm2_5 >= 0
    AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
GROUP BY ALL
"""

NEAREST_CITIES = f"""
SELECT city_id,
    row_number() OVER (PARTITION BY city_id ORDER BY distance_m, neighbour_id)::INT AS position,
    neighbour_id, neighbour_name, distance_m
FROM (
    SELECT a.city_id, b.city_id AS neighbour_id, b.name AS neighbour_name,
        round({distance_km("a", "b")} * 1000)::INT AS distance_m
    FROM {LOCATED_CITIES} a JOIN {LOCATED_CITIES} b ON a.city_id != b.city_id
)
WHERE distance_m <= 100000
QUALIFY position <= 3
"""

NEIGHBOUR_OUTLIERS = f"""
WITH sites AS ({_sites_sql(f"{sql.to_decimal(sql.rounded_mean('pm2_5'))} AS mean")})
SELECT a.city_id,
    a.mean::DOUBLE AS mean_pm2_5,
    count(*) AS neighbours,
    median(b.mean)::DOUBLE AS neighbour_median,
    mean_pm2_5 / nullif(neighbour_median, 0) AS ratio,
    a.mean > 2 * median(b.mean) OR 2 * a.mean < median(b.mean) AS is_outlier
FROM sites a JOIN sites b ON a.city_id != b.city_id AND {distance_km("a", "b")} <= 50
GROUP BY a.city_id, a.mean
HAVING neighbours >= 2
"""

POLLUTION_SURFACE = f"""
WITH levels AS ({_sites_sql("avg(pm2_5) AS level")}), grid AS (
    SELECT grid_y::INT AS grid_y, grid_x::INT AS grid_x,
        grid_y / 4 AS latitude, grid_x / 4 AS longitude
    FROM (SELECT range AS grid_y, unnest(range(-720, 720)) AS grid_x FROM range(-360, 361))
), pairs AS (
    SELECT grid_y, grid_x, level, {distance_km("g", "s")} AS distance
    FROM grid g JOIN levels s ON g.latitude BETWEEN s.latitude - 0.5 AND s.latitude + 0.5
)
SELECT grid_y, grid_x,
    count(*) AS sites,
    weighted_avg(level, 1 / greatest(distance, 1) ^ 2) AS pm2_5
FROM pairs
WHERE distance <= 50
GROUP BY grid_y, grid_x
"""

POLLUTION_REGIONS = f"""
WITH RECURSIVE polluted AS MATERIALIZED (
    FROM ({_sites_sql("created_at::DATE AS day", f"{sql.exact_mean('pm2_5')} AS mean_pm2_5")})
    WHERE day IS NOT NULL AND mean_pm2_5 > 35.4
), links AS MATERIALIZED (
    SELECT a.day, a.city_id, b.city_id AS other
    FROM polluted a JOIN polluted b ON a.day = b.day AND {distance_km("a", "b")} <= 50
), reached AS (
    FROM links
    UNION
    SELECT r.day, r.city_id, l.other
    FROM reached r JOIN links l ON l.day = r.day AND l.city_id = r.other
)
SELECT day, city_id, mean_pm2_5, min(other) AS region_id, count(*) AS region_size
FROM polluted JOIN reached USING (day, city_id)
GROUP BY ALL
"""
