"""DuckDB queries for the expected output of the upsert, backfill, city and maintenance jobs."""

from skytally import plain_sql as sql
from skytally.jobs.stages_sql import AIR_TABLE_LOAD, WEATHER_TABLE_LOAD
from skytally.plain_sql import expand_template, rounded_mean
from skytally.plans.feed_sql import AIR_PARSE, WEATHER_PARSE


def _merged(history_sql: str, incoming_sql: str, *value_columns: str) -> str:
    def deduplicate_by_key(query: str, id_column: str) -> str:
        return f"""(
            FROM ({query}) WHERE {sql.HAS_PLACE_AND_TIME}
            QUALIFY {id_column} = max({id_column}) OVER (PARTITION BY country, city, created_at)
        )"""

    return f"""
        SELECT country, city, created_at,
            CASE
                WHEN row_id IS NULL THEN 'inserted'
                WHEN message_id IS NULL THEN 'kept'
                ELSE 'updated'
            END AS action,
            coalesce(message_id, row_id) AS source_id,
            {expand_template("if(message_id IS NULL, stored.@, sent.@) AS @", (*value_columns, "lat", "lon"))}
        FROM {deduplicate_by_key(history_sql, "row_id")} stored
        FULL JOIN {deduplicate_by_key(incoming_sql, "message_id")} sent USING (country, city, created_at)
    """


WEATHER_UPSERT = _merged(
    "FROM weather_history",
    WEATHER_TABLE_LOAD,
    "neighborhood",
    *sql.WEATHER_DECIMALS,
    *sql.WEATHER_INTEGERS,
)

AIR_UPSERT = _merged(
    f"SELECT *, {sql.AIR_INDEX} AS aqi FROM air_history",
    AIR_TABLE_LOAD,
    *sql.POLLUTANTS,
    "aqi",
)

_WINDOW = f"""
    country, city, {sql.window(2)} AS window_start, msg_time::DATE AS day, count(*) AS readings
"""

WEATHER_REPLAY_BACKFILL = f"""
SELECT {_WINDOW},
    {expand_template(f"{rounded_mean('@')} AS @", sql.WEATHER_DECIMALS)},
    {expand_template("(sum(@) // count(*))::INT AS @", sql.WEATHER_INTEGERS)},
    {expand_template("first(@ ORDER BY message_id) AS @", ("lat", "lon"))},
    last(created_at ORDER BY message_id) FILTER (created_at IS NOT NULL) AS created_at
FROM ({WEATHER_PARSE}) JOIN weather_messages USING (message_id)
WHERE NOT is_bad
GROUP BY ALL
"""

AIR_REPLAY_BACKFILL = f"""
SELECT *, {sql.AIR_INDEX} AS aqi
FROM (
    SELECT {_WINDOW}, {expand_template(f"{rounded_mean('if(@ >= 0, @, NULL)')} AS @", sql.POLLUTANTS)}
    FROM ({AIR_PARSE}) JOIN air_messages USING (message_id)
    WHERE NOT is_bad
    GROUP BY ALL
)
"""

_CITY_FIELDS = ("name", "country_name", "latitude", "longitude")
_CITY_RECORD = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4)
_UNQUOTED = (
    """nullif(if(starts_with(@, '"'), replace(@[2:-2], '""', '"'), @), '') AS @"""
)

CITY_CSV_LOAD = rf"""
WITH written AS (
    SELECT line_id,
        regexp_full_match(csv_line, '{_CITY_RECORD}') AS is_record,
        unnest(regexp_extract(csv_line, '^{_CITY_RECORD}$', [{expand_template("'@'", _CITY_FIELDS)}]))
    FROM city_csv_lines
    WHERE csv_line NOT IN ('', 'name,country_name,latitude,longitude')
), judged AS (
    SELECT *,
        CASE
            WHEN NOT is_record THEN 'fields'
            WHEN name IS NULL THEN 'name'
            WHEN regexp_full_match(latitude, '[+-]?\d+(\.\d+)?')
                AND regexp_full_match(longitude, '[+-]?\d+(\.\d+)?')
                AND abs(try_cast(latitude AS DOUBLE)) <= 90
                AND abs(try_cast(longitude AS DOUBLE)) <= 180 THEN NULL
            ELSE 'coordinates'
        END AS problem
    FROM (SELECT line_id, is_record, {expand_template(_UNQUOTED, _CITY_FIELDS)} FROM written)
)
SELECT line_id,
    {expand_template("if(problem IS NULL, @, NULL) AS @", ("name", "country_name"))},
    {expand_template("if(problem IS NULL, @, NULL)::DOUBLE AS @", ("latitude", "longitude"))},
    problem
FROM judged
"""

CITY_LIST_MERGE = f"""
SELECT city_id, line_id, {expand_template("coalesce(change.@, cities.@) AS @", _CITY_FIELDS)},
    CASE
        WHEN city_id IS NULL THEN 'inserted' WHEN line_id IS NULL THEN 'kept' ELSE 'updated'
    END AS action
FROM cities FULL JOIN (
    FROM ({CITY_CSV_LOAD})
    WHERE problem IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY name, country_name)
) change
    ON change.name = cities.name AND change.country_name IS NOT DISTINCT FROM cities.country_name
"""

HISTORY_COMPACTION = """
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), created_at::DATE AS day, count(*) AS copies
FROM weather_history
GROUP BY ALL
"""

HISTORY_RETENTION = f"""
SELECT min(row_id) AS row_id, 'day' AS grain, country, city,
    created_at::DATE::TIMESTAMP AS created_at, count(*) AS readings,
    {expand_template("avg(@) FILTER (@ >= 0) AS @", sql.POLLUTANTS)}
FROM air_history
WHERE created_at < TIMESTAMP '2024-04-05'
GROUP BY ALL
UNION ALL
SELECT row_id, 'row', country, city, created_at, 1, {expand_template("@", sql.POLLUTANTS)}
FROM air_history
WHERE created_at >= TIMESTAMP '2024-04-05' OR created_at IS NULL
"""

IMPLAUSIBLE_READINGS = "UNION ALL".join(
    f"""
    SELECT '{source}' AS source, row_id, '{column}' AS field, {column}::DOUBLE AS bad_value,
        if({column} < {low}, 'low', 'high') AS side, country, city, created_at
    FROM {source}_history
    WHERE {column} < {low} OR {column} > {high}
    """
    for source, column, low, high in (
        ("weather", "temperature", -90, 60),
        ("weather", "wind_speed", 0, 120),
        ("weather", "humidity", 0, 100),
        ("weather", "pressure", 850, 1100),
        ("weather", "cloud_cover", 0, 100),
        ("weather", "visibility", 0, "NULL"),
        ("weather", "lat", -90, 90),
        ("weather", "lon", -180, 180),
        *(("air", pollutant, 0, "NULL") for pollutant in sql.POLLUTANTS),
        ("air", "source_aqi", 1, 5),
        ("air", "lat", -90, 90),
        ("air", "lon", -180, 180),
    )
)

DASHBOARD_REFRESH_JOB = f"""
SELECT *, {sql.AIR_INDEX} AS aqi
FROM (
    SELECT country, city, date_trunc('hour', created_at) AS hour_start,
        {expand_template("count(*) FILTER (feed = '@') AS @_readings", ("weather", "air"))},
        {rounded_mean("if(temperature BETWEEN -90 AND 60, temperature, NULL)")} AS temperature,
        {expand_template(f"{rounded_mean('if(@ >= 0, @, NULL)')} AS @", sql.INDEXED_POLLUTANTS)}
    FROM (
        FROM {sql.both("history", "feed")}
        UNION ALL BY NAME
        SELECT 'weather' AS feed, * FROM ({WEATHER_TABLE_LOAD})
        UNION ALL BY NAME
        SELECT 'air' AS feed, * FROM ({AIR_TABLE_LOAD})
    )
    WHERE {sql.HAS_PLACE_AND_TIME}
    GROUP BY country, city, hour_start
)
"""

_USABLE = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"

HISTORY_CITY_LINKING = f"""
WITH stored AS (
    SELECT source, row_id, country, city, lat AS latitude, lon AS longitude, {_USABLE} AS usable
    FROM {sql.both("history", "source")}
), candidates AS (
    SELECT source, row_id, city_id,
        if(name = city AND country_name = country, 'name', 'position') AS matched_by,
        if(
            stored.usable AND listed.usable,
            round(1000 * {sql.distance_km("stored", "listed")}),
            NULL
        )::INT AS distance_m
    FROM stored, (SELECT *, {_USABLE} AS usable FROM cities) listed
), winners AS (
    FROM candidates
    WHERE matched_by = 'name' OR distance_m <= 1000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, row_id ORDER BY matched_by, distance_m NULLS LAST, city_id
    )
)
SELECT source, row_id, country, city, matched_by, city_id, distance_m
FROM stored LEFT JOIN winners USING (source, row_id)
"""
