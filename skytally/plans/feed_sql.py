"""DuckDB reference queries for the reports on API responses, raw topics and city names."""

from skytally import plain_sql as sql
from skytally.plain_sql import expand_template, kind, number, text


def _or_default(path: str, value: str, default: str = "0") -> str:
    return f"if({kind(path)} = 'ABSENT', {default}, {value})"


def _name_or_unknown(path: str) -> str:
    return _or_default(path, text(path), "'Unknown'")


def _parse_rounded_decimal(path: str, offset: str = "") -> str:
    return _or_default(path, f"printf('%.2f', {number(path)} {offset})::DOUBLE")


def _parse_integer(path: str) -> str:
    int_from_string = rf"try_cast(regexp_extract({text(path)}, '^[+-]?\d+$') AS INT)"
    return _or_default(
        path, f"coalesce(try_cast(trunc({number(path)}) AS INT), {int_from_string})"
    )


def _any_type_mismatch(value_template: str, *paths: str) -> str:
    is_mismatch = f"{value_template} IS NULL AND {kind('@')} NOT IN ('ABSENT', 'NULL')"
    return f"list_bool_or([{expand_template(is_mismatch, paths)}])"


def _any_non_object(*paths: str) -> str:
    return " OR ".join(f"{kind(path)} NOT IN ('ABSENT', 'OBJECT')" for path in paths)


_POSITION = expand_template(
    f"{_or_default('coord.@', number('coord.@'))} AS @", ("lat", "lon")
)
_CREATED_AT = sql.parse_timestamp("created_at", r"\d\d?")
_NAMES = ("country", "state", "city", "neighbourhood")
_MEASURES = (*sql.WEATHER_DECIMALS, *sql.WEATHER_INTEGERS)
_AMOUNT_PATHS = [f"list[0].components.{name}" for name in sql.POLLUTANTS]

WEATHER_PARSE = f"""
WITH fields AS (
    SELECT message_id, doc,
        {expand_template(f"{_name_or_unknown('@')} AS @", ("country", "state", "neighbourhood"))},
        {_or_default("city", text("city"), _name_or_unknown("name"))} AS city,
        {_parse_rounded_decimal("main.temp", "- 273.15")} AS temperature,
        {_parse_rounded_decimal("main.feels_like", "- 273.15")} AS feels_like_temp,
        {_parse_rounded_decimal("wind.speed")} AS wind_speed,
        {_parse_integer("main.humidity")} AS humidity,
        {_parse_integer("main.pressure")} AS pressure,
        {_parse_integer("clouds.all")} AS cloud_cover,
        {_parse_integer("visibility")} AS visibility,
        {_POSITION},
        {_CREATED_AT} AS created_at
    FROM {sql.with_parsed_json("weather_messages")}
), judged AS (
    SELECT *,
        doc IS NULL
        OR {_any_non_object("main", "wind", "clouds", "coord")}
        OR list_bool_or([{expand_template("@ IS NULL", _MEASURES)}])
        OR {_any_type_mismatch(text("@"), *_NAMES)}
        OR {_any_type_mismatch(text("@"), "name")} AND {kind("city")} = 'ABSENT'
        OR {_any_type_mismatch(number("@"), "coord.lat", "coord.lon")} AS is_bad
    FROM fields
)
SELECT message_id,
    {expand_template("if(is_bad, 'Unknown', @) AS @", _NAMES)},
    {expand_template("if(is_bad, 0, @) AS @", (*_MEASURES, "lat", "lon"))},
    if(is_bad, NULL, created_at) AS created_at,
    is_bad
FROM judged
"""

AIR_PARSE = f"""
WITH judged AS (
    SELECT message_id,
        {expand_template(f"{number('list[0].components.@')} AS @", sql.POLLUTANTS)},
        {number("list[0].main.aqi")} AS aqi,
        {_POSITION},
        {_CREATED_AT} AS created_at,
        {expand_template(f"{_name_or_unknown('@')} AS @", ("city", "country"))},
        doc IS NULL
        OR {kind("list")} != 'ABSENT' AND {kind("list[0]")} != 'OBJECT'
        OR {_any_non_object("list[0].components", "list[0].main", "coord")}
        OR {_any_type_mismatch(number("@"), *_AMOUNT_PATHS, "list[0].main.aqi", "coord.lat", "coord.lon")}
        OR {_any_type_mismatch(text("@"), "city", "country")} AS is_bad
    FROM {sql.with_parsed_json("air_messages")}
)
SELECT message_id,
    {expand_template("if(is_bad, 0, @) AS @", (*sql.POLLUTANTS, "aqi", "lat", "lon"))},
    {expand_template("if(is_bad, NULL, @) AS @", ("created_at", "city", "country"))},
    is_bad
FROM judged
"""

POLL_OUTCOMES = """
WITH polls AS (
    SELECT coalesce(w.poll_round, a.poll_round) AS poll_round,
        coalesce(w.city_id, a.city_id) NOT IN (SELECT city_id FROM cities) AS is_unlisted,
        coalesce(w.http_status = 200, false) AS weather,
        coalesce(a.http_status = 200, false) AS air,
        429 IN (w.http_status, a.http_status) AS was_limited,
        least(w.fetched_at, a.fetched_at) AS first_fetch,
        greatest(w.fetched_at, a.fetched_at) AS last_fetch
    FROM (SELECT DISTINCT * FROM weather_responses) w
    FULL JOIN (SELECT DISTINCT * FROM air_responses) a USING (poll_id)
)
SELECT poll_round,
    count(*) AS polls,
    count(*) FILTER (weather AND air) AS both_ok,
    count(*) FILTER (weather AND NOT air) AS weather_only,
    count(*) FILTER (air AND NOT weather) AS air_only,
    count(*) FILTER (NOT weather AND NOT air) AS neither_ok,
    count(*) FILTER (was_limited) AS rate_limited,
    count(*) FILTER (is_unlisted) AS unlisted,
    min(first_fetch) AS first_fetch,
    max(last_fetch) AS last_fetch
FROM polls
GROUP BY poll_round
"""

TIMED_WEATHER_RESPONSES = f"""
FROM (
    SELECT DISTINCT poll_id, city_id, fetched_at,
        {sql.integer("dt")} AS dt,
        dt::HUGEINT + {sql.integer("timezone")} AS local_seconds
    FROM {sql.with_parsed_json("weather_responses", "body")}
    WHERE http_status = 200
)
WHERE local_seconds BETWEEN epoch(DATE '1000-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')
"""

OBSERVATION_STALENESS = f"""
SELECT city_id, name,
    count(*) AS polls,
    count(DISTINCT dt) AS observations,
    median(floor(epoch(fetched_at)) - dt) AS median_age_s,
    max(floor(epoch(fetched_at))::BIGINT - dt) AS max_age_s,
    make_timestamp(max(dt) * 1000000) AS latest_utc,
    make_timestamp(last(local_seconds ORDER BY dt, poll_id)::BIGINT * 1000000) AS latest_local
FROM ({TIMED_WEATHER_RESPONSES}) LEFT JOIN cities USING (city_id)
GROUP BY city_id, name
"""

FAILED_RESPONSES = f"""
WITH timed AS ({TIMED_WEATHER_RESPONSES}), checked AS (
    SELECT DISTINCT topic, poll_id, city_id, fetched_at, http_status,
        CASE
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status != 200 THEN 'status'
            WHEN doc IS NULL THEN 'body'
            WHEN topic = 'weather' AND poll_id NOT IN (SELECT poll_id FROM timed) THEN 'no_time'
        END AS problem,
        left(body, 100) AS preview
    FROM {sql.with_parsed_json(sql.both("responses"), "body")}
)
FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT topic, poll_id, timed.city_id, timed.fetched_at, http_status, 'unlisted', preview
FROM checked JOIN timed USING (poll_id)
WHERE problem IS NULL AND timed.city_id NOT IN (SELECT city_id FROM cities)
"""

PAYLOAD_SCHEMA_PROFILE = f"""
WITH RECURSIVE used AS (
    FROM {sql.with_parsed_json(sql.both("messages"))} WHERE doc IS NOT NULL
), nodes AS (
    SELECT topic, message_id, msg_time, NULL::VARCHAR AS path, 'OBJECT' AS type, doc AS content
    FROM used
    UNION ALL
    SELECT topic, message_id, msg_time,
        if(nodes.type = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, member.key)),
        member.type,
        member.value
    FROM nodes, json_each(content) AS member
    WHERE nodes.type IN ('OBJECT', 'ARRAY')
)
SELECT topic, path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) / any_value(total) AS share,
    min(msg_time) AS first_seen,
    max(msg_time) AS last_seen
FROM nodes JOIN (SELECT topic, count(*) AS total FROM used GROUP BY topic) USING (topic)
WHERE path IS NOT NULL
GROUP BY ALL
"""

_MARKED = f"""(
    SELECT *, max(msg_time) OVER (PARTITION BY topic ORDER BY message_id) AS high_mark
    FROM {sql.both("messages")}
)"""

LATE_MESSAGES = f"""
SELECT topic, message_id, msg_key, msg_time,
    (epoch_us(high_mark) - epoch_us(msg_time)) / 1e6 AS delay_s,
    {sql.window(2)} AS window_start,
    high_mark >= window_start + INTERVAL 150 SECONDS AS window_closed
FROM {_MARKED}
WHERE msg_time < high_mark - INTERVAL 30 SECONDS
"""

LATENESS_LOSSES = f"""
SELECT topic, lateness_s,
    count(*) FILTER (high_mark >= {sql.window(2)} + to_seconds(120 + lateness_s)) AS lost,
    count(*) AS messages,
    lost / messages AS lost_share
FROM (
    SELECT *, unnest([0, 30, 60, 120, 300, 600, 900, 1800, 3600]) AS lateness_s FROM {_MARKED}
)
GROUP BY topic, lateness_s
"""

TOPIC_PAIR_RECONCILIATION = f"""
SELECT country, city, created_at,
    count(*) FILTER (topic = 'weather') AS weather_count,
    count(*) FILTER (topic = 'air') AS air_count,
    CASE
        WHEN air_count = 0 THEN 'no_air' WHEN weather_count = 0 THEN 'no_weather' ELSE 'uneven'
    END AS finding,
    min(msg_time) AS first_sent
FROM {sql.with_place(sql.both("messages"), f"{text('created_at')} AS created_at")}
WHERE created_at IS NOT NULL
GROUP BY country, city, created_at
HAVING weather_count != air_count
"""

SILENT_CITIES = f"""
WITH heard AS (
    SELECT city_id, name, country_name,
        (SELECT max(msg_time) FROM weather_messages WHERE msg_key = name) AS last_weather,
        (SELECT max(msg_time) FROM air_messages WHERE msg_key = name) AS last_air,
        (SELECT max(msg_time) - INTERVAL 10 MINUTES FROM {sql.both("messages")}) AS since
    FROM cities
), judged AS (
    SELECT *, (last_weather > since) IS NOT TRUE AS weather, (last_air > since) IS NOT TRUE AS air
    FROM heard
)
SELECT city_id, name, country_name, last_weather, last_air,
    CASE WHEN weather AND air THEN 'both' WHEN weather THEN 'weather' ELSE 'air' END AS silent_in
FROM judged
WHERE weather OR air
"""

SAME_NAME_CITIES = f"""
SELECT name,
    count(*) AS entries,
    min(city_id) AS first_city_id,
    count(DISTINCT country_name) AS countries,
    (
        SELECT max({sql.distance_km("a", "b")})
        FROM {sql.LOCATED_CITIES} a JOIN {sql.LOCATED_CITIES} b USING (name)
        WHERE a.name = cities.name AND a.city_id < b.city_id
    ) AS max_distance_km,
    (SELECT count(*) FROM weather_messages WHERE msg_key = name) AS messages
FROM cities
WHERE name IS NOT NULL
GROUP BY name
HAVING entries > 1
"""

CITY_NAME_VARIANTS = f"""
SELECT country, city,
    first(city) OVER (variants ORDER BY row_count DESC, city) AS preferred_city,
    row_count,
    count(*) OVER variants AS spellings
FROM (
    SELECT country, city, count(*) AS row_count
    FROM {sql.both("history")}
    WHERE country IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
WINDOW variants AS (PARTITION BY country, lower(nfc_normalize(trim(city, ' '))))
QUALIFY spellings > 1
"""
