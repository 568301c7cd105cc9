"""DuckDB reference queries for the contents of the live views after consuming the stored topics."""

from skytally import plain_sql as sql
from skytally.plain_sql import expand_template, number, rounded_mean, with_place
from skytally.plans.feed_sql import AIR_PARSE, WEATHER_PARSE

_CELSIUS = f"{sql.to_decimal(number('main.temp'))} - 273.15"
_WEATHER = with_place(
    "weather_messages",
    f"{sql.integer('dt')} AS dt",
    f"{_CELSIUS} AS celsius",
    f"{number('wind.speed')} AS wind_speed",
)
_AIR = with_place(
    "air_messages",
    expand_template(f"{number('list[0].components.@')} AS @", sql.INDEXED_POLLUTANTS),
)
_MEAN_CONCENTRATION = f"{rounded_mean('if(@ >= 0, @, NULL)')} AS @"

DEAD_LETTERS = f"""
SELECT topic, message_id, msg_time, msg_key,
    CASE
        WHEN coalesce(msg_value, '') = '' THEN 'empty'
        WHEN NOT is_json THEN 'malformed'
        WHEN doc IS NULL THEN 'not_object'
        ELSE 'bad_field'
    END AS reason,
    left(msg_value, 100) AS preview
FROM {sql.with_parsed_json(sql.both("messages"))}
JOIN (
    SELECT 'weather' AS topic, message_id FROM ({WEATHER_PARSE}) WHERE is_bad
    UNION ALL
    SELECT 'air', message_id FROM ({AIR_PARSE}) WHERE is_bad
) USING (topic, message_id)
"""

TOPIC_THROUGHPUT = f"""
SELECT topic, {sql.window(1)} AS minute_start,
    count(*) AS messages,
    count(DISTINCT msg_key) AS distinct_keys,
    count(*) - count(msg_key) AS null_keys,
    count(*) - count(doc) AS unreadable,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    coalesce(max(strlen(msg_value)), 0) AS max_value_bytes
FROM {sql.with_parsed_json(sql.both("messages"))}
GROUP BY ALL
"""

STREAM_REPORTING_SESSIONS = """
WITH marked AS (
    SELECT *, (msg_time <= lag(msg_time) OVER key + INTERVAL 5 MINUTES) IS NOT TRUE AS opens
    FROM weather_messages
    WHERE msg_key IS NOT NULL
    WINDOW key AS (PARTITION BY msg_key ORDER BY msg_time)
)
SELECT msg_key, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS messages
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY msg_key ORDER BY msg_time) AS n FROM marked)
GROUP BY msg_key, n
"""

STREAM_DEDUP = f"""
SELECT country, city, dt, message_id, msg_time, msg_value
FROM {_WEATHER}
WHERE dt IS NOT NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY country, city, dt)
"""

STREAM_LATEST_READINGS = f"""
SELECT country, city, dt, message_id, msg_time, celsius::DOUBLE AS temperature, wind_speed,
    count(*) OVER (PARTITION BY country, city) AS messages
FROM {_WEATHER}
WHERE dt IS NOT NULL AND celsius IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY dt DESC, message_id DESC) = 1
"""

# A stored topic is read as a single micro-batch, so the watermark drops no messages.
STREAM_CLOSED_WINDOWS = f"""
WITH keyed AS (FROM {sql.with_parsed_json("weather_messages")} WHERE msg_key IS NOT NULL)
SELECT msg_key, {sql.window(2)} AS window_start, count(*) AS readings,
    avg({_CELSIUS}) AS temperature
FROM keyed
WHERE window_start + INTERVAL 150 SECONDS <= (SELECT max(msg_time) FROM keyed)
GROUP BY msg_key, window_start
"""

STREAM_WEATHER_AIR_JOIN = f"""
SELECT country, city, window_start,
    coalesce(weather.n, 0) AS weather_count, coalesce(air.n, 0) AS air_count,
    temperature, wind_speed, pm2_5, o3
FROM (
    SELECT country, city, {sql.window(2)} AS window_start, count(*) AS n,
        {rounded_mean("celsius")} AS temperature, {rounded_mean("wind_speed")} AS wind_speed
    FROM {_WEATHER}
    GROUP BY ALL
) weather FULL JOIN (
    SELECT country, city, {sql.window(2)} AS window_start, count(*) AS n,
        {expand_template(_MEAN_CONCENTRATION, ("pm2_5", "o3"))}
    FROM {_AIR}
    GROUP BY ALL
) air USING (country, city, window_start)
"""

STREAM_SLIDING_INDEX = f"""
SELECT *, {sql.AIR_INDEX} AS aqi
FROM (
    SELECT country, city, {sql.window(2)} - to_minutes(back) AS window_start, count(*) AS readings,
        {expand_template(_MEAN_CONCENTRATION, sql.INDEXED_POLLUTANTS)}
    FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM {_AIR})
    GROUP BY ALL
)
"""

STREAM_COUNTRY_LEADERS = f"""
SELECT country, window_start,
    row_number() OVER (
        PARTITION BY country, window_start ORDER BY mean_pm2_5 DESC, city
    )::INT AS position,
    city, mean_pm2_5, readings
FROM (
    SELECT country, city, {sql.window(10)} AS window_start,
        {rounded_mean("pm2_5")} AS mean_pm2_5, count(*) AS readings
    FROM {_AIR}
    WHERE pm2_5 >= 0
    GROUP BY ALL
)
QUALIFY position <= 3
"""

STREAM_INDEX_ALERTS = f"""
WITH indexed AS (
    SELECT *, {sql.AIR_INDEX} AS aqi
    FROM {with_place("air_summaries", expand_template(f"{number('@')} AS @", sql.INDEXED_POLLUTANTS))}
)
SELECT message_id, msg_time, country, city,
    lag(level, 1, 1) OVER (PARTITION BY country, city ORDER BY message_id) AS previous_level,
    level, aqi
FROM (SELECT *, {sql.level("aqi")} AS level FROM indexed WHERE aqi IS NOT NULL)
QUALIFY level != previous_level
"""

STREAM_BASELINE_EXCEEDANCE = f"""
SELECT message_id, msg_time, country, city, pm2_5, threshold, history_readings
FROM {_AIR} JOIN (
    SELECT country, city,
        list(pm2_5 ORDER BY pm2_5)[ceil(95 * count(*) / 100)::BIGINT] AS threshold,
        count(*) AS history_readings
    FROM air_history
    WHERE pm2_5 >= 0
    GROUP BY country, city
) USING (country, city)
WHERE history_readings >= 24 AND pm2_5 > threshold
"""

CITY_ACCOUNTS = f"""
SELECT topic, city AS city_key, count(*) AS readings, count(*) FILTER (is_bad) AS reported,
    avg(coalesce(value, 0)) AS mean_value
FROM (
    SELECT 'weather' AS topic, city, is_bad, temperature AS value FROM ({WEATHER_PARSE})
    UNION ALL
    SELECT 'air', city, is_bad, pm2_5 FROM ({AIR_PARSE})
)
GROUP BY ALL
"""
