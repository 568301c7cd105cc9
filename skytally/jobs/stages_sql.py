"""DuckDB queries for the expected output of the three pipeline stages.

To chain stages, alias the result of one as the input table of the next.
JSON formatting is unspecified, so queries for published messages omit the serialized payload.
"""

from skytally import plain_sql as sql
from skytally.plain_sql import (
    TIME_FORMAT,
    expand_template,
    kind,
    number,
    rounded_mean,
    text,
)
from skytally.plans.feed_sql import AIR_PARSE, TIMED_WEATHER_RESPONSES, WEATHER_PARSE

_MEASURES = (*sql.WEATHER_DECIMALS, *sql.WEATHER_INTEGERS)
_STORED_VALUES = expand_template(
    "@", ("created_at", "lat", "lon", *_MEASURES, *sql.POLLUTANTS, "aqi")
)
_CREATED_AT = sql.parse_timestamp("created_at", r"\d\d")
_IDS = "min(message_id) AS first_message_id, max(message_id) AS last_message_id"


def _schema_check_sql(*fields: str) -> str:
    type_check = f"@ IS NOT NULL OR {kind('@')} IN ('ABSENT', 'NULL')"
    common_fields = ("country", "city", "lat", "lon", "created_at")
    return f"doc IS NOT NULL AND list_bool_and([{expand_template(type_check, (*fields, *common_fields))}])"


PUBLISHED_MESSAGES = f"""
WITH polls AS (
    SELECT poll_id, fetched_at AS msg_time, name AS msg_key, country_name AS country,
        strftime(make_timestamp(local_seconds::BIGINT * 1000000), {TIME_FORMAT}) AS created_at
    FROM ({TIMED_WEATHER_RESPONSES}) JOIN cities USING (city_id)
)
SELECT 'weather' AS topic, * FROM polls
UNION ALL
SELECT 'air', * FROM polls
WHERE poll_id IN (
    SELECT poll_id FROM {sql.with_parsed_json("air_responses", "body")}
    WHERE http_status = 200 AND doc IS NOT NULL
)
"""

POLL_ORDER = f"""
SELECT topic, poll_id, msg_key, country, created_at,
    row_number() OVER by_poll AS key_position, lag(poll_id) OVER by_poll AS previous_poll_id
FROM ({PUBLISHED_MESSAGES})
WINDOW by_poll AS (PARTITION BY topic, msg_key ORDER BY poll_id)
"""

_WEATHER_WINDOWS = f"""
SELECT city, {sql.window(2)} AS window_start, count(*) AS readings,
    {expand_template("first(@ ORDER BY message_id) AS @", ("country", "state", "neighbourhood"))},
    {expand_template(f"{rounded_mean('@')} AS @", sql.WEATHER_DECIMALS)},
    {expand_template("(sum(@) // count(*))::INT AS @", sql.WEATHER_INTEGERS)},
    {expand_template("first(@ ORDER BY message_id) AS @", ("lat", "lon"))},
    last(created_at ORDER BY message_id) FILTER (created_at IS NOT NULL) AS created_at,
    {_IDS}
FROM ({WEATHER_PARSE}) JOIN weather_messages USING (message_id)
GROUP BY city, window_start
"""

_AIR_WINDOWS = f"""
SELECT city AS city_key, {sql.window(2)} AS window_start, count(*) AS readings,
    {expand_template(f"{rounded_mean('coalesce(@, 0)')} AS @", (*sql.POLLUTANTS, "aqi"))},
    {expand_template("last(@ ORDER BY message_id) FILTER (@ != 0) AS @", ("lat", "lon"))},
    last(created_at ORDER BY message_id) FILTER (created_at IS NOT NULL) AS created_at,
    {expand_template("last(@ ORDER BY message_id) FILTER (@ != '') AS @", ("city", "country"))},
    {_IDS}
FROM ({AIR_PARSE}) JOIN air_messages USING (message_id)
GROUP BY city_key, window_start
"""

_WITHOUT_IDS = "SELECT * EXCLUDE (first_message_id, last_message_id)"
WEATHER_WINDOW_STREAM = f"{_WITHOUT_IDS} FROM ({_WEATHER_WINDOWS})"
AIR_WINDOW_STREAM = f"{_WITHOUT_IDS} FROM ({_AIR_WINDOWS})"

PUBLISHED_SUMMARIES = f"""
SELECT topic, city_key, window_start, country, strftime(created_at, {TIME_FORMAT}) AS created_at,
    temperature, humidity, pm2_5, aqi
FROM (
    SELECT 'weather' AS topic, city AS city_key, * FROM ({_WEATHER_WINDOWS})
    UNION ALL BY NAME
    SELECT 'air' AS topic, * FROM ({_AIR_WINDOWS})
)
"""

AGGREGATE_RESTART = f"""
SELECT 'weather' AS topic, city AS city_key, window_start, readings,
    first_message_id, last_message_id, temperature AS mean_value, created_at
FROM ({_WEATHER_WINDOWS})
UNION ALL
SELECT 'air', city_key, window_start, readings, first_message_id, last_message_id, pm2_5, created_at
FROM ({_AIR_WINDOWS})
"""

WEATHER_TABLE_LOAD = f"""
SELECT * EXCLUDE (doc) RENAME (neighbourhood AS neighborhood)
FROM (
    SELECT doc, message_id, {text("country")} AS country, NULL::VARCHAR AS state,
        {expand_template(f"{text('@')} AS @", ("city", "neighbourhood"))},
        {expand_template(f"{number('@')} AS @", sql.WEATHER_DECIMALS)},
        {expand_template(f"{sql.integer('@', 'INT')} AS @", sql.WEATHER_INTEGERS)},
        {expand_template(f"{number('@')} AS @", ("lat", "lon"))},
        {_CREATED_AT} AS created_at
    FROM {sql.with_parsed_json("weather_summaries")}
)
WHERE {_schema_check_sql("neighbourhood", *_MEASURES)}
    AND 'ABSENT' NOT IN ({expand_template(kind("@"), ("lat", "lon", "created_at"))})
"""

AIR_TABLE_LOAD = f"""
SELECT message_id, {expand_template("@", sql.POLLUTANTS)}, {sql.AIR_INDEX} AS aqi, lat, lon, created_at,
    {expand_template(f"if({kind('@')} = 'ABSENT', 'Unknown', @) AS @", ("city", "country"))}
FROM (
    SELECT doc, message_id,
        {expand_template(f"{number('@')} AS @", (*sql.POLLUTANTS, "lat", "lon"))},
        {expand_template(f"{text('@')} AS @", ("city", "country"))},
        {_CREATED_AT} AS created_at
    FROM {sql.with_parsed_json("air_summaries")}
)
WHERE {_schema_check_sql(*sql.POLLUTANTS)}
"""

_BOTH_TABLES = f"""(
    SELECT 'weather' AS target, * FROM ({WEATHER_TABLE_LOAD})
    UNION ALL BY NAME
    SELECT 'air' AS target, * FROM ({AIR_TABLE_LOAD})
)"""

LOAD_JOB = f"""
SELECT target, message_id, country, city, neighborhood, {_STORED_VALUES} FROM {_BOTH_TABLES}
"""

SCHEDULED_LOAD_RUNS = f"""
WITH log AS (
    SELECT target, message_id,
        max(msg_time) OVER (PARTITION BY target ORDER BY message_id) AS available_at
    FROM {sql.both("summaries", "target")}
), runs AS (
    SELECT target AS topic, {sql.window(5, "available_at")} + INTERVAL 5 MINUTES AS run_at, {_IDS},
        count(stored.message_id) AS loaded,
        count(*) - count(stored.message_id) AS rejected
    FROM log LEFT JOIN {_BOTH_TABLES} stored USING (target, message_id)
    GROUP BY ALL
)
SELECT *, sum(loaded) OVER (PARTITION BY topic ORDER BY run_at)::BIGINT AS table_rows FROM runs
"""


def _raw_topic_cte(feed: str) -> str:
    stripped_body = "json_merge_patch(body, {city: NULL, country: NULL, created_at: NULL, _: 0}::JSON)"
    metadata = "{city: msg_key, country: country, created_at: created_at}::JSON"
    return f"""{feed}_messages AS MATERIALIZED (
        SELECT DISTINCT poll_id AS message_id, msg_time,
            left({stripped_body}, -1) || ',' || right({metadata}, -1) AS msg_value
        FROM published JOIN {feed}_responses USING (poll_id)
        WHERE topic = '{feed}'
    )"""


def _summary_topic_cte(feed: str, windows: str, key: str) -> str:
    return f"""{feed}_summaries AS MATERIALIZED (
        SELECT first_message_id AS message_id, {key} AS city_key, window_start, readings,
            to_json(summary)::VARCHAR AS msg_value
        FROM ({windows}) summary
    )"""


END_TO_END_JOB = f"""
WITH published AS MATERIALIZED ({PUBLISHED_MESSAGES}),
    {_raw_topic_cte("weather")},
    {_raw_topic_cte("air")},
    {_summary_topic_cte("weather", _WEATHER_WINDOWS, "city")},
    {_summary_topic_cte("air", _AIR_WINDOWS, "city_key")}
SELECT target, city_key, window_start, readings, country, {_STORED_VALUES}
FROM {_BOTH_TABLES} JOIN {sql.both("summaries", "target")} USING (target, message_id)
"""
