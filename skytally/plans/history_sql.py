"""DuckDB reference queries for the reports on the weather and air quality history tables."""

from skytally import plain_sql as sql
from skytally.plain_sql import (
    AIR_INDEX,
    HAS_PLACE_AND_TIME,
    to_decimal,
    expand_template,
    exact_mean,
    rounded_mean,
)

_TEMPERATURES = f"(FROM weather_history WHERE {HAS_PLACE_AND_TIME} AND temperature BETWEEN -90 AND 60)"
_PARTICLES = f"(FROM air_history WHERE {HAS_PLACE_AND_TIME} AND pm2_5 >= 0)"
_HOUR = "date_trunc('hour', created_at) AS hour_start"
_DAY = "created_at::DATE AS day"

HISTORY_GAPS = f"""
SELECT source, country, city,
    lag(created_at) OVER (PARTITION BY source, country, city ORDER BY created_at) AS gap_start,
    created_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM {sql.both("history", "source")}
WHERE {HAS_PLACE_AND_TIME}
QUALIFY gap_hours > 3
"""

STUCK_READINGS = f"""
SELECT country, city,
    first(row_id ORDER BY created_at, row_id) AS first_row_id,
    min(created_at) AS run_start,
    max(created_at) AS run_end,
    count(*) AS readings,
    temperature
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY country, city ORDER BY created_at, row_id)
        - row_number() OVER (PARTITION BY country, city, temperature ORDER BY created_at, row_id)
        AS run
    FROM weather_history
    WHERE {HAS_PLACE_AND_TIME} AND temperature IS NOT NULL
)
GROUP BY country, city, temperature, run
HAVING readings >= 4 AND run_end >= run_start + INTERVAL 6 HOURS
"""

HOURLY_GAP_FILL = f"""
WITH hours AS (
    SELECT country, city, {_HOUR}, avg(temperature) AS temperature, count(*) AS readings
    FROM {_TEMPERATURES}
    GROUP BY ALL
), steps AS (
    SELECT *,
        date_diff('hour', hour_start, lead(hour_start) OVER place) AS width,
        lead(temperature) OVER place - temperature AS rise
    FROM hours
    WINDOW place AS (PARTITION BY country, city ORDER BY hour_start)
)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT country, city, hour_start + to_hours(n), temperature + rise * n / width, 0, true
FROM steps JOIN range(1, 7) AS empty(n) ON n < width AND width <= 7
"""

TEMPERATURE_ANOMALIES = f"""
SELECT row_id, country, city, created_at, temperature,
    middle::DOUBLE AS usual,
    ({to_decimal("temperature")} - middle)::DOUBLE AS deviation,
    group_size
FROM (
    SELECT *,
        median({to_decimal("temperature")}) OVER same_hour AS middle,
        count(*) OVER same_hour AS group_size
    FROM weather_history
    WHERE {HAS_PLACE_AND_TIME} AND temperature IS NOT NULL
    WINDOW same_hour AS (PARTITION BY country, city, hour(created_at))
)
WHERE group_size >= 5 AND abs(deviation) > 10
"""

AIR_QUALITY_INDEX = f"""
SELECT row_id,
    {", ".join(f"{sql.sub_index(pollutant)} AS {pollutant}_index" for pollutant in sql.INDEXED_POLLUTANTS)},
    {AIR_INDEX} AS aqi
FROM air_history
"""

INDEX_GAP_AUDIT = "UNION ALL".join(f"""
    SELECT '{pollutant}' AS pollutant,
        CASE
            WHEN {pollutant} IS NULL THEN 'missing'
            WHEN {pollutant} < 0 THEN 'negative'
            WHEN {sql.to_band_units(pollutant)} > {sql.BREAKPOINTS[pollutant][-1][1]} THEN 'above'
            WHEN {sql.sub_index(pollutant)} IS NULL THEN 'gap'
            ELSE 'in_band'
        END AS outcome,
        count(*) AS readings,
        count(*) / (SELECT count(*) FROM air_history) AS share,
        min({pollutant}) AS min_value,
        max({pollutant}) AS max_value
    FROM air_history
    GROUP BY outcome
    """ for pollutant in sql.INDEXED_POLLUTANTS)

SOURCE_GRADE_VS_INDEX = f"""
SELECT grade, level,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY grade) AS share_of_grade,
    avg(aqi) AS mean_index
FROM (
    SELECT round(if(source_aqi BETWEEN 1 AND 5, source_aqi, NULL))::INT AS grade,
        {sql.level("aqi")} AS level,
        aqi
    FROM (SELECT *, {AIR_INDEX} AS aqi FROM air_history)
)
GROUP BY grade, level
"""

DAILY_AIR_INDEX = f"""
SELECT *, {AIR_INDEX} AS aqi
FROM (
    SELECT country, city, {_DAY}, count(*) AS readings,
        {expand_template(f"{rounded_mean('if(@ >= 0, @, NULL)')} AS @", sql.INDEXED_POLLUTANTS)}
    FROM air_history
    WHERE {HAS_PLACE_AND_TIME}
    GROUP BY ALL
)
"""

INDEX_LEVEL_SHARES = f"""
SELECT *, readings / sum(readings) OVER (PARTITION BY country, day) AS share
FROM (
    SELECT country, {_DAY}, coalesce({sql.level("aqi")}, 0) AS level, count(*) AS readings
    FROM (SELECT *, {AIR_INDEX} AS aqi FROM air_history)
    WHERE country IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
"""

DOMINANT_POLLUTANT = f"""
SELECT country, city, pollutant,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY country, city) AS share,
    max(aqi) AS max_index
FROM (
    SELECT country, city, aqi,
        [{expand_template("'@'", sql.INDEXED_POLLUTANTS)}][
            list_position([{expand_template("round(@_index, 6)", sql.INDEXED_POLLUTANTS)}], round(aqi, 6))
        ] AS pollutant
    FROM air_history JOIN ({AIR_QUALITY_INDEX}) USING (row_id)
    WHERE country IS NOT NULL AND city IS NOT NULL AND aqi IS NOT NULL
)
GROUP BY country, city, pollutant
"""

HOURLY_CITY_WEATHER = f"""
SELECT country, city, {_HOUR},
    count(*) AS readings,
    avg(temperature) FILTER (temperature BETWEEN -90 AND 60) AS mean_temperature,
    min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temperature,
    max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temperature,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
    avg(pressure) FILTER (pressure BETWEEN 850 AND 1100) AS mean_pressure,
    max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 120) AS max_wind_speed
FROM weather_history
WHERE {HAS_PLACE_AND_TIME}
GROUP BY ALL
"""

DAILY_TEMPERATURE_CHANGE = f"""
WITH days AS (
    SELECT country, city, {_DAY},
        count(*) AS readings,
        min(temperature) AS low,
        first(created_at ORDER BY temperature, created_at) AS low_at,
        max(temperature) AS high,
        first(created_at ORDER BY temperature DESC, created_at) AS high_at,
        {rounded_mean("temperature")} AS mean_temperature
    FROM {_TEMPERATURES}
    GROUP BY ALL
)
SELECT d.*, ({to_decimal("d.mean_temperature")} - {to_decimal("p.mean_temperature")})::DOUBLE AS change
FROM days d LEFT JOIN days p ON (p.country, p.city, p.day + 1) = (d.country, d.city, d.day)
"""

WEATHER_EXTREMES = "UNION ALL".join(
    f"""
    SELECT country, {_DAY}, '{kind}' AS kind, {measure} AS extreme_value, city, created_at, row_id
    FROM weather_history
    WHERE {HAS_PLACE_AND_TIME} AND {measure} BETWEEN {valid_range}
    QUALIFY row_number() OVER (
        PARTITION BY country, day ORDER BY {measure} {sort_order}, created_at, row_id
    ) = 1
    """
    for kind, measure, valid_range, sort_order in (
        ("hottest", "temperature", "-90 AND 60", "DESC"),
        ("coldest", "temperature", "-90 AND 60", "ASC"),
        ("windiest", "wind_speed", "0 AND 120", "DESC"),
    )
)

COUNTRY_AIR_ROLLUP = "UNION ALL".join(
    f"""
    SELECT '{scope}' AS scope, {country} AS country, day,
        sum(n)::BIGINT AS readings,
        count(*) AS places,
        sum(mean * n) / sum(n) AS mean_pm2_5,
        avg(mean) AS place_mean_pm2_5,
        max(peak) AS max_pm2_5
    FROM (
        SELECT country, city, {day} AS day, count(*) AS n, avg(pm2_5) AS mean, max(pm2_5) AS peak
        FROM {_PARTICLES}
        GROUP BY 1, 2, 3
    )
    GROUP BY 2, 3
    """
    for scope, country, day in (
        ("country_day", "country", "created_at::DATE"),
        ("country", "country", "NULL::DATE"),
        ("day", "NULL::VARCHAR", "created_at::DATE"),
        ("all", "NULL::VARCHAR", "NULL::DATE"),
    )
)

MOST_POLLUTED_CITIES = f"""
WITH ranked AS (
    SELECT day,
        row_number() OVER (
            PARTITION BY day ORDER BY mean_pm2_5 DESC, country, city
        )::INT AS position,
        * EXCLUDE (day)
    FROM (
        SELECT {_DAY}, country, city, {rounded_mean("pm2_5")} AS mean_pm2_5, count(*) AS readings
        FROM {_PARTICLES}
        GROUP BY ALL
        HAVING readings >= 6
    )
)
SELECT d.*, p.position AS previous_position
FROM ranked d LEFT JOIN ranked p ON (p.country, p.city, p.day + 1) = (d.country, d.city, d.day)
WHERE d.position <= 10
"""

ROLLING_PARTICULATES = f"""
SELECT row_id, country, city, created_at, pm2_5,
    count(*) OVER span AS readings_24h,
    avg(pm2_5) OVER span AS mean_24h,
    max(pm2_5) OVER span AS max_24h
FROM {_PARTICLES}
WINDOW span AS (
    PARTITION BY country, city ORDER BY created_at RANGE INTERVAL '23:59:59.999999' PRECEDING
)
"""

POLLUTION_EPISODES = f"""
SELECT country, city,
    min(hour_start) AS episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    count(*)::INT AS hours,
    max(mean) AS peak_pm2_5,
    first(hour_start ORDER BY mean DESC, hour_start) AS peak_hour,
    avg(mean) AS mean_pm2_5
FROM (
    SELECT *,
        hour_start - to_hours(row_number() OVER (PARTITION BY country, city ORDER BY hour_start))
        AS run
    FROM (
        SELECT country, city, {_HOUR}, {exact_mean("pm2_5")} AS mean FROM {_PARTICLES} GROUP BY ALL
    )
    WHERE mean > 35.4
)
GROUP BY country, city, run
HAVING count(*) >= 3
"""

DAILY_CYCLE_PROFILE = f"""
SELECT country, pollutant, hour(created_at)::INT AS hour_of_day, count(*) AS readings,
    {expand_template("quantile_cont(amount, 0.@) AS p@", ("10", "50", "90"))}
FROM air_history UNPIVOT (amount FOR pollutant IN (no2, o3, pm2_5))
WHERE country IS NOT NULL AND created_at IS NOT NULL AND amount >= 0
GROUP BY ALL
"""

POLLUTION_TREND = f"""
WITH means AS (
    SELECT country, city, {_DAY}, {to_decimal(rounded_mean("pm2_5"))} AS mean
    FROM {_PARTICLES}
    GROUP BY ALL
)
SELECT country, city,
    count(DISTINCT a.day) + 1 AS days,
    min(a.day) AS first_day,
    max(b.day) AS last_day,
    median((b.mean - a.mean)::DOUBLE / (b.day - a.day)) AS slope_per_day,
    count(*) FILTER (b.mean > a.mean) AS rising_pairs,
    count(*) FILTER (b.mean < a.mean) AS falling_pairs
FROM means a JOIN means b USING (country, city)
WHERE a.day < b.day
GROUP BY country, city
HAVING count(*) >= 3
"""

SMOOTHED_PARTICULATES = f"""
WITH RECURSIVE hours AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY hour_start) AS n
    FROM (SELECT country, city, {_HOUR}, avg(pm2_5) AS hourly_mean FROM {_PARTICLES} GROUP BY ALL)
), series AS (
    SELECT *, hourly_mean AS smoothed FROM hours WHERE n = 1
    UNION ALL
    SELECT h.*,
        h.hourly_mean + (p.smoothed - h.hourly_mean)
        * 0.5 ^ (date_diff('hour', p.hour_start, h.hour_start) / 3)
    FROM series p JOIN hours h ON h.country = p.country AND h.city = p.city AND h.n = p.n + 1
)
SELECT * EXCLUDE (n) FROM series
"""

_NEWEST = f"""
    WHERE {HAS_PLACE_AND_TIME}
    QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY created_at DESC, row_id DESC) = 1
"""

LATEST_CITY_CONDITIONS = f"""
SELECT country, city,
    {expand_template("if(w.row_id IS NULL, a.@, w.@) AS @", ("lat", "lon"))},
    w.created_at AS weather_at, temperature, wind_speed, humidity,
    a.created_at AS air_at, pm2_5, pm10, {AIR_INDEX} AS aqi
FROM (FROM weather_history {_NEWEST}) w
FULL JOIN (FROM air_history {_NEWEST}) a USING (country, city)
"""

AIR_WITH_WEATHER_ASOF = """
SELECT a.row_id, a.country, a.city, a.created_at, pm2_5,
    w.row_id AS weather_row_id, temperature, wind_speed, humidity,
    (epoch_us(a.created_at) - epoch_us(w.created_at)) // 1000000 AS age_s
FROM air_history a
LEFT JOIN weather_history w
    ON w.country = a.country AND w.city = a.city
    AND w.created_at BETWEEN a.created_at - INTERVAL 2 HOURS AND a.created_at
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY w.created_at DESC, w.row_id DESC) = 1
"""

WEATHER_POLLUTION_CORRELATION = f"""
WITH weather AS (
    SELECT country, city, {_HOUR}, weather_measure, {exact_mean("amount")} AS x
    FROM weather_history UNPIVOT (amount FOR weather_measure IN (wind_speed, temperature))
    WHERE if(weather_measure = 'wind_speed', amount BETWEEN 0 AND 120, amount BETWEEN -90 AND 60)
    GROUP BY ALL
), air AS (
    SELECT country, city, {_HOUR}, pollutant, {exact_mean("amount")} AS y
    FROM air_history UNPIVOT (amount FOR pollutant IN (pm2_5, o3))
    WHERE amount >= 0
    GROUP BY ALL
)
SELECT country, city, weather_measure, pollutant,
    count(*) AS hours,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM weather JOIN air USING (country, city, hour_start)
GROUP BY ALL
HAVING count(*) >= 24
"""
