"""Explicit schemas for all inputs, and column groups shared across the library."""

FEEDS = ("weather", "air")
PLACE_KEYS = ("country", "city")
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
WEATHER_NAMES = ("country", "state", "city", "neighbourhood")
WEATHER_DECIMALS = ("temperature", "feels_like_temp", "wind_speed")
WEATHER_INTEGERS = ("humidity", "pressure", "cloud_cover", "visibility")
WEATHER_MEASURES = (*WEATHER_DECIMALS, *WEATHER_INTEGERS)

WEATHER_READING = (*WEATHER_NAMES, *WEATHER_MEASURES, "lat", "lon", "created_at")
AIR_READING = (*POLLUTANTS, "aqi", "lat", "lon", "created_at", "city", "country")
# The stored weather table uses `neighborhood`, while the messages use `neighbourhood`.
WEATHER_ROW = tuple(
    "neighborhood" if name == "neighbourhood" else name for name in WEATHER_READING
)
TABLE_COLUMNS = {"weather": WEATHER_ROW, "air": AIR_READING}

MESSAGE_SCHEMA = (
    "message_id bigint, msg_time timestamp_ntz, msg_key string, msg_value string"
)
RESPONSE_SCHEMA = (
    "poll_id bigint, city_id bigint, poll_round int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)

TABLE_SCHEMAS = {
    "cities": "city_id bigint, name string, country_name string, latitude double, longitude double",
    "city_csv_lines": "line_id bigint, csv_line string",
    "weather_responses": RESPONSE_SCHEMA,
    "air_responses": RESPONSE_SCHEMA,
    "weather_messages": MESSAGE_SCHEMA,
    "air_messages": MESSAGE_SCHEMA,
    # Summaries published without a key have a null `msg_key`.
    "weather_summaries": MESSAGE_SCHEMA,
    "air_summaries": MESSAGE_SCHEMA,
    "weather_history": (
        "row_id bigint, country string, state string, city string, neighborhood string, "
        "temperature double, feels_like_temp double, wind_speed double, humidity int, "
        "pressure int, cloud_cover int, visibility int, lat double, lon double, "
        "created_at timestamp_ntz"
    ),
    "air_history": (
        "row_id bigint, co double, no double, no2 double, o3 double, so2 double, pm2_5 double, "
        "pm10 double, nh3 double, source_aqi double, lat double, lon double, "
        "created_at timestamp_ntz, city string, country string"
    ),
}
