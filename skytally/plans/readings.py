"""Parse the retained raw topics into tables of typed readings."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.parse import parse_air, parse_weather
from skytally.schemas import AIR_READING, WEATHER_READING
from skytally.sources.tables import open_stored_topic

_IS_BAD = "problem IS NOT NULL AS is_bad"


def weather_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw weather messages into readings in Celsius; invalid ones yield placeholder rows."""
    readings = parse_weather(
        open_stored_topic(spark, data_dir, "weather_messages").read()
    )
    return readings.selectExpr("message_id", *WEATHER_READING, _IS_BAD)


def air_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw air messages into pollutant readings; invalid ones yield placeholder rows."""
    readings = parse_air(open_stored_topic(spark, data_dir, "air_messages").read())
    return readings.selectExpr("message_id", *AIR_READING, _IS_BAD)
