"""Feed-specific processing steps for weather and air. All other job logic is shared."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skytally.operators.parse import parse_air, parse_weather
from skytally.operators.table_rows import air_rows, weather_rows
from skytally.operators.windows import Windows, summarize_air, summarize_weather
from skytally.schemas import AIR_READING, WEATHER_READING


@dataclass(frozen=True)
class FeedSteps:
    parse: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame, Windows, Sequence[str]], DataFrame]
    summary_fields: Sequence[str]
    table_rows: Callable[[DataFrame], DataFrame]


FEED_STEPS = {
    "weather": FeedSteps(
        parse_weather, summarize_weather, WEATHER_READING, weather_rows
    ),
    "air": FeedSteps(parse_air, summarize_air, AIR_READING, air_rows),
}
