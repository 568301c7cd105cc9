"""Poll each city once and write the responses to the landing topics, ahead of the three stages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from skytally.functions.clock import from_micros
from skytally.functions.geo import is_valid_coordinate
from skytally.session import materialize
from skytally.sources.endpoints import Endpoints
from skytally.sources.topics import FolderTopic, generate_row_ids


def poll(
    cities: DataFrame, endpoints: Endpoints, landing_topics: Mapping[str, FolderTopic]
) -> None:
    """Query both endpoints for every city that has an id and valid coordinates.

    Errors and timeouts are published too, for the ingest job to report. A city's two responses
    share a `poll_id`. Both `poll_id` and `poll_round` continue from previously published values.
    """
    weather_topic = landing_topics["weather"]
    polls = materialize(
        cities.where(
            isnotnull("city_id") & is_valid_coordinate("latitude", "longitude")
        )
        .withColumn("poll_id", generate_row_ids(weather_topic.next_value("poll_id")))
        .withColumn("poll_round", lit(weather_topic.next_value("poll_round")))
    )
    raw_responses = materialize(endpoints.ask(polls))
    responses = raw_responses.join(polls, "city_id").withColumn(
        "fetched_at", from_micros(col("fetched_micros"))
    )
    # Publish weather first so that the ids of an interrupted round are never reused.
    for feed in ("weather", "air"):
        landing_topics[feed].publish(responses.where(responses.feed == feed))
