"""Polling health reports for the weather and air endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, try_subtract

from skytally.functions.clock import SECOND, from_seconds, period_number
from skytally.operators.enrich import (
    validate_responses,
    get_failed_responses,
    with_city,
)
from skytally.operators.joins import lookup
from skytally.operators.pairing import pair_responses
from skytally.operators.quantiles import MEDIAN_RANKS, values_at_ranks
from skytally.session import materialize
from skytally.sources.tables import (
    read_feed_tables,
    read_table,
    open_stored_topic,
    open_stored_topics,
)


def count_poll_outcomes(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the polls in each polling round where both, one or neither of the feeds succeeded.

    `responses` contains both feeds, identified by `topic`. Status 200 counts as a success
    regardless of the body. If the feeds disagree on a poll's city or round, the weather
    response takes precedence.
    """
    polls = responses.groupBy("poll_id").agg(
        expr("max_by(poll_round, topic = 'weather') AS poll_round"),
        expr("max_by(city_id, topic = 'weather') AS city_id"),
        expr("any(topic = 'weather' AND http_status <=> 200) AS has_weather"),
        expr("any(topic = 'air' AND http_status <=> 200) AS has_air"),
        expr("any(http_status = 429) AS was_limited"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    flagged_polls = lookup(
        polls, cities.selectExpr("city_id", "true AS is_listed"), ["city_id"], "left"
    )
    return flagged_polls.groupBy("poll_round").agg(
        count("*").alias("polls"),
        expr("count_if(has_weather AND has_air) AS both_ok"),
        expr("count_if(has_weather AND NOT has_air) AS weather_only"),
        expr("count_if(has_air AND NOT has_weather) AS air_only"),
        expr("count_if(NOT has_weather AND NOT has_air) AS neither_ok"),
        expr("count_if(was_limited) AS rate_limited"),
        expr("count_if(is_listed IS NULL) AS unlisted"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def measure_staleness(weather_responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute observation age at fetch time and the distinct observation count per city."""
    age = try_subtract(period_number(col("fetched_at"), SECOND), col("dt"))
    polls = materialize(
        validate_responses(weather_responses, needs_time=True)
        .where("problem IS NULL")
        .select("poll_id", "city_id", "dt", "local_time", age.alias("age"))
        .distinct()
    )
    observations = polls.groupBy("city_id", "dt").agg(
        F.max("age").alias("age"), max_by("local_time", "poll_id").alias("local_time")
    )
    city_stats = observations.groupBy("city_id").agg(
        count("*").alias("observations"),
        F.max("age").alias("max_age_s"),
        from_seconds(F.max("dt")).alias("latest_utc"),
        max_by("local_time", "dt").alias("latest_local"),
    )
    median_bounds = values_at_ranks(polls, ["city_id"], "age", MEDIAN_RANKS)
    return (
        city_stats.join(median_bounds, "city_id")
        .join(cities, "city_id", "left")
        .selectExpr(
            "city_id",
            "name",
            "size AS polls",
            "observations",
            "middle_low / 2 + middle_high / 2 AS median_age_s",
            "max_age_s",
            "latest_utc",
            "latest_local",
        )
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success, failure and rate-limit counts for each polling round."""
    cities = read_table(spark, data_dir, "cities")
    return count_poll_outcomes(read_feed_tables(spark, data_dir, "responses"), cities)


def observation_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's observation age at fetch time and how many polls returned new data."""
    responses = open_stored_topic(spark, data_dir, "weather_responses").read()
    return measure_staleness(responses, read_table(spark, data_dir, "cities"))


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that ingestion would report as failed, without publishing anything."""
    weather, air = (
        topic.read()
        for topic in open_stored_topics(spark, data_dir, "responses").values()
    )
    return get_failed_responses(
        with_city(pair_responses(weather, air), read_table(spark, data_dir, "cities"))
    )
