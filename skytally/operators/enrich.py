"""Validate and enrich API responses, and convert them to messages for the two raw topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    struct,
    substr,
    substring,
    to_json,
    try_parse_json,
    when,
)

from skytally.functions.clock import format_time, local_time
from skytally.operators.joins import lookup
from skytally.operators.parse import PREVIEW_LENGTH
from skytally.operators.payload import field, with_payload
from skytally.operators.tuning import with_values

_ENRICHMENT_KEYS = ("city", "country", "created_at")


def validate_responses(responses: DataFrame, *, needs_time: bool) -> DataFrame:
    """Add the observation's `dt` and `local_time`, and set `problem` for invalid responses.

    A valid response is a JSON object with status 200. With `needs_time`, a timestamp is required.
    """
    city, country, created_at = map(field, _ENRICHMENT_KEYS)
    column_exprs = {
        "dt": field("dt").integer,
        "timezone": field("timezone").integer,
        "is_stamped": f"NOT {city.or_else(country).or_else(created_at).is_absent}",
    }
    problem_expr = f"""
        CASE
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status != 200 THEN 'status'
            WHEN NOT is_object THEN 'body'
            WHEN {needs_time} AND local_time IS NULL THEN 'no_time'
        END AS problem"""
    return (
        with_values(
            with_payload(responses, "body", [*_ENRICHMENT_KEYS, "dt", "timezone"]),
            column_exprs,
        )
        .withColumn("local_time", local_time(col("dt"), col("timezone")))
        .selectExpr(*responses.columns, "dt", "local_time", "is_stamped", problem_expr)
    )


def with_city(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Look up `city` and `country`, and set `problem` for responses with no match in `cities`."""
    city_lookup = cities.selectExpr(
        "city_id", "name AS city", "country_name AS country", "true listed"
    )
    problem_expr = expr("coalesce(problem, if(listed, NULL, 'unlisted'))")
    return lookup(responses, city_lookup, ["city_id"], "left").withColumn(
        "problem", problem_expr
    )


def to_raw_messages(responses: DataFrame) -> DataFrame:
    """Convert valid responses to messages keyed by city name, with `poll_id` as the message id."""
    valid_df = responses.where("problem IS NULL")
    return valid_df.withColumn("created_at", format_time(col("local_time"))).select(
        col("poll_id").alias("message_id"),
        col("fetched_at").alias("msg_time"),
        col("city").alias("msg_key"),
        _enriched_body().alias("msg_value"),
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with a truncated preview of each body."""
    return responses.where("problem IS NOT NULL").select(
        "topic",
        "poll_id",
        "city_id",
        "fetched_at",
        "http_status",
        "problem",
        substring("body", 1, PREVIEW_LENGTH).alias("preview"),
    )


def _enriched_body() -> Column:
    """Return `body` with the enrichment fields appended.

    The original JSON text is preserved unless it already contains an enrichment key. In that case
    it is first parsed and re-serialised without the conflicting keys.
    """
    body_map = try_parse_json("body").cast("map<string, variant>")
    filtered_json = to_json(
        map_filter(body_map, lambda key, _: ~key.isin(*_ENRICHMENT_KEYS))
    )
    body = when(col("is_stamped"), filtered_json).otherwise(col("body"))
    members = regexp_extract(body, r"(?s)\{\s*(.*)\}", 1)
    enrichment = to_json(struct(*_ENRICHMENT_KEYS), {"ignoreNullFields": "false"})
    return concat(
        lit("{"), concat_ws(",", nullif(members, lit("")), substr(enrichment, lit(2)))
    )
