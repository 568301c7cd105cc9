"""Deduplicate and pair the weather and air responses of each poll.

Only the weather response provides the local time, so a usable air response is buffered until a
usable weather response arrives, and inherits its city and timestamps.

Streaming state holds only a delivery count per response. A response is new if all its deliveries
are in the current batch. Unpaired responses are carried over between batches, and only usable
air responses among them retain their body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, count, expr, isnull, lit, struct, when

from skytally.functions.clock import to_instant
from skytally.operators.enrich import validate_responses
from skytally.operators.joins import union_all, union_with_label
from skytally.schemas import FEEDS

# Both messages of a poll take the shared columns from the weather response; the rest are per feed.
_SHARED_COLUMNS = ("city_id", "fetched_at", "local_time")
_PER_FEED_COLUMNS = ("http_status", "is_stamped", "body", "problem")


def pair_responses(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Deduplicate and pair two static tables, returning each failed or publishable response."""
    by_poll = _union_feeds(weather, air).groupBy("poll_id")
    polls = by_poll.agg(*(any_value(feed, True).alias(feed) for feed in FEEDS))
    status_exprs = (f"if(isnull({feed}), NULL, 'new') AS {feed}_age" for feed in FEEDS)
    return get_resolved_responses(polls.selectExpr("*", *status_exprs), lit(False))


def count_deliveries(
    weather: DataFrame, air: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Union both streams with each response's running delivery count (`total`), for update mode.

    With `watermark_delay`, a count is evicted from state once responses that much newer are read.
    """
    responses = union_with_label("topic", {"weather": weather, "air": air})
    if watermark_delay:
        timestamped = responses.withColumn("sent_at", to_instant(col("fetched_at")))
        timestamped = timestamped.withWatermark("sent_at", watermark_delay)
        by_response = timestamped.groupBy("poll_id", "topic", "sent_at")
    else:
        by_response = responses.groupBy("poll_id", "topic")
    delivery_counts = by_response.agg(count("*").alias("total")).drop("sent_at")
    return union_all([_union_feeds(weather, air), delivery_counts])


def group_by_poll(batch: DataFrame, pending: DataFrame | None) -> DataFrame:
    """Combine a `count_deliveries` batch and the `pending` responses into one row per poll.

    `<feed>_age` is 'new', 'waiting', or 'late' if the response can no longer be distinguished
    from a duplicate. It is null if the response has not arrived or was already processed.
    """
    combined = union_all(
        [batch.withColumn("waits", lit(False)), *([pending] if pending else [])]
    )

    def classify_arrival(feed: str) -> Column:
        batch_count = f"count_if(isnotnull({feed}) AND NOT waits)"
        total_count = f"sum(if(topic = '{feed}', total, 0))"
        return expr(f"""CASE
            WHEN any(isnotnull({feed}) AND waits) THEN 'waiting'
            WHEN {batch_count} > 0 AND {total_count} = {batch_count} THEN 'new'
            WHEN {batch_count} > {total_count} THEN 'late'
        END AS {feed}_age""")

    responses = (any_value(feed, True).alias(feed) for feed in FEEDS)
    return combined.groupBy("poll_id").agg(*responses, *map(classify_arrival, FEEDS))


def is_overdue(polls: DataFrame, timeout: str | None) -> Column:
    """Return a predicate for polls that are more than `timeout` older than the latest poll."""
    if not timeout:
        return lit(False)
    fetched_at = "greatest(weather.fetched_at, air.fetched_at)"
    [cutoff] = polls.selectExpr(
        f"string(max({fetched_at}) - INTERVAL '{timeout}')"
    ).first()
    return expr(fetched_at) < lit(cutoff).cast("timestamp_ntz")


def get_resolved_responses(polls: DataFrame, overdue: Column) -> DataFrame:
    """Return one row per response that has failed or is ready to publish."""

    def build_outcome(feed: str, shared_feed: str, problem: str, is_due: str) -> str:
        fields = [f"{shared_feed}.{name}" for name in _SHARED_COLUMNS] + [
            f"{feed}.{n}" for n in _PER_FEED_COLUMNS[:-1]
        ]
        fields += [f"{problem} AS problem", f"({is_due}) AS is_due"]
        return f"struct('{feed}' AS topic, {', '.join(fields)})"

    weather_problem = "if(weather_age = 'late', 'late', weather.problem)"
    air_problem = f"""CASE
        WHEN air_age = 'late' THEN 'late'
        WHEN air_age = 'new' AND isnotnull(air.problem) THEN air.problem
        WHEN overdue AND {_is_usable('air')} AND NOT {_is_present('weather')} THEN 'unpaired'
    END"""
    outcomes = (
        build_outcome(
            "weather", "weather", weather_problem, "weather_age IN ('new', 'late')"
        ),
        build_outcome("air", "air", air_problem, f"isnotnull({air_problem})"),
        build_outcome(
            "air", "weather", "air.problem", " AND ".join(map(_is_usable, FEEDS))
        ),
    )
    flagged = polls.withColumn("overdue", overdue)
    responses = flagged.selectExpr("poll_id", f"inline(array({', '.join(outcomes)}))")
    return responses.where("is_due").drop("is_due")


def waiting_responses(polls: DataFrame, overdue: Column) -> DataFrame:
    """Return the unpaired polls that are not overdue, with the data needed to pair them later."""
    air_body = when(isnull("air.problem"), col("air.body"))
    bodies = {"weather": lit(None).cast("string"), "air": air_body}
    feed_cols = (
        when(expr(_is_present(feed)), col(feed).withField("body", body)).alias(feed)
        for feed, body in bodies.items()
    )
    is_unpaired = expr(f"{_is_present('weather')} != {_is_present('air')}")
    return polls.where(is_unpaired & ~overdue).select(
        "poll_id", *feed_cols, lit(True).alias("waits")
    )


def _union_feeds(weather: DataFrame, air: DataFrame) -> DataFrame:
    return union_all(
        validate_responses(responses, needs_time=feed == "weather").select(
            "poll_id", struct(*_SHARED_COLUMNS, *_PER_FEED_COLUMNS).alias(feed)
        )
        for feed, responses in zip(FEEDS, (weather, air))
    )


def _is_present(feed: str) -> str:
    return f"nvl({feed}_age IN ('new', 'waiting'), false)"


def _is_usable(feed: str) -> str:
    return f"{_is_present(feed)} AND isnull({feed}.problem)"
