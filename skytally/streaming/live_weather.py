"""Live views of the raw weather topic."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct

from skytally.functions.clock import MINUTE, SECOND, floor_time, to_micros
from skytally.functions.numbers import exact_difference
from skytally.operators.joins import union_all
from skytally.operators.parse import (
    KELVIN_PATHS,
    WIND_PATHS,
    ZERO_CELSIUS,
    placed_messages,
)
from skytally.operators.payload import field, with_payload
from skytally.operators.tuning import with_values
from skytally.operators.windows import Windows
from skytally.schemas import PLACE_KEYS
from skytally.session import cached
from skytally.sources.tables import open_stored_topic
from skytally.sources.topics import Topic
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.workspace import Workspace

LIVE_WEATHER_PATHS = {"kelvin": KELVIN_PATHS["temperature"], **WIND_PATHS}
OBSERVATION_KEYS = (*PLACE_KEYS, "dt")

_WINDOW = 2 * MINUTE
_GRACE_PERIOD = 30 * SECOND

_log = logging.getLogger(__name__)


def celsius() -> Column:
    """Convert the `kelvin` column to degrees Celsius with exact decimal precision."""
    return exact_difference("kelvin", f"{ZERO_CELSIUS}D")


def deduplicate_observations(
    source: Topic, workspace: Workspace, pace: RunPolicy = DRAIN
) -> Topic:
    """Publish only the first message of each observation to the `weather_observations` topic.

    `dropDuplicates` would keep an arbitrary message in a batch and send all duplicates to one task.
    Instead, the streaming state holds the minimum id per observation. Those ids are unioned with
    the raw messages, and each batch keeps the messages that match one. Batches must arrive in
    message id order for each place, as they do in Kafka.
    """
    messages = source.stream()
    min_ids = (
        placed_messages(messages, integers=["dt"])
        .groupBy(*OBSERVATION_KEYS)
        .agg(F.min("message_id").alias("message_id"))
        .select("message_id")
    )
    target = workspace.topic("weather_observations")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            batch_min_ids = batch_df.where("msg_time IS NULL").select("message_id")
            deduplicated = batch_df.where("msg_time IS NOT NULL").join(
                batch_min_ids, "message_id", "semi"
            )
            target.publish(deduplicated, batch_id)

    checkpoint = workspace.checkpoint("weather_observations")
    run_streams(
        Stream(union_all([messages, min_ids]), process_batch, checkpoint, "update"),
        pace=pace,
    )
    return target


def track_latest(
    source: Topic, workspace: Workspace, pace: RunPolicy = DRAIN
) -> DataFrame:
    """Upsert the latest observation per place into the `current_weather` table and return it.

    Observations are ordered by the source timestamp `dt`, so a late message never overwrites a newer one.
    """
    readings = placed_messages(
        source.stream(), numbers=LIVE_WEATHER_PATHS, integers=["dt"]
    )
    observation_cols = (
        "dt",
        "message_id",
        "msg_time",
        celsius().alias("temperature"),
        "wind_speed",
    )
    latest_readings = (
        readings.where("kelvin IS NOT NULL")
        .groupBy(*PLACE_KEYS)
        .agg(
            F.max(struct(*observation_cols)).alias("newest"),
            count("*").alias("messages"),
        )
        .select(*PLACE_KEYS, "newest.*", "messages")
    )
    table = workspace.snapshot_table("current_weather")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(batch_df, PLACE_KEYS, batch_id)

    checkpoint = workspace.checkpoint("current_weather")
    run_streams(Stream(latest_readings, process_batch, checkpoint, "update"), pace=pace)
    return table.read()


def close_windows(
    source: Topic, workspace: Workspace, pace: RunPolicy = DRAIN
) -> DataFrame:
    """Append each key's two-minute mean temperature to `closed_windows`, with a 30-second watermark.

    Once a window closes, its state is evicted and late messages for it are dropped. Spark counts
    dropped rows only after partial aggregation, so the `window_intake` table records how many
    messages were received and written per batch and window. `count_dropped_messages` reads it.
    """
    keyed_messages = source.stream().where("msg_key IS NOT NULL")
    path = LIVE_WEATHER_PATHS["kelvin"]
    closed_windows = Windows(
        f"{_WINDOW} microseconds", lateness=f"{_GRACE_PERIOD} microseconds"
    ).aggregate(
        with_values(
            with_payload(keyed_messages, "msg_value", [path]),
            {"kelvin": field(path).number},
        ),
        ["msg_key"],
        count("*").alias("readings"),
        avg(celsius()).alias("temperature"),
    )
    event_time = col("msg_time")
    arrivals = keyed_messages.select(
        event_time, floor_time(event_time, _WINDOW).alias("window_start")
    )
    table = workspace.append_table("closed_windows")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            table.write(
                batch_df.where("readings IS NOT NULL").drop("msg_time"), batch_id
            )
            window_counts = batch_df.groupBy("window_start").agg(
                count("msg_time").alias("received"),
                expr("nvl(sum(readings), 0) AS written"),
                F.max("msg_time").alias("newest"),
            )
            workspace.append_table("window_intake").write(window_counts, batch_id)

    checkpoint = workspace.checkpoint("closed_windows")
    run_streams(
        Stream(union_all([closed_windows, arrivals]), process_batch, checkpoint),
        pace=pace,
    )
    dropped_count = count_dropped_messages(workspace)
    _log.log(
        logging.WARNING if dropped_count else logging.INFO,
        "%d messages came too late",
        dropped_count,
    )
    return table.read()


def count_dropped_messages(workspace: Workspace) -> int:
    """Count the late messages dropped by `close_windows`, as of the last time it drained its topic."""
    window_counts = workspace.append_table("window_intake").read()
    max_event_time = window_counts.select(to_micros(F.max("newest"))).scalar()
    closed_windows = window_counts.where(
        to_micros(col("window_start")) + (_WINDOW + _GRACE_PERIOD) <= max_event_time
    )
    return closed_windows.selectExpr("nvl(sum(received - written), 0)").first()[0]


def stream_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate weather observations and return the retained messages."""
    source = open_stored_topic(spark, data_dir, "weather_messages")
    deduplicated = deduplicate_observations(source, Workspace.at(spark, out_dir)).read()
    observations = placed_messages(deduplicated, integers=["dt"])
    return observations.select(*OBSERVATION_KEYS, "message_id", "msg_time", "msg_value")


def stream_latest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the latest weather reading for each place from the stream."""
    source = open_stored_topic(spark, data_dir, "weather_messages")
    return track_latest(source, Workspace.at(spark, out_dir))


def stream_closed_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each city's final two-minute mean temperature when its window closes."""
    source = open_stored_topic(spark, data_dir, "weather_messages")
    return close_windows(source, Workspace.at(spark, out_dir))
