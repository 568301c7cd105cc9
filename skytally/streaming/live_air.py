"""Live views of the air quality feed, including its join with the weather feed.

By default, windowed views have no watermark and include all late messages. Set `lateness` to
evict the state of windows that are that much older than the latest event time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by, struct

from skytally.functions.air_index import INDEXED_POLLUTANTS, air_index, index_level
from skytally.functions.limits import is_within_limits, nullify_out_of_range
from skytally.functions.numbers import exact_mean
from skytally.operators.joins import lookup, union_all, union_with_label
from skytally.operators.ordered import top_n_per_key, with_preceding_max
from skytally.operators.parse import POLLUTANT_PATHS, placed_messages
from skytally.operators.quantiles import values_at_ranks
from skytally.operators.windows import Windows
from skytally.schemas import FEEDS, PLACE_KEYS
from skytally.session import cached, materialize
from skytally.sources.tables import read_table, open_stored_topic, open_stored_topics
from skytally.sources.topics import Topic
from skytally.streaming.live_weather import LIVE_WEATHER_PATHS, celsius
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.streaming.window_tables import upsert_windows
from skytally.workspace import Workspace

# Index level assumed for a place before its first message.
_FIRST_LEVEL = 1


def track_conditions(
    messages: Mapping[str, Topic],
    workspace: Workspace,
    lateness: str | None = None,
    pace: RunPolicy = DRAIN,
) -> DataFrame:
    """Maintain the `conditions` table: weather and air metrics per place and two-minute window.

    Both streams are unioned into one aggregation. This is equivalent to a full outer join of
    their aggregates, without buffering or matching individual messages.
    """
    weather = placed_messages(messages["weather"].stream(), numbers=LIVE_WEATHER_PATHS)
    readings_by_feed = {
        "weather": weather.withColumn("temperature", celsius()),
        "air": _stream_concentrations(messages["air"], "pm2_5", "o3"),
    }
    aggregates = Windows(lateness=lateness).aggregate(
        union_with_label("topic", readings_by_feed),
        PLACE_KEYS,
        *(expr(f"count_if(topic = '{feed}') AS {feed}_count") for feed in FEEDS),
        *(
            exact_mean(name, 2).alias(name)
            for name in ("temperature", "wind_speed", "pm2_5", "o3")
        ),
    )
    return upsert_windows("conditions", aggregates, PLACE_KEYS, workspace, pace)


def track_sliding_index(
    source: Topic,
    workspace: Workspace,
    lateness: str | None = None,
    pace: RunPolicy = DRAIN,
) -> DataFrame:
    """Maintain the `sliding_index` table: AQI per place in ten-minute windows with a two-minute slide."""
    means = Windows("10 minutes", slide="2 minutes", lateness=lateness).aggregate(
        _stream_concentrations(source, *INDEXED_POLLUTANTS),
        PLACE_KEYS,
        F.count("*").alias("readings"),
        *(exact_mean(name, 2).alias(name) for name in INDEXED_POLLUTANTS),
    )
    aqi_df = means.withColumn("aqi", air_index())
    return upsert_windows("sliding_index", aqi_df, PLACE_KEYS, workspace, pace)


def track_leaders(
    source: Topic,
    workspace: Workspace,
    count: int = 3,
    lateness: str | None = None,
    pace: RunPolicy = DRAIN,
) -> DataFrame:
    """Maintain the `leaders` table: top cities by mean PM2.5 per country and ten-minute window."""
    means = Windows("10 minutes", lateness=lateness).aggregate(
        _stream_concentrations(source, "pm2_5").where("pm2_5 IS NOT NULL"),
        PLACE_KEYS,
        exact_mean("pm2_5", 2).alias("mean_pm2_5"),
        F.count("*").alias("readings"),
    )

    def rank_cities(cities: DataFrame) -> DataFrame:
        group_keys = ["country", "window_start"]
        top_cities = top_n_per_key(
            cities, group_keys, [desc("mean_pm2_5"), "city"], count
        )
        return top_cities.select(
            *group_keys, "position", "city", "mean_pm2_5", "readings"
        )

    return upsert_windows("leaders", means, PLACE_KEYS, workspace, pace, rank_cities)


def raise_alerts(
    summaries: Topic, workspace: Workspace, pace: RunPolicy = DRAIN
) -> DataFrame:
    """Append a row to the `alerts` table for each summary that changes its place's AQI level.

    The latest level per place is stored in the `alert_levels` table. A stateful processor would
    send all messages for a hot key to one task, whereas this compares them in parallel.
    Batches must arrive in message id order for each place, as they do in Kafka.
    """
    field_paths = {name: name for name in INDEXED_POLLUTANTS}
    aqi_df = placed_messages(summaries.stream(), numbers=field_paths).select(
        "message_id", "msg_time", *PLACE_KEYS, air_index().alias("aqi")
    )
    alerts_table = workspace.append_table("alerts")
    levels_table = workspace.snapshot_table("alert_levels")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            new_levels = batch_df.where("aqi IS NOT NULL").withColumn(
                "level", index_level(col("aqi"))
            )
            all_levels = union_all(
                [new_levels, levels_table.read()]
                if levels_table.commits_made()
                else [new_levels]
            )
            level_struct = struct("message_id", "level")
            changes = (
                with_preceding_max(
                    all_levels, PLACE_KEYS, "message_id", level_struct, "previous"
                )
                .withColumn(
                    "previous_level", expr(f"nvl(previous.level, {_FIRST_LEVEL})")
                )
                .where("aqi IS NOT NULL AND level != previous_level")
                .select(
                    "message_id",
                    "msg_time",
                    *PLACE_KEYS,
                    "previous_level",
                    "level",
                    "aqi",
                )
            )
            # Write alerts first, so a replay that finds the levels already updated has nothing to write.
            alerts_table.write(changes, batch_id)
            latest_levels = all_levels.groupBy(*PLACE_KEYS).agg(
                F.max("message_id").alias("message_id"),
                max_by("level", "message_id").alias("level"),
            )
            levels_table.write(latest_levels, batch_id)

    run_streams(
        Stream(aqi_df, process_batch, workspace.checkpoint("alerts")), pace=pace
    )
    return alerts_table.read()


def compute_thresholds(
    history: DataFrame, percentile: int = 95, min_readings: int = 24
) -> DataFrame:
    """Return the nearest-rank PM2.5 percentile for each place with at least `min_readings` readings."""
    readings = history.dropna(subset=PLACE_KEYS).where(is_within_limits("pm2_5"))
    rank_expr = f"(size * {percentile} + 99) div 100 - 1"
    return (
        values_at_ranks(readings, PLACE_KEYS, "pm2_5", {"threshold": rank_expr})
        .where(f"size >= {min_readings}")
        .selectExpr(*PLACE_KEYS, "threshold", "size AS history_readings")
    )


def flag_exceedances(
    source: Topic, thresholds: DataFrame, workspace: Workspace, pace: RunPolicy = DRAIN
) -> DataFrame:
    """Append messages whose PM2.5 exceeds their place's threshold to the `exceedances` table."""
    thresholds = materialize(thresholds)
    readings = _stream_concentrations(source, "pm2_5").select(
        "message_id", "msg_time", *PLACE_KEYS, "pm2_5"
    )
    table = workspace.append_table("exceedances")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        exceedances = lookup(batch_df, thresholds, PLACE_KEYS).where(
            "pm2_5 > threshold"
        )
        table.write(
            exceedances.select(*batch_df.columns, "threshold", "history_readings"),
            batch_id,
        )

    run_streams(
        Stream(readings, process_batch, workspace.checkpoint("exceedances")), pace=pace
    )
    return table.read()


def stream_weather_air_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join weather and air metrics into one row per place and two-minute window."""
    topics = open_stored_topics(spark, data_dir, "messages")
    return track_conditions(topics, Workspace.at(spark, out_dir))


def stream_sliding_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the air quality index per place in ten-minute windows with a two-minute slide."""
    source = open_stored_topic(spark, data_dir, "air_messages")
    return track_sliding_index(source, Workspace.at(spark, out_dir))


def stream_country_leaders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the three most polluted cities per country and ten-minute window."""
    source = open_stored_topic(spark, data_dir, "air_messages")
    return track_leaders(source, Workspace.at(spark, out_dir))


def stream_index_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a place's air quality index changes level."""
    source = open_stored_topic(spark, data_dir, "air_summaries")
    return raise_alerts(source, Workspace.at(spark, out_dir))


def stream_baseline_exceedance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag live PM2.5 readings above their place's historical 95th percentile."""
    thresholds = compute_thresholds(read_table(spark, data_dir, "air_history"))
    source = open_stored_topic(spark, data_dir, "air_messages")
    return flag_exceedances(source, thresholds, Workspace.at(spark, out_dir))


def _stream_concentrations(source: Topic, *pollutants: str) -> DataFrame:
    """Stream air messages that have place keys, replacing negative concentrations with null."""
    paths = {name: POLLUTANT_PATHS[name] for name in pollutants}
    return placed_messages(source.stream(), numbers=paths).withColumns(
        nullify_out_of_range(*pollutants)
    )
