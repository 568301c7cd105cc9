"""Time windows over messages, and the weather and air summaries that are taken in them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    expr,
    from_json,
    isnotnull,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from skytally.functions.clock import format_time, from_instant, to_instant
from skytally.functions.numbers import exact_mean
from skytally.operators.ordered import top_n_per_key
from skytally.schemas import (
    POLLUTANTS,
    WEATHER_DECIMALS,
    WEATHER_INTEGERS,
    WEATHER_NAMES,
)

_COUNTERS = ("readings", "first_message_id", "last_message_id")
_LINEAGE_COLUMNS = ("window_start", *_COUNTERS)
_TIME_COLUMNS = ("created_at", "window_start")
_COLUMN_TYPES = {
    **dict.fromkeys(WEATHER_NAMES, "string"),
    **dict.fromkeys(WEATHER_INTEGERS, "int"),
    **dict.fromkeys(_COUNTERS, "bigint"),
    **dict.fromkeys(_TIME_COLUMNS, "timestamp_ntz"),
}


@dataclass(frozen=True)
class Windows:
    """End-exclusive windows over `msg_time`, aligned to the epoch plus `offset`.

    `lateness` is the watermark delay and applies only to streams. If set, a window is evicted
    from state once the watermark passes its end, and late messages for it are dropped.
    Otherwise every message is counted, and every window stays in the state store.
    """

    length: str = "2 minutes"
    slide: str | None = None
    offset: str | None = None
    lateness: str | None = None

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> DataFrame:
        """Compute `agg_exprs` per key and window, identifying each window by `window_start`."""
        timestamped = df.withColumn("sent_at", to_instant(col("msg_time")))
        if self.lateness:
            timestamped = timestamped.withWatermark("sent_at", self.lateness)
        window = F.window("sent_at", self.length, self.slide, self.offset)
        aggregated = timestamped.groupBy(*keys, window).agg(*agg_exprs)
        start = from_instant(col("window.start"))
        return aggregated.withColumn("window", start).withColumnRenamed(
            "window", "window_start"
        )


TWO_MINUTE_WINDOWS = Windows()


def summarize_weather(
    readings: DataFrame,
    windows: Windows = TWO_MINUTE_WINDOWS,
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Average weather per key and window, using the first message's place names and coordinates."""
    first_location = min_by(struct(*WEATHER_NAMES, "lat", "lon"), "message_id")
    summaries = _summarize(
        readings,
        windows,
        keys,
        first_location.alias("first"),
        *(exact_mean(name, 2).alias(name) for name in WEATHER_DECIMALS),
        *(
            expr(f"int(sum({name}) div count(*)) AS {name}")
            for name in WEATHER_INTEGERS
        ),
    )
    return summaries.select("*", "first.*").drop("first")


def summarize_air(
    readings: DataFrame,
    windows: Windows = TWO_MINUTE_WINDOWS,
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Average pollutants per key and window, treating missing values as 0.

    Each place name takes its last non-empty value, and each coordinate its last non-zero value.
    """
    return _summarize(
        readings,
        windows,
        keys,
        *(
            exact_mean(f"nvl({name}, 0)", 2).alias(name)
            for name in (*POLLUTANTS, "aqi")
        ),
        *(_last_where(name, col(name) != 0) for name in ("lat", "lon")),
        *(_last_where(name, col(name) != "") for name in ("city", "country")),
    )


def to_summary_messages(summaries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize summaries as flat JSON messages keyed by city, including null fields.

    Each message also includes lineage fields identifying its window and source messages.
    """
    payload_cols = (
        format_time(col(name)).alias(name) if name in _TIME_COLUMNS else name
        for name in (*fields, *_LINEAGE_COLUMNS)
    )
    return summaries.select(
        from_instant(current_timestamp()).alias("msg_time"),
        col("city_key").alias("msg_key"),
        to_json(struct(*payload_cols), {"ignoreNullFields": "false"}).alias(
            "msg_value"
        ),
        *_LINEAGE_COLUMNS,
    )


def sort_by_window(messages: DataFrame) -> DataFrame:
    """Sort each city's summary messages by window, oldest first, as consumers expect.

    A city has one summary per window regardless of volume, so partitioning by city causes no skew.
    """
    return messages.repartition("msg_key").sortWithinPartitions(
        "window_start", "msg_key"
    )


def parse_summaries(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deserialize messages written by `to_summary_messages`, keeping the raw `msg_value`."""
    schema = ", ".join(
        f"`{name}` {_COLUMN_TYPES.get(name, 'double')}"
        for name in (*fields, *_LINEAGE_COLUMNS)
    )
    summary = from_json("msg_value", schema).alias("summary")
    decoded = messages.select(col("msg_key").alias("city_key"), summary, "msg_value")
    return decoded.select("city_key", "summary.*", "msg_value")


def deduplicate_summaries(
    summaries: DataFrame, keys: Sequence[str] = ("city_key", "window_start")
) -> DataFrame:
    """Keep the summary with the most readings per key and window, breaking ties by latest message.

    Summaries are cumulative within a window, so each supersedes the earlier ones.
    """
    tiebreak = [desc("message_id")] if "message_id" in summaries.columns else []
    order_by = [desc("readings"), *tiebreak]
    return top_n_per_key(summaries, keys, order_by, 1).drop("position")


def _summarize(
    readings: DataFrame, windows: Windows, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by window and `keys`, aliased to `<key>_key` to avoid column name collisions."""
    key_columns = {f"{key}_key": col(key) for key in keys}
    return windows.aggregate(
        readings.withColumns(key_columns),
        list(key_columns),
        count("*").alias("readings"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
        *agg_exprs,
        _last_where("created_at", isnotnull("created_at")),
    )


def _last_where(name: str, condition: Column) -> Column:
    return max_by(name, when(condition, col("message_id"))).alias(name)
