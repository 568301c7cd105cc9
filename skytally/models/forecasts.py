"""PM2.5 forecasts, trained on the rows before a cutoff and applied to the remaining rows.

Both are linear models of the change in `ln(1 + pm2_5)`, pooled across places. Features use only
each place's own history, and without training data the models predict no change.
"""

from datetime import date, datetime
from math import hypot, log1p, pi, sqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sin,
    zeroifnull,
)

from skytally.functions.air_index import UNHEALTHY_PM2_5
from skytally.functions.numbers import exact_mean
from skytally.models.linear import fit_linear
from skytally.operators.joins import union_all
from skytally.operators.series import (
    group_by_place_day,
    group_by_place_hour,
    hour_start,
    previous_day_value,
    filter_valid_readings,
)
from skytally.schemas import PLACE_KEYS
from skytally.session import materialize
from skytally.sources.tables import read_table

HOURLY_CUTOFF = datetime(2024, 4, 9)
DAILY_CUTOFF = date(2024, 4, 8)

_EVENING_HOUR = 18
# Upper bound on the predicted increase over the baseline, on the natural log scale.
_MAX_CHANGE = 5
# The slope at which the logistic function best approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702


def forecast_hours(air: DataFrame, cutoff: datetime, horizon: int = 6) -> DataFrame:
    """Forecast each hourly mean from `cutoff` on, using data available `horizon` hours earlier.

    `baseline` is the mean of that earlier hour. The model adjusts it for time of day and for its
    difference from the place's 3-hour, 24-hour and cumulative moving averages.
    """
    place_window = Window.partitionBy(*PLACE_KEYS).orderBy("hour")
    log_baseline = F.log1p("baseline")
    features = {
        f"past_{name}": avg(log_baseline).over(place_window.rangeBetween(start, 0))
        - log_baseline
        for name, start in {
            "hours": -2,
            "day": -23,
            "all": Window.unboundedPreceding,
        }.items()
    }
    for harmonic in (1, 2):
        angle = pmod("hour", lit(24)) * (harmonic * 2 * pi / 24)
        features |= {f"sin_{harmonic}": sin(angle), f"cos_{harmonic}": cos(angle)}
    actual = F.max("baseline").over(place_window.rangeBetween(horizon, horizon))
    features_df = materialize(
        group_by_place_hour(filter_valid_readings(air, "pm2_5"))
        .agg(avg("pm2_5").alias("baseline"))
        .withColumns({**features, "actual": actual})
        .where("actual IS NOT NULL")
    )

    cutoff_ts = expr(f"TIMESTAMP_NTZ '{cutoff}'")
    start = hour_start(f"hour + {horizon}")
    end = hour_start(f"hour + {horizon + 1}")
    train_df = features_df.where(end <= cutoff_ts).withColumn(
        "change", F.log1p("actual") - log_baseline
    )
    model = fit_linear(train_df, list(features), "change")
    change = least(model.predict(), lit(_MAX_CHANGE))
    predicted = greatest(expm1(log_baseline + change), lit(0.0))
    return features_df.where(start >= cutoff_ts).select(
        *PLACE_KEYS,
        start.alias("hour_start"),
        "actual",
        "baseline",
        predicted.alias("predicted"),
    )


def forecast_unhealthy_days(
    air: DataFrame, weather: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast the day-ahead probability of an unhealthy mean for each day from `cutoff` on.

    The model predicts the mean from the previous day's evening level, wind speed and difference
    from the place's history. The training error is used to derive the exceedance probability.
    """
    air_df = filter_valid_readings(air, "pm2_5").select(
        *PLACE_KEYS, "created_at", "pm2_5"
    )
    wind_df = filter_valid_readings(weather, "wind_speed").select(
        *PLACE_KEYS, "created_at", "wind_speed"
    )
    evening_filter = f"FILTER (WHERE hour(created_at) >= {_EVENING_HOUR})"
    daily_df = group_by_place_day(union_all([air_df, wind_df])).agg(
        exact_mean("pm2_5").alias("mean"),
        expr(f"avg(log1p(pm2_5)) {evening_filter} AS evening_level"),
        expr("avg(log1p(wind_speed)) AS wind"),
        expr(f"avg(log1p(wind_speed)) {evening_filter} AS evening_wind"),
    )

    expanding_window = Window.partitionBy(*PLACE_KEYS).orderBy("day")
    log_mean = F.log1p("mean")
    features = {
        "evening": col("evening_level") - log_mean,
        "usual": avg(log_mean).over(expanding_window) - log_mean,
        "windy": col("wind") - avg("wind").over(expanding_window),
        "freshening": col("evening_wind") - col("wind"),
    }
    features_df = materialize(
        daily_df.withColumns(features)
        .withColumns({name: zeroifnull(previous_day_value(name)) for name in features})
        .withColumn("previous_mean", previous_day_value("mean"))
        .dropna(subset=["mean", "previous_mean"])
    )

    prev_log_mean = F.log1p("previous_mean")
    train_df = features_df.where(col("day") < cutoff).withColumn(
        "change", log_mean - prev_log_mean
    )
    model = fit_linear(train_df, list(features), "change")
    # Inflate the error: small training sets underestimate it, and an empty one would give zero.
    sigma = hypot(model.error, 1 / sqrt(model.count + 1))
    z_score = (prev_log_mean + model.predict() - log1p(UNHEALTHY_PM2_5)) / sigma
    return features_df.where(col("day") >= cutoff).select(
        *PLACE_KEYS,
        "day",
        "previous_mean",
        (col("mean") > UNHEALTHY_PM2_5).alias("unhealthy"),
        (1 / (1 + exp(-_NORMAL_SLOPE * z_score))).alias("probability"),
    )


def particulate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour-ahead forecasts of hourly PM2.5 alongside the actual values."""
    return forecast_hours(read_table(spark, data_dir, "air_history"), HOURLY_CUTOFF)


def unhealthy_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's next-day probability of unhealthy PM2.5 alongside the actual outcome."""
    air = read_table(spark, data_dir, "air_history")
    weather = read_table(spark, data_dir, "weather_history")
    return forecast_unhealthy_days(air, weather, DAILY_CUTOFF)
