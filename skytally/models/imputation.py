"""Imputation of missing pm10 values, which would otherwise be treated as zero."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from skytally.models.linear import fit_linear
from skytally.operators.joins import lookup
from skytally.operators.series import filter_valid_readings
from skytally.schemas import PLACE_KEYS, POLLUTANTS
from skytally.sources.tables import read_table

TRAINING_CUTOFF = datetime(2024, 4, 9)

_PREDICTOR_POLLUTANTS = tuple(name for name in POLLUTANTS if name != "pm10")
# Pseudo-count: the number of readings at which a place has the same weight as the global model.
_PRIOR_READINGS = 0.5
# Upper bound on the estimated log ratio, ln(pm10 / pm2_5).
_MAX_RATIO = 5


def impute_pm10(air: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate pm10 where missing (role 'fill') and for holdout rows from `cutoff` on ('test').

    PM2.5 is a fraction of PM10, and that fraction depends mostly on the place. The log ratio is
    therefore learned per place from the rows before `cutoff`. For places with little or no training
    data, it is shrunk toward a global regression on the row's other pollutants.
    """
    valid_df = filter_valid_readings(air).where("pm2_5 > 0")
    is_training = expr(f"pm10 > 0 AND created_at < TIMESTAMP_NTZ '{cutoff}'")
    train_df = valid_df.where(is_training).withColumn(
        "ratio", expr("ln(pm10) - ln(pm2_5)")
    )
    features = {
        f"log_{name}": expr(f"if(`{name}` >= 0, log1p(`{name}`), NULL)")
        for name in _PREDICTOR_POLLUTANTS
    }
    complete_df = train_df.withColumns(features).dropna(subset=list(features))
    global_model = fit_linear(complete_df, list(features), "ratio")
    place_stats = train_df.groupBy(*PLACE_KEYS).agg(
        count("*").alias("n"), F.sum("ratio").alias("total")
    )

    role = when(expr("pm10 IS NULL OR pm10 < 0"), "fill").when(
        expr("pm10 > 0") & ~is_training, "test"
    )
    priors_df = valid_df.withColumns(features).select(
        "row_id",
        *PLACE_KEYS,
        "pm2_5",
        "pm10",
        role.alias("role"),
        global_model.predict().alias("prior"),
    )
    log_ratio = f"(nvl(total, 0) + prior * {_PRIOR_READINGS}) / (nvl(n, 0) + {_PRIOR_READINGS}D)"
    return lookup(
        priors_df.where("role IS NOT NULL"), place_stats, PLACE_KEYS, "left"
    ).selectExpr(
        "row_id",
        "role",
        "if(role = 'test', pm10, NULL) AS actual",
        f"pm2_5 * exp(least({log_ratio}, {_MAX_RATIO})) AS estimate",
    )


def pollutant_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing pm10 from the place and other pollutants, and include holdout predictions."""
    return impute_pm10(read_table(spark, data_dir, "air_history"), TRAINING_CUTOFF)
