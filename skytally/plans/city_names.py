"""Reports on duplicate city names that merge unrelated series and spelling variants that split one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from skytally.functions.geo import is_valid_coordinate
from skytally.functions.python_udfs import spelling_key
from skytally.operators.joins import lookup
from skytally.schemas import PLACE_KEYS
from skytally.session import materialize
from skytally.sources.tables import read_feed_tables, read_table
from skytally.spatial.points import located
from skytally.spatial.spans import compute_max_span


def find_duplicate_city_names(cities: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each duplicate name with its message count and the maximum distance between its cities."""
    duplicate_names = (
        cities.where("name IS NOT NULL")
        .groupBy("name")
        .agg(
            count("*").alias("entries"),
            F.min("city_id").alias("first_city_id"),
            count_distinct("country_name").alias("countries"),
            count_if(is_valid_coordinate("latitude", "longitude")).alias("located"),
        )
        .where("entries > 1")
    )
    geolocated_duplicates = lookup(
        located(cities), duplicate_names.where("located > 1"), ["name"], "semi"
    )
    max_distances = compute_max_span(geolocated_duplicates, "name").withColumnRenamed(
        "span_km", "max_distance_km"
    )
    message_counts = messages.groupBy(col("msg_key").alias("name")).agg(
        count("*").alias("messages")
    )
    joined = (
        duplicate_names.drop("located")
        .join(max_distances, "name", "left")
        .join(message_counts, "name", "left")
    )
    return joined.fillna(0, ["messages"])


def map_canonical_spellings(history: DataFrame) -> DataFrame:
    """For cities with multiple spellings, map each variant to the most frequent one.

    Spellings within a country are variants if they differ only in case, leading or trailing
    spaces, or Unicode normalization form. The Python UDF runs only on distinct names.
    """
    spellings = materialize(
        history.where("country IS NOT NULL AND city IS NOT NULL")
        .groupBy(*PLACE_KEYS)
        .agg(count("*").alias("row_count"))
        .withColumn("spelling_key", spelling_key("city"))
    )
    group_keys = ["country", "spelling_key"]
    canonical_spellings = spellings.groupBy(*group_keys).agg(
        expr("min_by(city, struct(-row_count, city)) AS preferred_city"),
        count("*").alias("spellings"),
    )
    return lookup(
        spellings, canonical_spellings.where("spellings > 1"), group_keys
    ).select(*PLACE_KEYS, "preferred_city", "row_count", "spellings")


def same_name_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cities that share a name, which causes the window job to mix their readings."""
    cities = read_table(spark, data_dir, "cities")
    return find_duplicate_city_names(
        cities, read_table(spark, data_dir, "weather_messages")
    )


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants that split a city's history, each with its canonical spelling."""
    return map_canonical_spellings(read_feed_tables(spark, data_dir, "history"))
