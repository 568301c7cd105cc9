"""Maintain the list of polled cities: parse and validate CSV files, and upsert their records."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    max_by,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from skytally.functions.geo import is_valid_coordinate
from skytally.operators.joins import lookup, union_all
from skytally.schemas import TABLE_SCHEMAS
from skytally.session import cached, materialize
from skytally.sources.tables import read_feed_tables, read_table
from skytally.workspace import Workspace

# Columns of the city CSV, in file order.
CSV_SCHEMA = {
    "name": "string",
    "country_name": "string",
    "latitude": "double",
    "longitude": "double",
}

# Spark's CSV reader tolerates stray and unclosed quotes, and parses 'NaN' or '1e2' as numbers. Such
# a line would cause the wrong location to be polled indefinitely, so use strict regexes instead.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^",]*+)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(CSV_SCHEMA))}\z"
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"

_JOIN_KEY_EXPR = "struct(name, country_name) AS match"


def parse_city_lines(lines: DataFrame) -> DataFrame:
    """Parse each `csv_line` into typed columns or a `problem` code; skip headers and empty lines.

    The code is 'fields' for malformed CSV, 'name' for an empty name, and 'coordinates' unless
    both coordinates are plain decimal numbers within the valid range.
    """
    line = col("csv_line")
    fields = {
        name: _parse_csv_field(
            regexp_extract(line, _RECORD_PATTERN, group_index), data_type
        )
        for group_index, (name, data_type) in enumerate(CSV_SCHEMA.items(), start=1)
    }
    reject_reason = (
        when(~line.rlike(_RECORD_PATTERN), "fields")
        .when(isnull("name"), "name")
        .when(
            ~is_valid_coordinate("latitude", "longitude").eqNullSafe(True),
            "coordinates",
        )
    )
    return (
        lines.where(~line.isin("", ",".join(CSV_SCHEMA)))
        .withColumns(fields)
        .withColumn("problem", reject_reason)
        .withColumns({name: when(isnull("problem"), col(name)) for name in CSV_SCHEMA})
    )


def load_city_lines(
    lines: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Write and return the `city_records` and `rejected_city_lines` tables."""
    records = workspace.snapshot_table("city_records")
    rejected = workspace.snapshot_table("rejected_city_lines")
    with cached(parse_city_lines(lines)) as parsed:
        records.write(parsed.where("problem IS NULL").select("line_id", *CSV_SCHEMA))
        rejected.write(
            parsed.where("problem IS NOT NULL").select("line_id", "csv_line", "problem")
        )
    return records.read(), rejected.read()


def upsert_city_records(cities: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest record for each name and country into the city list.

    A record updates the coordinates of every matching city ('updated') or adds a city without an
    id ('inserted'). All other cities are 'kept'. The match on country is null-safe.
    """
    latest = max_by(struct("line_id", "latitude", "longitude"), "line_id")
    changes = (
        records.selectExpr("*", _JOIN_KEY_EXPR)
        .groupBy("match")
        .agg(latest.alias("change"))
    )
    existing = lookup(
        cities.selectExpr("*", _JOIN_KEY_EXPR), changes, ["match"], "left"
    ).selectExpr(
        "city_id",
        "change.line_id",
        "name",
        "country_name",
        "coalesce(change.latitude, latitude) AS latitude",
        "coalesce(change.longitude, longitude) AS longitude",
        "if(isnull(change), 'kept', 'updated') AS action",
    )
    unmatched = changes.join(
        cities.selectExpr(_JOIN_KEY_EXPR).distinct(), "match", "anti"
    )
    return union_all(
        [existing, unmatched.selectExpr("match.*", "change.*", "'inserted' AS action")]
    )


def assign_city_ids(cities: DataFrame, *reserved: DataFrame) -> DataFrame:
    """Fill each missing `city_id` with an id hashed from the city's name and country.

    Generated ids start at 2 ** 62, far above sequential ids, and do not depend on row order. On a
    collision with another city or a row of `reserved`, nearby ids are probed until one is free.
    """
    name_hash = shiftrightunsigned(xxhash64(to_json(array("name", "country_name"))), 2)
    is_first = (
        row_number().over(Window.partitionBy("city_id").orderBy(*CSV_SCHEMA)) == 1
    )
    assigned = [cities.where("city_id IS NOT NULL")]
    pending = cities.where("city_id IS NULL")
    for attempt in count():
        used_ids = union_all(
            df.selectExpr("city_id", "true taken") for df in (*assigned, *reserved)
        )
        candidates = materialize(
            pending.withColumn("city_id", name_hash.bitwiseXOR(attempt) + 2**62)
            .join(used_ids.distinct(), "city_id", "left")
            .select(*cities.columns, (is_first & isnull("taken")).alias("granted"))
        )
        assigned.append(candidates.where("granted").drop("granted"))
        pending = candidates.where("NOT granted").drop("granted")
        if pending.isEmpty():
            return union_all(assigned)


def build_cities_from_lines(lines: DataFrame) -> DataFrame:
    """Build a new city list, with ids, from the valid CSV lines."""
    empty_cities = _create_empty_cities(lines.sparkSession)
    records = parse_city_lines(lines).where("problem IS NULL")
    return assign_city_ids(upsert_city_records(empty_cities, records)).select(
        *empty_cities.columns
    )


def update_cities(
    cities: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert the valid CSV lines into the city list, then write and return the `cities` table."""
    records, _ = load_city_lines(lines, workspace)
    table = workspace.snapshot_table("cities")
    table.write(upsert_city_records(cities, records))
    return table.read()


def onboard_cities(
    lines: DataFrame,
    workspace: Workspace,
    cities: DataFrame | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Like `update_cities`, but also assign ids so that every city can be polled.

    `cities` defaults to the previous run's list, or an empty list on the first run. New ids exclude
    those in `responses`, so a new city never inherits the responses of a removed one.
    A city inserted by the previous run keeps its id, even if it has been polled since.
    """
    table = workspace.snapshot_table("cities")
    previous = table.read() if table.commits_made() else None
    records, _ = load_city_lines(lines, workspace)
    updated = upsert_city_records(
        cities or previous or _create_empty_cities(workspace.spark), records
    )
    if previous:
        updated = _reuse_previous_ids(updated, previous)
    table.write(
        assign_city_ids(materialize(updated), *filter(None, (previous, responses)))
    )
    return table.read()


def city_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the city CSV, and return each line's validation result."""
    lines = read_table(spark, data_dir, "city_csv_lines")
    return union_all(load_city_lines(lines, Workspace.at(spark, out_dir))).drop(
        "csv_line"
    )


def city_list_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV of additions and corrections into the city list and write the result."""
    cities = read_table(spark, data_dir, "cities")
    lines = read_table(spark, data_dir, "city_csv_lines")
    return update_cities(cities, lines, Workspace.at(spark, out_dir))


def city_id_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV into the city list and assign new cities the stable ids needed for polling."""
    cities = read_table(spark, data_dir, "cities")
    lines = read_table(spark, data_dir, "city_csv_lines")
    return onboard_cities(lines, Workspace.at(spark, out_dir), cities)


def city_onboarding_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Onboard the CSV's cities for polling, assigning new ids that no stored response uses."""
    onboarded = onboard_cities(
        read_table(spark, data_dir, "city_csv_lines"),
        Workspace.at(spark, out_dir),
        read_table(spark, data_dir, "cities"),
        read_feed_tables(spark, data_dir, "responses"),
    )
    listed_id_expr = "if(action = 'inserted', NULL, city_id) AS listed_id"
    return onboarded.selectExpr(
        listed_id_expr, "line_id", "city_id", *CSV_SCHEMA, "action"
    )


def _create_empty_cities(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS["cities"]).limit(0)


def _reuse_previous_ids(cities: DataFrame, previous: DataFrame) -> DataFrame:
    """Reuse the `previous` id of each reinserted city, unless an existing city already has it."""
    reusable = previous.where("action = 'inserted'").join(
        cities.select("city_id"), "city_id", "anti"
    )
    previous_ids = reusable.selectExpr(_JOIN_KEY_EXPR, "city_id AS earlier_id")
    matched = lookup(
        cities.selectExpr("*", _JOIN_KEY_EXPR), previous_ids, ["match"], "left"
    )
    return matched.withColumn("city_id", nvl("city_id", "earlier_id")).select(
        *cities.columns
    )


def _parse_csv_field(raw_field: Column, data_type: str) -> Column:
    unquoted = replace(regexp_replace(raw_field, r'\A"|"\z', ""), lit('""'), lit('"'))
    text = (
        regexp_extract(unquoted, _DECIMAL_PATTERN, 0)
        if data_type == "double"
        else unquoted
    )
    return nullif(text, lit("")).cast(data_type)
