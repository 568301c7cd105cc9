"""Test the physical plan properties that the reports rely on to scale."""

import re

import pytest

from skytally.catalog import discover_queries
from skytally.operators.parse import parse_air, parse_weather, placed_messages
from skytally.session import session_settings
from skytally.sources.tables import read_table

QUERIES = discover_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("skytally.plans")
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_forced_broadcasts_and_row_wise_udfs(plan_of, name):
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan_of(name))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("air_quality_index", 0),
        ("hourly_city_weather", 1),
        ("smoothed_particulates", 2),
        ("temperature_anomalies", 3),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("pollution_episodes")
    assert (
        "struct<pm2_5:double,created_at:timestamp_ntz,city:string,country:string>"
        in plan
    )
    assert "GreaterThanOrEqual(pm2_5,0.0)" in plan


@pytest.mark.parametrize(
    "name", ["weather_parse", "air_parse", "topic_pair_reconciliation"]
)
def test_payload_is_parsed_once(plan_of, name):
    plan = plan_of(name)
    topics_scanned = plan.count("ReadSchema")
    assert plan.count("parseJson") == topics_scanned > 0


@pytest.mark.parametrize("parse", [parse_weather, parse_air, placed_messages])
def test_parsing_does_not_shrink_size_estimate_used_for_auto_broadcast(
    spark, sample_dir, parse
):
    def get_estimated_size(df) -> int:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    messages_df = read_table(spark, sample_dir, "air_messages")
    assert get_estimated_size(parse(messages_df)) >= get_estimated_size(messages_df)
