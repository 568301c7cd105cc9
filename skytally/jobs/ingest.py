"""Stage one: ingest responses from the two endpoints into the two raw topics.

A poll queries both endpoints for one city. Its responses are enriched with the city's name,
country and local time, and published keyed by city name. Responses that cannot be published
are written to the `failed_responses` table without failing the job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from skytally.operators import pairing
from skytally.operators.enrich import get_failed_responses, to_raw_messages, with_city
from skytally.operators.joins import union_with_label
from skytally.operators.ordered import with_preceding_max, with_row_number
from skytally.session import cached, materialize
from skytally.sources.tables import read_table, open_stored_topics
from skytally.sources.topics import FolderTopic, Topic, read_topics
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.workspace import Workspace

FAILURES_TABLE = "failed_responses"
PENDING_TABLE = "waiting_responses"

_ENRICHMENT_FIELDS_EXPR = (
    "json_tuple(msg_value, 'country', 'created_at') AS (country, created_at)"
)


def ingest_batch(
    cities: DataFrame,
    responses: Mapping[str, Topic],
    workspace: Workspace,
    *,
    sort: bool = False,
) -> None:
    """Publish all `responses` in one batch. There is no checkpoint, so a rerun republishes them.

    Kafka receives each city's messages in poll order; in a folder topic, message ids give the
    order. With `sort`, the files are also in poll order, for consumers that read them sequentially.
    They are range-partitioned by poll id, so a high-volume city is spread across all files.
    """
    paired = pairing.pair_responses(
        responses["weather"].read(), responses["air"].read()
    )
    _publish(paired, cities, workspace, sort=sort)


def ingest(
    cities: DataFrame,
    responses: Mapping[str, Topic],
    workspace: Workspace,
    *,
    patience: str | None = None,
    pace: RunPolicy = DRAIN,
) -> None:
    """Publish responses as they arrive, exactly once across restarts.

    The checkpoint stores the offsets and a delivery count per response, and `waiting_responses`
    buffers unpaired responses. Both are kept indefinitely unless `patience` sets a timeout. In that
    case, an air response that times out fails as 'unpaired', and a response that arrives more than
    `patience` behind the newest one fails as 'late'.
    """
    pending_table = workspace.snapshot_table(PENDING_TABLE)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        pending = pending_table.read() if pending_table.commits_made() else None
        with cached(pairing.group_by_poll(batch, pending)) as polls:
            overdue = pairing.is_overdue(polls, patience)
            _publish(
                pairing.get_resolved_responses(polls, overdue),
                cities,
                workspace,
                batch_id,
            )
            # Write this last so that a retried batch sees the same pending responses.
            pending_table.write(pairing.waiting_responses(polls, overdue), batch_id)

    deliveries = pairing.count_deliveries(
        responses["weather"].stream(), responses["air"].stream(), patience
    )
    run_streams(
        Stream(deliveries, process_batch, workspace.checkpoint("ingest"), "update"),
        pace=pace,
    )


def read_published_messages(workspace: Workspace) -> DataFrame:
    """Read the messages in both raw topics, with the country and local time added by enrichment."""
    return read_topics(workspace.topics("messages")).selectExpr(
        "topic",
        "message_id AS poll_id",
        "msg_time",
        "msg_key",
        _ENRICHMENT_FIELDS_EXPR,
        "msg_value",
    )


def read_in_delivery_order(topics: Mapping[str, FolderTopic]) -> DataFrame:
    """Read the raw messages as seen by a consumer that reads each topic's files sequentially.

    Each row has its `log_position`, its 1-based `key_position` among messages with the same key,
    and the `previous_poll_id` for that key. Null keys form a single group.
    """
    logs = {name: topic.read_with_positions() for name, topic in topics.items()}
    columns = (
        "topic",
        "message_id AS poll_id",
        "msg_key",
        _ENRICHMENT_FIELDS_EXPR,
        "log_position",
    )
    received = materialize(union_with_label("topic", logs).selectExpr(*columns))
    key_cols = ["topic", "msg_key"]
    entry = struct("log_position", "poll_id")
    numbered = materialize(
        with_row_number(received, key_cols, "log_position", "key_position")
    )
    with_previous = with_preceding_max(
        numbered, key_cols, "log_position", entry, "previous"
    )
    return with_previous.selectExpr(
        *numbered.columns, "previous.poll_id AS previous_poll_id"
    )


def ingest_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stored responses to the raw topics in one batch and return the messages."""
    workspace = Workspace.at(spark, out_dir)
    cities = read_table(spark, data_dir, "cities")
    ingest_batch(cities, open_stored_topics(spark, data_dir, "responses"), workspace)
    return read_published_messages(workspace).drop("msg_time")


def poll_order_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored responses in poll order and return their delivery order."""
    workspace = Workspace.at(spark, None)
    cities = read_table(spark, data_dir, "cities")
    ingest_batch(
        cities, open_stored_topics(spark, data_dir, "responses"), workspace, sort=True
    )
    return read_in_delivery_order(workspace.topics("messages"))


def _publish(
    paired: DataFrame,
    cities: DataFrame,
    workspace: Workspace,
    batch_id: str | None = None,
    *,
    sort: bool = False,
) -> None:
    with cached(with_city(paired, cities)) as responses:
        workspace.append_table(FAILURES_TABLE).write(
            get_failed_responses(responses), batch_id
        )
        for feed, topic in workspace.topics("messages").items():
            messages = to_raw_messages(responses.where(responses.topic == feed))
            topic.publish(
                messages.orderBy("message_id") if sort else messages, batch_id
            )
