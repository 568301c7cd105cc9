"""Test polling with mocked HTTP requests. URLs and responses are synthetic."""

import json
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

from skytally.jobs.ingest import ingest, read_published_messages
from skytally.jobs.poll import poll
from skytally.schemas import FEEDS, RESPONSE_SCHEMA
from skytally.sources import endpoints
from skytally.sources.topics import FolderTopic, read_topics
from tests.support import make_df, values


def test_poll_records_successes_http_errors_and_timeouts(
    spark, workspace, tmp_path, monkeypatch
):
    def fake_urlopen(url: str, timeout: float):
        if url == "https://air.test/2.0,5.0":
            raise HTTPError(url, 429, "Too Many Requests", None, None)
        if url == "https://weather.test/3.0,5.0":
            raise TimeoutError
        body = json.dumps({"dt": 0, "timezone": 0})
        return addinfourl(BytesIO(body.encode()), {}, url, 200)

    monkeypatch.setattr(endpoints, "urlopen", fake_urlopen)
    url_templates = (f"https://{feed}.test/{{lat}},{{lon}}" for feed in FEEDS)
    source = endpoints.Endpoints(*url_templates, tasks=1, cities_per_second=1)
    cities_df = make_df(
        spark, "cities", [(n, f"City {n}", "X", n, 5) for n in (1, 2, 3, 999)]
    )
    landing = {
        feed: FolderTopic(spark, str(tmp_path / feed), RESPONSE_SCHEMA)
        for feed in FEEDS
    }
    for _ in range(2):
        poll(cities_df, source, landing)

    responses_df = read_topics(landing)
    assert values(
        responses_df.where("poll_round = 1"), "city_id", "topic", "http_status"
    ) == [
        (1, "air", 200),
        (1, "weather", 200),
        (2, "air", 429),
        (2, "weather", 200),
        (3, "air", 200),
        (3, "weather", None),
    ]
    (first_fetched_at,), *_, (last_fetched_at,) = values(
        responses_df.where("poll_round = 1"), "fetched_at"
    )
    assert (last_fetched_at - first_fetched_at).total_seconds() > 1.5

    ingest(cities_df, landing, workspace)
    expected = [("air", "City 1"), ("weather", "City 1"), ("weather", "City 2")] * 2
    assert values(read_published_messages(workspace), "topic", "msg_key") == sorted(
        expected
    )
