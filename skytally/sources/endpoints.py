"""HTTP source: executors call the weather and air endpoints for each partition of cities.

The module is pickled by value into each task, so executors do not need this package installed.
"""

import sys
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ANSWERS = (
    "city_id bigint, feed string, fetched_micros bigint, http_status int, body string"
)


@dataclass(frozen=True)
class Endpoints:
    """Two URL templates with `{lat}` and `{lon}` placeholders, and their rate limits.

    Each of the `tasks` tasks fetches `cities_per_second` cities concurrently, at most once a second.
    """

    weather: str = field(repr=False)
    air: str = field(repr=False)
    tasks: int = 5
    cities_per_second: int = 10
    timeout_s: float = 10

    def ask(self, cities: DataFrame) -> DataFrame:
        """Fetch one row per city and `feed`. Requests that get no response have a null status.

        Every evaluation resends the requests, so persist the result before reusing it.
        """
        partitioned = cities.select("city_id", "latitude", "longitude").repartition(
            self.tasks
        )
        return partitioned.mapInPandas(self._ask_share, _ANSWERS)

    def _ask_share(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cities = (city for batch in batches for city in batch.itertuples(index=False))
        next_request_time = time.monotonic()
        with ThreadPoolExecutor(2 * self.cities_per_second) as pool:
            for city_batch in batched(cities, self.cities_per_second):
                time.sleep(max(next_request_time - time.monotonic(), 0))
                next_request_time = time.monotonic() + 1
                requests = [
                    (*city, feed) for city in city_batch for feed in ("weather", "air")
                ]
                yield pd.DataFrame(
                    pool.map(lambda request: self._fetch(*request), requests)
                )

    def _fetch(self, city_id: int, lat: float, lon: float, feed: str) -> tuple:
        url = getattr(self, feed).format(lat=lat, lon=lon)
        try:
            with urlopen(url, timeout=self.timeout_s) as response:
                status, body = response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            status, body = error.code, str(error.reason)
        except (OSError, HTTPException):
            status, body = None, None
        return city_id, feed, time.time_ns() // 1000, status, body
