"""Generate small synthetic test tables with a high proportion of edge cases.

Values are sampled from short lists, so ties, boundary values, window boundaries and nulls often
occur together. The data is skewed, with one city holding a third of the rows. IDs span the full
64-bit range, and many payloads are deliberately corrupted.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from skytally.schemas import POLLUTANTS
from tests.support import write_tables

COUNTRIES = ["Aland", "Aland", "aland", "Bé, Union of", "", None]
NAMES = ["Oé", "Oé", " OÉ ", 'Po "Old"', "Unknown", "", "\U0001f600", "～", None]
CLUSTER_CENTRES = [
    (10, 20),
    (10.3, 20.3),
    (-45, 179.9),
    (-45, -179.9),
    (89.8, 0),
    (89.8, 150),
    (0, 0),
]
TEMPERATURES = [10.1, 10.1, 10.11, 20.1, 20.11, 0.1, -0.01, 60, 60.01, -90, -260, None]
CONCENTRATIONS = [
    0,
    0.005,
    12,
    12.05,
    12.1,
    35.39,
    35.4,
    35.41,
    54.5,
    88.885,
    150,
    300,
    5000,
    -9999,
    None,
]
GAP_MINUTES = [0, 0.01, 30, 60, 60, 60, 120, 180, 181, 420]
INVALID_VALUES = [
    None,
    "85",
    "85.5",
    "-3",
    "",
    85.9,
    7.0,
    2**31,
    0,
    True,
    [],
    {},
    [{}],
    [1],
    "x",
]
TIMESTAMP_STRINGS = [
    "2024-04-07 02:30:00",
    "2024-10-06 02:30:00",
    "2024-4-7 2:3:4",
    "2024-02-30 00:00:00",
    "2024-04-07T02:30:00",
    "1000-01-01 00:00:00",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    " {} ",
    "[]",
    "null",
    "7",
    "<html>",
    '{"city": "A"',
    '{"city": "A"} x',
    '{"city": "A"},{}',
    '{"city": "A",}',
    '{"lat": NaN}',
    '{"a": {"b": 1, "b": 2}}',
]

_FEED_START = datetime(2024, 4, 6, 23, 54)
_HISTORY_START = datetime(2024, 4, 3)


def write_messy_tables(output_dir: Path, seed: int = 0) -> str:
    generator = _MessyDataGenerator(seed)
    return write_tables(
        output_dir,
        cities=generator.cities,
        city_csv_lines=generator.csv_lines(),
        weather_responses=generator.responses(generator.weather_body),
        air_responses=generator.responses(generator.air_body),
        weather_messages=generator.messages(
            lambda: generator.weather_body() | generator.stamps(), 40
        ),
        air_messages=generator.messages(
            lambda: generator.air_body() | generator.stamps(), 30
        ),
        weather_summaries=generator.messages(
            lambda: generator.weather_values() | generator.stamps(), 9
        ),
        air_summaries=generator.messages(
            lambda: generator.air_values() | generator.stamps(), 9
        ),
        weather_history=generator.history(generator.weather_values),
        air_history=generator.history(generator.air_values),
    )


class _MessyDataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        places = [(self.choice(COUNTRIES), self.choice(NAMES)) for _ in range(40)]
        self.places = places + [("Aland", "Hub")] * 20
        self.cities = [
            (city_id, name, country, *self.position())
            for city_id, (country, name) in zip(self.ids(120), self.places * 2)
        ]

    def ids(self, count: int) -> list[int]:
        bases = (-(2**63), -(2**22), 0, 2**44, 2**63 - 2**24)
        ids = set()
        while len(ids) < count:
            ids.add(self.choice(bases) + self.randrange(2**24))
        return self.sample(sorted(ids), count)

    def position(self) -> tuple[float | None, float | None]:
        if self.random() < 0.15:
            return self.choice(
                [(None, 1), (999, 1), (90, 10), (90, -70), (5, 180), (5, -180)]
            )
        jitter = self.choice([0, 0.00002, 0.2, 0.6])
        return tuple(
            round(x + self.uniform(-jitter, jitter), 6)
            for x in self.choice(CLUSTER_CENTRES)
        )

    def csv_lines(self) -> list[tuple]:
        names = [
            "Hub",
            "Oé",
            '"Po ""Old"""',
            '"a,b"',
            '""',
            "",
            'x"y',
            '"open',
            '"a"b',
            " Hub",
        ]
        countries = ["Aland", '"Bé, Union of"', "", "one,too many"]
        numbers = ["1.5", "-90", "+7", '"2.25"', "0"] * 4 + [
            "180.5",
            "NaN",
            "1e1",
            "",
            " 1",
            "1.",
        ]
        lines = [
            ",".join(map(self.choice, (names, countries, numbers, numbers)))
            for _ in range(150)
        ]
        lines += ["", "name,country_name,latitude,longitude", "too,few", " "]
        return list(zip(self.ids(len(lines)), lines))

    def stamps(self) -> dict:
        country, city = self.choice(self.places)
        return {
            "country": country,
            "city": city,
            "created_at": self.choice(TIMESTAMP_STRINGS),
        }

    def weather_values(self) -> dict:
        lat, lon = self.position()
        return {
            "neighbourhood": self.choice(["Ward", None]),
            "temperature": self.choice(TEMPERATURES),
            "feels_like_temp": self.choice([1.5, None]),
            "wind_speed": self.choice([0, 2.5, 2.5, 120, 999.9, -1, None]),
            "humidity": self.choice([0, 55, 100, 255, None]),
            "pressure": self.choice([849, 850, 1013, 1100]),
            "cloud_cover": self.choice([0, 101]),
            "visibility": self.choice([-1, 10000]),
            "lat": lat,
            "lon": lon,
        }

    def air_values(self) -> dict:
        lat, lon = self.position()
        concentrations = {name: self.choice(CONCENTRATIONS) for name in POLLUTANTS}
        source_aqi = self.choice([0, 1, 1.49, 2.5, 5, 5.2, None])
        return concentrations | {"source_aqi": source_aqi, "lat": lat, "lon": lon}

    def weather_body(self) -> dict:
        kelvin = [273.15, 275.825, 283.16, 283.17, 263.14, 20.5]
        return {
            "coord": dict(zip(("lat", "lon"), self.position())),
            "main": {
                "temp": self.choice(kelvin),
                "feels_like": self.choice(kelvin),
                "humidity": self.choice([40, 41, -9999]),
                "pressure": 1013,
            },
            "wind": {"speed": self.choice([2.675, 0.125, 0.375, 3])},
            "clouds": {"all": 20},
            "visibility": 2**31 - 1,
            "dt": self.choice([0, 1712457000, 1712457001, 1728181800, 253402300799]),
            "timezone": self.choice([0, 19800, -18000]),
            "name": 'Source: "x" \\ 5',
        }

    def air_body(self) -> dict:
        components = {name: self.choice(CONCENTRATIONS) for name in POLLUTANTS}
        return {
            "coord": dict(zip(("lat", "lon"), self.position())),
            "list": [
                {"main": {"aqi": self.randint(1, 5)}, "components": components},
                [None, 1],
            ],
        }

    def payload(self, document: dict) -> str | None:
        """Serialise the document to JSON, often removing or replacing one value at any depth."""
        if self.random() < 0.08:
            return self.choice(MALFORMED_PAYLOADS)
        if self.random() < 0.4:
            parent = document
            key = self.choice(list(document))
            while isinstance(parent[key], dict | list) and self.random() < 0.7:
                parent = parent[key]
                key = 0 if isinstance(parent, list) else self.choice(list(parent))
            parent[key] = self.choice(INVALID_VALUES)
            if self.random() < 0.35:
                del parent[key]
        return json.dumps(document, ensure_ascii=self.random() < 0.5)

    def responses(self, make_body) -> list[tuple]:
        rows = []
        for poll_id in self.sample(range(300), 270):
            city_id = self.choice([*self.cities, (7,)])[0]
            seconds = self.randrange(0, 600, 30) + poll_id % 2 / 4
            fetched_at = _FEED_START + timedelta(seconds=seconds)
            status = self.choice([200] * 9 + [429, 500, None])
            body = self.payload(make_body() | self.choice([{}, {}, self.stamps()]))
            rows += [
                (poll_id, city_id, poll_id % 3, fetched_at, status, body)
            ] * self.randint(1, 2)
        return rows

    def messages(self, make_document, minutes: int) -> list[tuple]:
        rows = []
        for index, message_id in enumerate(sorted(self.ids(700))):
            delay = self.choice([0] * 6 + [0.000001, 30, 30.000001, 150, 400])
            sent_at = _FEED_START + timedelta(
                seconds=index * minutes * 2 // 700 * 30 - delay
            )
            key = self.choice(
                [self.choice(self.places)[1], f"rare {self.randrange(60)}"]
            )
            rows.append((message_id, sent_at, key, self.payload(make_document())))
        return self.sample(rows, len(rows))

    def history(self, make_values) -> list[dict]:
        rows = []
        for country, city in self.places:
            event_time = _HISTORY_START + timedelta(days=self.randrange(4))
            values = make_values()
            for _ in range(70):
                event_time += timedelta(minutes=self.choice(GAP_MINUTES))
                values = make_values() if self.random() < 0.3 else values
                created_at = self.choice(
                    [event_time] * 40 + [None, datetime(1969, 12, 31, 23, 30)]
                )
                rows.append(
                    values
                    | {"country": country, "city": city, "created_at": created_at}
                )
        return [
            row | {"row_id": row_id} for row, row_id in zip(rows, self.ids(len(rows)))
        ]
