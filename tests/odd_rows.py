"""Small extracts sampled from pools of edge-case values, to test edge cases in combination.

All data is synthetic, including the tokens and the deliberately malformed response bodies.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from perigee.sources.recording import RECORDED_ON, RECORDED_URL
from tests.builders import approach, description, entry, response

BATCH_DATES = [
    date(2024, 12, 23) + timedelta(days=days) for days in (0, 7, 14, 17, 21, 35)
]

IDS = [1, 2, 3, 7, 7, 7, 40, 2**31, 10**18 - 1]
ID_STRINGS = [
    *map(str, IDS * 2),
    *(" 007 ", "03", "99", "7.5", "-7", "+7", "7\n", "٧", "", "1" * 19, None),
]
TIMESTAMPS = [
    "1969-12-31 23:59:59.999",
    "1970-01-01 00:00:00",
    "1970-01-01 00:29:59.999",
    "2024-03-09 02:30:00",
    "2024-03-10 02:30:00",
    "2024-03-10 02:40:00",
    "2024-03-10 02:50:00.001",
    "2024-03-10 03:00:00",
    "2024-03-11 03:00:00.001",
    "2024-09-01 23:59:59.5",
    "2024-09-30 00:00:00",
    "2024-11-03 01:30:00",
    "2024-12-30 00:00:00",
    "2024-12-30 12:00:00",
    "2024-12-31 23:45:00",
    "2025-01-01 00:15:00",
    "2025-01-06 23:59:59.999",
    "2025-01-07 00:00:00",
]
FEED_DATES = ["2025-01-02", "2024-12-31", "2025-01-01"]
EXTREME_TIMESTAMPS = ["1900-01-01 00:00:00.001", "2200-12-31 23:59:59.999"]
NUMBERS = [1000.0, 1000.0, 2.5, 7.0, 0.0, -3.0, 9e6, None]
NUMERIC_STRINGS = [
    *("1000.0", "1e3", " 2.5 ", "+7", "0", "-3", "9E+06") * 2,
    *("NaN", "Infinity", "1e999", "1,5", ".5", "5.", "1d", "0x10", "\t1", "", None),
]
NAMES = ["Ada", "Ada", "ada", " Ada", "", "Zoë", "Zoë", 'a "b"\n\U0001fa90', None]
MAGNITUDES = [20.0, 20.0, 22.1, 22.100000001, 15.0, -1.0, None]
DIAMETERS = [
    (0.1, 0.2),
    (0.1, 0.2),
    (3.0, 1.0),
    (0.0, 0.0),
    (-1.0, 0.5),
    (-1.0, 1.2),
    (None, 1.0),
]
ORBITING_BODIES = ["Earth", "Earth", "Earth", "earth", "Earth ", "Mars", None]
FLAGS = [True, True, False, None]
ERROR_BODY = '{"error":{"code":1}}'
INVALID_RESPONSE_BODIES = [
    None,
    "",
    " ",
    "[]",
    "[{}]",
    "null",
    "7",
    '"x"',
    "{}",
    "<html>",
    ERROR_BODY,
]
TABLE_NAMES = ["close_approach_data"] * 3 + ["Close_Approach_Data", "other"]
ORBITS = [
    *(
        {"family": {"code": code}, "uncertainty": 4}
        for code in (" F1", "", 7, {"a": "b"}, None)
    ),
    *(
        {"family": ["F1"], "uncertainty": value}
        for value in (" 07 ", 7.0, -7, "x", True, 10**18)
    ),
    *("text", [], None, {"deep": [[[[[{"deeper": [[[[[None, 1]]]]], "none": {}}]]]]]}),
]
SECTORS = [2, 10]
HTTP_STATUS_CODES = [200] * 12 + [429, 500, None]


class EdgeCaseRowGenerator:
    """Generates all extracts deterministically from a single seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def extracts(self) -> dict[str, list[dict]]:
        table_specs = {
            "feed_responses": (self._feed_response, 60),
            "lookup_responses": (self._lookup_response, 70),
            "approach_records": (self._approach_record, 200),
            "asteroid_records": (self._asteroid_record, 80),
            "stored_approaches": (self._stored_approach, 90),
            "run_log": (self._run, 14),
        }
        tables = {
            name: [make_row(n + 1) for n in range(size)]
            for name, (make_row, size) in table_specs.items()
        }
        for rows in tables.values():
            rows += self._random.choices(rows, k=len(rows) // 5)
            self._random.shuffle(rows)
        stored_ids = self._random.sample(sorted({*IDS, 5, 6}), 6)
        return tables | {
            "stored_asteroids": [
                self._stored_asteroid(asteroid_id) for asteroid_id in stored_ids
            ],
            "sky_sectors": [{"sector_id": sector} for sector in SECTORS],
            "http_exchanges": self._exchanges(),
        }

    def _exchanges(self) -> list[dict]:
        """Generate paginated and lookup responses with occasional one-day or permanent failures."""
        responses = []
        for sector in SECTORS:
            for start in (
                date(2024, 12, 16) + timedelta(weeks=week) for week in range(8)
            ):
                window = f"start_date={start}&end_date={start + timedelta(days=7)}"
                responses += self._chain(
                    f"feed?{window}&sector={sector}", self._feed_page
                )
            responses += self._chain(
                f"neo/browse?size=20&sector={sector}", self._catalogue_page
            )
        for asteroid_id in set(IDS):
            body = self._description([str(asteroid_id)] * 5 + ["7"])
            responses += self._replies(f"{RECORDED_URL}/neo/{asteroid_id}", body, None)
        exchanges = [
            row | {"exchange_id": exchange_id}
            for exchange_id, row in enumerate(responses)
        ]
        return exchanges[::-1] + exchanges[::3]

    def _feed_page(self) -> dict:
        entries = self._some(self._entry, 3)
        return {"near_earth_objects": self._pick([entries, {FEED_DATES[0]: entries}])}

    def _catalogue_page(self) -> dict:
        return {"objects": self._some(lambda: self._description([*ID_STRINGS, 7]), 9)}

    def _chain(self, resource: str, make_page) -> list[dict]:
        page_param = self._pick(["&page=", "&page=", "&page=", "&after=a%2Fb+"])
        first_url = f"{RECORDED_URL}/{resource}"
        urls = [
            first_url,
            *(f"{first_url}{page_param}{n}" for n in range(self._random.randint(0, 2))),
        ]
        responses = []
        for url, next_url in zip(
            urls, [*urls[1:], self._pick([None, first_url, urls[-1]])]
        ):
            link = next_url and f'<{first_url}>; rel="prev", <{next_url}>; rel="next"'
            responses += self._replies(url, make_page(), link)
        return responses

    def _replies(self, url: str, document: dict, link: str | None) -> list[dict]:
        first_day, second_day = (
            {"answered_at": datetime.combine(day, time(9))} for day in RECORDED_ON
        )
        ok = {
            "url": url,
            "status": 200,
            "link": link,
            "body": json.dumps(document),
        } | first_day
        retryable = ok | {
            "status": self._pick([None, 429, 599]),
            "retry_after": "999999999",
        }
        truncated = ok | {"body": ok["body"][:-1]}
        first_day_failures = [
            [retryable] * 5 + [ok, ok | second_day],
            [truncated, ok, retryable | second_day, ok | second_day],
        ]
        successes = [
            [ok],
            [retryable] * 4 + [ok],
            [ok, ok | second_day | {"link": None}],
        ]
        return self._pick(successes * 12 + first_day_failures * 2 + [[truncated]])

    def _some(self, make_item, max_items: int) -> list:
        return [make_item() for _ in range(self._random.randint(0, max_items))]

    def _with_holes(self, fields: dict) -> dict:
        """Randomly drop a small fraction of fields or set them to null."""
        rand = self._random.random
        retained_fields = {
            name: value for name, value in fields.items() if rand() > 0.04
        }
        return {
            name: value if rand() > 0.04 else None
            for name, value in retained_fields.items()
        }

    def _approach(self, timestamps=TIMESTAMPS, numbers=NUMERIC_STRINGS) -> dict:
        record = approach(
            self._pick(timestamps), self._pick(numbers), self._pick(numbers)
        )
        return self._with_holes(record | {"orbiting_body": self._pick(ORBITING_BODIES)})

    def _entry(self) -> dict:
        approaches = self._some(
            lambda: self._approach(numbers=[*NUMERIC_STRINGS, 7, -3]), 3
        )
        record = entry(self._pick([*ID_STRINGS, 7, -7]), *approaches)
        return self._with_holes(record | {"name": self._pick(NAMES)})

    def _description(self, ids: list) -> dict:
        record = description(*map(self._pick, (ids, NAMES, MAGNITUDES, DIAMETERS)))
        record["is_potentially_hazardous_asteroid"] = self._pick(FLAGS)
        history = self._some(lambda: self._approach(TIMESTAMPS + EXTREME_TIMESTAMPS), 9)
        return self._with_holes(record | {"close_approach_data": history})

    def _response(self, response_id: int, document: dict) -> dict:
        text = json.dumps(
            document, indent=self._pick([None, 1]), ensure_ascii=self._pick(FLAGS)
        )
        body = self._pick(
            [text] * 10
            + [f"\n {text} ", text[:-1], self._pick(INVALID_RESPONSE_BODIES)]
        )
        row = response(
            response_id, self._pick(BATCH_DATES), body, self._pick(HTTP_STATUS_CODES)
        )
        row["request_url"] += self._pick(["", "&api_key=", "&API_KEY=a&my_api_key=b#c"])
        jitter = timedelta(microseconds=self._pick([0, 1, 999]))
        return row | {
            "fetched_at": datetime.fromisoformat(self._pick(TIMESTAMPS)) + jitter
        }

    def _feed_response(self, response_id: int) -> dict:
        days = self._random.sample(FEED_DATES, self._pick([0, 2, 3]))
        by_date = self._with_holes({day: self._some(self._entry, 3) for day in days})
        objects = self._pick([by_date, by_date, self._some(self._entry, 3)])
        envelope = {
            "element_count": self._pick([0, 2, 3]),
            "near_earth_objects": objects,
        }
        return self._response(response_id, self._with_holes(envelope))

    def _lookup_response(self, response_id: int) -> dict:
        extras = [
            {},
            {"Name": 1},
            {"a": {"b": [[1, "1"], [], [None, {"c": True}]]}},
            {"a.b": {}},
        ]
        document = self._description([*ID_STRINGS, 7]) | self._pick(extras)
        document |= {"orbit": ORBITS[response_id % len(ORBITS)]}
        return self._response(response_id, document) | {
            "requested_id": self._pick(ID_STRINGS[:-1])
        }

    def _approach_record(self, record_id: int) -> dict:
        metadata = {"record_id": record_id, "extraction_date": self._pick(BATCH_DATES)}
        return (
            metadata | {"neo_reference_id": self._pick(ID_STRINGS)} | self._approach()
        )

    def _asteroid_record(self, record_id: int) -> dict:
        metadata = {"record_id": record_id, "extraction_date": self._pick(BATCH_DATES)}
        return metadata | self._description(ID_STRINGS)

    def _stored_approach(self, row_number: int) -> dict:
        return {
            "neo_reference_id": self._pick(IDS),
            "relative_velocity": self._pick(NUMBERS),
            "miss_distance": self._pick(NUMBERS),
            "approach_datetime": datetime.fromisoformat(self._pick(TIMESTAMPS)),
            "extraction_date": self._pick(
                [date(2023, 12, 31), date(2024, 1, 1), *BATCH_DATES[:3]]
            ),
        }

    def _stored_asteroid(self, asteroid_id: int) -> dict:
        min_diameter, max_diameter = self._pick(DIAMETERS)
        return {
            "neo_reference_id": asteroid_id,
            "name": self._pick(NAMES),
            "catalog_url": self._pick(["https://catalog.invalid", None]),
            "is_potentially_hazardous_asteroid": self._pick(FLAGS),
            "absolute_magnitude_h": self._pick(MAGNITUDES),
            "estimated_diameter_min": min_diameter,
            "estimated_diameter_max": max_diameter,
            "approaches_to_earth": self._pick([0, 1, 2]),
        }

    def _run(self, run_id: int) -> dict:
        start = date(2024, 12, 30) - timedelta(
            weeks=self._pick([0, 1, 2, 3, 8, 42, 43])
        )
        return {
            "run_id": run_id,
            "table_name": self._pick(TABLE_NAMES),
            "start_date": start,
            "end_date": start + timedelta(days=7),
            "started_at": datetime(2025, 1, 1),
            "status": self._pick(
                ["completed", "completed", "Completed", "failed", None]
            ),
        }
