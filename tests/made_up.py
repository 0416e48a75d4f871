"""Synthetic test data. Malformed values are intentional."""

import datetime as dt
import itertools
import json
import math
import random
import re
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarmac.ml.features import CATEGORICAL_FEATURES, FEATURES
from tarmac.ml.forest import Node
from tarmac.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

NOON = dt.datetime(2024, 12, 11, 12, tzinfo=dt.UTC)

# The last two airport codes sort in opposite orders by code point and by UTF-16 code unit.
_AIRPORT_CODES = [
    "HUB",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "hub",
    "HUB ",
    "A-A",
    "A",
    "",
    None,
    "Ａ",
    "\U0001f6eb",
]
_CARRIER_CODES = ["X1", "X1", "Y2", "Z3", "x1", " X1", "", None]
_TAIL_NUMBERS = ["N1", "N2", "N3", "N4", "n1", "Ñ5", "", None]
_DELAYS = [
    -40.0,
    -15.01,
    -15.0,
    -3.0,
    -0.0,
    0.0,
    5.5,
    14.0,
    15.0,
    29.99,
    30.0,
    45.0,
    60.0,
    95.0,
    240.0,
    700.0,
]
_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
_NUMBER_INPUTS = [
    "5",
    "-7.9",
    " 12 ",
    "+.5",
    "1e2",
    "90",
    "40000",
    "1e999",
    "1d",
    "nan",
    "7,5",
    "\t3",
    "",
    None,
]
_VALID_DATE_INPUTS = [
    "2024-12-11",
    "2024-02-29",
    "20241225",
    "2024-12-15T23:15:00-08:00",
    "1500-03-01",
    "9999-12-31",
]
_INVALID_DATE_INPUTS = [
    "2024-02-30",
    "2024-1211",
    " 2024-12-11",
    "2024-12-11 ",
    "2024",
    "0000-01-01",
    "",
    None,
]
_WRONG_TYPE_VALUES = [None, "n/a", "12", True, 2.5, 7310, 2**31 - 1, [1], {"a": 1}]
_MALFORMED_JSON = [
    "",
    "  ",
    "null",
    "[]",
    "12",
    "ping",
    '{"UUID": "cut',
    '{"Dest": "AAA"} more',
    '[{"Dest": "AAA"}]',
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Columns missing from a row are null."""
    for name, rows in tables.items():
        columns = re.findall(r"(\w+) ([\w<>]+)", TABLE_SCHEMAS[name])
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        temp_path = folder / f"{name}.parquet" / "_unfinished"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4()}.parquet"))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def message(message_id: int, request_id: str | None, **overrides: object) -> dict:
    fields = {
        "UUID": request_id,
        "Timestamp": "2024-12-11T12:00:00",
        "Carrier": "X1",
        "Origin": "HUB",
        "Dest": "AAA",
        "FlightNum": None,
        "FlightDate": "2024-12-12",
        "DepDelay": 5.0,
        "Distance": 500.0,
        "DayOfMonth": 12,
        "DayOfWeek": 3,
        "DayOfYear": 347,
    }
    return {
        "message_id": message_id,
        "appended_at": NOON,
        "payload": json.dumps(fields | overrides),
    }


def make_stump(threshold: float = 30.0) -> list[dict]:
    """Build a decision stump: class 1 if the departure delay is at most `threshold`, class 3 if greater or null."""
    split = {
        "node_kind": "number",
        "feature": "dep_delay",
        "threshold": threshold,
        "left_child": 1,
        "right_child": 2,
    }
    return [
        _make_leaf(0, 0, [0, 1, 0, 1]) | split,
        _make_leaf(0, 1, [0, 1, 0, 0]),
        _make_leaf(0, 2, [0, 0, 0, 1]),
    ]


def make_edge_case_tables(seed: int = 7, size: int = 900) -> dict[str, list[dict]]:
    """Generate all warehouse tables with duplicate, boundary and invalid values, and a third of rows on a hot key."""
    rng = _RandomDataGenerator(seed)
    flights = [rng.flight(flight_id) for flight_id in rng.ids(size)]
    return {
        "flights": flights,
        "history_lines": [
            {"line_id": i, "raw_line": rng.history_line(flights)}
            for i in rng.ids(size // 2)
        ],
        "route_distances": [
            {
                "origin": origin,
                "dest": dest,
                "distance": rng.choice(
                    [100.0, 250.0, 510.5, 2000.0, 0.0, *_NOT_FINITE]
                ),
            }
            for origin, dest in itertools.product(_AIRPORT_CODES, repeat=2)
            if None not in (origin, dest) and rng.random() < 0.5
        ],
        "distance_lines": [
            {"line_id": i, "raw_line": rng.distance_line()} for i in rng.ids(60)
        ],
        "request_forms": [rng.form(form_id) for form_id in rng.ids(size // 3)],
        "request_messages": [
            rng.message(message_id) for message_id in rng.ids(size // 2)
        ],
        "stored_responses": [
            rng.response(f"id-{i}", flights) for i in range(1, size // 3, 3)
        ],
        "status_polls": [
            {"request_id": rng.request_id(), "polled_at": rng.moment()}
            for _ in range(size)
        ],
        "search_requests": [
            rng.search(search_id, flights) for search_id in rng.ids(size // 3)
        ],
        "airplanes": [rng.airplane() for _ in range(size // 6)],
        "airlines": [
            {
                "carrier": rng.choice(_CARRIER_CODES),
                "airline_name": rng.choice(["Äir", None]),
            }
            for _ in range(7)
        ],
        "forest_nodes": [
            node
            for tree_id in (3, 5, 2**40)
            for node in rng.tree(tree_id, itertools.count(tree_id, 7), 4)
        ],
    }


def _make_leaf(tree_id: int, node_id: int, class_counts: list[float]) -> dict:
    return Node(tree_id, node_id, "leaf", "", 0.0, [], -1, -1, class_counts)._asdict()


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-(2**40), 2**40), count - 2) + [-(2**63), 2**63 - 1]

    def skewed(self, values: list) -> object:
        return values[0] if self.random() < 0.4 else self.choice(values)

    def mostly(self, value: object, alternatives: list | tuple = (None,)) -> object:
        return value if self.random() < 0.93 else self.choice(alternatives)

    def request_id(self) -> str:
        return self.skewed(["undefined", "ID-1", *(f"id-{i}" for i in range(60))])

    def moment(self) -> dt.datetime:
        step = self.choice([self.randrange(400), self.randrange(3000)])
        return NOON + dt.timedelta(
            seconds=15 * step, microseconds=self.choice([0, 0, 1])
        )

    def flight(self, flight_id: int) -> dict:
        use_hot_key = self.random() < 1 / 3
        day = dt.date(2024, 9, 30) + dt.timedelta(
            0 if use_hot_key else self.choice([-200, -95, -31, *range(-8, 5)])
        )
        departure = dt.datetime.combine(day, dt.time(8), dt.UTC)
        if not use_hot_key:
            departure += dt.timedelta(
                minutes=15 * self.randrange(70), microseconds=self.choice([0, 0, 0, 1])
            )
        key = {
            "carrier": self.skewed(_CARRIER_CODES),
            "flight_num": "1",
            "tail_num": "N1",
            "origin": "HUB",
            "dest": "AAA",
        }
        if not use_hot_key:
            key |= {
                "flight_num": self.choice(["1", "01", "2", "10", "", None]),
                "tail_num": self.choice(_TAIL_NUMBERS),
            }
            key |= {
                "origin": self.skewed(_AIRPORT_CODES),
                "dest": self.skewed(_AIRPORT_CODES),
            }
        return key | {
            "flight_id": flight_id,
            "flight_date": self.mostly(day),
            "crs_dep_time": self.mostly(departure),
            "crs_arr_time": self.mostly(
                departure + dt.timedelta(minutes=self.choice([-15, 0, 30, 45, 60, 180]))
            ),
            "dep_time": self.choice(
                [
                    "0000",
                    "0815",
                    "2359",
                    "2400",
                    "2401",
                    "0860",
                    "815",
                    "0815\n",
                    "",
                    None,
                ]
            ),
            "dep_delay": self.mostly(self.choice(_DELAYS), _NOT_FINITE),
            "arr_delay": self.mostly(self.choice(_DELAYS), _NOT_FINITE),
            "weather_delay": self.choice([None] * 12 + _DELAYS + _NOT_FINITE),
            "air_time": self.mostly(50.0, _NOT_FINITE),
            "distance": self.mostly(
                self.choice([0.0, 100.0, 110.0, 250.0, 500.0, 2000.0]), _NOT_FINITE
            ),
            "day_of_month": self.mostly(day.day, [None, 0]),
            "day_of_week": self.mostly(day.isoweekday(), [None, 0]),
            "day_of_year": self.mostly(day.timetuple().tm_yday, [None, -1]),
        }

    def damaged(self, record: dict) -> str:
        if self.random() < 0.05:
            return self.choice(_MALFORMED_JSON)
        if self.random() < 0.3:
            record[self.choice(list(record))] = self.choice(_WRONG_TYPE_VALUES)
        if self.random() < 0.1:
            del record[self.choice(list(record))]
        return json.dumps(
            record
            | self.mostly({}, [{"Source": {"Origin": "nested"}}, {"origin": "lower"}])
        )

    def history_line(self, flights: list[dict]) -> str:
        flight = self.choice([self.choice(flights), self.flight(0)])
        pacific_tz = dt.timezone(dt.timedelta(hours=-8))
        midnight = flight["flight_date"] and dt.datetime.combine(
            flight["flight_date"], dt.time(), dt.UTC
        )
        timestamps = {
            "FlightDate": midnight,
            "CRSDepTime": flight["crs_dep_time"],
            "CRSArrTime": flight["crs_arr_time"],
        }
        copied_columns = (
            "carrier",
            "origin",
            "dest",
            "flight_num",
            "distance",
            "day_of_month",
            "day_of_week",
            "day_of_year",
        )
        return self.damaged(
            {
                name: timestamp and timestamp.astimezone(pacific_tz).isoformat()
                for name, timestamp in timestamps.items()
            }
            | {name.title().replace("_", ""): flight[name] for name in copied_columns}
            | {
                name: self.mostly(self.choice(_DELAYS), _NOT_FINITE)
                for name in ("DepDelay", "ArrDelay")
            }
        )

    def distance_line(self) -> str:
        codes = ["HUB", "AAA", '"BBB"', '"C, c"', " HUB", ""]
        line = f"{self.choice(codes)},{self.choice(codes)},{self.choice(_NUMBER_INPUTS) or ''}"
        return self.mostly(
            line, ["", "Origin,Dest,Distance", "HUB,AAA", "HUB,AAA,5,mi"]
        )

    def form(self, form_id: int) -> dict:
        base_time = dt.datetime(2024, 9, 30, 8, 30, tzinfo=dt.UTC) + dt.timedelta(
            days=self.choice([0, 0, 1, 25, 30, 30])
        )
        return {
            "form_id": form_id,
            "received_at": base_time
            + dt.timedelta(
                minutes=15 * self.randrange(4), microseconds=self.choice([0, 0, 1])
            ),
            "request_id": self.choice([None, "", self.request_id()]),
            "dep_delay": self.choice(_NUMBER_INPUTS),
            "carrier": self.skewed(_CARRIER_CODES),
            "flight_date": self.choice(_VALID_DATE_INPUTS * 5 + _INVALID_DATE_INPUTS),
            "origin": self.skewed(_AIRPORT_CODES),
            "dest": self.skewed(_AIRPORT_CODES[1:]),
            "flight_num": self.choice(["1", None]),
        }

    def message(self, message_id: int) -> dict:
        if self.random() < 1 / 3:
            return message(message_id, "undefined", DepDelay=self.choice([0.0, -0.0]))
        base_message = message(
            message_id,
            self.mostly(self.request_id(), ["", None]),
            Timestamp=self.mostly(
                self.moment().replace(tzinfo=None).isoformat(),
                [None, "2024-02-30T10:00:00"],
            ),
            Carrier=self.skewed(_CARRIER_CODES),
            Origin=self.skewed(_AIRPORT_CODES),
            Dest=self.choice(_AIRPORT_CODES),
            FlightDate=self.mostly(
                self.choice(_VALID_DATE_INPUTS), _INVALID_DATE_INPUTS
            ),
            DepDelay=self.mostly(
                self.choice([*_DELAYS, 32767.9, -32768.9, 32768.0]), _NOT_FINITE
            ),
            DayOfWeek=self.mostly(self.randrange(7), [127, 128, 2**31 - 1]),
        )
        payload = self.damaged(
            json.loads(base_message["payload"])
            | self.mostly({}, [{"Prediction": 3, "Route_index": 2}])
        )
        return base_message | {
            "appended_at": self.moment(),
            "payload": self.mostly(payload),
        }

    def response(self, request_id: str, flights: list[dict]) -> dict:
        flight = self.choice(flights)
        day = flight["flight_date"]
        departure = flight["crs_dep_time"]
        copied_columns = (
            "carrier",
            "origin",
            "dest",
            "distance",
            "day_of_month",
            "day_of_year",
        )
        return {name: flight[name] for name in copied_columns} | {
            "request_id": request_id,
            "day_of_week": self.choice([0, 3, 6, 127, None]),
            "dep_delay": self.choice([-20, 0, 45, None]),
            "search_timestamp": departure
            and departure + dt.timedelta(microseconds=self.choice([-(10**10), 0, 1])),
            "flight_date": day
            and dt.datetime.combine(day, dt.time(self.choice([0, 23])), dt.UTC),
            "route": "stale",
            "prediction": self.choice([0, 1, 2, 3, -1, 9, None]),
        }

    def airplane(self) -> dict:
        return {
            "tail_num": self.skewed(
                [tail_num for tail_num in _TAIL_NUMBERS if tail_num != "N2"]
            ),
            "manufacturer": self.skewed(["Acme", "ACME", "Zenith", "", None]),
            "model_name": self.skewed(["A-1", "A-2", None]),
            "build_year": self.choice([None, 0, 1925, 2004, 2019] * 9 + [2025]),
        }

    def search(self, search_id: int, flights: list[dict]) -> dict:
        target = self.choice(flights) | {
            "manufacturer": "Acme",
            "model_name": self.choice(["A-1", "A-%"]),
        }
        fields = (
            "carrier",
            "origin",
            "dest",
            "flight_date",
            "tail_num",
            "flight_num",
            "manufacturer",
            "model_name",
        )
        page_kind = self.choice(["flights", "flights", "flight", "airplanes"])
        fill_rate = 0.9 if page_kind == "flight" else self.choice([0, 0.2, 0.5])
        return {
            field: (
                str(target[field] or "")
                if self.random() < fill_rate
                else self.choice(["", None])
            )
            for field in fields
        } | {
            "search_id": search_id,
            "page_kind": page_kind,
            "start_offset": self.skewed([None, -15, 0, 3, 120, 800, 2**31 - 1]),
            "end_offset": self.mostly(
                self.skewed([None, -20, 0, 10, 140]), [2**31 - 1]
            ),
        }

    def tree(self, tree_id: int, node_ids: itertools.count, depth: int) -> list[dict]:
        node = _make_leaf(tree_id, next(node_ids), [self.random() for _ in range(4)])
        if depth == 0 or (depth < 3 and self.random() < 0.2):
            return [node]
        left = self.tree(tree_id, node_ids, depth - 1)
        right = self.tree(tree_id, node_ids, depth - 1)
        feature = self.choice(FEATURES)
        node |= {
            "feature": feature,
            "left_child": left[0]["node_id"],
            "right_child": right[0]["node_id"],
        }
        if feature in CATEGORICAL_FEATURES:
            values = [
                value
                for value in (*_AIRPORT_CODES, *_CARRIER_CODES, "HUB-AAA", "A-A-A", "-")
                if value is not None
            ]
            node |= {
                "node_kind": "category",
                "left_values": self.sample(values, self.choice([0, 8, 14])),
            }
        else:
            node |= {
                "node_kind": "number",
                "threshold": self.choice([0.0, 3.0, 5.5, 30.0, 250.0]),
            }
        return [node, *left, *right]
