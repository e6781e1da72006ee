"""Generators for small edge-case tables: ties, duplicates, nulls, boundary values and key skew.

All rows are synthetic, and the malformed payloads and lines are intentional.
"""

import json
from datetime import datetime, timedelta
from random import Random

from dewline.functions.times import EPOCH
from dewline.operators.points import READING_FIELDS
from dewline.operators.training_lines import SAMPLE_COLUMNS
from tests.support import INF, NAN, timestamp_at

# The last two sort differently by code point than by UTF-16 code unit.
SENSORS = [*["busy"] * 8, "quiet", "Busy", " busy", "", None, "～", "\U0001f321"]
LOCATIONS = [
    *["12.3456, -65.4321", "-0.5,0.5", "90, 180", "-90,-180", "\t+1.5 ,\n2 ", "-0.0, 0"]
    * 2,
    *["90.0001, 0", "1e1, 2", "1,5, 2,5", "1.0", "1., 2", ".5, 2", "NaN, 1", "١, 2"],
    *["1, 2", "", " \t", None],
]
BURST_TIMES = [
    timestamp_at(days=-6),
    timestamp_at(days=-2),
    timestamp_at(),
    timestamp_at(minutes=5),
    timestamp_at(hours=1),
    timestamp_at(hours=9),
    timestamp_at(days=1),
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b'[{"sensor_id":"a","timestamp":1}]',
    b'{"sensor_id":"a","timestamp":1',
    b'{"sensor_id":"a","timestamp":1} trailing',
    b'{"sensor_id":"a","timestamp":1}{"sensor_id":"b","timestamp":2}',
    b'{"sensor_id":"a","timestamp":1},7]',
    b'{"sensor_id":"a","timestamp":1,}',
    b"{'sensor_id':'a','timestamp':1}",
    b'{"sensor_id":"\xff","timestamp":1}',
    b'{"sensor_id":"a\tb","timestamp":1}',
    b'{"sensor_id":"a","timestamp":01}',
    b'{"sensor_id":"a","timestamp":1.0}',
    b'{"sensor_id":"a","timestamp":1e3}',
    b'{"sensor_id":"a","timestamp":-62135596800000}',
    b'{"sensor_id":"a","timestamp":253402300799999}',
    b'{"sensor_id":"a","timestamp":253402300800000}',
    b'{"sensor_id":"a","timestamp":1,"hour_of_day":123456789012345678901234567890}',
    b'{"sensor_id":"a","timestamp":1,"hour_of_day":2147483648,"temperature":1E1}',
    b'{"sensor_id":"a","sensor_id":"b","timestamp":"soon","timestamp":-1}',
    b'{"sensor_id":"a","timestamp":1,"humidity":5,"humidity":null}',
    b'{"sensor_id":"a","timestamp":1,"humidity":5,"humidity":"5"}',
    b'{"sensor\\u005fid":"\\"}\\u00e9","timestamp":1,"extra":{"temperature":5}}',
    b'{"Sensor_Id":"a","timestamp":1}',
    b'\n {"sensor_id" : "a",\r\n\t"timestamp" : 1, "a.b": [], "": true}\n',
]
EDGE_CASE_CELLS = [
    "",
    " ",
    '""',
    "NaN",
    "Infinity",
    "n/a",
    '"1,5"',
    "1,5",
    "1e999",
    "0x10",
    "1d",
    "2.5",
]
EDGE_CASE_LINES = [
    "",
    " \r",
    ",".join(SAMPLE_COLUMNS),
    ' "temperature" ,x',
    "disk full",
    ",,,,,,,",
]


class RandomDataGenerator(Random):
    """Generates random values for the test tables."""

    def sensor(self) -> str | None:
        return self.choice(SENSORS)

    def time(self) -> datetime:
        seconds = self.choice(
            [0, 0, 30 * self.randint(-12, 12), self.randint(-400, 400)]
        )
        micros = self.choice([0, 0, 0, 1, -1, 1_000, 500_000])
        return self.choice(BURST_TIMES) + timedelta(
            seconds=seconds, microseconds=micros
        )

    def number(self, low: float, high: float, *edge_values: float) -> float | None:
        if self.random() < 0.75:
            return round(self.uniform(low, high), 2)
        return self.choice([None, NAN, INF, -INF, 0.0, *edge_values, *edge_values])

    def or_null(self, value: object) -> object:
        return value if self.random() < 0.95 else None

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [self.choice(rows)] * 20
        self.shuffle(rows)
        return rows

    def reading(self) -> dict:
        return {
            "sensor_id": self.sensor(),
            "event_time": self.or_null(self.time()),
            "temperature": self.number(60, 95, 70.0, 80.0, -127.0),
            "humidity": self.number(-5, 105, 100.0),
        }

    def document(self, row_number: int) -> dict:
        return {
            "row_id": f"row_{row_number}",
            **self.reading(),
            "status_flag": self.choice([0, 0, 0, 1, 1, 2, None]),
            "status_prediction": self.number(0, 1, 0.5, 1.0),
            "anomaly_prediction": self.number(0.4, 1, 0.5, 0.8),
            "humidity_prediction": self.number(0, 100),
            "location": self.choice(LOCATIONS),
        }


def generate_readings(rng: RandomDataGenerator, count: int = 500) -> list[dict]:
    rows = []
    for reading_id in range(count):
        row = rng.reading()
        delay = timedelta(seconds=rng.choice([-5, 1, 1, 630, 660, 661, 3 * 86_400]))
        position = {"latitude": rng.number(-90, 90), "longitude": rng.number(-180, 180)}
        received_at = (row["event_time"] or timestamp_at()) + delay
        rows.append(
            {"reading_id": reading_id, **row, **position, "received_at": received_at}
        )
    return rng.with_copies(rows)


def _generate_payload(rng: RandomDataGenerator) -> bytes:
    fields = {
        "sensor_id": rng.sensor(),
        "timestamp": (rng.time() - EPOCH) // timedelta(milliseconds=1),
        "temperature": rng.choice([70, 75.5, 80.0, 100, 100.01, 20.25]),
        "humidity": rng.choice([0, 55.5, 60, 99.9, -0.01]),
        "hour_of_day": rng.choice([0, 0, 1, 9, 23, 24]),
        "day_of_week": rng.randint(0, 6),
        "temp_change_rate": rng.uniform(-1, 1),
        "humidity_change_rate": rng.randint(-3, 3),
        "avg_temp_last_5min": 71.25,
        "status_flag": rng.choice([0, 0, 1, 1, 2]),
        "location": rng.choice(LOCATIONS),
    }
    if rng.random() < 0.3:
        fuzz_value = rng.choice([None, "5", "", "NaN", 5, 1.5, True, [], {}])
        fields[rng.choice(list(fields))] = fuzz_value
    if rng.random() < 0.2:
        del fields[rng.choice(list(fields))]
    format_options = rng.choice([*[{"separators": (",", ":")}] * 2, {}, {"indent": 1}])
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, **format_options
    ).encode()


def generate_messages(rng: RandomDataGenerator, count: int = 300) -> list[dict]:
    payloads = [_generate_payload(rng) for _ in range(count)] + MALFORMED_PAYLOADS
    payloads += rng.choices(payloads, k=20)
    offsets = rng.sample(range(len(payloads) * 3 // 2), len(payloads))
    rows = [
        {
            "msg_offset": offset,
            "partition_id": rng.choice([0, 0, 0, 0, 1, 7]),
            "msg_key": rng.choice(
                [None, b"", b"busy", b"\xf0\x9f", b"\xed\xa0\x80", b"\xc0\x80"]
            ),
            "payload": payload,
            "broker_time": rng.time(),
        }
        for offset, payload in zip(offsets, payloads)
    ]
    return rng.with_copies(rows)


def generate_points(rng: RandomDataGenerator, count: int = 500) -> list[dict]:
    rows = []
    for _ in range(count):
        reading = {
            "measurement": rng.choice(
                [*["sensor_data"] * 6, "sensor_prediction", "Sensor_Data"]
            ),
            "sensor_id": rng.sensor(),
            "event_time": rng.time(),
        }
        for field in rng.choices(
            [*READING_FIELDS, "latitude", "note"], k=rng.randint(1, 12)
        ):
            number = rng.number(
                0, 1 if field.startswith(("anomaly", "status")) else 99, 0.8, 1.0
            )
            text = rng.choice(
                LOCATIONS if field == "location" else [None, None, "12.5"]
            )
            rows.append(
                {**reading, "field_name": field, "value_num": number, "value_str": text}
            )
    ingest_order = rng.sample(range(len(rows)), len(rows))
    return [{**row, "ingest_seq": number} for row, number in zip(rows, ingest_order)]


def _generate_line(rng: RandomDataGenerator) -> str:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_LINES)
    flag = rng.choice(["0", "1", "1.0", "1e0", "-0", "2"])
    cells = [
        "71.5",
        "+4.",
        rng.choice(["3", "3.0", "3000000000"]),
        "6",
        "-.5",
        "1E-2",
        "70",
        flag,
    ]
    if rng.random() < 0.4:
        cells[rng.randrange(8)] = rng.choice(EDGE_CASE_CELLS)
    formatted_cells = (
        rng.choice(["{}", "{}", "{}", '"{}"', " {}\t"]).format(cell) for cell in cells
    )
    return ",".join(rng.choice([cells, formatted_cells])) + rng.choice(
        ["", "", "", "\r", ",9"]
    )


def _generate_sample(rng: RandomDataGenerator) -> dict:
    return {
        "temperature": rng.number(40, 95, 70.0, 80.0, -127.0),
        "humidity": rng.number(0, 100, 50.0),
        "hour_of_day": rng.or_null(rng.randint(0, 23)),
        "day_of_week": rng.randint(0, 6),
        "temp_change_rate": rng.uniform(-1, 1),
        "humidity_change_rate": rng.uniform(-1, 1),
        "avg_temp_last_5min": rng.uniform(40, 95),
        "status_flag": rng.choice([0, 0, 0, 1, 1, -1, 2, None]),
    }


def _generate_request(rng: RandomDataGenerator) -> dict:
    return {
        "requested_at": rng.time() + timedelta(hours=rng.choice([0, 0, 1, 24])),
        "endpoint": rng.choice([*["trends", "historical"] * 5, "Trends"]),
        "sensor_ids": rng.choice(
            [*SENSORS, "unknown", "busy, quiet,,busy ", ",", "\tbusy"]
        ),
        "lookback_hours": rng.choice([None, None, 1, 1, 8, 48, 0, -1, 2**31 - 1]),
        "lookback_days": rng.choice([None, None, 1, 1, 2, 400, 401, 0, -(2**31)]),
        "resolution": rng.choice(
            [
                None,
                None,
                "1s",
                "45s",
                "7m",
                "1h",
                "1d",
                "100001s",
                "9000d",
                "0m",
                "1h\n",
                "1w",
                "",
            ]
        ),
        "field_name": rng.choice(
            [None, None, "humidity", "anomaly_prediction", "location"]
        ),
    }


def _generate_rule(rng: RandomDataGenerator) -> dict:
    metric = rng.choice(
        [*["temperature", "humidity", "anomaly_prediction"] * 3, "wind", None]
    )
    return {
        "rule_name": "rule",
        "sensor_id": rng.choice([None, None, "busy", "", "unknown"]),
        "metric": metric,
        "comparison": rng.choice([*[">", ">=", "<", "<="] * 3, "=>", None]),
        "threshold": rng.choice(
            [*[0.8 if metric == "anomaly_prediction" else 80.0] * 8, None, NAN]
        ),
        "enabled": rng.choice([*[True] * 8, False, None]),
    }


def _generate_model_output(rng: RandomDataGenerator) -> dict:
    return {
        "row_id": f"row_{rng.randrange(300, 420)}",
        "model_name": rng.choice([*["status", "anomaly", "humidity"] * 4, "Status"]),
        "prediction": rng.number(0, 1, 0.5),
        "scored_at": timestamp_at(minutes=rng.randint(0, 3)),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = RandomDataGenerator(seed)
    index_writes = [
        {
            "write_seq": n,
            "batch_id": rng.randint(0, 5),
            **rng.document(rng.randint(370, 430)),
        }
        for n in range(150)
    ]
    return {
        "sensor_readings": generate_readings(rng),
        "sensor_messages": generate_messages(rng),
        "sensor_points": generate_points(rng),
        "index_docs": [
            {**rng.document(n), "indexed_at": rng.time()} for n in range(400)
        ],
        "index_writes": rng.with_copies(index_writes),
        "model_outputs": rng.with_copies(
            [_generate_model_output(rng) for _ in range(800)]
        ),
        "training_lines": [
            {
                "file_name": f"{n % 2}.csv",
                "line_no": n // 2 + 1,
                "line_text": _generate_line(rng),
            }
            for n in range(300)
        ],
        "training_samples": [
            {"sample_id": n, **_generate_sample(rng)} for n in range(-20, 280)
        ],
        "dashboard_requests": [
            {"request_id": n, **_generate_request(rng)} for n in range(200)
        ],
        "alert_rules": [{"rule_id": n, **_generate_rule(rng)} for n in range(40)],
    }
