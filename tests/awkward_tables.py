"""A small, complete set of input tables in which nearly every row is an edge case.

All test data is synthetic, including the corrupted payloads.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martflow.sources.tables import SCHEMAS, file_name

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
MAY = datetime(2026, 5, 1)
ABSENT = object()

BOROUGHS = [
    "QUEENS",
    "BROOKLYN",
    "BROOKLYN",
    "BRONX",
    " queens ",
    "Bronx\u00a0",
    "BRONX\t",
    "",
]
TYPES = [
    "Noise",
    "Noise",
    "Noise",
    "noise",
    "Noise ",
    "a/b%c:'d",
    "",
    "\U0001f600",
    "\uff5e",
    None,
]
NUMBERS = [
    "0",
    "0",
    "1",
    2,
    "2.5",
    " 3",
    "1e1",
    -1,
    0.5,
    "n/a",
    "",
    "99999999999",
    True,
    ABSENT,
]
EDGE_CASE_TIMES = [
    MAY,
    MAY - timedelta(microseconds=1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 7, 10, 23, 59, 59, 999_999),
    datetime(2026, 7, 11),
    datetime(1899, 12, 31, 23, 59, 30),
]
INVALID_TIMES = [
    "2026-02-30",
    "2026",
    "2026-05-02T24:00:00",
    "2026-05-02Z",
    "",
    7,
    None,
    ABSENT,
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(","))
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / file_name(name))
    return output_dir


class EdgeCaseTableGenerator(random.Random):
    """Generate reproducible input tables from a random seed."""

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "landed_complaints": [
                self.landed_complaint(str(key)) for key in range(150)
            ],
            "landed_noise": self.envelopes(self.complaint, range(130, 170)),
            "landed_crashes": self.envelopes(
                lambda key: self.crash(key, days=3), range(60)
            ),
            "landed_trips": self.envelopes(self.trip, range(40)),
            "complaint_feed": self.feed(self.complaint, range(100, 190), 260),
            "crash_feed": self.feed(
                lambda key: self.crash(key, days=5), range(45, 75), 60
            ),
            "trip_feed": self.feed(self.trip, range(30, 60), 60),
            "api_pages": self.pages(),
            "task_attempts": self.with_copies(
                [self.attempt(attempt_id) for attempt_id in range(400)]
            ),
            "sensor_polls": self.with_copies(
                [self.poll(poll_id) for poll_id in range(200)]
            ),
            "source_configs": SOURCE_CONFIGS,
            "load_manifest": self.with_copies(
                [self.loaded_interval() for _ in range(45)]
            ),
            "service_answers": self.service_answers(),
        }

    def rarely(
        self, edge_cases: list, default: object, probability: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def moment(self, days: int = 8) -> datetime:
        return self.rarely(
            EDGE_CASE_TIMES,
            MAY + timedelta(seconds=self.uniform(0, days * 86_400)),
            0.05,
        )

    def spelt(self, timestamp: datetime) -> object:
        text = timestamp.isoformat(timespec="microseconds")
        variants = [
            text + "Z",
            text + "789-04:00",
            f" {text[:19].replace('T', ' ')} ",
            text[:10],
        ]
        return self.rarely(INVALID_TIMES, self.rarely(variants, text, 0.5))

    def complaint(self, key: object) -> dict:
        return {
            "unique_key": key,
            **{
                name: self.spelt(self.moment()) for name in ("created_date", "due_date")
            },
            "closed_date": self.choice([ABSENT, self.spelt(self.moment())]),
            "complaint_type": self.choice(TYPES),
            "Complaint_Type": self.rarely(["Noise"], ABSENT),
            "descriptor": self.choice(['say "hi"\n', "café", False, ABSENT]),
            "borough": self.rarely([None, ABSENT, 3], self.choice(BOROUGHS)),
            "place": self.rarely([{"borough": "BRONX"}, [], None], ABSENT),
            ":updated_at": self.spelt(self.moment()),
            "updated_at": self.choice([ABSENT, self.spelt(self.moment())]),
        }

    def crash(self, key: object, days: int) -> dict:
        return {
            "collision_id": key,
            "crash_date": self.spelt(MAY + timedelta(days=self.randrange(days + 1))),
            "borough": self.rarely([ABSENT], self.choice(BOROUGHS)),
            "number_of_persons_injured": self.rarely(NUMBERS, "1", 0.4),
            "number_of_persons_killed": self.rarely(NUMBERS, "0", 0.4),
        }

    def trip(self, key: object) -> dict:
        numeric_fields = (
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "total_amount",
        )
        return {
            "trip_id": key,
            "tpep_pickup_datetime": self.spelt(self.moment(days=2)),
            "tpep_dropoff_datetime": self.spelt(self.moment()),
            **{
                name: self.choice([*NUMBERS, "$7.50", "NaN", "1e999", "1d"])
                for name in numeric_fields
            },
        }

    def payload(self, record: dict) -> str:
        text = json.dumps(_drop_absent_fields(record), ensure_ascii=self.random() < 0.5)
        equivalent = [f" {text}\n", text.replace('"Noise"', '"\\u004eoise"')]
        corrupted = [
            text[:-3],
            f"{text} x",
            text * 2,
            f"[{text}]",
            text.replace('"', "'"),
            "",
            "7",
        ]
        return self.rarely(corrupted, self.rarely(equivalent, text, 0.2), 0.08)

    def odd_key(self, keys: range) -> object:
        key = self.rarely([keys[0]], self.choice(keys), 0.3)
        return self.rarely([key, key, f"{key} ", "", None, ABSENT], str(key), 0.2)

    def loaded_at(self) -> datetime:
        return datetime(2026, 6, 1) + timedelta(days=self.randrange(30))

    def landed_complaint(self, key: str) -> tuple:
        created, closed, due, updated = (
            self.rarely([None], self.moment(days=6)) for _ in range(4)
        )
        closed = self.rarely([None, due], closed, 0.3)
        borough = self.rarely([None], self.choice(BOROUGHS))
        attributes = (self.choice(TYPES), "loud", borough, "Open", due, None, updated)
        return (
            key,
            created,
            closed,
            *attributes,
            self.payload(self.complaint(key)),
            self.loaded_at(),
        )

    def envelopes(self, make_record, keys: range) -> list[tuple]:
        def make_envelope(key: str) -> tuple:
            freshness = self.rarely([None], self.moment(days=4))
            return key, freshness, self.payload(make_record(key)), self.loaded_at()

        return [make_envelope(str(key)) for key in keys]

    def feed(self, make_record, keys: range, size: int) -> list[tuple]:
        fetch_times = [
            datetime(2026, 6, 28) + timedelta(hours=17 * i) for i in range(9)
        ]
        payloads = [self.payload(make_record(self.odd_key(keys))) for _ in range(size)]
        rows = [
            (row_id, self.choice(fetch_times), payload)
            for row_id, payload in enumerate(payloads)
        ]
        return self.with_copies([*rows, (size, datetime(2026, 7, 9), None)])

    def pages(self) -> list[tuple]:
        requests = [
            (extract_id, page_no, page_no == num_pages - 1)
            for extract_id, num_pages in enumerate([*[1, 2, 3] * 10, 11])
            for page_no in range(-1, num_pages + 1)
            for _ in range(self.rarely([0, 2, 2], 1, 0.08))
        ]
        self.shuffle(requests)
        return [
            (
                row_id,
                extract_id,
                MAY,
                MAY + timedelta(days=1),
                page_no,
                3,
                *self.answer(is_last_page),
            )
            for row_id, (extract_id, page_no, is_last_page) in enumerate(requests)
        ]

    def answer(self, is_last_page: bool) -> tuple:
        non_objects = [None, 5, "text", '{"unique_key": "in a string"}', [1]]
        records = [
            _drop_absent_fields(self.complaint(self.odd_key(range(80))))
            for _ in range(3)
        ]
        elements = [self.rarely(non_objects, record, 0.05) for record in records]
        body = json.dumps(elements[: self.randrange(3)] if is_last_page else elements)
        body = self.rarely([None, body[:-1], f"{body}]", "{}"], body, 0.06)
        return self.rarely([None, 500], 200, 0.04), self.loaded_at(), body

    def service_answers(self) -> list[tuple]:
        june = datetime(2026, 6, 8)
        day = timedelta(days=1)
        steps = {
            row[0]: day / 24 if row[5] == "@hourly" else day for row in SOURCE_CONFIGS
        }
        schedules = [
            ("complaints", MAY, day),
            *((name, june, steps[name]) for name in steps),
        ]
        runs = [
            (site, name, start + n * step, start + (n + 1) * step)
            for name, start, step in schedules
            for n in range(12 if name == "complaints" else 2)
            for site in (-1, 5)
        ]
        rows = []
        for site, name, start, end in runs:
            latest_ts = self.spelt(self.rarely([start], end))
            bodies = {
                ("newest", 0): [
                    _drop_absent_fields(
                        {"max_updated_at": latest_ts, "max_freshness": latest_ts}
                    )
                ],
                ("count", 0): [
                    _drop_absent_fields({"row_count": self.rarely(NUMBERS, "9", 0.3)})
                ],
                **{
                    ("page", 1000 * n): self.page(1000)
                    for n in range(self.rarely([1], 0, 0.08))
                },
            }
            bodies["page", 1000 * (len(bodies) - 2)] = self.page(self.randrange(6))
            bodies["page", self.choice([-1000, 7, 3000])] = self.page(1)
            for (request_type, offset), body in bodies.items():
                text = json.dumps(self.rarely([[], [None]], body, 0.05))
                failures = [(403, text), (None, None), (200, text[:-1]), (200, "{}")]
                attempts = [
                    *self.choices(failures, k=self.rarely([1, 2, 3], 0, 0.25)),
                    (200, text),
                ]
                attempts = self.rarely([[], [*attempts, (200, "[]")]], attempts, 0.08)
                request = (site, name, request_type, start, end, offset)
                rows += [
                    (*request, status, MAY, response) for status, response in attempts
                ]
        weekend = (
            "complaints",
            "page",
            datetime(2026, 6, 20),
            datetime(2026, 6, 23),
            0,
            200,
            MAY,
        )
        rows += [(site, *weekend, json.dumps(self.page(9))) for site in (-1, 5)]
        return self.sample(
            [(row_id, *row) for row_id, row in enumerate(rows)], len(rows)
        )

    def page(self, size: int) -> list:
        def make_record() -> object:
            keys = dict.fromkeys(
                ("unique_key", "collision_id", "trip_id"), self.odd_key(range(40))
            )
            return _drop_absent_fields(
                keys | {"closed_date": self.spelt(MAY), ":updated_at": self.spelt(MAY)}
            )

        return [
            self.rarely([None, 5, "text", [1]], make_record(), 0.05)
            for _ in range(size)
        ]

    def attempt(self, attempt_id: int) -> tuple:
        base_time = self.choice([datetime(2026, 3, 8, 1), datetime(1969, 12, 31, 23)])
        started_at = base_time + timedelta(minutes=self.randrange(150))
        ended_at = self.rarely(
            [None], started_at + timedelta(seconds=self.choice([0, 0, 1e-6, 59]))
        )
        job = self.choice(
            ["flapping", "flapping", "Flapping", f"job {self.randrange(4)}"]
        )
        run = (job, self.choice("ab"), f"run {self.randrange(15)}")
        retry_fields = (self.choice([1, 2, 3, 3, None]), self.choice([0, 2, None]))
        state = self.choice(["failed", "failed", "failed", "success", "FAILED", None])
        interval = (self.rarely([None], self.moment()), self.choice(EDGE_CASE_TIMES))
        error_fields = (
            self.choice(["Timeout", None]),
            'line one\n"line\u2028two"',
            None,
        )
        return (
            attempt_id,
            *run,
            *retry_fields,
            state,
            *interval,
            started_at,
            ended_at,
            *error_fields,
        )

    def poll(self, poll_id: int) -> tuple:
        run = (
            "job",
            f"run {self.randrange(20)}",
            self.choice(["crashes", "noise", "unlisted"]),
        )
        polled_at = MAY + timedelta(
            hours=self.choice([0, 3, 6]), microseconds=self.choice([0, 0, 1])
        )
        latest_ts = self.rarely([None, MAY + timedelta(seconds=1)], MAY, 0.3)
        return (
            poll_id,
            *run,
            MAY,
            polled_at,
            latest_ts,
            self.choice([None, 0, 1]),
            self.rarely([""], None),
        )

    def loaded_interval(self) -> tuple:
        start = MAY + timedelta(hours=6 * self.randrange(-8, 36))
        end = start + timedelta(hours=self.choice([-6, 0, 6, 12, 24, 48]))
        return self.choice(["complaints", "crashes", "noise", "Noise"]), start, end, MAY


def _drop_absent_fields(record: dict) -> dict:
    return {name: value for name, value in record.items() if value is not ABSENT}


_COMPLAINTS = ("complaint_feed", "unique_key", ":updated_at")
_MIXED_CASE_FILTER = (
    "Complaint_Type='Noise' OR complaint_type='' OR borough='3' OR status='a OR b'"
)

SOURCE_CONFIGS = [
    ("noise", *_COMPLAINTS, "raw_noise", "@daily", "complaint_type='Noise'", None),
    ("Noise", *_COMPLAINTS, "noise", "@HOURLY", _MIXED_CASE_FILTER, False),
    ("../a b/%2F*", *_COMPLAINTS, "raw_raw_x", "@hourly", "", None),
    ("spaced", *_COMPLAINTS, "raw_x", None, "complaint_type = 'Noise'", True),
    ("trailing", *_COMPLAINTS, "raw_x", None, "complaint_type='Noise'\n", True),
    ("unmatched", *_COMPLAINTS, "raw_x", None, "complaint_type='None such'", True),
    (
        "odd key",
        "complaint_feed",
        ":updated_at",
        "::created_date",
        "x",
        None,
        None,
        None,
    ),
    (
        "crashes",
        "crash_feed",
        "collision_id",
        "crash_date",
        "raw_crashes",
        None,
        None,
        True,
    ),
    (
        "never",
        "crash_feed",
        "collision_id",
        "Crash_Date",
        "raw_never",
        None,
        None,
        True,
    ),
    ("stale", "trip_feed", "trip_id", ":", "raw_stale", None, None, None),
    ("keyless", "trip_feed", "raw", "tpep_pickup_datetime", "", None, None, None),
    (
        "unfed",
        "Trip_Feed",
        "trip_id",
        "tpep_pickup_datetime",
        "raw_",
        "@hourly",
        None,
        True,
    ),
]
