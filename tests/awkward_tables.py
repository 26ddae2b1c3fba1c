"""Generate edge-case test data that still satisfies each table's data contract.

All data is synthetic, including the malformed text and JSON. Values are sampled from short
lists, so ties, boundary values and rounding midpoints are common. Every table that scales with
``size`` is skewed, with one hot key accounting for about a third of its rows.
"""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import arrow_table, at
from wardlens import domain, schemas

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    'say "when", then\\',
    "two\nlines\r\nand a return\r",
    "\ufeffmark\x00nul\ttab",
    "#1 ನೀರು 😀",
    "x" * 2000,
    "😀" * 2001,
]
_BAD_LABELS = [None, "", "null", "  ", "URGENT"]
_BAD_NUMBERS = [
    None,
    "NaN",
    "inf",
    "12,9",
    "12.9d",
    "\t12.9",
    " +1.29e1 ",
    "91",
    "-90",
    "0",
    ".5",
]
_BAD_TIMES = [
    None,
    "N/A",
    "2026-01-05",
    "2026-02-30 00:00:00",
    "2026-01-01 24:00:00",
    "2026-01-01 23:59:60",
    "0000-01-01 00:00:00",
    "2026-01-01 00:00:00.1234567",
    "2026-01-01 00:00:00\n",
    "2026-01-01 00:00:00+02:00",
    " 2026-03-08T02:30:00.5 ",
    "1969-12-31 23:59:59.999999",
]
_BAD_PAYLOADS = [
    None,
    "",
    "7",
    "null",
    "[]",
    "{}",
    "ping",
    '"text"',
    '{"complaint_id": 1',
]
_WARD_CODES = [f"W{n:03d}" for n in (1, 2, 3, 7, 17, 40)]


def write_edge_case_tables(data_dir: Path, seed: int = 0, size: int = 400) -> None:
    for name, rows in _EdgeCaseTableGenerator(seed, size).tables().items():
        pq.write_table(
            arrow_table(schemas.SCHEMAS_BY_TABLE_NAME[name], rows),
            data_dir / f"{name}.parquet",
        )


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size
        self.ids = [1, -5, 2**62, *range(10, 10 + size)][:size]

    def tables(self) -> dict[str, list[dict]]:
        def make_rows(
            row_factory, count=self.size, with_duplicates=False
        ) -> list[dict]:
            rows = [row_factory(3 * n + 1) for n in range(count)]
            if with_duplicates and rows:
                rows += [rows[0]] * (count // 3) + self.random.sample(rows, count // 10)
            self.random.shuffle(rows)
            return rows

        names = "ABBCÉF"
        populations = [None, 0, 80_000, 80_000, 1_600, 3]
        return {
            "wards": [
                {
                    "ward_id": 2**33 + n,
                    "ward_code": code,
                    "name": name,
                    "population": population,
                }
                for n, (code, name, population) in enumerate(
                    zip(_WARD_CODES, names, populations)
                )
            ],
            "categories": [
                {"category_id": n, "name": name}
                for n, name in enumerate(domain.CATEGORIES[:5])
            ],
            "departments": [
                {"department_id": n, "name": name}
                for n, name in enumerate(["ROADS", "WATER", "PARKS", "IDLE"])
            ],
            "locations": make_rows(self.location, 20),
            "complaints": [self.complaint(complaint_id) for complaint_id in self.ids],
            "raw_complaints": make_rows(self.raw_complaint),
            "raw_wards": make_rows(self.raw_ward, 20),
            "raw_locations": make_rows(self.raw_location, self.size // 4),
            "complaint_requests": make_rows(self.request, with_duplicates=True),
            "complaint_events": make_rows(self.event, with_duplicates=True),
            "prediction_requests": make_rows(self.prediction_request),
            "prior_predictions": make_rows(self.prediction),
        }

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def some_id(self) -> int | None:
        return self.mostly(
            self.mostly(self.pick(self.ids), [1], 0.35), [None, 7, -(2**63)]
        )

    def instant(self):
        day = self.pick([0, 0, 0, 29, 30, 60, 66, 91, 200, 231])
        return at(
            day, hours=self.pick([0, 0, 3]), microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def duration(self) -> timedelta:
        seconds = self.pick([0, 432, -432, 1296, 7 * 86_400, -86_400, 900_000])
        return timedelta(seconds=seconds, microseconds=self.pick([0, 0, 1]))

    def degrees(self, origin: float) -> float:
        return round(origin + self.pick([0, 0, 0, 2, 4, 6, 10, 14, 20, 250]) / 1000, 6)

    def location(self, row_id: int) -> dict:
        return {
            "location_id": row_id,
            "ward_id": (
                2**33 + 4 if row_id == 1 else self.mostly(2**33 + row_id % 5, [None, 9])
            ),
            "latitude": self.mostly(self.degrees(12.85), [math.nan, math.inf, 95.0]),
            "longitude": self.degrees(77.5),
            "address": self.pick(EDGE_CASE_TEXTS),
        }

    def complaint(self, complaint_id: int) -> dict:
        created_at = self.instant()
        return {
            "complaint_id": complaint_id,
            "citizen_id": self.pick([None, 1, 1, complaint_id]),
            "category_id": self.mostly(self.pick([0, 0, 1, 2]), [3, 99]),
            "department_id": self.mostly(self.pick([0, 1]), [None, 2, 99]),
            "location_id": self.mostly(3 * self.random.randrange(22) + 1, [1], 0.35),
            "description": self.pick(EDGE_CASE_TEXTS),
            "severity": self.mostly(self.pick(domain.SEVERITIES), [None, "high"]),
            "status": self.mostly(self.pick(domain.STATUSES), ["open", ""]),
            "is_synthetic": self.pick([True, False]),
            "created_at": created_at,
            "resolved_at": self.pick([None, created_at + self.duration()]),
        }

    def raw_complaint(self, row_id: int) -> dict:
        def sample_label(allowed) -> str | None:
            name = self.pick(allowed)
            variants = [
                name.lower(),
                f"\u00a0{name}\t",
                f" {name.replace('_', ' -\u2003')} ",
            ]
            return self.mostly(name, variants + _BAD_LABELS)

        created_at = self.instant()
        status = sample_label(domain.STATUSES)
        created, resolved = (
            f"{t:%F %T.%f}" for t in (created_at, created_at + self.duration())
        )
        return {
            "line_no": row_id,
            "file_date": date(2026, 1, self.pick([1, 1, 2, 3, 9])),
            "complaint_id": self.pick([self.some_id(), 2**40 + row_id, 5000 + row_id]),
            "created_at": self.mostly(created, _BAD_TIMES),
            "category": sample_label(domain.CATEGORIES),
            "latitude": self.mostly(str(self.degrees(12.85)), _BAD_NUMBERS),
            "longitude": self.mostly(
                str(self.degrees(77.5)), ["180", "-180", "181", None], 0.05
            ),
            "ward": self.mostly(
                self.pick([*_WARD_CODES, "W017", "W017"]), [None, "w001", "W001 "]
            ),
            "description": self.pick(EDGE_CASE_TEXTS),
            "severity": sample_label(domain.SEVERITIES),
            "status": status,
            "department": self.mostly(self.pick(["ROADS", "WATER"]), [None, "roads"]),
            "resolved_at": self.mostly(
                resolved if status in domain.FINISHED_STATUSES else None, _BAD_TIMES
            ),
            "is_synthetic": self.pick([None, True, False]),
        }

    def raw_ward(self, row_id: int) -> dict:
        return {
            "line_no": row_id,
            "ward_code": self.pick(["W001", "W002", "W099", "W001 ", "NA", "", None]),
            "name": self.pick(EDGE_CASE_TEXTS),
            "population": self.pick([None, 0, 500, row_id]),
        }

    def raw_location(self, row_id: int) -> dict:
        file_no = self.mostly(row_id // 12, [-1], 0.35)
        error_rate = 0 if file_no < 0 else 0.08
        return {
            "line_no": row_id,
            "file_no": file_no,
            "ward_code": self.mostly(
                self.pick(_WARD_CODES), ["W099", "", "?", None], 3 * error_rate
            ),
            "latitude": self.mostly(
                self.pick([12.9, 0.1 + 0.2, math.nan]), [None], error_rate
            ),
            "longitude": self.pick([77.5, -math.inf, 1e-320]),
            "address": self.pick(EDGE_CASE_TEXTS),
        }

    def request(self, row_id: int) -> dict:
        return {
            "request_id": row_id,
            "received_at": self.instant(),
            "verb": self.pick(
                ["PATCH", "PATCH", "PATCH", "PATCH", "POST", "GET", "patch"]
            ),
            "user_id": self.pick([None, 1, 2]),
            "complaint_id": self.mostly(self.some_id(), [10, 11], 0.3),
            "category_id": self.mostly(1, [None, 99]),
            "location_id": self.mostly(1, [None, 2, 4], 0.4),
            "description": self.pick(EDGE_CASE_TEXTS),
            "is_synthetic": self.pick([None, True, False]),
            "status": self.mostly(
                self.pick([None, "OPEN", *domain.STATUSES]), ["closed", ""]
            ),
            "severity": self.mostly(self.pick([None, *domain.SEVERITIES]), ["URGENT"]),
            "note": self.pick(EDGE_CASE_TEXTS),
        }

    def event(self, row_id: int) -> dict:
        fields = {
            "complaint_id": self.mostly(
                self.some_id(), ["1", 1.0, 2**63, True, [1], {"a": 1}]
            ),
            "category": self.mostly(
                self.pick(domain.CATEGORIES), [None, "", 5, False, "é}\n"]
            ),
            "ward": self.mostly(
                self.pick(["W1", "W17", "W017", "W0017", "W1\n"]), [None, 17]
            ),
            "severity": self.mostly(self.pick(domain.SEVERITIES), [None, "low", 3]),
            "timestamp": self.mostly(
                self.instant().timestamp(),
                [None, "1", -1, 0, 4102444800, 4102444800.5],
                0.3,
            ),
            self.pick(["extra", "Ward", "seal"]): self.pick([None, {"ward": "W9"}]),
        }
        text = json.dumps(
            {k: v for k, v in fields.items() if self.random.random() > 0.03}
        )
        malformed = [
            f"{text} x",
            text * 2,
            f"[{text}]",
            text[:-1],
            text.replace('"', "'"),
        ]
        return {
            "log_offset": row_id,
            "logged_at": self.instant(),
            "payload": self.mostly(
                text, [*_BAD_PAYLOADS, *malformed, f"\n {text}\t"], 0.25
            ),
        }

    def prediction_request(self, row_id: int) -> dict:
        int_cols = [
            f.name
            for f in schemas.PREDICTION_REQUESTS
            if f.dataType.typeName() == "integer"
        ]
        return {
            "request_id": row_id,
            "received_at": self.instant(),
            "route": self.mostly(
                self.pick(["severity", "resolution", "chained"]), ["Chained"]
            ),
            "category": self.mostly("POTHOLE", [None, ""]),
            "department": self.mostly("ROADS", [None, "?"]),
            "severity": self.mostly(self.pick(domain.SEVERITIES), [None, "low"]),
            "ward_code": self.mostly("W001", [None, "?"]),
            **{
                name: self.mostly(self.pick([None, 1, 2, 5]), [-1, 0, 7, 13, 24])
                for name in int_cols
            },
        }

    def prediction(self, row_id: int) -> dict:
        edge_case_days = [None, math.nan, math.inf, -0.125, 1.005, 2.675]
        return {
            "line_no": row_id,
            "run_date": date(2026, self.pick([1, 1, 2, 3]) if row_id > 1 else 12, 1),
            "complaint_id": self.some_id(),
            "predicted_severity": self.mostly(
                self.pick(domain.SEVERITIES), [None, "", "NA"]
            ),
            "predicted_resolution_days": self.mostly(
                self.pick([0.0, 0.01, 3.5]), edge_case_days, 0.4
            ),
        }
