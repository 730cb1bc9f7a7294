"""Small synthetic versions of all input tables, covering the edge cases their schemas allow.

The data is skewed: one entity, one topic partition and one trial each account for at least a third of the rows, as do
duplicates of a single row. Timestamps include ties, window boundaries, negative values and both ends of the supported
date range. Each table is written as a directory of Parquet files.
"""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import arrow_table
from tidemark.functions.times import DAY_MS, EARLIEST_MS, HOUR_MS, LATEST_MS, epoch_ms
from tidemark.sources.tables import TABLE_SCHEMAS

MARCH_START_MS = epoch_ms(date(2025, 3, 1))
TRAFFIC_START_MS = epoch_ms(date(2025, 3, 29))

IDS = [
    "",
    "a",
    "A",
    " a",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f600",
    'q"\\',
    "features:a",
    "t\tb",
    "x" * 450,
]
AMOUNTS = [0.0, 0.0005, 1.0, 2.0, 8.25, -3.5, 1234.5, 9999999.0, 1e7, 12500000.0]
EVENT_TYPES = [1, 1, 2, 3, 3, 0, -(2**31), 2**31 - 1]
OUTLIER_TIMESTAMPS = [EARLIEST_MS, -30_001, -1, 0, 1_743_206_400, LATEST_MS]
BOUNDARY_OFFSETS_MS = [-1, 0, 1, 29_999, 30_000, 6 * HOUR_MS, 18 * HOUR_MS]

# (search, replacement) pairs used to deliberately corrupt a payload.
PAYLOAD_MUTATIONS = [
    ('"amount"', '"amt"'),
    ('"amount"', '"Amount"'),
    ('"amount"', '"amount":null,"amt"'),
    ('"amount"', '"amount":"x","amount"'),
    ('"schemaVersion":1', '"schemaVersion":2'),
    ('"schemaVersion":1', '"schemaVersion":2,"unit":"ct"'),
    ('"schemaVersion":1', '"schemaVersion":1.0'),
    ('"entityId"', '"entityId":7,"id"'),
    ('"eventType"', '"event\\u0054ype"'),
    (',"timestamp"', '.0,"timestamp"'),
    ("}", "000000}"),
    ("}", ',"":true,"tags":[1],"meta":{"amount":"n/a"}}'),
    ("}", ""),
    (',"', ' ,\n "'),
]
NON_EVENT_PAYLOADS = [None, "", " ", "[]", "7", "null", "{}", "nonsense"]
HASH_FIELDS = [
    {},
    {"totalAmount": " -1.5e3 ", "eventType": "+02", "timestamp": "-7"},
    {"totalAmount": "NaN", "eventType": "1", "timestamp": "1"},
    {"totalAmount": "1e999"},
    {"totalAmount": "2.0", "eventType": "2.0", "timestamp": "1"},
    {"eventType": "2147483648"},
    {"TotalAmount": "junk", "timestamp": str(LATEST_MS), "note": "kept"},
    {"totalAmount": ".5", "eventType": "3", "timestamp": str(TRAFFIC_START_MS)},
]


def write_edge_case_tables(folder: Path) -> None:
    generator = _TableGenerator(7)
    for name, schema in TABLE_SCHEMAS.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table(schema, rows[part::3]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )


class _TableGenerator(random.Random):
    """Random row generator with one method per input table, named after that table."""

    def event_messages(self) -> list[tuple]:
        messages = self._with_copies([self._message() for _ in range(400)])
        return [
            (3 * offset + 5, self.choice([0, 0, 1, 9]), *message)
            for offset, message in enumerate(messages)
        ]

    def entity_events(self) -> list[tuple]:
        return (
            self._with_copies([self._feature() for _ in range(300)])
            + [(None, 1.0, 1, MARCH_START_MS)] * 3
        )

    def feature_history(self) -> list[tuple]:
        rare_entity_rows = [
            ("once", 1.0, 1, MARCH_START_MS + 20 * DAY_MS),
            ("past", 1.0, 1, -4),
            ("past", 2.0, 1, -1),
        ]
        return (
            self._with_copies([self._feature() for _ in range(300)]) + rare_entity_rows
        )

    def feature_updates(self) -> list[tuple]:
        rows = self._with_copies([self._feature() for _ in range(200)]) + [
            ("new", 1.0, 1, MARCH_START_MS)
        ]
        self.shuffle(rows)
        return [(2 * i, *row, self._march()) for i, row in enumerate(rows)]

    def online_hashes(self) -> list[tuple]:
        keys = [f"features:{entity}" for entity in ["hot", *IDS[:-1], "online"]] + [
            "quota:a",
            "Features:once",
        ]
        return [(key, HASH_FIELDS[i % len(HASH_FIELDS)]) for i, key in enumerate(keys)]

    def entity_labels(self) -> list[tuple]:
        def make_label() -> tuple:
            entity = self.choice([self._entity()] * 9 + [None, "nobody", "once"])
            return (
                entity,
                self.choice([self._time()] * 9 + [None]),
                self.choice([0, 0, 0, 1, 1, 1, 2, None]),
            )

        return self._with_copies(
            [("hot", MARCH_START_MS + 14 * DAY_MS, 1)]
            + [make_label() for _ in range(200)]
        )

    def single_requests(self) -> list[tuple]:
        return self._with_copies(
            [(request_id, self._march(), self._asked()) for request_id in range(200)]
        )

    def batch_requests(self) -> list[tuple]:
        batches = [
            [self._asked() for _ in range(self.choice([0, 1, 2, 3, 30]))]
            for _ in range(80)
        ]
        batches += [["alone"], ["left", "middle"], ["right", "middle"]]
        requests = [
            (request_id, self._march(), ids, self.random() < 0.5)
            for request_id, ids in enumerate(batches)
        ]
        return [
            *requests,
            (
                len(batches),
                MARCH_START_MS,
                ([*IDS, "hot", "nobody", "new"] * 4)[:50],
                True,
            ),
        ]

    def lookup_timings(self) -> list[tuple]:
        def make_timing(call_index: int) -> tuple:
            latency = self.choice(
                [None, 1000, 1000] + [int(1000 * self.paretovariate(1.2))] * 6
            )
            trial = self.choice([1, 1, 1, 2, 3])
            start_ms = TRAFFIC_START_MS + self.choice(BOUNDARY_OFFSETS_MS)
            return (
                trial,
                self.random() < 0.5,
                call_index,
                self.random() < 0.1,
                self.choice([1, 50]),
                start_ms,
                latency,
            )

        incomplete_trials = [
            (4, False, 0, False, 7, 0, 5),
            (5, True, 0, False, 7, -1, None),
        ]
        zero_latency_trial = [
            (6, False, 0, False, 9, 0, 5),
            (6, True, 0, False, 9, 0, 0),
        ]
        return (
            [make_timing(call_index) for call_index in range(900)]
            + incomplete_trials
            + zero_latency_trial
        )

    def _message(self) -> tuple:
        entity, amount, event_type, _ = self._feature()
        arrival_ms = (
            TRAFFIC_START_MS
            + self.randrange(5) * 900_000
            + self.choice(BOUNDARY_OFFSETS_MS[:5])
        )
        delay_ms = self.choice([0, 1, -70_000, 60_000, 90_000, DAY_MS])
        event_ms = (
            self.choice(OUTLIER_TIMESTAMPS)
            if self.random() < 0.05
            else arrival_ms - delay_ms
        )
        fields = {
            "schemaVersion": 1,
            "entityId": entity,
            "amount": amount,
            "eventType": event_type,
            "timestamp": event_ms,
        }
        text = json.dumps(
            fields, separators=(",", ":"), ensure_ascii=self.random() < 0.5
        )
        mutated = [
            text.replace(*PAYLOAD_MUTATIONS[0]),
            text.replace(*self.choice(PAYLOAD_MUTATIONS)),
        ]
        return (
            arrival_ms,
            self.choice([entity] * 4 + [None, "b"]),
            self.choice([text, *mutated] * 4 + [self._other()]),
        )

    def _other(self) -> str | None:
        return self.choice(NON_EVENT_PAYLOADS)

    def _feature(self) -> tuple:
        return (
            self._entity(),
            self.choice(AMOUNTS),
            self.choice(EVENT_TYPES),
            self._time(),
        )

    def _entity(self) -> str:
        return "hot" if self.random() < 0.4 else self.choice(IDS)

    def _asked(self) -> str:
        return "nobody" if self.random() < 0.1 else self._entity()

    def _time(self) -> int:
        return (
            self.choice(OUTLIER_TIMESTAMPS) if self.random() < 0.06 else self._march()
        )

    def _march(self) -> int:
        return (
            MARCH_START_MS
            + self.choice([0, 9, 14, 16, 21, 28]) * DAY_MS
            + self.choice(BOUNDARY_OFFSETS_MS)
        )

    @staticmethod
    def _with_copies(rows: list[tuple]) -> list[tuple]:
        return rows + [rows[0]] * (len(rows) // 2)
