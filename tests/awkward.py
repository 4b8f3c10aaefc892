"""Small synthetic test tables with ties, nulls, duplicates and boundary values.

Values are sampled from small pools, so edge cases that are rare in real data occur frequently.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from eventweir.sources.csv_records import HEADER
from tests.helpers import uid

EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "a ",
    "A",
    "É",
    "é",
    "\\N",
    "#1",
    "\ufeffevent_id",
    "🛒",
    "\uffff",
]
EDGE_CASE_EVENT_TYPES = ["Purchase", " view ", "", "refund", "🛒" * 20, "x" * 21]
EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(1890, 5, 5, 1, 2, 3, tzinfo=UTC),
    datetime(2300, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
]
EDGE_CASE_PRICES = [
    1.005,
    -24.995,
    0.004,
    99999999.994,
    99999999.995,
    1e300,
    float("nan"),
    float("inf"),
]
HEADERS = [
    "\ufeff" + HEADER,
    HEADER.upper(),
    '"event_id", user_id,product_id,event_type,price,event_timestamp',
    "user_id,event_id,product_id,event_type,price,event_timestamp",
    "event_id,event_id,product_id,event_type,price,event_timestamp",
    HEADER + ",currency",
    "",
    "a,1,1,view,,2025-03-03",
]
RAW_INTEGERS = [
    "",
    "+3",
    "-1",
    "007",
    " 2",
    "2.0",
    "2147483647",
    "2147483648",
    "guest",
    "٣",
]
RAW_PRICES = [
    "",
    " 2.5e1 ",
    "1.005",
    "-.5",
    "7.",
    "1e9",
    "1e999",
    "12d",
    "NaN",
    " ",
    '"18,40"',
]
RAW_TIMESTAMPS = [
    "",
    "2025-03-04",
    " 2025-03-04T09:05:00Z ",
    "2025-03-04 09:05:00.123456-03:30",
    "2025-02-30 09:05:00",
    "2025-03-04 24:00:00",
    "04/03/2025",
]
LOG_MESSAGES = {
    "job": [
        "Job starting",
        "Job starting",
        "Job starting ",
        "Streams running",
        "Stop requested",
        "Job stopped cleanly",
        "Batch {n}: storing {m} rows",
        "Batch 0{n}: storing {m} rows",
        "Batch {n}: storing 1234567890 rows",
        "Batch {n}: stored",
        "Batch {n}: nothing to store",
        "Batch {n}: quarantining {m} rows",
        "Batch {n}: nothing to quarantine",
        "a - B - c | D | e | f",
        "",
    ],
    "producer": [
        "Wrote f{n}.csv holding {m} events",
        "Wrote f 1.csv holding 3 events",
        "Idle",
    ],
}


class EdgeCaseTableGenerator:
    """Generate all tables for a data directory from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list]:
        attempts = self.attempts()
        stored_ids = [*map(uid, range(60, 460)), uid(61).upper(), *EDGE_CASE_IDS]
        quarantined = self.files(self.csv_line, [])
        write_times = {file_id: self.moment() for file_id, _, _ in quarantined}
        return {
            "event_feed": [
                self.delivery(delivery_id) for delivery_id in self.numbers(400)
            ],
            "stored_events": [self.checked_event(event_id) for event_id in stored_ids],
            "staged_events": [
                {"stage_id": stage_id, "batch_id": 1}
                | self.checked_event(self.event_id())
                for stage_id in self.numbers(200)
            ],
            "csv_lines": self.files(self.csv_line, [HEADER, HEADER, *HEADERS]),
            "json_lines": self.files(self.json_line, []),
            "bad_records": [(*line, write_times[line[0]]) for line in quarantined],
            "batch_attempts": attempts + self.random.sample(attempts, 40),
            "write_tasks": [
                self.task(task_id, attempts) for task_id in self.numbers(300)
            ],
            "source_files": [
                self.source_file(file_id) for file_id in self.numbers(120)
            ],
            "log_lines": self.logs(),
        }

    def pick(self, default, edge_cases: list, probability: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def few(self, limit: int) -> int:
        """Return a random integer below ``limit`` that is 0 at least a third of the time."""
        return self.pick(self.random.randrange(limit), [0], 1 / 3)

    def numbers(self, count: int) -> list[int]:
        return self.random.sample(range(-50, 10**11), count)

    def moment(self, day_offsets=(0, 1, 2, 3, 4, 5)) -> datetime:
        day = datetime(2025, 3, 3, tzinfo=UTC) + timedelta(
            days=self.random.choice(day_offsets)
        )
        jitter = timedelta(microseconds=self.pick(0, [-1, 1]))
        return day + timedelta(minutes=10 * self.random.randrange(-6, 7)) + jitter

    def event_id(self) -> str:
        canonical_id = uid(self.few(150))
        return self.pick(self.pick(canonical_id, [canonical_id.upper()]), EDGE_CASE_IDS)

    def event_type(self) -> str:
        return self.pick(
            self.random.choice(["view", "view", "purchase"]), EDGE_CASE_EVENT_TYPES
        )

    def delivery(self, delivery_id: int) -> dict:
        arrived_at = self.moment()
        lag = timedelta(minutes=self.random.choice([0, 1, 10, -10, 11, -11, 60, 1500]))
        return {
            "delivery_id": delivery_id,
            "batch_id": self.few(12),
            "arrived_at": arrived_at,
            "event_id": self.pick(
                self.event_id(), [None, 'say "a,b"\n', uid(1) + "\n"]
            ),
            "user_id": self.pick(self.few(5), [None, 2**40]),
            "product_id": self.pick(self.few(5), [None]),
            "event_type": self.pick(self.event_type(), [None]),
            "price": self.pick(9.99, [None, *EDGE_CASE_PRICES], 0.5),
            "event_timestamp": self.pick(
                arrived_at - lag, [None, *EDGE_CASE_TIMESTAMPS]
            ),
        }

    def checked_event(self, event_id: str) -> dict:
        day_offsets = (-35, -21, -20, -14, -8, -7, -1)
        prices = [None, Decimal("0.00"), Decimal("-5.25"), Decimal("99999999.99")]
        return {
            "event_id": event_id,
            "user_id": self.few(4),
            "product_id": self.few(16) - 2,
            "event_type": self.event_type(),
            "price": self.pick(Decimal("9.99"), prices, 0.5),
            "event_timestamp": self.pick(
                self.moment(day_offsets), EDGE_CASE_TIMESTAMPS, 0.05
            ),
            "ingestion_timestamp": self.pick(self.moment(day_offsets), [None]),
        }

    def files(self, make_line, headers: list[str]) -> list[tuple]:
        """Generate lines for 12 files, covering duplicates, near-duplicates and line number gaps."""
        bodies = [
            [make_line() for _ in range(self.random.randrange(50))] for _ in range(7)
        ]
        base_body = [make_line() for _ in range(60)]
        bodies += [
            base_body,
            ["", *base_body],
            base_body[::-1],
            base_body + base_body[:1],
            [],
        ]
        lines = []
        for index, (file_id, body) in enumerate(zip(self.numbers(12), bodies)):
            line_no = 0
            for line in headers[index : index + 1] + body:
                line_no += 1 if index < 10 else self.random.choice([1, 2, 3])
                lines.append((file_id, line_no, line))
        return lines

    def csv_line(self) -> str:
        fields = [
            self.event_id().replace("\\", ""),
            self.pick("1", RAW_INTEGERS),
            self.pick("2", RAW_INTEGERS),
            self.pick(self.event_type(), ['"wish,list"', '""']),
            self.pick("9.99", RAW_PRICES, 0.4),
            self.pick("2025-03-04 09:05:00", RAW_TIMESTAMPS, 0.3),
        ]
        quoted = [field if '"' in field else f'"{field}"' for field in fields]
        output_fields = self.pick(
            fields, [quoted, fields[:3], fields[:5], [*fields, ""], [*fields, "x", "y"]]
        )
        return self.pick(",".join(output_fields), ["", "   ", HEADER, ",,,,,"], 0.08)

    def json_line(self) -> str:
        raw_numbers = ["null", '"1"', "1.0", "1e0", "-7", "2147483648", "true", "[1]"]
        raw_contexts = [
            '"none"',
            "{}",
            '[{"channel":"app"}]',
            '{"channel":null}',
            '"{}"',
        ]
        fields = [
            ("event_id", self.pick(json.dumps(self.event_id()), ["null"])),
            ("user_id", self.pick("1", raw_numbers)),
            ("product_id", self.pick("2", raw_numbers)),
            (
                "event_type",
                json.dumps(self.event_type(), ensure_ascii=self.pick(False, [True])),
            ),
            (
                "price",
                self.pick(
                    "9.99", ['"9.99"', "1.005", "25e-1", "3", "1e12", '{"a":1}'], 0.4
                ),
            ),
            (
                "event_timestamp",
                json.dumps(self.pick("2025-03-04", [*RAW_TIMESTAMPS, 20250304], 0.3)),
            ),
            ("currency", self.pick('"EUR"', ["null", '""', '"~\\"\\\\"'])),
            ("quantity", self.pick("2", raw_numbers)),
            (
                "context",
                self.pick('{"signed_in": true, "channel": "web"}', raw_contexts, 0.4),
            ),
        ]
        fields += self.pick(
            [], [[("user_id", '"x"')], [("user_id", "5")], [("User_Id", "6")]]
        )
        sampled_fields = self.random.sample(fields, len(fields) - self.pick(0, [1, 2]))
        line = (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in sampled_fields)
            + "}"
        )
        malformed = [
            line[:-1],
            line[:25],
            line + " x",
            line + line,
            f"{line},{line}",
            f"[{line}]",
        ]
        return self.pick(
            line, [*malformed, f" {line} ", "", " ", "{}", "null", "7", "{'a': 1}"], 0.2
        )

    def timed_work(self) -> dict:
        start_ts = self.moment([0])
        duration = timedelta(seconds=self.random.choice([0, 1.5, 1.5, 600, -2]))
        return {
            "n_rows": self.pick(self.few(4) * 100, [None]),
            "start_ts": start_ts,
            "end_ts": self.pick(start_ts + duration, [None]),
            "status": self.pick("ok", ["failed", "killed", "OK"], 0.45),
        }

    def attempts(self) -> list[dict]:
        def generate_phase() -> dict | None:
            name = self.random.choice(["write", "validate", "unknown", None])
            return self.pick(
                {"phase": name, "millis": self.pick(self.few(3), [None])}, [None]
            )

        return [
            {
                "attempt_id": attempt_id,
                "run_id": self.few(20),
                "sink": self.random.choice(["table", "table", "quarantine", "Table"]),
                "batch_id": self.random.randrange(6),
                "phases": self.pick(
                    [generate_phase() for _ in range(self.few(4))], [None]
                ),
            }
            | self.timed_work()
            for attempt_id in self.numbers(300)
        ]

    def task(self, task_id: int, attempts: list[dict]) -> dict:
        attempt_id = self.pick(attempts[self.few(60)]["attempt_id"], [-99])
        task_fields = {"slice_no": self.few(4), "try_no": self.few(3)}
        return (
            {"task_id": task_id, "attempt_id": attempt_id}
            | task_fields
            | self.timed_work()
        )

    def source_file(self, file_id: int) -> tuple:
        batch_id = self.pick(self.few(7), [None], 0.3)
        run_id = self.few(22)
        file_name = f"f{self.few(9)}.csv"
        return file_id, run_id, file_name, self.few(999), self.moment([0]), batch_id

    def logs(self) -> list[tuple]:
        lines = []
        for run_id, n_lines in enumerate([150, 40, 10, 1]):
            for component in LOG_MESSAGES:
                line_no, line = 0, "stray text"
                for _ in range(n_lines):
                    line_no += self.pick(1, [70_000], 0.1)
                    line = self.pick(self.log_line(component), [line])
                    lines.append((run_id, component, line_no, line))
        return lines

    def log_line(self, component: str) -> str:
        timestamp = self.pick(
            f"2025-03-03 10:00:0{self.few(3)},250", ["2025-02-30 10:00:00,000"], 0.05
        )
        level = self.pick("INFO", ["ERROR", "info"], 0.1)
        message = self.random.choice(LOG_MESSAGES[component]).format(
            n=self.few(12), m=self.few(99)
        )
        line = self.pick(
            f"{timestamp} - {level} - {message}",
            [f"{timestamp} | {level} | a_b | {message}"],
            0.3,
        )
        return self.pick(line, ["", "  at some_function", line[:26]])
