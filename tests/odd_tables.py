"""Generate small captured streams covering the edge cases that jobs must handle.

All data is synthetic, and the malformed lines and bytes are intentional. The data is skewed: one
key, feed, lane and partition hold a third of the rows. Timestamps arrive out of order, tie, fall
on window boundaries and start before 1970. Numbers reach their type limits, and nullable columns
contain nulls.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidemill.queries import CUTOVER_MS

_SECOND_US = 1_000_000
_SPAN_US = 600 * _SECOND_US
_START_US = CUTOVER_MS * 1000 - _SPAN_US // 2
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "reading": pa.int32(),
    "age": pa.int32(),
    "received_at": _UTC_TIMESTAMP,
    "event_at": _UTC_TIMESTAMP,
    "appended_at": _UTC_TIMESTAMP,
    "ts": pa.timestamp("us"),
    **dict.fromkeys(["msg_key", "msg_value"], pa.binary()),
    **dict.fromkeys(
        ["sensor", "line", "person_name", "sex", "topic", "event_type", "text"],
        pa.string(),
    ),
}

_NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\xe9",
    "e\u0301",
    "\U0001f30a",
    "\uffee",
    "x" * 3000,
]
_WHITESPACE = [
    " ",
    "  ",
    "\t",
    "\x0b",
    "\x0c",
    "\n",
    "\r",
    "\r\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
]
_EDGE_CASE_EVENT_LINES = [
    *(
        None,
        "",
        ",",
        "code,time",
        "k",
        "k,",
        "k,,",
        ",5",
        "k,-5",
        "k,0",
        "k,5x",
        "k,5_",
        "k,1.5",
    ),
    *(
        "k\xe9y,7",
        "k,\u0663",
        "k,000000000000001",
        "k,00000000000001",
        "k,12\n",
        "\nk,12",
    ),
]
_EDGE_CASE_SALES = [
    *(
        None,
        b"",
        b"|",
        b"|||",
        b"k|m|",
        b"k|m",
        b"k|m|1|x",
        b"||3",
        b"k||4",
        b"k|m|7||",
        b"{}",
    ),
    *(
        b"k|m|+1",
        b"k|m|-0",
        b"k|m|2147483647",
        b"k|m|-2147483648",
        b"k|m|" + b"0" * 30 + b"9",
    ),
    *(
        b"\xff|m|1",
        b"\xfe|m|2",
        b"\xe2\x82|\xb0|3",
        b"\xed\xa0\x80|m|4",
        b"k\n|m\n|5",
        b" k|m|6",
    ),
]
_BAD_AMOUNTS = [
    b"5.0",
    b" 5",
    b"5 ",
    b"5\n",
    b"+",
    b"--1",
    b"2147483648",
    b"1e3",
    b"\xd9\xa3",
]


def write_edge_case_tables(output_dir: Path, n_rows: int, seed: int = 0) -> str:
    """Write each table, sized by ``n_rows``, to ``output_dir`` and return the directory path."""
    generator = _RowGenerator(random.Random(seed))
    for table_name, rows in generator.tables(max(n_rows, 1)).items():
        generator.rng.shuffle(rows)
        schema = pa.schema(
            [(name, _COLUMN_TYPES.get(name, pa.int64())) for name in rows[0]]
        )
        table = pa.Table.from_pylist(rows if n_rows else [], schema)
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


class _RowGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def tables(self, n: int) -> dict[str, list[dict]]:
        return {
            "readings": self.arrivals(n, self.reading),
            "keyed_values": self.arrivals(n, self.keyed_value),
            "text_lines": self.arrivals(n // 3 + 1, lambda _: {"line": self.text()}),
            "event_lines": self.arrivals(n, self.event_line),
            "age_records": self.arrivals(
                n, self.fact("age", [None, -1, 0, 31, 44, 2**31 - 1])
            ),
            "sex_records": self.arrivals(
                n, self.fact("sex", [None, "", "1", "1 ", "2", "9"])
            ),
            "sales_topic": self.topic(n),
            "events": [self.user_event() for _ in range(n)],
            "documents": [
                {"doc_id": i, "text": self.text()} for i in range(n // 10 + 1)
            ],
        }

    def sometimes(self, probability: float) -> bool:
        return self.rng.random() < probability

    def clock(self, progress: float) -> int:
        now_us = _START_US + int(progress * _SPAN_US)
        if self.sometimes(0.05):
            now_us += self.rng.randrange(-40 * _SECOND_US, 15 * _SECOND_US)
        if self.sometimes(0.3):
            now_us += self.rng.choice([-1, 0, 0, 0, 1]) - now_us % (
                self.rng.choice([1, 5]) * _SECOND_US
            )
        return now_us

    def sender_clock(self, now_us: int) -> int | None:
        if self.sometimes(0.03):
            return (
                self.rng.choice([None, None, -1, -3 * _SECOND_US - 1])
                if now_us > 0
                else None
            )
        if self.sometimes(0.1):
            return now_us - self.rng.randrange(60 * _SECOND_US)
        return now_us + self.rng.choice([0, 0, -1000, -_SECOND_US, 2 * _SECOND_US])

    def key(self, hot_key, edge_cases: list, make_key):
        if self.sometimes(1 / 3):
            return hot_key
        return (
            self.rng.choice(edge_cases)
            if self.sometimes(0.3)
            else make_key(self.rng.randrange(30))
        )

    def name(self) -> str | None:
        return self.key("hot", _NAMES, "key{}".format)

    def arrivals(self, n: int, make_payload) -> list[dict]:
        rows, seq = [], -(2**33)
        for i in range(n):
            seq += self.rng.randrange(64, 2**24)
            in_lane_zero = self.sometimes(1 / 3)
            now_us = self.clock(i / n)
            if i < n // 10:
                now_us -= _START_US + _SPAN_US // 20
            rows.append(
                {
                    "seq": seq - seq % 64 * in_lane_zero,
                    "received_at": now_us,
                    **make_payload(now_us),
                }
            )
        return rows

    def reading(self, now_us: int) -> dict:
        sensor = self.name()
        value = round(self.rng.gauss(-2, 4) * self.rng.paretovariate(1.5))
        if sensor in ("a", "key1"):
            value = 2**31 - 1 - self.sometimes(0.1)
        elif self.sometimes(0.01):
            value = self.rng.choice([2**31 - 1, -(2**31)])
        if self.sometimes(0.9 if sensor == "key2" else 0.1):
            value = None
        return {
            "sensor": sensor,
            "reading": value,
            "event_at": self.sender_clock(now_us),
        }

    def keyed_value(self, _: int) -> dict:
        key = self.key(None, [0, -1, 2**63 - 1, -(2**63), 2**53, 2**53 + 1], int)
        delta = self.rng.choice(
            [None, 0, *(self.rng.randrange(-50, 50) for _ in range(6))]
        )
        if self.sometimes(0.02):
            delta = self.rng.choice([2**55 + 1, -(2**55) - 1])
        return {
            "key_id": key,
            "delta": abs(delta) if delta and key in (3, 4) else delta,
        }

    def text(self) -> str | None:
        if self.sometimes(0.1):
            return self.rng.choice([None, "", *_WHITESPACE])
        words = [self.name() or "" for _ in range(self.rng.randrange(1, 9))]
        line = "".join(
            word + self.rng.choice([" ", self.rng.choice(_WHITESPACE)])
            for word in words
        )
        return line if self.sometimes(0.3) else line[:-1]

    def event_line(self, now_us: int) -> dict:
        feed_id = self.key(0, [-1, 2**40], lambda x: x % 3)
        event_ms = now_us // 1000 - self.rng.choice(
            [0, 0, 0, 2_000, 9_999, 10_000, 13_000, 70_000]
        )
        if self.sometimes(0.003):
            event_ms += 30_000
        code = self.key("hot", ["", "A", "a", "_", "007"], "{:06}".format)
        line = f"{code}{self.rng.choice([',', ',', ' ; ', ',-'])}{event_ms}{self.rng.choice(['', ',x'])}"
        if self.sometimes(0.3):
            line = f"again,{CUTOVER_MS - 200_000}"
        elif self.sometimes(0.1):
            line = self.rng.choice(_EDGE_CASE_EVENT_LINES)
        elif now_us > _START_US + 0.98 * _SPAN_US and self.sometimes(0.1):
            line = "future,99999999999999"
        return {"feed_id": feed_id, "line": line}

    def fact(self, column: str, values: list):
        return lambda now_us: {
            "person_name": self.name(),
            column: self.rng.choice(values),
            "event_at": self.sender_clock(now_us),
        }

    def sale(self, partition: int, progress: float) -> bytes | None:
        if self.sometimes(0.15):
            return self.rng.choice(_EDGE_CASE_SALES)
        if partition != 1 and progress > 0.6 and self.sometimes(0.05):
            return b"k|m|" + self.rng.choice(_BAD_AMOUNTS)
        return f"{self.name() or ''}|note|{self.rng.randrange(-4_000, 6_000)}".encode()

    def topic(self, n: int) -> list[dict]:
        rows = []
        offsets = {-1: -50, 0: 0, 1: 2**40, 2: 7, 3: 7, 5: 0, 8: 0}
        for i in range(n):
            progress = i / n
            partition = self.key(
                0, [-1, 5 if progress < 0.4 else 8], lambda x: 1 + x % 3
            )
            offsets[partition] += self.rng.choice([1, 1, 1, 2, 90])
            record = {
                "msg_offset": offsets[partition],
                "partition_no": partition,
                "topic": "sales",
                "appended_at": self.clock(progress),
                "msg_key": self.rng.choice(
                    [None, b"", b"k", b"\xf0\x9f\x8c", b"\xc0\xaf"]
                ),
                "msg_value": self.sale(partition, progress),
            }
            rows += [record] * (self.rng.randrange(2, 5) if self.sometimes(0.05) else 1)
        return rows

    def user_event(self) -> dict:
        day_us = 86_400 * _SECOND_US
        event_us = self.rng.randrange(-9, 9) * day_us + self.rng.choice(
            [-1, 0, self.rng.randrange(day_us)]
        )
        return {
            "event_id": self.rng.randrange(200),
            "ts": None if self.sometimes(0.05) else event_us,
            "user_id": self.key(1, [None], int),
            "event_type": self.rng.choice(["click", "purchase", "Click", "view", None]),
        }
