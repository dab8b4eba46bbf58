"""Small synthetic test feeds covering the edge cases their schemas allow.

The data is skewed: one sensor produces over a third of the rows and reports a constant high level
for a period. Arrival times repeat, fall on window boundaries, move backwards and cross a daylight
saving time transition. Some lines are deliberately malformed.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_MS = 1_741_498_020_000
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

IDS = ["s1"] * 8 + [
    "s2",
    "s2",
    "s3",
    "S1",
    " s1",
    "s1 ",
    "",
    '"q"/=',
    "水位",
    "x" * 400,
    "\ufeffs1",
]
MALFORMED_LINES = [
    *(
        "",
        " ",
        "s1",
        "s1,1",
        "id,ts,vc",
        "s1;1;2",
        "s1,,",
        "s1,null,3",
        "s1,1.0,3",
        "s1, 1,3",
    ),
    *("s1,1,3 ", "s1,1,3\N{LINE SEPARATOR}", "s1,1,\t3", "s1,+-1,3", "s1,-,3"),
    *("s1,\N{ARABIC-INDIC DIGIT ONE},3", "s1,1,0x1", "s1,1e1,3"),
    *(
        "s1,1,2147483648",
        "s1,9223372036854775808,3",
        "\ufeff",
        "s1,1,2s2,3,4",
        "\0",
        "z" * 5000,
    ),
]
MALFORMED_NUMBERS = [
    "",
    " 7",
    "7 ",
    "7.0",
    "seven",
    "+",
    "2147483648",
    "-2147483649",
    "7\x85",
    "７",
]
WORDS = ["a"] * 6 + [
    "b",
    "B",
    "",
    "",
    "c,",
    "é",
    "e\u0301",
    "水",
    "😀",
    "￮",
    "d\te",
    "\xa0",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_COLUMNS = {
    "seq": pa.int64(),
    "line": pa.string(),
    "arrival_time": _TIMESTAMP_TYPE,
}
_READING_COLUMNS = {
    "seq": pa.int64(),
    "id": pa.string(),
    "ts": pa.int64(),
    "vc": pa.int32(),
    "arrival_time": _TIMESTAMP_TYPE,
}
_COLUMNS_BY_FEED = {
    "readings": _READING_COLUMNS,
    "control_readings": _READING_COLUMNS,
    "sensor_lines": _LINE_COLUMNS,
    "threshold_rules": _LINE_COLUMNS,
    "number_lines": _LINE_COLUMNS,
    "text_lines": _LINE_COLUMNS,
    "keepalives": {
        "seq": pa.int64(),
        "id": pa.string(),
        "ts": pa.int32(),
        "arrival_time": _TIMESTAMP_TYPE,
    },
    "site_labels": {
        "site_id": pa.int64(),
        "label": pa.string(),
        "arrival_time": _TIMESTAMP_TYPE,
    },
    "site_tallies": {
        "site_id": pa.int64(),
        "label": pa.string(),
        "n": pa.int32(),
        "arrival_time": _TIMESTAMP_TYPE,
    },
    "topic_records": {
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "offset_no": pa.int64(),
        "key_bytes": pa.binary(),
        "value_bytes": pa.binary(),
        "record_time": _TIMESTAMP_TYPE,
        "txn_committed": pa.bool_(),
        "arrival_time": _TIMESTAMP_TYPE,
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "value": pa.float64(),
        "user_id": pa.int64(),
    },
}


class _FeedGenerator(random.Random):
    def arrivals(self, count: int) -> list[tuple[int, int]]:
        """Generate pairs of `seq` and arrival time in microseconds, spanning about six minutes."""
        pairs = []
        seq = -(2**62)
        time_scale = 600 // count
        clock_ms = START_MS
        for _ in range(count):
            seq += self.choice([1, 1, 7, 10**9, 2**55])
            clock_ms += time_scale * self.choice(
                [0, 0, 0, 0, 1, 499, 500, 1000, 1000, 1000]
            )
            if self.random() < 0.03:
                clock_ms += 5000 - clock_ms % 1000
            clock_skew_ms = (
                self.choice([1, 5000, 70_000, 200_000]) if self.random() < 0.06 else 0
            )
            pairs.append((seq, 1000 * (clock_ms - clock_skew_ms)))
        return pairs

    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def event_second(self, arrival_us: int) -> int:
        if self.random() < 0.04:
            return self.choice([0, -1, -10, -11, 7, -(10**12)])
        return arrival_us // 10**6 - self.choice(
            [0, 0, 0, 0, 1, 2, 3, 4, 6, 9, 14, 100, -2]
        )

    def level(self) -> int:
        is_outlier = self.random() < 0.06
        return (
            self.choice([INT_MIN, INT_MAX, -9999, -1])
            if is_outlier
            else self.randint(2, 18)
        )

    def readings(self, count: int) -> list[tuple]:
        rows = []
        for seq, arrival_us in self.arrivals(count):
            payload = self.choice(IDS), self.event_second(arrival_us), self.level()
            payload = tuple(map(self.maybe, payload))
            if rows and self.random() < 0.15:
                payload = self.choice(rows[-self.choice([3, 200]) :])[1:4]
            if 200 <= len(rows) < 240 and payload[0] == "s1":
                payload = *payload[:2], 12
            rows.append((seq, *payload, arrival_us))
        return rows

    def sensor_line(self, arrival_us: int) -> str:
        if self.random() < 0.12:
            return self.choice(MALFORMED_LINES)
        template = self.choice(
            ["{},{},{}"] * 5 + ["{},{:+},{:+}", "{},{:025},{:015}", "{},{},{},x,"]
        )
        return template.format(
            self.choice(IDS), self.event_second(arrival_us), self.level()
        )

    def number_line(self, number: int) -> str:
        if self.random() < 0.1:
            return self.choice(MALFORMED_NUMBERS)
        return format(number, self.choice("+-"))

    def tick(self, arrival_us: int) -> str:
        second = self.event_second(arrival_us)
        even_only = arrival_us // (30 * 10**6) % 3 == 0
        return self.number_line(second - second % 2 if even_only else second)

    def lines(self, count: int, make_line) -> list[tuple]:
        return [
            (seq, make_line(arrival_us), arrival_us)
            for seq, arrival_us in self.arrivals(count)
        ]

    def topic_records(self) -> list[tuple]:
        offsets = {
            ("levels", 0): 0,
            ("levels", 1): 50,
            ("levels", 2): 2**40,
            ("notes", 0): 0,
        }
        rows = []
        for _, arrival_us in self.arrivals(300):
            topic_partition = self.choice([("levels", 0)] * 2 + list(offsets))
            offsets[topic_partition] += self.choice([1, 1, 3])
            corrupt_prefix = self.choice(
                [b""] * 12 + [b"\xff", b"\xe6\xb0", b"\xf0\x9f\x98"]
            )
            value = self.maybe(corrupt_prefix + self.sensor_line(arrival_us).encode())
            sent_us = arrival_us - 1000 * self.choice(
                [0, 0, 9000, 10_000, 10_001, 30_000]
            )
            key = self.maybe(b"k")
            committed = self.random() > 0.1
            rows.append(
                (
                    *topic_partition,
                    offsets[topic_partition],
                    key,
                    value,
                    sent_us,
                    committed,
                    arrival_us,
                )
            )
        return rows + self.choices(rows, k=60)

    def site_rows(self, hot_site_id: int, with_count: bool) -> list[tuple]:
        rows = []
        for _, arrival_us in self.arrivals(60):
            site_id = self.maybe(self.choice([hot_site_id] * 6 + list(range(12))))
            count = [self.maybe(self.randint(0, 3))] if with_count else []
            rows.append(
                (site_id, self.maybe(self.choice(["", " a", "b"])), *count, arrival_us)
            )
        return rows + rows[:5]

    def events(self) -> list[tuple]:
        extreme_values = [
            float("nan"),
            float("inf"),
            -float("inf"),
            2.0**31,
            INT_MAX + 0.5,
            INT_MIN - 0.5,
        ]
        values = [*extreme_values, float(INT_MIN), -0.5, -0.0, 0.5, 1.0, 1.9, 2.0]
        timestamps = [
            0,
            -1,
            18_000 * 10**6,
            18_000 * 10**6 - 1,
            1000 * START_MS,
            1_741_487_400 * 10**6,
        ]
        pools = timestamps, values, [2**60, 2**60 + 1, *range(12)]
        return [
            (1, *(self.maybe(self.choice(pool)) for pool in pools)) for _ in range(200)
        ]

    def text_line(self, _arrival_us: int) -> str:
        return " ".join(self.choices(WORDS, k=self.randint(0, 6)))


def build(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every feed, in `seq` order. Timestamps are epoch microseconds."""
    generator = _FeedGenerator(seed)
    timeouts = [None, 0, -3, 1, 1, 1, 2, 2, 5, 30]
    return {
        "readings": generator.readings(600),
        "control_readings": generator.readings(300),
        "sensor_lines": generator.lines(600, generator.sensor_line),
        "threshold_rules": generator.lines(
            40, lambda _: generator.number_line(generator.level())
        )[3:],
        "number_lines": generator.lines(300, generator.tick),
        "text_lines": generator.lines(150, generator.text_line),
        "keepalives": [
            (
                seq,
                generator.maybe(generator.choice(IDS)),
                generator.choice(timeouts),
                arrival_us,
            )
            for seq, arrival_us in generator.arrivals(300)
        ],
        "topic_records": generator.topic_records(),
        "site_labels": generator.site_rows(7, with_count=False),
        "site_tallies": generator.site_rows(3, with_count=True),
        "events": generator.events(),
    }


def write(directory: Path, feeds: dict[str, list[tuple]]) -> None:
    """Write each feed to a single Parquet file, with rows in random order."""
    for feed, rows in feeds.items():
        write_feed_file(
            directory / f"{feed}.parquet",
            feed,
            random.Random(0).sample(rows, len(rows)),
        )


def write_feed_file(path: Path, feed: str, rows: list[tuple]) -> None:
    schema = pa.schema(_COLUMNS_BY_FEED[feed])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
