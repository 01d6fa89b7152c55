"""Builders for small test tables. All rows, including the malformed ones, are synthetic."""

import math
import random
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.tables import SCHEMAS, table_path

BASE_TIME = datetime(2024, 3, 9, 23, 30, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` plus ``seconds``. The base is minute-aligned, 30 minutes before midnight UTC."""
    return BASE_TIME + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of a standard table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every standard table to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, ())),
            table_path(data_dir, table),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples, preserving row order."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(table_path(data_dir, table)).columns
            )
        )
    )


class Inbox:
    """A landing directory where a test writes input Parquet files for one table."""

    def __init__(self, parent: Path, table: str):
        self.table = table
        self.path = str(parent / f"inbox-{table}")
        self._files = 0
        Path(self.path).mkdir()

    def land(self, rows: Iterable[tuple]) -> None:
        self._files += 1
        pq.write_table(
            create_arrow_table(self.table, rows),
            f"{self.path}/{self._files:04d}.parquet",
        )


def split_between_duplicates(rows: list, n_batches: int) -> Iterator[list]:
    """Split sorted rows into batches with worst-case boundaries: between duplicate rows, if there are any."""
    candidate_indices = [
        i for i in range(2, len(rows)) if rows[i] == rows[i - 1] != rows[i - 2]
    ] or range(len(rows))
    split_indices = [
        candidate_indices[len(candidate_indices) * batch_index // n_batches]
        for batch_index in range(1, n_batches)
    ]
    return (rows[start:end] for start, end in pairwise([0, *split_indices, len(rows)]))


class SkewedDataGenerator:
    """Generate random tables with a hot key, a hot timestamp, many ties, duplicates and invalid values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {table: getattr(self, table)() for table in SCHEMAS}

    def access_log(self) -> list[tuple]:
        return [
            (
                self._pick(None, 1, 2, 3),
                self._page(),
                self._or_null(at(self.random.randrange(-4, 2) * 43_200 + 1800)),
            )
            for _ in range(150)
        ]

    def access_lines(self) -> list[tuple]:
        ids = [
            "7",
            "007",
            "-3",
            "",
            ' "4" ',
            '""',
            "+5",
            "1.0",
            "x",
            '"8',
            "9223372036854775808",
            '" 2"',
            "٣",
            "\t1",
        ]
        timestamps = [
            "2024-03-09 11:37:47",
            '"2024-02-29 00:00:00"',
            "",
            "2023-02-29 00:00:00",
            "2024-3-9 1:2:3",
        ]
        timestamps += [
            "2024-03-09 24:00:00",
            "2024-03-09 10:00:60",
            "2024-03-09T11:37:47",
            "2024-03-10 02:30:00",
        ]
        edge_case_lines = [
            "UserID,PageURL,Timestamp",
            " UserID,PageURL,Timestamp",
            "",
            "  ",
            "1,2",
            "1,2,,",
            "1,2,\r",
        ]
        lines = [
            f"{self._pick(*ids)},{self._pick(*ids)},{self._pick(*timestamps)}"
            for _ in range(200)
        ] + edge_case_lines * 4
        return [
            (i, f"file-{i % 3}.csv", i // 3 + 1, line + self._pick("", "\r"))
            for i, line in enumerate(lines)
        ]

    def page_visits(self) -> list[tuple]:
        timestamps = [self._time() for _ in range(400)]
        return [
            (i, self._or_null(ts), self._page(), self._landed(ts))
            for i, ts in zip(self._ids(400), timestamps)
        ]

    def topic_records(self) -> list[tuple]:
        values = [
            None,
            b"",
            b"\x01\x02\x03",
            b"\x00\x00\x00\x00\x05",
            b"\xff\xff\xff\xff",
            b"\x80\x00\x00\x00",
        ]
        keys = ["busy", None, "", "é", "é", "Busy"]
        rows = []
        for offset in self._ids(300):
            key = self._pick(*keys)
            value = self._pick(self.random.randbytes(4), *values)
            rows.append(
                (
                    keys.index(key) % 3,
                    offset + 2**33,
                    self._time(),
                    key,
                    value,
                    self.random.random() < 0.1,
                )
            )
        return self._with_copies([*rows, (9, 0, at(0), "lone", None, True)])

    def sensor_messages(self) -> list[tuple]:
        invalid_payloads = [
            None,
            "",
            "{",
            "5",
            "[]",
            '{"fields":null}',
            '{"fields":[1]}',
            '{"fields":{"Temperature":1}}',
        ]
        invalid_payloads += [
            f'{{"fields":{{"temperature":{v}}}}}'
            for v in ("null", "true", '"NaN"', '"4F"', "[1]", '""')
        ]
        invalid_payloads += [
            '{"fields":"{\\"temperature\\":1}"}',
            '{"fields":{"temperature":1}} x',
            '{"fields":{"pm2.5":"7"}}',
        ]
        threshold_payloads = [
            "1",
            "2.5",
            " 4 ",
            "5e-1",
            "0",
            "-1",
            '"9"',
            "true",
            "NaN",
            "2,5",
            "[3]",
            "",
            None,
            "01",
            "1e999",
        ]
        rows = []
        for msg_id in self._ids(500):
            topic = self._pick(
                "sensors",
                "sensors",
                "sensors",
                "threshold",
                "threshold",
                "threshold/all",
                " sensors",
            )
            kelvin = 280 + self.random.randrange(-64, 64) / 16
            sensor = self._pick('"a"', '"b"', "7", "null")
            value = self._pick(kelvin, f'" {kelvin} "', f"{kelvin / 100}e2")
            payload = f'{{"sensor":{sensor},"fields":{{"temperature":{value},"humidity":{msg_id % 90}}}}}'
            if topic.startswith("threshold") or self.random.random() < 0.2:
                payload = self.random.choice(
                    threshold_payloads
                    if topic.startswith("threshold")
                    else invalid_payloads
                )
            ts = self._time()
            site = self._pick("busy", "quiet", "Quiet", "unpolled")
            rows.append((msg_id, site, topic, ts, payload, self._landed(ts)))
        return self._with_copies(rows)

    def weather_polls(self) -> list[tuple]:
        rows = []
        for poll_id in self._ids(300):
            valid_tempk = 280 + self.random.randrange(-300, 300) / 97
            tempk = self._pick(
                valid_tempk, valid_tempk, valid_tempk, None, math.nan, math.inf
            )
            payload = self._or_null({"tempk": tempk, "humidity": 50, "sky": "clear"})
            rows.append(
                (
                    poll_id,
                    self._pick("busy", "quiet", "Quiet", "mute"),
                    self._time(),
                    payload,
                )
            )
        return self._with_copies(rows)

    def heartbeats(self) -> list[tuple]:
        rows = []
        for beat_id in self._ids(1200):
            gateway = self._pick("g0", "g0", "g1", "g2")
            n_nodes = {"g0": 26, "g1": 5, "g2": 14}[gateway]
            node = (
                self._pick(0, *range(n_nodes), *range(n_nodes))
                if beat_id % 2
                else self.random.randrange(n_nodes)
            )
            default_parent = f"n{node - 1}" if node % 5 else gateway
            edge_case_parents = [
                None,
                "stranger",
                f"n{node + 1}",
                f"n{self.random.randrange(n_nodes)}",
            ]
            parent = self._pick(
                default_parent, default_parent, default_parent, *edge_case_parents
            )
            ts = self._time()
            if gateway != "g2" or ts < at(1500):
                rows.append(
                    (beat_id, gateway, f"n{node}", parent, ts, self._landed(ts))
                )
        return self._with_copies(rows)

    def node_registry(self) -> list[tuple]:
        return [
            (
                gateway,
                f"n{node}",
                self._or_null(gateway),
                at(self._pick(3600, 0, 3540, 9000)),
            )
            for gateway in ("g0", "g9")
            for node in range(9)
        ]

    def series_points(self) -> list[tuple]:
        rows = [
            (8, 0, None),
            (8, 1, math.inf),
            (9, -5, 3.0),
            (10, 1, 7.0),
            (10, 4, 7.0),
        ]
        for series_id, length in enumerate([260, 60, 25, 3, 2]):
            for pos in self.random.sample(range(-500, 500), length):
                kelvin = self.random.uniform(270, 290)
                rows.append(
                    (
                        series_id,
                        pos,
                        (
                            kelvin
                            if length < 4
                            else self._pick(kelvin, kelvin, kelvin, None, math.nan)
                        ),
                    )
                )
        return self._with_copies(rows)

    def mailbox_messages(self) -> list[tuple]:
        workers = ["busy", "w1", "w2", "W2", "unconfigured"]
        rows = []
        for mail_id in self._ids(400):
            recipient = self._pick(*workers)
            ts = self._time()
            launcher = self._pick(None, *workers)
            rows.append(
                (
                    mail_id,
                    recipient,
                    ts,
                    launcher,
                    None,
                    "forward",
                    self.random.random() < 0.2,
                )
            )
        return rows

    def mailbox_limits(self) -> list[tuple]:
        workers = ["busy", "w1", "w2", "idle"]
        return [
            (
                config_id,
                self._pick(*workers),
                self._time(),
                self._pick(2, -1, 0, 1, 5),
                self._pick(3, -2, 1, 2, 7),
            )
            for config_id in self._ids(30)
        ]

    def _pick(self, hot_value, *alternatives):
        return (
            hot_value
            if self.random.random() < 0.5
            else self.random.choice(alternatives)
        )

    def _or_null(self, value):
        return None if self.random.random() < 0.05 else value

    def _page(self) -> int | None:
        return self._pick(3, None, None, *range(-1, 9))

    def _ids(self, count: int) -> list[int]:
        return self.random.sample(range(-count, 9 * count), count)

    def _time(self) -> datetime:
        minute_boundary = 60 * self.random.randrange(61)
        return at(
            self._pick(
                self.random.randrange(3_600_000) / 1000,
                minute_boundary,
                minute_boundary,
                minute_boundary - 1e-6,
                1200,
            )
        )

    def _landed(self, ts: datetime) -> datetime:
        return ts + timedelta(
            seconds=self._pick(0.5, 0, -2, 30, 240, 600, 600.000001, 2000)
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [self.random.choice(rows)] * (len(rows) // 2)
        )
        self.random.shuffle(rows)
        return rows
