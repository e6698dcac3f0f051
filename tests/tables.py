"""Small source tables for tests. All names, sales and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.sources.schemas import SOURCE_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

# Each of the fact table's seven joins drops or duplicates a row in this dataset.
SMALL_SOURCE_ROWS = {
    "ticket": [
        (1, 100, 1, 90, "A1"),
        (2, 100, 1, 110, "A2"),
        (3, 200, 2, 80, "A1"),
        (4, 200, 4, 70, "A2"),
        (5, 100, 5, 60, "A3"),
        (6, 999, 1, 50),
        (7, 300, 1, 50),
        (8, 400, 1, 50),
        (9, 500, 1, 50),
        (10, 100, None, 50),
        (11, 100, 99, 50),
    ],
    "showtime": [(100, 1, 10), (200, 2, 20), (300, 99, 10), (400, 1, 99), (500, 1, 30)],
    "movie": [(1, "Alpha", "Drama"), (2, "Beta", None), (3, "Unsold", "Comedy")],
    "room": [(10, 1), (20, 2), (30, 99)],
    "cinema": [(1, "Rạp Một"), (2, "Rạp Hai")],
    "invoice": [
        (1, "2024-03-31 23:59:59", 10, 240),
        (2, "2024-04-01 09:00:00", 0, 80),
        (3, "2024-04-01 09:00:00.5", 0, 30),
        (4, "2024-02-29 18:30:05", 5, 105),
        (5, "2024-02-29 18:30:05", 0, 60),
    ],
    "product": [(1, "Bắp rang", 30), (2, "Nước", 20)],
    "productusage": [
        (1, 1),
        (1, 2),
        (3, 1),
        (4, 2),
        (4, 2),
        (5, 99),
        (None, 1),
        (99, 1),
    ],
    "invoice_changes": [],
    "movie_changes": [],
    "invoice_dump": [],
    "movie_runtime": [(1, 90), (2, 300), (3, 5_400)],
}

# Timestamps just before year end, the end of a leap day, New York's DST transitions, and the
# jobs' default cutoff dates.
EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-11-05 01:00:00",
        "2023-12-31 23:59:00",
        "2024-02-29 23:00:00",
        "2024-03-10 01:59:00",
        "2024-03-31 23:59:00",
        "2024-06-30 23:59:00",
        "2024-09-30 23:59:00",
        "2024-11-03 00:59:00",
        "2024-12-29 23:00:00",
    )
]
# Offsets at and around one second, one minute, one hour, three hours and whole days.
EDGE_CASE_OFFSETS = [
    timedelta(seconds=seconds, microseconds=microseconds)
    for seconds in (0, 1, 60, 3_600, 10_800, 86_400, 172_800, 604_800)
    for microseconds in (-1, 0, 0, 1)
]


def create_arrow_table(table: str, rows: Sequence[Sequence]) -> pa.Table:
    """Create an Arrow table with the source table's schema, padding short rows with nulls."""

    def build_column(index: int, dtype: str) -> pa.Array:
        values = [row[index] if index < len(row) else None for row in rows]
        strings = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        return strings.cast(ARROW_TYPES[dtype])

    columns = SOURCE_COLUMNS[table].items()
    return pa.table(
        {
            name: build_column(index, dtype)
            for index, (name, dtype) in enumerate(columns)
        }
    )


def create_df(
    spark: SparkSession, column_names: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from space-separated column names and rows, preferring TIMESTAMP_NTZ."""
    table = pa.table(list(zip(*rows, strict=True)), names=column_names.split())
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_source(
    output_dir: Path, tables: Mapping[str, Sequence[Sequence] | pa.Table]
) -> str:
    """Write one Parquet file per table and return the directory path."""
    for table, rows in tables.items():
        arrow_table = (
            rows if isinstance(rows, pa.Table) else create_arrow_table(table, rows)
        )
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables with ties, nulls, orphaned foreign keys, boundary values and key skew."""
    rng = random.Random(seed)

    def sample_nullable(values: Sequence, null_rate: float = 0.04):
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_skewed(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else sample_nullable(values)

    def sample_timestamp():
        return rng.choice(EDGE_CASE_TIMESTAMPS) + rng.choice(EDGE_CASE_OFFSETS)

    def generate_change_log(
        ids: Sequence[int], size: int, *columns: Sequence
    ) -> list[tuple]:
        changes = []
        for change_id in range(size):
            op = rng.choice("IUUUDDd")
            values = [
                None if op == "D" else sample_nullable(column, 0.1)
                for column in columns
            ]
            changes.append(
                (
                    change_id,
                    sample_skewed(ids) or ids[-1],
                    op,
                    rng.choice(timestamps),
                    *values,
                )
            )
        changes += rng.choices(changes, k=size // 10)
        return rng.sample(changes, len(changes))

    def generate_invoice(invoice_id: int) -> tuple:
        if rng.random() < 0.3:
            return invoice_id, timestamps[0], "0.07", 100, 1, "web", timestamps[0]
        created_at = sample_nullable(timestamps)
        posted_at = sample_nullable(
            [
                (created_at or sample_timestamp()) + offset
                for offset in EDGE_CASE_OFFSETS
            ]
            + timestamps[:3]
        )
        values = (
            sample_nullable(discounts),
            sample_nullable(amounts),
            sample_skewed(range(1, 25)),
            sample_nullable(channels),
        )
        return invoice_id, created_at, *values, posted_at, sample_nullable(notes, 0.8)

    timestamps = [sample_timestamp() for _ in range(150)]
    prices = [0, "-5.00", "0.01", 10, 10, 30, "30.01", "33.33", 100, "99999999.99"]
    amounts = [0, "-1.00", 30, 90, 100, 100, "99999999.99"]
    discounts = [0, 0, "-3.00", "0.01", 1, 10, "10.01", 30, "99999999.99"]
    channels = ["web", "Web", "web ", "counter", "", "null"]
    notes = ["", 'said "thanks",\nthen left 🎬', "x" * 8_000]
    names = [
        "",
        " ",
        "Rạp",
        "Rạp ",
        "n" * 100,
        "n" * 100 + " ",
        "🍿" * 50,
        "🍿" * 50 + "!",
    ]
    titles = ["", "Café", "Café", "t" * 255, "t" * 256, "🎬" * 128, 'a "b"\nc']
    genres = [
        "",
        " , ",
        "Drama",
        "drama ,DRAMA",
        "Épico,Drama,",
        "épico",
        "g" * 101,
        "\tx",
    ]
    candidate_ids = [*range(-3, 330), *range(2**40, 2**40 + 40)]
    invoice_ids = rng.sample(candidate_ids[1:-1], 300)
    invoice_keys = [*invoice_ids, *candidate_ids]
    return {
        "cinema": [
            (i, sample_nullable(names), sample_nullable(["Hue", "Vinh"]))
            for i in range(1, 9)
        ],
        "room": [
            (1, 1, "Grand", 20),
            *[
                (
                    i,
                    sample_nullable(range(1, 10)),
                    "Room",
                    sample_nullable([-1, 0, 5, 10, 15]),
                )
                for i in range(2, 16)
            ],
        ],
        "movie": [
            (
                i,
                sample_nullable(titles),
                sample_nullable(genres),
                sample_nullable([t.date() for t in timestamps]),
            )
            for i in range(1, 19)
        ],
        "product": [
            (i, sample_nullable(names), sample_nullable(prices)) for i in range(-1, 12)
        ],
        "showtime": [
            (1, 1, 1, timestamps[1]),
            *[
                (
                    i,
                    sample_nullable(range(1, 20)),
                    sample_skewed(range(1, 17)),
                    sample_nullable(timestamps),
                )
                for i in range(2, 60)
            ],
        ],
        "invoice": [
            (invoice_ids[0], timestamps[2], "10.01", 90, 2),
            *map(generate_invoice, invoice_ids[1:]),
        ],
        "ticket": [
            (
                2**31 - 400 + i,
                sample_skewed(range(1, 62)),
                sample_skewed(invoice_keys),
                sample_nullable(prices),
                sample_nullable(["A1", "a1", "A1 ", "B2", "C3", "D4", ""], 0.15),
            )
            for i in range(900)
        ],
        "productusage": [
            (
                sample_skewed(invoice_keys),
                sample_skewed([3, *range(-2, 10)]),
                sample_nullable([-2, 0, 1, 1, 2, 7]),
            )
            for _ in range(450)
        ],
        "invoice_changes": generate_change_log(
            invoice_keys[1:], 150, timestamps, discounts, amounts
        ),
        "movie_changes": generate_change_log(range(1, 24), 120, titles[:3], genres[:4]),
        "invoice_dump": [
            (1, "7,2024-03-10 02:30:00,,1.5"),
            (2, None),
            (3, "7,soon,1,1"),
        ],
        "movie_runtime": [
            (i, sample_nullable([-1, 0, 1, 60, 180, 900, 901])) for i in range(2, 22)
        ],
    }
