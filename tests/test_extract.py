"""Tests for source readers, snapshots, sampling and text dump ingestion."""

import math
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from marquee.plans.live_extract import consistent_snapshot
from marquee.plans.staging import star_transform
from marquee.sources.invoice_dump import invoice_dump_ingest
from marquee.sources.schemas import LINE_TABLES, STAR_INPUTS
from marquee.sources.tables import FrameSource, MissingColumnError, Source, open_source
from marquee.star.dimensions import dim_date
from marquee.storage.snapshot import Snapshot
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.tables import SMALL_SOURCE_ROWS, create_arrow_table

pytestmark = pytest.mark.usefixtures("together")

# Synthetic lines mapped to their expected status. Most are deliberately malformed.
DUMP_LINES = {
    " 007 , 2024-03-10T02:30:00.5 , , -0.1 ": "ok",
    "999999999999999999,2024-02-29,99999999.99,0": "ok",
    None: "fields",
    "": "fields",
    "1,2024-01-01,1,1,": "fields",
    "1,2024-01-01,1,1" + ",x" * 50_000: "fields",
    "id,createdate,totaldiscount,totalamount": "id",
    "1234567890123456789,2024-01-01,1,1": "id",
    "١٢,2024-01-01,1,1": "id",
    "1\n,2024-01-01,1,1": "id",
    "\t1,2024-01-01,1,1": "id",
    "1,2023-02-29,1,x": "date",
    "1,0000-01-01,1,1": "date",
    "1,2024-01-01 24:00:00,1,1": "date",
    "1,2024-01-01 23:59:60,1,1": "date",
    "1,2024-01-01 10:00,1,1": "date",
    "1,2024-01-01 10:00:00.1234567,1,1": "date",
    "1,2024-01-01 10:00:00Z,1,1": "date",
    "1,,1,1": "date",
    "1,2024-01-01,1.005,1": "amount",
    "1,2024-01-01,1,100000000": "amount",
    "1,2024-01-01,+1,1": "amount",
    "1,2024-01-01,1.,1": "amount",
    "1,2024-01-01,1,1\n": "amount",
}


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (star_transform, "productusage", "product_id"),
    ],
)
def test_missing_column_error_names_table_and_column(
    spark, make_source, job, table, column
):
    source = make_source(
        **{
            table: create_arrow_table(table, SMALL_SOURCE_ROWS[table]).drop_columns(
                column
            )
        }
    )
    with pytest.raises(MissingColumnError, match=f"{table}.*{column}"):
        job(spark, source)


def test_reads_partitioned_source_table(spark, small, folder):
    rooms_df = open_source(spark, small).read("room", "id", "cinema_id")
    rooms_df.write.partitionBy("cinema_id").parquet(f"{folder}/room.parquet")
    assert_same_rows(
        open_source(spark, folder).read("room", "id", "cinema_id"), rooms_df
    )


def test_parses_date_strings_and_fails_on_invalid_input(spark):
    def get_date_keys(text: str):
        invoice_df = spark.range(1).withColumn("createDate", lit(text))
        return collect_sorted_rows(
            dim_date(spark, FrameSource(spark, {"invoice": invoice_df})), "DateSK"
        )

    assert get_date_keys("2024-03-10 02:30:00") == [("20240310023000",)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        get_date_keys("soon")


class ConcurrentWriteSource(Source):
    """Source that inserts a sale with a new showtime, room and cinema before every read."""

    def __init__(self, spark, make_source):
        super().__init__(spark)
        self.make_source = make_source
        self.tables = SMALL_SOURCE_ROWS
        self.sales = iter(range(1_000, 2_000))

    def _open(self, table):
        n = next(self.sales)
        sale = {
            "ticket": (n, n, n),
            "productusage": (n, n),
            "showtime": (n, n, n),
            "room": (n, n),
        }
        self.tables = {
            name: [*self.tables[name], sale.get(name, (n,))] for name in STAR_INPUTS
        }
        return open_source(self.spark, self.make_source(**self.tables)).raw(table)


def test_snapshot_is_consistent_under_concurrent_writes(spark, make_source, folder):
    report_df = consistent_snapshot(
        spark, ConcurrentWriteSource(spark, make_source), folder
    )
    counts = {
        table: tuple(row_counts)
        for table, *row_counts in collect_sorted_rows(report_df)
    }
    snapshot = Snapshot(spark, folder)

    assert collect_sorted_rows(snapshot.read("invoice").where("id >= 1000"), "id") == [
        (1_000,)
    ]
    for table in LINE_TABLES:
        retained, deferred, orphaned = counts[table]
        assert (retained, orphaned) == (
            len(SMALL_SOURCE_ROWS[table]),
            1,
        ) and deferred >= 1
        assert collect_sorted_rows(
            snapshot.read(table).where("invoice_id > 5"), "invoice_id"
        ) == [(1_000,)]
        assert snapshot.read(f"held_{table}").count() == deferred + orphaned
    for child, parent in [
        ("showtime", "movie"),
        ("showtime", "room"),
        ("room", "cinema"),
    ]:
        foreign_keys_df = (
            snapshot.read(child).where("id >= 1000").select(f"{parent}_id")
        )
        assert foreign_keys_df.subtract(snapshot.read(parent).select("id")).isEmpty()


def test_dump_line_status_reports_first_validation_error(spark, make_source, folder):
    source = make_source(invoice_dump=list(enumerate(DUMP_LINES)))
    lines = collect_sorted_rows(invoice_dump_ingest(spark, source, folder))

    assert [line[1] for line in lines] == list(DUMP_LINES.values())
    assert lines[0][2:] == (
        7,
        datetime(2024, 3, 10, 2, 30, 0, 500_000),
        None,
        Decimal("-0.10"),
    )
    assert lines[1][2:] == (
        10**18 - 1,
        datetime(2024, 2, 29),
        Decimal("99999999.99"),
        0,
    )
    assert {line[2:] for line in lines[2:]} == {(None,) * 4}
    quarantined = collect_sorted_rows(
        Snapshot(spark, folder).read("quarantine"), "line_id", "raw_line"
    )
    assert quarantined == list(enumerate(DUMP_LINES))[2:]
    assert dim_date(spark, folder).count() == 2


def test_dump_parsing_matches_python_reference(spark, data):
    def parse(line: str | None) -> tuple:
        fields = [field.strip(" ") for field in (line or "").split(",")]
        if len(fields) != 4:
            return ("fields",)
        if not re.fullmatch(r"\d{1,18}", fields[0], re.ASCII):
            return ("id",)
        try:
            date_match = re.fullmatch(
                r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", fields[1]
            )
            created_at = datetime.fromisoformat(date_match[0] if date_match else "")
        except ValueError:
            return ("date",)
        if not all(
            re.fullmatch(r"|-?\d{1,8}(\.\d\d?)?", text, re.ASCII) for text in fields[2:]
        ):
            return ("amount",)
        return (
            "ok",
            int(fields[0]),
            created_at,
            *[Decimal(t) if t else None for t in fields[2:]],
        )

    lines = (
        connect_duckdb(data("sf0.1"))
        .sql("FROM invoice_dump ORDER BY line_id")
        .fetchall()
    )
    expected = [(line_id, *parse(line), *[None] * 4)[:6] for line_id, line in lines]
    assert collect_sorted_rows(invoice_dump_ingest(spark, data("sf0.1"))) == expected
