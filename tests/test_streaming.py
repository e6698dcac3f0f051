"""Tests that streaming results are consistent regardless of row arrival and job failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from marquee.storage.table import Table
from marquee.streaming import purchases, star, takings
from marquee.streaming.job import StreamJob
from tests.comparing import assert_same_table, collect_sorted_rows, run_job_sql
from tests.tables import write_source

pytestmark = pytest.mark.usefixtures("together")

STREAMS = {
    star.stream_fact_sales_revenue: star.FactStream,
    star.stream_dim_date: lambda spark, _: star.DateStream(spark),
    takings.stream_hourly_revenue: lambda spark, _: takings.HourlyRevenueStream(spark),
    takings.stream_daily_close: lambda spark, _: takings.DailyCloseStream(spark),
    takings.stream_corrected_daily_totals: takings.CorrectedTotalsStream,
    purchases.stream_invoice_assembly: lambda spark, _: purchases.PurchaseStream(spark),
    purchases.stream_showtime_seats: purchases.SeatStream,
    purchases.stream_customer_visits: lambda spark, _: purchases.VisitStream(
        spark, period="week"
    ),
}


def deliver_and_process(job: StreamJob, input_dir: str, **rows_by_table) -> None:
    """Write rows to the input directory and run the job until it processes them and stops."""
    for table in job.inputs:
        table_dir = Path(input_dir, table)
        batch_dir = table_dir / str(len(list(table_dir.glob("*"))))
        batch_dir.mkdir(parents=True)
        write_source(batch_dir, {table: rows_by_table.get(table, [])})
    job.start(input_dir).awaitTermination()


def test_backfill_resumes_after_failure_and_is_idempotent(
    spark, awkward, folder, monkeypatch
):
    def fail_on_start(job, input_dir):
        raise RuntimeError("made-up crash")

    query = purchases.stream_invoice_assembly
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(StreamJob, "start", fail_on_start)
        query(spark, awkward, folder)
    for _ in range(2):
        assert_same_table(query(spark, awkward, folder), run_job_sql(query, awkward))


def test_running_job_updates_past_hour_when_late_file_arrives(
    spark, make_source, folder
):
    def ingest_invoice_file(file_name: str, posted_at: str) -> None:
        source = make_source(
            invoice=[(1, "2024-05-01 20:15:00", 1, 10, None, "web", posted_at)]
        )
        Path(source, "invoice.parquet").rename(invoice_dir / file_name)
        query.processAllAvailable()

    invoice_dir = Path(folder, "invoice")
    job = takings.HourlyRevenueStream(spark)
    invoice_dir.mkdir(parents=True)
    query = job.start(folder, every="100 milliseconds", bytes_per_batch=1_000_000)
    try:
        ingest_invoice_file("prompt.parquet", "2024-05-01 21:15:00")
        ingest_invoice_file("late.parquet", "2024-06-01 00:00:00")
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        (datetime(2024, 5, 1, 20), "web", 2, 2, 20, 1)
    ]


def test_closed_day_is_never_revised(spark, folder):
    def make_invoice(invoice_id: int, sold_day: int, posted_day: int) -> tuple:
        return (
            invoice_id,
            f"2024-05-0{sold_day} 20:00:00",
            0,
            10,
            None,
            None,
            f"2024-05-0{posted_day} 23:59:59",
        )

    job = takings.DailyCloseStream(spark)
    deliver_and_process(
        job, folder, invoice=[make_invoice(1, 1, 1), make_invoice(2, 2, 2)]
    )
    assert job.store.read(takings.CLOSED_DAYS).isEmpty()

    deliver_and_process(
        job,
        folder,
        invoice=[make_invoice(3, 1, 2), make_invoice(4, 1, 3), make_invoice(6, 2, 3)],
    )
    deliver_and_process(job, folder, invoice=[make_invoice(5, 1, 2)])
    assert collect_sorted_rows(job.store.read(takings.CLOSED_DAYS)) == [
        (date(2024, 5, 1), 2, 20)
    ]
    assert collect_sorted_rows(job.store.read(takings.QUARANTINED_INVOICES), "id") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(job.result()) == [
        (date(2024, 5, 1), 2, 20, 2, 20),
        (date(2024, 5, 2), 2, 20, 0, 0),
    ]


def test_invoice_with_mistyped_posting_year_does_not_trigger_daily_close(spark, folder):
    def make_invoice(invoice_id: int, sold_year: int, posted_year: int) -> tuple:
        return (
            invoice_id,
            f"{sold_year}-05-01 20:00:00",
            0,
            10,
            None,
            None,
            f"{posted_year}-05-01 21:00:00",
        )

    job = takings.DailyCloseStream(spark)
    deliver_and_process(
        job, folder, invoice=[make_invoice(1, 2024, 2042), make_invoice(2, 2204, 2204)]
    )
    deliver_and_process(job, folder, invoice=[make_invoice(3, 2024, 2024)])
    assert job.store.read(takings.CLOSED_DAYS).isEmpty()
    assert collect_sorted_rows(job.result()) == [
        (date(2024, 5, 1), 1, 10, 1, 10),
        (date(2204, 5, 1), 1, 10, 0, 0),
    ]


def test_late_invoice_merges_two_visits_without_rewriting_older_partitions(
    spark, folder
):
    def make_invoice(invoice_id: int, month_day_hour: str) -> tuple:
        return invoice_id, f"2024-{month_day_hour}:00:00", 0, 10, 1

    job = purchases.VisitStream(spark)
    initial_invoices = [
        make_invoice(1, "01-15 12"),
        make_invoice(2, "03-31 22"),
        make_invoice(3, "04-01 04"),
    ]
    deliver_and_process(job, folder, invoice=initial_invoices)
    january_dirs = job.store.table(job.visits).folders({"ended_in=2024-01-01"})
    assert job.result().count() == 3

    deliver_and_process(job, folder, invoice=[make_invoice(4, "04-01 01")])
    assert collect_sorted_rows(job.result(), "invoice_count", "spend") == [
        (1, 10),
        (3, 30),
    ]
    assert (
        january_dirs
        and job.store.table(job.visits).folders({"ended_in=2024-01-01"}) == january_dirs
    )


def test_late_january_invoice_does_not_rewrite_march_visits_partition(spark, folder):
    def make_invoice(invoice_id: int, month_day: str, customer_id: int) -> tuple:
        return invoice_id, f"2024-{month_day} 12:00:00", 0, 10, customer_id

    job = purchases.VisitStream(spark)
    march_partition = {"ended_in=2024-03-01"}
    deliver_and_process(
        job, folder, invoice=[make_invoice(1, "01-15", 2), make_invoice(2, "03-15", 1)]
    )
    dirs_before = job.store.table(job.visits).folders(march_partition)
    deliver_and_process(
        job, folder, invoice=[make_invoice(3, "01-15", 1), make_invoice(4, "04-15", 1)]
    )
    assert job.result().count() == 4
    assert (
        dirs_before
        and job.store.table(job.visits).folders(march_partition) == dirs_before
    )


def test_purchase_batch_rewrites_only_affected_id_range_partitions(spark, folder):
    job = purchases.PurchaseStream(spark, ids_per_range=10)
    deliver_and_process(job, folder, invoice=[(7, None), (17, None), (18, None)])
    dirs_before = job.store.table(job.purchases).folders({"ids_by_10=0"})
    deliver_and_process(job, folder, ticket=[(1, 100, 17, 50)])
    assert collect_sorted_rows(job.result(), "invoice_id", "ticket_count") == [
        (7, 0),
        (17, 1),
        (18, 0),
    ]
    assert (
        dirs_before
        and job.store.table(job.purchases).folders({"ids_by_10=0"}) == dirs_before
    )


def test_purchase_is_incomplete_until_invoice_header_arrives(spark, folder):
    job = purchases.PurchaseStream(spark)
    deliver_and_process(job, folder, ticket=[(1, 100, 7, 50)])
    assert collect_sorted_rows(job.result(), "invoice_id", "status") == [
        (7, "no_header")
    ]
    deliver_and_process(job, folder, invoice=[(7, None)])
    assert collect_sorted_rows(job.result(), "invoice_id", "status") == [
        (7, "tickets_only")
    ]


def test_showtime_occupancy_status_updates_after_each_batch(spark, make_source, folder):
    job = purchases.SeatStream(spark, make_source(room=[(10, 1, "Small", 5)]))
    deliver_and_process(
        job, folder, ticket=[(n, 100, 1, 50, f"A{n}") for n in range(4)]
    )
    assert collect_sorted_rows(job.result()) == [(100, 5, 4, 4, "nearly_full")]
    deliver_and_process(
        job, folder, ticket=[(4, 100, 1, 50, "A0"), (5, 100, None, 50, "B1")]
    )
    assert collect_sorted_rows(job.result()) == [(100, 5, 5, 4, "sold_out")]
