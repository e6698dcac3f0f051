"""Merges, repairs and re-exports: results are order-independent and rewrites are minimal."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marquee.audits.invoices import compare_invoice_extracts
from marquee.plans.export import wide_sales_export
from marquee.plans.movie_changes import dim_movie_upsert
from marquee.plans.repair import repair_fact
from marquee.sources.tables import open_source
from marquee.star.facts import fact_sales_revenue
from marquee.streaming.star import stream_fact_sales_revenue
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_job_sql,
)

pytestmark = pytest.mark.usefixtures("together")

NOON = "2024-06-01 12:00:00"


def get_input_files(df, path_fragment: str = "") -> set[str]:
    return {path for path in df.inputFiles() if path_fragment in path}


@pytest.mark.parametrize(("job", "log"), [(dim_movie_upsert, "movie_changes")])
def test_upsert_handles_out_of_order_and_duplicate_changes(
    spark, awkward, folder, job, log
):
    source = open_source(spark, awkward)
    for predicate in (
        "change_id > 100",
        "change_id <= 40",
        "change_id > 30",
        "change_id <= 40",
    ):
        merged = job(
            spark,
            source.replacing(**{log: source.read_whole(log).where(predicate)}),
            folder,
        )
    assert_same_table(merged, run_job_sql(job, awkward))


def test_reexport_overwrites_only_the_requested_month(
    spark, make_source, small, empty, folder
):
    first_export = wide_sales_export(spark, small, folder)
    march_files = get_input_files(
        first_export, "/CalendarYear=2024/MonthNumberOfYear=3/"
    )

    retitled_source = make_source(movie=[(1, "Alpha 2"), (2, "Beta 2")])
    second_export = wide_sales_export(
        spark, retitled_source, folder, months=["2024-02"]
    )
    assert (
        collect_sorted_rows(second_export, "MonthNumberOfYear", "Title")
        == [(2, "Beta 2")] * 2 + [(3, "Alpha")] * 4
    )
    assert_same_rows(
        spark.read.parquet(folder).select(second_export.columns), second_export
    )
    assert pq.read_table(folder).num_rows == 6

    third_export = wide_sales_export(spark, empty, folder, months=["2024-02"])
    assert collect_sorted_rows(third_export, "MonthNumberOfYear") == [(3,)] * 4
    assert_same_rows(
        spark.read.parquet(folder).select(third_export.columns), third_export
    )
    assert (
        march_files
        and get_input_files(third_export, "MonthNumberOfYear=3/") == march_files
    )

    assert wide_sales_export(spark, empty, folder).isEmpty()
    assert spark.read.parquet(folder).isEmpty()
    superseded_files = Path(folder, "_superseded").rglob("part-*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in superseded_files) == 8


def test_extract_comparison_is_null_safe(spark, make_source):
    old = make_source(
        invoice=[(1, None, None, None), (2, NOON, 1, 10), (3, NOON, 1, 7), (4,)]
    )
    new = make_source(
        invoice=[(1, None, None, None, 9), (2, None, 1, None), (5, NOON, 0, 3), (6,)]
    )
    assert collect_sorted_rows(compare_invoice_extracts(spark, old, new)) == [
        (2, "updated", "createdate,totalamount", -10),
        (3, "deleted", None, -7),
        (4, "deleted", None, 0),
        (5, "inserted", None, 3),
        (6, "inserted", None, 0),
    ]
