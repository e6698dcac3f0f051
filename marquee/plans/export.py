"""Export the star schema as a single denormalized table for reporting tools."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from marquee.functions.wallclock import calendar_fields, day_of, period_start
from marquee.sources.schemas import TIME
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.facts import join_at_fact_grain
from marquee.star.sales import (
    get_dated_invoices,
    get_tickets_with_showtimes,
    get_product_lines,
)
from marquee.storage.files import MetadataFileSystem
from marquee.storage.scratch import new_scratch_path
from marquee.storage.table import create_empty_df

PARTITION_COLUMNS = ("CalendarYear", "MonthNumberOfYear")


def wide_sales_export(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Publish each fact row with its date, movie, cinema and product, and return the export.

    ``output`` is plain Parquet partitioned by year and month, so any tool can read it. If ``months``
    (yyyy-MM) is given, only those partitions are overwritten, even if now empty; otherwise the
    whole export is. Replaced partitions are archived under ``_superseded``, which readers ignore.
    """
    source = open_source(spark, source)
    invoices = get_dated_invoices(source)
    partitions = None
    if months:
        month_starts = [date.fromisoformat(f"{month}-01") for month in months]
        partitions = {
            f"CalendarYear={day.year}/MonthNumberOfYear={day.month}"
            for day in month_starts
        }
        # The range predicate can be pushed down to the scan; the month list filter cannot.
        lower_bound = lit(min(month_starts)).cast(TIME)
        upper_bound = add_months(lit(max(month_starts)), 1).cast(TIME)
        invoices = invoices.where(
            col("createdate").between(lower_bound, upper_bound)
            & period_start("createdate", "month").isin(month_starts)
        )
    sales = _denormalize_sales(source, invoices)
    output = output or new_scratch_path(spark, "wide-sales")
    _overwrite_month_partitions(sales, output.rstrip("/"), partitions)
    return spark.read.schema(sales.schema).parquet(output).select(sales.columns)


def _overwrite_month_partitions(
    df: DataFrame, output: str, months: set[str] | None
) -> None:
    """Stage the month partitions, then swap each into place, so a failed job changes none of them.

    Spark's dynamic partition overwrite would delete the old files and skip months that are now empty.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    fs = MetadataFileSystem(spark)
    staging_path = f"{output}/_drafts/{run_id}"

    def list_partitions(path: str) -> set[str]:
        years = [
            name
            for name in fs.subfolders(path)
            if name.startswith(PARTITION_COLUMNS[0])
        ]
        return {
            f"{year}/{name}"
            for year in years
            for name in fs.subfolders(f"{path}/{year}")
        }

    df.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    ).parquet(staging_path)
    existing = list_partitions(output)
    staged = list_partitions(staging_path)
    for partition in sorted(
        staged | (existing if months is None else existing & months)
    ):
        if partition not in staged:
            create_empty_df(spark, df.schema).drop(*PARTITION_COLUMNS).write.parquet(
                f"{staging_path}/{partition}"
            )
        if partition in existing:
            fs.publish(
                f"{output}/{partition}", f"{output}/_superseded/{run_id}/{partition}"
            )
        fs.publish(f"{staging_path}/{partition}", f"{output}/{partition}")


def _denormalize_sales(source: Source, invoices: DataFrame) -> DataFrame:
    """Flatten sales, taking text from the fact's own joins and dates from the invoice to avoid fan-out."""
    tickets = get_tickets_with_showtimes(source, "price", "title", "genre", "name")
    products = get_product_lines(source, ProductName="name")
    sales = join_at_fact_grain(source, tickets, invoices, products)
    date_fields = calendar_fields("createdate")
    return sales.select(
        col("invoice_id").alias("InvoiceID_OLTP"),
        col("ticket_id").alias("ItemID_OLTP"),
        day_of("createdate").alias("FullDate"),
        *[
            date_fields[n].alias(n)
            for n in ("DayNameOfWeek", "MonthNumberOfYear", "CalendarYear")
        ],
        col("title").alias("Title"),
        col("genre").alias("Genre"),
        col("name").alias("CinemaName"),
        "ProductName",
        col("price").alias("ItemPrice"),
    )
