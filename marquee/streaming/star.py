"""Streaming loads for the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee.functions.nulls import all_not_null
from marquee.functions.wallclock import period_start
from marquee.sources.schemas import STAR_INPUTS, TIME
from marquee.sources.tables import FrameSource, SourceLike, open_source
from marquee.star.dimensions import dim_date, undated_invoices
from marquee.star.facts import validate_price_table, fact_sales_revenue
from marquee.star.model import DIM_DATE, FACT, UNDATED_INVOICES
from marquee.star.sales import get_id_bounds
from marquee.storage.table import BatchId
from marquee.storage.warehouse import TableSpec
from marquee.streaming.job import StreamJob

# The date dimension with the full timestamp retained, so later batches can deduplicate on it.
SALE_TIMES = TableSpec(
    "DimDateTime",
    {**DIM_DATE.columns, "FullDate": TIME},
    key="DateSK",
    partitioning=lambda: {"month_start": period_start("FullDate", "month")},
)


class FactStream(StreamJob):
    """Appends fact rows for incoming tickets, reading the other seven tables from ``source``.

    Those tables are reloaded for each batch, and must already contain the tickets' invoices and
    product lines.
    """

    inputs = {"ticket": STAR_INPUTS["ticket"]}

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        output: str | None = None,
        price_from: str = "ticket",
    ):
        super().__init__(spark, output)
        validate_price_table(price_from, self.store)
        self.source = open_source(spark, source)
        self.price_from = price_from

    def prepare(self, ticket: DataFrame) -> DataFrame:
        return ticket.where(all_not_null("showtime_id", "invoice_id"))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.source.refresh(*STAR_INPUTS)
        invoice_id_bounds = get_id_bounds(batch_df, "invoice_id")
        batch_source = self.source.replacing(
            ticket=batch_df,
            invoice=self.source.read_whole("invoice").where(
                col("id").between(*invoice_id_bounds)
            ),
            productusage=self.source.read_whole("productusage").where(
                col("invoice_id").between(*invoice_id_bounds)
            ),
        )
        fact = fact_sales_revenue(self.spark, batch_source, self.price_from)
        self.store.table(FACT).append(fact, batch_id)

    def result(self) -> DataFrame:
        return self.store.read(FACT)


class DateStream(StreamJob):
    """Appends new invoice timestamps to the date dimension, and quarantines undated invoices."""

    inputs = {"invoice": ("id", "createdate")}

    def prepare(self, invoice: DataFrame) -> DataFrame:
        return invoice

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_source = FrameSource(self.spark, {"invoice": batch_df})
        self.store.table(UNDATED_INVOICES).append(
            undated_invoices(self.spark, batch_source), batch_id
        )
        table = self.store.table(SALE_TIMES)
        batch_dates = dim_date(self.spark, batch_source)
        existing_dates = table.read(table.partitions_of(batch_dates))
        table.append(batch_dates.join(existing_dates, "FullDate", "anti"), batch_id)

    def result(self) -> DataFrame:
        return self.store.read(SALE_TIMES)


def stream_fact_sales_revenue(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    price_from: str = "ticket",
) -> DataFrame:
    """Stream all tickets into the sales fact table and return it. The rows match a batch load."""
    job = FactStream(spark, source, output, price_from)
    return job.replay(job.source, {"ticket": col("id")})


def stream_dim_date(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Stream all invoices into the date dimension, and return one row per distinct timestamp."""
    return DateStream(spark, output).replay(
        open_source(spark, source), {"invoice": col("id")}
    )
