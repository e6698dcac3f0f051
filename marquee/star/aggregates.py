"""Cinema and customer aggregates shared by several reports and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    sequence,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import to_money_total, money_sum, zero_if_null
from marquee.functions.wallclock import day_of
from marquee.sources.tables import Source
from marquee.star.sales import (
    get_dated_invoices,
    partition_lines_by_invoice,
    get_product_lines,
    get_sold_tickets,
)
from marquee.storage.scratch import materialize


def ticket_aggregates() -> list[Column]:
    """Return aggregate expressions for ``ticket_count`` and ``revenue`` (before discounts)."""
    return [count("*").alias("ticket_count"), money_sum("price").alias("revenue")]


def invoice_aggregates() -> list[Column]:
    """Return aggregate expressions for ``invoice_count``, ``discount`` and ``final_amount``."""
    return [
        count("*").alias("invoice_count"),
        money_sum("totaldiscount").alias("discount"),
        money_sum("totalamount").alias("final_amount"),
    ]


def build_product_baskets(source: Source) -> DataFrame:
    """Collect distinct known ``products`` per ``invoice_id``, bounded by the catalogue size."""
    lines = partition_lines_by_invoice(
        source, "productusage", get_product_lines(source), source.raw("invoice")
    )
    return lines.groupBy("invoice_id").agg(collect_set("product_id").alias("products"))


def aggregate_daily_cinema_sales(source: Source) -> DataFrame:
    """Aggregate daily tickets sold and revenue per cinema, zero-filled from first to last sale.

    ``last_sale_date`` is the latest date with sales on or before ``sale_date``.
    """
    daily_sales = (
        get_sold_tickets(source)
        .groupBy("cinema_id", day_of("createdate").alias("last_sale_date"))
        .agg(*ticket_aggregates())
    )
    next_sale_date = lead("last_sale_date").over(
        Window.partitionBy("cinema_id").orderBy("last_sale_date")
    )
    has_sales = col("sale_date") == col("last_sale_date")
    return (
        daily_sales.withColumn(
            "until", coalesce(date_sub(next_sale_date, 1), "last_sale_date")
        )
        .withColumn("sale_date", explode(sequence("last_sale_date", "until")))
        .select(
            "cinema_id",
            "sale_date",
            zero_if_null(when(has_sales, col("ticket_count"))).alias("ticket_count"),
            to_money_total(when(has_sales, col("revenue"))).alias("revenue"),
            "last_sale_date",
        )
    )


def get_customer_invoices(source: Source) -> DataFrame:
    """Return dated invoices with a non-null ``customer_id``, including ``totalamount``."""
    return get_dated_invoices(source, "customer_id", "totalamount").where(
        all_not_null("customer_id")
    )


def compute_customer_rfm(source: Source) -> DataFrame:
    """Compute ``recency_days``, ``invoice_count`` and ``spend`` for each known customer.

    Recency is relative to the latest purchase by any known customer. The per-customer aggregates
    are materialized to avoid recomputation.
    """
    customers = materialize(
        get_customer_invoices(source)
        .groupBy("customer_id")
        .agg(
            F.max(day_of("createdate")).alias("last_day"),
            count("*").alias("invoice_count"),
            money_sum("totalamount").alias("spend"),
        ),
        "customers",
    )
    recency = datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "invoice_count", "spend"
    )


def get_customer_tickets(source: Source, *detail_columns: str) -> DataFrame:
    """Return sold tickets with a non-null ``customer_id``."""
    return get_sold_tickets(source, "customer_id", *detail_columns).where(
        all_not_null("customer_id")
    )
