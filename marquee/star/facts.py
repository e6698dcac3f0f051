"""The sales fact table and two companion fact tables with additive measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.functions.numbers import MONEY_TOTAL, zero_if_null
from marquee.functions.wallclock import date_key, to_date_number
from marquee.operators.frames import union_all
from marquee.operators.joins import many_to_many_join, lookup_join
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.model import TICKET_PRODUCT_ID
from marquee.star.sales import (
    get_dated_invoices,
    get_line_invoice_ids,
    prefilter_fact_source,
    get_tickets_with_showtimes,
    get_product_lines,
    join_invoices,
)
from marquee.storage.table import publish
from marquee.storage.warehouse import Warehouse

PRICE_TABLES = ("ticket", "product")
UNKNOWN_MEMBER = -1


def fact_sales_revenue(
    spark: SparkSession, source: SourceLike, price_from: str = "ticket"
) -> DataFrame:
    """Return one row per pair of sold ticket and product line on the same invoice.

    An invoice with t tickets and u product lines yields t * u rows, possibly with duplicates, and
    one without tickets or without products yields none. Prices and invoice totals repeat on every
    row, so **their sums are not revenue**; use :func:`fact_line_items` for additive measures.

    ``price_from`` is the table that supplies the price: ``"ticket"`` or ``"product"``.
    """
    validate_price_table(price_from)
    source = prefilter_fact_source(open_source(spark, source))
    invoices = get_dated_invoices(source, "totaldiscount", "totalamount")
    invoices = invoices.withColumn("InvoiceDateSK", date_key("createdate")).drop(
        "createdate"
    )
    if price_from == "product":
        tickets = get_tickets_with_showtimes(source)
        products = get_product_lines(source, price="price")
    else:
        tickets = get_tickets_with_showtimes(source, "price")
        products = get_product_lines(source)
    return join_at_fact_grain(source, tickets, invoices, products).select(
        col("invoice_id").alias("InvoiceID_OLTP"),
        col("ticket_id").alias("ItemID_OLTP"),
        "InvoiceDateSK",
        col("movie_id").alias("MovieSK"),
        col("cinema_id").alias("CinemaSK"),
        col("product_id").alias("ProductSK"),
        lit(1).alias("QuantitySold"),
        col("price").alias("ItemPrice"),
        col("price").alias("LineRevenue_Gross"),
        col("totaldiscount").alias("InvoiceTotalDiscount_OLTP"),
        col("totalamount").alias("InvoiceFinalAmount_OLTP"),
    )


def validate_price_table(price_from: str, warehouse: Warehouse | None = None) -> None:
    """Raise if ``price_from`` is unknown or conflicts with the warehouse's existing facts."""
    if price_from not in PRICE_TABLES:
        raise ValueError(
            f"price_from must be one of {PRICE_TABLES}, not {price_from!r}"
        )
    if warehouse is not None:
        warehouse.require("price_from", price_from)


def join_at_fact_grain(
    source: Source, tickets: DataFrame, invoices: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each ticket to its invoice and to every product line on that invoice."""
    tickets = tickets.drop("showtime_id", "room_id")
    probes = source.probe("ticket", "invoice_id"), source.probe(
        "productusage", "invoice_id"
    )
    return many_to_many_join(
        tickets, invoices, products, "invoice_id", probes, spread_left_by="ticket_id"
    )


def fact_line_items(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write an additive fact with one row per sold ticket (as product -1) and per product line.

    Invoices with only tickets or only products are included, and no line appears twice.
    """
    source = open_source(spark, source)
    tickets = get_tickets_with_showtimes(source, "price").select(
        "invoice_id",
        "ticket_id",
        "movie_id",
        "cinema_id",
        "price",
        lit(TICKET_PRODUCT_ID).alias("product_id"),
        lit(1).alias("quantity"),
    )
    lines = union_all([tickets, get_product_lines(source, "quantity", price="price")])
    invoices = get_dated_invoices(source).select(
        "invoice_id", date_key("createdate").alias("key")
    )
    fact = lookup_join(
        lines, invoices, "invoice_id", skewed_like=get_line_invoice_ids(source)
    ).select(
        col("invoice_id").alias("InvoiceID_OLTP"),
        col("ticket_id").alias("ItemID_OLTP"),
        col("key").alias("InvoiceDateSK"),
        col("movie_id").alias("MovieSK"),
        col("cinema_id").alias("CinemaSK"),
        col("product_id").alias("ProductSK"),
        col("quantity").alias("QuantitySold"),
        col("price").alias("ItemPrice"),
        (col("quantity") * col("price")).cast(MONEY_TOTAL).alias("LineRevenue_Gross"),
    )
    return publish(fact, output, "line-fact")


def fact_tickets_complete(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write a fact with exactly one row per ticket; unmatched foreign keys default to -1.

    Movie and cinema are resolved independently. ``product_rows`` counts the invoice's lines of
    known products instead of repeating the ticket for each.
    """
    source = open_source(spark, source)
    showtimes = source.read("showtime", "movie_id", "room_id", showtime_id="id")
    movies = source.read("movie", movie_id="id", MovieSK="id")
    cinemas = source.read("cinema", cinema_id="id", CinemaSK="id")
    rooms = lookup_join(
        source.read("room", "cinema_id", room_id="id"), cinemas, "cinema_id"
    )
    movie_showtimes = lookup_join(showtimes, movies, "movie_id", "left")
    showtime_keys = lookup_join(
        movie_showtimes, rooms, "room_id", "left", skewed_like=showtimes
    )
    showtime_keys = showtime_keys.select("showtime_id", "MovieSK", "CinemaSK")

    invoices = (
        source.read("invoice", "createdate", invoice_id="id", InvoiceID_OLTP="id")
        .join(
            get_product_lines(source).groupBy("invoice_id").count(),
            "invoice_id",
            "left",
        )
        .withColumn("DateKey", to_date_number("createdate"))
    )
    tickets = source.read(
        "ticket", "showtime_id", "invoice_id", ItemID_OLTP="id", ItemPrice="price"
    )
    enriched_tickets = lookup_join(tickets, showtime_keys, "showtime_id", "left")
    keys = ["InvoiceID_OLTP", "DateKey", "MovieSK", "CinemaSK"]
    fact = (
        join_invoices(source, enriched_tickets, invoices, "left")
        .fillna(UNKNOWN_MEMBER, keys)
        .select(
            "ItemID_OLTP",
            *keys,
            "ItemPrice",
            zero_if_null("count").alias("product_rows"),
        )
    )
    return publish(fact, output, "ticket-fact")
