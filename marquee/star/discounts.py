"""Allocate each invoice's discount pro rata across its line items, exact to the cent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, greatest, lit

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import MONEY_TOTAL, from_cents, to_cents
from marquee.operators.frames import union_all
from marquee.operators.joins import lookup_join
from marquee.operators.ordered import Groups, apply_per_group
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.sales import partition_usage_by_invoice


def discount_allocation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return gross, discount and net for each invoiced ticket and product with a positive gross.

    Uses the largest remainder method: shares are rounded down to whole cents, and leftover cents
    go one each to the largest remainders, with ties broken by tickets first and then lowest id.
    Line discounts sum exactly to the invoice discount. A null or negative discount counts as 0.
    """
    source = open_source(spark, source)
    tickets = source.read("ticket", "invoice_id", "price", ticket_id="id")
    return build_discounted_lines(source, tickets).select(
        "invoice_id", "line_type", "item_id", "gross", "discount", "net"
    )


def build_discounted_lines(source: Source, tickets: DataFrame) -> DataFrame:
    """Build the lines of :func:`discount_allocation`, preserving any extra ticket columns."""
    # Union headers with their lines so one shuffle serves both the join and the windows.
    headers = source.read("invoice", "totaldiscount", invoice_id="id").select(
        "invoice_id", greatest(to_cents("totaldiscount"), lit(0)).alias("header_cents")
    )
    rows = union_all([_get_positive_gross_lines(source, tickets), headers])
    # An invoice has at most one line per product, so only its tickets can cause skew.
    ticket_keys = source.read("ticket", "invoice_id").where(all_not_null("invoice_id"))
    return apply_per_group(rows, ["invoice_id"], _allocate_discount, ticket_keys).drop(
        "header_cents"
    )


def _allocate_discount(invoice: Groups, rows: DataFrame) -> DataFrame:
    lines = invoice.with_totals(rows, to_spread="header_cents", all_gross="gross")
    numerator = col("gross") * col("to_spread")
    lines = lines.where(all_not_null("gross", "to_spread")).withColumns(
        {
            "share": call_function("div", numerator, col("all_gross")),
            "remainder": numerator % col("all_gross"),
        }
    )
    lines = invoice.with_totals(lines, all_shares="share")
    allocation_order = [desc("remainder"), desc("line_type"), "item_id"]
    gets_extra_cent = col("place") <= col("to_spread") - col("all_shares")
    discount = from_cents(col("share") + gets_extra_cent.cast("int"), MONEY_TOTAL)
    return (
        invoice.with_position(lines, "place", allocation_order)
        .select(*rows.columns, discount.alias("discount"))
        .withColumn("net", col("gross") - col("discount"))
    )


def _get_positive_gross_lines(source: Source, tickets: DataFrame) -> DataFrame:
    tickets = tickets.withColumnsRenamed({"ticket_id": "item_id", "price": "gross"})
    usage = source.read("productusage", "invoice_id", "quantity", item_id="product_id")
    units = (
        partition_usage_by_invoice(source, usage)
        .groupBy("invoice_id", "item_id")
        .agg(F.sum("quantity").alias("units"))
    )
    products = lookup_join(
        units, source.read("product", "price", item_id="id"), "item_id"
    ).select("invoice_id", "item_id", (col("price") * col("units")).alias("gross"))
    lines = union_all(
        df.withColumns(
            {"line_type": lit(line_type), "gross": col("gross").cast(MONEY_TOTAL)}
        )
        for line_type, df in {"ticket": tickets, "product": products}.items()
    )
    return lines.where(all_not_null("invoice_id") & (col("gross") > 0))
