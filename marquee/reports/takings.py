"""Chain-wide revenue and discount reports, with subtotals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    get,
    grouping,
    grouping_id,
    lit,
    map_from_arrays,
    month,
    quarter,
    row_number,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import count_sum, to_money_total, money_sum
from marquee.functions.wallclock import iso_weekday, period_start
from marquee.operators.frames import labels, union_all
from marquee.operators.joins import lookup_join
from marquee.operators.ordered import Groups, apply_per_group
from marquee.operators.sizing import clustered
from marquee.sources.schemas import DELETE_OP
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import invoice_aggregates, ticket_aggregates
from marquee.star.discounts import build_discounted_lines
from marquee.star.sales import get_dated_invoices, get_sold_tickets


def revenue_calendar_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up revenue and discounts by month, quarter, year and overall, counting invoices once."""
    monthly_totals = (
        get_dated_invoices(open_source(spark, source), "totaldiscount", "totalamount")
        .groupBy(period_start("createdate", "month").alias("month"))
        .agg(
            *invoice_aggregates(),
            count_if(col("totaldiscount") > 0).alias("discounted_count"),
        )
    )
    year = F.year("month")
    periods = {
        "month": format_string("%04d-%02d", year, month("month")),
        "quarter": format_string("%04d-Q%d", year, quarter("month")),
        "year": format_string("%04d", year),
        "all": lit("all"),
    }
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    grand_total_row = labels(spark, "grain", ["all"]).withColumn(
        "period", periods["all"]
    )
    return (
        union_all(
            [
                monthly_totals.select(
                    "*", explode(period_by_grain).alias("grain", "period")
                ),
                grand_total_row,
            ]
        )
        .groupBy("period", "grain")
        .agg(
            *[
                count_sum(name).alias(name)
                for name in ("invoice_count", "discounted_count")
            ],
            *[money_sum(name).alias(name) for name in ("discount", "final_amount")],
        )
    )


def ticket_revenue_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a cube of tickets, exact distinct invoices and revenue by cinema, genre and weekday.

    ``rolled_up`` is the grouping ID bitmask (cinema = 4, genre = 2, weekday = 1), which
    distinguishes a subtotal from a null genre.

    A distinct count under ``cube`` would shuffle every sale eight times. Instead, one row per
    invoice is flagged within each subtotal. The flags are additive, so the cube runs on a small
    pre-aggregated input. An invoice has only one weekday, so that dimension needs no flags.
    """
    source = open_source(spark, source)
    dimensions = ["cinema_id", "genre", "weekday"]

    def flag_first_invoice_row(*partition_cols: str) -> Column:
        invoice_window = Window.partitionBy("invoice_id", *partition_cols).orderBy(
            "cinema_id", "genre"
        )
        return (row_number().over(invoice_window) == 1).cast("int")

    invoice_flags = {
        "by_both": lit(1),
        "by_cinema": flag_first_invoice_row("cinema_id"),
        "by_genre": flag_first_invoice_row("genre"),
        "by_neither": flag_first_invoice_row(),
    }
    totals = (
        lookup_join(
            get_sold_tickets(source),
            source.read("movie", "genre", movie_id="id"),
            "movie_id",
        )
        .withColumn("weekday", iso_weekday("createdate"))
        .groupBy("invoice_id", *dimensions)
        .agg(*ticket_aggregates())
        .transform(clustered, ["invoice_id"])
        .withColumns(invoice_flags)
        .groupBy(dimensions)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("ticket_count", "revenue", *invoice_flags)
            ]
        )
    )
    flag_index = grouping("cinema_id") * 2 + grouping("genre")
    return (
        totals.cube(dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("ticket_count").alias("ticket_count"),
            get(array([F.sum(name) for name in invoice_flags]), flag_index).alias(
                "invoice_count"
            ),
            F.sum("revenue").alias("revenue"),
        )
        .select("rolled_up", *dimensions, "ticket_count", "invoice_count", "revenue")
    )


def discount_depth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate invoices and tickets by sales channel and discount band (share of gross amount)."""
    source = open_source(spark, source)
    invoices = source.read(
        "invoice", "channel", "totaldiscount", "totalamount", invoice_id="id"
    )
    ticket_counts = source.read("ticket", "invoice_id").groupBy("invoice_id").count()
    net = col("totalamount")
    discount = to_money_total("totaldiscount")
    gross = net + discount
    band = (
        when(net.isNull() | (net < 0) | (discount < 0) | (gross == 0), "invalid")
        .when(discount == 0, "none")
        .when(discount * 10 <= gross, "up_to_10")
        .when(discount * 4 <= gross, "up_to_25")
        .when(net > 0, "over_25")
        .otherwise("free")
    )
    return (
        invoices.join(ticket_counts, "invoice_id", "left")
        .groupBy("channel", band.alias("band"))
        .agg(*invoice_aggregates(), count_sum("count").alias("ticket_count"))
        .select(
            "channel",
            "band",
            "invoice_count",
            "ticket_count",
            "discount",
            "final_amount",
        )
    )


def net_revenue_by_item(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return monthly gross revenue, discount and net revenue per movie and product.

    Each invoice's discount is first allocated across its lines to the cent. Tickets whose showtime
    is unknown or has no movie are grouped under a null ``item_id``, and undated invoices under a
    null month.
    """
    source = open_source(spark, source)
    tickets = source.read(
        "ticket", "showtime_id", "invoice_id", "price", ticket_id="id"
    )
    showtimes = source.read("showtime", "movie_id", showtime_id="id")
    tickets = lookup_join(tickets, showtimes, "showtime_id", "left").drop("showtime_id")
    is_ticket = col("line_type") == "ticket"
    amount_cols = ("gross", "discount", "net")
    item_keys = {
        "item_type": when(is_ticket, "movie").otherwise("product"),
        "item_id": when(is_ticket, col("movie_id")).otherwise(col("item_id")),
    }
    amount_sums = [money_sum(name).alias(name) for name in amount_cols]
    return (
        build_discounted_lines(source, tickets)
        .withColumns(item_keys)
        .groupBy("invoice_id", *item_keys)
        .agg(*amount_sums)
        .join(source.read("invoice", "createdate", invoice_id="id"), "invoice_id")
        .groupBy(period_start("createdate", "month").alias("month_start"), *item_keys)
        .agg(count("*").alias("invoice_count"), *amount_sums)
    )


def revenue_restatements(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return revenue deltas from invoice corrections, by sale month and correction month.

    A month's original revenue plus all its deltas equals its restated revenue. A change that moves
    an invoice to another month counts in both; undated invoices are grouped under a null month.
    """
    source = open_source(spark, source)
    value_cols = ["createdate", "totalamount"]
    change_log = source.read(
        "invoice_changes", "change_id", "invoice_id", "op", "changed_at", *value_cols
    )
    original_invoices = source.read("invoice", *value_cols, invoice_id="id").join(
        change_log.select("invoice_id").distinct(), "invoice_id", "semi"
    )
    versions = union_all([original_invoices, change_log.distinct()])
    versions = versions.withColumn("present", ~col("op").eqNullSafe(DELETE_OP))

    def with_previous_version(invoice_groups: Groups, df: DataFrame) -> DataFrame:
        return invoice_groups.with_previous(
            df, "old", ["change_id"], ["present", *value_cols]
        )

    signed_entries_expr = (
        "stack(2, 1, present, createdate, totalamount, -1, old.present, old.createdate,"
        " old.totalamount) AS (sign, present, createdate, totalamount)"
    )
    return (
        apply_per_group(
            versions, ["invoice_id"], with_previous_version, skewed_like=change_log
        )
        .where(all_not_null("change_id"))
        .selectExpr("change_id", "changed_at", signed_entries_expr)
        .where("present")
        .groupBy(
            period_start("createdate", "month").alias("sale_month"),
            period_start("changed_at", "month").alias("changed_month"),
        )
        .agg(
            count_distinct("change_id").alias("change_count"),
            F.sum("sign").alias("invoice_delta"),
            money_sum(col("totalamount") * col("sign")).alias("amount_delta"),
        )
    )
