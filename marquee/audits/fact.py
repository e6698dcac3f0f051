"""Audits for sales that are dropped from or duplicated in the sales fact table.

The first three audits use per-invoice counts to avoid the ticket-by-product-line join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import count_sum, money_sum, zero_if_null
from marquee.functions.wallclock import period_start
from marquee.operators.frames import labels, union_all
from marquee.operators.joins import lookup_join
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.build import build_and_validate, make_star_builder
from marquee.star.model import (
    DIM_CINEMA,
    DIM_DATE,
    DIM_MOVIE,
    DIM_PRODUCT,
    FACT,
    STAR_TABLES,
)
from marquee.star.sales import (
    get_dated_invoices,
    get_line_invoice_ids,
    get_tickets_with_showtimes,
    get_product_lines,
)
from marquee.storage.table import publish
from marquee.storage.warehouse import WarehouseLike, open_warehouse

# Lookup tables for tickets, in join order.
TICKET_LOOKUP_TABLES = ("showtime", "movie", "room", "cinema")
JOINED_TABLES = ("ticket", *TICKET_LOOKUP_TABLES, "invoice", "productusage", "product")

FACT_KEYS = {
    DIM_DATE: "InvoiceDateSK",
    DIM_MOVIE: "MovieSK",
    DIM_CINEMA: "CinemaSK",
    DIM_PRODUCT: "ProductSK",
}


def join_attrition(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report rows, distinct tickets and ticket value initially and after each of seven joins."""
    source = open_source(spark, source)
    lines_by_invoice = _usage_with_match_flags(source).groupBy("invoice_id")
    ticket_groups = (
        _aggregate_tickets(source)
        .join(_found(source, "invoice"), "invoice_id", "left")
        .join(
            lines_by_invoice.agg(
                count("*").alias("lines"), count("has_product").alias("known_lines")
            ),
            "invoice_id",
            "left",
        )
    )
    is_invoiced = _is_fully_matched() & isnotnull("has_invoice")
    rows_per_ticket = [
        *[
            (col("matched") >= stage).cast("int")
            for stage in range(len(TICKET_LOOKUP_TABLES) + 1)
        ],
        is_invoiced.cast("int"),
        when(is_invoiced, col("lines")),
        when(is_invoiced, col("known_lines")),
    ]
    stage_metrics = [
        struct(
            lit(stage).alias("stage"),
            lit(JOINED_TABLES[stage]).alias("table_name"),
            count_sum(col("tickets") * fanout).alias("row_count"),
            count_sum(when(fanout > 0, col("tickets"))).alias("ticket_count"),
            money_sum(col("value") * fanout).alias("gross"),
        )
        for stage, fanout in enumerate(rows_per_ticket)
    ]
    return ticket_groups.agg(array(stage_metrics).alias("stages")).select(
        inline("stages")
    )


def fact_revenue_bridge(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile actual ticket revenue to the fact table's gross revenue by month.

    ``fact_gross = ticket_revenue - lost_unplaced - lost_no_products + added_by_repeats``.
    """
    source = open_source(spark, source)
    value = col("value")
    line_count = zero_if_null("count")
    is_matched = _is_fully_matched()
    return (
        _aggregate_tickets(source)
        .join(get_dated_invoices(source), "invoice_id")
        .join(
            get_product_lines(source).groupBy("invoice_id").count(),
            "invoice_id",
            "left",
        )
        .groupBy(period_start("createdate", "month").alias("month_start"))
        .agg(
            money_sum(value).alias("ticket_revenue"),
            money_sum(when(~is_matched, value)).alias("lost_unplaced"),
            money_sum(when(is_matched & (line_count == 0), value)).alias(
                "lost_no_products"
            ),
            money_sum(
                when(is_matched & (line_count > 0), value * (line_count - 1))
            ).alias("added_by_repeats"),
            money_sum(when(is_matched, value * line_count)).alias("fact_gross"),
        )
    )


def dropped_sales(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Quarantine tickets and product lines dropped from the fact, with the first failed check."""
    source = open_source(spark, source)
    flag_dfs = [
        source.read("invoice", "createdate", invoice_id="id").selectExpr(
            "invoice_id", "createdate IS NOT NULL AS has_date"
        ),
        get_tickets_with_showtimes(source).selectExpr(
            "invoice_id", "true AS has_tickets"
        ),
        get_product_lines(source).selectExpr("invoice_id", "true AS has_products"),
    ]
    invoice_flags = (
        union_all(flag_dfs)
        .groupBy("invoice_id")
        .agg(
            *[
                F.max(flag).alias(flag)
                for flag in ("has_date", "has_tickets", "has_products")
            ]
        )
    )
    lines = union_all(
        [
            _tickets_with_match_depth(source)
            .drop("price")
            .withColumn("source_table", lit("ticket")),
            _usage_with_match_flags(source).withColumn(
                "source_table", lit("productusage")
            ),
        ]
    )
    is_ticket = col("source_table") == "ticket"
    first_failed_lookup = get(
        lit([f"no_{table}" for table in TICKET_LOOKUP_TABLES]), "matched"
    )
    reason = (
        when(is_ticket & ~_is_fully_matched(), first_failed_lookup)
        .when(isnull("has_date"), "no_invoice")
        .when(~col("has_date"), "no_date")
        .when(is_ticket, when(isnull("has_products"), "no_products"))
        .when(isnull("has_product"), "no_product")
        .when(isnull("has_tickets"), "no_tickets")
    )
    dropped_lines = (
        lookup_join(
            lines,
            invoice_flags,
            "invoice_id",
            "left",
            skewed_like=get_line_invoice_ids(source),
        )
        .select(
            "source_table",
            "ticket_id",
            "invoice_id",
            "product_id",
            reason.alias("reason"),
        )
        .where(all_not_null("reason"))
    )
    return publish(dropped_lines, output, "dropped-sales")


def star_integrity_check(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Count unmatched and ambiguous fact rows, joined rows and unused members per dimension.

    Checks the star schema in ``warehouse`` or, if omitted, the tables a load would write. Join
    cardinality is computed by multiplying per-key row counts, without running the joins.
    """
    if warehouse is None:
        builder = make_star_builder(open_source(spark, source))
        star = {table: build_and_validate(table, builder)[0] for table in STAR_TABLES}
    else:
        star = {
            table: open_warehouse(spark, warehouse).read(table) for table in STAR_TABLES
        }

    foreign_keys = array([col(column).cast("bigint") for column in FACT_KEYS.values()])
    key_dfs = [
        labels(spark, "slot", range(len(FACT_KEYS))),
        star[FACT].select(
            posexplode(foreign_keys).alias("slot", "key"), lit(1).alias("fact")
        ),
        *[
            star[table].selectExpr(
                f"{dim_index} AS slot", f"bigint({table.key}) AS key", "1 AS member"
            )
            for dim_index, table in enumerate(FACT_KEYS)
        ],
    ]
    fact_count = col("facts")
    member_count = col("members")
    return (
        union_all(key_dfs)
        .groupBy("slot", "key")
        .agg(count("fact").alias("facts"), count("member").alias("members"))
        .groupBy("slot")
        .agg(
            get(lit([table.name for table in FACT_KEYS]), "slot").alias("table_name"),
            count_sum(when(member_count == 0, fact_count)).alias("unmatched_facts"),
            count_sum(when(member_count > 1, fact_count)).alias("ambiguous_facts"),
            count_sum(fact_count * member_count).alias("joined_rows"),
            count_sum(when(fact_count == 0, member_count)).alias("unused_members"),
        )
        .drop("slot")
    )


def _found(source: Source, table: str, *columns: str) -> DataFrame:
    """Read ids as ``<table>_id`` with a ``has_<table>`` flag, null if a left join has no match."""
    ids = source.read(table, *columns, **{f"{table}_id": "id"})
    return ids.withColumn(f"has_{table}", lit(True))


def _tickets_with_match_depth(source: Source) -> DataFrame:
    """Return all tickets, with ``matched`` counting successful lookups before the first failure."""
    showtimes = source.read("showtime", "movie_id", "room_id", showtime_id="id")
    rooms = _found(source, "room", "cinema_id")
    rooms = lookup_join(rooms, _found(source, "cinema"), "cinema_id", "left")
    showtime_movies = lookup_join(
        showtimes, _found(source, "movie"), "movie_id", "left"
    )
    match_depth = (
        when(isnull("has_movie"), 1)
        .when(isnull("has_room"), 2)
        .when(isnull("has_cinema"), 3)
        .otherwise(4)
    )
    showtime_matches = lookup_join(
        showtime_movies, rooms, "room_id", "left", skewed_like=showtimes
    )
    showtime_matches = showtime_matches.select(
        "showtime_id", match_depth.alias("matched")
    )
    tickets = source.read(
        "ticket", "showtime_id", "invoice_id", "price", ticket_id="id"
    )
    tickets = lookup_join(tickets, showtime_matches, "showtime_id", "left")
    return tickets.drop("showtime_id").fillna(0, ["matched"])


def _usage_with_match_flags(source: Source) -> DataFrame:
    usage = source.read("productusage", "invoice_id", "product_id")
    return lookup_join(usage, _found(source, "product"), "product_id", "left")


def _aggregate_tickets(source: Source) -> DataFrame:
    grouped_tickets = _tickets_with_match_depth(source).groupBy("invoice_id", "matched")
    return grouped_tickets.agg(
        count("*").alias("tickets"), F.sum("price").alias("value")
    )


def _is_fully_matched() -> Column:
    return col("matched") == len(TICKET_LOOKUP_TABLES)
