"""Join tickets to their showtimes, invoices and the products bought with them.

Joins are inner by default, so rows with null or unmatched keys are dropped. Callers name any extra
columns they need, and the source only has to provide the ones requested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marquee.functions.nulls import all_not_null
from marquee.operators.frames import union_all
from marquee.operators.idsets import IdSet, filter_by_masks, build_intersection_masks
from marquee.operators.joins import lookup_join
from marquee.operators.sizing import estimate_task_count
from marquee.session import run_concurrently
from marquee.sources.schemas import LINE_TABLES
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.storage.scratch import COMPACT_CODEC, materialize

# Optional detail columns, mapped to their source tables.
DETAIL_TABLES = {
    "price": "ticket",
    "seat": "ticket",
    "start_time": "showtime",
    "title": "movie",
    "genre": "movie",
    "release_date": "movie",
    "seat_count": "room",
    "name": "cinema",
    "totaldiscount": "invoice",
    "totalamount": "invoice",
    "customer_id": "invoice",
    "channel": "invoice",
}


def get_valid_showtimes(source: Source, *detail_columns: str) -> DataFrame:
    """Return showtimes whose movie, room and cinema exist, with the ids of all four."""
    showtimes = source.read(
        "showtime",
        "movie_id",
        "room_id",
        *_get_detail_columns("showtime", detail_columns),
        showtime_id="id",
    )
    movies = source.read(
        "movie", *_get_detail_columns("movie", detail_columns), movie_id="id"
    )
    rooms = source.read(
        "room", "cinema_id", *_get_detail_columns("room", detail_columns), room_id="id"
    )
    cinemas = source.read(
        "cinema", *_get_detail_columns("cinema", detail_columns), cinema_id="id"
    )
    cinema_rooms = _join_parent(source, "room", rooms, cinemas, "cinema_id")
    movie_showtimes = _join_parent(source, "showtime", showtimes, movies, "movie_id")
    return _join_parent(source, "showtime", movie_showtimes, cinema_rooms, "room_id")


def get_tickets_with_showtimes(source: Source, *detail_columns: str) -> DataFrame:
    """Return tickets joined to valid showtimes, including ``ticket_id`` and ``invoice_id``.

    The small tables are joined to showtimes first, so tickets need one join instead of four.
    """
    tickets = source.read(
        "ticket",
        "showtime_id",
        "invoice_id",
        *_get_detail_columns("ticket", detail_columns),
        ticket_id="id",
    )
    return _join_parent(
        source,
        "ticket",
        tickets,
        get_valid_showtimes(source, *detail_columns),
        "showtime_id",
    )


def get_dated_invoices(source: Source, *columns: str) -> DataFrame:
    """Return invoices that have a ``createdate``, with ``invoice_id`` and the given columns."""
    invoices = source.read("invoice", "createdate", *columns, invoice_id="id")
    return invoices.where(all_not_null("createdate"))


def join_invoices(
    source: Source, tickets: DataFrame, invoices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows derived from source tickets to invoices, which must be unique on ``invoice_id``."""
    return _join_parent(source, "ticket", tickets, invoices, "invoice_id", how)


def get_sold_tickets(source: Source, *detail_columns: str) -> DataFrame:
    """Return one row per ticket with a valid showtime and a dated invoice, including ``price``."""
    invoices = get_dated_invoices(
        source, *_get_detail_columns("invoice", detail_columns)
    )
    return join_invoices(
        source, get_tickets_with_showtimes(source, "price", *detail_columns), invoices
    )


def get_product_lines(
    source: Source, *columns: str, **product_columns: str
) -> DataFrame:
    """Return usage rows for known products, with ``invoice_id`` and ``product_id``.

    Duplicates are kept. ``columns`` are extra usage columns; ``list_price="price"`` adds an
    aliased product column.
    """
    usage = source.read("productusage", "invoice_id", "product_id", *columns)
    products = source.read("product", product_id="id", **product_columns)
    return _join_parent(source, "productusage", usage, products, "product_id")


def partition_lines_by_invoice(
    source: Source, table: str, df: DataFrame, *join_inputs: DataFrame
) -> DataFrame:
    """Drop lines with a null ``invoice_id`` and prepare the rest for per-invoice aggregation.

    With few rows per invoice, map-side aggregation saves little and holds a whole file in memory,
    so large inputs are repartitioned first. ``join_inputs`` count towards the size estimate.
    Only hot invoice keys are pre-aggregated, by merging rows that are equal apart from
    ``quantity``. This preserves distinct values and total quantities, but not row counts.
    """
    df = df.where(all_not_null("invoice_id"))
    num_partitions = estimate_task_count(df, *join_inputs)
    if not num_partitions:
        return df
    if hot_keys := source.probe(table, "invoice_id").hot_keys(["invoice_id"], False):
        df = df.where(~hot_keys.matches()).unionByName(
            _sum_quantities(df.where(hot_keys.matches()))
        )
    return df.repartition(num_partitions, "invoice_id")


def partition_usage_by_invoice(source: Source, usage: DataFrame) -> DataFrame:
    """Apply :func:`partition_lines_by_invoice` to usage rows ahead of ticket and invoice joins."""
    join_inputs = source.raw("ticket"), source.raw("invoice")
    return partition_lines_by_invoice(source, "productusage", usage, *join_inputs)


def prefilter_fact_source(source: Source) -> Source:
    """Prefilter a large source to reduce shuffle volume without changing the sales fact.

    Purchases that lack a dated invoice, a ticket or a usage row are dropped at scan time.
    """
    ids = [get_dated_invoices(source).select("invoice_id")]
    ids += [source.read(table, "invoice_id") for table in LINE_TABLES]
    masks = build_intersection_masks(*ids) if estimate_task_count(*ids) else None
    if masks is None:
        return source
    keys = {"invoice": "id", **dict.fromkeys(LINE_TABLES, "invoice_id")}
    return source.replacing(
        **{name: filter_by_masks(source.raw(name), masks, keys[name]) for name in keys}
    )


def filter_source_by_invoices(source: Source, invoices: DataFrame) -> Source:
    """Filter the source to these invoices and their lines, so later joins scale with the subset.

    Ids increase over time, so for recent invoices the id range filter also skips most files.
    """
    ids = IdSet(invoices, "id")
    in_id_range = col("invoice_id").between(*get_id_bounds(invoices, "id"))

    def filter_lines(table: str) -> DataFrame:
        lines = source.raw(table).where(in_id_range)
        primary_key = "id" if table == "ticket" else None
        return materialize(
            ids.among(lines, "invoice_id", primary_key), table, COMPACT_CODEC
        )

    lines = run_concurrently(source.spark, filter_lines, LINE_TABLES)
    return source.replacing(
        invoice=invoices, **dict(zip(LINE_TABLES, lines, strict=True))
    )


def get_id_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum id as literals for predicate pushdown."""
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    return lit(min_id), lit(max_id)


def get_line_invoice_ids(source: Source) -> DataFrame:
    """Return the ``invoice_id`` of every ticket and every usage row."""
    return union_all(source.read(table, "invoice_id") for table in LINE_TABLES)


def ticket_screenings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return paid and unpaid tickets with the movie, room and cinema of their showtime."""
    return get_tickets_with_showtimes(open_source(spark, source), "price").select(
        "ticket_id",
        "showtime_id",
        "movie_id",
        "room_id",
        "cinema_id",
        "invoice_id",
        "price",
    )


def ticket_sales(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per sold ticket with its showtime and invoice, so prices are additive."""
    return get_sold_tickets(
        open_source(spark, source), "totaldiscount", "totalamount"
    ).select(
        "ticket_id",
        "showtime_id",
        "movie_id",
        "cinema_id",
        "invoice_id",
        "createdate",
        "price",
        "totaldiscount",
        "totalamount",
    )


def _join_parent(
    source: Source,
    table: str,
    child: DataFrame,
    parent: DataFrame,
    on: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows derived from ``table`` to their parent, salting hot keys by the table's id."""
    primary_key = f"{table}_id" if f"{table}_id" in child.columns else None
    return lookup_join(
        child, parent, on, how, source.probe(table, on), primary_key, sized=True
    )


def _sum_quantities(df: DataFrame) -> DataFrame:
    """Sum ``quantity`` grouped by all other columns, or deduplicate if it is absent."""
    if "quantity" not in df.columns:
        return df.distinct()
    return df.groupBy(df.drop("quantity").columns).agg(
        F.sum("quantity").alias("quantity")
    )


def _get_detail_columns(table: str, detail_columns: Sequence[str]) -> list[str]:
    return [name for name in detail_columns if DETAIL_TABLES[name] == table]
