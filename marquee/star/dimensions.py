"""The date, movie, cinema and product dimensions, before casting to warehouse types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, sequence

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import count_sum
from marquee.functions.wallclock import (
    calendar_fields,
    date_key,
    to_date_number,
    day_of,
)
from marquee.operators.frames import union_all
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.model import TICKET_PRODUCT_ID, TICKET_PRODUCT_NAME


def dim_date(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per distinct invoice timestamp, with its date key and calendar fields.

    The key is truncated to the second, so it may not be unique and joining this table to the
    fact can fan out rows. Use :func:`dim_date_by_second` for a unique join key.
    """
    timestamps = _read_sale_timestamps(open_source(spark, source)).distinct()
    return timestamps.withColumns(
        {"DateSK": date_key("FullDate"), **calendar_fields("FullDate")}
    )


def dim_date_by_second(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per date key, with its count of distinct invoice timestamps."""
    fields = calendar_fields("FullDate")
    return (
        _read_sale_timestamps(open_source(spark, source))
        .distinct()
        .groupBy(
            date_key("FullDate").alias("DateSK"), day_of("FullDate").alias("FullDate")
        )
        .agg(count("*").alias("timestamp_count"))
        .withColumns(fields)
        .select("DateSK", "FullDate", *fields, "timestamp_count")
    )


def dim_date_daily(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a gapless calendar from the first to the last invoice, keyed by integer yyyyMMdd."""
    daily_counts = (
        _read_sale_timestamps(open_source(spark, source))
        .groupBy(day_of("FullDate").alias("day"))
        .count()
    )
    date_range = daily_counts.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    fields = calendar_fields("FullDate")
    return (
        union_all([daily_counts, date_range.select(explode("days").alias("day"))])
        .groupBy(col("day").alias("FullDate"))
        .agg(count_sum("count").alias("invoice_count"))
        .withColumns(fields)
        .select(
            to_date_number("FullDate").alias("DateKey"),
            "FullDate",
            *fields,
            "invoice_count"
        )
    )


def dim_movie(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all movies, including those without sales, with title and genre unchanged."""
    return open_source(spark, source).read(
        "movie", MovieID_OLTP="id", Title="title", Genre="genre"
    )


def dim_cinema(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all cinemas, with names unchanged."""
    return open_source(spark, source).read("cinema", CinemaID_OLTP="id", Name="name")


def dim_product(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all products plus a synthetic member -1 for tickets, even if that id is in use."""
    products = open_source(spark, source).read(
        "product", ProductID_OLTP="id", Name="name"
    )
    ticket_member = spark.range(1, numPartitions=1).select(
        lit(TICKET_PRODUCT_ID).alias("ProductID_OLTP"),
        lit(TICKET_PRODUCT_NAME).alias("Name"),
    )
    return products.unionByName(ticket_member)


def undated_invoices(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return quarantine rows for invoices that have no date key because ``createdate`` is null."""
    invoices = open_source(spark, source).read(
        "invoice", "createdate", InvoiceID_OLTP="id"
    )
    return invoices.where(isnull("createdate")).select(
        "InvoiceID_OLTP", lit("createdate is null").alias("reason")
    )


def _read_sale_timestamps(source: Source) -> DataFrame:
    return source.read("invoice", FullDate="createdate").where(all_not_null("FullDate"))
