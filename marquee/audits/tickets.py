"""Audits for invalid ticket sales, schedule conflicts and days without sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    lit,
    min_by,
    struct,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import from_cents, to_money_total, money_sum, to_cents
from marquee.functions.wallclock import MINUTE, elapsed
from marquee.operators.joins import lookup_join
from marquee.operators.ordered import MAX, Groups, apply_per_group
from marquee.operators.quantiles import quantile_position, values_at_positions
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import aggregate_daily_cinema_sales


def double_sold_seats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find seats invoiced more than once per showtime, with the value of the surplus tickets."""
    seat_keys = ["showtime_id", "seat"]
    return (
        open_source(spark, source)
        .read("ticket", "id", *seat_keys, "invoice_id", "price")
        .where(all_not_null(*seat_keys, "invoice_id"))
        .groupBy(seat_keys)
        .agg(
            count("*").alias("ticket_count"),
            count_distinct("invoice_id").alias("invoice_count"),
            F.min("id").alias("first_ticket_id"),
            (money_sum("price") - to_money_total(min_by("price", "id"))).alias(
                "surplus_value"
            ),
        )
        .where(col("ticket_count") > 1)
    )


def ticket_price_outliers(
    spark: SparkSession, source: SourceLike, factor: int = 3
) -> DataFrame:
    """Find tickets priced below zero or above ``factor`` times the showtime's median paid price."""
    tickets = open_source(spark, source).read(
        "ticket", "showtime_id", "price", ticket_id="id"
    )
    tickets = tickets.where(all_not_null("showtime_id", "price"))
    price = col("price")
    price_counts = (
        tickets.where(price > 0)
        .groupBy("showtime_id", to_cents(price).alias("cents"))
        .count()
    )
    medians = values_at_positions(
        price_counts, ["showtime_id"], "cents", {"median": quantile_position(1, 2)}
    ).select("showtime_id", from_cents("median").alias("median_price"))
    reason = when(price < 0, "negative").when(
        price > col("median_price") * factor, "high"
    )
    return (
        lookup_join(tickets, medians, "showtime_id", "left")
        .select(
            "ticket_id", "showtime_id", "price", "median_price", reason.alias("reason")
        )
        .where(all_not_null("reason"))
    )


def cinema_silent_days(
    spark: SparkSession, source: SourceLike, min_days: int = 2
) -> DataFrame:
    """Find gaps between a cinema's sale dates, which indicate a closure or a data feed outage.

    ``chain_tickets`` counts all cinemas' tickets in the gap, to tell local from chain-wide gaps.
    """
    daily_sales = aggregate_daily_cinema_sales(open_source(spark, source))
    return (
        daily_sales.withColumn(
            "chain", F.sum("ticket_count").over(Window.partitionBy("sale_date"))
        )
        .where(col("ticket_count") == 0)
        .groupBy("cinema_id", date_add("last_sale_date", 1).alias("first_day"))
        .agg(
            F.max("sale_date").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("chain").alias("chain_tickets"),
        )
        .where(col("day_count") >= min_days)
    )


def room_schedule_conflicts(
    spark: SparkSession, source: SourceLike, min_minutes: int = 90
) -> DataFrame:
    """Find shows starting too soon after the room's previous show, with invoiced ticket counts.

    ``min_minutes`` is the assumed minimum show length. :func:`room_overruns` uses actual runtimes.
    """
    source = open_source(spark, source)
    showtimes = source.read("showtime", "room_id", "start_time", showtime_id="id")

    def find_conflicts(groups: Groups, df: DataFrame) -> DataFrame:
        return (
            groups.with_previous(df, "previous", ["start_time", "showtime_id"])
            .select(
                *df.columns,
                col("previous.showtime_id").alias("previous_id"),
                elapsed("previous.start_time", "start_time", MINUTE).alias(
                    "minutes_apart"
                ),
            )
            .where(col("minutes_apart") < min_minutes)
        )

    tickets = source.read("ticket", "showtime_id", "invoice_id").groupBy("showtime_id")
    return (
        apply_per_group(
            showtimes.where(all_not_null("room_id", "start_time")),
            ["room_id"],
            find_conflicts,
        )
        .join(
            tickets.agg(count("invoice_id").alias("ticket_count")),
            "showtime_id",
            "left",
        )
        .fillna(0, ["ticket_count"])
    )


def room_overruns(
    spark: SparkSession, source: SourceLike, max_minutes: int = 900
) -> DataFrame:
    """Find shows that overlap an earlier show in the same room, with invoiced ticket counts.

    ``blocked_by`` is the earlier show that ends last; one long show can block several others. A
    show cannot block others if its runtime is unknown, non-positive or above ``max_minutes``
    (for example, when it was entered in seconds instead of minutes).
    """
    source = open_source(spark, source)
    runtimes = source.read("movie_runtime", "movie_id", "runtime_minutes")
    valid_runtimes = runtimes.where(col("runtime_minutes").between(1, max_minutes))
    showtimes = source.read(
        "showtime", "movie_id", "room_id", "start_time", showtime_id="id"
    )
    showtimes = showtimes.where(all_not_null("room_id", "start_time"))
    end_time = col("start_time") + lit(MINUTE) * col("runtime_minutes")

    def find_overlaps(groups: Groups, df: DataFrame) -> DataFrame:
        end_time_and_id = struct(end_time.alias("ends"), "showtime_id")
        with_blocker = groups.with_before(
            df, "blocker", MAX, end_time_and_id, ["start_time", "showtime_id"]
        )
        return with_blocker.where(col("blocker.ends") > col("start_time"))

    with_runtimes = lookup_join(
        showtimes, valid_runtimes, "movie_id", "left", spread_by="showtime_id"
    )
    tickets = source.read("ticket", "showtime_id", "invoice_id").groupBy("showtime_id")
    return (
        apply_per_group(
            with_runtimes, ["room_id"], find_overlaps, skewed_like=showtimes
        )
        .join(
            tickets.agg(count("invoice_id").alias("ticket_count")),
            "showtime_id",
            "left",
        )
        .select(
            "showtime_id",
            "room_id",
            "start_time",
            col("blocker.showtime_id").alias("blocked_by"),
            col("blocker.ends").alias("blocked_until"),
            coalesce("ticket_count", lit(0)).alias("ticket_count"),
        )
    )
