"""Cinema sales reports: daily and monthly revenue, peak hours, occupancy and booking lead times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, rank, when, year

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import (
    to_money_total,
    money_sum,
    zero_if_null,
    safe_divide,
)
from marquee.functions.wallclock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed,
    month_index,
    period_start,
    bucket_start,
    time_bucket,
)
from marquee.operators.joins import lookup_join
from marquee.operators.quantiles import (
    GROUP_SIZE,
    quantile_position,
    values_at_positions,
)
from marquee.operators.ranking import top_per_group
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import aggregate_daily_cinema_sales, ticket_aggregates
from marquee.star.sales import get_dated_invoices, get_sold_tickets, join_invoices
from marquee.storage.scratch import materialize

ADVANCE_MINUTES = 24 * 60


def cinema_daily_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return daily tickets and revenue per cinema, with rolling 7-day and year-to-date revenue."""
    rolling_window = (
        Window.partitionBy("cinema_id").orderBy("sale_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("cinema_id", year("sale_date")).orderBy("sale_date")
    daily_sales = aggregate_daily_cinema_sales(open_source(spark, source)).drop(
        "last_sale_date"
    )
    return daily_sales.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def cinema_monthly_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return monthly revenue per cinema, with its rank, chain share, and MoM and YoY growth."""
    month_window = Window.partitionBy("month_start")
    cinema_window = Window.partitionBy("cinema_id").orderBy(month_index("month_start"))

    def growth_rate(months: int) -> Column:
        return (
            safe_divide(
                "revenue",
                F.max("revenue").over(cinema_window.rangeBetween(-months, -months)),
            )
            - 1
        )

    return (
        get_sold_tickets(open_source(spark, source))
        .groupBy("cinema_id", period_start("createdate", "month").alias("month_start"))
        .agg(money_sum("price").alias("revenue"))
        .withColumns(
            {
                "month_rank": rank().over(month_window.orderBy(desc("revenue"))),
                "chain_share": safe_divide(
                    "revenue", F.sum("revenue").over(month_window)
                ),
                "month_growth": growth_rate(1),
                "year_growth": growth_rate(12),
            }
        )
    )


def cinema_peak_hour(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the busiest 60-minute window per cinema and month, for staffing and checkout capacity.

    Each sale starts a window, which is assigned to the month it starts in; ties resolve to the
    earliest window. A window spans at most two hourly buckets, so hourly counts prune most of the
    month, and each remaining pair of buckets is searched as a separate partition.
    """
    sales = get_sold_tickets(open_source(spark, source)).select(
        "cinema_id", "createdate", "price"
    )
    sales = materialize(sales.withColumnRenamed("createdate", "window_start"), "sales")
    sale_hour = time_bucket("window_start", HOUR)
    sale_micros = time_bucket("window_start", MICROSECOND)
    two_hour_window = Window.partitionBy("cinema_id", "hour").orderBy(sale_micros)

    def sum_next_hour(measure: str) -> Column:
        # Subtracting two running sums takes one pass; a sliding frame is recomputed for every row.
        end_window = two_hour_window.rangeBetween(
            Window.unboundedPreceding, HOUR // MICROSECOND - 1
        )
        return (
            F.sum(measure).over(end_window)
            - F.sum(measure).over(two_hour_window)
            + col(measure)
        )

    candidate_hours = _candidate_peak_hours(
        sales.groupBy("cinema_id", sale_hour.alias("hour")).count()
    )
    sales = sales.withColumn("hour", explode(array(sale_hour, sale_hour - 1)))
    window_totals = (
        lookup_join(
            sales,
            materialize(candidate_hours, "busy-hours"),
            ["cinema_id", "hour"],
            "semi",
        )
        .groupBy("cinema_id", "hour", "window_start")
        .agg(*ticket_aggregates())
        .withColumns(
            {measure: sum_next_hour(measure) for measure in ("ticket_count", "revenue")}
        )
        .where(col("hour") == sale_hour)
        .withColumn("month_start", period_start("window_start", "month"))
    )
    group_keys = ["cinema_id", "month_start"]
    peaks = top_per_group(
        window_totals, group_keys, [desc("ticket_count"), "window_start"], 1, "rank"
    )
    return peaks.select(*group_keys, "window_start", "ticket_count", "revenue")


def showtime_occupancy(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each showtime's occupancy rate and the time it sold out.

    Occupancy may exceed 1. Both it and ``sold_out_at`` are null unless the room has a positive
    seat count. Only sales for sold-out showtimes are sorted.
    """
    source = open_source(spark, source)
    tickets = source.read("ticket", "showtime_id", "invoice_id", "price")
    paid_tickets = join_invoices(source, tickets, get_dated_invoices(source)).drop(
        "invoice_id"
    )
    paid_tickets = materialize(paid_tickets, "paid-tickets")
    rooms = source.read("room", "seat_count", room_id="id")
    capacity = when(col("seat_count") > 0, col("seat_count"))
    showtimes = materialize(
        lookup_join(
            source.read("showtime", "room_id", showtime_id="id"),
            rooms,
            "room_id",
            "left",
        )
        .join(
            paid_tickets.groupBy("showtime_id").agg(*ticket_aggregates()),
            "showtime_id",
            "left",
        )
        .select(
            "showtime_id",
            zero_if_null("ticket_count").alias("ticket_count"),
            to_money_total("revenue").alias("revenue"),
            "seat_count",
            safe_divide(zero_if_null("ticket_count"), capacity).alias("occupancy"),
        ),
        "shows",
    )

    group_keys = ["showtime_id", "seat_count"]
    sale_counts = (
        lookup_join(
            paid_tickets,
            showtimes.where(col("ticket_count") >= capacity).select(group_keys),
            "showtime_id",
        )
        .groupBy(*group_keys, time_bucket("createdate", MICROSECOND).alias("sold_at"))
        .count()
    )
    last_seat_sales = values_at_positions(
        sale_counts,
        group_keys,
        "sold_at",
        {"last": capacity},
        block_width=HOUR // MICROSECOND,
    )
    sold_out_times = last_seat_sales.select(
        "showtime_id", bucket_start("last", MICROSECOND).alias("sold_out_at")
    )
    return showtimes.join(sold_out_times, "showtime_id", "left")


def booking_lead_times(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize booking lead times in minutes by cinema and sales channel.

    Percentiles are exact and count every ticket. An advance booking is made at least 24 hours
    before the show starts.
    """
    group_keys = ["cinema_id", "channel"]
    lead_minutes = col("lead")
    bands = {
        "after_start_count": lead_minutes < 0,
        "advance_count": lead_minutes >= ADVANCE_MINUTES,
    }
    lead_counts = (
        get_sold_tickets(open_source(spark, source), "start_time", "channel")
        .where(all_not_null("start_time"))
        .groupBy(*group_keys, elapsed("createdate", "start_time", MINUTE).alias("lead"))
        .count()
        .withColumns(
            {
                name: col("count") * condition.cast("int")
                for name, condition in bands.items()
            }
        )
    )
    positions = {
        "median_lead": quantile_position(1, 2),
        "p90_lead": quantile_position(9, 10),
    }
    summary = values_at_positions(
        lead_counts, group_keys, "lead", positions, sums=list(bands)
    )
    return summary.withColumnRenamed(GROUP_SIZE, "ticket_count")


def _candidate_peak_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return hours whose count plus the next hour's is at least the month's top hourly count."""
    two_hour_window = Window.partitionBy("cinema_id").orderBy("hour").rangeBetween(0, 1)
    month_window = Window.partitionBy(
        "cinema_id", period_start(bucket_start("hour", HOUR), "month")
    )
    is_candidate = F.sum("count").over(two_hour_window) >= F.max("count").over(
        month_window
    )
    return (
        hourly_counts.withColumn("can_win", is_candidate)
        .where("can_win")
        .select("cinema_id", "hour")
    )
