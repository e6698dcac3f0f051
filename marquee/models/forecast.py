"""Daily ticket sales forecasts per cinema."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    floor,
    lit,
    log2,
    month,
    sequence,
    when,
)

from marquee.functions.numbers import safe_divide
from marquee.functions.wallclock import day_of
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.sales import get_valid_showtimes, get_sold_tickets
from marquee.storage.scratch import materialize

LEVEL_HALF_LIFE_DAYS = 90
# Smoothing prior: a factor estimated from this many tickets is shrunk halfway toward 1.
PRIOR_TICKETS = 1_000
BANDS_PER_DOUBLING = 4


def cinema_ticket_forecast(
    spark: SparkSession,
    source: SourceLike,
    first_day: str = "2024-11-04",
    days: int = 28,
) -> DataFrame:
    """Forecast each cinema's daily tickets from ``first_day`` onward, using only earlier sales.

    The model is multiplicative: the cinema's level, times chain-wide factors for weekday, month and
    schedule density, times a cinema-specific weekday factor. Factors are fitted sequentially, each
    correcting the current fit, and are shrunk toward 1 when based on few tickets. The level is
    refitted last with recency weights. All steps run on one row per cinema and day.
    """
    origin = date.fromisoformat(first_day)
    forecasts = _build_daily_cinema_sales(
        open_source(spark, source), origin, origin + timedelta(days - 1)
    )
    is_train = col("sale_date") < origin
    weekday = F.weekday("sale_date")
    avg_shows = avg(when(is_train, col("shows"))).over(Window.partitionBy("cinema_id"))
    log_show_ratio = log2((col("shows") + 0.5) / (avg_shows + 0.5))
    forecasts = forecasts.withColumns(
        {
            "schedule": floor(log_show_ratio * BANDS_PER_DOUBLING),
            "forecast_tickets": lit(1.0),
        }
    )

    uniform_weight = is_train.cast("double")
    recency_weight = uniform_weight * F.pow(
        0.5, datediff(lit(origin), "sale_date") / LEVEL_HALF_LIFE_DAYS
    )
    forecasts = _calibrate_forecasts(forecasts, ["cinema_id"], uniform_weight)
    for group_cols in (
        [weekday],
        [month("sale_date")],
        ["schedule"],
        ["cinema_id", weekday],
    ):
        forecasts = _calibrate_forecasts(
            forecasts, group_cols, uniform_weight, PRIOR_TICKETS
        )
    return (
        _calibrate_forecasts(forecasts, ["cinema_id"], recency_weight)
        .where(~is_train)
        .drop("shows", "schedule")
    )


def _build_daily_cinema_sales(
    source: Source, origin: date, last_day: date
) -> DataFrame:
    """Count daily tickets and shows, zero-filled, from each cinema's first pre-``origin`` sale."""
    join_keys = ["cinema_id", "sale_date"]
    sales = get_sold_tickets(source).groupBy("cinema_id", day_of("createdate")).count()
    sales = materialize(sales.toDF(*join_keys, "actual_tickets"), "daily-tickets")
    shows = (
        get_valid_showtimes(source, "start_time")
        .groupBy("cinema_id", day_of("start_time"))
        .count()
    )
    return (
        sales.where(col("sale_date") < origin)
        .groupBy("cinema_id")
        .agg(sequence(F.min("sale_date"), lit(last_day)).alias("days"))
        .select("cinema_id", explode("days").alias("sale_date"))
        .join(sales, join_keys, "left")
        .join(shows.toDF(*join_keys, "shows"), join_keys, "left")
        .fillna(0, ["actual_tickets", "shows"])
    )


def _calibrate_forecasts(
    df: DataFrame, group_cols: list[Column | str], weight: Column, prior: int = 0
) -> DataFrame:
    """Scale each group's forecasts by the ratio of weighted actual to weighted forecast tickets."""
    actual, fitted = (
        F.sum(weight * col(name)).over(Window.partitionBy(*group_cols)) + prior
        for name in ("actual_tickets", "forecast_tickets")
    )
    return df.withColumn(
        "forecast_tickets", col("forecast_tickets") * safe_divide(actual, fitted)
    )
