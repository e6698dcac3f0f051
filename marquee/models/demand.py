"""Showtime demand prediction and decomposition into movie and cinema factors."""

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expm1,
    greatest,
    hour,
    lit,
    log,
    log1p,
    month,
    weekday,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import floor_div, zero_if_null
from marquee.functions.wallclock import day_of, timestamp_literal
from marquee.models.fitting import FeatureColumns, as_categories, fit_and_score
from marquee.operators.joins import lookup_join
from marquee.sources.tables import SourceLike, open_source
from marquee.star.sales import get_sold_tickets
from marquee.storage.scratch import materialize

MAX_RUN_WEEK = 6
SWEEPS_PER_PLAN = 5


def run_week() -> Column:
    """Return whole weeks from release to the show, clamped to -1 (previews) to ``MAX_RUN_WEEK``."""
    weeks = floor_div(datediff(day_of("start_time"), "release_date"), 7)
    return when(weeks < 0, -1).when(weeks > MAX_RUN_WEEK, MAX_RUN_WEEK).otherwise(weeks)


def showtime_demand_model(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    cutoff: str = "2024-10-01",
) -> DataFrame:
    """Predict seats sold for each showtime on or after ``cutoff``, training on earlier showtimes.

    Fits a ridge regression and saves it to ``output``. Features come from the schedule only: time
    slot, season, week of the run, cinema, room size, and the movie's showtime count, a proxy for
    the popularity of unreleased movies. The label is log(1 + seats), so the squared log loss keeps
    outliers, such as a show overbooked a thousandfold, from dominating the fit.
    """
    source = open_source(spark, source)
    showtimes = source.read(
        "showtime", "movie_id", "room_id", "start_time", showtime_id="id"
    )
    bookings = showtimes.groupBy("movie_id").agg(log(count("*")).alias("log_bookings"))
    movies = source.read("movie", "release_date", movie_id="id").join(
        bookings, "movie_id"
    )
    rooms = source.read("room", "cinema_id", "seat_count", room_id="id")
    tickets = source.read("ticket", "showtime_id", "invoice_id", "seat")
    seated_tickets = tickets.where(all_not_null("invoice_id", "seat"))

    capacity = when(col("seat_count") > 0, col("seat_count"))
    categorical_cols = {
        "hour": hour("start_time"),
        "weekday": weekday("start_time"),
        "month": month("start_time"),
        "run_week": run_week(),
        "cinema": col("cinema_id"),
        "size_known": capacity.isNotNull(),
    }
    shows = lookup_join(showtimes.where(all_not_null("start_time")), movies, "movie_id")
    shows = materialize(
        lookup_join(shows, rooms, "room_id", skewed_like=showtimes)
        .join(seated_tickets.groupBy("showtime_id").count(), "showtime_id", "left")
        .withColumns(as_categories(categorical_cols))
        .withColumns(
            {
                "log_seats": log(coalesce(capacity, lit(1))),
                "count": zero_if_null("count"),
            }
        )
        .withColumn("label", log1p("count")),
        "shows",
    )

    def build_ridge(penalty: float) -> Estimator:
        return LinearRegression(regParam=penalty)

    is_train = col("start_time") < timestamp_literal(cutoff)
    features = FeatureColumns(categorical_cols, ["log_seats", "log_bookings"])
    scored = fit_and_score(
        shows.where(is_train), shows.where(~is_train), features, build_ridge, output
    )
    predicted = greatest(expm1("expected"), lit(0.0)).alias("predicted_tickets")
    return scored.select("showtime_id", col("count").alias("actual_tickets"), predicted)


def movie_cinema_demand_factors(
    spark: SparkSession, source: SourceLike, sweeps: int = 20
) -> DataFrame:
    """Decompose seats sold per showtime into a movie factor and a cinema factor.

    Uses iterative proportional fitting: cinema factors start at 1, and each sweep updates the movie
    factors given the cinema factors, then the reverse. Sales are read once and aggregated to one
    row per movie and cinema before iterating.
    """
    movie_window = Window.partitionBy("movie_id")
    cinema_window = Window.partitionBy("cinema_id")
    factors = (
        get_sold_tickets(open_source(spark, source), "seat")
        .where(all_not_null("seat"))
        .groupBy("movie_id", "cinema_id")
        .agg(count("*").alias("tickets"), count_distinct("showtime_id").alias("shows"))
        .withColumns({"movie": lit(1.0), "cinema": lit(1.0)})
    )

    def fit_factor(window: WindowSpec, other_factor: str) -> Column:
        expected = col("shows") * col(other_factor)
        return F.sum("tickets").over(window) / F.sum(expected).over(window)

    movie_factor = fit_factor(movie_window, "cinema")
    cinema_factor = fit_factor(cinema_window, "movie")
    for sweep in range(1, sweeps + 1):
        factors = factors.withColumn("movie", movie_factor).withColumn(
            "cinema", cinema_factor
        )
        if sweep % SWEEPS_PER_PLAN == 0:
            factors = materialize(factors, "demand-factors")
    return (
        factors.selectExpr(
            "stack(2, 'movie', movie_id, movie, 'cinema', cinema_id, cinema)"
            " AS (member_type, member_id, factor)",
            "tickets",
            "shows",
        )
        .groupBy("member_type", "member_id")
        .agg(
            F.sum("tickets").alias("ticket_count"),
            F.sum("shows").alias("showtime_count"),
            F.max("factor").alias("factor"),
        )
    )
