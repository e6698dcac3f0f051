"""Box office reports by movie and genre, and audience overlap between movies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    isnull,
    row_number,
    size,
    unix_date,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import floor_div, safe_divide
from marquee.functions.text import parse_genres
from marquee.functions.wallclock import day_of, period_start
from marquee.operators.joins import lookup_join
from marquee.operators.overlap import compute_audience_overlap
from marquee.operators.ranking import top_per_group
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import get_customer_tickets, ticket_aggregates
from marquee.star.history import build_movie_history
from marquee.star.sales import get_sold_tickets


def weekly_box_office(
    spark: SparkSession, source: SourceLike, top: int = 10
) -> DataFrame:
    """Return the highest-grossing movies per week (starting Monday) and their revenue share.

    ``previous_rank`` is the rank in the previous calendar week, even if it was outside the top N.
    """
    source = open_source(spark, source)
    week_window = Window.partitionBy("week_start")
    movie_window = Window.partitionBy("movie_id").orderBy(unix_date("week_start"))
    previous_week_window = movie_window.rangeBetween(-7, -7)
    top_movies = (
        get_sold_tickets(source)
        .groupBy(period_start("createdate", "week").alias("week_start"), "movie_id")
        .agg(*ticket_aggregates())
        .withColumn(
            "chart_rank",
            row_number().over(week_window.orderBy(desc("revenue"), "movie_id")),
        )
        .withColumn("share", safe_divide("revenue", F.sum("revenue").over(week_window)))
        .withColumn("previous_rank", F.max("chart_rank").over(previous_week_window))
        .where(col("chart_rank") <= top)
    )
    return lookup_join(
        top_movies, source.read("movie", "title", movie_id="id"), "movie_id"
    ).select(
        "week_start",
        "chart_rank",
        "movie_id",
        "title",
        "ticket_count",
        "revenue",
        "share",
        "previous_rank",
    )


def movie_run_curve(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return weekly and cumulative revenue over each movie's theatrical run.

    Week 1 covers shows in the first seven days of release; previews fall in week 0 or earlier.
    ``hold`` is the ratio of a week's revenue to the previous week's.
    """
    days_since_release = datediff(day_of("start_time"), "release_date")
    movie_window = Window.partitionBy("movie_id").orderBy("run_week")
    return (
        get_sold_tickets(open_source(spark, source), "start_time", "release_date")
        .where(all_not_null("start_time", "release_date"))
        .groupBy(
            "movie_id",
            (floor_div(days_since_release, 7) + 1).cast("int").alias("run_week"),
        )
        .agg(
            count_distinct("showtime_id").alias("showtime_count"), *ticket_aggregates()
        )
        .withColumn("cumulative_revenue", F.sum("revenue").over(movie_window))
        .withColumn(
            "hold",
            safe_divide(
                "revenue", F.max("revenue").over(movie_window.rangeBetween(-1, -1))
            ),
        )
    )


def genre_revenue_split(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return quarterly revenue by normalized genre, split equally across each movie's genres.

    Ticket counts are not split: each ticket counts once under every genre of its movie.
    """
    source = open_source(spark, source)
    movies = source.read("movie", "genre", movie_id="id")
    genres = movies.select("movie_id", parse_genres("genre").alias("genres"))
    sales = (
        get_sold_tickets(source)
        .groupBy(
            period_start("createdate", "quarter").alias("quarter_start"), "movie_id"
        )
        .agg(*ticket_aggregates())
    )
    return (
        lookup_join(sales, genres, "movie_id")
        .withColumn("genre", explode("genres"))
        .groupBy("quarter_start", "genre")
        .agg(
            count("*").alias("movie_count"),
            F.sum("ticket_count").alias("ticket_count"),
            F.sum(safe_divide("revenue", size("genres"))).alias("revenue"),
        )
    )


def genre_revenue_as_of(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return monthly revenue by raw genre string, using a point-in-time join on the sale time.

    Deletes are ignored, so a movie's validity intervals cover all time and each ticket counts once.
    """
    source = open_source(spark, source)
    genre_history = build_movie_history(source, ["genre"], heed_deletes=False)
    sales = get_sold_tickets(source).select("movie_id", "createdate", "price")
    sold_at = col("createdate")
    return (
        lookup_join(sales, genre_history, "movie_id")
        .where(isnull("valid_from") | (col("valid_from") <= sold_at))
        .where(isnull("valid_to") | (sold_at < col("valid_to")))
        .groupBy(period_start(sold_at, "month").alias("month_start"), "genre")
        .agg(*ticket_aggregates())
    )


def movie_audience_overlap(
    spark: SparkSession, source: SourceLike, top: int = 5
) -> DataFrame:
    """Return the most similar movies for each movie, by Jaccard similarity of known customers."""
    tickets = get_customer_tickets(open_source(spark, source))
    overlap = compute_audience_overlap(tickets, "customer_id", "movie_id")
    union_size = col("item_size") + col("other_size") - col("shared")
    pairs = overlap.pairs.select(
        col("item").alias("movie_id"),
        col("other").alias("other_movie_id"),
        col("shared").alias("shared_customers"),
        safe_divide("shared", union_size).alias("similarity"),
    )
    order_by = [desc("similarity"), "other_movie_id"]
    return top_per_group(pairs, ["movie_id"], order_by, top, "similarity_rank").select(
        "movie_id",
        "similarity_rank",
        "other_movie_id",
        "shared_customers",
        "similarity",
    )
