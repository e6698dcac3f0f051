"""Map duplicate movies, cinemas and products to master ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nullif, when

from marquee.functions.numbers import zero_if_null
from marquee.functions.text import normalize_for_matching
from marquee.operators.frames import union_all
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.storage.table import publish

NAME_COLUMNS = {"movie": "title", "cinema": "name", "product": "name"}


def dimension_master_map(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write a mapping from each movie, cinema and product to the lowest id with the same name.

    Matching normalizes case, Unicode form and whitespace; unnamed members are never grouped.
    ``line_count`` counts a member's tickets or product lines, invoiced or not, and
    ``group_line_count`` is the group total that reports would show after deduplication.
    """
    source = open_source(spark, source)
    members = union_all(
        source.read(table, member_id="id", text=column).withColumn(
            "member_type", lit(table)
        )
        for table, column in NAME_COLUMNS.items()
    )
    member_counts = members.join(
        _count_lines(source), ["member_type", "member_id"], "left"
    ).withColumns(
        {
            "text": nullif(normalize_for_matching("text"), lit("")),
            "line_count": zero_if_null("line_count"),
        }
    )
    unnamed_member_id = when(isnull("text"), col("member_id"))
    match_window = Window.partitionBy("member_type", "text", unnamed_member_id)
    master_map = member_counts.select(
        "member_type",
        "member_id",
        F.min("member_id").over(match_window).alias("master_id"),
        count("*").over(match_window).alias("group_size"),
        "line_count",
        F.sum("line_count").over(match_window).alias("group_line_count"),
    )
    return publish(master_map, output, "master-map")


def _count_lines(source: Source) -> DataFrame:
    """Count lines per member, aggregating before joins to avoid showtime and product skew."""
    ticket_counts = source.read("ticket", "showtime_id").groupBy("showtime_id").count()
    showtimes = source.read("showtime", "movie_id", "room_id", showtime_id="id")
    tickets = (
        ticket_counts.join(showtimes, "showtime_id")
        .groupBy("movie_id", "room_id")
        .agg(F.sum("count").alias("count"))
        .join(source.read("room", "cinema_id", room_id="id"), "room_id", "left")
        .selectExpr("stack(2, 'movie', movie_id, 'cinema', cinema_id)", "count")
    )
    products = source.read("productusage", "product_id").selectExpr(
        "'product'", "product_id", "1"
    )
    lines = tickets.union(products).toDF("member_type", "member_id", "count")
    return lines.groupBy("member_type", "member_id").agg(
        F.sum("count").alias("line_count")
    )
