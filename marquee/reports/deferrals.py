"""Deferred revenue: ticket payments collected but not yet recognized."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, when

from marquee.functions.numbers import count_sum, to_money_total, money_sum
from marquee.functions.wallclock import period_start
from marquee.operators.frames import union_all
from marquee.sources.tables import SourceLike, open_source
from marquee.star.sales import get_sold_tickets
from marquee.storage.scratch import materialize


def deferred_ticket_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return monthly ticket sales, recognized revenue and deferred balances per cinema.

    Revenue is recognized at the later of the show's start and the sale, and stays deferred if the
    start time is null. Each cinema has a row for every month from its first sale to the chain's
    latest sale. Tickets are scanned once, and running balances use one row per cinema and month.
    """
    recognized_at = when(isnotnull("start_time"), greatest("createdate", "start_time"))
    cohorts = materialize(
        get_sold_tickets(open_source(spark, source), "start_time")
        .groupBy(
            "cinema_id",
            period_start("createdate", "month").alias("sold_in"),
            period_start(recognized_at, "month").alias("earned_in"),
        )
        .agg(count("*").alias("tickets"), money_sum("price").alias("amount")),
        "ticket-cohorts",
    )
    latest_month = cohorts.agg(F.max("sold_in")).scalar()
    first_months = cohorts.groupBy("cinema_id").agg(F.min("sold_in").alias("first"))
    month_spine = first_months.withColumn("latest", latest_month).selectExpr(
        "cinema_id", "explode(sequence(first, latest, INTERVAL 1 MONTH)) AS month_start"
    )
    sales = cohorts.selectExpr(
        "cinema_id", "sold_in AS month_start", "amount AS sold", "tickets"
    )
    recognized_revenue = cohorts.where(col("earned_in") <= latest_month).selectExpr(
        "cinema_id",
        "earned_in AS month_start",
        "amount AS earned",
        "-tickets AS tickets",
    )
    monthly_totals = (
        union_all([month_spine, sales, recognized_revenue])
        .groupBy("cinema_id", "month_start")
        .agg(
            money_sum("sold").alias("sold_amount"),
            money_sum("earned").alias("earned_amount"),
            count_sum("tickets").alias("tickets"),
        )
    )
    cumulative_window = Window.partitionBy("cinema_id").orderBy("month_start")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = F.sum(col("sold_amount") - col("earned_amount"))
    return monthly_totals.select(
        "cinema_id",
        "month_start",
        to_money_total(net_change.over(preceding_window)).alias("opening_balance"),
        "sold_amount",
        "earned_amount",
        to_money_total(net_change.over(cumulative_window)).alias("closing_balance"),
        F.sum("tickets").over(cumulative_window).alias("open_tickets"),
    )
