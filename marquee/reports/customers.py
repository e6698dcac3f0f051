"""RFM scoring and cohort retention reports for known customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from marquee.functions.numbers import (
    to_money_total,
    money_sum,
    zero_if_null,
    safe_divide,
    to_cents,
)
from marquee.functions.wallclock import month_index, period_start
from marquee.operators.quantiles import quantile_position, values_at_positions
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import get_customer_invoices, compute_customer_rfm
from marquee.storage.scratch import materialize

SCORE_LEVELS = 5


def customer_rfm(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score every known customer from 1 to 5 on recency, frequency and spend.

    A score is 1 plus the number of full quintiles of customers ranked strictly lower, so ties get
    the same score. This equals 1 plus the number of exact quintile boundaries below the value, so
    twelve boundary values replace three global rankings.
    """
    customers = compute_customer_rfm(open_source(spark, source))
    metrics = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("invoice_count"),
        "spend_score": to_cents("spend"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    positions = {
        f"cut_{level}": quantile_position(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    quintiles = values_at_positions(
        metric_values.groupBy("score", "value").count(), ["score"], "value", positions
    )
    boundaries = {
        row.score: [row[name] for name in positions] for row in quintiles.collect()
    }
    return customers.withColumns(
        {
            score: sum(
                (
                    (metric > boundary).cast("int")
                    for boundary in boundaries.get(score, [])
                ),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def customer_cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return monthly retention for customer cohorts defined by month of first purchase."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        get_customer_invoices(open_source(spark, source))
        .groupBy("customer_id", period_start("createdate", "month").alias("month"))
        .agg(money_sum("totalamount").alias("spend"))
        .withColumn("cohort_month", first_month)
        .withColumn("month_offset", month_index("month") - month_index("cohort_month"))
        .groupBy("cohort_month", "month_offset")
        .agg(count("*").alias("active"), F.sum("spend").alias("spend"))
    )
    activity = materialize(activity, "cohorts")
    last_month = activity.agg(
        F.max(month_index("cohort_month") + col("month_offset"))
    ).scalar()
    cohort_spine = (
        activity.where(col("month_offset") == 0)
        .withColumn("last_offset", last_month - month_index("cohort_month"))
        .select(
            "cohort_month",
            explode(sequence(lit(0), "last_offset")).alias("month_offset"),
            col("active").alias("cohort_size"),
        )
    )
    return cohort_spine.join(activity, ["cohort_month", "month_offset"], "left").select(
        *cohort_spine.columns,
        zero_if_null("active").alias("active_customers"),
        safe_divide(zero_if_null("active"), "cohort_size").alias("retention"),
        to_money_total("spend").alias("spend"),
    )
