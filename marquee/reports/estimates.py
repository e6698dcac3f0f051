"""Approximate reports built on mergeable sketches, whose size is bounded at any sales volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import from_cents, to_cents
from marquee.functions.wallclock import period_start
from marquee.operators.frames import union_all
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import get_customer_tickets
from marquee.star.sales import get_dated_invoices
from marquee.storage.table import publish

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

VOLUME_COLUMNS = (
    "ticket.showtime_id",
    "productusage.product_id",
    "invoice.customer_id",
)
# Values are hashed into shards so that no single task has to merge every sketch.
# The combined counters keep the count error below 0.1% of the rows. A 0.75% threshold therefore
# includes every value with at least 1% of the rows and excludes every value below 0.5%.
SHARDS = 32
COUNTERS_PER_SHARD = 200
HEAVY_HITTER_SHARE = 0.0075


def approx_distinct_audience(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per cinema and month, and estimate distinct customer counts.

    Totals by cinema, by month and overall come from merging the stored sketches. Rolled-up columns
    are null in those rows.
    """
    sketches = (
        get_customer_tickets(open_source(spark, source))
        .groupBy("cinema_id", period_start("createdate", "month").alias("month_start"))
        .agg(
            count("*").alias("ticket_count"),
            hll_sketch_agg("customer_id", AUDIENCE_SKETCH_BITS).alias("customers"),
        )
    )
    return (
        publish(sketches, output, "audience-sketches")
        .cube("cinema_id", "month_start")
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def approx_invoice_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice amounts per month and sales channel."""
    estimates = percentile_approx(
        to_cents("totalamount"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_dated_invoices(open_source(spark, source), "totalamount", "channel")
        .where(all_not_null("totalamount"))
        .groupBy(period_start("createdate", "month").alias("month_start"), "channel")
        .agg(
            count("*").alias("invoice_count"),
            F.min("totalamount").alias("min_amount"),
            *[
                from_cents(estimates[index]).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
            F.max("totalamount").alias("max_amount"),
        )
    )


def approx_heavy_hitters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find showtimes, products and customers with at least 1% of rows, in one pass per table."""
    source = open_source(spark, source)

    def estimate_top_values(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        top_k = expr(
            f"approx_top_k({column}, {COUNTERS_PER_SHARD}, {COUNTERS_PER_SHARD})"
        )
        return (
            source.read(table, column)
            .where(all_not_null(column))
            .groupBy(pmod(xxhash64(column), SHARDS))
            .agg(top_k.alias("top"), count("*").alias("rows"))
            .agg(
                flatten(collect_list("top")).alias("top"),
                F.sum("rows").alias("total_rows"),
            )
            .select(
                lit(qualified_column).alias("source_column"),
                inline("top").alias("key_value", "estimated_rows"),
                "total_rows",
            )
        )

    candidates = union_all(map(estimate_top_values, VOLUME_COLUMNS))
    return candidates.where(
        col("estimated_rows") >= col("total_rows") * HEAVY_HITTER_SHARE
    )
