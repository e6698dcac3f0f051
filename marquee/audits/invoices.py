"""Audits for incorrect, duplicate, missing, late-arriving and changed invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import MONEY_TOTAL, count_sum, to_money_total, money_sum
from marquee.functions.wallclock import MICROSECOND, SECOND, day_of, elapsed
from marquee.operators.compare import keyed_difference
from marquee.operators.frames import union_all
from marquee.operators.joins import lookup_join
from marquee.operators.ordered import MAX, WHOLE_TABLE, Groups, apply_per_group
from marquee.operators.quantiles import (
    GROUP_SIZE,
    quantile_position,
    values_at_positions,
)
from marquee.sources.schemas import INVOICE_VALUE_COLUMNS
from marquee.sources.tables import SourceLike, open_source
from marquee.star.purchases import add_up_parts, source_line_parts, valued_lines
from marquee.star.sales import get_line_invoice_ids
from marquee.storage.scratch import materialize


def invoice_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find invoices whose total does not reconcile with their tickets, products and discount.

    ``status`` is ``no_lines``, ``incomplete`` if an amount is unknown, or otherwise ``mismatch``.
    """
    source = open_source(spark, source)
    invoices = source.read("invoice", "totaldiscount", "totalamount", invoice_id="id")
    ticket_total = to_money_total("ticket_total")
    product_total = to_money_total("product_total")
    difference = (
        col("totalamount")
        + to_money_total("totaldiscount")
        - ticket_total
        - product_total
    )
    status = (
        when(isnull("unvalued_lines"), "no_lines")
        .when(isnull("totalamount") | (col("unvalued_lines") > 0), "incomplete")
        .when(difference != 0, "mismatch")
    )
    return (
        invoices.join(valued_lines(source), "invoice_id", "left")
        .select(
            "invoice_id",
            status.alias("status"),
            ticket_total.alias("ticket_total"),
            product_total.alias("product_total"),
            difference.cast(MONEY_TOTAL).alias("difference"),
        )
        .where(all_not_null("status"))
    )


def duplicate_invoices(
    spark: SparkSession, source: SourceLike, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicates: invoices created soon after one with the same customer and amount.

    ``has_lines`` indicates whether the later invoice has any ticket or product lines.
    """
    source = open_source(spark, source)
    dedup_keys = ["customer_id", "totalamount"]
    invoices = source.read("invoice", *dedup_keys, "createdate", invoice_id="id")
    invoices = invoices.where(all_not_null(*dedup_keys, "createdate"))

    def find_duplicates(groups: Groups, df: DataFrame) -> DataFrame:
        return (
            groups.with_previous(df, "previous", ["createdate", "invoice_id"])
            .select(
                "invoice_id",
                col("previous.invoice_id").alias("previous_id"),
                *dedup_keys,
                elapsed("previous.createdate", "createdate").alias("gap_micros"),
            )
            .where(col("gap_micros") <= within_seconds * SECOND // MICROSECOND)
        )

    # Materialize so Spark knows the candidates' size; a small set joins without shuffling lines.
    candidates = materialize(
        apply_per_group(invoices, dedup_keys, find_duplicates), "suspects"
    )
    lines = lookup_join(
        get_line_invoice_ids(source),
        candidates.select("invoice_id"),
        "invoice_id",
        "semi",
    )
    ids_with_lines = lines.distinct().withColumn("has_lines", lit(True))
    return candidates.join(ids_with_lines, "invoice_id", "left").fillna(
        False, ["has_lines"]
    )


def invoice_id_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find gaps in the invoice id sequence and summarize the orphaned lines in each.

    A gap without lines is a harmless sequence skip; a gap with lines indicates lost invoices.
    """
    source = open_source(spark, source)
    # Each invoice also emits a marker row for both adjacent ids, so only ids on a gap boundary
    # or inside a gap need to be sorted.
    id_markers = source.read("invoice", "id").selectExpr(
        "stack(3, id, id, false, false,"
        " try_add(id, 1), NULL, true, false,"
        " try_subtract(id, 1), NULL, false, true) AS (invoice_id, used_id, used_below, used_above)"
    )
    ids = add_up_parts(
        union_all([id_markers, source_line_parts(source)]), id_markers.columns[1:]
    )
    is_interior = all_not_null("used_id") & col("used_below") & col("used_above")
    # In id order, a gap's lines and the invoice after the gap share the same preceding invoice.
    ids = WHOLE_TABLE.with_before(
        ids.where(all_not_null("invoice_id") & ~is_interior),
        "last_used",
        MAX,
        "used_id",
        ["invoice_id"],
    )
    is_unused = isnull("used_id")
    gap_start = col("last_used") + 1
    return (
        ids.where(all_not_null("last_used") & (is_unused | ~col("used_below")))
        .groupBy(gap_start.alias("gap_start"))
        .agg(
            (F.max("used_id") - 1).alias("gap_end"),
            F.max(col("used_id") - gap_start).alias("missing_count"),
            count_sum(when(is_unused, col("ticket_count"))).alias("ticket_count"),
            count_sum(when(is_unused, col("usage_count"))).alias("usage_count"),
            money_sum(when(is_unused, col("ticket_total"))).alias("ticket_value"),
        )
        .where(all_not_null("gap_end"))
    )


def invoice_lateness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure invoice arrival delays per sale date, to size the daily load's lookback window.

    An invoice is late if it was posted on a later date. Delays are exact, in whole seconds.
    """
    invoices = open_source(spark, source).read(
        "invoice", "createdate", "posted_at", "totalamount"
    )
    is_late = day_of("posted_at") > day_of("createdate")
    delays = (
        invoices.where(all_not_null("createdate", "posted_at"))
        .groupBy(
            day_of("createdate").alias("sale_date"),
            elapsed("createdate", "posted_at", SECOND).alias("delay"),
        )
        .agg(
            count("*").alias("count"),
            count_if(is_late).alias("late_count"),
            money_sum(when(is_late, col("totalamount"))).alias("late_amount"),
        )
    )
    positions = {
        "median_delay": quantile_position(1, 2),
        "p99_delay": quantile_position(99, 100),
        "max_delay": quantile_position(1, 1),
    }
    daily_stats = values_at_positions(
        delays, ["sale_date"], "delay", positions, sums=["late_count", "late_amount"]
    )
    return daily_stats.withColumnRenamed(GROUP_SIZE, "invoice_count")


def compare_invoice_extracts(
    spark: SparkSession, source: SourceLike, newer: SourceLike
) -> DataFrame:
    """Return the invoices inserted, deleted or updated between two full extracts.

    ``amount_delta`` sums to the difference between the two extracts' totals.
    """
    old_invoices, new_invoices = (
        open_source(spark, extract).read(
            "invoice", *INVOICE_VALUE_COLUMNS, invoice_id="id"
        )
        for extract in (source, newer)
    )
    delta = to_money_total("new.totalamount") - to_money_total("old.totalamount")
    return keyed_difference(old_invoices, new_invoices, "invoice_id").select(
        "invoice_id", "status", "changed_columns", delta.alias("amount_delta")
    )
