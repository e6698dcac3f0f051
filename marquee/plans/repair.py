"""Repair a fact table corrupted by duplicate or stale loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from marquee.functions.nulls import all_not_null
from marquee.operators.compare import bag_difference, checksum, unequal_groups
from marquee.operators.idsets import IdSet
from marquee.operators.skew import find_hot_keys
from marquee.sources.tables import SourceLike
from marquee.star.facts import validate_price_table, fact_sales_revenue
from marquee.star.model import FACT
from marquee.storage.scratch import COMPACT_CODEC, materialize
from marquee.storage.warehouse import FileWarehouse

INVOICE_ID_COLUMN = "InvoiceID_OLTP"
LINE_KEY = ["ItemID_OLTP", "ProductSK"]
COUNT_COLUMNS = ["expected_rows", "stored_rows"]


def repair_fact(
    spark: SparkSession, source: SourceLike, warehouse: str, price_from: str = "ticket"
) -> DataFrame:
    """Reconcile the fact table with the source and return the mismatches per ticket and product.

    Deduplication would be incorrect: a product bought twice legitimately yields identical rows.
    Instead, checksums identify the months that differ, only those are compared as multisets, and
    invoices with extra or missing lines are rewritten from the source. The result is then verified.
    """
    warehouse = FileWarehouse(spark, warehouse)
    validate_price_table(price_from, warehouse)
    table = warehouse.table(FACT)
    month_expr = table.partition_name()
    expected = materialize(
        fact_sales_revenue(spark, source, price_from), "expected-fact", COMPACT_CODEC
    )
    affected_months = unequal_groups(expected, table.read(), month_expr)
    expected = expected.where(month_expr.isin(affected_months))
    stored = table.read(affected_months)
    mismatches = materialize(
        _find_mismatched_lines(expected, stored), "findings", COMPACT_CODEC
    )

    if affected_months:
        affected_invoices = IdSet(mismatches, INVOICE_ID_COLUMN)
        valid_df = affected_invoices.outside(
            stored.where(all_not_null(INVOICE_ID_COLUMN)), INVOICE_ID_COLUMN, FACT.key
        )
        table.replace(
            valid_df.unionByName(
                affected_invoices.among(expected, INVOICE_ID_COLUMN, FACT.key)
            ),
            affected_months,
        )
        if unequal_groups(expected, table.read(affected_months), month_expr):
            raise RuntimeError(
                f"{table.path} still differs from the source after its repair"
            )

    return mismatches.groupBy(LINE_KEY).agg(
        max_by(INVOICE_ID_COLUMN, "expected_rows").alias(INVOICE_ID_COLUMN),
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
    )


def _find_mismatched_lines(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ids and counts for rows whose counts differ. Other columns are shuffled as a checksum."""
    id_cols = [INVOICE_ID_COLUMN, *LINE_KEY]
    value_checksum = checksum(
        [name for name in FACT.columns if name not in id_cols]
    ).alias("values")
    expected = expected.select(value_checksum, *id_cols)
    stored = stored.select(value_checksum, *id_cols)
    partition_keys = (
        []
        if find_hot_keys(expected.union(stored), [INVOICE_ID_COLUMN])
        else [INVOICE_ID_COLUMN]
    )
    return bag_difference(expected, stored, partition_keys).drop("values")
