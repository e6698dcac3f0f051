"""Strict loads with no quarantine: a single invalid row fails the load of its entire table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marquee.functions.nulls import all_not_null
from marquee.operators.frames import union_all
from marquee.plans.load import new_run_id, run_extract
from marquee.session import run_concurrently
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.build import build_and_validate, make_star_builder
from marquee.star.facts import validate_price_table
from marquee.star.model import DIM_DATE, DIMENSIONS, FACT, STAR_TABLES
from marquee.storage.scratch import new_scratch_path
from marquee.storage.warehouse import (
    FileWarehouse,
    TableSpec,
    Warehouse,
    WarehouseLike,
    open_warehouse,
)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"


class BadRowsError(ValueError):
    """Raised when a strict load finds rows that the warehouse cannot store."""


def star_load_or_fail(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    run_id: str | None = None,
    price_from: str = "ticket",
) -> DataFrame:
    """Run a strict load, raising if an invoice has no date or a string exceeds its length limit.

    Tables that were loaded are not rolled back; see :func:`load_strictly`.
    """
    warehouse = open_warehouse(spark, warehouse)
    run_id = run_id or new_run_id()
    extract = run_extract(
        open_source(spark, source), warehouse.extract_folder(run_id), price_from
    )
    load_summary = load_strictly(extract, warehouse, run_id, price_from)
    if failed := load_summary.where(col("status") == FAILED).collect():
        raise BadRowsError(
            ", ".join(f"{row.table_name}: {row.bad_rows} bad rows" for row in failed)
        )
    return load_summary


def star_load_strict(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Return strict load results for the source with and without its undated invoices.

    Both attempts share one extract, and each writes to a separate warehouse under ``output``.
    """
    output = output or new_scratch_path(spark, "strict")
    extract = run_extract(open_source(spark, source), f"{output}/extract")
    dated_extract = extract.replacing(
        invoice=extract.read_whole("invoice").where(all_not_null("createdate"))
    )
    return union_all(
        load_strictly(
            attempt_extract, FileWarehouse(spark, f"{output}/attempt-{attempt}")
        ).select(lit(attempt).alias("attempt"), "*")
        for attempt, attempt_extract in enumerate([extract, dated_extract], start=1)
    )


def load_strictly(
    extract: Source,
    warehouse: Warehouse,
    run_id: str | None = None,
    price_from: str = "ticket",
) -> DataFrame:
    """Load the valid tables and return each table's status, bad row count and stored row count.

    A null ``createdate`` fails DimDate and skips all other tables. A string over its length limit
    fails its dimension and skips the fact table, but the other dimensions still load. No rows are
    written to a failed table.
    """
    validate_price_table(price_from, warehouse)
    spark, run_id, build_table = (
        extract.spark,
        run_id or new_run_id(),
        make_star_builder(extract, price_from),
    )
    counts = run_concurrently(
        spark,
        lambda table: build_and_validate(table, build_table)[1].count(),
        DIMENSIONS,
    )
    bad_row_counts = dict(zip(DIMENSIONS, counts, strict=True))
    statuses = _resolve_load_statuses(bad_row_counts)

    def load_if_eligible(table: TableSpec) -> None:
        if statuses[table] == LOADED:
            warehouse.append(table, build_table(table), run_id)

    run_concurrently(spark, load_if_eligible, DIMENSIONS)
    load_if_eligible(FACT)
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(statuses[table]).alias("status"),
            lit(bad_row_counts[table] if statuses[table] == FAILED else 0)
            .cast("long")
            .alias("bad_rows"),
            F.count("*").alias("stored_rows"),
        )
        for table in STAR_TABLES
    )


def _resolve_load_statuses(
    bad_row_counts: Mapping[TableSpec, int],
) -> dict[TableSpec, str]:
    if bad_row_counts[DIM_DATE]:
        return dict.fromkeys(STAR_TABLES, SKIPPED) | {DIM_DATE: FAILED}
    statuses = {
        table: FAILED if count else LOADED for table, count in bad_row_counts.items()
    }
    return statuses | {FACT: SKIPPED if FAILED in statuses.values() else LOADED}
