"""Separate transform and load steps, for schedulers that run one task per table."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.profile import profile_columns
from marquee.plans.load import load_table, new_run_id, star_builder
from marquee.sources.tables import SourceLike, open_source
from marquee.star.facts import validate_price_table
from marquee.star.model import FACT, STAR_TABLES, UNDATED_INVOICES
from marquee.storage.scratch import new_scratch_path
from marquee.storage.snapshot import Snapshot
from marquee.storage.warehouse import FileWarehouse, WarehouseLike, open_warehouse


def star_transform(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    price_from: str = "ticket",
) -> DataFrame:
    """Stage the five star tables without casting to warehouse types, and profile their columns."""
    build_table = star_builder(open_source(spark, source), price_from)
    staging = Snapshot(spark, output or new_scratch_path(spark, "stage"))
    validate_price_table(price_from, FileWarehouse(spark, staging.path))
    staged_tables = staging.write(
        {table.name: build_table(table) for table in (*STAR_TABLES, UNDATED_INVOICES)}
    )
    del staged_tables[UNDATED_INVOICES.name]
    return profile_columns(staged_tables).drop("max_length")


def load_staged(
    spark: SparkSession,
    source: str,
    table: str,
    warehouse: WarehouseLike = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append a table staged by :func:`star_transform` and return the resulting warehouse table."""
    table_specs = {spec.name: spec for spec in STAR_TABLES}
    if table not in table_specs:
        raise ValueError(
            f"table must be one of {', '.join(table_specs)}, not {table!r}"
        )
    warehouse = open_warehouse(spark, warehouse)
    staging = Snapshot(spark, source)
    if table_specs[table] is FACT and staging.is_complete():
        staged_price_from = FileWarehouse(spark, source).first_value(
            "price_from", "ticket"
        )
        validate_price_table(staged_price_from, warehouse)
    load_table(
        warehouse,
        table_specs[table],
        lambda spec: staging.read(spec.name),
        run_id or new_run_id(),
    )
    return warehouse.read(table_specs[table])
