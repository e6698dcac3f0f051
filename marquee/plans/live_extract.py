"""Extract a consistent snapshot from a source with concurrent writes.

Spark reads each table at a different time and over many connections, so no transaction covers the
extract. The read order provides consistency instead, without blocking point-of-sale (POS) writes:

1. Invoices are extracted first and define the snapshot cutoff.
2. Tickets and product lines come next, so every invoice in the snapshot has all its lines.
3. Lines whose invoice is not in the snapshot are quarantined in a separate table.
4. Showtimes, then rooms, then the other tables come last, each after all tables that reference it.

This assumes that the POS commits an invoice with or after its lines, and that showtimes, rooms,
movies, cinemas and products are not deleted once a sale references them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from marquee.functions.nulls import all_not_null
from marquee.operators.frames import labels, union_all
from marquee.operators.joins import lookup_join
from marquee.session import run_concurrently
from marquee.sources.schemas import LINE_TABLES, READ_STAGES, STAR_INPUTS
from marquee.sources.tables import SourceLike, open_source
from marquee.storage.scratch import materialize, new_scratch_path
from marquee.storage.snapshot import Snapshot

KEPT = "kept"
DEFERRED = "deferred"
ORPHANED = "orphaned"


def consistent_snapshot(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Extract the eight tables so that no line references an invoice missing from the snapshot.

    Quarantined lines go to ``held_ticket`` and ``held_productusage`` with a ``fate``: deferred if
    their invoice arrived after the cutoff, so the next snapshot includes them, otherwise orphaned.
    Returns each table's ``row_count``, ``deferred_rows`` and ``orphaned_rows``.
    """
    source = open_source(spark, source)
    snapshot = Snapshot(spark, output or new_scratch_path(spark, "live-extract"))

    def read_latest(table: str) -> DataFrame:
        source.refresh(table)
        return source.read_whole(table)

    landed = snapshot.land({"invoice": read_latest("invoice")})
    # Materialize anything used twice, since a second read of the source could return different rows.
    line_dfs = run_concurrently(
        spark, lambda table: materialize(read_latest(table), table), LINE_TABLES
    )
    missing_invoices = _classify_missing_invoices(
        line_dfs, landed["invoice"], read_latest("invoice")
    )
    line_outputs = {}
    for table, df in zip(LINE_TABLES, line_dfs, strict=True):
        line_outputs[table] = lookup_join(
            df, missing_invoices, "invoice_id", "anti"
        ).select(df.columns)
        line_outputs[f"held_{table}"] = lookup_join(
            df, missing_invoices, "invoice_id"
        ).select(*df.columns, "fate")
    landed |= snapshot.land(line_outputs)
    for stage in READ_STAGES:
        landed |= snapshot.land(
            {table: read_latest(table) for table in stage if table not in landed}
        )
    snapshot.complete()
    return _count_outcomes(spark, landed)


def _classify_missing_invoices(
    line_dfs: list[DataFrame], snapshot_invoices: DataFrame, latest_invoices: DataFrame
) -> DataFrame:
    """Return each referenced ``invoice_id`` missing from the snapshot, with its lines' ``fate``."""
    referenced_ids = union_all(df.select("invoice_id") for df in line_dfs).where(
        all_not_null("invoice_id")
    )
    latest_ids = latest_invoices.select(
        col("id").alias("invoice_id"), lit(DEFERRED).alias("fate")
    )
    missing_invoices = (
        referenced_ids.distinct()
        .join(
            snapshot_invoices.select(col("id").alias("invoice_id")),
            "invoice_id",
            "anti",
        )
        .join(latest_ids, "invoice_id", "left")
        .fillna(ORPHANED, ["fate"])
    )
    return materialize(missing_invoices, "stray-invoices")


def _count_outcomes(spark: SparkSession, landed: dict[str, DataFrame]) -> DataFrame:
    outcome_dfs = [
        df.select(
            lit(name.removeprefix("held_")).alias("table_name"),
            (lit(KEPT) if name in STAR_INPUTS else col("fate")).alias("fate"),
        )
        for name, df in landed.items()
    ]
    outcome_by_metric = {
        "row_count": KEPT,
        "deferred_rows": DEFERRED,
        "orphaned_rows": ORPHANED,
    }
    return (
        union_all([*outcome_dfs, labels(spark, "table_name", STAR_INPUTS)])
        .groupBy("table_name")
        .agg(
            *[
                count_if(col("fate") == outcome).alias(name)
                for name, outcome in outcome_by_metric.items()
            ]
        )
    )
