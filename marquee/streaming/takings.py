"""Streaming invoice aggregations: hourly revenue, daily close and CDC-corrected daily totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_date,
    date_add,
    date_sub,
    datediff,
    lit,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import MONEY, MONEY_TOTAL, count_sum, money_sum
from marquee.functions.wallclock import HOUR, day_of, hour_start
from marquee.operators.frames import union_all
from marquee.operators.joins import lookup_join, restrict_to_changed_keys
from marquee.operators.ranking import latest_per_key
from marquee.sources.schemas import (
    DELETE_OP,
    ID,
    INVOICE_VALUE_COLUMNS,
    SOURCE_COLUMNS,
    TIME,
)
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import invoice_aggregates
from marquee.star.sales import get_id_bounds
from marquee.storage.scratch import materialize
from marquee.storage.table import BatchId
from marquee.storage.warehouse import IDS_PER_RANGE, TableSpec
from marquee.streaming.job import StreamJob, invoice_arrival_order

HOURLY_REVENUE = TableSpec(
    "HourlyRevenue",
    {
        "hour_start": TIME,
        "channel": "string",
        "invoice_count": "bigint",
        "discount": MONEY_TOTAL,
        "final_amount": MONEY_TOTAL,
        "late_count": "bigint",
    },
    key="hour_start",
)

DAY_COLUMNS = {
    "sale_date": "date",
    "closed_count": "bigint",
    "closed_amount": MONEY_TOTAL,
}
CLOSED_DAYS = TableSpec("ClosedDays", DAY_COLUMNS, key="sale_date")
# Holds the open days, plus one row with a null date that stores the watermark (first open date).
OPEN_DAYS = TableSpec("OpenDays", DAY_COLUMNS | {"open_from": "date"}, key="sale_date")
QUARANTINED_INVOICES = TableSpec(
    "SetAsideInvoices",
    {"id": ID, "createdate": TIME, "posted_at": TIME, "totalamount": MONEY},
    key="id",
)

CHANGE_COLUMNS = ("change_id", "invoice_id", "op", *INVOICE_VALUE_COLUMNS)
LATEST_CHANGES = TableSpec(
    "LatestInvoiceChanges",
    {name: SOURCE_COLUMNS["invoice_changes"][name] for name in CHANGE_COLUMNS},
    key="invoice_id",
)
DAILY_TOTALS = TableSpec(
    "DailyTotals",
    {
        "sale_date": "date",
        "invoice_count": "bigint",
        "changed_count": "bigint",
        "discount": MONEY_TOTAL,
        "final_amount": MONEY_TOTAL,
    },
    key="sale_date",
)


class HourlyRevenueStream(StreamJob):
    """Aggregates revenue per hour and channel; an invoice updates its hour however late it arrives.

    The state is only one row per hour and channel, so it is never evicted from Spark's state store.
    """

    inputs = {"invoice": (*INVOICE_VALUE_COLUMNS, "channel", "posted_at")}
    output_mode = "update"

    def prepare(self, invoice: DataFrame) -> DataFrame:
        is_late = col("posted_at") - col("createdate") > HOUR
        return (
            invoice.where(all_not_null("createdate"))
            .groupBy(hour_start("createdate").alias("hour_start"), "channel")
            .agg(*invoice_aggregates(), count_if(is_late).alias("late_count"))
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        def upsert_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
            # An hour's count increases monotonically, so it serves as the row version.
            versions = stored.unionByName(updates)
            return latest_per_key(versions, ["hour_start", "channel"], "invoice_count")

        hourly_table = self.store.table(HOURLY_REVENUE)
        if hourly_table.head.includes(batch):
            # Consume the batch even if already committed, or Spark will not update its state store.
            batch_df.count()
        hourly_table.merge(batch_df, upsert_latest, batch)

    def result(self) -> DataFrame:
        return self.store.read(HOURLY_REVENUE)


class DailyCloseStream(StreamJob):
    """Permanently closes a sales day once an on-time invoice posted two days later arrives.

    An invoice is on time if it was posted on its sale date or the next day. All others are
    quarantined, as are out-of-order invoices whose day is already closed. A mistyped year cannot
    advance the watermark: such an invoice is either not on time or future-dated.
    """

    inputs = {"invoice": tuple(QUARANTINED_INVOICES.columns)}

    def prepare(self, invoice: DataFrame) -> DataFrame:
        # In a stream, current_date() comes from the batch timestamp, so it is stable on retry.
        is_past = day_of("posted_at") <= date_add(current_date(), 1)
        dated_invoices = invoice.where(all_not_null("createdate"))
        return dated_invoices.withColumns(
            {"sale_date": day_of("createdate"), "is_past": is_past}
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        # Commit the open days last, so a retried batch starts from the same state.
        open_days_table = self.store.table(OPEN_DAYS)
        sale_date = col("sale_date")
        stored = open_days_table.read()
        previous_watermark = stored.agg(F.max("open_from")).scalar()
        is_posted_on_time = datediff(day_of("posted_at"), sale_date).between(0, 1)
        is_open = coalesce(sale_date >= previous_watermark, lit(True))
        batch_df = batch_df.withColumn(
            "on_time", coalesce(is_posted_on_time & is_open, lit(False))
        )
        advances_watermark = col("on_time") & col("is_past")
        increments = batch_df.select(
            when(col("on_time"), sale_date).alias("sale_date"),
            lit(1).alias("closed_count"),
            col("totalamount").alias("closed_amount"),
            when(advances_watermark, date_sub(day_of("posted_at"), 1)).alias(
                "open_from"
            ),
        )
        daily_totals = _sum_daily_close_totals(
            [stored, increments], F.max("open_from").alias("open_from")
        )
        daily_totals = materialize(daily_totals, "open-days")
        watermark = daily_totals.agg(F.max("open_from").alias("open_from"))

        self.store.table(QUARANTINED_INVOICES).append(
            batch_df.where(~col("on_time")), batch
        )
        self.store.table(CLOSED_DAYS).append(
            daily_totals.where(sale_date < watermark.scalar()), batch
        )
        open_days = daily_totals.where(
            sale_date >= coalesce(watermark.scalar(), sale_date)
        )
        open_days = open_days.drop("open_from")
        open_days_table.replace(union_all([open_days, watermark]), batch=batch)

    def result(self) -> DataFrame:
        """Return the totals for every day with invoices, whether closed or still open."""
        quarantined = self.store.read(QUARANTINED_INVOICES).withColumn(
            "sale_date", day_of("createdate")
        )
        daily_totals = _sum_daily_close_totals(
            [self.store.read(CLOSED_DAYS), self.store.read(OPEN_DAYS), quarantined],
            count("createdate").alias("aside_count"),
            money_sum("totalamount").alias("aside_amount"),
        )
        return daily_totals.where(all_not_null("sale_date"))


class CorrectedTotalsStream(StreamJob):
    """Incrementally updates the daily totals of the invoices in ``source`` from their change log.

    The invoices are never rewritten. The job stores the latest change per invoice. When a newer
    one arrives, it retracts the old values from their day and adds the new values to theirs.
    """

    inputs = {"invoice_changes": CHANGE_COLUMNS}

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        output: str | None = None,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, output)
        self.latest = LATEST_CHANGES.in_id_ranges(ids_per_range)
        self.invoices = open_source(spark, source).read(
            "invoice", *INVOICE_VALUE_COLUMNS, invoice_id="id"
        )

    def prepare(self, invoice_changes: DataFrame) -> DataFrame:
        initial_totals = _sum_daily_totals(
            _to_signed_deltas(self.invoices, 1, changed=False)
        )
        self.store.table(DAILY_TOTALS).append(initial_totals, BatchId("opening totals"))
        return invoice_changes

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        changes_table = self.store.table(self.latest)
        join_keys = ["invoice_id"]
        new_changes = materialize(
            latest_per_key(batch_df, join_keys, "change_id"), "changes"
        )
        before_images = lookup_join(
            changes_table.read(changes_table.partitions_of(new_changes)),
            new_changes,
            join_keys,
            "semi",
        )
        after_images = _merge_latest_changes(before_images, new_changes)
        invoices_in_range = self.invoices.where(
            col("invoice_id").between(*get_id_bounds(new_changes, "invoice_id"))
        )
        original_invoices = lookup_join(
            invoices_in_range,
            new_changes.join(before_images, join_keys, "anti"),
            join_keys,
            "semi",
        )

        is_not_deleted = col("op") != DELETE_OP
        corrections = union_all(
            [
                _to_signed_deltas(original_invoices, -1, changed=False),
                _to_signed_deltas(
                    before_images.where(is_not_deleted), -1, changed=True
                ),
                _to_signed_deltas(after_images.where(is_not_deleted), 1, changed=True),
            ]
        )
        # Commit the totals first, because they are computed from the previously stored changes.
        self.store.table(DAILY_TOTALS).merge(
            corrections,
            lambda stored, deltas: _sum_daily_totals(stored.unionByName(deltas)),
            batch,
        )
        changes_table.merge(
            new_changes,
            restrict_to_changed_keys("invoice_id", _merge_latest_changes),
            batch,
        )

    def result(self) -> DataFrame:
        return self.store.read(DAILY_TOTALS)


def stream_hourly_revenue(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Replay all invoices in posting order and return the revenue per hour and channel.

    ``late_count`` counts the invoices posted more than an hour after the sale.
    """
    job = HourlyRevenueStream(spark, output)
    return job.replay(open_source(spark, source), {"invoice": invoice_arrival_order()})


def stream_daily_close(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Replay all invoices in posting order and return each day's closed and quarantined totals."""
    job = DailyCloseStream(spark, output)
    return job.replay(open_source(spark, source), {"invoice": invoice_arrival_order()})


def stream_corrected_daily_totals(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Replay the change log in ``change_id`` order and return the corrected daily totals."""
    source = open_source(spark, source)
    job = CorrectedTotalsStream(spark, source, output, ids_per_range)
    return job.replay(source, {"invoice_changes": col("change_id")})


def _sum_daily_close_totals(
    dfs: list[DataFrame], *extra_aggregates: Column
) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy("sale_date")
        .agg(
            count_sum("closed_count").alias("closed_count"),
            money_sum("closed_amount").alias("closed_amount"),
            *extra_aggregates,
        )
    )


def _merge_latest_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return latest_per_key(stored.unionByName(arrived), ["invoice_id"], "change_id")


def _to_signed_deltas(invoices: DataFrame, sign: int, changed: bool) -> DataFrame:
    """Convert invoices to deltas for the daily totals; a negative sign produces retractions."""
    return invoices.select(
        day_of("createdate").alias("sale_date"),
        lit(sign).alias("invoice_count"),
        lit(sign if changed else 0).alias("changed_count"),
        (col("totaldiscount") * sign).alias("discount"),
        (col("totalamount") * sign).alias("final_amount"),
    )


def _sum_daily_totals(deltas: DataFrame) -> DataFrame:
    daily_totals = deltas.groupBy("sale_date").agg(
        *[count_sum(name).alias(name) for name in ("invoice_count", "changed_count")],
        *[money_sum(name).alias(name) for name in ("discount", "final_amount")],
    )
    return daily_totals.where(col("invoice_count") > 0)
