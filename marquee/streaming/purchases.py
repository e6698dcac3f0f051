"""Streaming aggregation of purchases, showtime occupancy and visits from out-of-order rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import MONEY_TOTAL, to_money_total
from marquee.functions.wallclock import period_start
from marquee.operators.compare import unequal_groups
from marquee.operators.frames import union_all
from marquee.operators.joins import lookup_join, restrict_to_changed_keys
from marquee.operators.periods import merge_spans
from marquee.operators.ranking import latest_per_key
from marquee.sources.schemas import ID, TIME
from marquee.sources.tables import SourceLike, open_source
from marquee.star.purchases import add_up_parts, line_parts
from marquee.storage.scratch import materialize
from marquee.storage.table import BatchId
from marquee.storage.warehouse import IDS_PER_RANGE, TableSpec
from marquee.streaming.job import StreamJob

NEARLY_FULL_PERCENT = 80
SHOWTIMES_PER_RANGE = 4_096
VISIT_GAP = timedelta(hours=3)

PURCHASES = TableSpec(
    "Purchases",
    {
        "invoice_id": ID,
        "createdate": TIME,
        "ticket_count": "bigint",
        "ticket_total": MONEY_TOTAL,
        "usage_count": "bigint",
        "has_header": "boolean",
    },
    key="invoice_id",
)
SEATS = TableSpec(
    "SeatsTaken",
    {"showtime_id": ID, "seat": "string", "tickets": "bigint"},
    key="showtime_id",
)
SEAT_FLAGS = TableSpec(
    "ShowtimeFlags",
    {
        "showtime_id": ID,
        "seat_count": "int",
        "ticket_count": "bigint",
        "seats_taken": "bigint",
        "status": "string",
    },
    key="showtime_id",
)
VISIT_COLUMNS = {
    "customer_id": ID,
    "visit_start": TIME,
    "visit_end": TIME,
    "invoice_count": "bigint",
    "spend": MONEY_TOTAL,
}


class PurchaseStream(StreamJob):
    """Combines invoice headers, tickets and product lines, regardless of when each arrives.

    The three streams are unioned and aggregated per invoice, which avoids buffering unmatched rows
    in a stream-stream join.
    """

    inputs = {
        "invoice": ("id", "createdate"),
        "ticket": ("id", "invoice_id", "price"),
        "productusage": ("invoice_id",),
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, output)
        self.purchases = PURCHASES.in_id_ranges(ids_per_range)

    def prepare(
        self, invoice: DataFrame, ticket: DataFrame, productusage: DataFrame
    ) -> DataFrame:
        headers = invoice.selectExpr(
            "id AS invoice_id", "createdate", "true AS has_header"
        )
        return union_all([headers, line_parts(ticket, productusage)]).where(
            all_not_null("invoice_id")
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        def merge_purchases(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return add_up_parts(
                existing.unionByName(updates), ["createdate", "has_header"]
            )

        self.store.table(self.purchases).merge(
            batch_df, restrict_to_changed_keys("invoice_id", merge_purchases), batch_id
        )

    def result(self) -> DataFrame:
        has_tickets = col("ticket_count") > 0
        has_products = col("usage_count") > 0
        status = (
            when(isnull("has_header"), "no_header")
            .when(has_tickets & has_products, "both")
            .when(has_tickets, "tickets_only")
            .when(has_products, "products_only")
            .otherwise("no_lines")
        )
        return (
            self.store.read(self.purchases)
            .withColumn("status", status)
            .drop("has_header")
        )


class SeatStream(StreamJob):
    """Counts invoiced tickets per seat, and flags showtimes at least 80% full after a batch.

    Showtimes and rooms are read from ``source``.
    """

    inputs = {"ticket": ("id", "showtime_id", "invoice_id", "seat")}

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        output: str | None = None,
        ids_per_range: int = SHOWTIMES_PER_RANGE,
    ):
        super().__init__(spark, output)
        self.seats = SEATS.in_id_ranges(ids_per_range)
        self.flags = SEAT_FLAGS.in_id_ranges(ids_per_range)
        self.source = open_source(spark, source)

    def prepare(self, ticket: DataFrame) -> DataFrame:
        invoiced_tickets = ticket.where(all_not_null("showtime_id", "invoice_id"))
        return invoiced_tickets.selectExpr("showtime_id", "seat", "1 AS tickets")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        def sum_tickets(existing: DataFrame, updates: DataFrame) -> DataFrame:
            by_seat = existing.unionByName(updates).groupBy("showtime_id", "seat")
            return by_seat.agg(F.sum("tickets").alias("tickets"))

        def upsert_flags(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return latest_per_key(
                existing.unionByName(updates), ["showtime_id"], "ticket_count"
            )

        seats = self.store.table(self.seats)
        seats.merge(
            batch_df, restrict_to_changed_keys("showtime_id", sum_tickets), batch_id
        )
        showtime_ids = materialize(batch_df.select("showtime_id").distinct(), "shows")
        occupancy = (
            lookup_join(
                seats.read(seats.partitions_of(showtime_ids)),
                showtime_ids,
                "showtime_id",
                "semi",
            )
            .groupBy("showtime_id")
            .agg(
                F.sum("tickets").alias("ticket_count"),
                count("seat").alias("seats_taken"),
            )
        )
        flags = materialize(self._flags(occupancy), "flags")
        self.store.table(self.flags).merge(
            flags, restrict_to_changed_keys("showtime_id", upsert_flags), batch_id
        )

    def result(self) -> DataFrame:
        return self.store.read(self.flags)

    def _flags(self, occupancy: DataFrame) -> DataFrame:
        self.source.refresh("showtime", "room")
        ticket_count = col("ticket_count")
        seat_count = col("seat_count").cast("bigint")
        rooms = self.source.read("room", "seat_count", room_id="id").where(
            seat_count > 0
        )
        showtimes = self.source.read("showtime", "room_id", showtime_id="id")
        capacity = lookup_join(showtimes, rooms, "room_id")
        status = (
            when(ticket_count > seat_count, "oversold")
            .when(ticket_count == seat_count, "sold_out")
            .when(ticket_count * 100 >= seat_count * NEARLY_FULL_PERCENT, "nearly_full")
        )
        flags = occupancy.join(capacity, "showtime_id").withColumn("status", status)
        return flags.where(all_not_null("status")).select(*SEAT_FLAGS.columns)


class VisitStream(StreamJob):
    """Sessionizes each customer's invoices into visits with at most three hours between purchases.

    A late invoice can merge two existing visits. Visits are partitioned by the ``period`` (day,
    week or month) in which they end; a batch rewrites only the partitions where a visit changes.
    """

    inputs = {"invoice": ("id", "customer_id", "createdate", "totalamount")}

    def __init__(
        self, spark: SparkSession, output: str | None = None, period: str = "month"
    ):
        super().__init__(spark, output)
        self.visits = TableSpec(
            f"VisitsBy{period.title()}",
            VISIT_COLUMNS,
            key="customer_id",
            partitioning=lambda: {"ended_in": period_start("visit_end", period)},
        )

    def prepare(self, invoice: DataFrame) -> DataFrame:
        return invoice.where(all_not_null("customer_id", "createdate")).select(
            "customer_id",
            col("createdate").alias("visit_start"),
            col("createdate").alias("visit_end"),
            lit(1).alias("invoice_count"),
            to_money_total("totalamount").alias("spend"),
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        visits = self.store.table(self.visits)
        merge_windows = batch_df.groupBy("customer_id").agg(
            (F.min("visit_start") - lit(VISIT_GAP)).alias("since"),
            (F.max("visit_end") + lit(VISIT_GAP)).alias("until"),
        )
        merge_windows = materialize(merge_windows, "visit-reach")
        overlaps_window = (col("visit_end") >= col("since")) & (
            col("visit_start") <= col("until")
        )

        def read_visits(partitions: set[str], overlapping: bool) -> DataFrame:
            existing = visits.read(partitions)
            joined = lookup_join(
                existing, merge_windows, "customer_id", "left", spread_by="visit_end"
            )
            return joined.where(overlaps_window.eqNullSafe(True) == overlapping).select(
                *VISIT_COLUMNS
            )

        start_partitions = visits.partitions_of(
            merge_windows.withColumnRenamed("since", "visit_end")
        )
        candidate_partitions = {
            name
            for name in visits.partitions()
            if start_partitions and name >= min(start_partitions)
        }
        overlapping_visits = materialize(
            read_visits(candidate_partitions, overlapping=True), "nearby-visits"
        )
        spans = overlapping_visits.unionByName(batch_df)
        sum_columns = ["invoice_count", "spend"]
        merged = merge_spans(
            spans, "customer_id", "visit_start", "visit_end", VISIT_GAP, sum_columns
        )
        merged = materialize(merged, "visits")
        partition_name = visits.partition_name()
        changed_partitions = unequal_groups(merged, overlapping_visits, partition_name)
        rewritten = read_visits(changed_partitions, overlapping=False).unionByName(
            merged.where(partition_name.isin(changed_partitions))
        )
        visits.replace(rewritten, changed_partitions, batch_id)

    def result(self) -> DataFrame:
        return self.store.read(self.visits)


def stream_invoice_assembly(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Stream invoices, tickets and product lines, and return each purchase's completeness."""
    arrival_order = {
        "invoice": col("id"),
        "ticket": col("id"),
        "productusage": col("invoice_id"),
    }
    return PurchaseStream(spark, output, ids_per_range).replay(
        open_source(spark, source), arrival_order
    )


def stream_showtime_seats(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    ids_per_range: int = SHOWTIMES_PER_RANGE,
) -> DataFrame:
    """Stream all tickets, and return the showtimes that are nearly full, sold out or oversold."""
    job = SeatStream(spark, source, output, ids_per_range)
    return job.replay(job.source, {"ticket": col("id")})


def stream_customer_visits(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Stream all invoices, and return each known customer's visits, including open ones."""
    return VisitStream(spark, output).replay(
        open_source(spark, source), {"invoice": col("id")}
    )
