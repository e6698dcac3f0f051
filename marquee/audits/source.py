"""Profiling and key integrity checks to run on the source before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import count_sum, zero_if_null
from marquee.functions.wallclock import to_datetime_number
from marquee.operators.frames import labels, union_all
from marquee.operators.profile import profile_columns
from marquee.sources.schemas import STAR_INPUTS
from marquee.sources.tables import SourceLike, open_source

# Each <table>_id column references <table>.id.
FOREIGN_KEYS = (
    "ticket.showtime_id",
    "ticket.invoice_id",
    "showtime.movie_id",
    "showtime.room_id",
    "room.cinema_id",
    "productusage.invoice_id",
    "productusage.product_id",
)


def source_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile each column of the eight tables: rows, nulls, exact cardinality, max text length."""
    source = open_source(spark, source)
    return profile_columns({table: source.read_whole(table) for table in STAR_INPUTS})


def foreign_key_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report nulls, orphaned rows, childless parents and maximum skew for each foreign key."""
    source = open_source(spark, source)
    key_dfs = [labels(spark, "slot", range(len(FOREIGN_KEYS)))]
    for fk_index, foreign_key in enumerate(FOREIGN_KEYS):
        child_table, column = foreign_key.split(".")
        parent_table = column.removesuffix("_id")
        key_dfs += [
            source.read(child_table, key=column).selectExpr(
                "key", f"{fk_index} AS slot", "1 AS child"
            ),
            source.read(parent_table, key="id").selectExpr(
                "key", f"{fk_index} AS slot", "1 AS parent"
            ),
        ]
    child_count = col("children")
    has_parent = col("parents") > 0
    is_orphan = isnotnull("key") & ~has_parent
    return (
        union_all(key_dfs)
        .groupBy("slot", "key")
        .agg(count("child").alias("children"), count("parent").alias("parents"))
        .groupBy("slot")
        .agg(
            get(lit(list(FOREIGN_KEYS)), "slot").alias("link"),
            F.sum(child_count).alias("child_rows"),
            count_sum(when(isnull("key"), child_count)).alias("null_rows"),
            count_sum(when(is_orphan, child_count)).alias("dangling_rows"),
            count_if(is_orphan).alias("dangling_keys"),
            count_sum(when(child_count == 0, col("parents"))).alias(
                "childless_parents"
            ),
            zero_if_null(F.max(when(has_parent, child_count))).alias("max_children"),
        )
        .drop("slot")
    )


def date_key_audit(
    spark: SparkSession, source: SourceLike, preview: int = 5
) -> DataFrame:
    """Preview the earliest date keys, with overall key collision counts for invoice timestamps."""
    key_counts = (
        open_source(spark, source)
        .read("invoice", "createdate")
        .groupBy("createdate")
        .count()
        .groupBy(to_datetime_number("createdate").alias("DateSK"))
        .agg(count("createdate").alias("times"), F.sum("count").alias("invoices"))
    )
    totals = struct(
        F.sum("times").alias("timestamp_count"),
        count("DateSK").alias("key_count"),
        count_if(col("times") > 1).alias("shared_key_count"),
        count_sum(when(isnull("DateSK"), col("invoices"))).alias("undated_count"),
    )
    # The preview uses the same rows and columns as the totals, so Spark reuses the shuffles.
    return (
        key_counts.orderBy(asc_nulls_last("DateSK"), "times", "invoices")
        .limit(preview)
        .where(all_not_null("DateSK"))
        .withColumn("totals", key_counts.agg(totals).scalar())
        .select("DateSK", "totals.*")
    )
