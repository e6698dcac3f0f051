"""Build star schema tables and reject rows that violate warehouse constraints."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from marquee.functions.text import utf16_length
from marquee.sources.tables import Source
from marquee.star import dimensions, facts
from marquee.star.model import (
    DIM_CINEMA,
    DIM_DATE,
    DIM_MOVIE,
    DIM_PRODUCT,
    FACT,
    MEMBER_DIMENSIONS,
    UNDATED_INVOICES,
)
from marquee.storage.warehouse import TableSpec

Builder = Callable[[TableSpec], DataFrame]


def make_star_builder(source: Source, price_from: str = "ticket") -> Builder:
    """Return a function that builds any star table, or the undated invoices, from the source."""
    builders = {
        DIM_DATE: dimensions.dim_date,
        DIM_MOVIE: dimensions.dim_movie,
        DIM_CINEMA: dimensions.dim_cinema,
        DIM_PRODUCT: dimensions.dim_product,
        FACT: partial(facts.fact_sales_revenue, price_from=price_from),
        UNDATED_INVOICES: dimensions.undated_invoices,
    }
    return lambda table: builders[table](source.spark, source)


def build_and_validate(table: TableSpec, build: Builder) -> tuple[DataFrame, DataFrame]:
    """Build the table and return its valid rows and rejected rows."""
    if table in MEMBER_DIMENSIONS:
        return _split_by_length_limits(table, build(table))
    return build(table), build(UNDATED_INVOICES)


def _split_by_length_limits(
    table: TableSpec, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected; ``reason`` lists the columns over their length limit.

    Text is never truncated. Trailing spaces count towards the length, and nulls always pass.
    """
    violations = [
        when(utf16_length(name) > limit, f"{name} is longer than {limit}")
        for name, limit in table.text_limits().items()
    ]
    checked = df.withColumn("reason", concat_ws("; ", *violations))
    is_valid = col("reason") == ""
    return checked.where(is_valid).drop("reason"), checked.where(~is_valid)
