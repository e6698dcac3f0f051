"""Exact medians, percentiles and k-th values of groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from marquee.functions.numbers import floor_div
from marquee.storage.scratch import materialize

GROUP_SIZE = "group_size"


def quantile_position(numerator: int, denominator: int) -> Column:
    """Return the nearest-rank position of a quantile in its group; (1, 2) is the lower median."""
    return floor_div(col(GROUP_SIZE) * numerator + (denominator - 1), denominator)


def values_at_positions(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
    block_width: int = 1 << 16,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the integer values at the given positions of each group, sorted ascending.

    ``histogram`` has one row per group and non-null value, with its frequency in ``count``.
    Positions are 1-based and may depend on the keys and on ``group_size``; a position past the end
    yields null. The result has the keys, ``group_size``, a column per position and the group
    totals of the columns in ``sums``.

    Values are first counted in blocks of ``block_width``, and only blocks containing a requested
    position are sorted. For each group, a task handles at most one block or the per-block counts.
    """
    df = materialize(histogram, "histogram").select(
        struct(*keys).alias("_group"),
        floor_div(value_col, block_width).alias("_block"),
        value_col,
        "count",
        *sums,
    )
    group_window = Window.partitionBy("_group")
    position_filters = [
        position.between(col("_before") + 1, col("_before") + col("_held"))
        for position in positions.values()
    ]
    blocks = (
        df.groupBy("_group", "_block")
        .agg(F.sum("count").alias("_held"), *[F.sum(name).alias(name) for name in sums])
        .withColumns(
            {
                GROUP_SIZE: F.sum("_held").over(group_window),
                "_before": F.sum("_held").over(group_window.orderBy("_block"))
                - col("_held"),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
        .select("*", "_group.*")
        # Always keep the first block so that every group appears in the result.
        .where(greatest(col("_before") == 0, *position_filters))
    )
    block_window = Window.partitionBy("_group", "_block").orderBy(value_col)
    cumulative_count = col("_before") + F.sum("count").over(block_window)
    return (
        df.drop(*sums)
        .join(blocks, ["_group", "_block"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, GROUP_SIZE, *sums)
        .agg(
            *[
                F.min(when(col("_reached") >= position, col(value_col))).alias(name)
                for name, position in positions.items()
            ]
        )
    )
