"""Filter a large table by a large set of ids without shuffling the table.

Each 64-bit mask encodes set membership for 64 consecutive ids, so sequential ids too numerous to
broadcast as rows can still be broadcast as bitmasks. Other sets fall back to a regular join, with
the same result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
)

from marquee.operators.frames import union_all
from marquee.operators.joins import broadcast_threshold, fits_broadcast, lookup_join
from marquee.storage.scratch import materialize

MOST_MASKS = 2**21


class IdSet:
    """The distinct, non-null values of an id column."""

    def __init__(self, df: DataFrame, column: str):
        self._ids = df.select(column)
        self._masks = (
            None if fits_broadcast(self._ids) else build_intersection_masks(self._ids)
        )

    def among(self, df: DataFrame, on: str, spread_by: str | None = None) -> DataFrame:
        """Return rows whose id is in the set. See :func:`lookup_join` for ``spread_by``."""
        return self._filter(df, on, "semi", spread_by)

    def outside(
        self, df: DataFrame, on: str, spread_by: str | None = None
    ) -> DataFrame:
        """Return rows whose id is null or not in the set."""
        return self._filter(df, on, "anti", spread_by)

    def _filter(
        self, df: DataFrame, on: str, how: str, spread_by: str | None
    ) -> DataFrame:
        if self._masks is None:
            return lookup_join(
                df, self._ids.toDF(on).distinct(), on, how, spread_by=spread_by
            )
        return filter_by_masks(df, self._masks, on, how)


def build_intersection_masks(*ids: DataFrame) -> DataFrame | None:
    """Build bitmasks for the intersection of single-column id DataFrames.

    Returns None if broadcasting is disabled or there are too many masks to broadcast.
    """
    if broadcast_threshold(ids[0].sparkSession) < 0:
        return None
    bit = call_function("shiftleft", lit(1).cast("bigint"), _bit_position("id"))
    bit_cols = [f"side_{i}" for i in range(len(ids))]
    bits = union_all(
        df.toDF("id").select(_block("id").alias("_block"), bit.alias(bit_col))
        for bit_col, df in zip(bit_cols, ids, strict=True)
    )
    intersection = reduce(lambda acc, mask: acc.bitwiseAND(mask), map(bit_or, bit_cols))
    masks = (
        bits.groupBy("_block").agg(intersection.alias("_mask")).where(col("_mask") != 0)
    )
    masks = materialize(masks, "id-masks")
    return masks if masks.count() <= MOST_MASKS else None


def filter_by_masks(
    df: DataFrame, masks: DataFrame, on: str, how: str = "semi"
) -> DataFrame:
    """Semi or anti join ``df`` against the bitmasks from :func:`build_intersection_masks`."""
    is_member = (_block(on) == col("_block")) & (
        getbit("_mask", _bit_position(on)) == 1
    )
    return df.join(broadcast(masks), is_member, how)


def _block(column: str) -> Column:
    return shiftright(col(column).cast("bigint"), 6)


def _bit_position(column: str) -> Column:
    return col(column).cast("bigint").bitwiseAND(63).cast("int")
