"""Exact audience overlap between catalogue items, such as movies or cinemas."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from marquee.functions.nulls import all_not_null
from marquee.operators.bitmaps import count_by_bitmaps
from marquee.operators.joins import lookup_join
from marquee.storage.scratch import materialize


class Overlap(NamedTuple):
    """``sizes`` has columns ``(item, item_size)``. ``pairs`` has ``(item, other, shared, item_size,
    other_size)`` for distinct items that share a member, in both directions.
    """

    sizes: DataFrame
    pairs: DataFrame


def compute_audience_overlap(
    memberships: DataFrame, member_col: str, item_col: str
) -> Overlap:
    """Compute audience sizes and pairwise intersection counts in one pass over ``memberships``."""
    counts = materialize(
        count_shared_members(memberships, member_col, item_col), "overlap"
    )
    is_self_pair = col("item") == col("other")
    sizes = counts.where(is_self_pair).select("item", col("shared").alias("item_size"))
    symmetric_pairs = counts.where(~is_self_pair).selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )
    pairs = lookup_join(
        lookup_join(symmetric_pairs, sizes, "item"),
        sizes.toDF("other", "other_size"),
        "other",
    )
    return Overlap(sizes, pairs)


def count_shared_members(
    memberships: DataFrame, member_col: str, item_col: str
) -> DataFrame:
    """Return ``(item, other, shared)``, with ``item <= other``, for items that share a member.

    A row with ``item == other`` holds that item's audience size. Items are bigints. Duplicate
    memberships count once, and those with a null member or item are ignored.

    A self-join would produce one row per item pair per member. Instead, each task encodes a chunk
    of members as one bitmap per item and counts the shared bits. Only per-chunk totals are
    shuffled, and a member linked to every item, such as a reseller, costs one bit per item.
    """

    def count_intersections(
        items: np.ndarray, bitmaps: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for i, bitmap in enumerate(bitmaps):
            shared_counts = np.bitwise_count(bitmaps[i:] & bitmap).sum(
                axis=1, dtype=np.int64
            )
            offsets = np.flatnonzero(shared_counts)
            yield pa.record_batch(
                [
                    np.full(len(offsets), items[i]),
                    items[i + offsets],
                    shared_counts[offsets],
                ],
                names=["item", "other", "shared"],
            )

    # Each collected set is bounded by the catalogue size, however many rows the member has.
    item_sets = (
        memberships.where(all_not_null(member_col, item_col))
        .groupBy(member_col)
        .agg(collect_set(item_col))
    )
    schema = "item bigint, other bigint, shared bigint"
    partial_counts = count_by_bitmaps(
        item_sets.drop(member_col), count_intersections, schema
    )
    return partial_counts.groupBy("item", "other").agg(F.sum("shared").alias("shared"))
