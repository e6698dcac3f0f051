"""Window functions over groups of any size, including the whole table.

A standard window processes each group in one task, so it is used only for small groups. Skewed
groups are range-partitioned into sorted slices, each scanned by its own task. The aggregate of
the preceding slices is then joined in from a table with about one row per slice.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from marquee.operators.sizing import repartition_by_size
from marquee.operators.skew import find_hot_keys
from marquee.session import shuffle_partitions
from marquee.storage.scratch import materialize

Order = Sequence[Column | str]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate and a function that merges two of its partial results; both ignore nulls."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


class Groups(ABC):
    """Adds window columns partitioned by ``keys``. ``order_by`` must not produce ties."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def with_totals(self, df: DataFrame, **values: Column | str) -> DataFrame:
        """Add one column per keyword argument, holding the sum of its value over the group."""

    @abstractmethod
    def with_before(
        self,
        df: DataFrame,
        output_col: str,
        agg: MergeableAggregate,
        value: Column | str,
        order_by: Order,
    ) -> DataFrame:
        """Add the sum, min or max of ``value`` over the preceding rows; null if there are none."""

    def with_position(
        self, df: DataFrame, output_col: str, order_by: Order
    ) -> DataFrame:
        """Add a 1-based row number as a bigint."""
        counted = self.with_before(df, output_col, SUM, lit(1), order_by)
        return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1)

    def with_previous(
        self,
        df: DataFrame,
        output_col: str,
        order_by: Sequence[str],
        lag_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add the previous row's ``order_by`` and ``lag_cols`` as a struct; null if none exists."""
        return self.with_before(
            df, output_col, MAX, struct(*order_by, *lag_cols), order_by
        )


class SmallGroups(Groups):
    """Window operations for any number of groups, each small enough for one task."""

    def with_totals(self, df: DataFrame, **values: Column | str) -> DataFrame:
        window = Window.partitionBy(self.keys)
        return df.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    def with_before(
        self,
        df: DataFrame,
        output_col: str,
        agg: MergeableAggregate,
        value: Column | str,
        order_by: Order,
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            agg.aggregate(value).over(_preceding_rows_window(self.keys, order_by)),
        )


class LargeGroups(Groups):
    """Window operations for groups of any size, given fewer than two groups per shuffle partition.

    That limit bounds both broadcasts: one has a row per group, and the other has fewer rows than
    the number of groups plus the number of slices.
    """

    def with_totals(self, df: DataFrame, **values: Column | str) -> DataFrame:
        if not self.keys:
            return df.withColumns(
                {n: df.agg(F.sum(v)).scalar() for n, v in values.items()}
            )
        keyed = self._with_group(df)
        totals = keyed.groupBy("_group").agg(
            *[F.sum(v).alias(name) for name, v in values.items()]
        )
        return keyed.join(broadcast(totals), "_group").drop("_group")

    def with_before(
        self,
        df: DataFrame,
        output_col: str,
        agg: MergeableAggregate,
        value: Column | str,
        order_by: Order,
    ) -> DataFrame:
        range_partitioned = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *self.keys, *order_by
        )
        # Materialize the slices, because Spark picks new range boundaries on every evaluation.
        sliced = self._with_group(range_partitioned).withColumn(
            "_slice", spark_partition_id()
        )
        sliced = materialize(sliced, "slices")
        prefix_aggs = (
            sliced.groupBy("_group", "_slice")
            .agg(agg.aggregate(value).alias("_own"))
            .withColumn(
                "_carried",
                agg.aggregate("_own").over(
                    _preceding_rows_window(["_group"], ["_slice"])
                ),
            )
            .drop("_own")
        )
        local_agg = agg.aggregate(value).over(
            _preceding_rows_window(["_group", "_slice"], order_by)
        )
        return (
            sliced.join(broadcast(prefix_aggs), ["_group", "_slice"])
            .withColumn(output_col, agg.combine(col("_carried"), local_agg))
            .select(*df.columns, output_col)
        )

    def _with_group(self, df: DataFrame) -> DataFrame:
        # Wrapping the keys in a struct makes the join null-safe.
        return df.withColumn("_group", struct(self.keys) if self.keys else lit(0))


WHOLE_TABLE = LargeGroups([])


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Groups, DataFrame], DataFrame],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` using ``LargeGroups`` for hot keys and ``SmallGroups`` for the rest.

    ``skewed_like`` is a table that is cheaper to scan than ``df`` and has the same hot keys.
    """
    hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return transform(SmallGroups(keys), repartition_by_size(df, keys))
    small_groups_df = transform(
        SmallGroups(keys), repartition_by_size(df.where(~hot_keys.matches()), keys)
    )
    large_groups_df = transform(
        LargeGroups(keys), materialize(df.where(hot_keys.matches()), "hot-groups")
    )
    return small_groups_df.unionByName(large_groups_df)


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
