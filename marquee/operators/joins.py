"""Equi-joins that broadcast small inputs and otherwise salt hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case after an aggregation or an earlier join on the same key. These joins salt hot
keys explicitly. Without hot keys they are plain joins, and preserve their partitioning for reuse.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from marquee.functions.nulls import all_not_null
from marquee.operators.sizing import (
    input_bytes,
    repartition_by_size,
    estimate_task_count,
)
from marquee.operators.skew import HotKeys, KeyProbe
from marquee.session import shuffle_partitions

Combine = Callable[[DataFrame, DataFrame], DataFrame]

_KEEPS_UNMATCHED = {"inner": False, "semi": False, "left": True, "anti": True}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | KeyProbe | None = None,
    spread_by: str | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    ``how`` is inner, left, semi or anti. ``skewed_like`` is a table that is cheaper to scan than
    ``df`` and has the same hot keys, such as the table ``df`` was derived from.
    ``spread_by`` is a column that varies within a key, such as a row id. Setting it allows
    predicate pushdown and column pruning even when the join is salted.
    With ``sized``, the task count scales with input size, as in :func:`repartition_by_size`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    keeps_unmatched = _KEEPS_UNMATCHED[how]
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    skew_source = df if skewed_like is None else skewed_like
    hot_keys = (
        skew_source if isinstance(skew_source, KeyProbe) else KeyProbe(skew_source)
    ).hot_keys(keys, keeps_unmatched)
    if not hot_keys:
        return (repartition_by_size(df, keys, lookup_df) if sized else df).join(
            lookup_df, keys, how
        )
    if sized and (num_tasks := estimate_task_count(df, lookup_df)):
        # Salt counts assume the session's partition count; scale them so buckets fit these tasks.
        hot_keys = hot_keys.finer(num_tasks // shuffle_partitions(df.sparkSession))
    df = df if keeps_unmatched else df.where(all_not_null(*keys))
    df = _salt_rows(df, hot_keys, "_salt", spread_by)
    lookup_df = _replicate_across_salts(lookup_df, hot_keys, "_salt")
    salted_keys = [*keys, "_salt"]
    df = repartition_by_size(df, salted_keys, lookup_df) if sized else df
    return df.join(lookup_df, salted_keys, how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    parent: DataFrame,
    right: DataFrame,
    on: str,
    skewed_like: tuple[KeyProbe, KeyProbe] | None = None,
    spread_left_by: str | None = None,
) -> DataFrame:
    """Inner join two child tables and their parent; either child may have many rows per key.

    A key with too many rows or matches is split into a grid of salt buckets, and each match is
    produced in exactly one cell. All three tables share the salted key, so each is shuffled once.
    The last two arguments work as in :func:`lookup_join`.
    """
    if fits_broadcast(parent) and fits_broadcast(right):
        # Repartition first, or the few tasks that scan a small table would produce all the matches.
        repartitioned = left.join(broadcast(parent), on).repartition(*left.columns)
        return repartitioned.join(broadcast(right), on)
    left_probe, right_probe = skewed_like or (KeyProbe(left), KeyProbe(right))
    left_hot_keys, right_hot_keys = left_probe.hot_grid(right_probe, on)
    left, right, salt_cols = (
        left.where(all_not_null(on)),
        right.where(all_not_null(on)),
        [],
    )
    if left_hot_keys:
        salt_cols.append("_left_salt")
        left = _salt_rows(left, left_hot_keys, "_left_salt", spread_left_by)
        parent, right = (
            _replicate_across_salts(df, left_hot_keys, "_left_salt")
            for df in (parent, right)
        )
    if right_hot_keys:
        salt_cols.append("_right_salt")
        right = _salt_rows(right, right_hot_keys, "_right_salt")
        parent, left = (
            _replicate_across_salts(df, right_hot_keys, "_right_salt")
            for df in (parent, left)
        )
    salted_keys = [on, *salt_cols]
    return (
        repartition_by_size(left, salted_keys, parent, right)
        .join(parent, salted_keys)
        .join(right, salted_keys)
        .drop(*salt_cols)
    )


def restrict_to_changed_keys(key: str, combine: Combine) -> Combine:
    """Wrap a per-key ``combine(stored, changes)`` so that it only processes changed keys.

    Rows with unchanged keys pass through without a shuffle. If the changes are too large to
    broadcast, separating those rows would itself need a shuffle, so all rows are combined.
    """

    def combine_changed_keys(stored: DataFrame, changes: DataFrame) -> DataFrame:
        if not fits_broadcast(changes):
            return combine(stored, changes)
        changed_keys = broadcast(changes.select(key).distinct())
        merged = combine(stored.join(changed_keys, key, "semi"), changes)
        return stored.join(changed_keys, key, "anti").unionByName(merged)

    return combine_changed_keys


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold.

    Input size bounds the output of filters, aggregations and lookups, whereas Spark's own estimate
    multiplies the input sizes. An input of unknown size is treated as too large.
    """
    return input_bytes(df) <= broadcast_threshold(df.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _salt_rows(
    df: DataFrame, hot_keys: HotKeys, salt_col: str, spread_by: str | None = None
) -> DataFrame:
    """Assign each row to one of its key's salt buckets.

    Unlike a random salt, this one is stable across task retries. Without ``spread_by``, rows may
    be exact duplicates, which only the partition id can distinguish.
    """
    hash_cols = [spread_by] if spread_by else [*df.columns, spark_partition_id()]
    return df.withColumn(
        salt_col, pmod(xxhash64(*hash_cols), hot_keys.pieces()).cast("int")
    )


def _replicate_across_salts(
    df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    """Replicate each row to all of its key's salt buckets."""
    return df.withColumn(salt_col, explode(sequence(lit(0), hot_keys.pieces() - 1)))
