"""Build validity periods (SCD Type 2) and activity sessions from events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, isnull, lit, struct

from marquee.functions.wallclock import time_bucket
from marquee.operators.ordered import MIN, Groups


def build_validity_periods(
    groups: Groups, states: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicate states and add ``valid_to`` to the remaining rows.

    ``states`` has one row per group and ``valid_from``, which is null for the initial state.
    ``valid_to`` is exclusive, and null for the current state.
    """
    lagged = groups.with_previous(states, "_before", ["valid_from"], state_cols)
    previous_state = struct(*[f"_before.{name}" for name in state_cols])
    changes = lagged.where(
        isnull("_before") | ~previous_state.eqNullSafe(struct(*state_cols))
    )
    latest_first = [desc_nulls_last("valid_from")]
    return groups.with_before(
        changes.drop("_before"), "valid_to", MIN, "valid_from", latest_first
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    Spans that start in the same time bucket of width ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. Even a hot key then has only one row per bucket to sort.
    """

    def aggregate_spans(df: DataFrame, group_col: str) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in sum_cols]
        bounds = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
        return df.groupBy(key, group_col).agg(*bounds, *totals).drop(group_col)

    bucketed = aggregate_spans(
        spans.withColumn("_slot", time_bucket(start_col, max_gap)), "_slot"
    )
    window = Window.partitionBy(key).orderBy(start_col)
    merge_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    sessionized = bucketed.withColumn(
        "_opens", col(start_col) > merge_cutoff
    ).withColumn("_span", count_if("_opens").over(window))
    return aggregate_spans(sessionized, "_span")
