"""Test the operators against native Spark joins and windows, or brute-force references."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, row_number, spark_partition_id

from marquee.operators import bitmaps, itemsets
from marquee.operators.components import connected_components
from marquee.operators.joins import many_to_many_join, fits_broadcast, lookup_join
from marquee.operators.ordered import SUM, WHOLE_TABLE, apply_per_group
from marquee.operators.overlap import count_shared_members
from marquee.operators.periods import merge_spans
from marquee.operators.quantiles import quantile_position, values_at_positions
from marquee.operators.skew import find_hot_keys
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.tables import create_df

pytestmark = pytest.mark.usefixtures("together")


def create_skewed_df(spark, num_rows: int, id_col: str = "id"):
    """Create a DataFrame where 1/3 of rows have key 7, 1/5 a null key, and the rest keys < 200."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 2 THEN id % 200 END"
    value_expr = "nullif(id * 37 % 101 - 50, 0)"
    return (
        spark.range(num_rows)
        .selectExpr("id", key_expr, value_expr)
        .toDF(id_col, "key", f"{id_col}_value")
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def unadapted_spark(spark):
    """Return a session with default hot-key detection and no auto-broadcast or AQE to mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


def test_hot_key_detection_includes_null_and_skips_small_tables(spark, splitting_spark):
    df = create_skewed_df(splitting_spark, 3_000)
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_sorted_rows(
        df.where(hot_keys.matches()).select("key", hot_keys.pieces()).distinct()
    ) == [
        (None, 4),
        (7, 6),
    ]
    assert not find_hot_keys(create_skewed_df(spark, 3_000), ["key"])


def test_only_inputs_of_a_known_small_size_are_broadcast(spark, splitting_spark):
    assert fits_broadcast(spark.range(100).join(spark.range(100), "id"))
    assert not fits_broadcast(spark.range(10**9).where("id < 5"))
    assert not fits_broadcast(spark.createDataFrame([(1,)]))
    assert not fits_broadcast(splitting_spark.range(1))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_native_join(splitting_spark, how):
    df = create_skewed_df(splitting_spark, 3_000)
    lookup_df = create_skewed_df(splitting_spark, 20, "parent")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_many_to_many_join_with_skew_on_both_sides_matches_native_join(splitting_spark):
    left = create_skewed_df(splitting_spark, 600)
    right = create_skewed_df(splitting_spark, 300).select("key")
    parent = splitting_spark.range(150).selectExpr("id AS key", "-id AS parent")
    expected = left.join(parent, "key").join(right, "key")
    assert_same_rows(many_to_many_join(left, parent, right, "key"), expected)


def test_lookup_join_reduces_skew_from_duplicate_rows(unadapted_spark):
    df = create_skewed_df(unadapted_spark, 300_000).select("key")
    lookup_df = unadapted_spark.range(200).selectExpr("id AS key", "id * 2 AS double")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup_join(df, lookup_df, "key", "left")) < 0.15


def test_many_to_many_join_reduces_skew_from_a_rare_key_with_high_fan_out(
    unadapted_spark,
):
    left, right = (
        unadapted_spark.range(100_000).selectExpr(
            f"id AS {side}", "if(id % 50 = 0, 0, id) AS key"
        )
        for side in ("one", "other")
    )
    parent = unadapted_spark.range(100_000).toDF("key")
    joined = many_to_many_join(left, parent, right, "key")
    assert joined.count() == 2_000**2 + 98_000
    assert max_partition_fraction(left.join(parent, "key").join(right, "key")) > 0.9
    assert max_partition_fraction(joined) < 0.15


def test_window_splits_a_skewed_group_across_partitions(unadapted_spark):
    df = create_skewed_df(unadapted_spark, 300_000)
    numbered = apply_per_group(
        df,
        ["key"],
        lambda groups, subset_df: groups.with_position(subset_df, "place", ["id"]),
    )
    assert max_partition_fraction(numbered.where("place > 0")) < 0.15


@pytest.mark.parametrize("keys", [["key"], []], ids=["groups", "whole_table"])
def test_skew_aware_windows_match_native_windows(splitting_spark, keys):
    df = create_skewed_df(splitting_spark, 2_000)
    value = col("id_value")

    def add_window_columns(groups, subset_df):
        subset_df = groups.with_before(subset_df, "before", SUM, value, ["id"])
        subset_df = groups.with_position(subset_df, "place", [value.desc(), "id"])
        return groups.with_previous(
            groups.with_totals(subset_df, total=value), "previous", ["id"]
        )

    result = (
        apply_per_group(df, keys, add_window_columns)
        if keys
        else add_window_columns(WHOLE_TABLE, df)
    )
    window = Window.partitionBy(*keys)
    preceding_window = window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "before": F.sum(value).over(preceding_window),
            "place": row_number()
            .over(window.orderBy(value.desc(), "id"))
            .cast("bigint"),
            "total": F.sum(value).over(window),
            "previous": lag("id").over(window.orderBy("id")),
        }
    )
    assert_same_rows(result.withColumn("previous", col("previous.id")), expected)


@pytest.mark.parametrize("block_width", [1, 7, 1 << 16])
def test_values_at_positions_match_sorted_list(spark, block_width):
    df = create_skewed_df(spark, 1_000).dropna(subset="id_value")
    positions = {
        "median": quantile_position(1, 2),
        "high": quantile_position(9, 10),
        "fifth": lit(5),
    }
    by_value = df.groupBy("key", "id_value")
    histogram = by_value.agg(count("*").alias("count"), F.sum("id").alias("id"))
    result = values_at_positions(
        histogram, ["key"], "id_value", positions, block_width, sums=["id"]
    )

    expected = []
    for key, group in itertools.groupby(
        collect_sorted_rows(df, "key", "id_value", "id"), lambda r: r[0]
    ):
        _, values, ids = zip(*group)
        n = len(values)
        order_stats = (
            values[(n - 1) // 2],
            values[(9 * n - 1) // 10],
            values[4] if n > 4 else None,
        )
        expected.append((key, n, sum(ids), *order_stats))
    assert collect_sorted_rows(result) == expected


def test_shared_member_counts_match_set_intersections(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(bitmaps, "SETS_PER_CHUNK", 128)
    rng = random.Random(3)
    items = [-5, 0, 2**40, *range(1, 12)]
    memberships = [(rng.randrange(400), rng.choice(items)) for _ in range(1_200)]
    memberships += [(999, item) for item in items] + [(1_000, 77), (None, 1), (5, None)]

    members_by_item = {
        i: {m for m, j in memberships if j == i and m is not None} for i in [*items, 77]
    }
    pairs = itertools.combinations_with_replacement(sorted(members_by_item), 2)
    expected = [
        (a, b, n)
        for a, b in pairs
        if (n := len(members_by_item[a] & members_by_item[b]))
    ]
    assert (
        collect_sorted_rows(
            count_shared_members(create_df(session, "m i", memberships), "m", "i")
        )
        == expected
    )


def test_frequent_itemsets_with_unsorted_baskets_and_skewed_items(splitting_spark):
    rng = random.Random(4)
    items = [-5, 0, 2**40, 1, 2, 3]
    baskets = (
        [rng.sample(items, rng.randrange(6)) for _ in range(200)] + [[]] * 20 + [[9]]
    )

    subsets = (
        itertools.combinations(sorted(b), size) for b in baskets for size in range(1, 6)
    )
    counts = Counter(itertools.chain.from_iterable(subsets))
    expected = sorted((list(subset), n) for subset, n in counts.items() if n >= 12)
    result = itemsets.find_frequent_itemsets(
        create_df(splitting_spark, "basket", zip(baskets)), 12
    )
    assert collect_sorted_rows(result) == expected


def test_connected_components_handle_long_paths_in_any_id_order(spark):
    shuffled_ids = random.Random(1).sample(range(100, 160), 60)
    paths = [list(range(40)), shuffled_ids, [70, 71, 72, 70], [90, 90]]
    edges = [pair for path in paths for pair in itertools.pairwise(path)]
    expected = {
        (node, min(path)) for path in paths for node in path if node != min(path)
    }
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a b", edges), "a", "b")
    ) == sorted(expected)


def test_merge_spans_handles_inclusive_gap_and_nested_intervals(spark):
    def make_timestamp(hours: float, micros: int = 0) -> datetime:
        return datetime(2024, 3, 10) + timedelta(hours=hours, microseconds=micros)

    timestamps = [
        make_timestamp(0),
        make_timestamp(3),
        make_timestamp(6, 1),
        make_timestamp(21),
        make_timestamp(33),
    ]
    spans = [(1, ts, ts, 1) for ts in timestamps] + [
        (1, make_timestamp(20), make_timestamp(30), 5),
        (2, make_timestamp(1), make_timestamp(1), 1),
    ]
    merged = merge_spans(
        create_df(spark, "k s e n", spans), "k", "s", "e", timedelta(hours=3), ["n"]
    )
    assert collect_sorted_rows(merged, "k", "n") == [(1, 1), (1, 2), (1, 7), (2, 1)]
