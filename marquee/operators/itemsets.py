"""Frequent itemset mining by pattern growth, with each level stored in a DataFrame.

As in Han, Pei and Yin, "Mining Frequent Patterns without Candidate Generation" (2000), each frequent
itemset is extended with items from the suffixes of the baskets that contain it. The suffixes are
stored as counted rows rather than in-memory FP-trees, so they are distributed and can spill to disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    col,
    collect_set,
    element_at,
    lit,
    posexplode,
    size,
    sort_array,
)

from marquee.operators.frames import union_all
from marquee.operators.joins import lookup_join
from marquee.storage.scratch import materialize


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return each itemset that meets the minimum support, as sorted ``items`` and a ``count``.

    ``baskets`` has a single column of bigint arrays, with items from a fixed-size catalogue.
    """
    initial_suffixes = baskets.select(
        array().cast("array<bigint>").alias("items"),
        sort_array(array_distinct(baskets[0])).alias("rest"),
        lit(1).alias("count"),
    )
    suffixes = _count_support(initial_suffixes, "items", "rest")
    levels = []
    while True:
        extended = suffixes.select(
            "*", posexplode("rest").alias("place", "item")
        ).select(
            array_append("items", col("item")).alias("items"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "count",
        )
        levels.append(_count_support(extended, "items", at_least=min_support_count))
        # A frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if levels[-1].count() <= len(levels):
            return union_all(levels)
        # Prune items that are not last in any frequent k-itemset: they cannot be last at k + 1.
        last_items = levels[-1].agg(collect_set(element_at("items", -1))).scalar()
        frequent = lookup_join(extended, levels[-1], "items", "semi", spread_by="rest")
        frequent = frequent.withColumn("rest", array_intersect("rest", last_items))
        suffixes = _count_support(frequent.where(size("rest") > 0), "items", "rest")


def _count_support(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    support = df.groupBy(*keys).agg(F.sum("count").alias("count"))
    return materialize(support.where(col("count") >= at_least), "itemsets")
