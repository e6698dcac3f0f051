"""Market basket analysis of products that are bought together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    product,
    size,
    sort_array,
)

from marquee.functions.numbers import safe_divide
from marquee.operators.itemsets import find_frequent_itemsets
from marquee.operators.joins import lookup_join
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import build_product_baskets
from marquee.storage.scratch import materialize


def frequent_product_sets(
    spark: SparkSession,
    source: SourceLike,
    min_support: float = 0.005,
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or more products on the same invoice, as candidate combos.

    Itemset size is unbounded. ``lift`` is the observed support divided by the support expected if
    the products were bought independently.
    """
    source = open_source(spark, source)
    invoices = source.read("invoice", invoice_id="id")
    invoiced_baskets = build_product_baskets(source).join(
        invoices, "invoice_id", "semi"
    )
    baskets = materialize(invoiced_baskets.select("products"), "baskets")
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    itemsets = find_frequent_itemsets(baskets, min_count).withColumnRenamed(
        "count", "basket_count"
    )

    support = safe_divide("basket_count", lit(total_baskets))
    singletons = itemsets.where(size("items") == 1)
    singletons = singletons.select(
        col("items")[0].alias("product_id"), support.alias("alone")
    )
    exploded_itemsets = itemsets.where(size("items") > 1).select(
        concat_ws(",", sort_array("items").cast("array<string>")).alias("product_ids"),
        "basket_count",
        explode("items").alias("product_id"),
    )
    return (
        lookup_join(exploded_itemsets, singletons, "product_id")
        .groupBy("product_ids", "basket_count")
        .agg(
            count("*").cast("int").alias("set_size"),
            product("alone").alias("by_chance"),
        )
        .select(
            "product_ids",
            "set_size",
            "basket_count",
            support.alias("support"),
            safe_divide(support, "by_chance").alias("lift"),
        )
    )
