"""DataFrame union helpers for replacing several joins with a single aggregation."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Return one row per value. Union it with the data so that empty groups get a result row."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
