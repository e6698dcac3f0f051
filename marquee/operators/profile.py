"""Exact column statistics for multiple tables, computed in a single query plan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, isnull, lit, when

from marquee.functions.numbers import count_sum
from marquee.functions.text import utf16_length
from marquee.operators.frames import labels, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts and max string length (in UTF-16 units) per column.

    Each column is scanned separately, which reads every byte only once in columnar formats.
    Counts are pre-aggregated by value before the shuffle, so a very frequent value costs no more
    than a rare one.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    table_names, column_names, dtypes = map(list, zip(*columns, strict=True))

    def count_by_value(target_dtype: str) -> DataFrame:
        unpivoted = union_all(
            tables[table].selectExpr(f"{index} AS slot", f"`{name}` AS value")
            for index, (table, name, dtype) in enumerate(columns)
            if dtype == target_dtype
        )
        length = (
            utf16_length("value") if target_dtype == "string" else lit(None).cast("int")
        )
        counts = unpivoted.groupBy("slot", "value").count()
        return counts.withColumns({"null": isnull("value"), "length": length}).drop(
            "value"
        )

    column_indices = labels(
        tables[table_names[0]].sparkSession, "slot", range(len(columns))
    )
    return (
        union_all([column_indices, *map(count_by_value, dict.fromkeys(dtypes))])
        .groupBy("slot")
        .agg(
            get(lit(table_names), "slot").alias("table_name"),
            get(lit(column_names), "slot").alias("column_name"),
            count_sum("count").alias("row_count"),
            count_sum(when(col("null"), col("count"))).alias("null_count"),
            count_if(~col("null")).alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
        .drop("slot")
    )
