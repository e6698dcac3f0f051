"""Scale the number of shuffle tasks with the input size.

Adaptive query execution coalesces partitions by compressed size. Numeric rows take many times that
in downstream sorts, windows and aggregations, so a coalesced task can need gigabytes. An explicit
partition count is never coalesced, and keeps the data per task constant as the input grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.session import shuffle_partitions

BYTES_PER_TASK_SETTING = "spark.marquee.shuffle.inputBytesPerTask"
DEFAULT_BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 100_000
UNKNOWN_SIZE = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the stored size of the plan's inputs; at least ``UNKNOWN_SIZE`` if any is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Estimate the tasks needed to shuffle these tables; None if they are small or of unknown size.

    The count is a multiple of the session's shuffle partitions, so similarly sized steps share a partitioning.
    """
    spark = tables[0].sparkSession
    total_bytes = sum(map(input_bytes, tables))
    required_tasks = total_bytes / int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    session_partitions = shuffle_partitions(spark)
    if total_bytes >= UNKNOWN_SIZE or required_tasks <= min(
        session_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return session_partitions * math.ceil(
        min(required_tasks, MAX_TASKS) / session_partitions
    )


def clustered(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, using a size-based partition count when one is available."""
    num_tasks = estimate_task_count(rows)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], *joined_tables: DataFrame
) -> DataFrame:
    """Size the shuffle for a downstream window or join on ``keys``; small inputs are left as is.

    ``joined_tables`` count towards the size, and Spark co-partitions them with ``rows``.
    """
    num_tasks = estimate_task_count(rows, *joined_tables)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows
